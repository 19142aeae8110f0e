"""Parameter choice and load history against SQL that compares all points."""

import random
from collections import Counter

import pytest

from farpoint.plans import history
from oracle import duck

POINT = "point_id long, dataset_id long, x double, y double, load_batch int, observed_at timestamp_ntz, loaded_at timestamp_ntz"
SET = "dataset_id long, name string, source_path string, dist_d double, min_neighbors int, top_k int, centers_k int, partitions_l int, created_at timestamp_ntz"


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Made-up data sets: clusters, a lattice full of ties, copies only, M = 0, and fewer points than M."""
    folder, draw = tmp_path_factory.mktemp("points"), random.Random(7)
    clusters = [(draw.gauss(c, 0.2), draw.gauss(-c, 0.2)) for c in (0, 3) for _ in range(90)] + [(draw.uniform(-20, 20), draw.uniform(-20, 20)) for _ in range(20)]
    lattice = [(float(i), float(j)) for i in range(12) for j in range(12)] + [(-0.0, 0.0), (float("nan"), 1.0), (None, 1.0), (float("inf"), 0.0)]
    sets = {1: (1.0, 4, clusters), 2: (1.0, 4, lattice), 3: (None, 3, [(5.0, 5.0)] * 9), 4: (0.5, 0, clusters[:30]), 5: (1.0, 3, [(1.0, 1.0), (2.0, 2.0)]), 6: (1.0, None, clusters[:5])}
    points = [(i * 100 + s, s, x, y, draw.randrange(5), None, None) for s, (_, _, rows) in sets.items() for i, (x, y) in enumerate(rows)]
    spark.createDataFrame(points, POINT).coalesce(1).write.parquet(f"{folder}/points.parquet")
    spark.createDataFrame([(s, "s", "s", d, m, 1, 1, 1, None) for s, (d, m, _) in sets.items()], SET).coalesce(1).write.parquet(f"{folder}/point_sets.parquet")
    return str(folder)


def against_sql(df, root, sql):
    want = duck(root, ("points", "point_sets")).execute(sql).fetchall()
    assert Counter(map(tuple, df.collect())) == Counter(want)


def test_load_history(spark, made_up):
    against_sql(history.outlier_load_history(spark, made_up), made_up, history.OUTLIER_LOAD_HISTORY_SQL)
