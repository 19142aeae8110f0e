"""Outlier flags kept up to date load by load, against counts made anew after each load."""

import random
from math import hypot

from farpoint.operators.grid import assign_cells
from farpoint.plans import merge
from farpoint.sources.params import small_table


def _expected(rows, last, d, m):
    held = [r for r in rows if r[4] <= last]
    found = {}
    for pid, ds, x, y, load in held:
        near = [r[4] for r in held if r[0] != pid and r[1] == ds and hypot(r[2] - x, r[3] - y) <= d]
        found[pid] = (ds, len(near), len(near) < m, max([load, *near]))
    return found


def test_each_load_leaves_what_a_full_count_gives(spark, tmp_path):
    rng = random.Random(5)
    # Coordinates on a lattice of quarters make copies and points at exactly D common.
    rows = [(i, i % 2, rng.randrange(24) / 4, rng.randrange(24) / 4, rng.choice([0, 1, 3, 4, 7])) for i in range(220)]
    points = spark.createDataFrame(rows, "point_id long, dataset_id long, x double, y double, load_batch int")
    params = small_table(spark.createDataFrame([(0, 1.0, 9), (1, 1.0, 9)], "dataset_id long, dist_d double, min_neighbors int"))
    cells, out = assign_cells(points, params), str(tmp_path / "flags")
    for last in (1, 4, 7):
        table = merge.merge_loads(cells.filter(cells.load_batch <= last), params, out, at_once=2)
        assert {r[0]: tuple(r)[1:] for r in table.collect()} == _expected(rows, last, 1.0, 9)
    assert sorted(merge.flag_versions(spark, out)) == [1, 4, 7]
    assert merge.merge_loads(cells, params, out).count() == len(rows)
    assert len(merge.flag_versions(spark, out)) == 3

    # A step that was stopped before its table was whole is done again.
    (tmp_path / "stopped").mkdir()
    stopped = str(tmp_path / "stopped")
    merge.load_gains(cells.filter("load_batch = 0"), params, [0]).write.parquet(f"{stopped}/after-0000000000-x/changes")
    table = merge.merge_loads(cells, params, stopped)
    assert {r[0]: tuple(r)[1:] for r in table.collect()} == _expected(rows, 7, 1.0, 9)


def test_no_points(spark, tmp_path):
    points = spark.createDataFrame([], "point_id long, dataset_id long, x double, y double, load_batch int")
    params = spark.createDataFrame([], "dataset_id long, dist_d double, min_neighbors int")
    assert merge.merge_loads(assign_cells(points, params), params, str(tmp_path / "none")).count() == 0
