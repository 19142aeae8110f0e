"""Density clusters against a plain version that compares all points."""

import random

import pytest

from farpoint.operators import density
from farpoint.operators.components import connected_components
from farpoint.plans.density import density_clusters
from farpoint.plans.outliers import exact_outliers


def plain_clusters(points, d, m):
    """Roles and clusters of one data set: ``{id: (role, cluster)}`` from all distances."""
    def far(a, b):
        return ((a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2) ** 0.5

    near = {p[0]: [(far(p, q), q[0]) for q in points if q[0] != p[0] and ((p[1] - q[1]) * (p[1] - q[1]) + (p[2] - q[2]) * (p[2] - q[2])) ** 0.5 <= d] for p in points}
    core, found = sorted(i for i, n in near.items() if len(n) >= m), {}
    for start in core:
        todo = [] if start in found else [start]
        while todo:
            i = todo.pop()
            if i not in found:
                found[i] = start
                todo += [q for _, q in near[i] if len(near[q]) >= m]
    out = {i: ("core", c) for i, c in found.items()}
    for i, n in near.items():
        if i not in found:
            close = min((pair for pair in n if pair[1] in found), default=None)
            out[i] = ("border", found[close[1]]) if close else ("noise", None)
    return out


def made_up_tables(spark, folder, sets):
    """Writes points, with gaps in their ids, and the parameters of their data sets."""
    points = [(10 * i + 7, s, x, y, 0, None, None) for s, (_, _, rows) in sets.items() for i, (x, y) in enumerate(rows, 1000 * s)]
    spark.createDataFrame(points, "point_id long, dataset_id long, x double, y double, load_batch int, observed_at timestamp_ntz, loaded_at timestamp_ntz").write.parquet(f"{folder}/points.parquet")
    params = [(s, "s", "s", float(d), m, 1, 1, 1, None) for s, (d, m, _) in sets.items()]
    spark.createDataFrame(params, "dataset_id long, name string, source_path string, dist_d double, min_neighbors int, top_k int, centers_k int, partitions_l int, created_at timestamp_ntz").write.parquet(f"{folder}/point_sets.parquet")
    return {s: [(p[0], p[2], p[3]) for p in points if p[1] == s] for s in sets}


@pytest.mark.parametrize("compared", [0, 4096])
def test_clusters_equal_plain_ones(spark, tmp_path, monkeypatch, compared):
    monkeypatch.setattr(density, "COMPARED_PAIRS", compared)
    draw = random.Random(3)
    blobs = [(draw.gauss(cx, 0.3), draw.gauss(0, 0.3)) for cx in (0, 1.6, 5) for _ in range(60)] + [(draw.uniform(-9, 9), draw.uniform(-9, 9)) for _ in range(40)]
    ties = [(0.0, 0.0)] * 4 + [(2.0, 0.0)] + [(4.0, 0.0)] * 4 + [(9.0, 9.0)] + [(-0.0, 1.0)]
    steps = [(float(i), -5.0) for i in range(40)] + [(i + 0.5, 5.0) for i in range(0, 40, 2)]
    sets = {1: (1.0, 5, blobs), 2: (2.0, 3, ties), 3: (1.0, 2, steps), 4: (0.5, 0, blobs[:50]), 5: (1.0, 3, [(1.0, 1.0)])}
    points = made_up_tables(spark, tmp_path, sets)
    want = {i: r for s, rows in points.items() for i, r in plain_clusters(rows, sets[s][0], sets[s][1]).items()}
    assert {r.point_id: (r.role, r.cluster_id) for r in density_clusters(spark, str(tmp_path)).collect()} == want


def test_clusters_of_the_given_points(spark, sf0001):
    rows = density_clusters(spark, sf0001).collect()
    sets = {r.dataset_id: r for r in spark.read.parquet(f"{sf0001}/point_sets.parquet").collect()}
    points = {}
    for r in spark.read.parquet(f"{sf0001}/points.parquet").filter("abs(x) < double('inf') and abs(y) < double('inf') and not isnan(x) and not isnan(y)").collect():
        points.setdefault(r.dataset_id, []).append((r.point_id, r.x, r.y))
    want = {i: v for s in {r.dataset_id for r in rows} if len(points[s]) < 3000 for i, v in plain_clusters(points[s], sets[s].dist_d, sets[s].min_neighbors).items()}
    got = {r.point_id: (r.role, r.cluster_id) for r in rows}
    assert want and {i: got[i] for i in want} == want and len(got) == len(rows)
    assert {r.point_id for r in rows if r.role != "core"} == {r.point_id for r in exact_outliers(spark, sf0001).collect()}


def test_components_of_chains_rings_and_stars(spark):
    draw = random.Random(1)
    names = draw.sample(range(-5000, 5000), 700)
    links = list(zip(names[:300], names[1:300])) + [(names[300], n) for n in names[301:500]] + list(zip(names[500:600], names[501:600] + [names[500]])) + [(3, 3)]
    draw.shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links + links[:50], "a long, b long")).collect()}
    for group in (names[:300], names[300:500], names[500:600]):
        assert {got.get(n, n) for n in group} == {min(group)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
