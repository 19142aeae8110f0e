"""Hand-checked cases on ten points with D = 1 and M = 2: boundaries, copies, negative cells."""

import pytest

from farpoint.operators import fft, grid, kcenter, neighbors
from farpoint.sources.params import small_table

# id, x, y: a cluster of four, an uncertain point, an isolated point, a pair at exactly D,
# and two copies at a negative position.
TINY = [
    (0, 0.1, 0.1), (1, 0.2, 0.1), (2, 0.1, 0.2), (3, 0.2, 0.2), (4, 0.9, 0.1),
    (5, 2.1, 0.1), (6, 5.0, 5.0), (7, 6.0, 5.0), (8, -0.1, -3.0), (9, -0.1, -3.0),
]
NEIGHBORS = {0: 4, 1: 4, 2: 4, 3: 4, 4: 4, 5: 0, 6: 1, 7: 1, 8: 1, 9: 1}
CELLS = {0: (0, 0), 4: (2, 0), 5: (5, 0), 6: (14, 14), 7: (16, 14), 8: (-1, -9)}
CLASSES = {(0, 0): "inlier", (2, 0): "uncertain", (5, 0): "sure", (14, 14): "sure", (16, 14): "sure", (-1, -9): "sure"}


@pytest.fixture(scope="module")
def tiny(spark):
    pts = spark.createDataFrame([(pid, 7, x, y) for pid, x, y in TINY], "point_id long, dataset_id long, x double, y double")
    params = small_table(spark.createDataFrame([(7, 1.0, 2, 10, 4, 1)], "dataset_id long, dist_d double, min_neighbors int, top_k int, centers_k int, partitions_l int"))
    return pts, params


def test_cells_floor_toward_minus_infinity(tiny):
    pts, params = tiny
    got = {r.point_id: (r.i, r.j) for r in grid.assign_cells(pts, params).collect()}
    for pid, cell in CELLS.items():
        assert got[pid] == cell


def test_cell_classes(tiny):
    pts, params = tiny
    cells = grid.assign_cells(pts, params)
    classes = grid.classify_cells(grid.cell_neighborhoods(grid.cell_counts(cells)), params)
    got = {(r.i, r.j): r["class"] for r in classes.collect()}
    assert got == CLASSES
    approx = grid.approx_outlier_counts(classes).collect()[0]
    assert (approx.sure, approx.uncertain) == (5, 1)


def test_neighbor_counts_with_boundary_pairs_and_copies(tiny):
    pts, params = tiny
    cells = grid.assign_cells(pts, params)
    got = {r.point_id: r.neighbors for r in neighbors.neighbor_counts(cells, params).collect()}
    assert got == NEIGHBORS


def test_far_coordinates_are_neighbours_of_their_copies_only(spark):
    rows = [(0, 1e300, 0.0), (1, 1e300, 0.0), (2, 2e300, 0.0), (3, 0.0, 0.0), (4, 0.5, 0.0), (5, -1e300, 1.7e308)]
    pts = spark.createDataFrame([(pid, 7, x, y) for pid, x, y in rows], "point_id long, dataset_id long, x double, y double")
    params = small_table(spark.createDataFrame([(7, 1.0, 1)], "dataset_id long, dist_d double, min_neighbors int"))
    cells = grid.assign_cells(pts, params)
    got = {r.point_id: r.neighbors for r in neighbors.neighbor_counts(cells, params).collect()}
    assert got == {0: 1, 1: 1, 2: 0, 3: 1, 4: 1, 5: 0}
    classes = grid.classify_cells(grid.cell_neighborhoods(grid.cell_counts(cells)), params)
    approx = grid.approx_outlier_counts(classes).collect()[0]
    assert (approx.sure, approx.uncertain) == (2, 0)


def test_pairs_within_each_once(tiny):
    pts, params = tiny
    cells = grid.assign_cells(pts, params)
    pairs = sorted((r.id_a, r.id_b) for r in neighbors.pairs_within(cells, params).collect())
    expected = sorted({(a, b) for a in range(10) for b in range(10) if a < b} & {
        (0, 1), (0, 2), (0, 3), (0, 4), (1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4), (6, 7), (8, 9)
    })
    assert pairs == expected


def test_farthest_first_order_and_radii(tiny):
    pts, params = tiny
    ks = params.select("dataset_id", params.centers_k.alias("k"))
    rows = fft.farthest_first(pts, ["dataset_id"], ks).orderBy("rank").collect()
    assert [r.point_id for r in rows] == [0, 7, 8, 5]
    assert [round(r.radius, 6) for r in rows] == [7.66942, 3.106445, 2.0, 1.0]


def test_farthest_first_distributed_path_agrees(tiny):
    pts, params = tiny
    ks = params.select("dataset_id", params.centers_k.alias("k"))
    local = [tuple(r) for r in fft.farthest_first(pts, ["dataset_id"], ks).orderBy("rank").collect()]
    loop = [tuple(r) for r in fft.farthest_first(pts, ["dataset_id"], ks, local_rows=0).orderBy("rank").collect()]
    assert local == loop


def test_nearest_center_prefers_lowest_rank_on_ties(spark):
    pts = spark.createDataFrame([(1, 1, 0.0, 0.0)], "point_id long, dataset_id long, x double, y double")
    centers = spark.createDataFrame(
        [(1, 1, 10, 1.0, 0.0), (1, 2, 11, -1.0, 0.0)], "dataset_id long, rank int, point_id long, x double, y double"
    )
    row = kcenter.nearest_center(pts, centers).collect()[0]
    assert (row.center_rank, row.dist) == (1, 1.0)
