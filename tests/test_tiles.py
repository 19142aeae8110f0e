"""Neighbours found tile by tile: the same as by brute force, across tiles and in crowded ones, with points moved once."""

import random
from math import sqrt

import pytest

from farpoint.operators import neighbors, tiles
from farpoint.operators.grid import assign_cells
from farpoint.plans import frequent, history, outliers
from farpoint.sources.params import small_table

D, M = 1.5, 4


@pytest.fixture(scope="module")
def scattered(spark):
    # Made-up points over some 50 tiles; a lattice of halves makes copies and points at exactly D common.
    rng = random.Random(3)
    rows = [(i, i % 2, rng.randrange(-80, 80) / 2, rng.randrange(-30, 30) / 2, rng.randrange(5)) for i in range(900)]
    params = small_table(spark.createDataFrame([(0, D, M), (1, D, M)], "dataset_id long, dist_d double, min_neighbors int"))
    points = spark.createDataFrame(rows, "point_id long, dataset_id long, x double, y double, load_batch int")
    near = {a[0]: [b for b in rows if a[0] != b[0] and a[1] == b[1] and sqrt((a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2) <= D] for a in rows}
    return rows, near, assign_cells(points, params), params


@pytest.fixture(params=["whole tiles", "tiles in parts", "crowded tiles"])
def tile_rows(request, monkeypatch):
    if request.param == "tiles in parts":
        monkeypatch.setattr(tiles, "PART_ROWS", 8)
    if request.param == "crowded tiles":
        monkeypatch.setattr(tiles, "TILE_ROWS", 30)


def test_counts_and_pairs_across_tiles(scattered, tile_rows):
    rows, near, cells, params = scattered
    counts = {pid: len(found) for pid, found in near.items()}
    assert {r.point_id: r.neighbors for r in neighbors.neighbor_counts(cells, params).collect()} == counts
    few = outliers.exact_outlier_points(cells, params)
    assert {r.point_id: r.neighbors for r in few.collect()} == {pid: n for pid, n in counts.items() if n < M}
    pairs = [(r.id_a, r.id_b) for r in neighbors.pairs_within(cells, params).collect()]
    assert sorted(pairs) == sorted((pid, b[0]) for pid, found in near.items() for b in found if pid < b[0])
    of_few = [(r.outlier_id, r.neighbor_id) for r in neighbors.neighbor_pairs_of(few, cells, params).collect()]
    assert sorted(of_few) == sorted((pid, b[0]) for pid, found in near.items() for b in found if len(found) < M)


def test_spans_of_outliers_across_tiles(scattered, tile_rows):
    rows, near, cells, params = scattered
    expected = {}
    for pid, _, _, _, load in rows:
        loads = sorted(max(load, b[4]) for b in near[pid])
        cleared = loads[M - 1] if len(loads) >= M else None
        if cleared is None or cleared > load:
            expected[pid] = (load, cleared)
    assert {r.point_id: (r.since, r.cleared) for r in history.outlier_spans(cells, params).collect()} == expected


def test_distances_are_summed_block_by_block(scattered, monkeypatch):
    rows, near, cells, params = scattered
    monkeypatch.setattr(neighbors, "BLOCK_ROWS", 40)
    monkeypatch.setattr(neighbors, "DISTANCES", 25)
    found = neighbors.total_distances(outliers.exact_outlier_points(cells, params), cells).collect()
    expected = {a[0]: sum(sqrt((a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2) for b in rows if a[1] == b[1]) for a in rows if len(near[a[0]]) < M}
    assert len(found) == len(expected) and {r.point_id: r.total_dist for r in found} == pytest.approx(expected)


def _moves(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.mark.parametrize("find", [neighbors.few_neighbors, neighbors.pairs_within])
def test_points_of_large_tiles_are_not_joined_with_cells(spark, find):
    # Made-up points that all lie in one tile, more than are worked on in one piece.
    params = small_table(spark.createDataFrame([(0, 8.0, M)], "dataset_id long, dist_d double, min_neighbors int"))
    points = spark.range(120_000).selectExpr("id AS point_id", "0L AS dataset_id", "id % 400 / 10D + 10 AS x", "id div 400 / 10D + 10 AS y")
    assert _moves(find(assign_cells(points, params), params)) <= 2


@pytest.mark.parametrize("query, moves", [
    ("exact_outliers", 2),
    ("neighbor_counts", 2),
    ("pairs_within", 2),
    ("neighbor_count_histogram", 3),
    ("pair_count", 3),
    ("top_outliers", 4),
    ("outlier_summary", 5),
    ("outlier_neighbors", 4),
    ("outliers_by_cell_class", 8),
    ("outlier_bounds_check", 7),
    ("outlier_total_distance", 6),
    ("uncertain_point_resolution", 2),
])
def test_points_are_not_joined_with_cells(spark, sf0001, query, moves):
    assert _moves(getattr(outliers, query)(spark, sf0001)) <= moves


def test_runs_of_a_sampler_rank_few_draws(spark, sf0001):
    pre, streams = frequent._prefix(spark, sf0001)
    tot = frequent.fq.totals(pre, streams)
    sample = frequent.fq.reservoir(pre, streams, tot=tot)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, frequent.fq.reservoir(pre, streams).collect()))
    assert "_total" in sample._jdf.queryExecution().optimizedPlan().toString()
