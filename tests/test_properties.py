"""Random point sets against brute force: exact counts, the grid sandwich and FFT laws."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farpoint.operators import fft, grid, kcenter, neighbors, tiles
from farpoint.plans import outliers
from farpoint.sources.params import small_table

coords = st.lists(
    st.tuples(
        st.sampled_from([0, 1, 2]),
        st.floats(-5, 5, allow_nan=False, allow_infinity=False),
        st.floats(-5, 5, allow_nan=False, allow_infinity=False),
    ),
    min_size=1,
    max_size=40,
)


def _frames(spark, rows, d, m, k=3, l=2):
    # Snapping to a coarse lattice makes copies and exact-D distances common.
    pts = [(i, ds, round(x * 4) / 4, round(y * 4) / 4) for i, (ds, x, y) in enumerate(rows)]
    df = spark.createDataFrame(pts, "point_id long, dataset_id long, x double, y double")
    params = small_table(
        spark.createDataFrame(
            [(ds, d, m, 5, k, l) for ds in (0, 1, 2)],
            "dataset_id long, dist_d double, min_neighbors int, top_k int, centers_k int, partitions_l int",
        )
    )
    return pts, df, params


def _brute(pts, d):
    out = {}
    for pid, ds, x, y in pts:
        out[pid] = sum(
            1 for qid, qds, qx, qy in pts if qds == ds and qid != pid and np.sqrt((x - qx) * (x - qx) + (y - qy) * (y - qy)) <= d
        )
    return out


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=coords, d=st.sampled_from([0.25, 0.5, 1.0, 2.5]), m=st.integers(0, 4))
def test_exact_counts_and_sandwich(spark, rows, d, m):
    pts, df, params = _frames(spark, rows, d, m)
    cells = grid.assign_cells(df, params)
    got = {r.point_id: r.neighbors for r in neighbors.neighbor_counts(cells, params).collect()}
    want = _brute(pts, d)
    assert got == want
    pairs = neighbors.pairs_within(cells, params).count()
    assert pairs * 2 == sum(want.values())
    classes = grid.classify_cells(grid.cell_neighborhoods(grid.cell_counts(cells)), params)
    approx = {r.dataset_id: (r.sure, r.uncertain) for r in grid.approx_outlier_counts(classes).collect()}
    exact = {}
    for pid, ds, _, _ in pts:
        exact[ds] = exact.get(ds, 0) + (1 if want[pid] < m else 0)
    for ds, (sure, unc) in approx.items():
        assert sure <= exact.get(ds, 0) <= sure + unc


@SETTINGS
@given(rows=coords)
def test_fft_radius_never_grows_and_paths_agree(spark, rows):
    pts, df, params = _frames(spark, rows, 1.0, 1, k=5, l=1)
    ks = params.select("dataset_id", params.centers_k.alias("k"))
    local = fft.farthest_first(df, ["dataset_id"], ks).orderBy("dataset_id", "rank").collect()
    loop = fft.farthest_first(df, ["dataset_id"], ks, local_rows=0).orderBy("dataset_id", "rank").collect()
    assert [tuple(r) for r in local] == [tuple(r) for r in loop]
    by_ds = {}
    for r in local:
        by_ds.setdefault(r.dataset_id, []).append(r)
    for rs in by_ds.values():
        radii = [r.radius for r in rs]
        assert all(a >= b for a, b in zip(radii, radii[1:]))
        assert rs[0].point_id == min(p[0] for p in pts if p[1] == rs[0].dataset_id)
    two = kcenter.two_round_centers(df, params).orderBy("dataset_id", "rank").collect()
    seq = kcenter.sequential_centers(df, params).orderBy("dataset_id", "rank").collect()
    assert [r.point_id for r in two] == [r.point_id for r in seq]


@SETTINGS
@given(rows=coords, d=st.sampled_from([0.5, 1.0, 2.5]), m=st.integers(0, 6))
def test_refined_cells_give_the_same_counts(spark, rows, d, m, monkeypatch_refine):
    pts, df, params = _frames(spark, rows, d, m)
    cells = grid.assign_cells(df, params)
    got = {r.point_id: r.neighbors for r in neighbors.neighbor_counts(cells, params).collect()}
    assert got == _brute(pts, d)
    outl = {r.point_id for r in outliers.exact_outlier_points(cells, params).collect()}
    assert outl == {pid for pid, n in _brute(pts, d).items() if n < m}


@pytest.fixture(scope="module")
def monkeypatch_refine():
    """Joins every tile by its cells and refines every straddled cell, however small, so the sub-box path runs on tiny inputs."""
    saved, tile_rows = neighbors.REFINE_ABOVE, tiles.TILE_ROWS
    neighbors.REFINE_ABOVE = tiles.TILE_ROWS = 0
    yield
    neighbors.REFINE_ABOVE, tiles.TILE_ROWS = saved, tile_rows
