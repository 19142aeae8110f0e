"""Physical plans: no all-pairs joins in the neighbour operators, filters and columns pushed to the scan."""

import pytest

from farpoint.plans import clustering, frequent, outliers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    outliers.exact_outliers, outliers.neighbor_counts, outliers.pairs_within, outliers.cell_neighborhoods,
    outliers.outlier_neighbors,
])
def test_no_cartesian_or_nested_loop_join(spark, sf0001, fn):
    plan = _plan(fn(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_points_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(outliers.approx_outliers(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "points.parquet" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema: ")[1]
        assert "observed_at" not in schema and "loaded_at" not in schema and "load_batch" not in schema


def test_parameter_filters_are_pushed_to_the_scan(spark, sf0001):
    plan = _plan(outliers.approx_outliers(spark, sf0001))
    sets = [line for line in plan.splitlines() if "FileScan parquet" in line and "point_sets.parquet" in line]
    assert sets and all("GreaterThan(dist_d,0.0)" in line for line in sets)


def test_redeliveries_are_dropped_by_hashing(spark, sf0001):
    plan = _plan(frequent.stream_items(spark, sf0001, frequent.stream_params(spark, sf0001)))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_nearest_center_does_not_shuffle_points(spark, sf0001):
    plan = _plan(clustering.nearest_center(spark, sf0001))
    assert "BroadcastHashJoin" in plan


def test_python_only_in_farthest_first(spark, sf0001):
    for fn in (outliers.exact_outliers, frequent.sticky_frequent_items, frequent.reservoir_sample):
        plan = _plan(fn(spark, sf0001))
        assert "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan and "BatchEvalPython" not in plan
