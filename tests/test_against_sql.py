"""Every query against the SQL that states its result naively, on the smallest tables and the odd ones."""

import pytest

from farpoint.plans import clustering, frequent, history, jobs, merge, outliers, quality
from farpoint.streaming import cells as streaming_cells
from farpoint.streaming import items as streaming_items
from farpoint.streaming import periods
from oracle import diff, duck

POINT_QUERIES = [
    "pairs_within", "pair_count", "neighbor_counts", "neighbor_count_histogram", "exact_outliers", "top_outliers",
    "outlier_total_distance", "outlier_summary", "outlier_neighbors", "point_cells", "cell_counts",
    "cell_neighborhoods", "cell_classes", "approx_outliers", "smallest_cells", "neighbor_count_bounds",
    "outliers_by_cell_class", "outlier_bounds_check", "uncertain_point_resolution",
]
CLUSTER_QUERIES = [
    "farthest_first_centers", "fft_radius_curve", "kcenter_coreset", "kcenter_centers", "nearest_center",
    "clustering_radius", "cluster_sizes", "kcenter_separation", "kcenter_coreset_quality", "kcenter_outliers",
    "novelty_by_kcenter",
]
ITEM_QUERIES = [
    "stream_prefix", "item_counts", "exact_frequent_items", "top_items", "reservoir_sample",
    "reservoir_frequent_items", "sticky_sample", "sticky_frequent_items", "sticky_estimate_errors",
    "frequent_items_summary", "sampler_accuracy",
]
QUALITY_QUERIES = [
    "validate_point_set_params", "validate_stream_params", "point_set_profile", "duplicate_points",
    "duplicate_deliveries", "stream_batch_profile", "rejected_item_lines", "rejected_point_lines", "ingest_point_files",
]
JOB_QUERIES = ["outlier_detection_job", "kcenter_outlier_job", "raw_file_outlier_job"]
STREAM_QUERIES = [
    (streaming_items, "ingest_item_stream"), (streaming_items, "streaming_item_counts"),
    (streaming_items, "streaming_reservoir"), (streaming_items, "streaming_sticky"),
    (streaming_items, "frequent_items_stream_job"), (streaming_cells, "streaming_cell_counts"),
    (streaming_cells, "streaming_approx_outliers"), (periods, "hourly_frequent_items"),
]

CASES = (
    [(outliers, n) for n in POINT_QUERIES]
    + [(clustering, n) for n in CLUSTER_QUERIES]
    + [(frequent, n) for n in ITEM_QUERIES]
    + [(quality, n) for n in QUALITY_QUERIES]
    + [(jobs, n) for n in JOB_QUERIES]
    + STREAM_QUERIES
    + [(merge, "outlier_flags_merge"), (history, "outlier_load_history")]
)


def _check(spark, root, module, name):
    got = getattr(module, name)(spark, root)
    problems = diff(got, duck(root), getattr(module, name.upper() + "_SQL"))
    assert not problems, problems


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_smallest_tables(spark, sf0001, module, name):
    _check(spark, sf0001, module, name)


ODD_CASES = [
    (outliers, "exact_outliers"), (outliers, "approx_outliers"), (outliers, "neighbor_counts"),
    (outliers, "top_outliers"), (clustering, "kcenter_centers"), (clustering, "farthest_first_centers"),
    (frequent, "item_counts"), (frequent, "reservoir_sample"), (frequent, "sticky_sample"),
    (frequent, "stream_prefix"),
] + [(quality, n) for n in QUALITY_QUERIES] + [(streaming_items, "ingest_item_stream")]


@pytest.mark.parametrize("module,name", ODD_CASES, ids=[n for _, n in ODD_CASES])
def test_odd_tables(spark, odd, module, name):
    _check(spark, odd, module, name)
