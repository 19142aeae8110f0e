"""Clusters of dense points, and what their outliers are near to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators.density import cluster_cells
from farpoint.operators.neighbors import neighbor_pairs_of
from farpoint.plans.common import gridded
from farpoint.plans.outliers import exact_outlier_points
from farpoint.session import saved, work_dir


def density_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each usable point's role in its data set and its cluster: ``point_id, dataset_id, role, cluster_id``.

    A point with ``min_neighbors`` others within ``dist_d`` is ``core``. The rest are the exact
    outliers: ``border`` points have a core point within ``dist_d`` and join the nearest one's
    cluster (of equally near ones, that with the lowest id), ``noise`` points belong nowhere.
    A cluster has the lowest id of its core points.
    """
    cells, params = gridded(spark, root)
    folder = work_dir(spark, "density")
    outliers = saved(exact_outlier_points(cells, params).select("point_id", "dataset_id", "x", "y", "i", "j"), f"{folder}/outliers")
    core = cells.join(outliers.select("point_id"), "point_id", "left_anti")
    core = core.join(cluster_cells(core, params), ["dataset_id", "i", "j"]).select("point_id", "dataset_id", "x", "y", "i", "j", "cluster_id")

    near = neighbor_pairs_of(outliers, core, params).groupBy("outlier_id").agg(F.min(F.struct("dist", "neighbor_id")).alias("n"))
    joined = near.select("outlier_id", F.col("n.neighbor_id").alias("neighbor_id")).join(
        core.select(F.col("point_id").alias("neighbor_id"), "cluster_id"), "neighbor_id"
    ).select(F.col("outlier_id").alias("point_id"), "cluster_id")
    rest = outliers.select("point_id", "dataset_id").join(joined, "point_id", "left").select(
        "point_id", "dataset_id", F.when(F.col("cluster_id").isNull(), "noise").otherwise("border").alias("role"), "cluster_id"
    )
    return core.select("point_id", "dataset_id", F.lit("core").alias("role"), "cluster_id").unionByName(rest)
