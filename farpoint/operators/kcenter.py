"""Two-round k-center (coreset then FFT) and assignment of points to centres.

Round one runs farthest-first traversal within each of ``L`` parts of a data set
(``part = point_id mod L``), giving at most ``k*L`` points; round two runs it
over that coreset. The result is a 4-approximation of the optimal radius
(Malkomes et al., 2015) and round two touches only ``k*L`` rows per data set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.geometry import dist
from farpoint.operators.fft import LOCAL_GROUP_ROWS, farthest_first
from farpoint.operators.joins import join_small


def with_parts(points: DataFrame, params: DataFrame) -> DataFrame:
    """Adds ``part = point_id mod partitions_l`` (non-negative) to ``dataset_id, point_id, x, y``."""
    l = params.select("dataset_id", F.col("partitions_l").alias("_l"))
    return points.join(l, "dataset_id").withColumn("part", F.pmod(F.col("point_id"), F.col("_l")).cast("int")).drop("_l")


def coreset(points: DataFrame, params: DataFrame) -> DataFrame:
    """Round one: FFT with ``centers_k`` within each part of each data set."""
    parted = with_parts(points, params).select("dataset_id", "part", "point_id", "x", "y")
    ks = params.select("dataset_id", F.col("centers_k").alias("k"))
    k_per_part = parted.select("dataset_id", "part").distinct().join(ks, "dataset_id")
    return farthest_first(parted, ["dataset_id", "part"], k_per_part)


def two_round_centers(points: DataFrame, params: DataFrame) -> DataFrame:
    """Round two: FFT with ``centers_k`` over the coreset of each data set.

    A coreset has at most ``centers_k * partitions_l`` points. Where the parameters show that
    it fits one task, it isn't counted, which would run round one twice.
    """
    core = coreset(points, params).select("dataset_id", "point_id", "x", "y")
    ks = params.select("dataset_id", F.col("centers_k").alias("k"))
    most = params.agg(F.max(F.col("centers_k").cast("double") * F.col("partitions_l"))).first()[0] or 0
    return farthest_first(core, ["dataset_id"], ks, bounded=most <= LOCAL_GROUP_ROWS)


def sequential_centers(points: DataFrame, params: DataFrame) -> DataFrame:
    """FFT with ``centers_k`` over each whole data set."""
    ks = params.select("dataset_id", F.col("centers_k").alias("k"))
    return farthest_first(points.select("dataset_id", "point_id", "x", "y"), ["dataset_id"], ks)


def center_lists(centers: DataFrame) -> DataFrame:
    """One row per data set with its centres as an array of ``(rank, x, y)``, sorted by rank."""
    return centers.groupBy("dataset_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank").alias("r"), F.col("x").alias("cx"), F.col("y").alias("cy")))).alias("cs")
    )


def nearest_center(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Each point's nearest centre (lowest rank on ties) and the distance to it.

    Centres are gathered into one array per data set (at most ``k`` entries) and
    broadcast once their row count is checked, so points are never shuffled.
    Returns the point columns plus ``center_rank, dist``.
    """
    lists = center_lists(centers)
    best = F.array_min(
        F.transform("cs", lambda c: F.struct(dist(F.col("x"), F.col("y"), c["cx"], c["cy"]).alias("d"), c["r"].alias("r")))
    )
    return (
        join_small(points, lists, "dataset_id")
        .withColumn("_b", best)
        .withColumn("center_rank", F.col("_b.r").cast("int"))
        .withColumn("dist", F.col("_b.d"))
        .drop("_b", "cs")
    )


def radius(assigned: DataFrame) -> DataFrame:
    """Per data set: the largest distance from a point to its nearest centre."""
    return assigned.groupBy("dataset_id").agg(F.max("dist").alias("radius"))
