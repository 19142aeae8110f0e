"""A table of outlier flags that is kept current as daily loads of points land.

Neighbour counts only ever grow, so a load is applied by adding what it brings: the counts of its
own points, and what earlier points gain from them. Points out of reach of the new ones are not
compared again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators.neighbors import counts_by_kind, in_reach, within_counts
from farpoint.plans.common import gridded
from farpoint.session import saved, work_dir
from farpoint.streaming.runner import fs_list

FLAGS = "point_id long, dataset_id long, neighbors long, is_outlier boolean, as_of_batch int"

#: Loads that are counted side by side when several wait; each takes a column in the counts.
LOADS_AT_ONCE = 30


def _coords(points: DataFrame, later: list[int]) -> DataFrame:
    """Distinct coordinates with their number of points, in all (``mult``) and of each of the loads ``later``."""
    return points.groupBy("dataset_id", "x", "y", "i", "j").agg(
        F.count(F.lit(1)).alias("mult"), *[F.count_if(F.col("load_batch") == load).alias(f"of_{load}") for load in later]
    )


def _gained(loads: list[int]) -> Column:
    """Per load, the neighbours that it brings a point; null where it changes nothing.

    ``held`` has the points within D of each load, the first one's together with all before it, and
    ``kind`` the place of the point's own load among ``loads``, -1 for earlier ones. A point's own
    load brings it everything loaded so far, less the point itself.
    """
    own, batches = F.col("kind"), F.array(*map(F.lit, loads))

    def of(count: Column, at: Column) -> Column:
        so_far = F.aggregate(F.slice("held", 1, at + 1), F.lit(0).cast("long"), lambda total, n: total + n)
        gained = F.when(own == at, so_far - 1).when((own < at) & (count > 0), count)
        return F.struct(F.get(batches, at).cast("int").alias("load"), gained.alias("gained"))

    return F.transform("held", of)


def load_gains(near: DataFrame, params: DataFrame, loads: list[int]) -> DataFrame:
    """What each of ``loads`` adds to neighbour counts: ``point_id, dataset_id, load, gained``.

    ``near`` are gridded points with ``load_batch``, those of ``loads`` and the earlier ones in their
    reach; ``loads`` are in order. A row stands for a new point, or for an earlier one that gained neighbours. New
    points are counted against all loaded so far, earlier ones against the new only.
    """
    later, is_new = loads[1:], F.col("load_batch") >= loads[0]
    kind = (F.array_position(F.array(*map(F.lit, loads)), F.col("load_batch")) - 1).cast("int")
    names = tuple(f"of_{load}" for load in later)
    rest = sum((F.col(f"within_{name}") for name in names), F.lit(0).cast("long"))
    held = F.array((F.col("within") - rest).alias("c"), *[F.col(f"within_{name}") for name in names])

    def counted(points: DataFrame, others: DataFrame) -> DataFrame:
        points = points.withColumn("kind", kind)
        counts, crowded = counts_by_kind(points, others.withColumn("kind", F.greatest(kind, F.lit(0))), params, len(loads))
        if crowded is not None:
            coords = crowded.select("dataset_id", "x", "y", "i", "j").distinct()
            joined = within_counts(coords, _coords(others, later), params, extra=names).select("dataset_id", "x", "y", held.alias("held"))
            counts = counts.unionByName(crowded.join(joined, ["dataset_id", "x", "y"]).select("point_id", "dataset_id", "kind", "held"))
        return counts.select("point_id", "dataset_id", F.inline(_gained(loads))).filter("gained IS NOT NULL")

    gains = counted(near.filter(is_new), near)
    earlier = near.filter(~is_new)
    return gains if earlier.isEmpty() else gains.unionByName(counted(earlier, near.filter(is_new)))


def flag_versions(spark: SparkSession, out: str) -> dict[int, str]:
    """The whole versions of the table under ``out``, by the last load that each holds."""
    names = [name for name in fs_list(spark, out) if name.startswith("after-")]
    return {int(name.split("-")[1]): f"{out}/{name}/flags" for name in sorted(names) if "_SUCCESS" in fs_list(spark, f"{out}/{name}/flags")}


def merge_loads(cells: DataFrame, params: DataFrame, out: str, at_once: int = LOADS_AT_ONCE) -> DataFrame:
    """Applies the loads that the table under ``out`` does not hold yet, in order; returns the table.

    Every step writes a folder ``after-<load>-...`` with ``changes`` (what each load added to which
    point) and ``flags``, the table after them. Versions are never changed: a step that was stopped
    is done again from the last whole version, and a run without new loads writes nothing. Old
    versions stay until you delete them. Up to ``at_once`` waiting loads share a step. Points without
    a ``load_batch``, or added to a load after it was applied, are not taken up; the parameters of
    a data set must stay as they are for as long as ``out`` is in use.
    """
    spark, versions = cells.sparkSession, flag_versions(cells.sparkSession, out)
    last = max(versions, default=None)
    flags = spark.read.schema(FLAGS).parquet(versions[last]) if versions else spark.createDataFrame([], FLAGS)
    waiting = cells.filter(F.col("load_batch").isNotNull() if last is None else F.col("load_batch") > last)
    loads = sorted(r["load_batch"] for r in waiting.select("load_batch").distinct().collect())
    limits = params.select("dataset_id", F.col("min_neighbors").alias("least"))
    for start in range(0, len(loads), at_once):
        step = loads[start : start + at_once]
        folder = f"{out}/after-{step[-1]:010d}-{uuid.uuid4().hex[:12]}"
        held = cells.filter(F.col("load_batch") <= step[-1])
        near = in_reach(held, held.filter(F.col("load_batch") >= step[0]).select("dataset_id", "i", "j").distinct()).persist()
        try:
            changes = saved(load_gains(near, params, step), f"{folder}/changes")
        finally:
            near.unpersist()
        rows = flags.select("point_id", "dataset_id", "neighbors", "as_of_batch").unionByName(
            changes.select("point_id", "dataset_id", F.col("gained").alias("neighbors"), F.col("load").alias("as_of_batch"))
        )
        merged = rows.groupBy("point_id", "dataset_id").agg(F.sum("neighbors").alias("neighbors"), F.max("as_of_batch").alias("as_of_batch"))
        flags = saved(
            merged.join(limits, "dataset_id").select(
                "point_id", "dataset_id", "neighbors", (F.col("neighbors") < F.col("least")).alias("is_outlier"), "as_of_batch"
            ),
            f"{folder}/flags",
        )
    return flags


def outlier_flags_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every usable point with its neighbours, outlier flag and the last load that changed them, kept under ``out``."""
    cells, params = gridded(spark, root, extra=("load_batch",))
    return merge_loads(cells, params, out or work_dir(spark, "outlier-flags"))


OUTLIER_FLAGS_MERGE_SQL = """
WITH up AS (
  SELECT p.point_id, p.dataset_id, p.x, p.y, p.load_batch, s.dist_d AS d, s.min_neighbors AS m
  FROM points p JOIN point_sets s USING (dataset_id)
  WHERE isfinite(s.dist_d) AND s.dist_d > 0 AND s.min_neighbors >= 0 AND isfinite(p.x) AND isfinite(p.y)
)
SELECT a.point_id, a.dataset_id, count(b.point_id) AS neighbors, count(b.point_id) < a.m AS is_outlier,
       CAST(greatest(a.load_batch, coalesce(max(b.load_batch), a.load_batch)) AS INTEGER) AS as_of_batch
FROM up a LEFT JOIN up b
  ON a.dataset_id = b.dataset_id AND a.point_id <> b.point_id
 AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= a.d
GROUP BY a.point_id, a.dataset_id, a.m, a.load_batch"""
