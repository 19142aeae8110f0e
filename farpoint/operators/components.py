"""Connected components of a graph given by its links, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.session import saved, work_dir

LINKS = "node bigint, component bigint"


def _to_least(links: DataFrame) -> DataFrame:
    """Links every node's larger neighbours, and in turn all its smaller ones, to the least of them.

    Two steps that keep components as they are and shorten the way to their least node: paths
    of any length need about as many repeats as their length has binary digits.
    """
    both = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
    least = both.groupBy("node").agg(F.min("component").alias("_least"))
    up = both.filter(F.col("component") > F.col("node")).join(least, "node").select(
        F.col("component").alias("node"), F.least("_least", "node").alias("component")
    ).distinct()
    least = up.groupBy("node").agg(F.min("component").alias("_least"))
    down = up.join(least, "node").filter(F.col("component") != F.col("_least")).select(F.col("component").alias("node"), F.col("_least").alias("component"))
    return down.unionByName(least.withColumnRenamed("_least", "component")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The least node of each linked node's component: ``node, component``, without the least nodes themselves.

    ``links`` holds two bigint columns, one pair of linked nodes per row, in any order and number.
    Each repeat is written to the shared working folder, so that a lost executor costs one repeat.
    The work ends when a repeat changes nothing, told by the number of links and a sum over their hashes.
    """
    a, b = links.columns
    folder = work_dir(links.sparkSession, "components")
    at = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).filter("node != component").distinct()
    at, before, turn = saved(at, f"{folder}/0"), None, 0
    while True:
        state = at.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return at
        before, turn = state, turn + 1
        at = saved(_to_least(at), f"{folder}/{turn}")
