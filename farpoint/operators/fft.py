"""Farthest-first traversal (Gonzalez, 1985), run for many groups at once.

FFT over a set S starts from the point with the lowest ``point_id`` and then
repeatedly adds the point farthest from its nearest chosen centre (ties to the
lowest ``point_id``), until ``k`` centres are chosen or the farthest distance is
0. Its radius is a 2-approximation of the optimal k-center radius.

Two interchangeable execution paths give identical rows:

* groups of at most ``LOCAL_GROUP_ROWS`` points (counted first) run as one
  vectorised NumPy pass per group inside ``applyInPandas``, O(N*k);
* larger groups run as a distributed loop: each round is one Spark job that
  compares every point with the newest centres and reduces it to the farthest
  point per group. Only that point (one row per group) reaches the driver, so a
  group of any size works. Points carry their distance to the nearest earlier
  centre, written anew every ``CARRY_EVERY`` rounds, so the work grows with N*k.

Output rows: the group keys, ``rank`` (1-based order of choice), ``point_id, x,
y``, ``chosen_at`` (distance to the nearest earlier centre when chosen; null for
rank 1) and ``radius`` (largest distance from a point of the group to its nearest
of the first ``rank`` centres).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.functions.geometry import dist
from farpoint.operators.joins import join_small
from farpoint.session import saved, ship_package, work_dir

#: Largest group that is traversed in one task; larger groups use the distributed loop.
LOCAL_GROUP_ROWS = 2_000_000
#: Rounds of the distributed loop after which the points' smallest distances are written.
CARRY_EVERY = 8


def _traverse(pid: np.ndarray, x: np.ndarray, y: np.ndarray, k: int):
    """FFT over arrays sorted by ``pid``. Yields (index, chosen_at, radius) per centre."""
    dx = x - x[0]
    dy = y - y[0]
    mind = np.sqrt(dx * dx + dy * dy)
    chosen = [0]
    chosen_at = [None]
    radii = []
    while True:
        j = int(np.argmax(mind))
        far = float(mind[j])
        radii.append(far)
        if len(chosen) >= k or far == 0.0:
            break
        chosen.append(j)
        chosen_at.append(far)
        dx = x - x[j]
        dy = y - y[j]
        np.minimum(mind, np.sqrt(dx * dx + dy * dy), out=mind)
    return list(zip(chosen, chosen_at, radii))


def _output_schema(points: DataFrame, keys: list[str]) -> T.StructType:
    fields = [points.schema[k] for k in keys]
    return T.StructType(
        fields
        + [
            T.StructField("rank", T.IntegerType()),
            T.StructField("point_id", T.LongType()),
            T.StructField("x", T.DoubleType()),
            T.StructField("y", T.DoubleType()),
            T.StructField("chosen_at", T.DoubleType()),
            T.StructField("radius", T.DoubleType()),
        ]
    )


def _local(points: DataFrame, keys: list[str], schema: T.StructType) -> DataFrame:
    cols = [f.name for f in schema.fields]

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("point_id", kind="stable")
        pid = pdf["point_id"].to_numpy()
        x = pdf["x"].to_numpy(dtype=np.float64)
        y = pdf["y"].to_numpy(dtype=np.float64)
        k = int(pdf["_k"].iloc[0])
        rows = []
        head = [pdf[c].iloc[0] for c in keys]
        for rank, (idx, at, radius) in enumerate(_traverse(pid, x, y, k), start=1):
            rows.append(head + [rank, int(pid[idx]), float(x[idx]), float(y[idx]), at, radius])
        return pd.DataFrame(rows, columns=cols)

    ship_package(points.sparkSession)
    return points.groupBy(*keys).applyInPandas(kernel, schema)


def _distributed(points: DataFrame, keys: list[str], ks: dict[tuple, int], schema: T.StructType) -> DataFrame:
    spark, folder, turn = points.sparkSession, work_dir(points.sparkSession, "farthest-first"), 0
    at = saved(points.select(*keys, "point_id", "x", "y", F.lit(float("inf")).alias("_m")), f"{folder}/0")
    firsts = at.groupBy(*keys).agg(F.min(F.struct("point_id", "x", "y")).alias("c")).collect()
    chosen = {tuple(r[k] for k in keys): [(r["c"]["point_id"], r["c"]["x"], r["c"]["y"], None)] for r in firsts}
    radii: dict[tuple, list] = {key: [] for key in chosen}
    active, carried = set(chosen), 0
    center_type = T.ArrayType(T.StructType([T.StructField("cx", T.DoubleType()), T.StructField("cy", T.DoubleType())]))
    center_schema = T.StructType([points.schema[k] for k in keys] + [T.StructField("cs", center_type)])
    nearest = F.aggregate("cs", F.col("_m"), lambda least, c: F.least(least, dist(F.col("x"), F.col("y"), c["cx"], c["cy"])))
    while active:
        # All groups are in the same round, so each has as many new centres.
        rows = [[*key, [(c[1], c[2]) for c in chosen[key][carried:]]] for key in active]
        near = join_small(at, spark.createDataFrame(rows, center_schema), keys).withColumn("_m", nearest)
        if turn and turn % CARRY_EVERY == 0:
            at = near = saved(near.select(at.columns), f"{folder}/{turn}")
            carried = turn + 1
        far = near.groupBy(*keys).agg(F.min(F.struct((-F.col("_m")).alias("neg"), "point_id", "x", "y")).alias("f")).collect()
        for r in far:
            key, away = tuple(r[k] for k in keys), -r["f"]["neg"]
            radii[key].append(away)
            if len(chosen[key]) >= ks[key] or away == 0.0:
                active.discard(key)
            else:
                chosen[key].append((r["f"]["point_id"], r["f"]["x"], r["f"]["y"], away))
        turn += 1
    out = [[*key, rank, *c, radius] for key, cs in chosen.items() for rank, (c, radius) in enumerate(zip(cs, radii[key], strict=True), start=1)]
    return spark.createDataFrame(out, schema)


def farthest_first(points: DataFrame, keys: list[str], k: DataFrame, local_rows: int = LOCAL_GROUP_ROWS, bounded: bool = False) -> DataFrame:
    """FFT within each group of ``points`` (``keys..., point_id, x, y``).

    ``k`` gives the number of centres per group: columns ``keys..., k``. Groups
    missing from ``k`` are skipped. ``bounded`` says that no group can have more than
    ``local_rows`` points, so they need not be counted first.
    """
    schema = _output_schema(points, keys)
    sized = points.join(k.select(*keys, F.col("k").alias("_k")), keys)
    if bounded:
        return _local(sized, keys, schema)
    groups = sized.groupBy(*keys, "_k").agg(F.count(F.lit(1)).alias("_n")).collect()
    small = [tuple(g[c] for c in keys) for g in groups if g["_n"] <= local_rows]
    large = {tuple(g[c] for c in keys): int(g["_k"]) for g in groups if g["_n"] > local_rows}
    parts = []
    if small:
        parts.append(_local(_only(sized, keys, large, keep=False), keys, schema))
    if large:
        parts.append(_distributed(_only(sized, keys, large, keep=True), keys, large, schema))
    if not parts:
        return points.sparkSession.createDataFrame([], schema)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def _only(df: DataFrame, keys: list[str], groups: dict[tuple, int], keep: bool) -> DataFrame:
    """Rows of ``df`` whose group is (``keep``) or is not in ``groups``."""
    if not groups:
        return df if not keep else df.limit(0)
    cond = None
    for key in groups:
        c = None
        for name, v in zip(keys, key):
            e = F.col(name) == F.lit(v)
            c = e if c is None else (c & e)
        cond = c if cond is None else (cond | c)
    return df.filter(cond) if keep else df.filter(~cond)
