"""Join, ranking and top-k building blocks that stay distributed under skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.session import shuffle_partitions

#: Largest row count that is broadcast; a larger side is shuffled instead.
BROADCAST_ROWS = 2_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``small`` to ``big``, broadcasting it only after its size is checked.

    Parameter tables and centre lists are small by nature, but their size is
    counted rather than assumed; beyond ``max_rows`` the join shuffles (with AQE
    splitting skewed partitions) instead of shipping the side to every task.
    """
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: Column, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows per group in ``order``, with a 1-based ``rank``.

    Two phases, so no group lands whole in one task: rows are first ranked within
    (group, hash bucket) and cut to ``k``, then ranked again within the group over
    at most ``buckets * k`` survivors. ``k`` may differ per group (a column).
    """
    buckets = shuffle_partitions(df.sparkSession)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    w1 = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    first = (
        df.withColumn("_bucket", salt)
        .withColumn("_r1", F.row_number().over(w1))
        .filter(F.col("_r1") <= k)
        .drop("_bucket", "_r1")
    )
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return first.withColumn(rank, F.row_number().over(w2)).filter(F.col(rank) <= k)


def number_rows(
    df: DataFrame, keys: list[str], order: str, out: str = "pos", rows_per_slice: int = 1_000_000, limits: DataFrame | None = None
) -> DataFrame:
    """1-based position of each row within its group, by a unique integer ``order`` column.

    A distributed numbering that is a pure function of the data: each group's
    ``order`` range is cut into equal-width slices sized to hold about
    ``rows_per_slice`` rows, rows are numbered within their slice, and slice
    offsets come from a running sum over the small table of slice counts. A hot
    group spreads over many slices (tasks); reruns and recomputed partitions give
    the same numbers. Meant for few groups (streams, a stream's frequent items):
    the per-group and per-slice tables are broadcast.

    With ``limits`` (a small table of ``keys..., limit``), slices that start
    beyond their group's limit are dropped before any sorting, so taking the
    first n rows of a long group sorts only about n rows.
    """
    sliced, offsets = _slices(df, keys, order, rows_per_slice)
    if limits is not None:
        offsets = offsets.join(F.broadcast(limits), keys).filter(F.col("_off") < F.col("limit")).drop("limit")
    return _numbered(sliced, offsets, keys, order).withColumnRenamed("_pos", out)


def nth_values(df: DataFrame, keys: list[str], order: str, limits: DataFrame, rows_per_slice: int = 1_000_000) -> DataFrame:
    """The value of a unique integer ``order`` column at each group's ``limit``-th row: ``keys..., nth``.

    Groups with fewer rows are left out. Slices are counted as in ``number_rows``, and only the one
    slice per group in which the limit falls is sorted, so all rows up to it can be had by a filter.
    """
    sliced, offsets = _slices(df.select(*keys, order), keys, order, rows_per_slice)
    last = offsets.join(F.broadcast(limits), keys).filter((F.col("_off") < F.col("limit")) & (F.col("limit") <= F.col("_off") + F.col("_c")))
    found = _numbered(sliced, last, keys, order, "limit").filter(F.col("_pos") == F.col("limit"))
    return found.select(*keys, F.col(order).alias("nth"))


def _slices(df: DataFrame, keys: list[str], order: str, rows_per_slice: int) -> tuple[DataFrame, DataFrame]:
    """Rows with their slice ``_s``, and per slice its rows ``_c`` and the group's rows before it, ``_off``."""
    stats = df.groupBy(*keys).agg(
        F.min(order).alias("_lo"), F.max(order).alias("_hi"), F.count(F.lit(1)).alias("_n")
    )
    slices = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(float(rows_per_slice))))
    stats = stats.select(
        *keys, "_lo", F.greatest(F.lit(1), F.ceil((F.col("_hi") - F.col("_lo") + 1) / slices)).cast("long").alias("_w")
    )
    sliced = df.join(F.broadcast(stats), keys).withColumn("_s", F.expr(f"({order} - _lo) div _w")).drop("_lo", "_w")
    counts = sliced.groupBy(*keys, "_s").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    return sliced, counts.select(*keys, "_s", "_c", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))


def _numbered(sliced: DataFrame, offsets: DataFrame, keys: list[str], order: str, *extra: str) -> DataFrame:
    """Rows of the slices in ``offsets`` with their position ``_pos`` in the group, and ``extra`` columns of ``offsets``."""
    within = Window.partitionBy(*keys, "_s").orderBy(order)
    rows = sliced.join(F.broadcast(offsets.select(*keys, "_s", "_off", *extra)), [*keys, "_s"])
    return rows.withColumn("_pos", (F.col("_off") + F.row_number().over(within)).cast("long")).drop("_s", "_off")
