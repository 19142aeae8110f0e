"""Frequent items of integer streams: exact counts, reservoir and sticky sampling.

All operators work on many streams at once. The input is the typed stream
``stream_id, seq, item`` (one row per arrival, ``seq`` increasing with arrival)
and a stream parameter table ``stream_id, n_items, phi, epsilon, delta``.

Randomness comes from ``u(seed, seq)`` (see ``farpoint.functions.draws``), a
function of the arrival, so a sample does not depend on partitioning or on how a
stream was cut into micro-batches, and a rerun gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.draws import uniform
from farpoint.functions.parse import item_of, item_reason
from farpoint.operators.joins import join_small, nth_values, number_rows, top_k_per_group

#: Default seeds of the two samplers; they differ so their draws are independent.
RESERVOIR_SEED = 42
STICKY_SEED = 43


def arrivals_once(arrivals: DataFrame) -> DataFrame:
    """One row per arrival: rows with equal ``seq`` are redeliveries of the same line."""
    return arrivals.dropDuplicates(["seq"])


def typed_items(arrivals: DataFrame) -> DataFrame:
    """Arrivals whose line is a 64-bit integer item, with ``item`` added."""
    return arrivals.withColumn("item", item_of(F.col("line"))).filter(F.col("item").isNotNull())


def rejected_lines(arrivals: DataFrame) -> DataFrame:
    """Arrivals whose line is not an item: ``seq, stream_id, line, reason``."""
    return arrivals.withColumn("reason", item_reason(F.col("line"))).filter(F.col("reason").isNotNull()).select(
        "seq", "stream_id", "line", "reason"
    )


def sample_size(phi: Column) -> Column:
    """``m = ceil(1/phi)``, the reservoir size that can hold every item of share >= phi."""
    return F.ceil(F.lit(1.0) / phi).cast("long")


def sticky_rate(streams: DataFrame) -> Column:
    """``p = min(1, ln(1/delta) / epsilon / n_items)``: admission probability per occurrence."""
    return F.least(F.lit(1.0), F.log(F.lit(1.0) / F.col("delta")) / F.col("epsilon") / F.col("n_items"))


def prefix(items: DataFrame, streams: DataFrame) -> DataFrame:
    """The first ``n_items`` items of each stream by ``seq``, with 1-based ``pos``.

    Positions come from a distributed numbering (range partitioning plus slice
    offsets), so a long stream is split over many tasks.
    """
    n = streams.select("stream_id", "n_items")
    numbered = number_rows(
        items.select("stream_id", "seq", "item"), ["stream_id"], "seq", "pos", limits=n.withColumnRenamed("n_items", "limit")
    )
    return numbered.join(n, "stream_id").filter(F.col("pos") <= F.col("n_items")).drop("n_items")


def first_items(items: DataFrame, streams: DataFrame) -> DataFrame:
    """The rows of ``prefix`` without their positions: a filter by each stream's last ``seq``, so the stream is not sorted.

    The table of last numbers has at most one row per stream, as ``streams`` has.
    """
    n = streams.select("stream_id", F.col("n_items").alias("limit"))
    ends = n.join(nth_values(items, ["stream_id"], "seq", n), "stream_id", "left").select("stream_id", "nth")
    return (
        items.select("stream_id", "seq", "item").join(F.broadcast(ends), "stream_id")
        .filter(F.col("nth").isNull() | (F.col("seq") <= F.col("nth"))).drop("nth")
    )


def totals(pre: DataFrame, streams: DataFrame) -> DataFrame:
    """Per stream: ``total`` prefix length (0 for a stream with no items) and its parameters."""
    counted = pre.groupBy("stream_id").agg(F.count(F.lit(1)).alias("total"))
    return streams.join(counted, "stream_id", "left").withColumn("total", F.coalesce("total", F.lit(0)).cast("long"))


def item_counts(pre: DataFrame) -> DataFrame:
    """Exact occurrences of each item in the prefix: ``stream_id, item, cnt``."""
    return pre.groupBy("stream_id", "item").agg(F.count(F.lit(1)).alias("cnt"))


def is_frequent(cnt: Column, total: Column, phi: Column) -> Column:
    """``cnt / total >= phi``, compared as doubles."""
    return cnt.cast("double") / total.cast("double") >= phi


def labelled_counts(counts: DataFrame, tot: DataFrame) -> DataFrame:
    """Counts with ``share`` and ``frequent`` (share >= phi) per item."""
    t = tot.select("stream_id", "total", "phi")
    return counts.join(t, "stream_id").withColumn("share", F.col("cnt").cast("double") / F.col("total").cast("double")).withColumn(
        "frequent", is_frequent(F.col("cnt"), F.col("total"), F.col("phi"))
    )


def top_items(counts: DataFrame, streams: DataFrame) -> DataFrame:
    """The ``ceil(1/phi)`` most frequent items per stream (ties to the lower item)."""
    m = streams.select("stream_id", sample_size(F.col("phi")).alias("_m"))
    ranked = top_k_per_group(counts.join(m, "stream_id"), ["stream_id"], [F.col("cnt").desc(), F.col("item")], F.col("_m"))
    return ranked.select("stream_id", F.col("rank").cast("int"), "item", "cnt")


def reservoir(
    pre: DataFrame, streams: DataFrame, seed: Column | int = RESERVOIR_SEED, keys: tuple[str, ...] = (), tot: DataFrame | None = None
) -> DataFrame:
    """A uniform sample of ``m = ceil(1/phi)`` prefix positions per stream, without replacement.

    Keeping the ``m`` positions with the smallest draw ``u(seed, seq)`` gives every
    m-subset the same chance, as Algorithm R does, and is mergeable: the sample of
    a union is the ``m`` smallest of the parts' samples. ``keys`` adds grouping
    columns already on ``pre`` (such as a run number carrying its own seed).

    With ``tot`` (``totals`` of the prefixes), draws that are far too large for the sample are left out
    before rows are ranked. Fewer than ``m`` draws fall below the bound with a chance under 1e-20.
    """
    m = streams.select("stream_id", sample_size(F.col("phi")).alias("_m"))
    drawn = pre.join(m, "stream_id").withColumn("_u", uniform(seed, F.col("seq")))
    if tot is not None:
        bound = (F.col("_m") + 12 * F.sqrt("_m") + 100) / F.col("_total")
        drawn = drawn.join(F.broadcast(tot.select("stream_id", F.col("total").alias("_total"))), "stream_id").filter(F.col("_u") < bound).drop("_total")
    kept = top_k_per_group(drawn, ["stream_id", *keys], [F.col("_u"), F.col("seq")], F.col("_m"), rank="_r")
    return kept.select(*keys, "stream_id", "seq", "item")


def occurrence_index(pre: DataFrame) -> DataFrame:
    """Each prefix occurrence with its 1-based index ``occ`` among its item's occurrences."""
    return number_rows(pre.select("stream_id", "item", "seq"), ["stream_id", "item"], "seq", "occ")


def sticky_admissions(pre: DataFrame, streams: DataFrame, seed: Column | int = STICKY_SEED, keys: tuple[str, ...] = ()) -> DataFrame:
    """First admitted occurrence of each item: ``stream_id, item, adm`` (its ``seq``).

    An untracked item is admitted at an occurrence with probability ``p``; the
    first occurrence whose draw ``u(seed, seq) < p`` is its admission, whatever
    the order rows are processed in.
    """
    p = streams.select("stream_id", sticky_rate(streams).alias("_p"))
    return (
        pre.join(p, "stream_id")
        .filter(uniform(seed, F.col("seq")) < F.col("_p"))
        .groupBy(*keys, "stream_id", "item")
        .agg(F.min("seq").alias("adm"))
    )


def sticky_table(pre: DataFrame, streams: DataFrame, seed: Column | int = STICKY_SEED) -> DataFrame:
    """Tracked items with ``est_cnt``: their occurrences from admission on.

    The admission table holds about ``ln(1/delta)/epsilon`` items per stream,
    whatever the stream length; it is broadcast after a size check and the
    counting is combined map-side, so a hot item never meets one task.
    """
    adm = sticky_admissions(pre, streams, seed).persist()
    return (
        join_small(pre.select("stream_id", "item", "seq"), adm, ["stream_id", "item"])
        .filter(F.col("seq") >= F.col("adm"))
        .groupBy("stream_id", "item")
        .agg(F.count(F.lit(1)).alias("est_cnt"))
    )


def sticky_frequent(sticky: DataFrame, tot: DataFrame) -> DataFrame:
    """Tracked items with ``est_cnt >= (phi - epsilon) * total``."""
    t = tot.select("stream_id", "total", "phi", "epsilon")
    return sticky.join(t, "stream_id").filter(
        F.col("est_cnt").cast("double") >= (F.col("phi") - F.col("epsilon")) * F.col("total").cast("double")
    )


def label(df: DataFrame, counts: DataFrame, tot: DataFrame) -> DataFrame:
    """Adds ``label``: '+' when the item's prefix share is at least phi, else '-'."""
    lab = labelled_counts(counts, tot).select("stream_id", "item", "frequent")
    return df.join(lab, ["stream_id", "item"], "left").withColumn(
        "label", F.when(F.coalesce("frequent", F.lit(False)), F.lit("+")).otherwise(F.lit("-"))
    ).drop("frequent")

