"""Streaming frequent items: ingest, running histogram, reservoir and sticky state.

Input may be cut into micro-batches (epochs) in any way and come in any order. A
redelivery repeats its original's ``seq``, so it is recognised however late it comes.

The running state of a stream is its prefix: its first ``n_items`` items by ``seq`` among
those received so far, kept as a table ``prefix/epoch=e``. Its size is bounded by the
streams' parameters, not by their length. Each epoch merges its items into it; once a
stream has ``n_items`` items, later arrivals are skipped before any other work. The
histogram and both samples are functions of the prefix, with the same draws as the batch
operators, so they equal the batch results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators import frequent as fq
from farpoint.operators.joins import join_small
from farpoint.plans import frequent as batch
from farpoint.session import shuffle_partitions, work_dir
from farpoint.sources.tables import stream_table
from farpoint.streaming.runner import commit, committed_epochs, run_to_end

def new_arrivals(df: DataFrame, out: str, epoch: int) -> DataFrame:
    """The arrivals of an epoch that no earlier epoch saw, noted in ``seen/epoch=e``; ``df`` has each once and is persisted."""
    spark = df.sparkSession
    low, high = df.agg(F.min("batch_id"), F.max("batch_id")).first()
    earlier = [f"{out}/seen/epoch={e}" for e in committed_epochs(spark, out) if e < epoch]
    new = df
    if earlier and low is not None:
        seen = spark.read.schema("seq long, batch_id long").parquet(*earlier).filter(F.col("batch_id").between(low, high))
        new = df.join(seen.select("seq"), "seq", "left_anti")
    new.select("seq", "batch_id").write.mode("overwrite").parquet(f"{out}/seen/epoch={epoch}")
    return new


def ingest_item_stream(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lands typed items once per arrival and quarantines other lines; returns the landed items.

    Writes ``items/epoch=e`` (seq, stream_id, batch_id, received_at, item) and
    ``rejected/epoch=e`` (seq, stream_id, line, reason) per micro-batch, and the arrivals
    seen in ``seen/epoch=e``. A redelivery has its original's ``batch_id``, so only earlier
    arrivals of the batch numbers at hand are read to find it.
    """
    out = out or work_dir(spark, "ingest-items")

    def handle(df: DataFrame, epoch: int) -> None:
        df = fq.arrivals_once(df).persist()
        try:
            new = new_arrivals(df, out, epoch)
            fq.typed_items(new).select("seq", "stream_id", "batch_id", "received_at", "item").write.mode("overwrite").parquet(
                f"{out}/items/epoch={epoch}"
            )
            fq.rejected_lines(new).write.mode("overwrite").parquet(f"{out}/rejected/epoch={epoch}")
            commit(spark, out, epoch)
        finally:
            df.unpersist()

    run_to_end(stream_table(spark, root, "item_arrivals", max_files_per_trigger), handle, f"{out}/_checkpoint")
    return read_epochs(spark, out, "items", "seq long, stream_id long, batch_id long, received_at timestamp_ntz, item long")


def read_epochs(spark: SparkSession, out: str, name: str, schema: str, before: int | None = None) -> DataFrame:
    """Union of a per-epoch table over committed epochs, or those earlier than ``before`` (empty with ``schema`` when none)."""
    epochs = [e for e in committed_epochs(spark, out) if before is None or e < before]
    if not epochs:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*[f"{out}/{name}/epoch={e}" for e in epochs])


PREFIX = "stream_id long, seq long, item long"
#: Items that one task merges into the prefixes, on average.
TASK_ROWS = 500_000


class PrefixState:
    """``foreachBatch`` handler that merges each epoch into the streams' prefixes."""

    def __init__(self, spark: SparkSession, out: str, streams: DataFrame):
        self.spark = spark
        self.out = out
        self.streams = streams

    def __call__(self, df: DataFrame, epoch: int) -> None:
        before = final_prefix(self.spark, self.out, epoch)
        limits = self.streams.select("stream_id", "n_items")
        held = before.groupBy("stream_id").agg(F.count(F.lit(1)).alias("_held"), F.max("seq").alias("_last"))
        open_at = limits.join(held, "stream_id", "left").select(
            "stream_id", F.when(F.col("_held") >= F.col("n_items"), F.col("_last")).alias("_cut")
        )
        wanted = join_small(df, open_at, ["stream_id"]).filter(F.col("_cut").isNull() | (F.col("seq") < F.col("_cut")))
        merged = before.unionByName(fq.typed_items(wanted).select("stream_id", "seq", "item"))
        # As many tasks as rows need, so that what one task holds does not grow with the streams.
        tasks = max(shuffle_partitions(self.spark), (before.count() + df.count()) // TASK_ROWS + 1)
        merged = merged.repartition(tasks, "stream_id", "seq").dropDuplicates(["stream_id", "seq"]).persist()
        try:
            prefix = fq.first_items(merged, self.streams)
            prefix.write.mode("overwrite").parquet(f"{self.out}/prefix/epoch={epoch}")
            commit(self.spark, self.out, epoch)
        finally:
            merged.unpersist()


def final_prefix(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The streams' prefixes after the last committed epoch (or the last one earlier than ``before``)."""
    epochs = [e for e in committed_epochs(spark, out) if before is None or e < before]
    if not epochs:
        return spark.createDataFrame([], PREFIX)
    return spark.read.schema(PREFIX).parquet(f"{out}/prefix/epoch={epochs[-1]}")


def run_frequent_state(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> str:
    """Runs the frequent-item stream over everything available; returns its output folder."""
    out = out or work_dir(spark, "frequent-items-stream")
    streams = batch.stream_params(spark, root)
    run_to_end(stream_table(spark, root, "item_arrivals", max_files_per_trigger), PrefixState(spark, out, streams), f"{out}/_checkpoint")
    return out


def streaming_item_counts(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running exact histogram of each stream's first n items."""
    return fq.item_counts(final_prefix(spark, run_frequent_state(spark, root, out, max_files_per_trigger)))


def streaming_reservoir(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running reservoir sample of ceil(1/phi) prefix positions per stream."""
    out = run_frequent_state(spark, root, out, max_files_per_trigger)
    return fq.reservoir(final_prefix(spark, out), batch.stream_params(spark, root)).select("stream_id", "seq", "item")


def streaming_sticky(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running sticky-sampling table of each stream's prefix."""
    out = run_frequent_state(spark, root, out, max_files_per_trigger)
    return fq.sticky_table(final_prefix(spark, out), batch.stream_params(spark, root)).select("stream_id", "item", "est_cnt")


def report_frequent_items(prefix: DataFrame, streams: DataFrame, out: str) -> DataFrame:
    """Finds the frequent items of the streams' prefixes by all three methods and writes what they report.

    Writes ``estimates`` (stream_id, method, item, cnt, label), with each item's true count and
    whether it is frequent, and ``summary`` (per stream and method: the size of its structure and
    the number of items reported). Returns the former.
    """
    spark = prefix.sparkSession
    counts = fq.item_counts(prefix)
    got = counts.groupBy("stream_id").agg(F.sum("cnt").alias("total"))
    tot = streams.join(got, "stream_id", "left").withColumn("total", F.coalesce("total", F.lit(0)).cast("long"))
    lab = fq.labelled_counts(counts, tot).select("stream_id", "item", "cnt", F.when(F.col("frequent"), "+").otherwise("-").alias("label"))
    stk_all = fq.sticky_table(prefix, streams)
    found = {
        "exact": lab.filter("label = '+'").select("stream_id", "item"),
        "reservoir": fq.reservoir(prefix, streams).select("stream_id", "item").distinct(),
        "sticky": fq.sticky_frequent(stk_all, tot).select("stream_id", "item"),
    }
    reported = None
    for method, items in found.items():
        part = items.withColumn("method", F.lit(method))
        reported = part if reported is None else reported.unionByName(part)
    reported.join(lab, ["stream_id", "item"]).select("stream_id", "method", "item", "cnt", "label").write.mode("overwrite").parquet(f"{out}/estimates")
    estimates = spark.read.parquet(f"{out}/estimates")
    base = tot.select("stream_id", fq.sample_size(F.col("phi")).alias("m"))
    structure = {
        "exact": counts.groupBy("stream_id").agg(F.count(F.lit(1)).alias("structure")),
        "reservoir": base.select("stream_id", F.col("m").alias("structure")),
        "sticky": stk_all.groupBy("stream_id").agg(F.count(F.lit(1)).alias("structure")),
    }
    sizes = None
    for method, s in structure.items():
        part = base.select("stream_id").join(s, "stream_id", "left").select(
            "stream_id", F.lit(method).alias("method"), F.coalesce("structure", F.lit(0)).cast("long").alias("structure")
        )
        sizes = part if sizes is None else sizes.unionByName(part)
    items = estimates.groupBy("stream_id", "method").agg(F.count(F.lit(1)).alias("reported"))
    sizes.join(items, ["stream_id", "method"], "left").select(
        "stream_id", "method", "structure", F.coalesce("reported", F.lit(0)).cast("long").alias("reported")
    ).write.mode("overwrite").parquet(f"{out}/summary")
    return estimates


def frequent_items_stream_job(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The whole stream job: all three methods over each stream's first n items, labelled.

    Writes what ``report_frequent_items`` does and returns the estimates without their counts.
    """
    out = run_frequent_state(spark, root, out, max_files_per_trigger)
    return report_frequent_items(final_prefix(spark, out), batch.stream_params(spark, root), out).drop("cnt")


INGEST_ITEM_STREAM_SQL = """
WITH arr AS (SELECT seq, any_value(stream_id) AS stream_id, any_value(batch_id) AS batch_id,
                    any_value(received_at) AS received_at, any_value(line) AS line FROM item_arrivals GROUP BY seq),
tr AS (SELECT *, regexp_replace(line, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS t FROM arr)
SELECT seq, stream_id, batch_id, received_at, TRY_CAST(t AS BIGINT) AS item FROM tr
WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL"""

STREAMING_ITEM_COUNTS_SQL = batch.ITEM_COUNTS_SQL
STREAMING_RESERVOIR_SQL = batch.RESERVOIR_SAMPLE_SQL
STREAMING_STICKY_SQL = batch.STICKY_SAMPLE_SQL
FREQUENT_ITEMS_STREAM_JOB_SQL = batch.SQL_WITH_PREFIX + """
SELECT stream_id, 'exact' AS method, item, '+' AS label FROM cnt WHERE frequent
UNION ALL SELECT stream_id, 'reservoir', item, label FROM resf
UNION ALL SELECT stream_id, 'sticky', item, label FROM stkf"""
