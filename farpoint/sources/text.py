"""Readers for raw text: headerless point files and line streams of integer items.

Point files are read as plain lines, never as CSV, whose modes either reject
extra fields or silently turn bad lines into nulls. They are then parsed with
the same rules as the ``point_lines`` table, so a bad line is quarantined with a
reason. Item lines from a socket or text source carry no arrival number; they
are landed with one in the ``item_arrivals`` layout before any stateful
processing, so the landed stream can be replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farpoint.operators.joins import join_small
from farpoint.streaming.runner import commit, committed_epochs, run_to_end


def line_ids(dataset_id: Column, file_name: Column, line_no: Column) -> Column:
    """The id of a line, from nothing but its data set, file name and 1-based number.

    A file's ids follow each other from a hash of its name on, so lines of one file never
    share one, and two files do only if their hashes lie closer than they have lines.
    """
    return F.shiftrightunsigned(F.xxhash64(dataset_id.cast("long"), file_name), 2) + line_no.cast("long")


def number_lines(raw: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Adds ``line_no``, 1-based within ``keys``, to lines that were read in runs told apart by ``order``.

    ``raw`` carries ``_mid``, made by ``monotonically_increasing_id`` as it was read. Lines of a
    run follow each other, so only the small table of runs is sorted, never the lines.
    """
    runs = raw.groupBy(*keys, *order).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    numbered = join_small(raw, runs, [*keys, *order])
    return numbered.withColumn("line_no", (F.col("_mid") - F.col("_first") + F.col("_off") + 1).cast("long")).drop("_mid", "_first", "_off")


def read_point_text(spark: SparkSession, path: str, dataset_id: int) -> DataFrame:
    """Lines of headerless point files as ``line_id, dataset_id, file_name, line_no, line``.

    ``line_no`` is the 1-based line number within its file, counted across the splits of a
    large file. ``line_id`` is that of ``line_ids``, the same whatever other files there are.
    """
    raw = spark.read.text(path).select(
        F.lit(dataset_id).cast("long").alias("dataset_id"),
        F.col("value").alias("line"),
        F.input_file_name().alias("file_name"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    lines = number_lines(raw, ["file_name"], ["_block"])
    return lines.select(line_ids(F.col("dataset_id"), F.col("file_name"), F.col("line_no")).alias("line_id"), "dataset_id", "file_name", "line_no", "line")


def read_item_lines_stream(spark: SparkSession, fmt: str = "text", **options: str) -> DataFrame:
    """A stream of bare lines from files (``text``), a ``socket`` or another line source: ``line, file, block``.

    Lines of a micro-batch arrived in the order of ``file`` and ``block``. For files these are
    the name and the place of a split; other sources have no file, and their partitions count.
    """
    raw = spark.readStream.format(fmt).options(**options).load()
    if fmt == "text":
        return raw.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    return raw.select(F.col("value").cast("string").alias("line"), F.lit("").alias("file"), F.spark_partition_id().cast("long").alias("block"))


def number_arrivals(lines: DataFrame, landed: DataFrame, epoch: int) -> DataFrame:
    """A micro-batch of lines in the ``item_arrivals`` layout: ``seq`` counts a stream's lines from 0.

    ``lines`` has ``stream_id, line, file, block`` and should be persisted; ``landed`` tells how
    many lines of a stream earlier micro-batches held (``stream_id, lines``). ``batch_id`` is the
    epoch, and both times are those of landing.
    """
    marked = lines.withColumn("_mid", F.monotonically_increasing_id())
    before = landed.groupBy("stream_id").agg(F.sum("lines").alias("_before"))
    return join_small(number_lines(marked, ["stream_id"], ["file", "block"]), before, "stream_id", "left").select(
        (F.coalesce("_before", F.lit(0)) + F.col("line_no") - 1).cast("long").alias("seq"),
        "stream_id",
        F.lit(epoch).cast("long").alias("batch_id"),
        F.localtimestamp().alias("sent_at"),
        F.localtimestamp().alias("received_at"),
        "line",
    )


def land_item_lines(lines: DataFrame, stream_id: int, out: str, checkpoint: str) -> None:
    """Lands the lines of one stream, numbered in order of arrival, under ``out/epoch=e``.

    Numbers go on across micro-batches and restarts. An epoch that is replayed overwrites its rows.
    """
    spark = lines.sparkSession

    def handle(df: DataFrame, epoch: int) -> None:
        earlier = [f"{out}/epoch={e}" for e in committed_epochs(spark, out) if e < epoch]
        landed = spark.createDataFrame([], "stream_id long, lines long")
        if earlier:
            landed = spark.read.schema("stream_id long").parquet(*earlier).groupBy("stream_id").agg(F.count(F.lit(1)).alias("lines"))
        df = df.withColumn("stream_id", F.lit(stream_id).cast("long")).persist()
        try:
            number_arrivals(df, landed, epoch).write.mode("overwrite").parquet(f"{out}/epoch={epoch}")
            commit(spark, out, epoch)
        finally:
            df.unpersist()

    run_to_end(lines, handle, checkpoint)
