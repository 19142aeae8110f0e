"""Frequent items of live feeds that send nothing but lines: no number, no time, no batch.

Every micro-batch numbers its lines, lands them, sets those aside that are not items, and adds
the others to the streams' prefixes. An epoch counts once all of that is written. If it is
repeated after a stop, it reads the same lines and gives them the same numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators import frequent as fq
from farpoint.operators.joins import join_small
from farpoint.session import work_dir
from farpoint.sources.text import number_arrivals, read_item_lines_stream
from farpoint.streaming.items import PrefixState, final_prefix, read_epochs, report_frequent_items
from farpoint.streaming.runner import run_to_end

ARRIVALS = "seq long, stream_id long, batch_id long, sent_at timestamp_ntz, received_at timestamp_ntz, line string"
REJECTED = "seq long, stream_id long, line string, reason string"


def land_feeds(spark: SparkSession, feeds: str, streams: DataFrame, out: str, max_files_per_trigger: int | None = None) -> None:
    """Lands what has arrived in ``feeds/stream_id=<id>/`` and keeps the prefixes of ``streams`` current.

    Writes ``arrivals``, ``rejected`` and ``lines`` (their number per stream) by epoch, and the
    prefixes. A stream with all its ``n_items`` items is done; its further lines are not landed.
    """
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    lines = read_item_lines_stream(spark, "text", path=f"{feeds}/stream_id=*", **options)
    lines = lines.withColumn("stream_id", F.regexp_extract("file", r"/stream_id=(-?[0-9]+)/", 1).cast("long"))
    keep = PrefixState(spark, out, streams)

    def handle(df: DataFrame, epoch: int) -> None:
        held = final_prefix(spark, out, epoch).groupBy("stream_id").agg(F.count(F.lit(1)).alias("_held"))
        wanted = streams.select("stream_id", "n_items").join(held, "stream_id", "left").filter(F.coalesce("_held", F.lit(0)) < F.col("n_items"))
        df = join_small(df, wanted.select("stream_id"), "stream_id", "left_semi").persist()
        try:
            landed = read_epochs(spark, out, "lines", "stream_id long, lines long", epoch)
            number_arrivals(df, landed, epoch).write.mode("overwrite").parquet(f"{out}/arrivals/epoch={epoch}")
            arrivals = spark.read.schema(ARRIVALS).parquet(f"{out}/arrivals/epoch={epoch}")
            fq.rejected_lines(arrivals).write.mode("overwrite").parquet(f"{out}/rejected/epoch={epoch}")
            arrivals.groupBy("stream_id").agg(F.count(F.lit(1)).alias("lines")).write.mode("overwrite").parquet(f"{out}/lines/epoch={epoch}")
            keep(arrivals, epoch)
        finally:
            df.unpersist()

    run_to_end(lines, handle, f"{out}/_checkpoint")


def feed_frequent_items_job(spark: SparkSession, feeds: str, streams: DataFrame, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The whole job on bare lines: lands them, then reports each stream's frequent items by all three methods.

    ``streams`` has the streams' ids and parameters. A stream that has not sent ``n_items``
    items yet is reported on what has arrived; run again on the same ``out`` to go on. Returns
    ``stream_id, method, item, cnt, label``; see ``report_frequent_items`` for what is written.
    """
    out = out or work_dir(spark, "line-feeds")
    land_feeds(spark, feeds, streams, out, max_files_per_trigger)
    return report_frequent_items(final_prefix(spark, out), streams, out)
