"""Frequent items of whole streams, by hour of sending and by windows of equal length.

Input may be cut into micro-batches in any way, come in any order and be delivered twice, and a
run may be stopped and repeated on the same folder: the results stay the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators import frequent as fq
from farpoint.operators.joins import number_rows
from farpoint.plans.frequent import stream_params
from farpoint.session import work_dir
from farpoint.sources.params import small_table, stream_checks
from farpoint.sources.tables import read_table, stream_table
from farpoint.streaming.items import ingest_item_stream, new_arrivals, read_epochs, report_frequent_items
from farpoint.streaming.runner import commit, run_to_end

HOUR_COUNTS = "stream_id long, hour timestamp_ntz, item long, cnt long"
HOURLY = HOUR_COUNTS + ", total long"


def hourly_frequent_items(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Items whose share of what a stream sent in an hour is at least ``phi``: ``stream_id, hour, item, cnt, total``.

    An item counts in the hour it was sent, however late it comes. Each micro-batch adds its own
    counts as ``counts/epoch=e`` and publishes the hours that it touched anew: ``hours/epoch=e``
    names them and ``frequent/epoch=e`` has their frequent items. An hour's last publication is
    the valid one. Earlier counts are read for the touched hours only.
    """
    out = out or work_dir(spark, "hourly-items")
    streams = small_table(read_table(spark, root, "streams").filter(stream_checks()["phi"]).select("stream_id", "phi"))
    hour = F.expr("sent_at - make_dt_interval(0, 0, minute(sent_at), extract(second FROM sent_at))")

    def handle(df: DataFrame, epoch: int) -> None:
        df = fq.arrivals_once(df.join(streams.select("stream_id"), "stream_id")).persist()
        try:
            items = fq.typed_items(new_arrivals(df, out, epoch))
            counts = items.groupBy("stream_id", hour.alias("hour"), "item").agg(F.count(F.lit(1)).alias("cnt"))
            counts.repartitionByRange("hour", "item").sortWithinPartitions("hour").write.mode("overwrite").parquet(f"{out}/counts/epoch={epoch}")
            new = spark.read.schema(HOUR_COUNTS).parquet(f"{out}/counts/epoch={epoch}")
            new.select("stream_id", "hour").distinct().write.mode("overwrite").parquet(f"{out}/hours/epoch={epoch}")
            touched = small_table(spark.read.schema("stream_id long, hour timestamp_ntz").parquet(f"{out}/hours/epoch={epoch}"))
            first, last = touched.agg(F.min("hour"), F.max("hour")).first()
            earlier = read_epochs(spark, out, "counts", HOUR_COUNTS, epoch).select(*new.columns).filter(F.col("hour").between(F.lit(first), F.lit(last)))
            both = earlier.join(touched, ["stream_id", "hour"], "left_semi").unionByName(new)
            both = both.groupBy("stream_id", "hour", "item").agg(F.sum("cnt").alias("cnt"))
            totals = both.groupBy("stream_id", "hour").agg(F.sum("cnt").alias("total"))
            found = both.join(totals, ["stream_id", "hour"]).join(streams, "stream_id").filter(fq.is_frequent(F.col("cnt"), F.col("total"), F.col("phi")))
            found.drop("phi").write.mode("overwrite").parquet(f"{out}/frequent/epoch={epoch}")
            commit(spark, out, epoch)
        finally:
            df.unpersist()

    run_to_end(stream_table(spark, root, "item_arrivals", max_files_per_trigger), handle, f"{out}/_checkpoint")
    at = F.regexp_extract(F.input_file_name(), r"/epoch=([0-9]+)/", 1).cast("long").alias("epoch")
    valid = read_epochs(spark, out, "hours", "stream_id long, hour timestamp_ntz").select("stream_id", "hour", at).groupBy("stream_id", "hour").agg(F.max("epoch").alias("epoch"))
    published = read_epochs(spark, out, "frequent", HOURLY).select("stream_id", "hour", "item", "cnt", "total", at)
    return published.join(valid, ["stream_id", "hour", "epoch"], "left_semi").drop("epoch")


def item_windows(items: DataFrame, streams: DataFrame) -> DataFrame:
    """``stream_id, window_no, seq, item``: each stream cut into windows of ``n_items`` items by ``seq``, numbered from 0."""
    placed = number_rows(items.join(streams.select("stream_id"), "stream_id").select("stream_id", "seq", "item"), ["stream_id"], "seq")
    return placed.join(streams.select("stream_id", "n_items"), "stream_id").select(
        "stream_id", F.expr("(pos - 1) div n_items").alias("window_no"), "seq", "item"
    )


def stream_window_frequent_items(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Frequent items of every window of ``n_items`` items, by all three methods: ``stream_id, window_no, method, item, cnt, label``.

    The stream's items are landed once each, then cut into windows, so a late item moves the ones
    after it. A window is treated as a stream of its own, with samples that start empty; the last
    may be shorter. Writes ``windows`` and what ``report_frequent_items`` does.
    """
    out = out or work_dir(spark, "window-items")
    streams = stream_params(spark, root)
    item_windows(ingest_item_stream(spark, root, out, max_files_per_trigger), streams).write.mode("overwrite").parquet(f"{out}/windows")
    windows = spark.read.schema("stream_id long, window_no long, seq long, item long").parquet(f"{out}/windows")
    window = F.struct("stream_id", "window_no")
    params = small_table(windows.select("stream_id", "window_no").distinct().join(streams, "stream_id").withColumn("stream_id", window).drop("window_no"))
    found = report_frequent_items(windows.select(window.alias("stream_id"), "seq", "item"), params, out)
    return found.select("stream_id.stream_id", "stream_id.window_no", "method", "item", "cnt", "label")


HOURLY_FREQUENT_ITEMS_SQL = """
WITH arr AS (SELECT seq, any_value(stream_id) AS stream_id, any_value(sent_at) AS sent_at, any_value(line) AS line FROM item_arrivals GROUP BY seq),
tr AS (SELECT *, regexp_replace(line, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS t FROM arr),
it AS (
  SELECT stream_id, date_trunc('hour', sent_at) AS hour, TRY_CAST(t AS BIGINT) AS item
  FROM tr WHERE regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
),
c AS (SELECT stream_id, hour, item, count(*) AS cnt FROM it GROUP BY ALL),
t AS (SELECT *, CAST(sum(cnt) OVER (PARTITION BY stream_id, hour) AS BIGINT) AS total FROM c)
SELECT stream_id, hour, item, cnt, total FROM t JOIN streams USING (stream_id)
WHERE phi > 0 AND phi <= 1 AND CAST(cnt AS DOUBLE) / total >= phi"""
