"""Parameter checks, raw-line ingest and feed profiles: the data-quality queries.

These keep bad input out of the analytic jobs without failing them: parameters
are validated per row, raw point lines and stream lines are parsed into typed
rows or quarantined with a reason, and profiles summarise each data set and
micro-batch for monitoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.geometry import usable_xy
from farpoint.functions.parse import item_of, point_fields
from farpoint.operators import frequent as fq
from farpoint.session import work_dir
from farpoint.sources.params import point_set_checks, stream_checks, validate
from farpoint.sources.tables import read_table

#: Seconds between sending and receiving after which an arrival counts as late.
LATE_AFTER_SECONDS = 60


def validate_point_set_params(spark: SparkSession, root: str) -> DataFrame:
    """Each point set with ``valid`` and its first unusable parameter."""
    return validate(read_table(spark, root, "point_sets"), "dataset_id", point_set_checks())


def validate_stream_params(spark: SparkSession, root: str) -> DataFrame:
    """Each stream with ``valid`` and its first unusable parameter."""
    return validate(read_table(spark, root, "streams"), "stream_id", stream_checks())


def point_set_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per data set in ``points``: rows, usable points, bounding box and distinct coordinates."""
    pts = read_table(spark, root, "points")
    ok = usable_xy(F.col("x"), F.col("y"))
    return pts.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(ok.cast("long")).alias("usable"),
        F.min(F.when(ok, F.col("x"))).alias("min_x"),
        F.max(F.when(ok, F.col("x"))).alias("max_x"),
        F.min(F.when(ok, F.col("y"))).alias("min_y"),
        F.max(F.when(ok, F.col("y"))).alias("max_y"),
    ).join(
        pts.filter(ok)
        .select("dataset_id", (F.col("x") + F.lit(0.0)).alias("x"), (F.col("y") + F.lit(0.0)).alias("y"))
        .distinct()
        .groupBy("dataset_id")
        .agg(F.count(F.lit(1)).alias("distinct_xy")),
        "dataset_id",
        "left",
    ).select(
        "dataset_id", "rows", F.col("usable").cast("long"), "min_x", "max_x", "min_y", "max_y",
        F.coalesce("distinct_xy", F.lit(0)).cast("long").alias("distinct_xy"),
    )


def duplicate_points(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates held by two or more usable points of a data set, with their ids."""
    pts = read_table(spark, root, "points").filter(usable_xy(F.col("x"), F.col("y")))
    return (
        pts.select("dataset_id", (F.col("x") + F.lit(0.0)).alias("x"), (F.col("y") + F.lit(0.0)).alias("y"), "point_id")
        .groupBy("dataset_id", "x", "y")
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("point_id")).alias("point_ids"))
        .filter(F.col("copies") >= 2)
    )


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Per stream and micro-batch with redelivered rows: rows, arrivals and repeats."""
    arr = read_table(spark, root, "item_arrivals")
    per_seq = arr.groupBy("stream_id", "batch_id", "seq").agg(F.count(F.lit(1)).alias("_c"))
    return (
        per_seq.groupBy("stream_id", "batch_id")
        .agg(F.sum("_c").cast("long").alias("rows"), F.count(F.lit(1)).alias("arrivals"))
        .withColumn("repeats", F.col("rows") - F.col("arrivals"))
        .filter(F.col("repeats") > 0)
    )


def stream_batch_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per stream and micro-batch: arrivals, items, bad lines, seq range, last receipt and late rows."""
    arr = fq.arrivals_once(read_table(spark, root, "item_arrivals"))
    late = F.expr("timestampdiff(MICROSECOND, sent_at, received_at)") > F.lit(LATE_AFTER_SECONDS * 1_000_000)
    is_item = item_of(F.col("line")).isNotNull()
    return arr.groupBy("stream_id", "batch_id").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.sum(is_item.cast("long")).alias("items"),
        F.sum((~is_item).cast("long")).alias("bad"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
        F.max("received_at").alias("last_received_at"),
        F.sum(late.cast("long")).alias("late"),
    )


def rejected_item_lines(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals whose line is not a 64-bit integer item, with the reason."""
    return fq.rejected_lines(fq.arrivals_once(read_table(spark, root, "item_arrivals")))


def parsed_point_lines(lines: DataFrame) -> DataFrame:
    """Raw point lines with ``x, y`` (accepted) or ``reason`` (rejected)."""
    return lines.withColumn("_p", point_fields(F.col("line"))).select(
        "line_id", "dataset_id", "file_name", "line_no", "line",
        F.col("_p.x").alias("x"), F.col("_p.y").alias("y"), F.col("_p.reason").alias("reason"),
    )


def accepted_points(parsed: DataFrame, *extra: str) -> DataFrame:
    """Accepted lines as points: ``point_id`` is the line id."""
    return parsed.filter(F.col("reason").isNull()).select(
        F.col("line_id").alias("point_id"), "dataset_id", "file_name", "line_no", "x", "y", *extra
    )


def quarantined_lines(parsed: DataFrame, *extra: str) -> DataFrame:
    """Rejected lines with the line exactly as stored and the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "line_id", "dataset_id", "file_name", "line_no", "line", "reason", *extra
    )


def rejected_point_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw point lines that cannot become points, with the reason."""
    return quarantined_lines(parsed_point_lines(read_table(spark, root, "point_lines")))


def ingest_point_lines(lines: DataFrame, out: str) -> tuple[str, str]:
    """Writes accepted points and quarantined lines under ``out``; returns both paths.

    Both tables are partitioned by data set and file (by a hash of its name) and written
    with dynamic partition overwrite, so running again on the same files replaces their
    points, and other files' points stay. A bad line never fails the job.
    """
    parsed = parsed_point_lines(lines).withColumn("file", F.hex(F.xxhash64("file_name")))
    points_path, rejects_path = f"{out}/points", f"{out}/rejected_lines"
    spark = lines.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        accepted_points(parsed, "file").write.mode("overwrite").partitionBy("dataset_id", "file").parquet(points_path)
        quarantined_lines(parsed, "file").write.mode("overwrite").partitionBy("dataset_id", "file").parquet(rejects_path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return points_path, rejects_path


LANDED_POINTS = "point_id long, file_name string, line_no long, x double, y double, dataset_id long, file string"


def ingest_point_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parses raw point files into points, quarantines bad lines, and returns the landed points."""
    out = out or work_dir(spark, "ingest-point-files")
    points_path, _ = ingest_point_lines(read_table(spark, root, "point_lines"), out)
    # Partition folders carry no type; without a schema, dataset_id would be read as an int.
    landed = spark.read.schema(LANDED_POINTS).parquet(points_path)
    return landed.select("point_id", "dataset_id", "file_name", "line_no", "x", "y")


_ITEM_SQL = """
arr AS (SELECT seq, any_value(stream_id) AS stream_id, any_value(batch_id) AS batch_id, any_value(sent_at) AS sent_at,
               any_value(received_at) AS received_at, any_value(line) AS line FROM item_arrivals GROUP BY seq),
tr AS (SELECT *, regexp_replace(line, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS t FROM arr),
cls AS (
  SELECT *, CASE
    WHEN line IS NULL THEN 'null'
    WHEN t = '' THEN 'blank'
    WHEN regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NULL THEN 'out_of_range'
    WHEN NOT regexp_full_match(t, '[+-]?[0-9]+') THEN 'not_an_integer'
  END AS reason FROM tr
)"""

_POINT_LINE_SQL = """
t1 AS (SELECT *, regexp_replace(line, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS t FROM point_lines),
t2 AS (
  SELECT *, regexp_replace(split_part(t, ',', 1), '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS f1,
            regexp_replace(split_part(t, ',', 2), '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS f2 FROM t1
),
t3 AS (
  SELECT *,
    regexp_full_match(f1, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') AS d1,
    regexp_full_match(f2, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') AS d2,
    regexp_full_match(lower(f1), '[+-]?(nan|inf|infinity)') OR regexp_full_match(lower(f2), '[+-]?(nan|inf|infinity)') AS nf
  FROM t2
),
pl AS (
  SELECT *, CASE
    WHEN t = '' THEN 'blank'
    WHEN strpos(t, ',') = 0 THEN 'one_field'
    WHEN nf OR (d1 AND NOT isfinite(TRY_CAST(f1 AS DOUBLE))) OR (d2 AND NOT isfinite(TRY_CAST(f2 AS DOUBLE))) THEN 'not_finite'
    WHEN NOT (d1 AND d2) THEN 'not_a_number'
  END AS reason FROM t3
)"""

POINT_SET_PROFILE_SQL = """
SELECT dataset_id, count(*) AS rows,
       CAST(sum(CASE WHEN isfinite(x) AND isfinite(y) THEN 1 ELSE 0 END) AS BIGINT) AS usable,
       min(CASE WHEN isfinite(x) AND isfinite(y) THEN x END) AS min_x,
       max(CASE WHEN isfinite(x) AND isfinite(y) THEN x END) AS max_x,
       min(CASE WHEN isfinite(x) AND isfinite(y) THEN y END) AS min_y,
       max(CASE WHEN isfinite(x) AND isfinite(y) THEN y END) AS max_y,
       count(DISTINCT CASE WHEN isfinite(x) AND isfinite(y)
             THEN (CASE WHEN x = 0 THEN 0.0 ELSE x END, CASE WHEN y = 0 THEN 0.0 ELSE y END) END) AS distinct_xy
FROM points GROUP BY dataset_id"""

DUPLICATE_POINTS_SQL = """
SELECT dataset_id, x, y, count(*) AS copies, list(point_id ORDER BY point_id) AS point_ids
FROM (SELECT dataset_id, point_id, CASE WHEN x = 0 THEN 0.0 ELSE x END AS x, CASE WHEN y = 0 THEN 0.0 ELSE y END AS y
      FROM points WHERE isfinite(x) AND isfinite(y)) t
GROUP BY ALL HAVING count(*) >= 2"""

DUPLICATE_DELIVERIES_SQL = """
SELECT stream_id, batch_id, count(*) AS rows, count(DISTINCT seq) AS arrivals, count(*) - count(DISTINCT seq) AS repeats
FROM item_arrivals GROUP BY ALL HAVING count(*) > count(DISTINCT seq)"""

STREAM_BATCH_PROFILE_SQL = "WITH " + _ITEM_SQL.strip() + f"""
SELECT stream_id, batch_id, count(*) AS arrivals,
       CAST(sum(CASE WHEN reason IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS items,
       CAST(sum(CASE WHEN reason IS NULL THEN 0 ELSE 1 END) AS BIGINT) AS bad,
       min(seq) AS min_seq, max(seq) AS max_seq, max(received_at) AS last_received_at,
       CAST(sum(CASE WHEN received_at - sent_at > INTERVAL {LATE_AFTER_SECONDS} SECOND THEN 1 ELSE 0 END) AS BIGINT) AS late
FROM cls GROUP BY ALL"""

REJECTED_ITEM_LINES_SQL = "WITH " + _ITEM_SQL.strip() + """
SELECT seq, stream_id, line, reason FROM cls WHERE reason IS NOT NULL"""

REJECTED_POINT_LINES_SQL = "WITH " + _POINT_LINE_SQL.strip() + """
SELECT line_id, dataset_id, file_name, line_no, line, reason FROM pl WHERE reason IS NOT NULL"""

INGEST_POINT_FILES_SQL = "WITH " + _POINT_LINE_SQL.strip() + """
SELECT line_id AS point_id, dataset_id, file_name, line_no, CAST(f1 AS DOUBLE) AS x, CAST(f2 AS DOUBLE) AS y
FROM pl WHERE reason IS NULL"""

VALIDATE_POINT_SET_PARAMS_SQL = """
SELECT dataset_id, problem IS NULL AS valid, problem FROM (
  SELECT dataset_id, CASE
    WHEN NOT coalesce(isfinite(dist_d) AND dist_d > 0, false) THEN 'dist_d'
    WHEN NOT coalesce(min_neighbors >= 0, false) THEN 'min_neighbors'
    WHEN NOT coalesce(top_k >= 0, false) THEN 'top_k'
    WHEN NOT coalesce(centers_k >= 1, false) THEN 'centers_k'
    WHEN NOT coalesce(partitions_l >= 1, false) THEN 'partitions_l'
  END AS problem FROM point_sets
) t"""

VALIDATE_STREAM_PARAMS_SQL = """
SELECT stream_id, problem IS NULL AS valid, problem FROM (
  SELECT stream_id, CASE
    WHEN NOT coalesce(n_items >= 1, false) THEN 'n_items'
    WHEN NOT coalesce(isfinite(phi) AND phi > 0 AND phi <= 1, false) THEN 'phi'
    WHEN NOT coalesce(isfinite(epsilon) AND epsilon > 0 AND epsilon < phi AND NOT isnan(phi), false) THEN 'epsilon'
    WHEN NOT coalesce(isfinite(delta) AND delta > 0 AND delta < 1, false) THEN 'delta'
  END AS problem FROM streams
) t"""
