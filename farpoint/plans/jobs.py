"""End-to-end jobs: validate parameters, run the operators, write result tables.

Each job writes its tables under an output folder (by default a fresh folder in
the session's checkpoint folder) and returns its summary read back from what it
wrote. Data sets with unusable parameters are written to a ``skipped`` table
with the reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators import grid, kcenter
from farpoint.operators.joins import top_k_per_group
from farpoint.plans.clustering import KCENTER_OUTLIERS_SQL, kcenter_radius_outliers
from farpoint.plans.common import KCENTER_PARAMS, OUTLIER_PARAMS, gridded, point_params, usable_points
from farpoint.plans.outliers import exact_outlier_points, grid_classes
from farpoint.plans.quality import INGEST_POINT_FILES_SQL, LANDED_POINTS, REJECTED_POINT_LINES_SQL, ingest_point_lines
from farpoint.session import work_dir
from farpoint.sources.params import point_set_checks
from farpoint.sources.tables import read_table


def skipped_point_sets(point_sets: DataFrame, needed: tuple[str, ...]) -> DataFrame:
    """Point sets failing one of ``needed``, with the first failing parameter as ``reason``."""
    checks = point_set_checks()
    reason = None
    for name in reversed(needed):
        reason = F.when(~checks[name], F.lit(name)).otherwise(reason if reason is not None else F.lit(None).cast("string"))
    return point_sets.select("dataset_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def outlier_summary_rows(cells: DataFrame, params: DataFrame, classes: DataFrame, outliers: DataFrame) -> DataFrame:
    """Per data set: points, exact outliers, sure, uncertain and non-empty cells."""
    per_cells = classes.groupBy("dataset_id").agg(
        F.sum("size").cast("long").alias("points"),
        F.coalesce(F.sum(F.when(F.col("class") == grid.SURE, F.col("size"))), F.lit(0)).cast("long").alias("sure"),
        F.coalesce(F.sum(F.when(F.col("class") == grid.UNCERTAIN, F.col("size"))), F.lit(0)).cast("long").alias("uncertain"),
        F.count(F.lit(1)).alias("cells"),
    )
    ex = outliers.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_e"))
    return per_cells.join(ex, "dataset_id", "left").select(
        "dataset_id", "points", F.coalesce("_e", F.lit(0)).cast("long").alias("exact_outliers"), "sure", "uncertain", "cells"
    )


def outlier_detection_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole outlier job per data set, writing its tables under ``out``.

    Writes ``skipped`` (bad parameters), ``top_outliers``, ``smallest_cells`` and
    ``summary``: points, exact outliers, sure and uncertain points, non-empty cells.
    """
    out = out or work_dir(spark, "outlier-detection")
    needed = OUTLIER_PARAMS + ("top_k",)
    skipped_point_sets(read_table(spark, root, "point_sets"), needed).write.mode("overwrite").parquet(f"{out}/skipped")
    cells, params = gridded(spark, root, needed)
    classes = grid_classes(cells, params).persist()
    outl = exact_outlier_points(cells, params).persist()
    try:
        k = params.select("dataset_id", F.col("top_k").alias("_k"))
        top = top_k_per_group(outl.join(k, "dataset_id"), ["dataset_id"], [F.col("neighbors"), F.col("point_id")], F.col("_k"))
        top.select("dataset_id", F.col("rank").cast("int"), "point_id", "x", "y", "neighbors").write.mode("overwrite").parquet(
            f"{out}/top_outliers"
        )
        grid.smallest_cells(classes.select("dataset_id", "i", "j", "size"), params).write.mode("overwrite").parquet(
            f"{out}/smallest_cells"
        )
        outlier_summary_rows(cells, params, classes, outl).write.mode("overwrite").parquet(f"{out}/summary")
    finally:
        outl.unpersist()
        classes.unpersist()
    return spark.read.parquet(f"{out}/summary")


def kcenter_outlier_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Two-round k-center per data set, then grid outliers with D = its radius.

    Writes ``skipped``, ``centers`` (rank, point, coordinates per data set) and
    ``summary``: points, centres, radius, sure and uncertain points.
    """
    out = out or work_dir(spark, "kcenter-outliers")
    needed = ("min_neighbors",) + KCENTER_PARAMS
    skipped_point_sets(read_table(spark, root, "point_sets"), needed).write.mode("overwrite").parquet(f"{out}/skipped")
    params = point_params(spark, root, needed)
    pts = usable_points(spark, root).join(params.select("dataset_id"), "dataset_id")
    centers = kcenter.two_round_centers(pts, params)
    centers.select("dataset_id", "rank", "point_id", "x", "y").write.mode("overwrite").parquet(f"{out}/centers")
    summary = kcenter_radius_outliers(pts, params, spark.read.parquet(f"{out}/centers"))
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def raw_file_outlier_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The outlier job on raw point files: parse, quarantine, then count outliers.

    Writes the landed ``points``, the ``rejected_lines`` quarantine and ``summary``
    (per valid data set with an accepted line: points, rejected lines, exact
    outliers, sure and uncertain points).
    """
    out = out or work_dir(spark, "raw-file-outliers")
    points_path, rejects_path = ingest_point_lines(read_table(spark, root, "point_lines"), out)
    params = point_params(spark, root, OUTLIER_PARAMS)
    landed = spark.read.schema(LANDED_POINTS).parquet(points_path).select("point_id", "dataset_id", "x", "y")
    cells = grid.assign_cells(landed, params)
    classes = grid_classes(cells, params).persist()
    try:
        outl = exact_outlier_points(cells, params)
        summary = outlier_summary_rows(cells, params, classes, outl)
        rejected = spark.read.schema("dataset_id long").parquet(rejects_path).groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_r"))
        summary.join(rejected, "dataset_id", "left").select(
            "dataset_id", "points", F.coalesce("_r", F.lit(0)).cast("long").alias("rejected_lines"),
            "exact_outliers", "sure", "uncertain",
        ).write.mode("overwrite").parquet(f"{out}/summary")
    finally:
        classes.unpersist()
    return spark.read.parquet(f"{out}/summary")


_OD_SQL_INPUT = """
ps AS (
  SELECT * FROM point_sets
  WHERE coalesce(isfinite(dist_d) AND dist_d > 0, false) AND coalesce(min_neighbors >= 0, false) AND coalesce(top_k >= 0, false)
),
up AS (
  SELECT p.point_id, p.dataset_id, p.x, p.y, p.load_batch, ps.dist_d AS d, ps.min_neighbors AS m
  FROM points p JOIN ps USING (dataset_id) WHERE isfinite(p.x) AND isfinite(p.y)
)"""


def _outlier_summary_sql(source: str) -> str:
    """Naive per-data-set outlier summary over a relation ``up(point_id, dataset_id, x, y, d, m)``."""
    return f"""
nc AS (
  SELECT a.point_id, a.dataset_id, a.m, count(b.point_id) AS neighbors
  FROM {source} a LEFT JOIN {source} b
    ON a.dataset_id = b.dataset_id AND a.point_id <> b.point_id
   AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= a.d
  GROUP BY ALL
),
pc AS (SELECT *, CAST(floor(x / (d / sqrt(8.0))) AS BIGINT) AS i, CAST(floor(y / (d / sqrt(8.0))) AS BIGINT) AS j FROM {source}),
cc AS (SELECT dataset_id, m, i, j, count(*) AS size FROM pc GROUP BY ALL),
nb AS (
  SELECT a.dataset_id, a.m, a.i, a.j, a.size,
         sum(CASE WHEN abs(b.i - a.i) <= 1 AND abs(b.j - a.j) <= 1 THEN b.size ELSE 0 END) AS n3, sum(b.size) AS n7
  FROM cc a JOIN cc b ON a.dataset_id = b.dataset_id AND abs(b.i - a.i) <= 3 AND abs(b.j - a.j) <= 3 GROUP BY ALL
),
ap AS (
  SELECT dataset_id, CAST(sum(size) AS BIGINT) AS points,
         CAST(coalesce(sum(CASE WHEN n7 <= m THEN size END), 0) AS BIGINT) AS sure,
         CAST(coalesce(sum(CASE WHEN n7 > m AND n3 <= m THEN size END), 0) AS BIGINT) AS uncertain,
         count(*) AS cells
  FROM nb GROUP BY ALL
),
ex AS (SELECT dataset_id, CAST(sum(CASE WHEN neighbors < m THEN 1 ELSE 0 END) AS BIGINT) AS exact_outliers FROM nc GROUP BY ALL)"""


OUTLIER_DETECTION_JOB_SQL = "WITH " + _OD_SQL_INPUT.strip() + "," + _outlier_summary_sql("up") + """
SELECT dataset_id, points, exact_outliers, sure, uncertain, cells FROM ap JOIN ex USING (dataset_id)"""

RAW_FILE_OUTLIER_JOB_SQL = f"""WITH
landed AS ({INGEST_POINT_FILES_SQL.strip()}),
rej AS (SELECT dataset_id, count(*) AS rejected_lines FROM ({REJECTED_POINT_LINES_SQL.strip()}) r GROUP BY ALL),
ps AS (SELECT * FROM point_sets WHERE coalesce(isfinite(dist_d) AND dist_d > 0, false) AND coalesce(min_neighbors >= 0, false)),
up AS (SELECT l.point_id, l.dataset_id, l.x, l.y, ps.dist_d AS d, ps.min_neighbors AS m FROM landed l JOIN ps USING (dataset_id)),
{_outlier_summary_sql("up").strip()}
SELECT dataset_id, points, CAST(coalesce(rejected_lines, 0) AS BIGINT) AS rejected_lines, exact_outliers, sure, uncertain
FROM ap JOIN ex USING (dataset_id) LEFT JOIN rej USING (dataset_id)"""

KCENTER_OUTLIER_JOB_SQL = KCENTER_OUTLIERS_SQL.replace(
    "SELECT r.dataset_id, r.radius, ap.sure, ap.uncertain FROM rad r LEFT JOIN ap USING (dataset_id)",
    """SELECT r.dataset_id, n.points, CAST(n.centers AS INTEGER) AS centers, r.radius, ap.sure, ap.uncertain
FROM rad r LEFT JOIN ap USING (dataset_id)
JOIN (SELECT dataset_id, count(*) AS points, max(center_rank) AS centers FROM asg GROUP BY ALL) n USING (dataset_id)""",
)
