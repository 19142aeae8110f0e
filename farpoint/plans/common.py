"""Loading of usable points and parameters shared by the point queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.geometry import usable_xy
from farpoint.operators.grid import assign_cells
from farpoint.sources.params import small_table, usable_point_sets
from farpoint.sources.tables import read_table

#: Parameters the grid and exact outlier queries need.
OUTLIER_PARAMS = ("dist_d", "min_neighbors")
#: Parameters the k-center queries need.
KCENTER_PARAMS = ("centers_k", "partitions_l")


def usable_points(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Points with non-null, finite coordinates: ``point_id, dataset_id, x, y`` (+ ``extra``)."""
    pts = read_table(spark, root, "points")
    return pts.filter(usable_xy(F.col("x"), F.col("y"))).select("point_id", "dataset_id", "x", "y", *extra)


def point_params(spark: SparkSession, root: str, needed: tuple[str, ...] = OUTLIER_PARAMS) -> DataFrame:
    """Point sets whose ``needed`` parameters are usable, marked for broadcast when small."""
    return small_table(usable_point_sets(read_table(spark, root, "point_sets"), *needed))


def gridded(spark: SparkSession, root: str, needed: tuple[str, ...] = OUTLIER_PARAMS, extra: tuple[str, ...] = ()):
    """Usable points of usable data sets with their cells, and the parameter table."""
    params = point_params(spark, root, needed)
    return assign_cells(usable_points(spark, root, extra), params), params


SQL_USABLE_POINTS = """
ps AS (
  SELECT * FROM point_sets
  WHERE coalesce(isfinite(dist_d) AND dist_d > 0, false) AND coalesce(min_neighbors >= 0, false)
),
up AS (
  SELECT p.point_id, p.dataset_id, p.x, p.y, ps.dist_d AS d, ps.min_neighbors AS m, ps.top_k AS k
  FROM points p JOIN ps USING (dataset_id)
  WHERE isfinite(p.x) AND isfinite(p.y)
)"""

SQL_CELLS = """
pc AS (
  SELECT *, CAST(floor(x / (d / sqrt(8.0))) AS BIGINT) AS i, CAST(floor(y / (d / sqrt(8.0))) AS BIGINT) AS j FROM up
),
cc AS (SELECT dataset_id, i, j, count(*) AS size FROM pc GROUP BY ALL),
nb AS (
  SELECT a.dataset_id, a.i, a.j, a.size,
         sum(CASE WHEN abs(b.i - a.i) <= 1 AND abs(b.j - a.j) <= 1 THEN b.size ELSE 0 END) AS n3,
         sum(b.size) AS n7
  FROM cc a JOIN cc b ON a.dataset_id = b.dataset_id AND abs(b.i - a.i) <= 3 AND abs(b.j - a.j) <= 3
  GROUP BY ALL
),
cls AS (
  SELECT nb.*, CASE WHEN n7 <= m THEN 'sure' WHEN n3 <= m THEN 'uncertain' ELSE 'inlier' END AS class
  FROM nb JOIN (SELECT dataset_id, min_neighbors AS m FROM ps) USING (dataset_id)
)"""

SQL_NEIGHBORS = """
nc AS (
  SELECT a.point_id, a.dataset_id, a.x, a.y, a.m, a.k,
         count(b.point_id) AS neighbors
  FROM up a LEFT JOIN up b
    ON a.dataset_id = b.dataset_id AND a.point_id <> b.point_id
   AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= a.d
  GROUP BY ALL
)"""
