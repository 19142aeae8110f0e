"""Grid and exact (D, M)-outlier queries over the ``points`` and ``point_sets`` tables.

Every query runs over all usable data sets at once: a data set is usable when its
``dist_d`` is finite and positive and ``min_neighbors >= 0``; a point is usable
when both coordinates are non-null and finite. Copies at equal coordinates are
separate points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators import grid, neighbors
from farpoint.operators.joins import top_k_per_group
from farpoint.plans.common import OUTLIER_PARAMS, SQL_CELLS, SQL_NEIGHBORS, SQL_USABLE_POINTS, gridded


def grid_classes(cells: DataFrame, params: DataFrame) -> DataFrame:
    """Non-empty cells with ``size, n3, n7, class``."""
    return grid.classify_cells(grid.cell_neighborhoods(grid.cell_counts(cells)), params)


def exact_outlier_points(cells: DataFrame, params: DataFrame) -> DataFrame:
    """Usable points with fewer than ``min_neighbors`` neighbours, with their cell and count.

    Returns ``point_id, dataset_id, x, y, i, j, neighbors``.
    """
    return neighbors.few_neighbors(cells, params)


def point_cells(spark: SparkSession, root: str) -> DataFrame:
    """Grid cell ``i, j`` of every usable point."""
    cells, _ = gridded(spark, root)
    return cells.select("point_id", "dataset_id", "i", "j")


def cell_counts(spark: SparkSession, root: str) -> DataFrame:
    """Usable points per non-empty cell."""
    cells, _ = gridded(spark, root)
    return grid.cell_counts(cells)


def cell_neighborhoods(spark: SparkSession, root: str) -> DataFrame:
    """Per non-empty cell: its size and the points of its 3x3 and 7x7 blocks."""
    cells, _ = gridded(spark, root)
    return grid.cell_neighborhoods(grid.cell_counts(cells))


def cell_classes(spark: SparkSession, root: str) -> DataFrame:
    """Each non-empty cell classed sure, uncertain or inlier."""
    cells, params = gridded(spark, root)
    return grid_classes(cells, params)


def approx_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Per data set: points in sure cells and in uncertain cells."""
    cells, params = gridded(spark, root)
    return grid.approx_outlier_counts(grid_classes(cells, params))


def smallest_cells(spark: SparkSession, root: str) -> DataFrame:
    """Per data set the ``top_k`` non-empty cells with fewest points."""
    cells, params = gridded(spark, root, OUTLIER_PARAMS + ("top_k",))
    return grid.smallest_cells(grid.cell_counts(cells), params)


def neighbor_count_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Per point, ``n3 - 1 <= neighbours <= n7 - 1`` read off its cell."""
    cells, _ = gridded(spark, root)
    nb = grid.cell_neighborhoods(grid.cell_counts(cells))
    return cells.join(nb, ["dataset_id", "i", "j"]).select(
        "point_id", "dataset_id", (F.col("n3") - 1).alias("lower"), (F.col("n7") - 1).alias("upper")
    )


def pairs_within(spark: SparkSession, root: str) -> DataFrame:
    """Every unordered pair of points of a data set within D, once."""
    cells, params = gridded(spark, root)
    return neighbors.pairs_within(cells, params)


def neighbor_counts(spark: SparkSession, root: str) -> DataFrame:
    """Other points of its data set within D of every usable point."""
    cells, params = gridded(spark, root)
    return neighbors.neighbor_counts(cells, params)


def pair_count(spark: SparkSession, root: str) -> DataFrame:
    """Per data set: usable points and pairs within D (half the neighbour total)."""
    cells, params = gridded(spark, root)
    return neighbors.neighbor_counts(cells, params).groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("points"), F.expr("sum(neighbors) div 2").alias("pairs")
    )


def neighbor_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per data set, how many points have each neighbour count."""
    cells, params = gridded(spark, root)
    return neighbors.neighbor_counts(cells, params).groupBy("dataset_id", "neighbors").agg(
        F.count(F.lit(1)).alias("points")
    )


def exact_outliers(spark: SparkSession, root: str) -> DataFrame:
    """All (D, M)-outliers with their neighbour count."""
    cells, params = gridded(spark, root)
    return exact_outlier_points(cells, params).select("point_id", "dataset_id", "x", "y", "neighbors")


def top_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Per data set the ``top_k`` outliers with fewest neighbours (ties by point id)."""
    cells, params = gridded(spark, root, OUTLIER_PARAMS + ("top_k",))
    outl = exact_outlier_points(cells, params)
    k = params.select("dataset_id", F.col("top_k").alias("_k"))
    ranked = top_k_per_group(
        outl.join(k, "dataset_id"), ["dataset_id"], [F.col("neighbors"), F.col("point_id")], F.col("_k")
    )
    return ranked.select("dataset_id", F.col("rank").cast("int"), "point_id", "x", "y", "neighbors")


def outlier_total_distance(spark: SparkSession, root: str) -> DataFrame:
    """For each outlier, the sum of its distances to all points of its data set."""
    cells, params = gridded(spark, root)
    return neighbors.total_distances(exact_outlier_points(cells, params), cells)


def outlier_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per data set: usable points and exact outliers."""
    cells, params = gridded(spark, root)
    outl = exact_outlier_points(cells, params).groupBy("dataset_id").agg(F.count(F.lit(1)).alias("exact_outliers"))
    pts = cells.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("points"))
    return pts.join(outl, "dataset_id", "left").select(
        "dataset_id", "points", F.coalesce("exact_outliers", F.lit(0)).cast("long").alias("exact_outliers")
    )


def outlier_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Each outlier with each of its (fewer than M) neighbours."""
    cells, params = gridded(spark, root)
    outl = exact_outlier_points(cells, params)
    return neighbors.neighbor_pairs_of(outl, cells, params)


def outliers_by_cell_class(spark: SparkSession, root: str) -> DataFrame:
    """Per data set and cell class: cells, points and exact outliers."""
    cells, params = gridded(spark, root)
    classes = grid_classes(cells, params)
    outl = exact_outlier_points(cells, params).groupBy("dataset_id", "i", "j").agg(
        F.count(F.lit(1)).alias("_o")
    )
    return (
        classes.join(outl, ["dataset_id", "i", "j"], "left")
        .groupBy("dataset_id", "class")
        .agg(
            F.count(F.lit(1)).alias("cells"),
            F.sum("size").cast("long").alias("points"),
            F.coalesce(F.sum("_o"), F.lit(0)).cast("long").alias("exact_outliers"),
        )
    )


def outlier_bounds_check(spark: SparkSession, root: str) -> DataFrame:
    """Per data set: sure <= exact <= sure + uncertain, with the three counts."""
    cells, params = gridded(spark, root)
    classes = grid_classes(cells, params)
    approx = grid.approx_outlier_counts(classes)
    exact = exact_outlier_points(cells, params).groupBy("dataset_id").agg(F.count(F.lit(1)).alias("_e"))
    return approx.join(exact, "dataset_id", "left").select(
        "dataset_id",
        "sure",
        F.coalesce("_e", F.lit(0)).cast("long").alias("exact"),
        (F.col("sure") + F.col("uncertain")).alias("upper"),
    ).withColumn("holds", (F.col("sure") <= F.col("exact")) & (F.col("exact") <= F.col("upper")))


def uncertain_point_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Exact neighbour count and outlier flag of every point in an uncertain cell."""
    cells, params = gridded(spark, root)
    counted = neighbors.uncertain_neighbor_counts(cells, params)
    m = params.select("dataset_id", F.col("min_neighbors").alias("_m"))
    return counted.join(m, "dataset_id").select(
        "point_id", "dataset_id", "neighbors", (F.col("neighbors") < F.col("_m")).alias("is_outlier")
    )


_W = "WITH " + SQL_USABLE_POINTS + ","

POINT_CELLS_SQL = _W + SQL_CELLS + "\nSELECT point_id, dataset_id, i, j FROM pc"
CELL_COUNTS_SQL = _W + SQL_CELLS + "\nSELECT dataset_id, i, j, size FROM cc"
CELL_NEIGHBORHOODS_SQL = _W + SQL_CELLS + "\nSELECT dataset_id, i, j, size, n3, n7 FROM nb"
CELL_CLASSES_SQL = _W + SQL_CELLS + "\nSELECT dataset_id, i, j, size, n3, n7, class FROM cls"
APPROX_OUTLIERS_SQL = _W + SQL_CELLS + """
SELECT dataset_id,
       CAST(coalesce(sum(CASE WHEN class = 'sure' THEN size END), 0) AS BIGINT) AS sure,
       CAST(coalesce(sum(CASE WHEN class = 'uncertain' THEN size END), 0) AS BIGINT) AS uncertain
FROM cls GROUP BY dataset_id"""
SMALLEST_CELLS_SQL = _W + SQL_CELLS + """
SELECT dataset_id, CAST(rank AS INTEGER) AS rank, i, j, size FROM (
  SELECT cc.*, row_number() OVER (PARTITION BY dataset_id ORDER BY size, i, j) AS rank, ps.top_k
  FROM cc JOIN ps USING (dataset_id) WHERE ps.top_k >= 0
) t WHERE rank <= top_k"""
NEIGHBOR_COUNT_BOUNDS_SQL = _W + SQL_CELLS + """
SELECT pc.point_id, pc.dataset_id, nb.n3 - 1 AS lower, nb.n7 - 1 AS upper
FROM pc JOIN nb USING (dataset_id, i, j)"""
PAIRS_WITHIN_SQL = _W.rstrip(",") + """
SELECT a.dataset_id, a.point_id AS id_a, b.point_id AS id_b,
       sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS dist
FROM up a JOIN up b ON a.dataset_id = b.dataset_id AND a.point_id < b.point_id
WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= a.d"""
NEIGHBOR_COUNTS_SQL = _W + SQL_NEIGHBORS + "\nSELECT point_id, dataset_id, neighbors FROM nc"
PAIR_COUNT_SQL = _W + SQL_NEIGHBORS + """
SELECT dataset_id, count(*) AS points, CAST(sum(neighbors) / 2 AS BIGINT) AS pairs FROM nc GROUP BY dataset_id"""
NEIGHBOR_COUNT_HISTOGRAM_SQL = _W + SQL_NEIGHBORS + """
SELECT dataset_id, neighbors, count(*) AS points FROM nc GROUP BY ALL"""
EXACT_OUTLIERS_SQL = _W + SQL_NEIGHBORS + """
SELECT point_id, dataset_id, x, y, neighbors FROM nc WHERE neighbors < m"""
TOP_OUTLIERS_SQL = _W + SQL_NEIGHBORS + """
SELECT dataset_id, CAST(rank AS INTEGER) AS rank, point_id, x, y, neighbors FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY neighbors, point_id) AS rank
  FROM nc WHERE neighbors < m AND k >= 0
) t WHERE rank <= k"""
OUTLIER_TOTAL_DISTANCE_SQL = _W + SQL_NEIGHBORS + """
SELECT o.point_id, o.dataset_id,
       sum(sqrt((o.x - b.x) * (o.x - b.x) + (o.y - b.y) * (o.y - b.y))) AS total_dist
FROM nc o JOIN up b ON o.dataset_id = b.dataset_id
WHERE o.neighbors < o.m GROUP BY ALL"""
OUTLIER_SUMMARY_SQL = _W + SQL_NEIGHBORS + """
SELECT dataset_id, count(*) AS points, CAST(sum(CASE WHEN neighbors < m THEN 1 ELSE 0 END) AS BIGINT) AS exact_outliers
FROM nc GROUP BY dataset_id"""
OUTLIER_NEIGHBORS_SQL = _W + SQL_NEIGHBORS + """
SELECT o.dataset_id, o.point_id AS outlier_id, b.point_id AS neighbor_id,
       sqrt((o.x - b.x) * (o.x - b.x) + (o.y - b.y) * (o.y - b.y)) AS dist
FROM nc o JOIN up b ON o.dataset_id = b.dataset_id AND o.point_id <> b.point_id
WHERE o.neighbors < o.m AND sqrt((o.x - b.x) * (o.x - b.x) + (o.y - b.y) * (o.y - b.y)) <= b.d"""
OUTLIERS_BY_CELL_CLASS_SQL = _W + SQL_CELLS + "," + SQL_NEIGHBORS + """
SELECT c.dataset_id, c.class, count(*) AS cells, CAST(sum(c.size) AS BIGINT) AS points,
       CAST(coalesce(sum(o.cnt), 0) AS BIGINT) AS exact_outliers
FROM cls c LEFT JOIN (
  SELECT pc.dataset_id, pc.i, pc.j, count(*) AS cnt
  FROM nc JOIN pc USING (point_id) WHERE nc.neighbors < nc.m GROUP BY ALL
) o USING (dataset_id, i, j)
GROUP BY ALL"""
OUTLIER_BOUNDS_CHECK_SQL = _W + SQL_CELLS + "," + SQL_NEIGHBORS + """,
ap AS (
  SELECT dataset_id,
         CAST(coalesce(sum(CASE WHEN class = 'sure' THEN size END), 0) AS BIGINT) AS sure,
         CAST(coalesce(sum(CASE WHEN class = 'uncertain' THEN size END), 0) AS BIGINT) AS uncertain
  FROM cls GROUP BY dataset_id
),
ex AS (SELECT dataset_id, CAST(sum(CASE WHEN neighbors < m THEN 1 ELSE 0 END) AS BIGINT) AS exact FROM nc GROUP BY ALL)
SELECT dataset_id, sure, exact, sure + uncertain AS upper, (sure <= exact AND exact <= sure + uncertain) AS holds
FROM ap JOIN ex USING (dataset_id)"""
UNCERTAIN_POINT_RESOLUTION_SQL = _W + SQL_CELLS + "," + SQL_NEIGHBORS + """
SELECT nc.point_id, nc.dataset_id, nc.neighbors, nc.neighbors < nc.m AS is_outlier
FROM nc JOIN pc ON nc.point_id = pc.point_id
JOIN cls ON cls.dataset_id = pc.dataset_id AND cls.i = pc.i AND cls.j = pc.j
WHERE cls.class = 'uncertain'"""
