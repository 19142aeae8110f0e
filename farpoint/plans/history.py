"""How each daily load changed the outliers of its data set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farpoint.functions.geometry import offsets
from farpoint.operators.neighbors import filled_with, neighbor_pairs_of
from farpoint.plans.common import gridded

_BLOCK3 = [(di, dj) for di in (-1, 0, 1) for dj in (-1, 0, 1)]


def crowded_since(cells: DataFrame, params: DataFrame) -> DataFrame:
    """Per cell, the first load after which its 3x3 block holds more than ``min_neighbors`` points.

    From then on none of the cell's points is an outlier. Returns ``dataset_id, i, j, crowded``,
    null where the block never fills. Counted from cells and loads alone.
    """
    loads = cells.groupBy("dataset_id", "i", "j", "load_batch").agg(F.count(F.lit(1)).alias("n"))
    spread = loads.withColumn("o", F.explode(offsets(_BLOCK3))).groupBy(
        "dataset_id", (F.col("i") + F.col("o.di")).alias("i"), (F.col("j") + F.col("o.dj")).alias("j"), "load_batch"
    ).agg(F.sum("n").alias("n"))
    so_far = Window.partitionBy("dataset_id", "i", "j").orderBy("load_batch").rowsBetween(Window.unboundedPreceding, 0)
    held = spread.withColumn("held", F.sum("n").over(so_far)).join(params.select("dataset_id", "min_neighbors"), "dataset_id")
    return held.groupBy("dataset_id", "i", "j").agg(F.min(F.when(F.col("held") > F.col("min_neighbors"), F.col("load_batch"))).alias("crowded"))


def _joined_spans(points: DataFrame, cells: DataFrame, params: DataFrame) -> DataFrame:
    """``outlier_spans`` of ``points`` among ``cells``, as a join of cells, for tiles with very many points.

    Only points that came before their block was crowded are compared, at most ``min_neighbors``
    per cell, and only with points of loads up to then.
    """
    early = points.join(crowded_since(cells, params), ["dataset_id", "i", "j"]).filter(F.col("crowded").isNull() | (F.col("load_batch") < F.col("crowded")))
    early = early.withColumnRenamed("load_batch", "since")
    pairs = neighbor_pairs_of(early, cells, params, ("since", "crowded"), ("load_batch",))
    pairs = pairs.filter(F.col("crowded").isNull() | (F.col("load_batch") < F.col("crowded")))
    gained = pairs.groupBy("dataset_id", F.col("outlier_id").alias("point_id"), F.greatest("since", "load_batch").alias("load_batch")).agg(F.count(F.lit(1)).alias("n"))
    so_far = Window.partitionBy("dataset_id", "point_id").orderBy("load_batch").rowsBetween(Window.unboundedPreceding, 0)
    enough = (
        gained.withColumn("held", F.sum("n").over(so_far)).join(params.select("dataset_id", "min_neighbors"), "dataset_id")
        .filter(F.col("held") >= F.col("min_neighbors")).groupBy("dataset_id", "point_id").agg(F.min("load_batch").alias("enough"))
    )
    return (
        early.join(enough, ["dataset_id", "point_id"], "left")
        .select("dataset_id", "point_id", "since", F.coalesce("enough", "crowded").alias("cleared"))
        .filter(F.col("cleared").isNull() | (F.col("cleared") > F.col("since")))
    )


def outlier_spans(cells: DataFrame, params: DataFrame) -> DataFrame:
    """Points that were outliers after some load: ``dataset_id, point_id, since, cleared``.

    ``since`` is the point's own load, ``cleared`` the load that brought its last missing
    neighbour, or null. ``cells`` are gridded points with ``load_batch``.
    """
    loads = sorted(r["load_batch"] for r in cells.filter("load_batch IS NOT NULL").select("load_batch").distinct().collect())
    # Points without a load count as neighbours that were there before all loads.
    batches = F.array(F.lit(None).cast("int"), *map(F.lit, loads))
    kind = F.coalesce(F.array_position(batches, F.col("load_batch")), F.lit(1)).cast("int") - 1
    found, crowded = filled_with(cells.withColumn("kind", kind), params, len(loads) + 1)
    spans = found.filter("kind > 0").select("dataset_id", "point_id", F.get(batches, F.col("kind")).alias("since"), F.get(batches, F.col("filled")).alias("cleared"))
    return spans if crowded is None else spans.unionByName(_joined_spans(crowded.drop("kind"), cells, params))


def outlier_load_history(spark: SparkSession, root: str) -> DataFrame:
    """Per data set and load: its new points, those that were outliers after it, earlier outliers it cleared, and all outliers after it.

    Returns ``dataset_id, load_batch, new_points, new_outliers, cleared, outliers``.
    """
    cells, params = gridded(spark, root, extra=("load_batch",))
    spans = outlier_spans(cells, params)
    came = F.struct(F.col("since").alias("load_batch"), F.lit(1).alias("new"), F.lit(0).alias("gone"))
    went = F.struct(F.col("cleared").alias("load_batch"), F.lit(0).alias("new"), F.lit(1).alias("gone"))
    changes = spans.select("dataset_id", F.inline(F.array(came, went))).groupBy("dataset_id", "load_batch").agg(
        F.sum("new").alias("new_outliers"), F.sum("gone").alias("cleared")
    )
    loads = cells.groupBy("dataset_id", "load_batch").agg(F.count(F.lit(1)).alias("new_points"))
    so_far = Window.partitionBy("dataset_id").orderBy("load_batch").rowsBetween(Window.unboundedPreceding, 0)
    return loads.join(changes, ["dataset_id", "load_batch"], "left").fillna(0, ["new_outliers", "cleared"]).withColumn(
        "outliers", F.sum(F.col("new_outliers") - F.col("cleared")).over(so_far)
    ).select("dataset_id", "load_batch", "new_points", "new_outliers", "cleared", "outliers")


OUTLIER_LOAD_HISTORY_SQL = """
WITH up AS (
  SELECT p.dataset_id, p.point_id, p.x, p.y, p.load_batch AS b, s.dist_d AS d, s.min_neighbors AS m
  FROM points p JOIN point_sets s USING (dataset_id)
  WHERE isfinite(s.dist_d) AND s.dist_d > 0 AND s.min_neighbors >= 0 AND isfinite(p.x) AND isfinite(p.y)
),
near AS (
  SELECT a.point_id, list_sort(list(greatest(a.b, b.b))) AS loads
  FROM up a JOIN up b ON a.dataset_id = b.dataset_id AND a.point_id <> b.point_id
   AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= a.d
  GROUP BY ALL
),
spans AS (SELECT up.dataset_id, up.b, CASE WHEN m = 0 THEN up.b ELSE coalesce(near.loads[m], 2147483647) END AS cleared FROM up LEFT JOIN near USING (point_id)),
loads AS (SELECT DISTINCT dataset_id, b FROM up)
SELECT l.dataset_id, l.b AS load_batch, count(*) FILTER (s.b = l.b) AS new_points,
       count(*) FILTER (s.b = l.b AND s.cleared > l.b) AS new_outliers,
       count(*) FILTER (s.b < l.b AND s.cleared = l.b) AS cleared, count(*) FILTER (s.cleared > l.b) AS outliers
FROM loads l JOIN spans s ON s.dataset_id = l.dataset_id AND s.b <= l.b GROUP BY ALL"""
