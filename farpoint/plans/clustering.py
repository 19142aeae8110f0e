"""k-center queries over ``points`` and ``point_sets``.

A data set is usable here when ``centers_k >= 1`` and, where it is cut into parts,
``partitions_l >= 1``; its usable points are those with non-null, finite coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators import grid, kcenter
from farpoint.plans.common import KCENTER_PARAMS, point_params, usable_points
from farpoint.sources.params import small_table

#: Loads before this one train the novelty model; later ones are scored.
NOVELTY_TRAIN_BEFORE = 28


def _inputs(spark: SparkSession, root: str, needed=KCENTER_PARAMS, extra=()):
    params = point_params(spark, root, needed)
    pts = usable_points(spark, root, extra).join(params.select("dataset_id"), "dataset_id")
    return pts, params


def farthest_first_centers(spark: SparkSession, root: str) -> DataFrame:
    """Sequential FFT over each whole data set: up to ``k`` centres in order of choice."""
    pts, params = _inputs(spark, root, ("centers_k",))
    return kcenter.sequential_centers(pts, params).select("dataset_id", "rank", "point_id", "x", "y", "chosen_at")


def fft_radius_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per data set, the radius of the first ``c`` FFT centres for c = 1 .. k."""
    pts, params = _inputs(spark, root)
    return kcenter.sequential_centers(pts, params).select("dataset_id", F.col("rank").alias("centers"), "radius")


def kcenter_coreset(spark: SparkSession, root: str) -> DataFrame:
    """Round one of two-round k-center: FFT centres within each part."""
    pts, params = _inputs(spark, root)
    return kcenter.coreset(pts, params).select("dataset_id", "part", "rank", "point_id")


def kcenter_centers(spark: SparkSession, root: str) -> DataFrame:
    """Two-round k-center centres in order of choice."""
    pts, params = _inputs(spark, root)
    return kcenter.two_round_centers(pts, params).select("dataset_id", "rank", "point_id", "x", "y")


def _assigned(spark: SparkSession, root: str):
    pts, params = _inputs(spark, root)
    centers = small_table(kcenter.two_round_centers(pts, params).persist())
    return kcenter.nearest_center(pts, centers), centers, pts


def nearest_center(spark: SparkSession, root: str) -> DataFrame:
    """Every usable point with its nearest two-round centre and the distance."""
    assigned, _, _ = _assigned(spark, root)
    return assigned.select("point_id", "dataset_id", "center_rank", "dist")


def clustering_radius(spark: SparkSession, root: str) -> DataFrame:
    """Per data set: number of centres and the two-round k-center radius."""
    assigned, centers, _ = _assigned(spark, root)
    n = centers.groupBy("dataset_id").agg(F.count(F.lit(1)).cast("int").alias("centers"))
    return n.join(kcenter.radius(assigned), "dataset_id").select("dataset_id", "centers", "radius")


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per two-round centre: points served and the farthest of them."""
    assigned, _, _ = _assigned(spark, root)
    return assigned.groupBy("dataset_id", "center_rank").agg(
        F.count(F.lit(1)).alias("points"), F.max("dist").alias("max_dist")
    )


def kcenter_separation(spark: SparkSession, root: str) -> DataFrame:
    """Per data set: the smallest distance between two two-round centres.

    In FFT order each centre's ``chosen_at`` is its distance to the nearest
    earlier centre, so the smallest over centres is the smallest over all pairs;
    no pairs are formed.
    """
    pts, params = _inputs(spark, root)
    centers = kcenter.two_round_centers(pts, params)
    return centers.groupBy("dataset_id").agg(
        F.count(F.lit(1)).cast("int").alias("centers"), F.min("chosen_at").alias("min_separation")
    )


def kcenter_coreset_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per data set: radius of sequential FFT, of two-round k-center, and their ratio."""
    assigned, _, pts = _assigned(spark, root)
    _, params = _inputs(spark, root)
    seq = kcenter.sequential_centers(pts, params).groupBy("dataset_id").agg(F.min("radius").alias("radius_sequential"))
    two = kcenter.radius(assigned).withColumnRenamed("radius", "radius_two_round")
    return seq.join(two, "dataset_id").select(
        "dataset_id",
        "radius_sequential",
        "radius_two_round",
        F.when(F.col("radius_sequential") != 0, F.col("radius_two_round") / F.col("radius_sequential")).alias("ratio"),
    )


def kcenter_radius_outliers(pts: DataFrame, params: DataFrame, centers: DataFrame | None = None) -> DataFrame:
    """Per data set: two-round radius, then sure and uncertain points with D = radius.

    Returns ``dataset_id, points, centers, radius, sure, uncertain``; sure and
    uncertain are null when the radius is 0 (all points on centres). ``centers`` are the
    two-round centres, when the caller has them already.
    """
    centers = small_table(centers if centers is not None else kcenter.two_round_centers(pts, params).persist())
    assigned = kcenter.nearest_center(pts, centers)
    summary = (
        assigned.groupBy("dataset_id")
        .agg(F.count(F.lit(1)).alias("points"), F.max("dist").alias("radius"))
        .join(centers.groupBy("dataset_id").agg(F.count(F.lit(1)).cast("int").alias("centers")), "dataset_id")
    )
    radius_params = small_table(
        summary.filter(F.col("radius") > 0)
        .join(params.select("dataset_id", "min_neighbors"), "dataset_id")
        .select("dataset_id", F.col("radius").alias("dist_d"), "min_neighbors")
    )
    cells = grid.assign_cells(pts, radius_params)
    classes = grid.classify_cells(grid.cell_neighborhoods(grid.cell_counts(cells)), radius_params)
    approx = grid.approx_outlier_counts(classes)
    return summary.join(approx, "dataset_id", "left").select(
        "dataset_id", "points", "centers", "radius", "sure", "uncertain"
    )


def kcenter_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Grid outliers per data set with D set to its two-round k-center radius."""
    pts, params = _inputs(spark, root, KCENTER_PARAMS + ("min_neighbors",))
    return kcenter_radius_outliers(pts, params).select("dataset_id", "radius", "sure", "uncertain")


def novelty_by_kcenter(spark: SparkSession, root: str) -> DataFrame:
    """Fit two-round k-center on early loads; flag later points beyond the fitted radius."""
    pts, params = _inputs(spark, root, extra=("load_batch",))
    train = pts.filter(F.col("load_batch") < NOVELTY_TRAIN_BEFORE).drop("load_batch")
    later = pts.filter(F.col("load_batch") >= NOVELTY_TRAIN_BEFORE).drop("load_batch")
    centers = small_table(kcenter.two_round_centers(train, params).persist())
    fitted = kcenter.radius(kcenter.nearest_center(train, centers)).withColumnRenamed("radius", "train_radius")
    scored = kcenter.nearest_center(later, centers)
    return scored.join(small_table(fitted), "dataset_id").select(
        "point_id", "dataset_id", "center_rank", "dist", (F.col("dist") > F.col("train_radius")).alias("novel")
    )


def _fft_cte(name: str, src: str) -> str:
    """A recursive CTE ``name`` running FFT over ``src(g1, g2, point_id, x, y, k)`` per (g1, g2)."""
    return f"""
{name} AS (
  SELECT g1, g2, 1 AS rank, point_id, x, y, CAST(NULL AS DOUBLE) AS chosen_at, [struct_pack(cx := x, cy := y)] AS cs
  FROM (SELECT *, row_number() OVER (PARTITION BY g1, g2 ORDER BY point_id) AS rn FROM {src}) s WHERE rn = 1
  UNION ALL
  SELECT g1, g2, rank, point_id, x, y, chosen_at, list_append(cs, struct_pack(cx := x, cy := y)) FROM (
    SELECT *, row_number() OVER (PARTITION BY g1, g2 ORDER BY chosen_at DESC, point_id) AS rn FROM (
      SELECT f.g1, f.g2, f.rank + 1 AS rank, s.point_id, s.x, s.y, f.cs,
             list_min(list_transform(f.cs, lambda c: sqrt((s.x - c.cx) * (s.x - c.cx) + (s.y - c.cy) * (s.y - c.cy)))) AS chosen_at
      FROM {name} f JOIN {src} s ON s.g1 = f.g1 AND s.g2 = f.g2
      WHERE f.rank < s.k
    ) a
  ) b WHERE rn = 1 AND chosen_at > 0
)"""


_SQL_KCENTER_INPUT = """
ps AS (SELECT * FROM point_sets WHERE coalesce(centers_k >= 1, false) AND coalesce(partitions_l >= 1, false)),
up AS (
  SELECT p.point_id, p.dataset_id, p.x, p.y, p.load_batch, ps.centers_k AS k, ps.partitions_l AS l, ps.min_neighbors AS m
  FROM points p JOIN ps USING (dataset_id) WHERE isfinite(p.x) AND isfinite(p.y)
)"""


def _two_round_sql(points: str = "up") -> str:
    """CTEs ``core`` (round one per part) and ``cen`` (round two) over a point relation."""
    return f"""
src1 AS (SELECT dataset_id AS g1, CAST(((point_id % l) + l) % l AS INTEGER) AS g2, point_id, x, y, k FROM {points}),
{_fft_cte("core", "src1").strip()},
src2 AS (SELECT c.g1, 0 AS g2, c.point_id, c.x, c.y, p.k FROM core c JOIN (SELECT DISTINCT dataset_id, k FROM {points}) p ON p.dataset_id = c.g1),
{_fft_cte("cen", "src2").strip()},
asg AS (
  SELECT point_id, dataset_id, CAST(b.r AS INTEGER) AS center_rank, b.d AS dist FROM (
    SELECT u.point_id, u.dataset_id,
           list_min(list_transform(c.cs, lambda e: {{'d': sqrt((u.x - e.cx) * (u.x - e.cx) + (u.y - e.cy) * (u.y - e.cy)), 'r': e.r}})) AS b
    FROM {points} u JOIN (
      SELECT g1 AS dataset_id, list(struct_pack(r := rank, cx := x, cy := y) ORDER BY rank) AS cs FROM cen GROUP BY g1
    ) c USING (dataset_id)
  ) t
)"""


_SEQ = f"""WITH RECURSIVE {_SQL_KCENTER_INPUT.strip()},
src AS (SELECT dataset_id AS g1, 0 AS g2, point_id, x, y, k FROM up),
{_fft_cte("fft", "src").strip()}"""

_TWO = f"WITH RECURSIVE {_SQL_KCENTER_INPUT.strip()},{_two_round_sql()}"

FARTHEST_FIRST_CENTERS_SQL = _SEQ.replace(" AND coalesce(partitions_l >= 1, false)", "") + """
SELECT g1 AS dataset_id, CAST(rank AS INTEGER) AS rank, point_id, x, y, chosen_at FROM fft"""

FFT_RADIUS_CURVE_SQL = _SEQ + """
SELECT dataset_id, CAST(c AS INTEGER) AS centers, max(nd) AS radius FROM (
  SELECT u.dataset_id, f.c, u.point_id,
         min(sqrt((u.x - g.x) * (u.x - g.x) + (u.y - g.y) * (u.y - g.y))) AS nd
  FROM up u
  JOIN (SELECT g1, rank AS c FROM fft) f ON f.g1 = u.dataset_id
  JOIN fft g ON g.g1 = u.dataset_id AND g.rank <= f.c
  GROUP BY ALL
) t GROUP BY ALL"""

KCENTER_CORESET_SQL = _TWO + """
SELECT g1 AS dataset_id, g2 AS part, CAST(rank AS INTEGER) AS rank, point_id FROM core"""

KCENTER_CENTERS_SQL = _TWO + """
SELECT g1 AS dataset_id, CAST(rank AS INTEGER) AS rank, point_id, x, y FROM cen"""

NEAREST_CENTER_SQL = _TWO + """
SELECT point_id, dataset_id, center_rank, dist FROM asg"""

CLUSTERING_RADIUS_SQL = _TWO + """
SELECT a.dataset_id, CAST(n.centers AS INTEGER) AS centers, max(a.dist) AS radius
FROM asg a JOIN (SELECT g1 AS dataset_id, count(*) AS centers FROM cen GROUP BY ALL) n USING (dataset_id)
GROUP BY ALL"""

CLUSTER_SIZES_SQL = _TWO + """
SELECT dataset_id, center_rank, count(*) AS points, max(dist) AS max_dist FROM asg GROUP BY ALL"""

KCENTER_SEPARATION_SQL = _TWO + """
SELECT a.g1 AS dataset_id, CAST(count(DISTINCT a.rank) AS INTEGER) AS centers,
       min(CASE WHEN a.rank <> b.rank THEN sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) END) AS min_separation
FROM cen a JOIN cen b ON a.g1 = b.g1 GROUP BY ALL"""

KCENTER_CORESET_QUALITY_SQL = f"""WITH RECURSIVE {_SQL_KCENTER_INPUT.strip()},{_two_round_sql()},
src AS (SELECT dataset_id AS g1, 0 AS g2, point_id, x, y, k FROM up),
{_fft_cte("fft", "src").strip()},
seq AS (
  SELECT dataset_id, max(nd) AS radius_sequential FROM (
    SELECT u.dataset_id, u.point_id, min(sqrt((u.x - f.x) * (u.x - f.x) + (u.y - f.y) * (u.y - f.y))) AS nd
    FROM up u JOIN fft f ON f.g1 = u.dataset_id GROUP BY ALL
  ) t GROUP BY ALL
),
two AS (SELECT dataset_id, max(dist) AS radius_two_round FROM asg GROUP BY ALL)
SELECT dataset_id, radius_sequential, radius_two_round,
       CASE WHEN radius_sequential <> 0 THEN radius_two_round / radius_sequential END AS ratio
FROM seq JOIN two USING (dataset_id)"""

KCENTER_OUTLIERS_SQL = f"""WITH RECURSIVE {_SQL_KCENTER_INPUT.replace("coalesce(partitions_l >= 1, false))", "coalesce(partitions_l >= 1, false) AND coalesce(min_neighbors >= 0, false))").strip()},{_two_round_sql()},
rad AS (SELECT dataset_id, max(dist) AS radius FROM asg GROUP BY ALL),
pc AS (
  SELECT u.dataset_id, u.m, CAST(floor(u.x / (r.radius / sqrt(8.0))) AS BIGINT) AS i, CAST(floor(u.y / (r.radius / sqrt(8.0))) AS BIGINT) AS j
  FROM up u JOIN rad r USING (dataset_id) WHERE r.radius > 0
),
cc AS (SELECT dataset_id, m, i, j, count(*) AS size FROM pc GROUP BY ALL),
nb AS (
  SELECT a.dataset_id, a.m, a.i, a.j, a.size,
         sum(CASE WHEN abs(b.i - a.i) <= 1 AND abs(b.j - a.j) <= 1 THEN b.size ELSE 0 END) AS n3, sum(b.size) AS n7
  FROM cc a JOIN cc b ON a.dataset_id = b.dataset_id AND abs(b.i - a.i) <= 3 AND abs(b.j - a.j) <= 3 GROUP BY ALL
),
ap AS (
  SELECT dataset_id,
         CAST(coalesce(sum(CASE WHEN n7 <= m THEN size END), 0) AS BIGINT) AS sure,
         CAST(coalesce(sum(CASE WHEN n7 > m AND n3 <= m THEN size END), 0) AS BIGINT) AS uncertain
  FROM nb GROUP BY ALL
)
SELECT r.dataset_id, r.radius, ap.sure, ap.uncertain FROM rad r LEFT JOIN ap USING (dataset_id)"""

NOVELTY_BY_KCENTER_SQL = f"""WITH RECURSIVE {_SQL_KCENTER_INPUT.strip()},
tr AS (SELECT * FROM up WHERE load_batch < {NOVELTY_TRAIN_BEFORE}),
{_two_round_sql("tr")},
trad AS (SELECT dataset_id, max(dist) AS train_radius FROM asg GROUP BY ALL),
later AS (SELECT * FROM up WHERE load_batch >= {NOVELTY_TRAIN_BEFORE}),
sc AS (
  SELECT point_id, dataset_id, CAST(b.r AS INTEGER) AS center_rank, b.d AS dist FROM (
    SELECT u.point_id, u.dataset_id,
           list_min(list_transform(c.cs, lambda e: {{'d': sqrt((u.x - e.cx) * (u.x - e.cx) + (u.y - e.cy) * (u.y - e.cy)), 'r': e.r}})) AS b
    FROM later u JOIN (
      SELECT g1 AS dataset_id, list(struct_pack(r := rank, cx := x, cy := y) ORDER BY rank) AS cs FROM cen GROUP BY g1
    ) c USING (dataset_id)
  ) t
)
SELECT sc.point_id, sc.dataset_id, sc.center_rank, sc.dist, sc.dist > trad.train_radius AS novel
FROM sc JOIN trad USING (dataset_id)"""
