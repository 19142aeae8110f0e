"""Clusters of dense points: core points within D of each other share one, and so on along chains.

Core points of one grid cell are always within D of each other, so cells are linked instead of
points. Most neighbouring cells lie wholly within D by their bounding boxes. Only cells that
these links leave apart are looked at more closely: their boxes are halved until they are
within D, beyond it, or hold so few points that these can be compared one by one. A very dense
cell so costs little more than a thin one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.geometry import box, box_max_dist, box_min_dist, cell_index, dist
from farpoint.operators import tiles
from farpoint.operators.components import connected_components
from farpoint.session import saved, work_dir

#: Two boxes with at most so many pairs of points are compared point by point.
COMPARED_PAIRS = 4096
#: How often a cell is halved at most. Boxes are then a millionth of a cell wide.
HALVINGS = 20

#: Pairs of cells, with the groups that they belong to.
LINKS = "dataset_id long, a_i long, a_j long, b_i long, b_j long, d double, sure boolean, a long, b long"
_BOX = ("x0", "x1", "y0", "y1")


def _boxes(points: DataFrame, halvings: int) -> DataFrame:
    """Number of points and bounding box per cell of ``D / sqrt(8)``, halved so many times."""
    return _indexed(points, halvings).groupBy("dataset_id", "i", "j").agg(
        F.count(F.lit(1)).alias("size"), F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")
    )


def _indexed(points: DataFrame, halvings: int) -> DataFrame:
    """Coordinates with their cell. Halving a side is exact, so two halved cells make up each cell."""
    side = F.col("d") / F.lit(float(1 << halvings))
    return points.select("dataset_id", "d", "x", "y", cell_index(F.col("x"), side).alias("i"), cell_index(F.col("y"), side).alias("j"))


def _side(boxes: DataFrame, side: str) -> DataFrame:
    """Boxes with the names that they have on one side of a pair."""
    return boxes.select("dataset_id", *[F.col(c).alias(f"{side}{c}") for c in boxes.columns if c != "dataset_id"])


def _measured(pairs: DataFrame, boxes: DataFrame) -> DataFrame:
    """Pairs of cells that may hold points within D, with both boxes; ``sure`` if all their points are."""
    a, b = _side(boxes, "a_"), _side(boxes, "b_")
    met = pairs.join(a, ["dataset_id", "a_i", "a_j"]).join(b, ["dataset_id", "b_i", "b_j"])
    near, far = box_min_dist(box("a_"), box("b_")), box_max_dist(box("a_"), box("b_"))
    return met.filter(near <= F.col("d")).withColumn("sure", far <= F.col("d"))


def touching_groups(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Which groups have points within D of each other: distinct ``a, b``.

    ``pairs`` has the cells to look at as ``dataset_id, a_i, a_j, b_i, b_j``, with ``d`` and the
    groups ``a, b`` that they belong to; ``points`` has ``dataset_id, d, x, y``.
    """
    folder, halvings, found = work_dir(pairs.sparkSession, "touching"), 0, []
    keys = ["dataset_id", "a_i", "a_j", "b_i", "b_j", "d", "a", "b"]
    while True:
        met = saved(_measured(pairs, _boxes(points, halvings)).select(*keys, "sure", (F.col("a_size") * F.col("b_size")).alias("n")), f"{folder}/{halvings}")
        found.append(met.filter("sure").select("a", "b"))
        few = F.col("n") <= COMPARED_PAIRS if halvings < HALVINGS else F.lit(True)
        at = _indexed(points, halvings).drop("d")
        compared = met.filter(~F.col("sure") & few).join(_side(at, "a_"), ["dataset_id", "a_i", "a_j"]).join(_side(at, "b_"), ["dataset_id", "b_i", "b_j"])
        found.append(compared.filter(dist(F.col("a_x"), F.col("a_y"), F.col("b_x"), F.col("b_y")) <= F.col("d")).select("a", "b"))
        pairs = met.filter(~F.col("sure") & ~few).join(met.filter("sure").select("a", "b").distinct(), ["a", "b"], "left_anti")
        if pairs.isEmpty():
            break
        halves = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(("a_i", "a_j", "b_i", "b_j"), bits)]) for bits in _HALVES])
        pairs = pairs.withColumn("_h", F.explode(halves)).select(
            "dataset_id", *[(2 * F.col(c) + F.col(f"_h.{c}")).alias(c) for c in ("a_i", "a_j", "b_i", "b_j")], "d", "a", "b"
        )
        halvings += 1
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.distinct()


_HALVES = [tuple(n >> k & 1 for k in range(4)) for n in range(16)]


def _renamed(column: str, groups: DataFrame, df: DataFrame) -> DataFrame:
    """``df`` with the group that each value of ``column`` has come to belong to."""
    to = groups.select(F.col("node").alias(column), F.col("component").alias("_to"))
    return df.join(to, column, "left").withColumn(column, F.coalesce("_to", column)).drop("_to")


def cluster_cells(core: DataFrame, params: DataFrame) -> DataFrame:
    """The cluster of each cell that holds core points: ``dataset_id, i, j, cluster_id``.

    ``core`` has the core points as ``point_id, dataset_id, x, y, i, j``, ``params`` their
    ``dist_d``. A cluster is named by its lowest ``point_id``; ids are unique across data sets.
    """
    folder = work_dir(core.sparkSession, "clusters")
    d = params.select("dataset_id", F.col("dist_d").alias("d"))
    boxes = core.groupBy("dataset_id", "i", "j").agg(
        F.min("point_id").alias("node"), F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")
    )
    boxes = saved(boxes, f"{folder}/cells")
    spread = tiles.spread(boxes)
    links = tiles.Groups(spread).of(spread.join(d, "dataset_id")).applyInArrow(tiles.box_links, LINKS)
    pairs = saved(links, f"{folder}/pairs")

    groups = connected_components(pairs.filter("sure").select("a", "b"))
    apart = _renamed("b", groups, _renamed("a", groups, pairs.filter("NOT sure").drop("sure"))).filter("a != b")
    apart = saved(apart, f"{folder}/apart")
    ends = apart.select("dataset_id", F.inline(F.array(*[F.struct(F.col(f"{e}_i").alias("i"), F.col(f"{e}_j").alias("j")) for e in "ab"])))
    core = core.join(ends.distinct(), ["dataset_id", "i", "j"], "left_semi")
    points = core.select("dataset_id", (F.col("x") + F.lit(0.0)).alias("x"), (F.col("y") + F.lit(0.0)).alias("y")).distinct().join(d, "dataset_id")
    merged = connected_components(touching_groups(apart, points))
    named = boxes.select("dataset_id", "i", "j", F.col("node").alias("cluster_id"))
    return _renamed("cluster_id", merged, _renamed("cluster_id", groups, named))
