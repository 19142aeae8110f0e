"""The grid approximation of distance-based outliers.

Points are put in square cells of side ``D / sqrt(8)``, whose diagonal is ``D/2``.
Every point of a cell's 3x3 block is within ``D`` of every point of the cell, and
no point outside its 7x7 block is. So for a point of a cell with counts ``n3`` and
``n7`` over those blocks, ``n3 - 1 <= neighbours <= n7 - 1``: a cell with
``n7 <= M`` holds only outliers ("sure"), one with ``n3 > M`` none ("inlier"),
and the rest are "uncertain".

All operators work on many data sets at once; each row carries ``dataset_id`` and
thresholds come from a parameter table with one row per data set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.geometry import cell_index
from farpoint.operators import tiles
from farpoint.operators.joins import top_k_per_group

SURE, UNCERTAIN, INLIER = "sure", "uncertain", "inlier"


def assign_cells(points: DataFrame, params: DataFrame) -> DataFrame:
    """Adds the cell ``i, j`` of each point, with side ``dist_d / sqrt(8)`` of its data set.

    ``points`` needs ``dataset_id, x, y``; ``params`` needs ``dataset_id, dist_d``.
    Points of data sets missing from ``params`` are dropped.
    """
    d = params.select("dataset_id", F.col("dist_d").alias("_d"))
    return (
        points.join(d, "dataset_id")
        .withColumn("i", cell_index(F.col("x"), F.col("_d")))
        .withColumn("j", cell_index(F.col("y"), F.col("_d")))
        .drop("_d")
    )


def cell_counts(cells: DataFrame, weight: str | None = None) -> DataFrame:
    """Points per non-empty cell: ``dataset_id, i, j, size``.

    With ``weight``, each row stands for that many points (distinct coordinates
    with their multiplicity). Partial aggregation runs before the shuffle.
    """
    size = F.sum(weight) if weight else F.count(F.lit(1))
    return cells.groupBy("dataset_id", "i", "j").agg(size.cast("long").alias("size"))


def cell_neighborhoods(counts: DataFrame) -> DataFrame:
    """Adds ``n3`` and ``n7``: points in the 3x3 and 7x7 blocks around each non-empty cell.

    ``counts`` has one row per cell. It goes to its tile and to those that it is in reach of, and
    each tile sums the blocks of its own cells.
    """
    rows = tiles.spread(counts.select("dataset_id", "i", "j", "size"))
    return tiles.Groups(rows).of(rows).applyInArrow(_block_sizes, "dataset_id long, i long, j long, size long, n3 long, n7 long")


def _block_sizes(table: pa.Table) -> pa.Table:
    cell = tiles.cell_numbers(table)
    order = np.argsort(cell)
    home, size = (c[order] for c in tiles.columns(table, "home", "size"))
    n3, n7 = tiles.block_sizes(cell[order], size)
    found = table.take(order[home])
    i, j = tiles.cells_at(found)
    return pa.table([found.column("dataset_id"), i, j, size[home], n3[home], n7[home]], ["dataset_id", "i", "j", "size", "n3", "n7"])


def classify_cells(neighborhoods: DataFrame, params: DataFrame) -> DataFrame:
    """Adds ``class``: sure when ``n7 <= M``, else uncertain when ``n3 <= M``, else inlier."""
    m = params.select("dataset_id", F.col("min_neighbors").alias("_m"))
    return (
        neighborhoods.join(m, "dataset_id")
        .withColumn(
            "class",
            F.when(F.col("n7") <= F.col("_m"), F.lit(SURE))
            .when(F.col("n3") <= F.col("_m"), F.lit(UNCERTAIN))
            .otherwise(F.lit(INLIER)),
        )
        .drop("_m")
    )


def approx_outlier_counts(classes: DataFrame) -> DataFrame:
    """Per data set: points (not cells) in sure cells and in uncertain cells, 0 when none."""
    return classes.groupBy("dataset_id").agg(
        F.coalesce(F.sum(F.when(F.col("class") == SURE, F.col("size"))), F.lit(0)).cast("long").alias("sure"),
        F.coalesce(F.sum(F.when(F.col("class") == UNCERTAIN, F.col("size"))), F.lit(0)).cast("long").alias("uncertain"),
    )


def smallest_cells(counts: DataFrame, params: DataFrame) -> DataFrame:
    """Per data set the ``top_k`` non-empty cells with fewest points (ties by ``i``, then ``j``)."""
    k = params.select("dataset_id", F.col("top_k").alias("_k"))
    ranked = top_k_per_group(
        counts.join(k, "dataset_id"),
        ["dataset_id"],
        [F.col("size"), F.col("i"), F.col("j")],
        F.col("_k"),
    )
    return ranked.select("dataset_id", F.col("rank").cast("int"), "i", "j", "size")
