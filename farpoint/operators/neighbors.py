"""Exact neighbour counts and pairs within distance D, found tile by tile or as grid-pruned range joins.

A naive self-join compares all N^2 pairs. Here points are bucketed into the grid
cells of ``farpoint.operators.grid`` and only cells of the same 7x7 block meet.
Most of them do so inside a tile of ``farpoint.operators.tiles``, which moves each
point about 1.5 times. Tiles with very many points are joined cell by cell instead.
Either way, cell pairs are classed by the bounding boxes of the points they actually hold:

* every pair within D (box far distance <= D): the target cell counts whole;
* no pair within D (box near distance > D): the target cell is skipped;
* otherwise each probe point is tested against the target box the same way, and
  only the boxes it straddles are joined point by point.

Rounding is monotone, so the box bounds hold for the computed distances and the
counts are exact, not approximate. Points with identical coordinates are merged
first (``distinct_coords``) with a multiplicity, so a large group of copies costs
one row, not one per copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.functions.geometry import BLOCK7, box, box_max_dist, box_min_dist, cell_index, dist, offsets, point_box
from farpoint.operators import grid, tiles
from farpoint.operators.joins import join_small
from farpoint.session import saved, ship_package, work_dir

_KEY = ["dataset_id", "x", "y"]

#: Straddled target cells holding more points than this are split into sub-boxes.
REFINE_ABOVE = 256
#: Sub-boxes per cell side when a cell is refined.
SUB_PER_SIDE = 8
#: Rows of a block of points whose distances to those of another block are summed in one task.
BLOCK_ROWS = 100_000
#: Distances that are held at once while they are summed.
DISTANCES = 50_000


def distinct_coords(cells: DataFrame) -> DataFrame:
    """Distinct coordinates per data set with their multiplicity ``mult``.

    ``cells`` needs ``dataset_id, x, y, i, j``. Grouping on doubles treats -0.0
    and 0.0 as equal.
    """
    return cells.groupBy("dataset_id", "x", "y", "i", "j").agg(F.count(F.lit(1)).alias("mult"))


def cell_boxes(coords: DataFrame, weight: str | None = "mult", extra: tuple[str, ...] = ()) -> DataFrame:
    """Per non-empty cell: ``size`` and the bounding box ``x0, x1, y0, y1`` of its points.

    ``extra`` names further weight columns summed as ``size_<name>``.
    """
    size = F.sum(weight) if weight else F.count(F.lit(1))
    return coords.groupBy("dataset_id", "i", "j").agg(
        size.cast("long").alias("size"),
        *[F.sum(w).cast("long").alias(f"size_{w}") for w in extra],
        F.min("x").alias("x0"),
        F.max("x").alias("x1"),
        F.min("y").alias("y0"),
        F.max("y").alias("y1"),
    )


def _cell_pairs(probe_boxes: DataFrame, target_boxes: DataFrame, d: DataFrame, block, extra: tuple[str, ...] = ()) -> DataFrame:
    """Probe cell x target cell pairs of a block, with both boxes and ``_d``."""
    spread = probe_boxes.select(
        "dataset_id", "i", "j", "x0", "x1", "y0", "y1", F.explode(offsets(block)).alias("o")
    ).select(
        "dataset_id", "i", "j", "x0", "x1", "y0", "y1",
        (F.col("i") + F.col("o.di")).alias("ti"),
        (F.col("j") + F.col("o.dj")).alias("tj"),
        F.col("o.di").alias("di"),
        F.col("o.dj").alias("dj"),
    )
    t = target_boxes.select(
        "dataset_id",
        F.col("i").alias("ti"), F.col("j").alias("tj"), F.col("size").alias("tsize"),
        *[F.col(f"size_{w}").alias(f"tsize_{w}") for w in extra],
        F.col("x0").alias("t_x0"), F.col("x1").alias("t_x1"), F.col("y0").alias("t_y0"), F.col("y1").alias("t_y1"),
    )
    return spread.join(t, ["dataset_id", "ti", "tj"]).join(d, "dataset_id")


def within_counts(
    probe: DataFrame,
    target: DataFrame,
    params: DataFrame,
    prune_at: str | None = None,
    extra: tuple[str, ...] = (),
    probe_boxes: DataFrame | None = None,
    target_boxes: DataFrame | None = None,
    refine: bool | None = None,
) -> DataFrame:
    """For each probe coordinate, the number of target points within ``dist_d`` of it.

    ``probe`` has ``dataset_id, x, y, i, j`` (distinct rows); ``target`` has the
    same plus ``mult``. A target point at the probe's own coordinates counts, so
    when probe points are also targets, ``within - 1`` is the neighbour count.
    ``extra`` names further weight columns of ``target`` that are summed over the
    same neighbourhood as ``within_<name>`` (for example, only the newest points).

    With ``prune_at`` (a parameter column such as ``min_neighbors``), probe
    coordinates already known to have ``within - 1 >= that`` from whole cells and
    whole boxes are dropped before any point-by-point test; the others keep exact
    counts. This is what makes exact outliers cheap next to dense regions.

    ``probe_boxes`` and ``target_boxes`` (``cell_boxes`` of the probe and the
    target) may be passed in when the caller already has them, so one cell
    aggregation serves both the grid classes and the exact counts.

    ``refine`` says whether any target cell holds more than ``REFINE_ABOVE``
    points; when None it is read off ``target_boxes`` (pass persisted boxes to
    make that check cheap). Without big cells the sub-box branch is left out.

    Returns ``dataset_id, x, y, i, j, within`` (+ ``within_<name>``). A probe
    coordinate with no target cell in reach may be missing (its counts are 0).
    """
    d = params.select("dataset_id", F.col("dist_d").alias("_d"))
    dcol = F.col("_d")
    weights = [("c", "tsize", "mult")] + [(f"c_{w}", f"tsize_{w}", w) for w in extra]
    probe_boxes = probe_boxes if probe_boxes is not None else cell_boxes(probe, weight=None)
    target_boxes = target_boxes if target_boxes is not None else cell_boxes(target, extra=extra)
    pairs = _cell_pairs(probe_boxes, target_boxes, d, BLOCK7, extra)
    far = box_max_dist(box(), box("t_"))
    near = box_min_dist(box(), box("t_"))
    pairs = pairs.withColumn("_full", far <= dcol).filter(near <= dcol)

    box_cols = ["t_x0", "t_x1", "t_y0", "t_y1"]
    whole = pairs.groupBy("dataset_id", "i", "j").agg(
        *[F.sum(F.when(F.col("_full"), F.col(ts)).otherwise(F.lit(0))).alias(c) for c, ts, _ in weights]
    ).select(
        "dataset_id", "i", "j", F.lit(None).cast("long").alias("ti"), F.lit(None).cast("long").alias("tj"),
        *[F.lit(None).cast("long").alias(ts) for _, ts, _ in weights],
        *[F.lit(None).cast("double").alias(b) for b in box_cols],
        F.lit(None).cast("double").alias("_d"), *[c for c, _, _ in weights],
    )
    partial = pairs.filter(~F.col("_full")).select(
        "dataset_id", "i", "j", "ti", "tj", *[ts for _, ts, _ in weights], *box_cols, "_d",
        *[F.lit(None).cast("long").alias(c) for c, _, _ in weights],
    )
    per_cell = whole.unionByName(partial)

    expanded = probe.select("dataset_id", "x", "y", "i", "j").join(per_cell, ["dataset_id", "i", "j"])
    pbox = point_box(F.col("x"), F.col("y"))
    p_far = box_max_dist(pbox, box("t_"))
    p_near = box_min_dist(pbox, box("t_"))
    is_whole = F.col("c").isNotNull()
    direct = expanded.select(
        "dataset_id", "x", "y", "i", "j",
        *[F.when(is_whole, F.col(c)).when(p_far <= F.col("_d"), F.col(ts)).otherwise(F.lit(0)).alias(c) for c, ts, _ in weights],
    )
    straddle = expanded.filter(~is_whole & ~(p_far <= F.col("_d")) & (p_near <= F.col("_d"))).select(
        "dataset_id", "x", "y", "i", "j", "ti", "tj", "tsize", "_d"
    )

    if prune_at is not None:
        m = params.select("dataset_id", F.col(prune_at).alias("_m"))
        bound = direct.groupBy("dataset_id", "x", "y", "i", "j").agg(*[F.sum(c).alias(c) for c, _, _ in weights])
        bound = bound.join(m, "dataset_id").filter(F.col("c") - 1 < F.col("_m")).drop("_m")
        direct = bound
        straddle = straddle.join(bound.select(*_KEY), _KEY, "left_semi")

    if refine is None:
        refine = target_boxes.filter(F.col("size") > REFINE_ABOVE).limit(1).count() > 0
    small = straddle
    if refine:
        # Straddled cells with many points are refined into sub-boxes first.
        small, big = straddle.filter(F.col("tsize") <= REFINE_ABOVE), straddle.filter(F.col("tsize") > REFINE_ABOVE)
        sub_whole, sub_matched = _refine(big, target, target_boxes, d, weights)
        direct = direct.unionByName(sub_whole).unionByName(sub_matched)

    targets = target.select(
        "dataset_id", F.col("i").alias("ti"), F.col("j").alias("tj"),
        F.col("x").alias("tx"), F.col("y").alias("ty"), *[F.col(w).alias(f"_w_{w}") for _, _, w in weights],
    )
    matched = (
        small.join(targets, ["dataset_id", "ti", "tj"])
        .filter(dist(F.col("x"), F.col("y"), F.col("tx"), F.col("ty")) <= F.col("_d"))
        .select("dataset_id", "x", "y", "i", "j", *[F.col(f"_w_{w}").alias(c) for c, _, w in weights])
    )
    names = ["within"] + [f"within_{w}" for w in extra]
    return (
        direct.unionByName(matched)
        .groupBy("dataset_id", "x", "y", "i", "j")
        .agg(*[F.sum(c).cast("long").alias(n) for (c, _, _), n in zip(weights, names)])
    )


def _refine(straddle: DataFrame, target: DataFrame, target_boxes: DataFrame, d: DataFrame, weights) -> tuple[DataFrame, DataFrame]:
    """Counts for (probe, big target cell) rows through the cell's sub-boxes.

    The target points of big cells are grouped on a finer grid (``SUB_PER_SIDE``
    per side) with their bounding boxes. Each probe meets the non-empty
    sub-boxes of its straddled cell: a sub-box wholly within D counts at once,
    one wholly beyond is skipped, and only straddled sub-boxes are compared point
    by point. This bounds the work next to a very dense cell by the points near
    the circle's edge, and spreads a hot cell's join key over its sub-boxes.
    Returns the whole-sub-box contributions and the point-by-point ones.
    """
    big_cells = target_boxes.filter(F.col("size") > REFINE_ABOVE).select("dataset_id", "i", "j")
    fine = (
        target.join(big_cells, ["dataset_id", "i", "j"], "left_semi")
        .join(d, "dataset_id")
        .withColumn("si", cell_index(F.col("x"), F.col("_d") / SUB_PER_SIDE))
        .withColumn("sj", cell_index(F.col("y"), F.col("_d") / SUB_PER_SIDE))
        .drop("_d")
    )
    sub_boxes = fine.groupBy("dataset_id", "i", "j", "si", "sj").agg(
        *[F.sum(w).cast("long").alias(ts) for _, ts, w in weights],
        F.min("x").alias("t_x0"), F.max("x").alias("t_x1"), F.min("y").alias("t_y0"), F.max("y").alias("t_y1"),
    ).withColumnRenamed("i", "ti").withColumnRenamed("j", "tj")
    met = straddle.drop("tsize").join(sub_boxes, ["dataset_id", "ti", "tj"])
    pbox = point_box(F.col("x"), F.col("y"))
    p_far = box_max_dist(pbox, box("t_"))
    p_near = box_min_dist(pbox, box("t_"))
    whole = met.filter(p_far <= F.col("_d")).select(
        "dataset_id", "x", "y", "i", "j", *[F.col(ts).alias(c) for c, ts, _ in weights]
    )
    edge = met.filter(~(p_far <= F.col("_d")) & (p_near <= F.col("_d"))).select(
        "dataset_id", "x", "y", "i", "j", "ti", "tj", "si", "sj", "_d"
    )
    pts = fine.select(
        "dataset_id", F.col("i").alias("ti"), F.col("j").alias("tj"), "si", "sj",
        F.col("x").alias("tx"), F.col("y").alias("ty"), *[F.col(w).alias(f"_w_{w}") for _, _, w in weights],
    )
    matched = (
        edge.join(pts, ["dataset_id", "ti", "tj", "si", "sj"])
        .filter(dist(F.col("x"), F.col("y"), F.col("tx"), F.col("ty")) <= F.col("_d"))
        .select("dataset_id", "x", "y", "i", "j", *[F.col(f"_w_{w}").alias(c) for c, _, w in weights])
    )
    return whole, matched


COUNTED = "point_id long, dataset_id long, x double, y double, i long, j long, neighbors long"


def _counter(chosen: str):
    """Counts the neighbours of a tile's own points: of ``all``, of ``uncertain`` cells, or where ``few``er than ``m``."""

    def count(table: pa.Table) -> pa.Table:
        cell, (home, m) = tiles.cell_numbers(table), tiles.columns(table, "home", "m")
        others = tiles.Points(table, cell, np.ones(len(home), dtype=bool))
        if chosen == "uncertain":
            n3, n7 = tiles.block_sizes(others.cell, others.size)
            least = m[others.rows[others.start]]
            uncertain = np.zeros(len(home), dtype=bool)
            uncertain[others.rows] = ((n3 <= least) & (n7 > least))[others.of]
            home = home & uncertain
        own = tiles.Points(table, cell, home)
        enough = m[own.rows[own.start]] if chosen == "few" else None
        neighbors = tiles.counts_within(own, others, enough=enough)[:, 0] - 1
        kept = neighbors < m[own.rows] if chosen == "few" else np.ones(len(neighbors), dtype=bool)
        found = table.take(own.rows[kept])
        i, j = tiles.cells_at(found)
        return pa.table([*[found.column(c) for c in ("point_id", "dataset_id", "x", "y")], i, j, neighbors[kept]], ["point_id", "dataset_id", "x", "y", "i", "j", "neighbors"])

    return count


def _counted(cells: DataFrame, params: DataFrame, chosen: str) -> tuple[DataFrame, DataFrame | None]:
    """Points of ``COUNTED`` whose tiles are worked on whole, and the cells of the other tiles, if any."""
    limits = params.select("dataset_id", F.col("dist_d").alias("d"), F.col("min_neighbors").cast("long").alias("m") if "min_neighbors" in params.columns else F.lit(0).cast("long").alias("m"))
    rows = tiles.spread(cells.select("point_id", "dataset_id", "x", "y", "i", "j"))
    groups = tiles.Groups(rows)
    counted = groups.of(rows.join(limits, "dataset_id")).applyInArrow(_counter(chosen), COUNTED)
    return counted, None if groups.crowded is None else groups.crowded_part(cells).select("dataset_id", "i", "j").distinct()


def neighbor_counts(cells: DataFrame, params: DataFrame) -> DataFrame:
    """Other points within ``dist_d`` of every point: ``point_id, dataset_id, neighbors``.

    ``cells`` has ``dataset_id, point_id, x, y, i, j``. Copies count as neighbours;
    an isolated point gets 0.
    """
    counted, crowded = _counted(cells, params, "all")
    if crowded is not None:
        counted = counted.unionByName(neighbor_counts_in(cells, crowded, params))
    return counted.select("point_id", "dataset_id", "neighbors")


def few_neighbors(cells: DataFrame, params: DataFrame) -> DataFrame:
    """Points with fewer than ``min_neighbors`` others within ``dist_d``: ``point_id, dataset_id, x, y, i, j, neighbors``."""
    counted, crowded = _counted(cells, params, "few")
    if crowded is not None:
        m = params.select("dataset_id", F.col("min_neighbors").alias("_m"))
        rest = neighbor_counts_in(cells, crowded, params, prune_at="min_neighbors").join(m, "dataset_id")
        counted = counted.unionByName(rest.filter(F.col("neighbors") < F.col("_m")).drop("_m"))
    return counted


def uncertain_neighbor_counts(cells: DataFrame, params: DataFrame) -> DataFrame:
    """Neighbours of the points of uncertain cells: ``point_id, dataset_id, x, y, i, j, neighbors``."""
    counted, crowded = _counted(cells, params, "uncertain")
    if crowded is not None:
        classes = grid.classify_cells(grid.cell_neighborhoods(grid.cell_counts(cells)), params)
        uncertain = classes.filter(F.col("class") == grid.UNCERTAIN).join(crowded, ["dataset_id", "i", "j"], "left_semi")
        counted = counted.unionByName(neighbor_counts_in(cells, uncertain, params))
    return counted


def in_reach(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``cells`` whose tile has a cell of ``keys`` (``dataset_id, i, j``) in reach: all in their 7x7 blocks, and more."""
    reach = tiles.spread(keys.select("dataset_id", "i", "j")).select(*tiles.KEYS).distinct()
    return tiles.home_tiles(cells).join(reach, tiles.KEYS, "left_semi").drop("ti", "tj")


def _kind_counter(kinds: int):
    """Counts the points within ``d`` of a tile's ``own`` points among its ``other`` ones, by their ``kind``."""

    def count(table: pa.Table) -> pa.Table:
        cell, (own, other, kind) = tiles.cell_numbers(table), tiles.columns(table, "own", "other", "kind")
        b = tiles.Points(table, cell, other)
        found = []
        for rows in np.array_split(np.flatnonzero(own), own.sum() * kinds // tiles.PAIRS + 1):
            a = tiles.Points(table, cell, np.isin(np.arange(len(own)), rows))
            held = tiles.counts_within(a, b, kind[b.rows], kinds)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(held) + 1) * kinds, pa.int32()), pa.array(held.ravel()))
            found.append(pa.table([*table.select(["point_id", "dataset_id", "kind"]).take(a.rows).columns, lists], ["point_id", "dataset_id", "kind", "held"]))
        return pa.concat_tables(found)

    return count


def counts_by_kind(points: DataFrame, others: DataFrame, params: DataFrame, kinds: int) -> tuple[DataFrame, DataFrame | None]:
    """For each of ``points``, the number of ``others`` of each kind within ``dist_d``: ``point_id, dataset_id, kind, held``.

    Both have ``kind``, an integer below ``kinds``. A point that is among the others counts itself.
    Also returns the points whose tiles are too large to be worked on whole, if any.
    """
    base = ["point_id", "dataset_id", "x", "y", "i", "j", "kind"]
    spread = tiles.spread(others.select(*base)).drop("home")
    groups = tiles.Groups(spread)
    rows = tiles.home_tiles(points.select(*base)).select("*", F.lit(True).alias("own"), F.lit(False).alias("other")).unionByName(
        spread.select("*", F.lit(False).alias("own"), F.lit(True).alias("other"))
    )
    rows = rows.join(params.select("dataset_id", F.col("dist_d").alias("d")), "dataset_id")
    counted = groups.of(rows).applyInArrow(_kind_counter(kinds), "point_id long, dataset_id long, kind int, held array<long>")
    return counted, None if groups.crowded is None else groups.crowded_part(points)


def _filler(kinds: int):
    """The kind with which a tile's own points have ``m`` neighbours, kinds coming one after the other."""

    def fill(table: pa.Table) -> pa.Table:
        cell, (home, kind, m) = tiles.cell_numbers(table), tiles.columns(table, "home", "kind", "m")
        others = tiles.Points(table, cell, np.ones(len(home), dtype=bool))
        # Once a 3x3 block holds more than m points, none of its middle cell's lacks neighbours.
        crowded = tiles.first_above(tiles.block_kinds(others, kind[others.rows], kinds), m[others.rows[others.start]])
        early = np.zeros(len(home), dtype=bool)
        early[others.rows] = kind[others.rows] < crowded[others.of]
        found = []
        early &= home
        for rows in np.array_split(np.flatnonzero(early), early.sum() * kinds // tiles.PAIRS + 1):
            a = tiles.Points(table, cell, np.isin(np.arange(len(home)), rows))
            full = tiles.first_above(tiles.counts_within(a, others, kind[others.rows], kinds), m[a.rows])
            lacking = full > kind[a.rows]
            found.append(table.select(["point_id", "dataset_id", "kind"]).take(a.rows[lacking]).append_column("filled", pa.array(full[lacking], pa.int32())))
        return pa.concat_tables(found)

    return fill


def filled_with(cells: DataFrame, params: DataFrame, kinds: int) -> tuple[DataFrame, DataFrame | None]:
    """Points that lack neighbours when they come, and the kind of point that brings the last missing one.

    ``cells`` has a ``kind`` below ``kinds`` for each point, in the order in which they come. Returns
    ``point_id, dataset_id, kind, filled``, with ``filled = kinds`` for points that never have
    ``min_neighbors`` others within ``dist_d``. Also returns the points of tiles that are too large to be worked
    on whole, if any.
    """
    limits = params.select("dataset_id", F.col("dist_d").alias("d"), F.col("min_neighbors").cast("long").alias("m"))
    rows = tiles.spread(cells.select("point_id", "dataset_id", "x", "y", "i", "j", "kind"))
    groups = tiles.Groups(rows)
    found = groups.of(rows.join(limits, "dataset_id")).applyInArrow(_filler(kinds), "point_id long, dataset_id long, kind int, filled int")
    return found, None if groups.crowded is None else groups.crowded_part(cells)


def neighbor_counts_in(
    cells: DataFrame, probe_cells: DataFrame, params: DataFrame, prune_at: str | None = None, stats: DataFrame | None = None
) -> DataFrame:
    """Neighbour counts for the points of ``probe_cells`` only (``dataset_id, i, j``).

    With ``prune_at``, points proven to have at least that many neighbours are
    left out (see ``within_counts``). ``stats`` is ``cell_boxes(cells, None)``
    when the caller has it already. Only points of tiles in reach of a probe cell
    are grouped and joined.
    """
    # One row per probe cell; persisted because three branches filter by it.
    keys = probe_cells.select("dataset_id", "i", "j").persist()
    coords = distinct_coords(in_reach(cells, keys))
    probe = coords.join(keys, ["dataset_id", "i", "j"], "left_semi")
    stats = stats if stats is not None else cell_boxes(cells, weight=None).persist()
    counts = within_counts(
        probe, coords, params, prune_at=prune_at,
        probe_boxes=stats.join(keys, ["dataset_id", "i", "j"], "left_semi"), target_boxes=stats,
    )
    probe_points = cells.join(keys, ["dataset_id", "i", "j"], "left_semi")
    return probe_points.join(counts.select(*_KEY, "within"), _KEY).select(
        "point_id", "dataset_id", "x", "y", "i", "j", (F.col("within") - 1).alias("neighbors")
    )


def _pair_lister(names: dict[str, str], once: bool):
    """Lists pairs within ``d`` of a tile's ``own`` points and its ``other`` ones; ``names`` has the columns of each pair.

    With ``once``, only pairs whose own point has the lower ``point_id``.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        cell, (own, other, ids) = tiles.cell_numbers(table), tiles.columns(table, "own", "other", "point_id")
        a, b = tiles.Points(table, cell, own), tiles.Points(table, cell, other)
        for first, second, apart in tiles.pairs_within(a, b):
            first, second = a.rows[first], b.rows[second]
            kept = ids[first] < ids[second] if once else ids[first] != ids[second]
            sides = {"a": first[kept], "b": second[kept]}
            found = [pa.array(apart[kept]) if side == "dist" else table.column(name).take(pa.array(sides[side])) for name, side in names.values()]
            yield from pa.table(found, list(names)).to_batches()

    return pairs


def pairs_within(cells: DataFrame, params: DataFrame) -> DataFrame:
    """Every unordered pair of distinct points of a data set within ``dist_d``, once.

    Returns ``dataset_id, id_a, id_b, dist`` with ``id_a < id_b``.
    """
    d = params.select("dataset_id", F.col("dist_d").alias("d"))
    rows = tiles.spread(cells.select("point_id", "dataset_id", "x", "y", "i", "j"))
    groups = tiles.Groups(rows)
    names = {"dataset_id": ("dataset_id", "a"), "id_a": ("point_id", "a"), "id_b": ("point_id", "b"), "dist": ("", "dist")}
    rows = rows.join(d, "dataset_id").withColumnRenamed("home", "own").withColumn("other", F.lit(True))
    pairs = groups.of(rows).applyInArrow(_pair_lister(names, once=True), "dataset_id long, id_a long, id_b long, dist double")
    if groups.crowded is not None:
        rest = _joined_pairs(groups.crowded_part(cells), cells, params).filter(F.col("outlier_id") < F.col("neighbor_id"))
        pairs = pairs.unionByName(rest.withColumnsRenamed({"outlier_id": "id_a", "neighbor_id": "id_b"}))
    return pairs


def neighbor_pairs_of(
    points: DataFrame, cells: DataFrame, params: DataFrame, point_columns: tuple[str, ...] = (), neighbor_columns: tuple[str, ...] = ()
) -> DataFrame:
    """All neighbours of a (small) set of points: ``dataset_id, outlier_id, neighbor_id, dist``.

    Further columns of the points and of their neighbours come along when named; their names must differ.

    ``points`` has ``dataset_id, point_id, x, y, i, j``; neighbours come from all of ``cells``.
    """
    base = ["point_id", "dataset_id", "x", "y", "i", "j"]
    d = params.select("dataset_id", F.col("dist_d").alias("d"))
    others = tiles.spread(cells.select(*base, *neighbor_columns)).drop("home")
    groups = tiles.Groups(others)
    rows = tiles.home_tiles(points.select(*base, *point_columns)).withColumn("own", F.lit(True)).unionByName(
        others.withColumn("other", F.lit(True)), allowMissingColumns=True
    ).fillna(False, ["own", "other"])
    names = {"dataset_id": ("dataset_id", "a"), "outlier_id": ("point_id", "a"), "neighbor_id": ("point_id", "b"), "dist": ("", "dist")}
    names |= {c: (c, "a") for c in point_columns} | {c: (c, "b") for c in neighbor_columns}
    schema = T.StructType([T.StructField(n, T.DoubleType() if side == "dist" else rows.schema[c].dataType) for n, (c, side) in names.items()])
    pairs = groups.of(rows.join(d, "dataset_id")).applyInArrow(_pair_lister(names, once=False), schema)
    if groups.crowded is not None:
        pairs = pairs.unionByName(_joined_pairs(groups.crowded_part(points), cells, params, point_columns, neighbor_columns))
    return pairs


def _joined_pairs(
    points: DataFrame, cells: DataFrame, params: DataFrame, point_columns: tuple[str, ...] = (), neighbor_columns: tuple[str, ...] = ()
) -> DataFrame:
    """``neighbor_pairs_of`` as a join of cells, for points in crowded tiles.

    Target cells are pruned by their boxes before any pair is formed.
    """
    d = params.select("dataset_id", F.col("dist_d").alias("_d"))
    probe_boxes = cell_boxes(points, weight=None)
    target_boxes = cell_boxes(cells, weight=None)
    pairs = _cell_pairs(probe_boxes, target_boxes, d, BLOCK7).filter(
        box_min_dist(box(), box("t_")) <= F.col("_d")
    ).select("dataset_id", "i", "j", "ti", "tj", "t_x0", "t_x1", "t_y0", "t_y1", "_d")
    probe = points.select("dataset_id", "i", "j", F.col("point_id").alias("pa"), F.col("x").alias("xa"), F.col("y").alias("ya"), *point_columns)
    probe = probe.join(pairs, ["dataset_id", "i", "j"]).filter(
        box_min_dist(point_box(F.col("xa"), F.col("ya")), box("t_")) <= F.col("_d")
    )
    b = cells.select(
        "dataset_id", F.col("i").alias("ti"), F.col("j").alias("tj"),
        F.col("point_id").alias("pb"), F.col("x").alias("xb"), F.col("y").alias("yb"), *neighbor_columns,
    )
    dd = dist(F.col("xa"), F.col("ya"), F.col("xb"), F.col("yb"))
    return (
        probe.join(b, ["dataset_id", "ti", "tj"])
        .filter((F.col("pa") != F.col("pb")) & (dd <= F.col("_d")))
        .select("dataset_id", F.col("pa").alias("outlier_id"), F.col("pb").alias("neighbor_id"), dd.alias("dist"), *point_columns, *neighbor_columns)
    )


def _distance_adder(table: pa.Table) -> pa.Table:
    """Sums the distances from a block's ``own`` points to its others, some at a time."""
    own, x, y = tiles.columns(table, "own", "x", "y")
    rows, others = np.flatnonzero(own), ~own
    to_x, to_y, total = x[others], y[others], np.zeros(len(rows))
    with np.errstate(over="ignore"):
        for start in range(0, len(to_x), DISTANCES):
            bx, by = to_x[start : start + DISTANCES], to_y[start : start + DISTANCES]
            step = DISTANCES // len(bx)
            for first in range(0, len(rows), step):
                at = rows[first : first + step]
                dx, dy = x[at, None] - bx, y[at, None] - by
                dx *= dx
                dy *= dy
                dx += dy
                total[first : first + step] += np.sqrt(dx, out=dx).sum(axis=1)
    return table.select(["point_id", "dataset_id"]).take(rows).append_column("total_dist", pa.array(total))


def total_distances(points: DataFrame, cells: DataFrame) -> DataFrame:
    """Sum of distances from each of ``points`` to every point of its data set.

    Costs |points| x N by nature. Both sides are cut into blocks of about ``BLOCK_ROWS``, and every
    block of one meets every block of the other, so memory stays the same however large a data set is,
    and only one sum per point and block leaves a task. Returns ``point_id, dataset_id, total_dist``.
    """
    spark = cells.sparkSession
    p = saved(points.select("point_id", "dataset_id", "x", "y"), work_dir(spark, "distance-points"))
    parts = lambda df, name: df.groupBy("dataset_id").agg((F.floor(F.count(F.lit(1)) / BLOCK_ROWS) + 1).alias(name))
    blocks = saved(parts(p, "_own").join(parts(cells, "_all"), "dataset_id"), work_dir(spark, "distance-blocks"))
    number = blocks.agg(F.sum(F.col("_own") * F.col("_all"))).first()[0] or 1

    def dealt(df: DataFrame, own: bool) -> DataFrame:
        mine, met = ("_own", "_all") if own else ("_all", "_own")
        block, every = F.pmod(F.xxhash64("point_id", "x", "y"), F.col(mine)), F.explode(F.sequence(F.lit(0).cast("long"), F.col(met) - 1))
        rows = join_small(df, blocks, "dataset_id").withColumn(mine, block).withColumn(met, every)
        return rows.select("dataset_id", "_own", "_all", F.col("point_id") if own else F.lit(None).cast("long").alias("point_id"), "x", "y", F.lit(own).alias("own"))

    keys = ["dataset_id", "_own", "_all"]
    ship_package(spark)
    rows = dealt(p, True).unionByName(dealt(cells.select("point_id", "dataset_id", "x", "y"), False))
    sums = rows.repartition(number, *keys).groupBy(*keys).applyInArrow(_distance_adder, "point_id long, dataset_id long, total_dist double")
    return sums.groupBy("point_id", "dataset_id").agg(F.sum("total_dist").alias("total_dist"))


def outlier_flag(neighbors: Column, m: Column) -> Column:
    return neighbors < m
