"""Tiles: square blocks of grid cells, each worked on in one go with the cells in reach around it.

Points within ``D`` of each other are at most ``REACH`` cells apart. So each point is sent to its
own tile and to those that it is in reach of, about 1.5 rows per point, and a tile then has all that
the neighbours of its own points depend on. Inside a tile, cells meet by their bounding boxes first:
only where a circle of radius ``D`` cuts through a cell are single points compared.

Tiles of more than ``PART_ROWS`` rows are cut into smaller squares, their parts. A part has the points in
reach of its own cells, so it is worked on like a tile, by itself. Only tiles of more than ``TILE_ROWS``
rows are left to operators that join cell by cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from farpoint.functions.geometry import BLOCK7
from farpoint.session import saved, ship_package, work_dir

#: Cells per side of a tile.
TILE = 24
#: Cells between which points can be within ``D``.
REACH = 3
#: Largest tile that is worked on in one piece, in rows.
PART_ROWS = 100_000
#: Largest tile that is worked on in parts, in rows.
TILE_ROWS = 1_000_000
#: Rows of the tiles that are worked on together, on average.
GROUP_ROWS = 30_000
#: Pairs of points that are compared at once.
PAIRS = 1_000_000

KEYS = ["dataset_id", "ti", "tj"]

#: Cells of a tile are numbered row by row, with those in reach and as many again that stay empty.
_WIDTH = TILE + 4 * REACH
_STEPS = np.array([di * _WIDTH + dj for di, dj in BLOCK7])
#: Which steps lead to the 3x3 block.
_NEXT = [k for k, (di, dj) in enumerate(BLOCK7) if abs(di) <= 1 and abs(dj) <= 1]


def tile_index(cell: Column) -> Column:
    """The tile that holds a row or column of cells."""
    return F.call_function("div", cell - F.pmod(cell, F.lit(TILE)), F.lit(TILE))


def home_tiles(cells: DataFrame) -> DataFrame:
    """Rows with ``ti, tj``, the tile of their cell ``i, j``."""
    return cells.withColumn("ti", tile_index(F.col("i"))).withColumn("tj", tile_index(F.col("j")))


def spread(cells: DataFrame) -> DataFrame:
    """Rows once for each tile ``ti, tj`` that their cell ``i, j`` belongs to or is in reach of; ``home`` in the former."""
    around = lambda cell: F.explode(F.sequence(tile_index(cell - REACH), tile_index(cell + REACH)))
    rows = cells.withColumn("ti", around(F.col("i"))).withColumn("tj", around(F.col("j")))
    return rows.withColumn("home", (F.col("ti") == tile_index(F.col("i"))) & (F.col("tj") == tile_index(F.col("j"))))


def in_parts(rows: DataFrame, large: DataFrame) -> DataFrame:
    """Rows once for each ``part`` of their tile that their cell ``i, j`` belongs to or is in reach of.

    ``large`` has the cells per ``side`` of a part, for tiles that are cut. Rows stay ``home`` or ``own`` only in the part
    that they belong to.
    """
    rows = rows.join(large, KEYS, "left").withColumn("side", F.coalesce("side", F.lit(TILE)))
    part_of = lambda place: F.floor(place / F.col("side"))
    for cell, tile, part in (("i", "ti", "_pi"), ("j", "tj", "_pj")):
        place = F.col(cell) - F.col(tile) * TILE
        first, last = F.greatest(part_of(place - REACH), F.lit(0)), F.least(part_of(place + REACH), part_of(F.lit(TILE)) - 1)
        rows = rows.withColumn(part, F.explode(F.sequence(first, last)))
        rows = rows.withColumns({c: F.col(c) & (F.col(part) == part_of(place)) for c in ("home", "own") if c in rows.columns})
    rows = rows.withColumn("part", F.col("_pi") * TILE + F.col("_pj")).drop("side", "_pi", "_pj")
    return rows.filter(F.col("own") | F.col("other")) if "other" in rows.columns else rows


class Groups:
    """Groups of tiles of about ``GROUP_ROWS`` rows that are worked on together, planned for ``rows`` with ``ti, tj``.

    ``large`` has the tiles that are cut into parts, and ``crowded`` those that are too large even for that. Both may be None.
    """

    def __init__(self, rows: DataFrame):
        loads = rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))
        total, most = (n or 0 for n in loads.agg(F.sum("n"), F.max("n")).first())
        self.number = total // GROUP_ROWS + 1
        self.large = self.crowded = None
        least = min(PART_ROWS, TILE_ROWS)
        if most > least:
            loads = saved(loads.filter(F.col("n") > least), work_dir(rows.sparkSession, "large-tiles"))
        if most > PART_ROWS:
            # Of evenly spread points, a part with those in reach has 36%, 16% or 9% of the tile's.
            side = F.when(F.col("n") <= 2.5 * PART_ROWS, TILE // 2).when(F.col("n") <= 6 * PART_ROWS, TILE // 4).otherwise(TILE // 8)
            self.large = F.broadcast(loads.select(*KEYS, side.alias("side")))
        if most > TILE_ROWS:
            self.crowded = F.broadcast(loads.filter(F.col("n") > TILE_ROWS).select(*KEYS))

    def of(self, rows: DataFrame) -> GroupedData:
        """Rows by group, without those of crowded tiles. ``i, j`` give way to the cell's place in the tile, ``pi, pj``."""
        rows = rows if self.crowded is None else rows.join(self.crowded, KEYS, "left_anti")
        rows = rows if self.large is None else in_parts(rows, self.large)
        place = lambda cell, tile: (F.col(cell) - F.col(tile) * TILE + 2 * REACH).cast("int")
        ship_package(rows.sparkSession)
        return rows.select(
            "*", place("i", "ti").alias("pi"), place("j", "tj").alias("pj"),
            F.pmod(F.xxhash64(*piece_keys(rows.columns)), F.lit(self.number)).alias("group"),
        ).drop("i", "j").groupBy("group")

    def crowded_part(self, cells: DataFrame) -> DataFrame:
        """Rows whose own tile is crowded."""
        return home_tiles(cells).join(self.crowded, KEYS, "left_semi").drop("ti", "tj")


def piece_keys(names: list[str]) -> list[str]:
    """What tells tiles apart, and their parts if some are cut."""
    return [*KEYS, "part"] if "part" in names else KEYS


def columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table.column(name).to_numpy() for name in names]


def cell_numbers(table: pa.Table) -> np.ndarray:
    """A number per row for its cell in its tile or part; steps between cells are the same in all of them."""
    *keys, pi, pj = columns(table, *piece_keys(table.column_names), "pi", "pj")
    order = np.lexsort(keys)
    new = np.zeros(len(order), dtype=np.int64)
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    tile = np.empty(len(order), dtype=np.int64)
    tile[order] = np.cumsum(new)
    return (tile * _WIDTH + pi) * _WIDTH + pj


def cells_at(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The cell ``i, j`` of each row."""
    ti, tj, pi, pj = columns(table, "ti", "tj", "pi", "pj")
    return ti * TILE + pi - 2 * REACH, tj * TILE + pj - 2 * REACH


def _spans(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of several spans, one span after the other, and which span each belongs to."""
    of = np.repeat(np.arange(len(size)), size)
    return of, np.arange(len(of)) + (start - np.cumsum(size) + size)[of]


def _parts(size: np.ndarray) -> Iterator[slice]:
    """Slices of about ``PAIRS`` in all."""
    if len(size):
        ends = np.cumsum(size)
        cuts = np.unique(np.concatenate([[0], np.searchsorted(ends, np.arange(PAIRS, ends[-1], PAIRS)), [len(size)]]))
        yield from map(slice, cuts[:-1], cuts[1:])


def _bounds(a: tuple, b: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest distance that points of two boxes ``x0, x1, y0, y1`` can have, as computed."""
    with np.errstate(over="ignore"):
        gx, gy = (np.maximum(np.maximum(b[k] - a[k + 1], a[k] - b[k + 1]), 0.0) for k in (0, 2))
        sx, sy = (np.maximum(b[k + 1] - a[k], a[k + 1] - b[k]) for k in (0, 2))
        return np.sqrt(gx * gx + gy * gy), np.sqrt(sx * sx + sy * sy)


class Points:
    """Points in the order of their cells: ``rows`` has their places in the table. Cells have a start, a size and a box."""

    def __init__(self, table: pa.Table, cell: np.ndarray, chosen: np.ndarray):
        rows = np.flatnonzero(chosen)
        self.rows = rows[np.argsort(cell[rows], kind="stable")]
        self.x, self.y, d = (c[self.rows] for c in columns(table, "x", "y", "d"))
        self.cell, self.start, self.size = np.unique(cell[self.rows], return_index=True, return_counts=True)
        self.of = np.repeat(np.arange(len(self.cell)), self.size)
        self.d = d[self.start]
        least, most = (lambda v: np.minimum.reduceat(v, self.start)), (lambda v: np.maximum.reduceat(v, self.start))
        self.box = (least(self.x), most(self.x), least(self.y), most(self.y)) if len(rows) else (self.x, self.x, self.y, self.y)

    def boxes(self, cells: np.ndarray) -> tuple:
        return tuple(side[cells] for side in self.box)


def reached(cells: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of ``others`` are in reach of ``cells``: places in both, and in the list of steps. Both are sorted."""
    if not len(others):
        return (np.empty(0, dtype=np.int64),) * 3
    wanted = cells[:, None] + _STEPS
    at = np.minimum(np.searchsorted(others, wanted), len(others) - 1)
    a, step = np.nonzero(others[at] == wanted)
    return a, at[a, step], step


def block_sizes(cells: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points in the 3x3 and in the 7x7 block around each cell."""
    a, b, step = reached(cells, cells)
    near = np.isin(step, _NEXT)
    total = lambda chosen: np.bincount(a[chosen], weights=sizes[b[chosen]], minlength=len(cells)).astype(np.int64)
    return total(near), total(slice(None))


def block_kinds(points: Points, kind: np.ndarray, kinds: int) -> np.ndarray:
    """Points of each kind in the 3x3 block around each cell."""
    held = np.bincount(points.of * kinds + kind, minlength=len(points.cell) * kinds).reshape(-1, kinds)
    a, b, step = reached(points.cell, points.cell)
    near, total = np.isin(step, _NEXT), np.zeros_like(held)
    np.add.at(total, a[near], held[b[near]])
    return total


def first_above(counts: np.ndarray, least: np.ndarray) -> np.ndarray:
    """The kind with which each row's counts come to more than ``least`` in all; the number of kinds if none does."""
    above = np.cumsum(counts, axis=1) > least[:, None]
    return np.where(above.any(axis=1), above.argmax(axis=1), counts.shape[1])


def box_links(table: pa.Table) -> pa.Table:
    """Which cells of a tile belong together, and which ones may, by the boxes ``x0, x1, y0, y1`` of their points.

    Cells have a ``node``. Each cell of a component is linked to one of the component's, as a row with ``sure``. Pairs of cells
    that may hold points within ``d``, and that no sure links join in this tile, are rows without.
    """
    cell = cell_numbers(table)
    table = table.take(np.argsort(cell))
    cell = np.sort(cell)
    a, b, step = reached(cell, cell)
    a, b = a[step > len(_STEPS) // 2], b[step > len(_STEPS) // 2]
    box, (d, home) = columns(table, "x0", "x1", "y0", "y1"), columns(table, "d", "home")
    near, far = _bounds(tuple(c[a] for c in box), tuple(c[b] for c in box))
    sure, root = far <= d[a], np.arange(len(cell))
    while True:
        ra, rb = root[a[sure]], root[b[sure]]
        if (ra == rb).all():
            break
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root != root[root]).any():
            root = root[root]
    member = np.flatnonzero(root != np.arange(len(cell)))
    open_pair = home[a] & ~sure & (near <= d[a]) & (root[a] != root[b])
    first, second = np.concatenate([member, a[open_pair]]), np.concatenate([root[member], b[open_pair]])
    i, j = cells_at(table)
    node = table.column("node").to_numpy()
    return pa.table({
        "dataset_id": table.column("dataset_id").take(first), "a_i": i[first], "a_j": j[first], "b_i": i[second], "b_j": j[second],
        "d": d[first], "sure": np.arange(len(first)) < len(member), "a": node[first], "b": node[second],
    })


def counts_within(a: Points, b: Points, kind: np.ndarray | None = None, kinds: int = 1, enough: np.ndarray | None = None) -> np.ndarray:
    """For each point of ``a``, its points of ``b`` within ``d``, by ``kind`` of the points of ``b``.

    Cells of ``a`` whose points all have more than ``enough`` by whole cells alone are not counted further.
    """
    kind = np.zeros(len(b.x), dtype=np.int64) if kind is None else kind
    held = np.bincount(b.of * kinds + kind, minlength=len(b.cell) * kinds).reshape(-1, kinds)
    ca, cb, _ = reached(a.cell, b.cell)
    near, far = _bounds(a.boxes(ca), b.boxes(cb))
    whole = far <= a.d[ca]
    per_cell = np.zeros((len(a.cell), kinds), dtype=np.int64)
    np.add.at(per_cell, ca[whole], held[cb[whole]])
    cut = ~whole & (near <= a.d[ca])
    if enough is not None:
        cut &= (per_cell.sum(axis=1) <= enough)[ca]
    counts = per_cell[a.of]
    ca, cb = ca[cut], cb[cut]
    for part in _parts(a.size[ca]):
        of, p = _spans(a.start[ca[part]], a.size[ca[part]])
        cell, d = cb[part][of], a.d[a.of[p]]
        near, far = _bounds((a.x[p], a.x[p], a.y[p], a.y[p]), b.boxes(cell))
        whole = far <= d
        np.add.at(counts, p[whole], held[cell[whole]])
        cut = ~whole & (near <= d)
        for first, second, _ in _compared(a, b, p[cut], cell[cut]):
            counts += np.bincount(first * kinds + kind[second], minlength=counts.size).reshape(counts.shape)
    return counts


def pairs_within(a: Points, b: Points) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All pairs of a point of ``a`` and one of ``b`` within ``d``, a part at a time: places in both, and distance."""
    ca, cb, _ = reached(a.cell, b.cell)
    near, _ = _bounds(a.boxes(ca), b.boxes(cb))
    cut = near <= a.d[ca]
    ca, cb = ca[cut], cb[cut]
    for part in _parts(a.size[ca]):
        of, p = _spans(a.start[ca[part]], a.size[ca[part]])
        yield from _compared(a, b, p, cb[part][of])


def _compared(a: Points, b: Points, p: np.ndarray, cell: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs within ``d`` of points ``p`` of ``a`` and those of a cell of ``b`` each."""
    for part in _parts(b.size[cell]):
        of, second = _spans(b.start[cell[part]], b.size[cell[part]])
        first = p[part][of]
        with np.errstate(over="ignore"):
            dx, dy = a.x[first] - b.x[second], a.y[first] - b.y[second]
            dist = np.sqrt(dx * dx + dy * dy)
        close = dist <= a.d[a.of[first]]
        yield first[close], second[close], dist[close]
