"""Geometry as Spark column expressions.

Distances are always ``sqrt(dx*dx + dy*dy)`` in double, in exactly that form, so
every engine that evaluates them (Spark, NumPy, SQL) rounds the same way.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Offsets of the 7x7 block of cells around a cell, the cell itself included.
BLOCK7 = [(di, dj) for di in range(-3, 4) for dj in range(-3, 4)]

#: This many cells from 0 and beyond, different doubles are at least 4 cell sides apart, which is more than ``d``.
FAR_CELLS = 2.0**55


def dist(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Euclidean distance in double."""
    dx = x1 - x2
    dy = y1 - y2
    return F.sqrt(dx * dx + dy * dy)


def cell_side(d: Column) -> Column:
    """Side of a grid cell for threshold ``d``: ``d / sqrt(8)``, so a cell's diagonal is ``d / 2``."""
    return d / F.lit(math.sqrt(8.0))


def cell_index(v: Column, d: Column) -> Column:
    """Cell index of coordinate ``v``: ``floor(v / side)``, rounding toward minus infinity.

    Coordinates so far out that only equal ones are within ``d`` get a hashed index beyond
    all others, as their quotient may not fit an integer.
    """
    at = v / cell_side(d)
    far = F.lit(1 << 60) + F.pmod(F.xxhash64(v), F.lit(1 << 57)) * 8
    return F.when(F.abs(at) < FAR_CELLS, F.floor(at).cast("long")).otherwise(far)


def usable_xy(x: Column, y: Column) -> Column:
    """True for points whose coordinates are both non-null and finite."""
    inf = F.lit(float("inf"))
    return x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y) & (F.abs(x) < inf) & (F.abs(y) < inf)


def offsets(block: list[tuple[int, int]] = BLOCK7) -> Column:
    """An array literal of ``(di, dj)`` offsets, to be exploded."""
    return F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj")) for di, dj in block])


def _span(lo1: Column, hi1: Column, lo2: Column, hi2: Column) -> Column:
    """Largest coordinate difference between a value in [lo1, hi1] and one in [lo2, hi2]."""
    return F.greatest(hi2 - lo1, hi1 - lo2)


def _gap(lo1: Column, hi1: Column, lo2: Column, hi2: Column) -> Column:
    """Smallest coordinate difference between a value in [lo1, hi1] and one in [lo2, hi2]."""
    return F.greatest(lo2 - hi1, lo1 - hi2, F.lit(0.0))


def box_max_dist(a: dict[str, Column], b: dict[str, Column]) -> Column:
    """Upper bound on the computed distance between any point of box ``a`` and any of box ``b``.

    Rounding is monotone, so the bound holds for the floating-point distance
    itself, not only for the exact one: when it is ``<= d`` every pair is within ``d``.
    """
    sx = _span(a["x0"], a["x1"], b["x0"], b["x1"])
    sy = _span(a["y0"], a["y1"], b["y0"], b["y1"])
    return F.sqrt(sx * sx + sy * sy)


def box_min_dist(a: dict[str, Column], b: dict[str, Column]) -> Column:
    """Lower bound on the computed distance between any point of box ``a`` and any of box ``b``."""
    gx = _gap(a["x0"], a["x1"], b["x0"], b["x1"])
    gy = _gap(a["y0"], a["y1"], b["y0"], b["y1"])
    return F.sqrt(gx * gx + gy * gy)


def box(prefix: str = "") -> dict[str, Column]:
    """The bounding-box columns ``x0, x1, y0, y1`` under an optional prefix."""
    return {k: F.col(f"{prefix}{k}") for k in ("x0", "x1", "y0", "y1")}


def point_box(x: Column, y: Column) -> dict[str, Column]:
    """A degenerate box holding one point."""
    return {"x0": x, "x1": x, "y0": y, "y1": y}
