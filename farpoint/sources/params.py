"""Checks of the job parameters registered per point set and per stream.

A row is usable only when every parameter its job needs passes; a null fails
its check. The checks are column expressions, so they run inside the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def point_set_checks() -> dict[str, Column]:
    """Check per point-set parameter, in the order problems are reported."""
    return {
        "dist_d": _finite(F.col("dist_d")) & (F.col("dist_d") > 0),
        "min_neighbors": F.coalesce(F.col("min_neighbors") >= 0, F.lit(False)),
        "top_k": F.coalesce(F.col("top_k") >= 0, F.lit(False)),
        "centers_k": F.coalesce(F.col("centers_k") >= 1, F.lit(False)),
        "partitions_l": F.coalesce(F.col("partitions_l") >= 1, F.lit(False)),
    }


def stream_checks() -> dict[str, Column]:
    """Check per stream parameter, in the order problems are reported."""
    phi, eps, delta = F.col("phi"), F.col("epsilon"), F.col("delta")
    return {
        "n_items": F.coalesce(F.col("n_items") >= 1, F.lit(False)),
        "phi": _finite(phi) & (phi > 0) & (phi <= 1),
        "epsilon": _finite(eps) & (eps > 0) & F.coalesce(eps < phi, F.lit(False)) & ~F.isnan(F.coalesce(phi, F.lit(0.0))),
        "delta": _finite(delta) & (delta > 0) & (delta < 1),
    }


def _first_problem(checks: dict[str, Column]) -> Column:
    expr = None
    for name, ok in reversed(list(checks.items())):
        expr = F.when(~ok, F.lit(name)).otherwise(expr if expr is not None else F.lit(None).cast("string"))
    return expr


def validate(df: DataFrame, key: str, checks: dict[str, Column]) -> DataFrame:
    """One row per input row: key, valid, problem (first failing check, null when valid)."""
    return df.select(F.col(key), _first_problem(checks).alias("problem")).select(
        key, F.col("problem").isNull().alias("valid"), "problem"
    )


def small_table(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Marks a parameter table for broadcast after counting its rows.

    Parameter tables hold one row per data set or stream. The count is taken once,
    where the table is loaded; the broadcast mark then follows the table through
    selects and filters into every join that uses it. A table beyond ``max_rows``
    is left unmarked and joins by shuffle.
    """
    from farpoint.operators.joins import BROADCAST_ROWS

    limit = BROADCAST_ROWS if max_rows is None else max_rows
    return F.broadcast(df) if df.count() <= limit else df


def usable_point_sets(point_sets: DataFrame, *needed: str) -> DataFrame:
    """Point sets whose named parameters all pass; columns are kept as they are."""
    checks = point_set_checks()
    cond = F.lit(True)
    for name in needed:
        cond = cond & checks[name]
    return point_sets.filter(cond)


def usable_streams(streams: DataFrame) -> DataFrame:
    """Streams whose parameters all pass."""
    cond = F.lit(True)
    for ok in stream_checks().values():
        cond = cond & ok
    return streams.filter(cond)

