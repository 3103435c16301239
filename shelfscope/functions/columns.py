"""Null-safe arithmetic, bands and other column building blocks.

All helpers return JVM-side expressions so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when the divisor is 0 or either side NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """Like :func:`ratio`, but 0 instead of NULL (the feature convention)."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def band(value: str | Column, cuts: Sequence[tuple[float, str]], otherwise: str,
         strict: bool = False) -> Column:
    """First label whose cut the value reaches (``>=``, or ``>`` when strict).

    Cuts are tested top-down; a NULL value falls through to ``otherwise``.
    """
    v = col(value)
    expr = None
    for cut, label in cuts:
        cond = (v > F.lit(cut)) if strict else (v >= F.lit(cut))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def flag_in(value: str | Column, values: Iterable[str]) -> Column:
    """Exact membership as a boolean that is never NULL."""
    return F.coalesce(col(value).isin(list(values)), F.lit(False))


def true_count(cond: Column) -> Column:
    """Rows where a boolean is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in days as an int; NULL if either is NULL."""
    return F.datediff(col(later), col(earlier)).cast("int")


def clip(value: str | Column, low: float | None = None, high: float | None = None) -> Column:
    """Clamp to [low, high]; NULL stays NULL (``greatest``/``least`` alone would skip it)."""
    x = col(value)
    v = x
    if low is not None:
        v = F.greatest(v, F.lit(low))
    if high is not None:
        v = F.least(v, F.lit(high))
    return F.when(x.isNotNull(), v)


def sigmoid(logit: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))


def lookup(key: str | Column, mapping: dict, default=None) -> Column:
    """Dictionary lookup with a default, as one CASE expression."""
    k = col(key)
    expr = None
    for name, value in mapping.items():
        cond = k == F.lit(name)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0))


def join_same_keys(left, right, keys, how: str = "inner"):
    """Join two frames that share key columns, treating NULL keys as equal.

    For frames derived from the same rows (scores and features, say), where a
    NULL key still names one row.
    """
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


# Largest side that a join broadcasts on request; beyond it the planner picks a
# shuffle join.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df) -> int:
    """The optimizer's size estimate of a frame (from file sizes and projections)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def broadcast_if_small(df, limit: int = BROADCAST_LIMIT_BYTES):
    """Broadcast ``df`` only when its estimated size is within ``limit``.

    Otherwise the frame is returned unhinted and the planner shuffles both
    sides (adaptive execution may still broadcast it once its real size is
    known).
    """
    return F.broadcast(df) if estimated_bytes(df) <= limit else df
