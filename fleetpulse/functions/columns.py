"""Scalar column expressions shared by the operators (all JVM-side)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: str | Column, den: str | Column, floor: float = 1.0) -> Column:
    """``num / max(den, floor)``; a null denominator counts as the floor."""
    return col_(num) / F.greatest(F.coalesce(col_(den), F.lit(floor)), F.lit(floor))


def clip(x: str | Column, lo: float, hi: float) -> Column:
    """``x`` held between two bounds; null stays null."""
    return F.when(col_(x).isNotNull(), F.least(F.greatest(col_(x), F.lit(lo)), F.lit(hi)))


def map_values(x: str | Column, mapping: Mapping, default=None) -> Column:
    """Literal lookup with a default for unknown and null keys."""
    expr = None
    for k, v in mapping.items():
        expr = (F.when(col_(x) == F.lit(k), F.lit(v)) if expr is None
                else expr.when(col_(x) == F.lit(k), F.lit(v)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def one_hot(x: str | Column, levels: Sequence[str], prefix: str) -> list[Column]:
    """One int column per level from a fixed list, so the schema never depends on the data."""
    return [F.when(col_(x) == F.lit(v), F.lit(1)).otherwise(F.lit(0)).alias(f"{prefix}{v}") for v in levels]


def encode(x: str | Column, order: Sequence[str]) -> Column:
    """0-based position of ``x`` in ``order``; null when absent."""
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), col_(x)).cast("int")
    return F.when(pos > 0, pos - 1)


def decode(idx: str | Column, order: Sequence[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in order]), col_(idx).cast("int") + 1)


def display_name(feature: str) -> str:
    """Feature column name as text: underscores as spaces, each word's first letter upper-cased."""
    return " ".join(w[:1].upper() + w[1:] for w in feature.split("_"))


def nan_to_null(x: str | Column) -> Column:
    c = col_(x)
    return F.when(~F.isnan(c), c)


def ratio_half_up(num: str | Column, den: str | Column, mult: int = 100, scale: int = 2) -> Column:
    """``round(mult * num / den, scale)`` half away from zero, exact for non-negative integer counts.

    Integer arithmetic avoids binary rounding at ties (e.g. 29 of 20000 is
    0.145 %, which a double multiplies to 14.4999...).  Null when ``den`` is 0.
    """
    n, d = col_(num).cast("long"), col_(den).cast("long")
    k = mult * 10 ** scale
    q = (F.lit(2 * k) * n + d).cast("long")
    return F.when(d != 0, _int_div(q, d * 2) / float(10 ** scale))


def _int_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative longs, exact."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def mean_half_up(x: str | Column, src_scale: int = 2, scale: int = 2) -> Column:
    """Mean of a decimal column rounded half away from zero to ``scale`` places, exactly (aggregate)."""
    unscaled = F.sum((col_(x) * 10 ** src_scale).cast("long"))
    n = F.count(col_(x))
    num, den = unscaled * 10 ** max(scale - src_scale, 0), n * 10 ** max(src_scale - scale, 0)
    mag = _int_div(F.abs(num) * 2 + den, den * 2)
    return F.when(n > 0, F.signum(num) * mag / float(10 ** scale))
