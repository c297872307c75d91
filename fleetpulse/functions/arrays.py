"""Probability-vector expressions on ``array<double>`` columns, evaluated inside the row."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.functions.columns import col_


def bound(value: Column, of: Callable[[Column], Column]) -> Column:
    """``of(value)`` with ``value`` computed once, also where ``of`` uses it for every element of an array."""
    return F.transform(F.array(value), of)[0]


def argmax(p: str | Column) -> Column:
    """First 0-based index of the largest element."""
    a = col_(p)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def padded(p: str | Column, n: int) -> Column:
    """The first ``n`` elements, with zeros for those that are missing."""
    return F.slice(F.concat(col_(p), F.array(*[F.lit(0.0)] * n)), 1, n)


def temperature_softmax(p: str | Column, t: str | Column | float, floor: float = 1e-10,
                        t_floor: float = 0.01) -> Column:
    """``softmax(ln(max(p, floor)) / max(T, t_floor))``, shifted by the row maximum for stability."""
    a = col_(p)
    tt = F.greatest(t if isinstance(t, Column) else (F.col(t) if isinstance(t, str) else F.lit(float(t))),
                    F.lit(t_floor))
    logits = F.transform(a, lambda x: F.log(F.greatest(x, F.lit(floor))) / tt)
    return normalise(bound(logits, lambda known: bound(F.array_max(known), lambda m: F.transform(known, lambda z: F.exp(z - m)))))


def weighted_sum(arrays: Sequence[Column], weights: Sequence[Column | float]) -> Column:
    """Element-wise ``sum_i w_i * a_i`` of equal-length arrays."""
    acc = None
    for a, w in zip(arrays, weights):
        wc = w if isinstance(w, Column) else F.lit(float(w))
        term = F.transform(a, lambda x: x * wc)
        acc = term if acc is None else F.zip_with(acc, term, lambda x, y: x + y)
    return acc


def dot(a: str | Column, b: str | Column) -> Column:
    return F.aggregate(F.zip_with(col_(a), col_(b), lambda x, y: x * y), F.lit(0.0), lambda acc, z: acc + z)


def normalise(a: str | Column) -> Column:
    total = lambda c: F.aggregate(c, F.lit(0.0), lambda acc, z: acc + z)
    return bound(col_(a), lambda c: bound(total(c), lambda s: F.transform(c, lambda x: x / s)))


def uniform(k: int) -> Column:
    return F.array(*[F.lit(1.0 / k) for _ in range(k)])
