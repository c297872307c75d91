"""Per-entity aggregates over event tables.

All of them are a single ``groupBy(key).agg(...)``: Spark combines partial
aggregates map-side before the shuffle, so a key holding a large share of the
rows costs one small partial row per map task, not one huge task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.columns import col_


def grouped(df: DataFrame, key: str | Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(*aggs)


def percentiles(df: DataFrame, key: str, specs: Mapping[str, tuple[str, float]], exact: bool = True,
                accuracy: int = 10000) -> DataFrame:
    """Per-key quantiles ``{out: (column, p)}``.

    ``exact`` uses linear interpolation between order statistics (the
    aggregate keeps a value->count map per key, bounded by the distinct values
    of the column, e.g. a decimal sensor domain).  Otherwise a
    Greenwald-Khanna sketch with rank error about ``1/accuracy`` of the count.
    """
    if exact:
        aggs = [F.percentile(F.col(c), F.lit(p)).alias(o) for o, (c, p) in specs.items()]
    else:
        aggs = [F.percentile_approx(F.col(c), F.lit(p), F.lit(accuracy)).alias(o) for o, (c, p) in specs.items()]
    return df.groupBy(key).agg(*aggs)


def latest_date(df: DataFrame, date_col: str) -> Column:
    """Greatest ``date_col`` of ``df`` as a scalar subquery (computed once, no join)."""
    return df.select(F.max(date_col)).scalar()


def trailing_stats(df: DataFrame, key: str, date_col: str, days: Sequence[int],
                   means: Mapping[str, str | Column], counts: Mapping[str, Column],
                   as_of: Column | str | None = None, prefix: str = "r{n}d_") -> DataFrame:
    """Means and conditional counts over the trailing ``n`` days, for every ``n`` in one pass.

    A row is inside window ``n`` when ``date >= D - n`` (so ``n + 1`` calendar
    dates), ``D`` being ``as_of`` or the latest date of ``df``.  Means over an
    empty window are null; counts are 0.
    """
    d = latest_date(df, date_col) if as_of is None else (F.to_date(F.lit(as_of)) if isinstance(as_of, str) else as_of)
    aggs = []
    for n in days:
        inside = F.col(date_col) >= F.date_sub(d, n)
        p = prefix.format(n=n)
        for name, c in means.items():
            aggs.append(F.avg(F.when(inside, col_(c))).alias(f"{p}{name}"))
        for name, cond in counts.items():
            aggs.append(F.count_if(inside & cond).alias(f"{p}{name}"))
    return df.groupBy(key).agg(*aggs)


def share(cond: Column, total: Column, floor: float = 1.0) -> Column:
    """``count_if(cond) / max(total, floor)`` as an aggregate expression."""
    return F.count_if(cond) / F.greatest(total, F.lit(floor))
