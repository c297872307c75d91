"""Ordered per-entity series: positions, index slopes, first-minus-last, weekly means, last N readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_position(df: DataFrame, key: str, coarse: str, fine: Sequence[str], out: str = "pos") -> DataFrame:
    """0-based position of each row within ``key`` ordered by ``(coarse, *fine)``.

    Computed in two levels so no window holds a whole key: row counts per
    ``(key, coarse)`` give each coarse step its offset by a window over the
    (small, per-key bounded) count table; a second window numbers rows
    inside one ``(key, coarse)`` group only.
    """
    counts = df.groupBy(key, coarse).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy(coarse).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, coarse, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(key, coarse).orderBy(*fine)
    return (df.withColumn("_in", F.row_number().over(inner) - 1)
              .join(offsets, [key, coarse])
              .withColumn(out, (F.col("_off") + F.col("_in")).cast("long"))
              .drop("_off", "_in"))


def slope_on_position(pos: str | Column, value: str | Column) -> Column:
    """Least-squares slope of ``value`` against ``pos`` as an aggregate; 0 under two points."""
    return F.coalesce(F.regr_slope(value, pos), F.lit(0.0))


def first_minus_last(value: str, order: Sequence[str]) -> Column:
    """First minus last non-null ``value`` in ``order`` (ties broken by the order columns)."""
    o = F.struct(*[F.col(c) for c in order])
    v = F.col(value)
    return F.min_by(v, F.when(v.isNotNull(), o)) - F.max_by(v, F.when(v.isNotNull(), o))


def weekly_mean(df: DataFrame, key: str, ts: str, value: str, out: str = "week_mean") -> DataFrame:
    """Mean of non-null ``value`` per key and Monday-start week; weeks without a mean are dropped."""
    return (df.groupBy(key, F.date_trunc("week", F.col(ts)).alias("week"))
              .agg(F.avg(value).alias(out))
              .filter(F.col(out).isNotNull()))


def last_n(df: DataFrame, key: str, ts: str, tiebreak: str, channels: Sequence[str], n: int = 50,
           pad: float = 0.0, dedupe: bool = True) -> DataFrame:
    """The ``n`` latest rows of each key as a left-padded ``array<array<double>>`` in time order.

    ``dense_rank`` over ``(ts, tiebreak)`` descending is limited to ``n``
    before the shuffle (Spark inserts a partial window-group limit on the map
    side), so a key with millions of rows ships at most ``n`` rows per map
    task.  Exact copies of a row share a rank; they are dropped after the
    limit, which spares a shuffle of the whole table.
    """
    vec = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(pad)) for c in channels])
    w = Window.partitionBy(key).orderBy(F.col(ts).desc(), F.col(tiebreak).desc())
    top = (df.select(key, ts, tiebreak, vec.alias("_v"))
             .withColumn("_r", F.dense_rank().over(w))
             .filter(F.col("_r") <= n))
    if dedupe:
        top = top.dropDuplicates([key, tiebreak])
    zero = F.array(*[F.lit(float(pad)) for _ in channels])
    seq = F.transform(F.array_sort(F.collect_list(F.struct(F.col(ts), F.col(tiebreak), F.col("_v")))),
                      lambda s: s["_v"])
    g = top.groupBy(key).agg(seq.alias("_s"))
    n_real = F.size("_s")
    return g.select(key, n_real.cast("int").alias("n_real"),
                    F.concat(F.array_repeat(zero, F.lit(n) - n_real), F.col("_s")).alias("seq"))
