"""Service-record scoring and labelling operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.columns import clip, col_, map_values
from fleetpulse.session import cut

# Severity ranks of fault codes (unknown and null rank 0).
SEVERITY_RANKS = {"critical": 4, "major": 3, "minor": 2, "warning": 1}

# Base health of a service record by service type (unknown and null: 0.35).
SERVICE_BASE = {"preventive": 0.75, "corrective": 0.35, "emergency": 0.0}
SERVICE_BASE_DEFAULT = 0.35


def decayed_fault_scores(faults: DataFrame, key: str, severity: str, detected: str, resolved: str, as_of: str,
                         ranks: Mapping[str, int] = SEVERITY_RANKS, open_days: float = 90.0,
                         closed_days: float = 45.0, major: str = "major") -> DataFrame:
    """Per key: max, sum of ``rank * exp(-age / tau)`` and the number of ``major`` faults.

    Age in days runs from the resolution date (``tau = closed_days``) or, for
    open faults, from detection (``tau = open_days``) to ``as_of``, never
    below 0.
    """
    closed = F.col(resolved).isNotNull()
    since = F.to_date(F.coalesce(F.col(resolved), F.col(detected)))
    age = F.greatest(F.datediff(F.to_date(F.lit(as_of)), since), F.lit(0))
    tau = F.when(closed, F.lit(closed_days)).otherwise(F.lit(open_days))
    s = map_values(severity, ranks, 0).cast("double") * F.exp(-age / tau)
    return faults.withColumn("_s", s).groupBy(key).agg(
        F.max("_s").alias("max_score"), F.sum("_s").alias("total_score"),
        F.count_if(F.col(severity) == major).alias("major_count"))


def trailing_count(df: DataFrame, key: str, date: str, cond: Column, days: int = 180,
                   out: str = "recent") -> DataFrame:
    """For each row, rows of the same key with ``cond`` dated in ``[date - days, date]``.

    Rows are first reduced to one count per ``(key, date)``; the range window
    then runs over distinct dates of a key, which the calendar bounds, so a
    key holding a large share of the rows does not make one huge window.
    """
    per_day = df.groupBy(key, date).agg(F.count_if(cond).alias("_c"))
    day = F.datediff(F.col(date), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy(key).orderBy(day).rangeBetween(-days, 0)
    counts = per_day.select(key, date, F.sum("_c").over(w).alias(out))
    return df.join(counts, [key, date], "left")


def record_score(base: Column, max_score: Column, major_count: Column, total_score: Column,
                 recent: Column) -> Column:
    """Health of a service record in [0, 1]: base minus capped fault and recency penalties."""
    m, j, t, r = (F.coalesce(c, F.lit(0)).cast("double") for c in (max_score, major_count, total_score, recent))
    raw = (base - 0.50 * F.least(m / 4.0, F.lit(1.0))
           - 0.12 * F.least(F.log1p(j) / F.log(F.lit(21.0)), F.lit(1.0))
           - 0.04 * F.least(t / 20.0, F.lit(1.0))
           - 0.0375 * F.least(r / 6.0, F.lit(1.0)))
    return clip(raw, 0.0, 1.0)


def service_base(service_type: str | Column) -> Column:
    return map_values(service_type, SERVICE_BASE, SERVICE_BASE_DEFAULT).cast("double")


def global_position(df: DataFrame, order: Sequence[str | Column], group: str | None = None,
                    out: str = "pos", total: str | None = "n") -> DataFrame:
    """0-based position of every row in a total ``order`` (within ``group`` when given).

    A range-partitioned sort spreads the rows over all tasks; the sorted
    result is checkpointed so its partitions are fixed, each row takes its
    index inside its partition, and per-partition counts (a table of at most
    partitions x groups rows, broadcast) give each partition its offset.  No
    step holds all rows in one task, unlike an unpartitioned window.
    """
    keys = ([F.col(group)] if group else []) + [col_(c) for c in order]
    srt = cut(df.orderBy(*keys))
    tagged = srt.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    gk = ["_pid"] + ([group] if group else [])
    counts = tagged.groupBy(*gk).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    wg = Window.partitionBy(*([group] if group else [])).orderBy("_pid")
    offsets = counts.select(
        *gk, "_first",
        F.coalesce(F.sum("_cnt").over(wg.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(*([group] if group else []))).alias("_tot"))
    res = tagged.join(F.broadcast(offsets), gk).withColumn(out, F.col("_off") + F.col("_mid") - F.col("_first"))
    if total:
        res = res.withColumn(total, F.col("_tot"))
    return res.drop("_pid", "_mid", "_first", "_off", "_tot")


def running_totals(df: DataFrame, group: str, order: Sequence[str | Column], cols: Sequence[str],
                   suffix: str = "_cum") -> DataFrame:
    """Inclusive running sums of ``cols`` within ``group`` in ``order`` (unique within a group).

    Same plan as :func:`global_position`: a range-partitioned sort, fixed by
    a checkpoint; per-partition totals (partitions x groups rows, broadcast)
    give each partition its offset; the running sum inside a partition never
    spans more rows than that partition, however large the group.
    """
    srt = cut(df.orderBy(F.col(group), *[col_(c) for c in order]))
    tagged = srt.withColumn("_pid", F.spark_partition_id())
    part = tagged.groupBy("_pid", group).agg(*[F.sum(c).alias(f"_t{i}") for i, c in enumerate(cols)])
    wg = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part.select("_pid", group, *[F.coalesce(F.sum(f"_t{i}").over(wg), F.lit(0)).alias(f"_o{i}")
                                           for i in range(len(cols))])
    inner = Window.partitionBy("_pid", group).orderBy(*[col_(c) for c in order]).rowsBetween(
        Window.unboundedPreceding, 0)
    res = tagged.join(F.broadcast(offsets), ["_pid", group])
    return res.select(*df.columns, *[(F.col(f"_o{i}") + F.sum(c).over(inner)).alias(c + suffix)
                                    for i, c in enumerate(cols)])


def quintile_label(pos: str | Column, n: str | Column, labels: Sequence[str]) -> Column:
    """Label by position: ``labels[j]`` for the first ``i < (j + 1) * n / len(labels)`` not yet taken.

    Compared exactly in integers (``len * i < (j + 1) * n``), as real numbers.
    """
    p, nn = col_(pos).cast("long"), col_(n).cast("long")
    k = len(labels)
    expr = None
    for j, lab in enumerate(labels[:-1]):
        cond = p * k < nn * (j + 1)
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr.otherwise(F.lit(labels[-1]))


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Values of the row with the greatest ``order`` per key (algebraic; no window)."""
    o = F.struct(*[F.col(c) for c in order])
    v = F.struct(*[F.col(c) for c in values])
    return df.groupBy(key).agg(F.max_by(v, o).alias("_v")).select(key, *[F.col(f"_v.{c}").alias(c) for c in values])
