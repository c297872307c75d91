"""Fleet-wide feature moments, standardisation, variance ranking and top-|z| evidence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.columns import display_name


def fill_numeric(df: DataFrame, value: float = 0.0) -> DataFrame:
    """Numeric nulls become ``value`` (computed columns are derived before this)."""
    return df.fillna(value)


def moments(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Fleet mean, sample and population std and population variance per column.

    One aggregation whose single result row (four numbers per column, not
    data rows) comes back to the driver and enters later plans as literals.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__sd"),
                 F.stddev_pop(x).alias(f"{c}__sdp"), F.var_pop(x).alias(f"{c}__var")]
    return df.agg(*aggs).first().asDict()


def profile_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: fleet mean and sample std, a zero or undefined std replaced by 1."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"m{i}").alias("mean"),
                              F.col(f"s{i}").alias("std")) for i, c in enumerate(cols)])
    r = one.select(F.inline(rows))
    return r.select("feature", "mean", F.when((F.col("std").isNull()) | (F.col("std") == 0), F.lit(1.0))
                    .otherwise(F.col("std")).alias("std"))


def standardise_wide(df: DataFrame, key: str, cols: Sequence[str], spread: str = "pop") -> DataFrame:
    """Replace each column by ``(x - mean) / sd`` (population sd by default); 0 where sd is 0."""
    return standardise_with(df, key, cols, moments(df, cols), spread)


def standardise_with(df: DataFrame, key: str, cols: Sequence[str], m: dict[str, float | None], spread: str = "pop") -> DataFrame:
    """The same with moments taken earlier, as when a saved model scores new rows."""
    out = []
    for c in cols:
        sd = m[f"{c}__sdp"] if spread == "pop" else m[f"{c}__sd"]
        if sd is None or sd == 0 or m[f"{c}__mean"] is None:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((F.col(c).cast("double") - F.lit(m[f"{c}__mean"])) / F.lit(sd)).alias(c))
    return df.select(key, *out)


def to_long(df: DataFrame, key: str, cols: Sequence[str], name: str = "feature", value: str = "z") -> DataFrame:
    """Unpivot in place: one row per (key, column); no shuffle."""
    return df.select(key, F.inline(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value))
                                              for c in cols])))


def variance_top(df: DataFrame, cols: Sequence[str], k: int = 4) -> DataFrame:
    """The ``k`` columns of largest population variance, ties by column order."""
    one = df.agg(*[F.var_pop(F.col(c).cast("double")).alias(f"v{i}") for i, c in enumerate(cols)])
    rows = one.select(F.inline(F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("feature"),
                                                  F.col(f"v{i}").alias("variance")) for i, c in enumerate(cols)])))
    ranked = rows.select(F.array_sort(F.collect_list(F.struct(-F.col("variance"), "pos", "feature", "variance")))
                         .alias("a"))
    return ranked.select(F.posexplode(F.slice("a", 1, k))).select(
        (F.col("pos") + 1).cast("int").alias("rank"), F.col("col.feature").alias("feature"),
        F.col("col.variance").alias("variance"))


def top_abs_z_text(z_cols: Sequence[Column], names: Sequence[str], k: int = 3) -> Column:
    """Text naming the ``k`` largest |z| as ``'High Avg Speed (Z=2.3)'`` parts joined by ``', '``.

    Sorted inside the row (array of structs), ties by column position; z is
    rounded half to even to one decimal before formatting.
    """
    items = F.array(*[F.struct((-F.abs(z)).alias("k"), F.lit(i).alias("pos"), F.lit(display_name(n)).alias("name"),
                               z.alias("z")) for i, (z, n) in enumerate(zip(z_cols, names))])
    top = F.slice(F.array_sort(items), 1, k)
    parts = F.transform(top, lambda s: F.concat(
        F.when(s["z"] > 0, F.lit("High")).otherwise(F.lit("Low")), F.lit(" "), s["name"], F.lit(" (Z="),
        F.format_string("%.1f", F.bround(s["z"], 1)), F.lit(")")))
    return F.array_join(parts, ", ")
