"""Reading the fleet tables.

Each table is one Parquet dataset ``<base>/<name>.parquet``.  Reads select
their columns up front so the scan prunes everything else, and decimals are
cast to double where features are computed (the models work in floating
point).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.sources.schema import TABLE_COLUMNS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None,
               remap: dict[str, str] | None = None) -> DataFrame:
    """Scan one table, keeping only ``columns`` and renaming per ``remap`` (stored -> used)."""
    df = spark.read.parquet(table_path(base, name))
    if columns is not None:
        df = df.select(*columns)
    if remap:
        df = df.select(*[F.col(c).alias(remap.get(c, c)) for c in df.columns])
    return df


def as_double(*names: str) -> list[Column]:
    return [F.col(n).cast("double").alias(n) for n in names]


def readings(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """Telemetry rows with each ``telemetry_id`` once (re-sent copies are identical rows).

    Copies are dropped by a hash of the selected columns, which spreads evenly
    even when one vehicle sends a large share of all readings; per-vehicle
    aggregates afterwards combine map-side, so a hot vehicle never lands in
    one task whole.  Jobs that use the same columns share one such shuffle.
    """
    cols = list(dict.fromkeys(["telemetry_id", "vehicle_id", *columns]))
    decimals = {n for n, t in TABLE_COLUMNS["telemetry_data"] if t.typeName() == "decimal"}
    df = read_table(spark, base, "telemetry_data", cols).distinct()
    return df.select(*[F.col(c).cast("double").alias(c) if c in decimals else F.col(c) for c in cols])
