"""Taking over a fleet database whose columns have other names."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.session import work_dir
from fleetpulse.sources.schema import TABLE_COLUMNS, VEHICLE_TABLES
from fleetpulse.sources.tables import read_table, table_path


def renamed_columns(table: str, columns: list[str], names: Mapping[str, str]) -> dict[str, str]:
    """Documented name of each column of a source table; fails, naming the column, if one is missing or named twice."""
    renamed = [names.get(c, c) for c in columns]
    twice = [c for c, n in Counter(renamed).items() if n > 1]
    missing = [c for c, _ in TABLE_COLUMNS[table] if c not in renamed]
    if twice or missing:
        raise ValueError(f"{table}: " + "; ".join(
            [f"{c} comes from more than one column" for c in twice] + [f"required column {c} is missing" for c in missing]))
    return dict(zip(columns, renamed))


def renamed_source_import(spark: SparkSession, source: str, names: Mapping[str, Mapping[str, str]], out_dir: str | None = None) -> DataFrame:
    """Writes the vehicle tables of ``source`` under the documented column names, so that all jobs run on ``out_dir``.

    ``names`` maps, for each table, stored names to documented ones; other
    columns keep theirs.  All names are checked before anything is written.
    The result counts rows and nulls of every documented column as written.
    """
    tables = {t: read_table(spark, source, t) for t in VEHICLE_TABLES}
    columns = {t: renamed_columns(t, df.columns, names.get(t, {})) for t, df in tables.items()}
    out, counts = out_dir or work_dir(spark, "renamed_source_import"), None
    for table, df in tables.items():
        df.toDF(*columns[table].values()).write.parquet(table_path(out, table))
    for table in tables:
        stored = {name: c for c, name in columns[table].items()}
        documented = [c for c, _ in TABLE_COLUMNS[table]]
        one = read_table(spark, out, table).agg(F.count("*").alias("row_count"), *[F.count_if(F.col(c).isNull()).alias(c) for c in documented])
        rows = one.select(F.lit(table).alias("table_name"), "row_count", F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(stored[c]).alias("source_column"), F.col(c).alias("null_count")) for c in documented])))
        counts = rows if counts is None else counts.unionByName(rows)
    return counts.select("table_name", "column_name", "source_column", "row_count", "null_count")
