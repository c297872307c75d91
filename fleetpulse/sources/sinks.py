"""Writers: table versions, daily partitions, JSON results, snapshots and the run log."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.sources.tables import read_table


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def tables_state(spark: SparkSession, base: str) -> tuple:
    """Path, size and time of every file in a folder of tables; differs once a table has changed."""
    fs, p = _hadoop_fs(spark, base)
    files, state = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        state.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(state))


def write_table_version(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as the next version ``<root>/<name>/v=<k>`` and return its path.

    Earlier versions stay readable; readers take the highest version.
    """
    spark = df.sparkSession
    versions = [int(d.split("=", 1)[1]) for d in list_dirs(spark, f"{root}/{name}") if d.startswith("v=")]
    path = f"{root}/{name}/v={max(versions, default=0) + 1}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_latest_version(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    versions = [int(d.split("=", 1)[1]) for d in list_dirs(spark, f"{root}/{name}") if d.startswith("v=")]
    if not versions:
        return None
    return spark.read.parquet(f"{root}/{name}/v={max(versions)}")


def write_daily(df: DataFrame, path: str, date_col: str) -> None:
    """Replace exactly the ``date_col`` partitions present in ``df``; other dates stay untouched.

    Rows are first gathered by date, which keeps files few; dates with many rows are spread over several tasks.
    """
    (df.hint("rebalance", date_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(date_col).parquet(path))


def write_json(df: DataFrame, path: str) -> None:
    """Small result (leaderboard, weights, manifest) as one JSON file."""
    df.coalesce(1).write.mode("overwrite").json(path)


def write_csv(df: DataFrame, path: str, order: Sequence) -> None:
    """Small result as one CSV file with a header, its rows in order."""
    df.repartition(1).sortWithinPartitions(*order).write.mode("overwrite").option("header", True).csv(path)


def write_features(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def snapshot(spark: SparkSession, base: str, tables: Sequence[str], out: str) -> DataFrame:
    """Copy each table to ``<out>/<table>`` and write a manifest of row counts as JSON.

    Counts are taken from the written copies, so the manifest describes
    exactly what the snapshot holds.
    """
    rows = []
    for t in tables:
        read_table(spark, base, t).write.mode("overwrite").parquet(f"{out}/{t}")
    for t in tables:
        rows.append(spark.read.parquet(f"{out}/{t}").select(F.lit(t).alias("table_name"),
                                                            F.count(F.lit(1)).alias("row_count")))
    manifest = rows[0]
    for r in rows[1:]:
        manifest = manifest.unionByName(r)
    write_json(manifest, f"{out}/_manifest")
    return spark.read.json(f"{out}/_manifest").select("table_name", F.col("row_count").cast("long"))


RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("kind", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("step", T.IntegerType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])


def log_run(spark: SparkSession, path: str, run_id: str, params: Mapping[str, object],
            metrics: Mapping[str, Sequence[float]], artifacts: Sequence[str],
            start_time: dt.datetime | None = None) -> None:
    """Append one run (parameters, metric series, artifact paths) to the run log table at ``path``."""
    t0 = start_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(run_id, t0, "param", k, json.dumps(v) if not isinstance(v, str) else v, None, t0)
            for k, v in params.items()]
    for k, series in metrics.items():
        rows += [(run_id, t0, "metric", k, repr(float(x)), i, t0) for i, x in enumerate(series)]
    rows += [(run_id, t0, "artifact", a, a, None, t0) for a in artifacts]
    spark.createDataFrame(rows, RUN_LOG_SCHEMA).write.mode("append").parquet(path)


def latest_run(spark: SparkSession, path: str) -> DataFrame:
    """All log rows of the run with the greatest ``(start_time, run_id)``."""
    log = spark.read.parquet(path)
    last = log.select(F.max(F.struct("start_time", "run_id")).alias("m")).scalar()
    return log.filter(F.struct("start_time", "run_id") == last)
