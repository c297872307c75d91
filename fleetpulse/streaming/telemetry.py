"""Telemetry as a stream: ingest, threshold alerts, per-day statistics and live re-scoring.

Sources are folders where telemetry files arrive, in any order and however
late.  Every query keeps its progress in a checkpoint folder, so a stop and
restart at any point neither loses nor repeats rows.  Re-sent readings are
exact copies, so each batch is checked against the stored ids of the same
months of reading; only those are read, and no reading is ever too late.
What a batch writes lies in folders of its own, which a repeated batch
replaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.plans.features import HIGH_LOAD_PCT, OVERHEAT_C, VOLTAGE_DROP_V
from fleetpulse.session import cut
from fleetpulse.sources.schema import struct_of
from fleetpulse.sources.sinks import path_exists, write_daily

# Stored readings are partitioned by a hash bucket of the vehicle, so re-scoring reads only the touched buckets.
VEHICLE_BUCKETS = 64
LATE_AFTER_DAYS = 1


def clean_readings(df: DataFrame) -> DataFrame:
    """Batch form of the ingest: one row per ``telemetry_id`` with its reading date."""
    return df.dropDuplicates(["telemetry_id"]).withColumn("reading_date", F.to_date("timestamp"))


def telemetry_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Arriving telemetry files read with the declared schema."""
    r = spark.readStream.schema(struct_of("telemetry_data"))
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(source)


def first_arrivals(batch: DataFrame, batch_id: int, store: str) -> DataFrame:
    """A batch's readings that no earlier batch brought, each once; their ids are added to ``store``."""
    spark = batch.sparkSession
    fresh, month = clean_readings(batch), F.trunc("reading_date", "month")
    if path_exists(spark, store):
        # One value per month of the batch reaches the driver, to read only those months' ids.
        months = [r[0] for r in fresh.select(month).distinct().collect()]
        seen = spark.read.parquet(store).filter((F.col("batch_id") != batch_id) & F.col("month").isin(months))
        fresh = fresh.join(seen.select("telemetry_id"), "telemetry_id", "left_anti")
    fresh = cut(fresh)
    (fresh.select("telemetry_id", month.alias("month")).hint("rebalance", "month").write.mode("overwrite")
     .partitionBy("month").parquet(f"{store}/batch_id={batch_id}"))
    return fresh


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def ingest_summary(clean: DataFrame) -> DataFrame:
    """Per reading date: distinct readings and those received more than a day after their reading time."""
    late = F.col("received_at") > F.col("timestamp") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
    return clean.groupBy("reading_date").agg(F.count_distinct("telemetry_id").alias("rows"),
                                             F.count_if(late).alias("late_rows"))


def batch_ingest(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Write the clean table partitioned by reading date (re-running replaces those dates) and summarise it."""
    write_daily(clean_readings(raw), out, "reading_date")
    return ingest_summary(spark.read.parquet(out))


def stream_ingest(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Continuous ingest into a parquet table partitioned by batch and reading date."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = first_arrivals(batch, batch_id, f"{checkpoint}/readings_seen")
        (fresh.hint("rebalance", "reading_date").write.mode("overwrite").partitionBy("reading_date")
         .parquet(f"{out}/batch_id={batch_id}"))
    _run(telemetry_stream(spark, source, max_files).writeStream.foreachBatch(sink), checkpoint)
    return ingest_summary(spark.read.parquet(out))


def alerts_of(readings: DataFrame) -> DataFrame:
    """One row per (reading, breached threshold) with the breaching value."""
    c = F.col("engine_coolant_temp_celsius").cast("double")
    v = F.col("battery_voltage").cast("double")
    ld = F.col("engine_load_percent").cast("double")
    cand = F.array(
        F.struct(F.lit("overheat").alias("alert"), c.alias("value"), (c > OVERHEAT_C).alias("hit")),
        F.struct(F.lit("voltage_drop").alias("alert"), v.alias("value"), (v < VOLTAGE_DROP_V).alias("hit")),
        F.struct(F.lit("high_load").alias("alert"), ld.alias("value"), (ld > HIGH_LOAD_PCT).alias("hit")))
    hits = F.filter(cand, lambda s: F.coalesce(s["hit"], F.lit(False)))
    return readings.select("telemetry_id", "vehicle_id", "timestamp", F.inline(hits)).select(
        "telemetry_id", "alert", "vehicle_id", "timestamp", "value")


def stream_alerts(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Threshold alerts from the stream into an append-only parquet sink; returns every alert written."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = first_arrivals(batch, batch_id, f"{checkpoint}/readings_seen")
        alerts_of(fresh).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    _run(telemetry_stream(spark, source, max_files).writeStream.foreachBatch(sink), checkpoint)
    return spark.read.parquet(out).drop("batch_id")


def _day_partials(df: DataFrame) -> DataFrame:
    c = F.col("engine_coolant_temp_celsius").cast("double")
    v = F.col("battery_voltage").cast("double")
    return df.groupBy("vehicle_id", F.to_date("timestamp").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(c).alias("sum_c"), F.count(c).alias("cnt_c"), F.max(c).alias("max_c"),
        F.min(v).alias("min_v"), F.count_if(v < VOLTAGE_DROP_V).alias("drops"),
        F.count_if(F.col("current_speed_kmph") > 0).alias("moving"))


def merge_day_partials(parts: DataFrame) -> DataFrame:
    """Combine per-batch partial aggregates into the per-(vehicle, day) statistics."""
    g = parts.groupBy("vehicle_id", "reading_date").agg(
        F.sum("n").alias("n"), F.sum("sum_c").alias("sum_c"), F.sum("cnt_c").alias("cnt_c"),
        F.max("max_c").alias("max_coolant"), F.min("min_v").alias("min_voltage"),
        F.sum("drops").alias("voltage_drops"), F.sum("moving").alias("moving"))
    return g.select("vehicle_id", "reading_date", F.col("n").cast("long"),
                    F.when(F.col("cnt_c") > 0, F.col("sum_c") / F.col("cnt_c")).alias("avg_coolant"),
                    "max_coolant", "min_voltage", F.col("voltage_drops").cast("long"), F.col("moving").cast("long"))


def daily_stats_batch(readings: DataFrame) -> DataFrame:
    """Batch form: the same statistics over de-duplicated readings."""
    return merge_day_partials(_day_partials(readings.dropDuplicates(["telemetry_id"])))


def stream_daily_stats(spark: SparkSession, source: str, out: str, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    """Per-(vehicle, day) statistics that late readings keep updating, however late they are.

    Each micro-batch appends its partial aggregates under its batch id
    (rewritten whole if the batch is replayed after a failure); the result
    merges all partials, so a reading counts in its day whenever it arrives.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = first_arrivals(batch, batch_id, f"{checkpoint}/readings_seen")
        _day_partials(fresh).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    _run(telemetry_stream(spark, source, max_files).writeStream.foreachBatch(sink), checkpoint)
    return merge_day_partials(spark.read.parquet(out))


def stream_rescore(spark: SparkSession, source: str, out: str, checkpoint: str, as_of: str,
                   scorer: Callable[[DataFrame, DataFrame], DataFrame], max_files: int | None = None) -> DataFrame:
    """Re-score the vehicles of each micro-batch over all their readings so far and upsert today's rows.

    ``scorer(readings, vehicles)`` gets every reading so far of the touched
    vehicles and returns one health row per vehicle
    (``vehicle_id`` first).  Readings are appended to ``<out>/readings``; the
    day's rows in ``<out>/health`` are rewritten with the touched vehicles
    replaced and the others kept.
    """
    readings_path, health_path = f"{out}/readings", f"{out}/health"

    bucket = F.pmod(F.xxhash64("vehicle_id"), F.lit(VEHICLE_BUCKETS)).cast("int")

    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("vehicle_bucket", bucket).write.mode("overwrite").partitionBy("vehicle_bucket")
         .parquet(f"{readings_path}/batch_id={batch_id}"))
        touched = batch.select("vehicle_id").distinct()
        # At most VEHICLE_BUCKETS numbers reach the driver; they prune the folders read.
        buckets = [r[0] for r in touched.select(bucket).distinct().collect()]
        # Copies of a reading share its vehicle, so keeping the touched vehicles first is exact and
        # de-duplicates only their history, not the whole fleet's.
        allr = (spark.read.parquet(readings_path).filter(F.col("vehicle_bucket").isin(buckets))
                .join(touched, "vehicle_id", "left_semi").dropDuplicates(["telemetry_id"]))
        fresh = scorer(allr, touched).withColumn("assessment_date", F.to_date(F.lit(as_of)))
        if path_exists(spark, health_path):
            old = spark.read.parquet(health_path).filter(F.col("assessment_date") == F.to_date(F.lit(as_of)))
            fresh = old.join(touched, "vehicle_id", "left_anti").unionByName(fresh)
        write_daily(cut(fresh), health_path, "assessment_date")
    _run(telemetry_stream(spark, source, max_files).writeStream.foreachBatch(sink), checkpoint)
    return spark.read.parquet(health_path)
