"""Batch telemetry ingest and the live health scorer used by the streaming re-scoring job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.arrays import argmax
from fleetpulse.functions.columns import clip, decode
from fleetpulse.operators.learn import Linear, features_vector
from fleetpulse.operators.scaling import fill_numeric, moments
from fleetpulse.plans.features import AS_OF, TELEMETRY_STAT_COLUMNS, telemetry_stats_of
from fleetpulse.plans.labels import class_anchors_of, labelled_records, vehicle_labels_of
from fleetpulse.plans.profile import vehicle_stats_filled
from fleetpulse.session import work_dir
from fleetpulse.sources.schema import LABELS, TABLE_COLUMNS, struct_of
from fleetpulse.sources.tables import table_path
from fleetpulse.streaming.telemetry import batch_ingest


def telemetry_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load raw telemetry with its declared schema into a clean table partitioned by reading date."""
    raw = spark.read.schema(struct_of("telemetry_data")).parquet(table_path(base, "telemetry_data"))
    have = {f.name: f.dataType for f in spark.read.parquet(table_path(base, "telemetry_data")).schema.fields}
    missing = [n for n, t in TABLE_COLUMNS["telemetry_data"] if have.get(n) != t]
    if missing:
        raise ValueError(f"telemetry_data lacks or mistypes columns: {missing}")
    out = out_dir or work_dir(spark, "telemetry_ingest")
    return batch_ingest(spark, raw, f"{out}/telemetry_clean")


def live_scorer(spark: SparkSession, base: str, as_of: str = AS_OF) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A scorer of telemetry statistics fitted once on the stored tables.

    A multinomial linear model on standardised telemetry statistics of
    labelled vehicles gives class probabilities; the score is their
    anchor-weighted sum, the status their first argmax.
    """
    stats = vehicle_stats_filled(spark, base)
    m = moments(stats, TELEMETRY_STAT_COLUMNS)
    zcols = []
    for c in TELEMETRY_STAT_COLUMNS:
        sd = m[f"{c}__sdp"]
        zcols.append(F.lit(0.0).alias(c) if not sd else ((F.col(c) - F.lit(m[f"{c}__mean"])) / F.lit(sd)).alias(c))
    lab = labelled_records(spark, base, as_of)
    y = vehicle_labels_of(lab).select("vehicle_id", F.col("label_idx").cast("double").alias("label"))
    train = features_vector(stats.select("vehicle_id", *zcols), TELEMETRY_STAT_COLUMNS).join(y, "vehicle_id")
    model = Linear(c=1.0).fit(train)
    anchors = F.array(*[F.lit(float(r["anchor"])) for r in class_anchors_of(spark, lab).orderBy("class_idx").collect()])

    def score(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
        r = readings.join(vehicles, "vehicle_id", "left_semi").select(
            "telemetry_id", "vehicle_id", "timestamp",
            *[F.col(c).cast("double").alias(c) for c in ("engine_coolant_temp_celsius", "battery_voltage",
                                                         "current_speed_kmph", "engine_load_percent", "engine_rpm",
                                                         "fuel_consumption_lph", "idle_time_minutes")])
        s = fill_numeric(telemetry_stats_of(r))
        x = features_vector(s.select("vehicle_id", *zcols), TELEMETRY_STAT_COLUMNS)
        p = model.transform(x).select("vehicle_id", vector_to_array("probability").alias("p"))
        sc = F.aggregate(F.zip_with("p", anchors, lambda a, b: a * b), F.lit(0.0), lambda acc, z: acc + z)
        return p.select("vehicle_id", F.round(clip(sc, 0.0, 100.0), 2).alias("overall_health_score"),
                        decode(argmax("p"), LABELS).alias("vehicle_status"),
                        F.round(F.array_max("p") * 100.0, 2).alias("confidence_level"))
    return score
