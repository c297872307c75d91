"""Which vehicles will need an emergency service soon, learned from the fleet's past.

A vehicle's state at a date holds only what was known by the end of that date:
readings by the time they arrived, trips by their end, faults by detection and
resolution.  Dates lie a fixed number of days apart.  Each event is counted
once, in the period in which it became known; sums over the periods before a
date give the state at that date, so a single aggregation of all tables serves
every date.  Sums are of exact decimals and don't depend on their order.
"""

from __future__ import annotations

import uuid

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.operators.metrics import auc_ovr
from fleetpulse.operators.trees import BoostedTrees, Growth, fit
from fleetpulse.session import cut, work_dir
from fleetpulse.sources.sinks import log_run
from fleetpulse.sources.tables import read_table

TREES = Growth(classes=2, rounds=150, depth=3, step=0.05, row_share=0.7, feature_share=0.5, least_gain=0.0, least_weight=5.0,
               penalty=0.0, shrink=5.0, bins=32, seed=42)
READINGS = {"coolant": "engine_coolant_temp_celsius", "oil_temp": "engine_oil_temp_celsius", "load": "engine_load_percent",
            "battery": "battery_voltage", "oil_pressure": "oil_pressure_psi", "fuel_rate": "fuel_consumption_lph"}
COUNTS = ["services", "emergencies", "correctives", "critical", "major", "faults", "resolved", "trips", "distance", "braking", "hot", "weak_battery"]
MEANS = [*READINGS, "health", "efficiency", "terrain"]


def events(spark: SparkSession, base: str) -> DataFrame:
    """One row per event: vehicle, the day it became known, and what it adds to the sums of that period."""
    one = lambda condition: F.when(condition, 1).otherwise(0)
    mean = lambda name, column: [F.col(column).alias(name), F.col(column).isNotNull().cast("int").alias(f"{name}_n")]
    kind, severity = F.col("service_type"), F.col("severity")
    services = read_table(spark, base, "maintenance_records").select(
        "vehicle_id", F.col("service_date").alias("day"), F.lit(1).alias("services"), one(kind == "emergency").alias("emergencies"),
        one(kind == "corrective").alias("correctives"), *mean("health", "pre_service_health_score"))
    faults = read_table(spark, base, "diagnostic_codes")
    detected = faults.select("vehicle_id", F.to_date("detected_timestamp").alias("day"), one(severity == "critical").alias("critical"),
                             one(severity == "major").alias("major"), F.lit(1).alias("faults"))
    resolved = faults.filter("resolved_timestamp is not null").select(
        "vehicle_id", F.to_date(F.greatest("resolved_timestamp", "detected_timestamp")).alias("day"), F.lit(1).alias("resolved"))
    trips = read_table(spark, base, "operational_logs").filter("trip_end is not null").select(
        "vehicle_id", F.to_date(F.greatest("trip_start", "trip_end")).alias("day"), F.lit(1).alias("trips"), F.col("trip_distance_km").alias("distance"),
        F.col("harsh_braking_count").alias("braking"), *mean("terrain", "terrain_difficulty_score"))
    refuels = read_table(spark, base, "fuel_records").select("vehicle_id", F.col("refuel_date").alias("day"), *mean("efficiency", "fuel_efficiency_kmpl"))
    sent = read_table(spark, base, "telemetry_data", ["telemetry_id", "vehicle_id", "received_at", *READINGS.values()]).distinct()
    readings = sent.select("vehicle_id", F.to_date("received_at").alias("day"), one(F.col(READINGS["coolant"]) > 105).alias("hot"),
                           one(F.col(READINGS["battery"]) < 12.2).alias("weak_battery"), *[c for n, s in READINGS.items() for c in mean(n, s)])
    out = services
    for part in (detected, resolved, trips, refuels, readings):
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def states(spark: SparkSession, base: str, as_of: str, step: int, periods: int) -> DataFrame:
    """``features`` of every registered vehicle at ``as_of`` (``ago`` 0) and each ``step`` days before, from about a year's events.

    ``emergencies`` is the number of emergency services in the ``step`` days up to that date.
    """
    day = F.lit(as_of).cast("date")
    year = -(-360 // step)
    vehicles = read_table(spark, base, "vehicles", ["vehicle_id", "year", "created_at"])
    dates = vehicles.select("vehicle_id", F.explode(F.sequence(F.lit(0), F.lit(periods + year))).alias("ago"))
    known = events(spark, base).filter(F.col("day") <= day).withColumn("ago", F.floor(F.date_diff(day, "day") / step).cast("int")).drop("day")
    columns = [*COUNTS, *MEANS, *[f"{m}_n" for m in MEANS]]
    sums = known.filter(F.col("ago") <= periods + year).unionByName(dates, allowMissingColumns=True).groupBy("vehicle_id", "ago").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns])

    def over(periods: int, c: str) -> Column:
        return F.sum(c).over(Window.partitionBy("vehicle_id").orderBy("ago").rowsBetween(0, periods - 1)).cast("double")

    quarter = -(-90 // step)
    features = [over(n, c) for n in (quarter, year) for c in COUNTS]
    features += [F.coalesce(F.try_divide(over(n, m), over(n, f"{m}_n")), F.lit(-1.0)) for n in (quarter, year) for m in MEANS]
    state = sums.select("vehicle_id", "ago", "emergencies", F.array(*features).alias("x")).join(vehicles, "vehicle_id")
    at = F.date_sub(day, F.col("ago") * step)
    return state.filter((F.col("ago") <= periods) & ((F.to_date("created_at") <= at) | (F.col("ago") == 0))).select(
        "vehicle_id", "ago", "emergencies", F.concat("x", F.array(F.coalesce(F.year(at) - F.col("year"), F.lit(-1)).cast("double"))).alias("x"))


def emergency_service_risk(spark: SparkSession, base: str, as_of: str = "2025-03-31", horizon: int = 90, years: int = 3,
                           out_dir: str | None = None) -> DataFrame:
    """Probability that each vehicle needs an emergency service within ``horizon`` days after ``as_of``, and whether it did.

    Learned from the fleet's states at dates of the last ``years`` years whose
    horizon had passed by ``as_of``.  The model, and in a run log the area
    under the ROC curve for ``as_of``, are saved in ``out_dir``.
    """
    out = out_dir or work_dir(spark, "emergency_service_risk")
    ahead = next(n for n in (3, 2, 1) if horizon % n == 0)
    step = horizon // ahead
    state = cut(states(spark, base, as_of, step, years * 365 // step))
    later = F.sum("emergencies").over(Window.partitionBy("vehicle_id").orderBy("ago").rowsBetween(-ahead, -1))
    past = state.withColumn("label", (later > 0).cast("int")).filter(F.col("ago") >= ahead)
    model: BoostedTrees = fit(past.select("label", array_to_vector("x").alias("features")), TREES)
    model.save(f"{out}/model")

    day = F.lit(as_of).cast("date")
    due = read_table(spark, base, "maintenance_records", ["vehicle_id", "service_type", "service_date"]).filter(
        (F.col("service_type") == "emergency") & (F.col("service_date") > day) & (F.col("service_date") <= F.date_add(day, horizon)))
    now = model.transform(state.filter("ago = 0").select("vehicle_id", array_to_vector("x").alias("features")))
    p = 1 / (1 + F.exp(F.col("scores")[0] - F.col("scores")[1]))
    risk = cut(now.select("vehicle_id", p.alias("p")).join(due.select("vehicle_id", F.lit(True).alias("needed")).distinct(), "vehicle_id", "left")
               .select("vehicle_id", "p", F.coalesce("needed", F.lit(False)).alias("needed")))
    of_class = auc_ovr(risk.select(F.col("needed").cast("int").alias("y"), F.array(1 - F.col("p"), "p", *[F.lit(0.0)] * 3).alias("p")))
    auc = of_class.filter("class_idx = 1").first()["auc"]
    log_run(spark, f"{out}/run_log", run_id=uuid.uuid4().hex, params={"as_of": as_of, "horizon": horizon},
            metrics={"auc": [] if auc is None else [auc]}, artifacts=[f"{out}/model"])
    return risk
