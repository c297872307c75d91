"""Looking back: readiness of each base, fuel bought and used, services in time, and how good past scores were."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.plans.features import AS_OF
from fleetpulse.plans.labels import SERVICE_STATUS_LABELS_SQL, labelled_records
from fleetpulse.sources.tables import read_table

#: Health statuses that take a vehicle off duty.
OFF_DUTY = ["critical", "poor"]
FIRST_DAY, LAST_DAY = "2024-01-01", "2025-06-30"
HORIZON = 14


def fleet_readiness_history(spark: SparkSession, base: str) -> DataFrame:
    """Per base and day, active vehicles that were fit for duty by the last status known on that day.

    Only changes of a vehicle's status are counted, on the day they became
    known; running sums over the calendar make them the state of each day.
    """
    place = F.lower(F.trim("location")).alias("base")
    active = read_table(spark, base, "vehicles", ["vehicle_id", "location", "operational_status"]).filter("operational_status = 'active'")
    scores = read_table(spark, base, "health_scores", ["vehicle_id", "assessment_date", "created_at", "score_id", "health_status"])
    first, last = scores.agg(F.min("assessment_date"), F.max("assessment_date")).first()
    known = scores.filter("health_status is not null").groupBy("vehicle_id", F.col("assessment_date").alias("date")).agg(
        F.max_by("health_status", F.struct("created_at", "score_id")).alias("status"))
    off, before = F.col("status").isin(*OFF_DUTY).cast("int"), Window.partitionBy("vehicle_id").orderBy("date")
    change = lambda now: (now - F.coalesce(F.lag(now).over(before), F.lit(0))).cast("long")
    changes = known.select("vehicle_id", "date", change(1 - off).alias("fit"), change(off).alias("withdrawn")).filter("fit != 0 or withdrawn != 0")
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("date")
    none = F.lit(0).cast("long")
    calendar = active.groupBy(place).agg(F.count("*").alias("all")).select("base", "all", days).select(
        "base", "date", F.when(F.col("date") == F.lit(first), F.col("all")).otherwise(none).alias("vehicles"), none.alias("fit"), none.alias("withdrawn"))
    moved = active.select("vehicle_id", place).join(changes, "vehicle_id").select("base", "date", none.alias("vehicles"), "fit", "withdrawn")
    columns = ["vehicles", "fit", "withdrawn"]
    daily = calendar.unionByName(moved).groupBy("base", "date").agg(*[F.sum(c).alias(c) for c in columns])
    until = Window.partitionBy("base").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    state = daily.select("base", "date", *[F.sum(c).over(until).alias(c) for c in columns])
    return state.withColumn("unscored", F.col("vehicles") - F.col("fit") - F.col("withdrawn"))


def fuel_reconciliation(spark: SparkSession, base: str, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Fuel bought and used per vehicle, refuels that were booked twice, and those larger than the tank."""
    inside = lambda day: day.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    vehicles = read_table(spark, base, "vehicles", ["vehicle_id", "fuel_capacity_litres"])
    bought = (read_table(spark, base, "fuel_records", ["vehicle_id", "refuel_date", "litres_filled"]).filter(inside(F.col("refuel_date")))
              .groupBy("vehicle_id", "refuel_date", "litres_filled").agg((F.count("*") - 1).alias("again"))
              .join(vehicles, "vehicle_id").groupBy("vehicle_id").agg(
                  F.sum("litres_filled").alias("bought"), F.sum("again").alias("double_bookings"),
                  F.count_if(F.col("litres_filled") > F.col("fuel_capacity_litres")).alias("oversized_fills")))
    used = (read_table(spark, base, "operational_logs", ["vehicle_id", "trip_start", "fuel_consumed_litres"]).filter(inside(F.to_date("trip_start")))
            .groupBy("vehicle_id").agg(F.sum("fuel_consumed_litres").alias("used"),
                                       F.count_if(F.col("fuel_consumed_litres").isNull()).alias("unmeasured_trips")))
    litres = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(18,2)")
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return vehicles.join(bought, "vehicle_id", "left").join(used, "vehicle_id", "left").select(
        "vehicle_id", litres("bought").alias("bought"), litres("used").alias("used"), (litres("bought") - litres("used")).alias("balance"),
        number("double_bookings"), number("oversized_fills"), number("unmeasured_trips"))


def service_timing_audit(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """How late each service was by date and distance, and whether it was needed, judged by the record's label.

    The preceding service is looked up among those of the same day first and
    then among days, so no step holds all services of a vehicle.
    """
    records = labelled_records(spark, base, as_of)
    due = F.struct("next_service_date", "next_service_km")
    days = records.groupBy("vehicle_id", "service_date").agg(F.max_by(due, "maintenance_id").alias("due"))
    day_before = F.lag("due").over(Window.partitionBy("vehicle_id").orderBy("service_date"))
    same_day = F.lag(due).over(Window.partitionBy("vehicle_id", "service_date").orderBy("maintenance_id"))
    rows = (records.withColumn("same_day", same_day).join(days.select("vehicle_id", "service_date", day_before.alias("day_before")), ["vehicle_id", "service_date"])
            .withColumn("due", F.coalesce("same_day", "day_before"))
            .withColumn("days_late", F.date_diff("service_date", "due.next_service_date"))
            .withColumn("km_late", F.col("odometer_at_service") - F.col("due.next_service_km")))
    late = F.coalesce(F.greatest("days_late", "km_late") > 0, F.lit(False))
    finding = (F.when(F.col("days_late").isNull() & F.col("km_late").isNull(), "unknown")
               .when(late & F.col("vehicle_status").isin("Critical", "Poor"), "under-serviced")
               .when(~late & F.col("service_type").eqNullSafe("preventive") & (F.col("vehicle_status") == "Excellent"), "over-serviced")
               .otherwise("as needed"))
    return rows.select("maintenance_id", "vehicle_id", "days_late", "km_late", "vehicle_status", finding.alias("finding"))


def health_score_backtest(spark: SparkSession, base: str, horizon: int = HORIZON) -> DataFrame:
    """Per model version: did low scores come before emergency services within ``horizon`` days?

    ``auc`` compares every score before a breakdown with every other one.  It
    comes from counts per score, of which there are at most as many as a score
    has decimals.
    """
    scores = read_table(spark, base, "health_scores", [
        "vehicle_id", "assessment_date", "created_at", "score_id", "overall_health_score", "health_status", "model_version"])
    services = read_table(spark, base, "maintenance_records", ["vehicle_id", "service_date", "service_type"])
    last_day = services.agg(F.max("service_date")).first()[0]
    value = F.struct("overall_health_score", "health_status", "model_version")
    last = scores.groupBy("vehicle_id", F.col("assessment_date").alias("date")).agg(F.max_by(value, F.struct("created_at", "score_id")).alias("s"))
    emergencies = services.filter("service_type = 'emergency'").select("vehicle_id", F.col("service_date").alias("date")).distinct()
    days = last.join(emergencies.withColumn("emergency", F.lit(1)), ["vehicle_id", "date"], "full")
    ahead = Window.partitionBy("vehicle_id").orderBy(F.unix_date("date")).rangeBetween(1, horizon)
    usable = (days.withColumn("broke", F.count("emergency").over(ahead) > 0)
              .filter(F.col("s.overall_health_score").isNotNull() & (F.date_add("date", horizon) <= F.lit(last_day).cast("date")))
              .select("s.*", "broke", F.coalesce(F.col("s.health_status").isin(*OFF_DUTY), F.lit(False)).alias("warned")))
    per_score = usable.groupBy("model_version", "overall_health_score").agg(
        F.count("*").alias("scores"), F.count_if("warned").alias("warned"), F.count_if("broke").alias("breakdowns"),
        F.count_if(F.col("warned") & F.col("broke")).alias("caught"))
    fine, higher = F.col("scores") - F.col("breakdowns"), Window.partitionBy("model_version").orderBy(F.desc("overall_health_score"))
    above = F.coalesce(F.sum(fine).over(higher.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    columns = ["scores", "warned", "breakdowns", "caught"]
    found = (per_score.withColumn("won", F.col("breakdowns") * (above + fine / 2)).groupBy("model_version")
             .agg(*[F.sum(c).alias(c) for c in columns], F.sum("won").alias("won")))
    pairs = F.col("breakdowns").cast("double") * (F.col("scores") - F.col("breakdowns"))
    return scores.select("model_version").distinct().join(found, "model_version", "left").select(
        "model_version", *[F.coalesce(c, F.lit(0)).alias(c) for c in columns], (F.col("won") / F.nullif(pairs, F.lit(0.0))).alias("auc"))


# ---- the same results in SQL -------------------------------------------------------------------------------

FLEET_READINESS_HISTORY_SQL = """
WITH v AS (SELECT vehicle_id, lower(trim(location)) AS base FROM vehicles WHERE operational_status = 'active'),
d AS (SELECT CAST(unnest(generate_series(min(assessment_date), max(assessment_date), INTERVAL 1 DAY)) AS DATE) AS date FROM health_scores),
s AS (SELECT v.vehicle_id, v.base, d.date,
             (SELECT arg_max(health_status, (assessment_date, created_at, score_id)) FROM health_scores h
              WHERE h.vehicle_id = v.vehicle_id AND h.assessment_date <= d.date AND health_status IS NOT NULL) AS status
      FROM v CROSS JOIN d)
SELECT base, date, count(*) AS vehicles, count(*) FILTER (WHERE status NOT IN ('critical', 'poor')) AS fit,
       count(*) FILTER (WHERE status IN ('critical', 'poor')) AS withdrawn, count(*) FILTER (WHERE status IS NULL) AS unscored
FROM s GROUP BY base, date
"""

FUEL_RECONCILIATION_SQL = f"""
WITH p AS (SELECT vehicle_id, refuel_date, litres_filled, count(*) - 1 AS again FROM fuel_records
           WHERE refuel_date BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}' GROUP BY ALL),
t AS (SELECT * FROM operational_logs WHERE CAST(trip_start AS DATE) BETWEEN DATE '{FIRST_DAY}' AND DATE '{LAST_DAY}')
SELECT v.vehicle_id, b.bought, u.used, b.bought - u.used AS balance, b.double_bookings, b.oversized_fills, u.unmeasured_trips
FROM vehicles v,
LATERAL (SELECT coalesce(sum(litres_filled), 0) AS bought, coalesce(sum(again), 0) AS double_bookings,
                count(*) FILTER (WHERE litres_filled > v.fuel_capacity_litres) AS oversized_fills FROM p WHERE p.vehicle_id = v.vehicle_id) b,
LATERAL (SELECT coalesce(sum(fuel_consumed_litres), 0) AS used, count(*) FILTER (WHERE fuel_consumed_litres IS NULL) AS unmeasured_trips
         FROM t WHERE t.vehicle_id = v.vehicle_id) u
"""

HEALTH_SCORE_BACKTEST_SQL = f"""
WITH l AS (SELECT * FROM health_scores QUALIFY row_number() OVER (
               PARTITION BY vehicle_id, assessment_date ORDER BY created_at DESC, score_id DESC) = 1),
u AS (SELECT model_version, overall_health_score AS score, coalesce(health_status IN ('critical', 'poor'), false) AS warned,
             EXISTS (SELECT 1 FROM maintenance_records m WHERE m.vehicle_id = l.vehicle_id AND service_type = 'emergency'
                     AND service_date > assessment_date AND service_date <= assessment_date + {HORIZON}) AS broke
      FROM l WHERE overall_health_score IS NOT NULL AND assessment_date + {HORIZON} <= (SELECT max(service_date) FROM maintenance_records)),
a AS (SELECT b.model_version, avg(CASE WHEN b.score < g.score THEN 1 WHEN b.score = g.score THEN 0.5 ELSE 0 END) AS auc
      FROM u b JOIN u g ON b.model_version = g.model_version WHERE b.broke AND NOT g.broke GROUP BY 1)
SELECT v.model_version, count(u.score) AS scores, count(*) FILTER (WHERE warned) AS warned, count(*) FILTER (WHERE broke) AS breakdowns,
       count(*) FILTER (WHERE warned AND broke) AS caught, any_value(a.auc) AS auc
FROM (SELECT DISTINCT model_version FROM health_scores) v LEFT JOIN u USING (model_version) LEFT JOIN a USING (model_version) GROUP BY 1
"""

SERVICE_TIMING_AUDIT_SQL = f"""
WITH s AS ({SERVICE_STATUS_LABELS_SQL}),
m AS (SELECT *, service_date - lag(next_service_date) OVER w AS days_late, odometer_at_service - lag(next_service_km) OVER w AS km_late
      FROM maintenance_records WINDOW w AS (PARTITION BY vehicle_id ORDER BY service_date, maintenance_id)),
l AS (SELECT m.*, s.vehicle_status, coalesce(days_late > 0, false) OR coalesce(km_late > 0, false) AS late FROM m JOIN s USING (maintenance_id))
SELECT maintenance_id, vehicle_id, days_late, km_late, vehicle_status,
       CASE WHEN days_late IS NULL AND km_late IS NULL THEN 'unknown' WHEN late AND vehicle_status IN ('Critical', 'Poor') THEN 'under-serviced'
            WHEN NOT late AND service_type = 'preventive' AND vehicle_status = 'Excellent' THEN 'over-serviced' ELSE 'as needed' END AS finding
FROM l
"""
