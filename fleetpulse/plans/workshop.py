"""Jobs around the workshop: what comes in next, how faults were answered, which parts to order, and clean facts."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.operators.labels import global_position
from fleetpulse.plans.features import AS_OF
from fleetpulse.session import checkpoint_dir, work_dir
from fleetpulse.sources.schema import ENUM_DOMAINS, FACT_TABLES
from fleetpulse.sources.tables import read_table

DEGRADING_PER_DAY = 5
LAST_DATE = "9999-12-31"
STATUSES = ["critical", "poor", "fair", "good", "excellent"]


def last_scores(spark: SparkSession, base: str) -> DataFrame:
    """The latest scoring of every vehicle and assessment date, as the column ``s``."""
    rows = read_table(spark, base, "health_scores")
    row = F.struct("created_at", "score_id", "overall_health_score", "health_status", "confidence_level")
    return rows.groupBy("vehicle_id", "assessment_date").agg(F.max(row).alias("s"))


def fleet_health_trend(spark: SparkSession, base: str, limit: int = DEGRADING_PER_DAY) -> DataFrame:
    """Change of each vehicle's score from one assessment date to the next, and whether it fell by ``limit`` a day."""
    score = F.col("s.overall_health_score")
    rows = last_scores(spark, base).select("vehicle_id", "assessment_date", score.alias("score")).filter("score is not null")
    before = lambda c: F.lag(c).over(Window.partitionBy("vehicle_id").orderBy("assessment_date"))
    change, days = F.col("score") - F.col("previous_score"), F.date_diff("assessment_date", "previous_date")
    return (rows.withColumn("previous_date", before("assessment_date")).withColumn("previous_score", before("score"))
            .withColumn("change", change.cast("decimal(6,2)"))
            .withColumn("change_per_day", F.col("change").cast("double") / days)
            .withColumn("fast_degrading", F.coalesce(F.col("change") <= -limit * days, F.lit(False))))


def parts_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Parts replaced per category and month, and the date at which each category's stock reaches its minimum."""
    services = read_table(spark, base, "maintenance_records", ["service_date", "parts_replaced"])
    parts = read_table(spark, base, "spare_parts_inventory", ["part_number", "category", "stock_quantity", "minimum_stock"])
    first, last = services.agg(F.min("service_date"), F.max("service_date")).first()
    month = F.trunc("service_date", "month")
    used = (services.select(month.alias("month"), F.explode("parts_replaced").alias("part_number")).groupBy("month", "part_number").count()
            .join(parts.select("part_number", "category").distinct(), "part_number")
            .groupBy("category", "month").agg(F.sum("count").alias("replaced")))
    date = lambda d: F.lit(d).cast("date")
    months = F.sequence(F.trunc(date(first), "month"), F.trunc(date(last), "month"), F.expr("interval 1 month"))
    stock = parts.groupBy("category").agg(F.sum(F.col("stock_quantity").cast("long")).alias("stock"),
                                          F.sum(F.col("minimum_stock").cast("long")).alias("minimum"))
    days = F.date_diff(date(last), date(first)) + 1
    totals = used.groupBy("category").agg(F.sum("replaced").alias("all_replaced"))
    left = F.expr("(stock - minimum) * days div nullif(all_replaced, 0)")
    reorder = (F.when(F.col("stock") <= F.col("minimum"), date(last))
               .when(left <= F.date_diff(date(LAST_DATE), date(last)), F.date_add(date(last), left.cast("int"))))
    known = (stock.join(totals, "category", "left").fillna(0, ["all_replaced"]).withColumn("days", days)
             .withColumn("daily_demand", F.col("all_replaced") / F.col("days")).withColumn("reorder_date", reorder))
    return (known.withColumn("month", F.explode(months)).join(used, ["category", "month"], "left")
            .select("category", "month", F.coalesce("replaced", F.lit(0)).alias("replaced"), "stock", "minimum", "daily_demand", "reorder_date"))


def answered_faults(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """Faults with ``columns``, the ``day`` of detection and ``s``, the vehicle's first service on or after that day.

    Services and faults first come down to one row per vehicle and day, so the
    search runs over days, however many rows a vehicle has.
    """
    day = F.to_date("detected_timestamp").alias("day")
    faults = read_table(spark, base, "diagnostic_codes", ["vehicle_id", "detected_timestamp", *columns]).select("vehicle_id", day, *columns)
    services = read_table(spark, base, "maintenance_records", ["maintenance_id", "vehicle_id", "service_date", "service_type"])
    first = services.groupBy("vehicle_id", F.col("service_date").alias("day")).agg(
        F.min(F.struct("maintenance_id", "service_date", "service_type")).alias("s"))
    days = faults.select("vehicle_id", "day").distinct().join(first, ["vehicle_id", "day"], "full")
    ahead = Window.partitionBy("vehicle_id").orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    answered = days.select("vehicle_id", "day", F.first("s", ignorenulls=True).over(ahead).alias("s"))
    return faults.join(answered, ["vehicle_id", "day"], "left")


def fault_service_response(spark: SparkSession, base: str) -> DataFrame:
    """The first service of the vehicle on or after the day each fault was detected."""
    return answered_faults(spark, base, ["dtc_id"]).select(
        "dtc_id", "vehicle_id", "s.maintenance_id", "s.service_date", "s.service_type",
        F.date_diff("s.service_date", "day").alias("days_to_service"))


def maintenance_priority_queue(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Vehicles of each base in the order in which the workshop should see them."""
    vehicles = read_table(spark, base, "vehicles", ["vehicle_id", "location", "operational_status"])
    active = vehicles.filter(~F.col("operational_status").eqNullSafe("decommissioned"))
    scores = read_table(spark, base, "health_scores").filter(
        (F.col("assessment_date") <= F.lit(as_of).cast("date")) & F.col("overall_health_score").isNotNull() & F.col("confidence_level").isNotNull())
    last = scores.groupBy("vehicle_id").agg(
        F.max(F.struct("assessment_date", "created_at", "score_id", "overall_health_score", "confidence_level")).alias("s"))
    exact = (100 - F.col("s.overall_health_score")) * F.col("s.confidence_level")
    rows = active.join(last, "vehicle_id").select(
        F.lower(F.trim("location")).alias("base"), "vehicle_id", "s.assessment_date", exact.alias("exact"))
    # Unknown bases are a group of their own; the flag keeps them apart from any name.
    keyed = rows.withColumn("group", F.coalesce(F.concat(F.lit("="), "base"), F.lit("")))
    placed = global_position(keyed, [F.desc("exact"), "vehicle_id"], "group", "pos", None)
    return placed.select("base", (F.col("pos") + 1).cast("int").alias("priority"), "vehicle_id", "assessment_date",
                         (F.col("exact").cast("double") / 100).alias("urgency"))


def service_due_forecast(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """When each vehicle's next service falls due, by date or by distance, whichever comes first."""
    today = F.lit(as_of).cast("date")
    read = (read_table(spark, base, "telemetry_data", ["vehicle_id", "timestamp", "odometer_km"])
            .filter((F.to_date("timestamp") <= today) & F.col("odometer_km").isNotNull()))
    driven = read.groupBy("vehicle_id").agg(
        F.max("odometer_km").alias("odometer"), (F.max("odometer_km") - F.min("odometer_km")).alias("km"),
        F.date_diff(F.to_date(F.max("timestamp")), F.to_date(F.min("timestamp"))).alias("days"))
    services = read_table(spark, base, "maintenance_records", ["vehicle_id", "maintenance_id", "service_date", "next_service_date", "next_service_km"])
    last = services.filter(F.col("service_date") <= today).groupBy("vehicle_id").agg(
        F.max(F.struct("service_date", "maintenance_id", "next_service_date", "next_service_km")).alias("s"))
    hundredths = lambda c: (c * 100).cast("decimal(20,0)")
    togo = F.col("s.next_service_km") - F.col("odometer")
    days = F.when(togo <= 0, 0).when((F.col("km") > 0) & (F.col("days") > 0),
                                     F.floor(hundredths(togo) * F.col("days") / hundredths(F.col("km"))))
    by_distance = F.when(days <= F.date_diff(F.lit(LAST_DATE).cast("date"), today), F.date_add(today, days.cast("int")))
    rows = (read_table(spark, base, "vehicles", ["vehicle_id"]).join(driven, "vehicle_id", "left").join(last, "vehicle_id", "left")
            .withColumn("by_date", F.col("s.next_service_date")).withColumn("by_distance", by_distance)
            .withColumn("predicted_service_date", F.least("by_date", "by_distance")))
    due = F.when(F.col("by_date") == F.col("predicted_service_date"), "date").when(F.col("predicted_service_date").isNotNull(), "distance")
    return rows.select(
        "vehicle_id", F.col("odometer").cast("double").alias("odometer_km"),
        F.when(F.col("days") > 0, F.col("km").cast("double") / F.col("days")).alias("km_per_day"), "predicted_service_date",
        F.date_diff("predicted_service_date", today).alias("predicted_days_to_service"), due.alias("due_by"))


REASONS = ["unknown_vehicle", "bad_value", "resent_copy", "reversed_time"]


def checked(spark: SparkSession, base: str, table: str) -> DataFrame:
    """A fact table's rows with ``reasons``, the rules that each breaks."""
    registry = read_table(spark, base, "vehicles", ["vehicle_id"]).distinct().withColumn("known_vehicle_", F.lit(True))
    rows = read_table(spark, base, table)
    columns = rows.columns
    rows = rows.join(registry, "vehicle_id", "left")
    bad: Column = F.lit(False)
    for t, c, allowed in ENUM_DOMAINS:
        if t == table:
            bad = bad | F.coalesce(~F.col(c).isin(*allowed), F.lit(False))
    times = {"operational_logs": "trip_end < trip_start", "diagnostic_codes": "resolved_timestamp < detected_timestamp"}
    copy = F.lit(False)
    if table == "telemetry_data":
        copy = F.row_number().over(Window.partitionBy("telemetry_id").orderBy("received_at", "vehicle_id", "timestamp")) > 1
    rules = [F.col("known_vehicle_").isNull() & F.col("vehicle_id").isNotNull(), bad, copy, F.coalesce(F.expr(times.get(table, "false")), F.lit(False))]
    return rows.select(*columns, F.array_compact(F.array(*[F.when(r, name) for r, name in zip(rules, REASONS)])).alias("reasons"))


def fleet_data_cleaning(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Splits every fact table into ``<out>/clean`` and ``<out>/quarantine`` (with reasons) and counts what went where."""
    out, counts = out_dir or work_dir(spark, "fleet_data_cleaning"), []
    for table in FACT_TABLES:
        rows = checked(spark, base, table)
        rows.filter(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(f"{out}/clean/{table}")
        rows.filter(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{out}/quarantine/{table}")
        clean = spark.read.parquet(f"{out}/clean/{table}").select(F.array().cast("array<string>").alias("reasons"))
        every = clean.unionByName(spark.read.parquet(f"{out}/quarantine/{table}").select("reasons"))
        counts.append(every.agg(
            F.lit(table).alias("table_name"), F.count("*").alias("total_rows"), F.count_if(F.size("reasons") == 0).alias("clean_rows"),
            F.count_if(F.size("reasons") > 0).alias("quarantined_rows"),
            *[F.count_if(F.array_contains("reasons", r)).alias(r) for r in REASONS]))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def scoring_log(spark: SparkSession) -> str:
    """Where scoring summaries of all sessions are kept unless a job names another folder."""
    return f"{(spark.conf.get('spark.checkpoint.dir', None) or checkpoint_dir(spark)).rstrip('/')}/fleetpulse/scoring_log"


def scoring_run_summary(spark: SparkSession, base: str, log_path: str | None = None) -> DataFrame:
    """Spread, mean, classes and confidence of each date's health scores, also appended to the scoring log."""
    score, status = F.col("s.overall_health_score").cast("double"), F.col("s.health_status")
    summary = last_scores(spark, base).groupBy("assessment_date").agg(
        F.count("*").alias("vehicles"), F.min(score).alias("min_score"), F.max(score).alias("max_score"), F.avg(score).alias("mean_score"),
        F.stddev_pop(score).alias("std_score"), F.avg(F.col("s.confidence_level").cast("double")).alias("mean_confidence"),
        *[F.count_if(status == name).alias(name) for name in STATUSES])
    path, run = log_path or scoring_log(spark), uuid.uuid4().hex
    (summary.withColumn("run_id", F.lit(run)).withColumn("source", F.lit(base)).withColumn("logged_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(path))
    return spark.read.parquet(path).filter(F.col("run_id") == run).select(*summary.columns)


# ---- the same results in SQL -------------------------------------------------------------------------------

FLEET_HEALTH_TREND_SQL = f"""
WITH last AS (SELECT * FROM health_scores QUALIFY row_number() OVER (
                  PARTITION BY vehicle_id, assessment_date ORDER BY created_at DESC, score_id DESC) = 1),
     s AS (SELECT vehicle_id, assessment_date, overall_health_score AS score,
                  lag(assessment_date) OVER w AS previous_date, lag(overall_health_score) OVER w AS previous_score
           FROM last WHERE overall_health_score IS NOT NULL WINDOW w AS (PARTITION BY vehicle_id ORDER BY assessment_date))
SELECT *, score - previous_score AS change, CAST(score - previous_score AS DOUBLE) / (assessment_date - previous_date) AS change_per_day,
       coalesce(score - previous_score <= -{DEGRADING_PER_DAY} * (assessment_date - previous_date), false) AS fast_degrading
FROM s
"""

PARTS_DEMAND_FORECAST_SQL = """
WITH span AS (SELECT min(service_date) AS f, max(service_date) AS l, max(service_date) - min(service_date) + 1 AS d FROM maintenance_records),
     months AS (SELECT CAST(unnest(generate_series(date_trunc('month', f), date_trunc('month', l), INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
     stock AS (SELECT category, CAST(sum(stock_quantity) AS BIGINT) AS stock, CAST(sum(minimum_stock) AS BIGINT) AS minimum
               FROM spare_parts_inventory GROUP BY category),
     parts AS (SELECT DISTINCT part_number, category FROM spare_parts_inventory),
     used AS (SELECT category, CAST(date_trunc('month', service_date) AS DATE) AS month, count(*) AS replaced
              FROM (SELECT service_date, unnest(parts_replaced) AS part_number FROM maintenance_records) JOIN parts USING (part_number) GROUP BY 1, 2),
     r AS (SELECT category, coalesce(sum(replaced), 0) AS r FROM stock LEFT JOIN used USING (category) GROUP BY category)
SELECT category, month, coalesce(replaced, 0) AS replaced, stock, minimum, r / d AS daily_demand,
       CASE WHEN stock <= minimum THEN l WHEN r > 0 AND (stock - minimum) * d // r <= DATE '9999-12-31' - l
            THEN l + CAST((stock - minimum) * d // r AS INTEGER) END AS reorder_date
FROM stock CROSS JOIN months CROSS JOIN span JOIN r USING (category) LEFT JOIN used USING (category, month)
"""

FAULT_SERVICE_RESPONSE_SQL = """
SELECT dtc_id, vehicle_id, s.maintenance_id, s.service_date, s.service_type, s.service_date - CAST(detected_timestamp AS DATE) AS days_to_service
FROM diagnostic_codes d LEFT JOIN LATERAL (
    SELECT maintenance_id, service_date, service_type FROM maintenance_records m
    WHERE m.vehicle_id = d.vehicle_id AND service_date >= CAST(d.detected_timestamp AS DATE)
    ORDER BY service_date, maintenance_id LIMIT 1) s ON true
"""

MAINTENANCE_PRIORITY_QUEUE_SQL = f"""
WITH s AS (SELECT * FROM health_scores
           WHERE assessment_date <= DATE '{AS_OF}' AND overall_health_score IS NOT NULL AND confidence_level IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY assessment_date DESC, created_at DESC, score_id DESC) = 1)
SELECT lower(trim(location)) AS base, vehicle_id, assessment_date,
       CAST((100 - overall_health_score) * confidence_level AS DOUBLE) / 100 AS urgency,
       row_number() OVER (PARTITION BY lower(trim(location)) ORDER BY (100 - overall_health_score) * confidence_level DESC, vehicle_id) AS priority
FROM vehicles JOIN s USING (vehicle_id) WHERE operational_status IS DISTINCT FROM 'decommissioned'
"""

SERVICE_DUE_FORECAST_SQL = f"""
WITH t AS (SELECT vehicle_id, max(odometer_km) AS odo, max(odometer_km) - min(odometer_km) AS km,
                  CAST(max(timestamp) AS DATE) - CAST(min(timestamp) AS DATE) AS days
           FROM telemetry_data WHERE CAST(timestamp AS DATE) <= DATE '{AS_OF}' AND odometer_km IS NOT NULL GROUP BY vehicle_id),
     m AS (SELECT * FROM maintenance_records WHERE service_date <= DATE '{AS_OF}'
           QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY service_date DESC, maintenance_id DESC) = 1),
     d AS (SELECT vehicle_id, odo, km, days, next_service_date AS by_date,
                  CASE WHEN next_service_km <= odo THEN 0 WHEN km > 0 AND days > 0
                       THEN CAST((next_service_km - odo) * 100 AS BIGINT) * days // CAST(km * 100 AS BIGINT) END AS ahead
           FROM vehicles LEFT JOIN t USING (vehicle_id) LEFT JOIN m USING (vehicle_id)),
     e AS (SELECT *, CASE WHEN ahead <= DATE '9999-12-31' - DATE '{AS_OF}' THEN DATE '{AS_OF}' + CAST(ahead AS INTEGER) END AS by_km FROM d)
SELECT vehicle_id, CAST(odo AS DOUBLE) AS odometer_km, CASE WHEN days > 0 THEN CAST(km AS DOUBLE) / days END AS km_per_day,
       least(by_date, by_km) AS predicted_service_date, least(by_date, by_km) - DATE '{AS_OF}' AS predicted_days_to_service,
       CASE WHEN by_date = least(by_date, by_km) THEN 'date' WHEN by_km IS NOT NULL THEN 'distance' END AS due_by
FROM e
"""

SCORING_RUN_SUMMARY_SQL = """
WITH last AS (SELECT * FROM health_scores QUALIFY row_number() OVER (
                  PARTITION BY vehicle_id, assessment_date ORDER BY created_at DESC, score_id DESC) = 1)
SELECT assessment_date, count(*) AS vehicles, min(CAST(overall_health_score AS DOUBLE)) AS min_score,
       max(CAST(overall_health_score AS DOUBLE)) AS max_score, avg(CAST(overall_health_score AS DOUBLE)) AS mean_score,
       stddev_pop(CAST(overall_health_score AS DOUBLE)) AS std_score, avg(CAST(confidence_level AS DOUBLE)) AS mean_confidence,
       count(*) FILTER (WHERE health_status = 'critical') AS critical, count(*) FILTER (WHERE health_status = 'poor') AS poor,
       count(*) FILTER (WHERE health_status = 'fair') AS fair, count(*) FILTER (WHERE health_status = 'good') AS good,
       count(*) FILTER (WHERE health_status = 'excellent') AS excellent
FROM last GROUP BY assessment_date
"""

FLEET_DATA_CLEANING_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, count(*) AS total_rows, count(*) FILTER (WHERE NOT (u OR b OR c OR r)) AS clean_rows,
       count(*) FILTER (WHERE u OR b OR c OR r) AS quarantined_rows, count(*) FILTER (WHERE u) AS unknown_vehicle,
       count(*) FILTER (WHERE b) AS bad_value, count(*) FILTER (WHERE c) AS resent_copy, count(*) FILTER (WHERE r) AS reversed_time
FROM (SELECT vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL) AS u,
             {' OR '.join(f"coalesce({c} NOT IN ({', '.join(map(repr, v))}), false)" for k, c, v in ENUM_DOMAINS if k == t) or 'false'} AS b,
             {'row_number() OVER (PARTITION BY telemetry_id) > 1' if t == 'telemetry_data' else 'false'} AS c,
             {dict(operational_logs='coalesce(trip_end < trip_start, false)',
                   diagnostic_codes='coalesce(resolved_timestamp < detected_timestamp, false)').get(t, 'false')} AS r
      FROM {t})""" for t in FACT_TABLES)
