"""What the sensors tell over time: drift away from the past, and signals that come before faults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.plans.features import SEQUENCE_CHANNELS
from fleetpulse.sources.tables import read_table, readings

#: Sensors whose level means something; the odometer only grows.
LEVEL_SENSORS = [c for c, _ in SEQUENCE_CHANNELS if c != "odometer_km"]
DRIFT_SPLIT = "2025-01-01"


def sensor_drift_report(spark: SparkSession, base: str, split: str = DRIFT_SPLIT) -> DataFrame:
    """How far each month's readings from ``split`` on lie from all readings before it, per sensor.

    ``drift`` is the greatest distance between the two cumulative
    distributions.  Readings come down to one count per sensor, month and value
    first.  Sensors have a fixed number of decimals, so what is sorted
    afterwards doesn't grow with the fleet.
    """
    start = F.lit(split).cast("date")
    month = F.when(F.to_date("timestamp") >= start, F.greatest(F.trunc("timestamp", "month"), F.trunc(start, "month")))
    sensors = F.inline(F.array(*[F.struct(F.lit(c).alias("sensor"), F.col(c).cast("double").alias("value")) for c in LEVEL_SENSORS]))
    counts = (readings(spark, base, ["timestamp", *LEVEL_SENSORS]).select(month.alias("month"), sensors)
              .groupBy("sensor", "month", "value").agg(F.count("*").alias("n")))
    months = counts.filter("month is not null").groupBy("sensor", "month").agg(
        F.sum("n").alias("readings"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"))
    valued, none = counts.filter("value is not null"), F.lit(0).cast("long")
    past = valued.filter("month is null").select("sensor", "value", F.col("n").alias("past"), none.alias("now"))
    now = valued.filter("month is not null").select("sensor", "month", "value", none.alias("past"), F.col("n").alias("now"))
    both = (past.join(months.select("sensor", "month"), "sensor").unionByName(now)
            .groupBy("sensor", "month", "value").agg(F.sum("past").alias("past"), F.sum("now").alias("now")))
    group = Window.partitionBy("sensor", "month")
    share = lambda c: F.sum(c).over(group.orderBy("value")) / F.nullif(F.sum(c).over(group), F.lit(0))
    mean = lambda c: F.sum(F.col("value") * F.col(c)) / F.nullif(F.sum(c), F.lit(0))
    apart = (both.withColumn("apart", F.abs(share("now") - share("past"))).groupBy("sensor", "month")
             .agg(F.max("apart").alias("drift"), (mean("now") - mean("past")).alias("mean_change")))
    return months.join(apart, ["sensor", "month"], "left").select(
        "sensor", "month", "readings", (F.col("nulls") / F.col("readings")).alias("null_share"), "drift", "mean_change")


def hour_number(time: str) -> Column:
    """Hours since 1970, in the readings' own clock whatever the session's time zone."""
    return F.unix_date(F.to_date(time)) * 24 + F.hour(time)


def totals_until(values: DataFrame, moments: DataFrame, columns: list[str]) -> DataFrame:
    """Per moment (``vehicle_id``, ``timestamp``) and column: count and sum of the vehicle's values before it, and of all.

    Each hour is added up by itself, and hours are then added up per vehicle.
    So a vehicle with a large share of all readings is spread over many tasks,
    and the second step has a row per hour at most.  ``columns`` are whole
    numbers, so that differences of two sums are exact.
    """
    empty = [F.lit(None).cast("long").alias(c) for c in columns]
    rows = (values.select("vehicle_id", "timestamp", F.lit(1).alias("kind"), *columns)
            .unionByName(moments.select("vehicle_id", "timestamp", F.lit(0).alias("kind"), *empty))
            .withColumn("hour", hour_number("timestamp")))
    inside = Window.partitionBy("vehicle_id", "hour").orderBy("timestamp", "kind").rowsBetween(Window.unboundedPreceding, 0)
    within = rows.select("vehicle_id", "hour", "timestamp", "kind", *[
        f(c).over(inside).alias(f"{name}_{c}") for c in columns for name, f in (("n", F.count), ("sum", F.sum))]).filter("kind = 0")
    square = lambda c: F.sum((F.col(c) * F.col(c)).cast("decimal(28,0)"))
    hours = rows.groupBy("vehicle_id", "hour").agg(*[
        f(c).alias(f"{name}_{c}") for c in columns for name, f in (("n", F.count), ("sum", F.sum), ("squares", square))])
    vehicle = Window.partitionBy("vehicle_id")
    earlier = vehicle.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    sums = hours.select("vehicle_id", "hour", *[F.sum(f"{k}_{c}").over(w).alias(f"{name}_{k}_{c}") for c in columns for name, w, kinds in (
        ("earlier", earlier, ("n", "sum")), ("all", vehicle, ("n", "sum", "squares"))) for k in kinds])
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    return within.join(sums, ["vehicle_id", "hour"]).select("vehicle_id", "timestamp", F.inline(F.array(*[F.struct(
        F.lit(c).alias("sensor"), (zero(f"earlier_n_{c}") + zero(f"n_{c}")).alias("n"), (zero(f"earlier_sum_{c}") + zero(f"sum_{c}")).alias("sum"),
        F.col(f"all_n_{c}").alias("all_n"), F.col(f"all_sum_{c}").alias("all_sum"), F.col(f"all_squares_{c}").alias("all_squares")) for c in columns])))


def fault_precursor_signals(spark: SparkSession, base: str) -> DataFrame:
    """Per fault code and sensor: how far the week before such a fault lies from the vehicle's usual values.

    The distance is counted in standard deviations of all the vehicle's values;
    ``raised_share`` tells how often it was above the usual.
    """
    hundredths = [(F.col(c) * 100).cast("long").alias(c) for c in LEVEL_SENSORS]
    values = read_table(spark, base, "telemetry_data", ["telemetry_id", "vehicle_id", "timestamp", *LEVEL_SENSORS]).distinct()
    faults = (read_table(spark, base, "diagnostic_codes", ["vehicle_id", "code", "detected_timestamp"])
              .groupBy("vehicle_id", F.upper(F.trim("code")).alias("code"), "detected_timestamp").agg(F.count("*").alias("k")))
    end = F.col("detected_timestamp")
    ends = F.inline(F.array(F.struct(end.alias("timestamp"), F.lit(1).alias("sign")),
                            F.struct((end - F.expr("interval '7' day")).alias("timestamp"), F.lit(-1).alias("sign"))))
    week = faults.select("*", ends)
    totals = totals_until(values.select("vehicle_id", "timestamp", *hundredths), week.select("vehicle_id", "timestamp").distinct(), LEVEL_SENSORS)
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    sums = week.join(totals, ["vehicle_id", "timestamp"]).groupBy("vehicle_id", "code", "detected_timestamp", "sensor").agg(
        F.first("k").alias("k"), F.sum(F.col("sign") * F.col("n")).alias("n"), F.sum(F.col("sign") * F.col("sum")).alias("sum"),
        *[F.first(c).alias(c) for c in ("all_n", "all_sum", "all_squares")])
    # Both times the squared number of values, in whole numbers: nothing is lost before the root.
    spread = F.col("all_squares") * F.col("all_n").cast("decimal(10,0)") - exact("all_sum") * exact("all_sum")
    above = exact("sum") * exact("all_n") - exact("all_sum") * exact("n")
    signal = F.when((F.col("n") > 0) & (spread > 0), above.cast("double") / F.col("n") / F.sqrt(spread.cast("double")))
    known = sums.withColumn("signal", signal).withColumn("k", F.when(F.col("signal").isNotNull(), F.col("k")).otherwise(0))
    number = F.nullif(F.sum("k"), F.lit(0))
    return known.groupBy("code", "sensor").agg(
        F.sum("k").alias("faults"), (F.sum(F.col("signal") * F.col("k")) / number).alias("mean_signal"),
        (F.sum(F.when(F.col("signal") > 0, F.col("k")).otherwise(0)) / number).alias("raised_share"))


# ---- the same results in SQL -------------------------------------------------------------------------------

_VALUES_SQL = "\n  UNION ALL ".join(f"SELECT vehicle_id, timestamp AS t, '{c}' AS sensor, CAST({c} AS DOUBLE) AS v FROM r" for c in LEVEL_SENSORS)

SENSOR_DRIFT_REPORT_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM telemetry_data),
v AS ({_VALUES_SQL}),
m AS (SELECT sensor, CAST(date_trunc('month', t) AS DATE) AS month, count(*) AS readings, count(v) AS n, avg(v) AS mean
      FROM v WHERE t >= DATE '{DRIFT_SPLIT}' GROUP BY 1, 2),
p AS (SELECT sensor, count(v) AS n, avg(v) AS mean FROM v WHERE t < DATE '{DRIFT_SPLIT}' GROUP BY 1),
x AS (SELECT DISTINCT sensor, v AS x FROM v WHERE v IS NOT NULL),
c AS (SELECT sensor, v, count(*) FILTER (WHERE t < DATE '{DRIFT_SPLIT}') AS past, month, count(*) FILTER (WHERE t >= DATE '{DRIFT_SPLIT}') AS now
      FROM (SELECT *, CASE WHEN t >= DATE '{DRIFT_SPLIT}' THEN CAST(date_trunc('month', t) AS DATE) END AS month FROM v) WHERE v IS NOT NULL GROUP BY ALL),
d AS (SELECT m.sensor, m.month, x.x, any_value(m.n) AS n, any_value(p.n) AS pn,
             sum(c.now) FILTER (WHERE c.month = m.month) AS now, sum(c.past) AS past
      FROM m JOIN x USING (sensor) JOIN p USING (sensor) JOIN c ON c.sensor = m.sensor AND c.v <= x.x GROUP BY 1, 2, 3)
SELECT m.sensor, m.month, m.readings, (m.readings - m.n) / m.readings AS null_share,
       CASE WHEN m.n > 0 AND p.n > 0 THEN (SELECT max(abs(coalesce(now, 0) / n - past / pn)) FROM d WHERE d.sensor = m.sensor AND d.month = m.month) END AS drift,
       m.mean - p.mean AS mean_change
FROM m LEFT JOIN p USING (sensor)
"""

FAULT_PRECURSOR_SIGNALS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM telemetry_data),
v AS ({_VALUES_SQL}),
a AS (SELECT vehicle_id, sensor, avg(v) AS m, stddev_pop(v) AS s, min(v) < max(v) AS varies FROM v GROUP BY 1, 2),
f AS (SELECT dtc_id, vehicle_id, upper(trim(code)) AS code, detected_timestamp AS t FROM diagnostic_codes),
w AS (SELECT f.dtc_id, v.sensor, avg(v.v) AS w FROM f JOIN v ON v.vehicle_id = f.vehicle_id AND v.t >= f.t - INTERVAL 7 DAY AND v.t < f.t
      GROUP BY 1, 2),
g AS (SELECT f.code, n.sensor, CASE WHEN a.varies THEN (w.w - a.m) / a.s END AS signal
      FROM f CROSS JOIN (SELECT unnest({LEVEL_SENSORS}) AS sensor) n
      LEFT JOIN w ON w.dtc_id = f.dtc_id AND w.sensor = n.sensor LEFT JOIN a ON a.vehicle_id = f.vehicle_id AND a.sensor = n.sensor)
SELECT code, sensor, count(signal) AS faults, avg(signal) AS mean_signal, avg(CAST(signal > 1e-12 AS INTEGER)) AS raised_share
FROM g GROUP BY code, sensor
"""
