"""Per-vehicle feature jobs over the raw fleet tables.

Each public function takes ``(spark, base)`` where ``base`` is the folder of
the table files, and returns a lazy DataFrame.  Telemetry is de-duplicated on
``telemetry_id`` first (re-sent readings are exact copies).  The ``*_SQL``
constants state the same results in plain SQL over the raw tables; the tests
run them through DuckDB.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.arrays import bound
from fleetpulse.functions.columns import one_hot, safe_ratio
from fleetpulse.operators.aggregates import latest_date, percentiles
from fleetpulse.operators.series import first_minus_last, last_n, ordered_position, slope_on_position
from fleetpulse.sources.schema import VEHICLE_TYPES
from fleetpulse.sources.tables import read_table, readings

# Default assessment date of the fleet tables (all events end before it).
AS_OF = "2025-07-01"

# Sensor thresholds: overheating above, voltage drop below, high load above.
OVERHEAT_C = 105.0
VOLTAGE_DROP_V = 12.0
HIGH_LOAD_PCT = 80.0

# Trailing windows in days (a window of N days holds N + 1 calendar dates).
TRAILING_DAYS = (7, 30, 90)

# Channels of the model-input sequence, in vector order, with their short names.
SEQUENCE_CHANNELS = [
    ("engine_coolant_temp_celsius", "coolant"), ("fuel_level_percent", "fuel_level"), ("odometer_km", "odometer"),
    ("current_speed_kmph", "speed"), ("oil_pressure_psi", "oil_pressure"), ("battery_voltage", "battery"),
    ("tire_pressure_psi_avg", "tyre_pressure"), ("engine_rpm", "rpm"),
]

# Normal ranges (inclusive) of four sensors.
NORMAL_RANGES = {
    "coolant_out": ("engine_coolant_temp_celsius", 75.0, 105.0),
    "rpm_out": ("engine_rpm", 700.0, 3500.0),
    "voltage_out": ("battery_voltage", 12.2, 14.4),
    "oil_out": ("oil_pressure_psi", 25.0, 65.0),
}

# Default wear-out (Weibull) parameters per part category: scale in km, shape.
WEAR_PARAMS = {
    "Body": (600000.0, 1.8),
    "Brakes": (120000.0, 2.0),
    "Electrical": (300000.0, 1.5),
    "Engine": (450000.0, 2.5),
    "Transmission": (350000.0, 2.2),
}

TELEMETRY_STAT_COLUMNS = [
    "avg_coolant_temp", "max_coolant_temp", "std_coolant_temp", "overheat_count", "avg_voltage", "min_voltage",
    "voltage_drop_count", "avg_rpm", "avg_engine_load", "high_load_count", "avg_fuel_lph", "total_idle_min",
    "avg_speed", "idle_ratio", "thermal_stress_index", "elec_thermal_risk",
]

_TELEMETRY_USED = [
    "timestamp", "engine_coolant_temp_celsius", "battery_voltage", "current_speed_kmph", "engine_load_percent",
    "engine_rpm", "fuel_consumption_lph", "idle_time_minutes",
]


def telemetry_readings(spark: SparkSession, base: str) -> DataFrame:
    """De-duplicated readings with the sensor columns the features use, as doubles."""
    return readings(spark, base, _TELEMETRY_USED).withColumn("obs_date", F.to_date("timestamp"))


def telemetry_stats_of(r: DataFrame) -> DataFrame:
    """All-time per-vehicle statistics of de-duplicated readings (one aggregation)."""
    c, v = F.col("engine_coolant_temp_celsius"), F.col("battery_voltage")
    s, l = F.col("current_speed_kmph"), F.col("engine_load_percent")
    g = r.groupBy("vehicle_id").agg(
        F.avg(c).alias("avg_coolant_temp"), F.max(c).alias("max_coolant_temp"),
        F.coalesce(F.stddev_samp(c), F.lit(0.0)).alias("std_coolant_temp"),
        F.count_if(c > OVERHEAT_C).alias("overheat_count"),
        F.avg(v).alias("avg_voltage"), F.min(v).alias("min_voltage"),
        F.count_if(v < VOLTAGE_DROP_V).alias("voltage_drop_count"),
        F.avg(F.col("engine_rpm").cast("double")).alias("avg_rpm"), F.avg(l).alias("avg_engine_load"),
        F.count_if(l > HIGH_LOAD_PCT).alias("high_load_count"),
        F.avg("fuel_consumption_lph").alias("avg_fuel_lph"),
        F.sum("idle_time_minutes").alias("total_idle_min"), F.avg(s).alias("avg_speed"),
        (F.lit(1.0) - safe_ratio(F.count_if(s > 0), F.count(s))).alias("idle_ratio"),
    )
    return g.select(
        "vehicle_id", *TELEMETRY_STAT_COLUMNS[:-2],
        (F.col("avg_coolant_temp") * F.col("avg_engine_load") / 100.0).alias("thermal_stress_index"),
        (F.col("voltage_drop_count") * F.col("overheat_count")).alias("elec_thermal_risk"),
    )


def telemetry_vehicle_stats(spark: SparkSession, base: str) -> DataFrame:
    """All-time sensor statistics per vehicle with readings."""
    return telemetry_stats_of(telemetry_readings(spark, base))


TELEMETRY_VEHICLE_STATS_SQL = """
WITH r AS (
  SELECT DISTINCT telemetry_id, vehicle_id,
         CAST(engine_coolant_temp_celsius AS DOUBLE) AS c, CAST(battery_voltage AS DOUBLE) AS v,
         CAST(current_speed_kmph AS DOUBLE) AS s, CAST(engine_load_percent AS DOUBLE) AS l,
         CAST(engine_rpm AS DOUBLE) AS rpm, CAST(fuel_consumption_lph AS DOUBLE) AS f,
         CAST(idle_time_minutes AS DOUBLE) AS idle
  FROM telemetry_data),
a AS (
  SELECT vehicle_id, avg(c) AS avg_coolant_temp, max(c) AS max_coolant_temp,
         coalesce(stddev_samp(c), 0) AS std_coolant_temp, count(*) FILTER (WHERE c > 105) AS overheat_count,
         avg(v) AS avg_voltage, min(v) AS min_voltage, count(*) FILTER (WHERE v < 12.0) AS voltage_drop_count,
         avg(rpm) AS avg_rpm, avg(l) AS avg_engine_load, count(*) FILTER (WHERE l > 80) AS high_load_count,
         avg(f) AS avg_fuel_lph, sum(idle) AS total_idle_min, avg(s) AS avg_speed,
         1 - (count(*) FILTER (WHERE s > 0)) / greatest(count(s), 1) AS idle_ratio
  FROM r GROUP BY vehicle_id)
SELECT *, avg_coolant_temp * avg_engine_load / 100 AS thermal_stress_index,
       voltage_drop_count * overheat_count AS elec_thermal_risk
FROM a
"""

_PCT_SPECS = {
    "p95_coolant": ("engine_coolant_temp_celsius", 0.95),
    "p95_load": ("engine_load_percent", 0.95),
    "p05_voltage": ("battery_voltage", 0.05),
}


def telemetry_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact tail percentiles per vehicle (linear interpolation)."""
    return percentiles(telemetry_readings(spark, base), "vehicle_id", _PCT_SPECS, exact=True)


def telemetry_percentiles_approx(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Sketch-based tail percentiles: each value is a reading of the vehicle within ~1/accuracy rank error."""
    return percentiles(telemetry_readings(spark, base), "vehicle_id", _PCT_SPECS, exact=False, accuracy=accuracy)


TELEMETRY_PERCENTILES_SQL = """
WITH r AS (
  SELECT DISTINCT telemetry_id, vehicle_id, CAST(engine_coolant_temp_celsius AS DOUBLE) AS c,
         CAST(engine_load_percent AS DOUBLE) AS l, CAST(battery_voltage AS DOUBLE) AS v
  FROM telemetry_data)
SELECT vehicle_id, quantile_cont(c, 0.95) AS p95_coolant, quantile_cont(l, 0.95) AS p95_load,
       quantile_cont(v, 0.05) AS p05_voltage
FROM r GROUP BY vehicle_id
"""


def trailing_stats_of(r: DataFrame) -> DataFrame:
    """Trailing 7/30/90-day means and voltage-drop counts against the latest reading date."""
    d = latest_date(r, "obs_date")
    aggs = []
    for n in TRAILING_DAYS:
        inside = F.col("obs_date") >= F.date_sub(d, n)
        aggs += [
            F.avg(F.when(inside, F.col("engine_coolant_temp_celsius"))).alias(f"r{n}d_coolant_mean"),
            F.count_if(inside & (F.col("battery_voltage") < VOLTAGE_DROP_V)).alias(f"r{n}d_voltage_drops"),
            F.avg(F.when(inside, F.col("engine_load_percent"))).alias(f"r{n}d_load_mean"),
            F.avg(F.when(inside, F.col("fuel_consumption_lph"))).alias(f"r{n}d_fuel_mean"),
        ]
    g = r.groupBy("vehicle_id").agg(*aggs)
    return g.withColumn("temp_trend", F.col("r90d_coolant_mean") - F.col("r7d_coolant_mean"))


def trailing_window_stats(spark: SparkSession, base: str) -> DataFrame:
    """Sensor means and voltage drops over the last 7, 30 and 90 days, and the coolant trend."""
    return trailing_stats_of(telemetry_readings(spark, base))


TRAILING_WINDOW_STATS_SQL = """
WITH r AS (
  SELECT DISTINCT telemetry_id, vehicle_id, CAST("timestamp" AS DATE) AS d,
         CAST(engine_coolant_temp_celsius AS DOUBLE) AS c, CAST(battery_voltage AS DOUBLE) AS v,
         CAST(engine_load_percent AS DOUBLE) AS l, CAST(fuel_consumption_lph AS DOUBLE) AS f
  FROM telemetry_data),
m AS (SELECT max(d) AS md FROM r),
a AS (
  SELECT vehicle_id,
    avg(c) FILTER (WHERE d >= md - 7) AS r7d_coolant_mean, count(*) FILTER (WHERE d >= md - 7 AND v < 12.0) AS r7d_voltage_drops,
    avg(l) FILTER (WHERE d >= md - 7) AS r7d_load_mean, avg(f) FILTER (WHERE d >= md - 7) AS r7d_fuel_mean,
    avg(c) FILTER (WHERE d >= md - 30) AS r30d_coolant_mean, count(*) FILTER (WHERE d >= md - 30 AND v < 12.0) AS r30d_voltage_drops,
    avg(l) FILTER (WHERE d >= md - 30) AS r30d_load_mean, avg(f) FILTER (WHERE d >= md - 30) AS r30d_fuel_mean,
    avg(c) FILTER (WHERE d >= md - 90) AS r90d_coolant_mean, count(*) FILTER (WHERE d >= md - 90 AND v < 12.0) AS r90d_voltage_drops,
    avg(l) FILTER (WHERE d >= md - 90) AS r90d_load_mean, avg(f) FILTER (WHERE d >= md - 90) AS r90d_fuel_mean
  FROM r, m GROUP BY vehicle_id)
SELECT *, r90d_coolant_mean - r7d_coolant_mean AS temp_trend FROM a
"""


def weekly_slope_of(r: DataFrame) -> DataFrame:
    """Slope of weekly mean fuel consumption against the index of weeks that have a mean."""
    wk = r.groupBy("vehicle_id", F.date_trunc("week", F.col("timestamp")).alias("week")).agg(
        F.avg("fuel_consumption_lph").alias("m"))
    from pyspark.sql import Window
    w = Window.partitionBy("vehicle_id", F.col("m").isNull()).orderBy("week")
    idx = wk.withColumn("idx", F.row_number().over(w) - 1)
    return idx.groupBy("vehicle_id").agg(
        F.count("m").alias("n_weeks"), slope_on_position(F.col("idx").cast("double"), F.col("m")).alias("fuel_slope"))


def weekly_fuel_slope(spark: SparkSession, base: str) -> DataFrame:
    """Trend of weekly mean fuel consumption per vehicle."""
    return weekly_slope_of(telemetry_readings(spark, base))


WEEKLY_FUEL_SLOPE_SQL = """
WITH r AS (SELECT DISTINCT telemetry_id, vehicle_id, "timestamp" AS ts, CAST(fuel_consumption_lph AS DOUBLE) AS f
           FROM telemetry_data),
w AS (SELECT vehicle_id, date_trunc('week', ts) AS wk, avg(f) AS m FROM r GROUP BY 1, 2),
i AS (SELECT vehicle_id, m, row_number() OVER (PARTITION BY vehicle_id ORDER BY wk) - 1 AS idx
      FROM w WHERE m IS NOT NULL)
SELECT v.vehicle_id, count(i.m) AS n_weeks,
       CASE WHEN count(i.m) >= 2 THEN regr_slope(i.m, i.idx) ELSE 0 END AS fuel_slope
FROM (SELECT DISTINCT vehicle_id FROM r) v LEFT JOIN i ON v.vehicle_id = i.vehicle_id
GROUP BY v.vehicle_id
"""


def fuel_efficiency_features(spark: SparkSession, base: str) -> DataFrame:
    """Refuelling efficiency per vehicle: mean, extremes, count, first-minus-last and slope over refuels."""
    f = read_table(spark, base, "fuel_records", ["fuel_id", "vehicle_id", "refuel_date", "fuel_efficiency_kmpl"]) \
        .withColumn("e", F.col("fuel_efficiency_kmpl").cast("double"))
    a = f.groupBy("vehicle_id").agg(
        F.avg("e").alias("avg_efficiency"), F.min("e").alias("min_efficiency"), F.max("e").alias("max_efficiency"),
        F.count("e").alias("total_refuels"),
        first_minus_last("e", ["refuel_date", "fuel_id"]).alias("efficiency_degradation"))
    pos = ordered_position(f.filter(F.col("e").isNotNull()), "vehicle_id", "refuel_date", ["fuel_id"])
    s = pos.groupBy("vehicle_id").agg(slope_on_position(F.col("pos").cast("double"), F.col("e")).alias("efficiency_slope"))
    return a.join(s, "vehicle_id", "left").select(
        "vehicle_id", "avg_efficiency", "min_efficiency", "max_efficiency", "total_refuels",
        "efficiency_degradation", F.coalesce("efficiency_slope", F.lit(0.0)).alias("efficiency_slope"))


FUEL_EFFICIENCY_FEATURES_SQL = """
WITH f AS (SELECT fuel_id, vehicle_id, refuel_date, CAST(fuel_efficiency_kmpl AS DOUBLE) AS e FROM fuel_records),
p AS (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY refuel_date, fuel_id) - 1 AS pos,
             count(*) OVER (PARTITION BY vehicle_id) AS n
      FROM f WHERE e IS NOT NULL),
s AS (SELECT vehicle_id, CASE WHEN count(*) >= 2 THEN regr_slope(e, pos) ELSE 0 END AS efficiency_slope,
             max(CASE WHEN pos = 0 THEN e END) - max(CASE WHEN pos = n - 1 THEN e END) AS efficiency_degradation
      FROM p GROUP BY vehicle_id),
a AS (SELECT vehicle_id, avg(e) AS avg_efficiency, min(e) AS min_efficiency, max(e) AS max_efficiency,
             count(e) AS total_refuels FROM f GROUP BY vehicle_id)
SELECT a.*, s.efficiency_degradation, coalesce(s.efficiency_slope, 0) AS efficiency_slope
FROM a LEFT JOIN s ON a.vehicle_id = s.vehicle_id
"""


def operations_features(spark: SparkSession, base: str, combat_types=("combat_training",)) -> DataFrame:
    """Trip statistics per vehicle: counts, means, harsh braking, combat share and abuse rate."""
    o = read_table(spark, base, "operational_logs", [
        "vehicle_id", "trip_distance_km", "terrain_difficulty_score", "cargo_weight_kg", "harsh_braking_count",
        "mission_type"])
    g = o.groupBy("vehicle_id").agg(
        F.count("trip_distance_km").alias("total_trips"),
        F.avg(F.col("trip_distance_km").cast("double")).alias("avg_trip_distance"),
        F.avg(F.col("terrain_difficulty_score").cast("double")).alias("avg_terrain_diff"),
        F.avg(F.col("cargo_weight_kg").cast("double")).alias("avg_cargo_weight"),
        F.coalesce(F.sum(F.col("harsh_braking_count").cast("long")), F.lit(0).cast("long")).alias("total_harsh_events"),
        F.count_if(F.col("mission_type").isin(*combat_types)).alias("_combat"))
    return g.select(
        "vehicle_id", "total_trips", "avg_trip_distance", "avg_terrain_diff", "avg_cargo_weight", "total_harsh_events",
        safe_ratio("_combat", "total_trips").alias("combat_ratio"),
        safe_ratio("total_harsh_events", "total_trips").alias("abuse_rate"))


OPERATIONS_FEATURES_SQL = """
WITH a AS (
  SELECT vehicle_id, count(trip_distance_km) AS total_trips, avg(CAST(trip_distance_km AS DOUBLE)) AS avg_trip_distance,
         avg(CAST(terrain_difficulty_score AS DOUBLE)) AS avg_terrain_diff,
         avg(CAST(cargo_weight_kg AS DOUBLE)) AS avg_cargo_weight,
         coalesce(sum(CAST(harsh_braking_count AS BIGINT)), 0) AS total_harsh_events,
         count(*) FILTER (WHERE mission_type = 'combat_training') AS combat
  FROM operational_logs GROUP BY vehicle_id)
SELECT vehicle_id, total_trips, avg_trip_distance, avg_terrain_diff, avg_cargo_weight, total_harsh_events,
       combat / greatest(total_trips, 1) AS combat_ratio, total_harsh_events / greatest(total_trips, 1) AS abuse_rate
FROM a
"""


def fault_severity_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per vehicle fault counts: total, by exact severity, and still active."""
    d = read_table(spark, base, "diagnostic_codes", ["vehicle_id", "severity", "is_active"])
    sev = F.col("severity")
    return d.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("dtc_total"), F.count_if(sev == "critical").alias("dtc_critical"),
        F.count_if(sev == "major").alias("dtc_major"), F.count_if(sev == "minor").alias("dtc_minor"),
        F.count_if(F.col("is_active")).alias("dtc_active"))


FAULT_SEVERITY_COUNTS_SQL = """
SELECT vehicle_id, count(*) AS dtc_total, count(*) FILTER (WHERE severity = 'critical') AS dtc_critical,
       count(*) FILTER (WHERE severity = 'major') AS dtc_major, count(*) FILTER (WHERE severity = 'minor') AS dtc_minor,
       count(*) FILTER (WHERE is_active) AS dtc_active
FROM diagnostic_codes GROUP BY vehicle_id
"""


def vehicle_profile_features(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Usage and age per registered vehicle, with a fixed vehicle-type one-hot."""
    v = read_table(spark, base, "vehicles", ["vehicle_id", "vehicle_type", "acquisition_date"])
    # Maxima are unaffected by re-sent copies, so no de-duplication shuffle here.
    t = read_table(spark, base, "telemetry_data", ["vehicle_id", "odometer_km", "engine_hours"]).groupBy("vehicle_id").agg(
        F.max(F.col("odometer_km").cast("double")).alias("total_mileage"),
        F.max(F.col("engine_hours").cast("double")).alias("total_engine_hours"))
    age = F.datediff(F.to_date(F.lit(as_of)), F.col("acquisition_date")) / 365.25
    j = v.join(t, "vehicle_id", "left").withColumn("vehicle_age_years", age)
    return j.select(
        "vehicle_id", "total_mileage", "total_engine_hours", "vehicle_age_years",
        F.when(F.col("vehicle_age_years").isNotNull(),
               F.col("total_mileage") / F.greatest(F.col("vehicle_age_years"), F.lit(0.1))).alias("mileage_per_year"),
        *one_hot("vehicle_type", VEHICLE_TYPES, "vtype_"))


VEHICLE_PROFILE_FEATURES_SQL = f"""
WITH t AS (SELECT vehicle_id, max(CAST(odometer_km AS DOUBLE)) AS total_mileage,
                  max(CAST(engine_hours AS DOUBLE)) AS total_engine_hours
           FROM telemetry_data GROUP BY vehicle_id),
j AS (SELECT v.vehicle_id, v.vehicle_type, t.total_mileage, t.total_engine_hours,
             date_diff('day', v.acquisition_date, DATE '{AS_OF}') / 365.25 AS vehicle_age_years
      FROM vehicles v LEFT JOIN t ON v.vehicle_id = t.vehicle_id)
SELECT vehicle_id, total_mileage, total_engine_hours, vehicle_age_years,
       CASE WHEN vehicle_age_years IS NOT NULL THEN total_mileage / greatest(vehicle_age_years, 0.1) END AS mileage_per_year,
       CASE WHEN vehicle_type = 'ambulance' THEN 1 ELSE 0 END AS vtype_ambulance,
       CASE WHEN vehicle_type = 'armored_carrier' THEN 1 ELSE 0 END AS vtype_armored_carrier,
       CASE WHEN vehicle_type = 'transport' THEN 1 ELSE 0 END AS vtype_transport,
       CASE WHEN vehicle_type = 'truck' THEN 1 ELSE 0 END AS vtype_truck,
       CASE WHEN vehicle_type = 'utility' THEN 1 ELSE 0 END AS vtype_utility
FROM j
"""


def last_n_readings(spark: SparkSession, base: str, n: int = 50) -> DataFrame:
    """The last ``n`` readings of eight channels per vehicle, time-ordered and left-padded with zeros."""
    t = read_table(spark, base, "telemetry_data",
                   ["telemetry_id", "vehicle_id", "timestamp", *[c for c, _ in SEQUENCE_CHANNELS]])
    return last_n(t, "vehicle_id", "timestamp", "telemetry_id", [c for c, _ in SEQUENCE_CHANNELS], n=n)


def _sequence_vector_sql() -> str:
    return "[" + ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0)" for c, _ in SEQUENCE_CHANNELS) + "]"


LAST_N_READINGS_SQL = f"""
WITH r AS (SELECT DISTINCT telemetry_id, vehicle_id, "timestamp" AS ts,
                  {", ".join(c for c, _ in SEQUENCE_CHANNELS)} FROM telemetry_data),
k AS (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY ts DESC, telemetry_id DESC) AS rn FROM r),
g AS (SELECT vehicle_id, count(*) AS n_real, list({_sequence_vector_sql()} ORDER BY ts, telemetry_id) AS s
      FROM k WHERE rn <= 50 GROUP BY vehicle_id)
SELECT vehicle_id, CAST(n_real AS INTEGER) AS n_real,
       list_concat(list_transform(range(50 - n_real), lambda x: [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]), s) AS seq
FROM g
"""


def _channel_summary(real, n, j: int, name: str):
    def known(xs: Column, mean: Column) -> Column:
        var = F.aggregate(xs, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean)) / n
        ibar = (n - 1) / 2.0
        sxy = F.aggregate(F.zip_with(xs, F.sequence(F.lit(0), n - 1), lambda x, i: (i - ibar) * (x - mean)),
                          F.lit(0.0), lambda a, z: a + z)
        sxx = n * (n.cast("long") * n - 1) / 12.0
        slope = F.when(n >= 2, sxy / sxx).otherwise(F.lit(0.0))
        delta = F.element_at(xs, -1) - F.element_at(xs, 1)
        return F.struct(F.lit(name).alias("channel"), mean.alias("mean"), F.sqrt(var).alias("std"),
                        slope.alias("slope"), delta.alias("delta"))

    # Values and mean are computed once; inside the sums the mean would be worked out anew for every reading.
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, x: a + x)
    return bound(F.transform(real, lambda v: v[j]), lambda xs: bound(total(xs) / n, lambda mean: known(xs, mean)))


def sequence_summary_of(seqs: DataFrame, names: list[str]) -> DataFrame:
    """Per key and channel: mean, population std, index slope and last-minus-first of the real readings."""
    n = F.col("n_real")
    real = F.slice(F.col("seq"), F.col("_pad") + 1, F.greatest(n, F.lit(1)))
    rows = [_channel_summary(real, n, j, name) for j, name in enumerate(names)]
    return (seqs.filter(n > 0).withColumn("_pad", F.size("seq") - n)
                .select("vehicle_id", F.inline(F.array(*rows))))


def sequence_summary_features(spark: SparkSession, base: str, n: int = 50) -> DataFrame:
    """Summary statistics of each channel over a vehicle's last ``n`` real readings."""
    return sequence_summary_of(last_n_readings(spark, base, n), [s for _, s in SEQUENCE_CHANNELS])


SEQUENCE_SUMMARY_FEATURES_SQL = f"""
WITH r AS (SELECT DISTINCT telemetry_id, vehicle_id, "timestamp" AS ts,
                  {", ".join(c for c, _ in SEQUENCE_CHANNELS)} FROM telemetry_data),
k AS (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY ts DESC, telemetry_id DESC) AS rn FROM r),
t AS (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY ts, telemetry_id) - 1 AS pos FROM k WHERE rn <= 50),
u AS ({" UNION ALL ".join(
    f"SELECT vehicle_id, '{s}' AS channel, pos, coalesce(CAST({c} AS DOUBLE), 0) AS x FROM t"
    for c, s in SEQUENCE_CHANNELS)})
SELECT vehicle_id, channel, avg(x) AS mean, stddev_pop(x) AS std,
       CASE WHEN count(*) >= 2 THEN regr_slope(x, pos) ELSE 0 END AS slope,
       arg_max(x, pos) - arg_min(x, pos) AS delta
FROM u GROUP BY vehicle_id, channel
"""


def sensor_out_of_range(spark: SparkSession, base: str) -> DataFrame:
    """Per vehicle, readings with a non-null value outside each sensor's normal range."""
    r = readings(spark, base, [c for c, _, _ in NORMAL_RANGES.values()])
    return r.groupBy("vehicle_id").agg(*[
        F.count_if((F.col(c) < lo) | (F.col(c) > hi)).alias(name) for name, (c, lo, hi) in NORMAL_RANGES.items()])


SENSOR_OUT_OF_RANGE_SQL = """
WITH r AS (SELECT DISTINCT telemetry_id, vehicle_id, CAST(engine_coolant_temp_celsius AS DOUBLE) AS c,
                  CAST(engine_rpm AS DOUBLE) AS rpm, CAST(battery_voltage AS DOUBLE) AS v,
                  CAST(oil_pressure_psi AS DOUBLE) AS o FROM telemetry_data)
SELECT vehicle_id, count(*) FILTER (WHERE c < 75 OR c > 105) AS coolant_out,
       count(*) FILTER (WHERE rpm < 700 OR rpm > 3500) AS rpm_out,
       count(*) FILTER (WHERE v < 12.2 OR v > 14.4) AS voltage_out,
       count(*) FILTER (WHERE o < 25 OR o > 65) AS oil_out
FROM r GROUP BY vehicle_id
"""


COMPONENT_FAILURE_PROBABILITY_SQL = """
WITH km AS (SELECT vehicle_id, max(CAST(odometer_km AS DOUBLE)) AS km FROM telemetry_data GROUP BY vehicle_id),
w(category, scale, shape) AS (VALUES ('Body', 600000.0, 1.8), ('Brakes', 120000.0, 2.0),
  ('Electrical', 300000.0, 1.5), ('Engine', 450000.0, 2.5), ('Transmission', 350000.0, 2.2)),
c AS (SELECT DISTINCT category FROM spare_parts_inventory WHERE category IS NOT NULL),
per AS (SELECT km.vehicle_id, c.category, 1 - exp(-pow(km.km / w.scale, w.shape)) AS p
        FROM km CROSS JOIN c LEFT JOIN w ON w.category = c.category)
SELECT vehicle_id, category, p FROM per
UNION ALL
SELECT vehicle_id, 'any', CASE WHEN count(p) < count(*) THEN NULL ELSE 1 - product(1 - p) END FROM per GROUP BY vehicle_id
"""


def component_failure_probability(spark: SparkSession, base: str,
                                  wear: Mapping[str, tuple[float, float]] = WEAR_PARAMS) -> DataFrame:
    """Weibull wear-out probability per vehicle and part category, plus the any-category union.

    Categories are those present in the parts catalogue (a bounded set, read
    as one scalar array); each vehicle row expands to them in place, so there
    is no join of vehicles with categories.
    """
    km = read_table(spark, base, "telemetry_data", ["vehicle_id", "odometer_km"]).groupBy("vehicle_id").agg(
        F.max(F.col("odometer_km").cast("double")).alias("km"))
    cats = read_table(spark, base, "spare_parts_inventory", ["category"]).select(
        F.array_sort(F.collect_set("category"))).scalar()
    scale = F.create_map(*[x for k, (s, _) in wear.items() for x in (F.lit(k), F.lit(float(s)))])
    shape = F.create_map(*[x for k, (_, b) in wear.items() for x in (F.lit(k), F.lit(float(b)))])
    per = F.transform("_cats", lambda c: F.struct(
        c.alias("category"),
        (F.lit(1.0) - F.exp(-F.pow(F.col("km") / F.element_at(scale, c), F.element_at(shape, c)))).alias("p")))
    survive = F.aggregate(per, F.lit(1.0), lambda a, s: a * (F.lit(1.0) - s["p"]))
    anyp = F.struct(F.lit("any").alias("category"), (F.lit(1.0) - survive).alias("p"))
    # The category list becomes a column first: a subquery may not sit inside a lambda.
    return km.withColumn("_cats", cats).select("vehicle_id", F.inline(F.concat(per, F.array(anyp))))
