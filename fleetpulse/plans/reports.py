"""Fleet reports and data-quality checks over the source tables.

Distributions, summaries and top-k lists aggregate first and only then touch
a window or a sort, so every window here runs over an already-aggregated,
small result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.columns import map_values, mean_half_up, ratio_half_up
from fleetpulse.sources.schema import ENUM_DOMAINS, FACT_TABLES, SOURCE_TABLES, TABLE_COLUMNS, VEHICLE_TABLES
from fleetpulse.sources.sinks import snapshot
from fleetpulse.session import work_dir
from fleetpulse.sources.tables import read_table

# Display order of fault severities (anything else sorts first, as 0).
SEVERITY_ORDER = {"critical": 1, "major": 2, "minor": 3, "warning": 4}


def _pct_of_total(cnt: str = "cnt") -> Column:
    return ratio_half_up(F.col(cnt), F.sum(cnt).over(Window.partitionBy()))


def distribution(df: DataFrame, col: str) -> DataFrame:
    """Rows and percent of all rows per value of ``col`` (null is its own group), largest first."""
    g = df.groupBy(col).agg(F.count(F.lit(1)).alias("cnt"))
    return g.select(col, "cnt", _pct_of_total().alias("pct")).orderBy(F.desc("cnt"), F.asc_nulls_first(col))


def service_type_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Count and percent of service records per stored service type."""
    return distribution(read_table(spark, base, "maintenance_records", ["service_type"]), "service_type")


def severity_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Count and percent of fault rows per stored severity, in severity order."""
    d = distribution(read_table(spark, base, "diagnostic_codes", ["severity"]), "severity")
    ordc = map_values("severity", SEVERITY_ORDER, 0).cast("int")
    return d.select("severity", ordc.alias("ord"), "cnt", "pct").orderBy("ord", F.asc_nulls_first("severity"))


def pre_service_score_summary(spark: SparkSession, base: str) -> DataFrame:
    """One-row summary of recorded health scores (population std), rounded to 2 decimals."""
    m = read_table(spark, base, "maintenance_records", ["pre_service_health_score", "post_service_health_score"])
    pre, post = F.col("pre_service_health_score").cast("double"), F.col("post_service_health_score").cast("double")
    return m.agg(mean_half_up("pre_service_health_score").alias("avg_pre"),
                 mean_half_up("post_service_health_score").alias("avg_post"),
                 F.round(F.min(pre), 2).alias("min_pre"), F.round(F.max(pre), 2).alias("max_pre"),
                 F.round(F.stddev_pop(pre), 2).alias("std_pre"))


def top_fault_codes(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent (normalised code, description) groups, ties by code then description."""
    d = read_table(spark, base, "diagnostic_codes", ["code", "description"])
    g = d.groupBy(F.upper(F.trim("code")).alias("code"), "description").agg(F.count(F.lit(1)).alias("cnt"))
    order = [F.desc("cnt"), F.asc_nulls_first("code"), F.asc_nulls_first("description")]
    top = g.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "code", "description",
                      "cnt")


def system_affected_counts(spark: SparkSession, base: str) -> DataFrame:
    """Fault rows per stored affected system, largest first."""
    d = read_table(spark, base, "diagnostic_codes", ["system_affected"])
    return d.groupBy("system_affected").agg(F.count(F.lit(1)).alias("cnt")).orderBy(F.desc("cnt"), "system_affected")


def fault_resolution_split(spark: SparkSession, base: str) -> DataFrame:
    """Active versus resolved fault rows with their shares (rows with unknown state excluded)."""
    d = read_table(spark, base, "diagnostic_codes", ["is_active"])
    g = d.agg(F.count_if(F.col("is_active")).alias("active"), F.count_if(~F.col("is_active")).alias("resolved"))
    tot = F.col("active") + F.col("resolved")
    return g.select("active", "resolved",
                    ratio_half_up("active", tot).alias("active_pct"), ratio_half_up("resolved", tot).alias("resolved_pct"))


def service_cost_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Average, minimum and maximum service cost per stored service type."""
    m = read_table(spark, base, "maintenance_records", ["service_type", "service_cost"])
    c = F.col("service_cost").cast("double")
    return m.groupBy("service_type").agg(mean_half_up("service_cost").alias("avg_cost"), F.round(F.min(c), 2).alias("min_cost"),
                                         F.round(F.max(c), 2).alias("max_cost"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_vehicle_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct vehicles and rows per vehicle-keyed table."""
    return _union([
        read_table(spark, base, t, ["vehicle_id"]).agg(
            F.lit(t).alias("table_name"), F.count_distinct("vehicle_id").alias("vehicles"),
            F.count(F.lit(1)).alias("rows"))
        for t in VEHICLE_TABLES])


def table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row count and empty flag per source table, plus a TOTAL row."""
    per = _union([read_table(spark, base, t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
                  for t in SOURCE_TABLES])
    total = per.agg(F.lit("TOTAL").alias("table_name"), F.sum("row_count").cast("long").alias("row_count"))
    out = per.unionByName(total)
    return out.withColumn("is_empty", F.col("row_count") == 0)


def column_null_audit(spark: SparkSession, base: str) -> DataFrame:
    """Nulls per column of every source table, in one pass over each table."""
    parts = []
    for t in SOURCE_TABLES:
        df = read_table(spark, base, t)
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
        stacked = F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(df.columns)]))
        parts.append(counts.select(F.lit(t).alias("table_name"), F.col("_rows").alias("rows"), stacked))
    out = _union(parts)
    return out.select("table_name", "column_name", "rows", "nulls",
                      ((F.col("rows") > 0) & (F.col("nulls") == F.col("rows"))).alias("all_null"))


def parts_reorder_list(spark: SparkSession, base: str) -> DataFrame:
    """Spare parts at or below their reorder level, with shortfall and reorder value."""
    p = read_table(spark, base, "spare_parts_inventory", [
        "part_id", "part_number", "stock_quantity", "minimum_stock", "unit_cost_inr", "lead_time_days"])
    short = F.greatest(F.col("minimum_stock") - F.col("stock_quantity"), F.lit(0))
    return p.filter(F.col("stock_quantity") <= F.col("minimum_stock")).select(
        "part_id", "part_number", "stock_quantity", "minimum_stock", short.cast("int").alias("shortfall"),
        (short * F.col("unit_cost_inr").cast("double")).alias("reorder_value"), "lead_time_days")


def parts_by_vehicle_type(spark: SparkSession, base: str) -> DataFrame:
    """Parts and stock per compatible vehicle type (each part once per distinct type)."""
    p = read_table(spark, base, "spare_parts_inventory", ["compatible_vehicle_types", "stock_quantity", "minimum_stock"])
    e = p.select(F.explode(F.array_distinct("compatible_vehicle_types")).alias("vehicle_type"), "stock_quantity",
                 "minimum_stock")
    return e.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("parts"), F.sum(F.col("stock_quantity").cast("long")).alias("stock"),
        F.count_if(F.col("stock_quantity") <= F.col("minimum_stock")).alias("below_min"))


def enum_domain_violations(spark: SparkSession, base: str) -> DataFrame:
    """Rows per value outside each enumerated column's allowed set (null included when present)."""
    parts = []
    for t, c, allowed in ENUM_DOMAINS:
        df = read_table(spark, base, t, [c])
        bad = df.filter(F.col(c).isNull() | ~F.col(c).isin(*allowed))
        parts.append(bad.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("cnt"))
                     .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "cnt"))
    return _union(parts)


def orphan_fact_rows(spark: SparkSession, base: str) -> DataFrame:
    """Per fact table, rows and distinct vehicles absent from the vehicle registry."""
    reg = read_table(spark, base, "vehicles", ["vehicle_id"])
    parts = []
    for t in FACT_TABLES:
        orphans = read_table(spark, base, t, ["vehicle_id"]).join(reg, "vehicle_id", "left_anti")
        parts.append(orphans.agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("orphan_rows"),
                                 F.count_distinct("vehicle_id").alias("orphan_vehicles")))
    return _union(parts)


def required_column_check(spark: SparkSession, base: str) -> DataFrame:
    """Each documented column of each table: present by exact name, and of the documented type."""
    rows = []
    for t, cols in TABLE_COLUMNS.items():
        have = {f.name: f.dataType for f in read_table(spark, base, t).schema.fields}
        for name, typ in cols:
            present = name in have
            rows.append((t, name, present, present and have[name] == typ))
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean, type_ok boolean")


def database_snapshot_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Copy the eight source tables to files and return the row-count manifest."""
    out = out_dir or work_dir(spark, "database_snapshot_export")
    return snapshot(spark, base, SOURCE_TABLES, out)


# ---- the same results in SQL -------------------------------------------------------------------------------

SERVICE_TYPE_DISTRIBUTION_SQL = """
SELECT service_type, count(*) AS cnt,
       ((20000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ())) / 100.0 AS pct
FROM maintenance_records GROUP BY service_type
"""

SEVERITY_DISTRIBUTION_SQL = """
SELECT severity,
       CASE severity WHEN 'critical' THEN 1 WHEN 'major' THEN 2 WHEN 'minor' THEN 3 WHEN 'warning' THEN 4 ELSE 0 END AS ord,
       count(*) AS cnt, ((20000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ())) / 100.0 AS pct
FROM diagnostic_codes GROUP BY severity
"""

PRE_SERVICE_SCORE_SUMMARY_SQL = """
SELECT ((2 * sum(CAST(pre_service_health_score * 100 AS BIGINT)) + count(pre_service_health_score))
         // (2 * count(pre_service_health_score))) / 100.0 AS avg_pre,
       ((2 * sum(CAST(post_service_health_score * 100 AS BIGINT)) + count(post_service_health_score))
         // (2 * count(post_service_health_score))) / 100.0 AS avg_post,
       round(min(CAST(pre_service_health_score AS DOUBLE)), 2) AS min_pre,
       round(max(CAST(pre_service_health_score AS DOUBLE)), 2) AS max_pre,
       round(stddev_pop(CAST(pre_service_health_score AS DOUBLE)), 2) AS std_pre
FROM maintenance_records
"""

TOP_FAULT_CODES_SQL = """
WITH g AS (SELECT upper(trim(code)) AS code, description, count(*) AS cnt FROM diagnostic_codes GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, code ASC NULLS FIRST, description ASC NULLS FIRST) AS INTEGER) AS rank,
       code, description, cnt
FROM g ORDER BY cnt DESC, code ASC NULLS FIRST, description ASC NULLS FIRST LIMIT 10
"""

SYSTEM_AFFECTED_COUNTS_SQL = "SELECT system_affected, count(*) AS cnt FROM diagnostic_codes GROUP BY system_affected"

FAULT_RESOLUTION_SPLIT_SQL = """
WITH g AS (SELECT count(*) FILTER (WHERE is_active) AS active, count(*) FILTER (WHERE NOT is_active) AS resolved
           FROM diagnostic_codes)
SELECT active, resolved,
       CASE WHEN active + resolved > 0 THEN ((20000 * active + active + resolved) // (2 * (active + resolved))) / 100.0
       END AS active_pct,
       CASE WHEN active + resolved > 0 THEN ((20000 * resolved + active + resolved) // (2 * (active + resolved))) / 100.0
       END AS resolved_pct
FROM g
"""

SERVICE_COST_BY_TYPE_SQL = """
SELECT service_type,
       ((2 * sum(CAST(service_cost * 100 AS BIGINT)) + count(service_cost)) // (2 * count(service_cost))) / 100.0 AS avg_cost,
       round(min(CAST(service_cost AS DOUBLE)), 2) AS min_cost, round(max(CAST(service_cost AS DOUBLE)), 2) AS max_cost
FROM maintenance_records GROUP BY service_type
"""

DISTINCT_VEHICLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(DISTINCT vehicle_id) AS vehicles, count(*) AS rows FROM {t}"
    for t in VEHICLE_TABLES)

TABLE_ROW_COUNTS_SQL = """
WITH c AS ({parts})
SELECT table_name, row_count, row_count = 0 AS is_empty FROM c
UNION ALL
SELECT 'TOTAL', sum(row_count)::BIGINT, sum(row_count) = 0 FROM c
""".format(parts=" UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
                                    for t in SOURCE_TABLES))

COLUMN_NULL_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) > 0 AND count(*) FILTER (WHERE {c} IS NULL) = count(*) AS all_null FROM {t}"
    for t, cols in TABLE_COLUMNS.items() for c, _ in cols)

PARTS_REORDER_LIST_SQL = """
SELECT part_id, part_number, stock_quantity, minimum_stock,
       CAST(greatest(minimum_stock - stock_quantity, 0) AS INTEGER) AS shortfall,
       greatest(minimum_stock - stock_quantity, 0) * CAST(unit_cost_inr AS DOUBLE) AS reorder_value, lead_time_days
FROM spare_parts_inventory WHERE stock_quantity <= minimum_stock
"""

PARTS_BY_VEHICLE_TYPE_SQL = """
WITH e AS (SELECT unnest(list_distinct(compatible_vehicle_types)) AS vehicle_type, stock_quantity, minimum_stock
           FROM spare_parts_inventory)
SELECT vehicle_type, count(*) AS parts, sum(CAST(stock_quantity AS BIGINT)) AS stock,
       count(*) FILTER (WHERE stock_quantity <= minimum_stock) AS below_min
FROM e GROUP BY vehicle_type
"""

ENUM_DOMAIN_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS cnt FROM {t} "
    f"WHERE {c} IS NULL OR {c} NOT IN ({', '.join(repr(v) for v in allowed)}) GROUP BY {c}"
    for t, c, allowed in ENUM_DOMAINS)

ORPHAN_FACT_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS orphan_rows, count(DISTINCT vehicle_id) AS orphan_vehicles FROM {t} "
    f"WHERE NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = {t}.vehicle_id)"
    for t in FACT_TABLES)

DATABASE_SNAPSHOT_EXPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in SOURCE_TABLES)



def run_log_latest(spark: SparkSession, base: str, log_path: str | None = None) -> DataFrame:
    """Log a data-check run (table row counts as metrics) to the run log and return the latest run's rows."""
    import datetime as dt
    import uuid

    from fleetpulse.sources.sinks import latest_run, log_run
    path = log_path or f"{work_dir(spark, 'run_log')}/runs"
    counts = {r["table_name"]: [float(r["row_count"])] for r in table_row_counts(spark, base).collect()}
    log_run(spark, path, run_id=uuid.uuid4().hex, params={"source": base, "tables": len(SOURCE_TABLES)},
            metrics=counts, artifacts=[base], start_time=dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    return latest_run(spark, path)
