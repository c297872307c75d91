"""Service-record labelling jobs.

Each service record gets a health score from its vehicle's decayed fault
severity, its service type and the vehicle's recent corrective work; records
are then labelled by global score quintile (Critical ... Excellent).  The
vehicle's label is the label of its latest record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.columns import encode, map_values, ratio_half_up
from fleetpulse.operators.labels import (
    decayed_fault_scores, global_position, latest_per_key, quintile_label, record_score, service_base,
    trailing_count,
)
from fleetpulse.plans.features import AS_OF
from fleetpulse.session import cut, work_dir
from fleetpulse.sources.schema import LABELS
from fleetpulse.sources.sinks import write_json, write_table_version
from fleetpulse.sources.tables import read_table

RECENT_DAYS = 180

# Stored health status, risk category and recommended action per label.
STATUS_OF = {"Critical": "critical", "Poor": "poor", "Attention": "fair", "Good": "good", "Excellent": "excellent"}
RISK_OF = {"Critical": "critical", "Poor": "high", "Attention": "medium", "Good": "low", "Excellent": "low"}
ACTION_OF = {
    "Critical": "Immediate grounding required. Schedule emergency inspection and repair.",
    "Poor": "Withdraw from active duty. Plan corrective maintenance within 48 hours.",
    "Attention": "Schedule corrective maintenance within 7 days. Monitor closely.",
    "Good": "Proceed with next scheduled preventive maintenance.",
    "Excellent": "Vehicle in good health. Continue normal operations.",
}

# Score anchor of each label when no record of that label has a pre-service score.
DEFAULT_ANCHORS = [15.0, 35.0, 55.0, 75.0, 92.0]


def decayed_fault_score(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Per vehicle: greatest and summed age-decayed fault severity, and the number of major faults."""
    d = read_table(spark, base, "diagnostic_codes",
                   ["vehicle_id", "severity", "detected_timestamp", "resolved_timestamp"])
    return decayed_fault_scores(d, "vehicle_id", "severity", "detected_timestamp", "resolved_timestamp", as_of)


def _records(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base, "maintenance_records", columns)


def recent_corrective_of(m: DataFrame) -> DataFrame:
    return trailing_count(m, "vehicle_id", "service_date", F.col("service_type") == "corrective", RECENT_DAYS,
                          "recent_corrective")


def recent_corrective_count(spark: SparkSession, base: str) -> DataFrame:
    """Per service record: corrective services of the vehicle in the 180 days up to and including its date."""
    m = _records(spark, base, ["maintenance_id", "vehicle_id", "service_date", "service_type"])
    return recent_corrective_of(m).select("maintenance_id", "vehicle_id", "service_date", "recent_corrective")


def scored_records(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """All maintenance columns plus ``health_score``."""
    m = _records(spark, base)
    f = decayed_fault_score(spark, base, as_of)
    r = recent_corrective_of(m).join(f, "vehicle_id", "left")
    score = record_score(service_base(F.col("service_type")), F.col("max_score"), F.col("major_count"),
                         F.col("total_score"), F.col("recent_corrective"))
    return r.withColumn("health_score", score).drop("max_score", "total_score", "major_count", "recent_corrective")


def record_health_score(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Continuous health score in [0, 1] per service record."""
    return scored_records(spark, base, as_of).select("maintenance_id", "vehicle_id", "health_score")


def labelled_records(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Maintenance rows with ``health_score`` and ``vehicle_status`` by global score quintile (checkpointed)."""
    s = scored_records(spark, base, as_of).withColumn("_k", F.round("health_score", 9))
    p = global_position(s, ["_k", "vehicle_id", "service_date", "maintenance_id"], out="_i", total="_n")
    return cut(p.withColumn("vehicle_status", quintile_label("_i", "_n", LABELS)).drop("_k", "_i", "_n"))


def label_distribution_of(labelled: DataFrame) -> DataFrame:
    """Count and percent per label present, in label order."""
    total = labelled.select(F.count(F.lit(1))).scalar()
    g = labelled.groupBy("vehicle_status").agg(F.count(F.lit(1)).alias("cnt"))
    return g.select((encode("vehicle_status", LABELS) + 1).alias("ord"), "vehicle_status", "cnt",
                    ratio_half_up(F.col("cnt"), total).alias("pct"))


def service_status_labels(spark: SparkSession, base: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Label every service record and write the labels back.

    Writes a new version of ``maintenance_records`` carrying a reset
    ``vehicle_status`` column and the label distribution as JSON under
    ``out_dir`` (default: a fresh folder in the shared checkpoint folder).
    """
    lab = labelled_records(spark, base, as_of)
    out = out_dir or work_dir(spark, "service_status_labels")
    merge_labels(_records(spark, base), lab.select("maintenance_id", "vehicle_status"), out)
    write_json(label_distribution_of(lab), f"{out}/label_distribution")
    return lab.select("maintenance_id", "vehicle_id", "health_score", "vehicle_status")


def merge_labels(records: DataFrame, labels: DataFrame, out_dir: str) -> DataFrame:
    """Upsert ``vehicle_status`` by ``maintenance_id`` into a new table version; other columns kept as stored."""
    kept = records.drop("vehicle_status") if "vehicle_status" in records.columns else records
    merged = kept.join(labels, "maintenance_id", "left")
    write_table_version(merged, out_dir, "maintenance_records")
    return merged


def maintenance_label_merge(spark: SparkSession, base: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Maintenance rows with their computed label, written as a new table version."""
    lab = labelled_records(spark, base, as_of)
    out = out_dir or work_dir(spark, "maintenance_label_merge")
    merged = merge_labels(_records(spark, base), lab.select("maintenance_id", "vehicle_status"), out)
    return merged.select("maintenance_id", "vehicle_id", "service_date", "service_type", "vehicle_status")


def vehicle_labels_of(labelled: DataFrame) -> DataFrame:
    v = latest_per_key(labelled, "vehicle_id", ["service_date", "maintenance_id"], ["maintenance_id", "vehicle_status"])
    return v.withColumn("label_idx", encode("vehicle_status", LABELS))


def latest_vehicle_label(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """One label per vehicle: that of its latest service record by (service_date, maintenance_id)."""
    return vehicle_labels_of(labelled_records(spark, base, as_of))


def label_table(spark: SparkSession) -> DataFrame:
    """The five labels with their class index and default anchor (a fixed dimension)."""
    return spark.createDataFrame([(i, lab, DEFAULT_ANCHORS[i]) for i, lab in enumerate(LABELS)],
                                 "class_idx int, vehicle_status string, default_anchor double")


def class_anchors_of(spark: SparkSession, labelled: DataFrame) -> DataFrame:
    means = labelled.groupBy("vehicle_status").agg(
        F.avg(F.col("pre_service_health_score").cast("double")).alias("_m"))
    return (label_table(spark).join(F.broadcast(means), "vehicle_status", "left")
            .select("class_idx", "vehicle_status", F.coalesce("_m", "default_anchor").alias("anchor")))


def class_anchors(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Mean pre-service health score per label, or the label's default."""
    return class_anchors_of(spark, labelled_records(spark, base, as_of))


def label_balance_check(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Share of records per label (all five) and whether it lies within 1/n of a fifth."""
    lab = labelled_records(spark, base, as_of)
    n = lab.select(F.count(F.lit(1))).scalar()
    cnt = lab.groupBy("vehicle_status").agg(F.count(F.lit(1)).alias("c"))
    j = label_table(spark).join(F.broadcast(cnt), "vehicle_status", "left")
    share = F.coalesce("c", F.lit(0)) / n
    return j.select("vehicle_status", F.coalesce("c", F.lit(0)).cast("long").alias("cnt"), share.alias("share"),
                    (F.abs(share - 0.2) <= 1.0 / n).alias("ok"))


def label_verification_report(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Label counts and percentages in label order, with the balance flag over all labels."""
    d = label_distribution_of(labelled_records(spark, base, as_of))
    ok = d.select(F.bool_and(F.abs(F.col("pct") - 20.0) <= 1.0)).scalar()
    return d.select(F.col("ord").cast("int"), "vehicle_status", "cnt", "pct", ok.alias("balanced")).orderBy("ord")


def status_action_mapping(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Stored health status, risk category and recommended action of each vehicle's latest label."""
    v = latest_vehicle_label(spark, base, as_of)
    s = F.col("vehicle_status")
    return v.select("vehicle_id", s, map_values(s, STATUS_OF).alias("health_status"),
                    map_values(s, RISK_OF).alias("risk_category"), map_values(s, ACTION_OF).alias("recommended_action"))


def vehicle_type_status_counts(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Vehicles per (vehicle type, current label)."""
    v = read_table(spark, base, "vehicles", ["vehicle_id", "vehicle_type"])
    lab = latest_vehicle_label(spark, base, as_of)
    return v.join(lab, "vehicle_id").groupBy("vehicle_type", "vehicle_status").agg(F.count(F.lit(1)).alias("cnt"))


# ---- the same results in SQL -------------------------------------------------------------------------------

DECAYED_FAULT_SCORE_SQL = f"""
WITH s AS (
  SELECT vehicle_id, severity,
         CASE severity WHEN 'critical' THEN 4 WHEN 'major' THEN 3 WHEN 'minor' THEN 2 WHEN 'warning' THEN 1 ELSE 0 END AS rk,
         greatest(date_diff('day', CAST(coalesce(resolved_timestamp, detected_timestamp) AS DATE), DATE '{AS_OF}'), 0) AS age,
         resolved_timestamp IS NOT NULL AS closed
  FROM diagnostic_codes),
t AS (SELECT vehicle_id, severity, rk * exp(-age / CASE WHEN closed THEN 45.0 ELSE 90.0 END) AS s FROM s)
SELECT vehicle_id, max(s) AS max_score, sum(s) AS total_score,
       count(*) FILTER (WHERE severity = 'major') AS major_count
FROM t GROUP BY vehicle_id
"""

RECENT_CORRECTIVE_COUNT_SQL = """
SELECT m.maintenance_id, m.vehicle_id, m.service_date,
       (SELECT count(*) FROM maintenance_records c
        WHERE c.vehicle_id = m.vehicle_id AND c.service_type = 'corrective'
          AND c.service_date BETWEEN m.service_date - 180 AND m.service_date) AS recent_corrective
FROM maintenance_records m
"""

_SCORED_SQL = f"""
f AS ({DECAYED_FAULT_SCORE_SQL}),
r AS ({RECENT_CORRECTIVE_COUNT_SQL}),
h AS (
  SELECT m.maintenance_id, m.vehicle_id, m.service_date, m.pre_service_health_score,
         least(greatest(
           CASE m.service_type WHEN 'preventive' THEN 0.75 WHEN 'corrective' THEN 0.35 WHEN 'emergency' THEN 0.0 ELSE 0.35 END
           - 0.50 * least(coalesce(f.max_score, 0) / 4.0, 1.0)
           - 0.12 * least(ln(1 + coalesce(f.major_count, 0)) / ln(21), 1.0)
           - 0.04 * least(coalesce(f.total_score, 0) / 20.0, 1.0)
           - 0.0375 * least(r.recent_corrective / 6.0, 1.0), 0.0), 1.0) AS health_score
  FROM maintenance_records m JOIN r ON m.maintenance_id = r.maintenance_id
  LEFT JOIN f ON m.vehicle_id = f.vehicle_id)"""

RECORD_HEALTH_SCORE_SQL = f"WITH {_SCORED_SQL}\nSELECT maintenance_id, vehicle_id, health_score FROM h"

_LABELLED_SQL = f"""{_SCORED_SQL},
o AS (SELECT *, row_number() OVER (ORDER BY round(health_score, 9), vehicle_id, service_date, maintenance_id) - 1 AS i,
             count(*) OVER () AS n FROM h),
lab AS (SELECT *, CASE WHEN 5 * i < n THEN 'Critical' WHEN 5 * i < 2 * n THEN 'Poor' WHEN 5 * i < 3 * n THEN 'Attention'
                       WHEN 5 * i < 4 * n THEN 'Good' ELSE 'Excellent' END AS vehicle_status FROM o),
latest AS (SELECT vehicle_id, arg_max(maintenance_id, (service_date, maintenance_id)) AS maintenance_id,
                  arg_max(vehicle_status, (service_date, maintenance_id)) AS vehicle_status
           FROM lab GROUP BY vehicle_id),
names AS (SELECT * FROM (VALUES (0, 'Critical', 15.0), (1, 'Poor', 35.0), (2, 'Attention', 55.0), (3, 'Good', 75.0),
                                (4, 'Excellent', 92.0)) t(class_idx, vehicle_status, default_anchor))"""

SERVICE_STATUS_LABELS_SQL = f"WITH {_LABELLED_SQL}\nSELECT maintenance_id, vehicle_id, health_score, vehicle_status FROM lab"

LATEST_VEHICLE_LABEL_SQL = f"""WITH {_LABELLED_SQL}
SELECT l.vehicle_id, l.maintenance_id, l.vehicle_status, CAST(nm.class_idx AS INTEGER) AS label_idx
FROM latest l JOIN names nm ON l.vehicle_status = nm.vehicle_status"""

CLASS_ANCHORS_SQL = f"""WITH {_LABELLED_SQL}
SELECT nm.class_idx, nm.vehicle_status, coalesce(a.m, nm.default_anchor) AS anchor
FROM names nm LEFT JOIN (SELECT vehicle_status, avg(CAST(pre_service_health_score AS DOUBLE)) AS m FROM lab
                         GROUP BY vehicle_status) a ON nm.vehicle_status = a.vehicle_status"""

LABEL_BALANCE_CHECK_SQL = f"""WITH {_LABELLED_SQL},
c AS (SELECT nm.vehicle_status, coalesce(x.c, 0) AS cnt, (SELECT count(*) FROM lab) AS n
      FROM names nm LEFT JOIN (SELECT vehicle_status, count(*) AS c FROM lab GROUP BY 1) x
      ON nm.vehicle_status = x.vehicle_status)
SELECT vehicle_status, cnt, cnt / n AS share, abs(cnt / n - 0.2) <= 1.0 / n AS ok FROM c"""

LABEL_VERIFICATION_REPORT_SQL = f"""WITH {_LABELLED_SQL},
d AS (SELECT nm.class_idx + 1 AS ord, x.vehicle_status, x.c AS cnt,
             ((20000 * x.c + (SELECT count(*) FROM lab)) // (2 * (SELECT count(*) FROM lab))) / 100.0 AS pct
      FROM (SELECT vehicle_status, count(*) AS c FROM lab GROUP BY 1) x JOIN names nm ON nm.vehicle_status = x.vehicle_status)
SELECT CAST(ord AS INTEGER) AS ord, vehicle_status, cnt, pct, (SELECT bool_and(abs(pct - 20) <= 1) FROM d) AS balanced FROM d"""

STATUS_ACTION_MAPPING_SQL = f"""WITH {_LABELLED_SQL}
SELECT vehicle_id, vehicle_status,
  CASE vehicle_status WHEN 'Critical' THEN 'critical' WHEN 'Poor' THEN 'poor' WHEN 'Attention' THEN 'fair'
       WHEN 'Good' THEN 'good' ELSE 'excellent' END AS health_status,
  CASE vehicle_status WHEN 'Critical' THEN 'critical' WHEN 'Poor' THEN 'high' WHEN 'Attention' THEN 'medium'
       ELSE 'low' END AS risk_category,
  CASE vehicle_status
       WHEN 'Critical' THEN 'Immediate grounding required. Schedule emergency inspection and repair.'
       WHEN 'Poor' THEN 'Withdraw from active duty. Plan corrective maintenance within 48 hours.'
       WHEN 'Attention' THEN 'Schedule corrective maintenance within 7 days. Monitor closely.'
       WHEN 'Good' THEN 'Proceed with next scheduled preventive maintenance.'
       ELSE 'Vehicle in good health. Continue normal operations.' END AS recommended_action
FROM latest"""

VEHICLE_TYPE_STATUS_COUNTS_SQL = f"""WITH {_LABELLED_SQL}
SELECT v.vehicle_type, l.vehicle_status, count(*) AS cnt
FROM vehicles v JOIN latest l ON v.vehicle_id = l.vehicle_id GROUP BY 1, 2"""

MAINTENANCE_LABEL_MERGE_SQL = f"""WITH {_LABELLED_SQL}
SELECT m.maintenance_id, m.vehicle_id, m.service_date, m.service_type, lab.vehicle_status
FROM maintenance_records m LEFT JOIN lab ON m.maintenance_id = lab.maintenance_id"""
