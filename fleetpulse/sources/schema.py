"""Declared schemas of the fleet tables, their enum domains and key columns."""

from __future__ import annotations

from pyspark.sql import types as T


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


S, L, I, B, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.ByteType(), T.DateType(), T.TimestampNTZType()
BOOL = T.BooleanType()
STRS = T.ArrayType(T.StringType())

# Documented column names and types of each source table.
TABLE_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "vehicles": [
        ("vehicle_id", S), ("vin", S), ("vehicle_type", S), ("make", S), ("model", S), ("year", I),
        ("acquisition_date", D), ("engine_type", S), ("fuel_type", S), ("fuel_capacity_litres", _dec(6, 2)),
        ("max_load_kg", I), ("location", S), ("operational_status", S), ("acquisition_cost", _dec(12, 2)),
        ("created_at", TS),
    ],
    "telemetry_data": [
        ("telemetry_id", L), ("vehicle_id", S), ("timestamp", TS), ("engine_coolant_temp_celsius", _dec(5, 2)),
        ("engine_oil_temp_celsius", _dec(5, 2)), ("engine_rpm", I), ("engine_load_percent", _dec(5, 2)),
        ("engine_hours", _dec(10, 2)), ("current_speed_kmph", _dec(5, 2)), ("odometer_km", _dec(10, 2)),
        ("gear_position", B), ("fuel_level_percent", _dec(5, 2)), ("fuel_consumption_lph", _dec(6, 3)),
        ("battery_voltage", _dec(5, 2)), ("alternator_voltage", _dec(5, 2)), ("oil_pressure_psi", _dec(6, 2)),
        ("tire_pressure_psi_avg", _dec(5, 2)), ("idle_time_minutes", _dec(6, 2)), ("gps_latitude", _dec(9, 6)),
        ("gps_longitude", _dec(9, 6)), ("received_at", TS),
    ],
    "maintenance_records": [
        ("maintenance_id", L), ("vehicle_id", S), ("service_date", D), ("service_type", S),
        ("service_category", S), ("odometer_at_service", _dec(10, 2)), ("parts_replaced", STRS),
        ("service_cost", _dec(10, 2)), ("technician_id", L), ("pre_service_health_score", _dec(5, 2)),
        ("post_service_health_score", _dec(5, 2)), ("next_service_km", _dec(10, 2)), ("next_service_date", D),
    ],
    "diagnostic_codes": [
        ("dtc_id", L), ("vehicle_id", S), ("code", S), ("description", S), ("severity", S),
        ("system_affected", S), ("detected_timestamp", TS), ("resolved_timestamp", TS), ("is_active", BOOL),
        ("resolution_notes", S),
    ],
    "operational_logs": [
        ("log_id", L), ("vehicle_id", S), ("trip_start", TS), ("trip_end", TS), ("mission_type", S),
        ("terrain_type", S), ("terrain_difficulty_score", B), ("trip_distance_km", _dec(8, 2)),
        ("avg_speed_kmph", _dec(5, 2)), ("cargo_weight_kg", _dec(8, 2)), ("harsh_braking_count", I),
        ("harsh_acceleration_count", I), ("fuel_consumed_litres", _dec(8, 2)), ("driver_id", L),
    ],
    "fuel_records": [
        ("fuel_id", L), ("vehicle_id", S), ("refuel_date", D), ("litres_filled", _dec(8, 2)),
        ("fuel_cost_inr", _dec(10, 2)), ("odometer_at_refuel", _dec(10, 2)), ("fuel_efficiency_kmpl", _dec(6, 3)),
        ("station_location", S),
    ],
    "spare_parts_inventory": [
        ("part_id", L), ("part_number", S), ("part_name", S), ("category", S), ("compatible_vehicle_types", STRS),
        ("stock_quantity", I), ("minimum_stock", I), ("unit_cost_inr", _dec(10, 2)), ("supplier_name", S),
        ("lead_time_days", I), ("last_restocked", D),
    ],
    "personnel": [
        ("user_id", L), ("username", S), ("email", S), ("role", S), ("rank", S), ("unit", S), ("phone", S),
        ("is_active", BOOL), ("created_at", TS),
    ],
}

SOURCE_TABLES = list(TABLE_COLUMNS)
FACT_TABLES = ["telemetry_data", "maintenance_records", "diagnostic_codes", "operational_logs", "fuel_records"]
VEHICLE_TABLES = ["vehicles"] + FACT_TABLES


def struct_of(table: str) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in TABLE_COLUMNS[table]])


# Allowed values of the enumerated columns, as documented for each table.
ENUM_DOMAINS: list[tuple[str, str, list[str]]] = [
    ("vehicles", "vehicle_type", ["truck", "armored_carrier", "transport", "ambulance", "utility"]),
    ("vehicles", "fuel_type", ["diesel", "petrol", "cng"]),
    ("vehicles", "operational_status", ["active", "maintenance", "decommissioned"]),
    ("maintenance_records", "service_type", ["emergency", "corrective", "preventive"]),
    ("diagnostic_codes", "severity", ["critical", "major", "minor", "warning"]),
    ("operational_logs", "mission_type", ["combat_training", "transport", "patrol", "logistics", "medical", "maintenance"]),
    ("operational_logs", "terrain_type", ["paved", "off_road", "mixed", "sand", "mountain"]),
    ("personnel", "role", ["admin", "maintenance_officer", "driver", "viewer"]),
]

# Vehicle types in the order of their one-hot columns.
VEHICLE_TYPES = ["ambulance", "armored_carrier", "transport", "truck", "utility"]

# Health labels from worst to best; a label's class index is its position here.
LABELS = ["Critical", "Poor", "Attention", "Good", "Excellent"]
