"""Declared schemas of the stored tables.

Tables are always read under these schemas, never inferred, so a file with a
drifted type fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _B, _F, _TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DateType(),
    T.BooleanType(),
    T.DoubleType(),
    T.TimestampType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


JOB = _struct(("job_id", _S), ("job_type", _S), ("hours_required", _I))

OPENING = _struct(
    ("kind", _S),
    ("opening_id", _L),
    ("to_building_id", _L),
    ("to_floor_id", _L),
    ("to_room_id", _L),
    ("height", _F),
    ("width", _F),
    ("distance", _F),
    ("orientation", _S),
    ("door_type", _S),
)

DEVICE = _struct(("height", _I), ("orientation", _S))

SCHEMAS: dict[str, T.StructType] = {
    "areas": _struct(("area_id", _L), ("location", _S)),
    "risk_surveys": _struct(
        ("hazard_id", _L),
        ("area_id", _L),
        ("survey_date", _D),
        ("is_current", _B),
        ("surveyor", _S),
    ),
    "materials": _struct(
        ("material_name", _S),
        ("supplier_name", _S),
        ("unit_price", _L),
        ("category", _S),
    ),
    "buildings": _struct(
        ("building_id", _L),
        ("building_type", _S),
        ("area_id", _L),
        ("safety_level", _L),
        ("is_complete", _B),
    ),
    "hazard_impacts": _struct(
        ("hazard_id", _L),
        ("hazard_type", _S),
        ("building_id", _L),
        ("distance", _I),
        ("event_date", _D),
        ("level", _F),
        ("reported_at", _TS),
    ),
    "workers": _struct(
        ("worker_id", _S),
        ("first_name", _S),
        ("last_name", _S),
        ("born_on", _D),
        ("hired_on", _D),
        ("sex", _S),
        ("max_annual_hours", _I),
        ("day_off", _S),
        ("hourly_wage", _L),
        ("role", _S),
    ),
    "projects": _struct(
        ("building_id", _L),
        ("project_code", _S),
        ("is_renovation", _B),
        ("percent_complete", _I),
        ("planned_stages", _I),
        ("submitted_on", _D),
        ("approved_on", _D),
        ("started_on", _D),
        ("estimated_end", _D),
        ("ended_on", _D),
        ("total_cost", _L),
        ("manager_id", _S),
        ("description", _S),
    ),
    "stages": _struct(
        ("building_id", _L),
        ("project_code", _S),
        ("stage_id", _S),
        ("started_on", _D),
        ("estimated_end", _D),
        ("ended_on", _D),
        ("jobs", T.ArrayType(JOB, True)),
        ("recorded_at", _TS),
    ),
    "work_shifts": _struct(
        ("building_id", _L),
        ("project_code", _S),
        ("stage_id", _S),
        ("job_id", _S),
        ("worker_id", _S),
        ("shift_date", _D),
        ("start_time", _I),
        ("end_time", _I),
    ),
    "material_orders": _struct(
        ("lot_code", _S),
        ("building_id", _L),
        ("project_code", _S),
        ("stage_id", _S),
        ("job_id", _S),
        ("material_name", _S),
        ("supplier_name", _S),
        ("quantity", _I),
        ("total_cost", _L),
        ("ordered_on", _D),
    ),
    "rooms": _struct(
        ("building_id", _L),
        ("floor_id", _L),
        ("room_id", _L),
        ("floor_shape", _S),
        ("length", _I),
        ("width", _I),
        ("min_height", _I),
        ("max_height", _I),
        ("uses", T.ArrayType(_S, True)),
        ("openings", T.ArrayType(OPENING, True)),
    ),
    "sensor_readings": _struct(
        ("serial", _S),
        ("sensor_kind", _S),
        ("building_id", _L),
        ("floor_id", _L),
        ("room_id", _L),
        ("event_date", _D),
        ("is_estimated", _B),
        ("is_alarm", _B),
        ("repair_type", _S),
        ("value", _F),
        ("device", DEVICE),
        ("axis_x", _F),
        ("axis_y", _F),
        ("axis_z", _F),
        ("distance", _I),
        ("degrees", _F),
        ("is_outdoor", _B),
        ("ml_per_m3", _I),
        ("percentage", _I),
        ("received_at", _TS),
    ),
}

#: Tables with insert rules and a primary key.
TABLES = tuple(SCHEMAS)

#: Readings taken by technicians; a log without a key.
SCHEMAS["service_readings"] = _struct(
    ("serial", _S),
    ("sensor_kind", _S),
    ("visit_date", _D),
    ("technician", _S),
    ("value", _F),
    ("device", DEVICE),
    ("received_at", _TS),
)

# Primary keys. risk_surveys keys current surveys by (hazard, area) and history
# surveys additionally by date; see quality.survey_key_columns.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "areas": ("area_id",),
    "buildings": ("building_id",),
    "hazard_impacts": ("hazard_id", "building_id", "event_date"),
    "risk_surveys": ("hazard_id", "area_id", "is_current", "survey_date"),
    "projects": ("building_id", "project_code"),
    "stages": ("building_id", "project_code", "stage_id"),
    "workers": ("worker_id", "max_annual_hours", "day_off", "hourly_wage"),
    "work_shifts": ("building_id", "project_code", "stage_id", "job_id", "worker_id"),
    "materials": ("material_name", "supplier_name"),
    "material_orders": (
        "lot_code",
        "building_id",
        "project_code",
        "stage_id",
        "job_id",
        "material_name",
        "supplier_name",
    ),
    "rooms": ("building_id", "floor_id", "room_id"),
    "sensor_readings": ("serial", "building_id", "floor_id", "room_id", "event_date"),
}

# Top-level columns that may hold NULL; every other top-level column is required.
NULLABLE: dict[str, frozenset[str]] = {
    "projects": frozenset({"approved_on", "started_on", "estimated_end", "ended_on", "description"}),
    "material_orders": frozenset({"total_cost"}),
    "sensor_readings": frozenset(
        {
            "device",
            "axis_x",
            "axis_y",
            "axis_z",
            "distance",
            "degrees",
            "is_outdoor",
            "ml_per_m3",
            "percentage",
        }
    ),
}

# Declared string widths: worker ids are 16 characters, other strings 45.
WORKER_ID_WIDTH = 16
STRING_WIDTH = 45
UNBOUNDED_STRINGS: dict[str, frozenset[str]] = {"projects": frozenset({"description"})}
WORKER_ID_COLUMNS: dict[str, frozenset[str]] = {
    "workers": frozenset({"worker_id"}),
    "work_shifts": frozenset({"worker_id"}),
    "projects": frozenset({"manager_id"}),
}

# Unsigned numeric columns.
UNSIGNED: dict[str, tuple[str, ...]] = {"buildings": ("safety_level",)}


def required_columns(table: str) -> list[str]:
    optional = NULLABLE.get(table, frozenset())
    return [f.name for f in SCHEMAS[table].fields if f.name not in optional]


def string_width(table: str, column: str) -> int | None:
    """Declared width of a top-level string column; None when unbounded."""
    if column in UNBOUNDED_STRINGS.get(table, frozenset()):
        return None
    if column in WORKER_ID_COLUMNS.get(table, frozenset()):
        return WORKER_ID_WIDTH
    return STRING_WIDTH


def string_columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields if isinstance(f.dataType, T.StringType)]
