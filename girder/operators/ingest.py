"""Insert rules for each stored table, applied to a whole batch at once.

Each ``check_*`` returns the batch with its derived columns, a sorted
``violations`` array and ``accepted`` (no violation). Lookups against other
tables are joins against their distinct keys, never per-row queries.
Duplicate-key flags are computed on the raw batch rows, before any lookup
columns are added, so "differs in some column" means the stored columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from girder.functions import violations
from girder.operators import costs, layout, risk
from girder.operators.rules import (
    any_null,
    too_long,
    with_conflicting_key,
    with_later_arrival,
    with_match_flag,
    with_rare_miss_flag,
)
from girder.sources.schemas import PRIMARY_KEYS, SCHEMAS, required_columns, string_width

_FLAG = "__"
JOB_KEY = ["building_id", "project_code", "stage_id", "job_id"]
ROOM_KEY = ["building_id", "floor_id", "room_id"]


def _finish(df: DataFrame, rules: list[tuple[str, F.Column]]) -> DataFrame:
    checked = df.withColumn("violations", violations(rules))
    checked = checked.withColumn("accepted", F.size("violations") == 0)
    return checked.drop(*[c for c in checked.columns if c.startswith(_FLAG)])


def declared_widths(table: str) -> dict[str, int]:
    """Declared widths of the table's bounded top-level string columns."""
    out = {}
    for f in SCHEMAS[table].fields:
        if f.dataType.simpleString() == "string":
            width = string_width(table, f.name)
            if width is not None:
                out[f.name] = width
    return out


ARRIVAL_TIMES = {"stages": "recorded_at", "sensor_readings": "received_at", "hazard_impacts": "reported_at"}


def first_arrivals(rows: DataFrame, table: str, flag: str, exclude: tuple[str, ...] = (), shared: str | None = None) -> DataFrame:
    """Add ``flag``: an earlier row of the table has the key, or a different one of the same time (``shared`` as in ``with_later_arrival``)."""
    return with_later_arrival(rows, list(PRIMARY_KEYS[table]), ARRIVAL_TIMES[table], flag, exclude, shared)


def settle_arrivals(arrivals: DataFrame, table: str) -> DataFrame:
    """Rows checked on their own, possibly at different times, judged together: repeated keys get their violation."""
    judged = first_arrivals(arrivals.drop("accepted"), table, "__dup", exclude=("violations",))
    found = F.when(F.col("__dup"), F.array_sort(F.array_append("violations", F.lit("duplicate_key")))).otherwise(F.col("violations"))
    return judged.withColumn("violations", found).withColumn("accepted", F.size("violations") == 0).drop("__dup")


def check_projects(projects: DataFrame, buildings: DataFrame, workers: DataFrame) -> DataFrame:
    """Project insert rules; planned_stages is raised to at least five."""
    df = with_conflicting_key(projects, list(PRIMARY_KEYS["projects"]), "__dup")
    state = buildings.groupBy("building_id").agg(
        F.max(F.col("is_complete").cast("int")).alias("__any_complete"), F.lit(True).alias("__listed")
    )
    df = df.join(state, "building_id", "left")
    df = with_match_flag(df, workers.where(F.col("role") == "manager"), ["manager_id"], ["worker_id"], "__manager")
    listed = F.coalesce(F.col("__listed"), F.lit(False))
    rules = [
        ("renovation_of_unfinished", F.col("is_renovation") & listed & (F.coalesce(F.col("__any_complete"), F.lit(0)) == 0)),
        ("approved_after_start", F.col("approved_on") > F.col("started_on")),
        ("submitted_after_approval", F.col("submitted_on") > F.col("approved_on")),
        ("end_estimate_before_start", F.col("estimated_end") < F.col("started_on")),
        ("ended_before_start", F.col("ended_on") < F.col("started_on")),
        ("unknown_building", ~listed),
        ("unknown_manager", ~F.col("__manager")),
        ("missing_value", any_null(required_columns("projects"))),
        ("duplicate_key", F.col("__dup")),
    ]
    checked = _finish(df, rules).select(*projects.columns, "violations", "accepted")
    return costs.clamp_planned_stages(checked)


def check_stages(stages: DataFrame, projects: DataFrame) -> DataFrame:
    """Stage insert rules; a stage key recorded earlier rejects later recordings."""
    df = first_arrivals(stages, "stages", "__dup")
    df = with_match_flag(df, projects, ["building_id", "project_code"], ["building_id", "project_code"], "__project")
    required = ["building_id", "project_code", "stage_id", "started_on", "estimated_end", "ended_on"]
    rules = [
        ("unknown_project", ~F.col("__project")),
        ("missing_value", any_null(required)),
        ("duplicate_key", F.col("__dup")),
    ]
    return _finish(df, rules)


def check_purchases(orders: DataFrame, materials: DataFrame, stages: DataFrame) -> DataFrame:
    """Order insert rules; total_cost is always recomputed from the price list."""
    df = with_conflicting_key(orders, list(PRIMARY_KEYS["material_orders"]), "__dup")
    prices = materials.groupBy("material_name", "supplier_name").agg(F.max("unit_price").alias("__price"), F.lit(True).alias("__listed"))
    df = df.join(prices, ["material_name", "supplier_name"], "left")
    df = with_match_flag(df, costs.job_keys(stages), JOB_KEY, JOB_KEY, "__job")
    required = [c for c in orders.columns if c != "total_cost"]
    rules = [
        ("unknown_material", F.col("__listed").isNull()),
        ("unknown_job", ~F.col("__job")),
        ("missing_value", any_null(required)),
        ("duplicate_key", F.col("__dup")),
    ]
    priced = df.withColumn("total_cost", (F.col("__price") * F.col("quantity")).cast("long"))
    return _finish(priced, rules).select(*orders.columns, "violations", "accepted")


def check_workers(workers: DataFrame) -> DataFrame:
    """Worker insert rules. A worker with two different contracts is two keys."""
    df = with_conflicting_key(workers, list(PRIMARY_KEYS["workers"]), "__dup")
    rules = [
        ("born_after_hired", F.col("born_on") > F.col("hired_on")),
        ("missing_value", any_null(list(workers.columns))),
        ("too_long", too_long(declared_widths("workers"))),
        ("negative_value", (F.col("max_annual_hours") < 0) | (F.col("hourly_wage") < 0)),
        ("duplicate_key", F.col("__dup")),
    ]
    return _finish(df, rules)


def check_rooms(rooms: DataFrame, buildings: DataFrame) -> DataFrame:
    """Room insert rules (their doors and windows are judged by ``check_openings``)."""
    df = with_conflicting_key(rooms, ROOM_KEY, "__dup")
    df = with_match_flag(df, buildings, ["building_id"], ["building_id"], "__building")
    required = ["building_id", "floor_id", "room_id", "floor_shape", "length", "width", "min_height", "max_height"]
    rules = [
        ("unknown_building", ~F.col("__building")),
        ("missing_value", any_null(required)),
        ("duplicate_key", F.col("__dup")),
    ]
    return _finish(df, rules)


MAX_OPENING_HEIGHT = 3
WALL_ALLOWANCE = 10


def usable_wall(length: F.Column, width: F.Column, literal: bool) -> F.Column:
    """A room's longer side, NULL if either is; ``literal`` applies the legacy rule that a square room has no usable wall (0)."""
    longer = F.when(length >= width, length).when(width > length, width)
    return F.when(length == width, F.lit(0)).otherwise(longer) if literal else longer


def check_openings(rooms: DataFrame, literal: bool = False) -> DataFrame:
    """Size and topology rules for every door and window of the surveyed rooms.

    The owner room A is the row's own room; a door's target room B is looked
    up by key; of several recorded sizes the smallest counts. The usable wall is a room's longer side.
    """
    items = layout.openings(rooms)
    sizes = F.struct(
        F.col("min_height").alias("__b_min"),
        F.col("max_height").alias("__b_max"),
        usable_wall(F.col("length"), F.col("width"), literal).alias("__b_side"),
    )
    keys = [F.col(c).alias(k) for c, k in zip(ROOM_KEY, ("__tb", "__tf", "__tr"))]
    target = rooms.groupBy(*keys).agg(F.min(sizes).alias("__sizes")).select("__tb", "__tf", "__tr", "__sizes.*")
    is_door = F.col("kind") == "door"
    joined = items.join(
        target,
        is_door
        & (items["to_building_id"] == target["__tb"])
        & (items["to_floor_id"] == target["__tf"])
        & (items["to_room_id"] == target["__tr"]),
        "left",
    )
    a_side = usable_wall(F.col("room_length"), F.col("room_width"), literal)
    found = F.col("__tr").isNotNull()
    door = is_door.eqNullSafe(True)
    window = (F.col("kind") == "window").eqNullSafe(True)
    rules = [
        ("height_mismatch", door & found & (F.col("room_min_height") != F.col("__b_min")) & (F.col("room_max_height") != F.col("__b_max"))),
        ("door_too_high", door & (F.col("height") > MAX_OPENING_HEIGHT)),
        (
            "door_too_wide",
            door
            & (
                (F.col("width") > a_side + WALL_ALLOWANCE)
                | (found & (F.col("width") > F.col("__b_side") + WALL_ALLOWANCE))
            ),
        ),
        ("cross_floor", door & (F.col("to_floor_id") != F.col("floor_id"))),
        ("cross_building", door & (F.col("to_building_id") != F.col("building_id"))),
        ("unknown_room", door & ~found),
        ("window_too_high", window & (F.col("height") > MAX_OPENING_HEIGHT)),
        ("window_too_wide", window & (F.col("width") > a_side + WALL_ALLOWANCE)),
    ]
    return _finish(joined, rules).drop("room_length", "room_width", "room_min_height", "room_max_height")


def check_buildings(buildings: DataFrame, areas: DataFrame, projects: DataFrame, stages: DataFrame) -> DataFrame:
    """Building insert rules, including the completed-project audit."""
    df = with_conflicting_key(buildings, ["building_id"], "__dup")
    df = with_match_flag(df, areas, ["area_id"], ["area_id"], "__area")
    done = costs.project_progress(projects, stages).where(F.col("percent_complete") == 100)
    df = with_match_flag(df, done, ["building_id"], ["building_id"], "__done")
    rules = [
        ("complete_project_on_unfinished", (F.col("is_complete") == F.lit(False)) & F.col("__done")),
        ("unknown_area", ~F.col("__area")),
        ("negative_value", F.col("safety_level") < 0),
        ("missing_value", any_null(list(buildings.columns))),
        ("duplicate_key", F.col("__dup")),
    ]
    return _finish(df, rules)


READING_REQUIRED = [
    "serial",
    "sensor_kind",
    "building_id",
    "floor_id",
    "room_id",
    "event_date",
    "is_estimated",
    "is_alarm",
    "repair_type",
    "value",
    "received_at",
]


#: Checked rows whose only fault is that their key was stored before.
ONLY_REPEATED = "violations = array('duplicate_key')"


def check_readings(readings: DataFrame, rooms: DataFrame, arrivals_only: bool = False, shared: str | None = None) -> DataFrame:
    """Reading insert rules; the earliest received row of a key is the one kept.

    ``arrivals_only`` leaves repeated keys to ``settle_arrivals``. ``shared``
    names a column to add: other rows have the key too.
    """
    # Told before rows move, so that only the columns that a caller uses have to.
    rows = readings.withColumn("__missing", any_null(READING_REQUIRED))
    df = rows.withColumn("__dup", F.lit(False)) if arrivals_only else first_arrivals(rows, "sensor_readings", "__dup", shared=shared)
    df = with_rare_miss_flag(df, readings, rooms, ROOM_KEY, "__room")
    rules = [
        ("unknown_room", ~F.col("__room")),
        ("missing_value", F.col("__missing")),
        ("duplicate_key", F.col("__dup")),
    ]
    return _finish(df, rules)


def check_impacts(impacts: DataFrame, buildings: DataFrame, arrivals_only: bool = False) -> DataFrame:
    """Impact insert rules; the earliest reported row of a key is the one kept (``arrivals_only`` as for readings)."""
    df = impacts.withColumn("__dup", F.lit(False)) if arrivals_only else first_arrivals(impacts, "hazard_impacts", "__dup")
    df = with_match_flag(df, buildings, ["building_id"], ["building_id"], "__building")
    rules = [
        ("unknown_building", ~F.col("__building")),
        ("missing_value", any_null(list(impacts.columns))),
        ("duplicate_key", F.col("__dup")),
    ]
    return _finish(df, rules)


def survey_key(is_current: str = "is_current", survey_date: str = "survey_date") -> F.Column:
    """Key date of a risk survey: none for current surveys, the survey date for history ones."""
    return F.when(F.col(is_current) == F.lit(False), F.col(survey_date))


def check_risk_surveys(surveys: DataFrame, impacts: DataFrame, buildings: DataFrame, areas: DataFrame) -> DataFrame:
    """Risk survey insert rules; each survey gets its coefficient from the impacts."""
    keyed = surveys.withColumn("__key_date", survey_key())
    df = with_conflicting_key(keyed, ["hazard_id", "area_id", "is_current", "__key_date"], "__dup", exclude=("__key_date",))
    current = risk.current_risk(surveys, impacts, buildings).withColumnRenamed("risk_coefficient", "__current")
    history = risk.historical_risk(surveys, impacts, buildings).withColumnRenamed("risk_coefficient", "__history")
    df = df.join(current, ["hazard_id", "area_id"], "left").join(history, ["hazard_id", "area_id", "survey_date"], "left")
    df = df.withColumn(
        "risk_coefficient",
        F.when(F.col("is_current") == F.lit(True), F.col("__current")).when(
            F.col("is_current") == F.lit(False), F.col("__history")
        ),
    )
    df = with_match_flag(df, areas, ["area_id"], ["area_id"], "__area")
    rules = [
        ("unknown_area", ~F.col("__area")),
        ("missing_value", any_null([*surveys.columns, "risk_coefficient"])),
        ("duplicate_key", F.col("__dup")),
    ]
    return _finish(df, rules).select(*surveys.columns, "risk_coefficient", "violations", "accepted")


def check_shifts(shifts: DataFrame, stages: DataFrame, workers: DataFrame) -> DataFrame:
    """Shift insert rules; the key allows one shift per worker per job."""
    df = with_conflicting_key(shifts, list(PRIMARY_KEYS["work_shifts"]), "__dup")
    df = with_match_flag(df, costs.job_keys(stages), JOB_KEY, JOB_KEY, "__job")
    df = with_match_flag(df, workers, ["worker_id"], ["worker_id"], "__worker")
    rules = [
        ("unknown_job", ~F.col("__job")),
        ("unknown_worker", ~F.col("__worker")),
        ("missing_value", any_null(list(shifts.columns))),
        ("duplicate_key", F.col("__dup")),
    ]
    return _finish(df, rules)
