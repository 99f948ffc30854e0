"""Workforce: manager and foreman capacity, overtime and project headcounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from girder.functions import rank_by

CONTRACT_KEY = ["worker_id", "max_annual_hours", "day_off", "hourly_wage"]
SECONDS_PER_HOUR = 3600


def allowed_team(experience_years: Column) -> Column:
    """People that a leader may lead: half the years of experience, rounded."""
    return F.round(experience_years / F.lit(2), 0).cast("int")


def _capacity(workers: DataFrame, role: str, as_of: Column, out: str) -> DataFrame:
    """One row per contract; of several recorded hiring dates the earliest counts."""
    staff = workers.where(F.col("role") == role).groupBy(*CONTRACT_KEY).agg(F.min("hired_on").alias("hired_on"))
    experience = (F.year(as_of) - F.year("hired_on")).cast("int")
    rated = staff.withColumn("experience_years", experience).withColumn(out, allowed_team(F.col("experience_years")))
    return rated.select(*CONTRACT_KEY, "experience_years", out)


def manager_capacity(workers: DataFrame, as_of: Column) -> DataFrame:
    """Experience (calendar years since hiring) and foremen a manager may lead (half, rounded)."""
    return _capacity(workers, "manager", as_of, "max_foremen")


def foreman_capacity(workers: DataFrame, as_of: Column) -> DataFrame:
    """Experience and labourers a foreman may lead."""
    return _capacity(workers, "foreman", as_of, "max_labourers")


def shift_hours(start: str = "start_time", end: str = "end_time") -> Column:
    """Whole clock hours between start and end; minutes are ignored."""
    return (F.floor(F.col(end) / SECONDS_PER_HOUR) - F.floor(F.col(start) / SECONDS_PER_HOUR)).cast("long")


def _overtime(shifts: DataFrame, workers: DataFrame, by: list[str]) -> DataFrame:
    totals = shifts.groupBy("worker_id", *by).agg(F.sum(shift_hours()).alias("hours"))
    caps = workers.groupBy("worker_id").agg(F.max("max_annual_hours").alias("cap"))
    joined = totals.join(caps, "worker_id")
    return joined.withColumn("overtime_hours", F.greatest(F.col("hours") - F.col("cap"), F.lit(0)).cast("long"))


def overtime_rank(shifts: DataFrame, workers: DataFrame) -> DataFrame:
    """All-time hours over the annual cap per worker, dense-ranked from most overtime."""
    ranked = rank_by(_overtime(shifts, workers, []), ["-overtime_hours"], out="rank", dense=True)
    return ranked.select("worker_id", "overtime_hours", F.col("rank").cast("int").alias("rank"))


def overtime_rank_by_year(shifts: DataFrame, workers: DataFrame) -> DataFrame:
    """Hours over the annual cap per worker and calendar year, dense-ranked within the year."""
    yearly = shifts.withColumn("year", F.year("shift_date").cast("int"))
    ranked = rank_by(
        _overtime(yearly, workers, ["year"]), ["-overtime_hours"], out="rank", dense=True, within=["year"]
    )
    return ranked.select("worker_id", "year", "overtime_hours", F.col("rank").cast("int").alias("rank"))


def project_headcount_rank(projects: DataFrame, shifts: DataFrame, buildings: DataFrame) -> DataFrame:
    """Distinct workers per area and project, ranked within the area, most first."""
    matched = shifts.join(projects.select("building_id", "project_code").distinct(), ["building_id", "project_code"], "left_semi")
    located = matched.join(buildings.select("building_id", "area_id"), "building_id")
    crews = located.select("area_id", "project_code", "worker_id").distinct()
    counts = crews.groupBy("area_id", "project_code").agg(F.count("worker_id").alias("n_workers"))
    ranked = rank_by(counts, ["-n_workers"], out="rank", within=["area_id"])
    return ranked.select("area_id", "project_code", "n_workers", F.col("rank").cast("int").alias("rank"))


def shift_conflicts(shifts: DataFrame, workers: DataFrame) -> DataFrame:
    """Days on which a worker has overlapping shifts or works on the weekly day off.

    Shifts are never paired. Two shifts of a day don't overlap if one ends
    before the other starts or just then, so the pairs that do are all pairs
    less, for every start, the shifts that have ended by then. Starts and ends
    are counted per second first, which bounds what a day's window holds.
    ``n_shifts`` counts all different shifts of the day, also those that don't
    end after their start and so overlap none.
    """
    day = ["worker_id", "shift_date"]
    lasts = F.col("end_time") > F.col("start_time")
    event = lambda time, starts, ends, n: F.struct(time.alias("time"), F.lit(starts).alias("starts"), F.lit(ends).alias("ends"), F.lit(n).alias("n"))
    begin, end, none = event(F.col("start_time"), 1, 0, 1), event(F.col("end_time"), 0, 1, 0), event(F.col("start_time"), 0, 0, 1)
    events = shifts.distinct().select(*day, F.explode(F.when(lasts, F.array(begin, end)).otherwise(F.array(none))).alias("e")).select(*day, "e.*")
    counted = events.groupBy(*day, "time").agg(*[F.sum(c).alias(c) for c in ("starts", "ends", "n")])
    ended = F.sum("ends").over(Window.partitionBy(*day).orderBy("time"))
    days = counted.withColumn("apart", F.col("starts") * ended).groupBy(*day).agg(F.sum("n").alias("n_shifts"), F.sum("starts").alias("m"), F.sum("apart").alias("apart"))
    days = days.withColumn("n_overlaps", F.floor(F.col("m") * (F.col("m") - 1) / 2) - F.col("apart"))

    free = workers.select("worker_id", F.lower(F.trim("day_off")).alias("weekday")).distinct().withColumn("off", F.lit(True))
    found = days.withColumn("weekday", F.lower(F.date_format("shift_date", "EEEE"))).join(free, ["worker_id", "weekday"], "left")
    on_day_off = F.coalesce("off", F.lit(False))
    return found.where((F.col("n_overlaps") > 0) | on_day_off).select(*day, "n_shifts", "n_overlaps", on_day_off.alias("on_day_off"))


def supervision_check(workers: DataFrame, projects: DataFrame, shifts: DataFrame) -> DataFrame:
    """Teams led in each year against the largest team that the leader's experience allowed then.

    A manager leads the foremen with a shift on the manager's projects, a foreman
    the labourers with a shift on the same jobs, each within the year.
    """
    project, job = ["building_id", "project_code"], ["building_id", "project_code", "stage_id", "job_id"]
    hired = lambda role, name: workers.where(F.col("role") == role).groupBy(F.col("worker_id").alias(name)).agg(F.min("hired_on").alias("hired_on"))
    worked = shifts.where("shift_date IS NOT NULL").select(*job, F.col("worker_id").alias("member"), F.year("shift_date").alias("year")).distinct()
    foremen = worked.join(hired("foreman", "member").drop("hired_on"), "member", "left_semi")
    labourers = worked.join(hired("labourer", "member").drop("hired_on"), "member", "left_semi")

    led_projects = projects.select(*project, F.col("manager_id").alias("leader")).distinct().join(hired("manager", "leader"), "leader")
    manager_teams = led_projects.join(foremen.select(*project, "member", "year").distinct(), project).withColumn("role", F.lit("manager"))
    led_jobs = foremen.withColumnRenamed("member", "leader").join(hired("foreman", "leader"), "leader")
    foreman_teams = led_jobs.join(labourers, [*job, "year"]).withColumn("role", F.lit("foreman"))

    columns = ["leader", "role", "year", "member", "hired_on"]
    members = manager_teams.select(*columns).union(foreman_teams.select(*columns)).where("leader != member").distinct()
    teams = members.groupBy("leader", "role", "year").agg(F.count(F.lit(1)).alias("team_size"), F.min("hired_on").alias("hired_on"))
    rated = teams.withColumn("max_team", allowed_team(F.col("year") - F.year("hired_on")))
    return rated.select(F.col("leader").alias("worker_id"), "role", "year", "team_size", "max_team", (F.col("team_size") > F.col("max_team")).alias("over_limit"))
