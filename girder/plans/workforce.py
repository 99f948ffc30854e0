"""Workforce and layout jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from girder.operators import layout, workforce
from girder.sources.tables import Tables

AS_OF_SETTING = "spark.girder.as_of"


def as_of_date(spark: SparkSession) -> Column:
    """The reference date for experience: the ``spark.girder.as_of`` setting, else today."""
    configured = spark.conf.get(AS_OF_SETTING, None)
    return F.lit(configured).cast("date") if configured else F.current_date()


def manager_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Experience and maximum foremen per site manager."""
    return workforce.manager_capacity(Tables(spark, root).workers, as_of_date(spark))


def foreman_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Experience and maximum labourers per foreman."""
    return workforce.foreman_capacity(Tables(spark, root).workers, as_of_date(spark))


def overtime_rank(spark: SparkSession, root: str) -> DataFrame:
    """Overtime per worker over all shifts, ranked."""
    t = Tables(spark, root)
    return workforce.overtime_rank(t.work_shifts, t.workers)


def overtime_rank_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Overtime per worker and year, ranked within the year."""
    t = Tables(spark, root)
    return workforce.overtime_rank_by_year(t.work_shifts, t.workers)


def project_headcount_rank(spark: SparkSession, root: str) -> DataFrame:
    """Projects ranked within each area by distinct workers."""
    t = Tables(spark, root)
    return workforce.project_headcount_rank(t.projects, t.work_shifts, t.buildings)


def avg_floors_by_safety(spark: SparkSession, root: str) -> DataFrame:
    """Average floors per building for each safety level."""
    t = Tables(spark, root)
    return layout.avg_floors_by_safety(t.buildings, t.rooms)


def shift_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Workers booked on overlapping shifts or on their day off."""
    t = Tables(spark, root)
    return workforce.shift_conflicts(t.work_shifts, t.workers)


def supervision_check(spark: SparkSession, root: str) -> DataFrame:
    """Teams that managers and foremen led each year against the largest one allowed."""
    t = Tables(spark, root)
    return workforce.supervision_check(t.workers, t.projects, t.work_shifts)
