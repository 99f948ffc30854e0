"""Risk jobs: hazard shares and ranks, risk coefficients, area totals and their change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from girder.operators import health, readings, risk
from girder.sources.store import Store
from girder.sources.tables import Tables


def hazard_probability(spark: SparkSession, root: str) -> DataFrame:
    """Each hazard's share of the impacts in an area."""
    t = Tables(spark, root)
    return risk.hazard_probability(t.hazard_impacts, t.buildings)


def sensor_hazard_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Hazards and probabilities of the areas each sensor has reported from."""
    t = Tables(spark, root)
    probability = risk.hazard_probability(t.hazard_impacts, t.buildings)
    return risk.sensor_hazard_exposure(t.sensor_readings, t.buildings, t.areas, probability)


def current_risk(spark: SparkSession, root: str) -> DataFrame:
    """Current risk coefficient per surveyed hazard and area."""
    t = Tables(spark, root)
    return risk.current_risk(t.risk_surveys, t.hazard_impacts, t.buildings)


def historical_risk(spark: SparkSession, root: str) -> DataFrame:
    """Risk coefficient of each history survey from later impacts."""
    t = Tables(spark, root)
    return risk.historical_risk(t.risk_surveys, t.hazard_impacts, t.buildings)


def _area_totals(t: Tables) -> DataFrame:
    return risk.area_total_risk(t.areas, risk.current_risk(t.risk_surveys, t.hazard_impacts, t.buildings))


def area_risk_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh every area's total risk and store the updated areas table."""
    return Store(spark).write_snapshot(_area_totals(Tables(spark, root)), "areas")


def area_risk_change(spark: SparkSession, root: str) -> DataFrame:
    """Change of each area's total risk against last month's historical mean."""
    t = Tables(spark, root)
    historical = risk.historical_risk(t.risk_surveys, t.hazard_impacts, t.buildings)
    return risk.area_risk_change(_area_totals(t), t.risk_surveys, historical)


def hazard_rank_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Hazards ranked within each area by impact count."""
    t = Tables(spark, root)
    return risk.hazard_rank_by_area(t.hazard_impacts, t.buildings, t.areas)


def hazard_event_effect(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Sensor values before and after each hazard event, in the buildings that it hit."""
    t = Tables(spark, root)
    return risk.hazard_event_effect(t.hazard_impacts, t.buildings, readings.reading_union(t.sensor_readings), days)


def area_damage_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Badly damaged buildings per area, weighted by the probability of each hazard there."""
    t = Tables(spark, root)
    probability = risk.hazard_probability(t.hazard_impacts, t.buildings)
    return risk.area_damage_exposure(health.health_margins(t.sensor_readings), t.buildings, probability)


def hazard_damage_model(spark: SparkSession, root: str) -> DataFrame:
    """How a hazard's level and distance bear on the values measured on the day it hits."""
    t = Tables(spark, root)
    return risk.hazard_damage_model(t.hazard_impacts, readings.reading_union(t.sensor_readings))
