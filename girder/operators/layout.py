"""Building layout: floors, rooms and their openings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from girder.functions.components import connected_components
from girder.sources.intermediate import numbered

ROOM_KEY = ["building_id", "floor_id", "room_id"]


def floors(rooms: DataFrame) -> DataFrame:
    """Floors are the distinct (building, floor) pairs of the surveyed rooms."""
    return rooms.select("building_id", "floor_id").distinct()


def avg_floors_by_safety(buildings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Mean floor count of buildings with floors, per safety level (NULL level first)."""
    per_building = floors(rooms).groupBy("building_id").agg(F.count(F.lit(1)).alias("n_floors"))
    joined = per_building.join(buildings.select("building_id", "safety_level"), "building_id")
    return (
        joined.groupBy("safety_level")
        .agg(F.avg("n_floors").alias("avg_floors"))
        .orderBy(F.col("safety_level").asc_nulls_first())
    )


def openings(rooms: DataFrame) -> DataFrame:
    """One row per door or window, with its owner room's key and dimensions (``room_*``)."""
    exploded = rooms.select(
        *ROOM_KEY,
        F.col("length").alias("room_length"),
        F.col("width").alias("room_width"),
        F.col("min_height").alias("room_min_height"),
        F.col("max_height").alias("room_max_height"),
        F.explode("openings").alias("o"),
    )
    fields = ["kind", "opening_id", "to_building_id", "to_floor_id", "to_room_id", "height", "width", "distance", "orientation", "door_type"]
    return exploded.select(
        *ROOM_KEY, "room_length", "room_width", "room_min_height", "room_max_height", *[F.col(f"o.{f}").alias(f) for f in fields]
    )


def reachable_rooms(rooms: DataFrame) -> DataFrame:
    """Rooms with the group that doors connect them to, in either direction.

    One row per room: ``group_id`` is the smallest room_id of the group,
    ``n_rooms`` its size, and ``n_groups`` the number of groups in the room's
    building. A door to an unknown or unnamed room connects nothing.
    """
    places = numbered(rooms.select(*ROOM_KEY).distinct(), "place")
    doors = openings(rooms).where("kind = 'door'").select(*ROOM_KEY, "to_building_id", "to_floor_id", "to_room_id").distinct()
    ends = places.select(F.col("place").alias("end"), *[F.col(c).alias(f"to_{c}") for c in ROOM_KEY])
    links = doors.join(places, ROOM_KEY).join(ends, [f"to_{c}" for c in ROOM_KEY]).select("place", "end")
    groups = connected_components(links).select(F.col("node").alias("place"), "low")
    grouped = places.join(groups, "place", "left").select(*ROOM_KEY, F.coalesce("low", "place").alias("group"))
    sizes = grouped.groupBy("group").agg(F.min("room_id").alias("group_id"), F.count(F.lit(1)).alias("n_rooms"))
    buildings = grouped.select("building_id", "group").distinct().groupBy(F.col("building_id").alias("b")).agg(F.count(F.lit(1)).alias("n_groups"))
    joined = grouped.join(sizes, "group").join(buildings, F.col("building_id").eqNullSafe(F.col("b")))
    return joined.select(*ROOM_KEY, "group_id", "n_rooms", "n_groups")
