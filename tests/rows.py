"""Building small DataFrames under the declared table schemas."""

from __future__ import annotations

import datetime as dt

from girder.sources.schemas import SCHEMAS


def table(spark, name, rows):
    """``rows`` are dicts; columns not given are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def reading(serial, building, day, value, kind="gyroscope", alarm=True, estimated=False, floor=0, room=1, received=None, repair="roof repair"):
    return {
        "serial": serial,
        "sensor_kind": kind,
        "building_id": building,
        "floor_id": floor,
        "room_id": room,
        "event_date": d(day),
        "is_estimated": estimated,
        "is_alarm": alarm,
        "repair_type": repair,
        "value": value,
        "received_at": ts(received or f"{day}T12:00:00"),
    }
