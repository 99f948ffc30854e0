"""Scans and sinks: declared-schema table reads and the result store."""

from girder.sources.schemas import PRIMARY_KEYS, SCHEMAS, TABLES
from girder.sources.tables import Tables, read_table

__all__ = ["PRIMARY_KEYS", "SCHEMAS", "TABLES", "Tables", "read_table"]
