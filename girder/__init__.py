"""girder: construction and building-monitoring analytics on Apache Spark.

Every job is a DataFrame transformation: cost roll-ups for projects, stages
and jobs; workforce and hazard rankings; natural-hazard risk per area;
building health, repair advice and damage forecasts from sensor alarms; and
bulk data-quality rules for batch and streaming ingestion.
"""

__version__ = "0.1.0"
