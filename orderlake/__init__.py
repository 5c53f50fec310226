"""orderlake: a Spark engine for geolocated order events.

Order messages and bulk JSON Lines exports are judged against a declared
order schema, landed in a Parquet bronze layer (rejects go to a quarantine
table), de-duplicated into silver, and summarised into gold tables.  Service
areas arrive as WKB polygons and drive containment, zone assignment and
reproducible synthetic order generation.  Every transform takes and returns
DataFrames; batch and Structured Streaming share the same transforms.
"""

__version__ = "0.1.0"
