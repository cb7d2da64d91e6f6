"""footfall: Spark jobs for hourly pedestrian counts.

The library turns two raw feeds -- hourly counts per street sensor and the
sensor register -- into staged, cleaned tables and the summaries built from
them: busiest locations per weekday or month, decline and growth around
movement-restriction periods, hour-of-day traffic profiles, data-quality
reports, gap and outage detection, rolling totals and streaming ingestion.

Every operator is a function from DataFrames to a DataFrame, declared with
the DataFrame API so that Catalyst prunes columns, pushes filters into the
Parquet scan and plans partial (map-side) aggregation before each shuffle.
"""

__version__ = "0.1.0"
