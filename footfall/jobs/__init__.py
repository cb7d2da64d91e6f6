"""Runnable jobs: each takes a SparkSession and the folder of raw tables.

A job reads ``hourly_counts.parquet``, ``sensor_locations.parquet`` and the
other raw tables from that folder, does its work on Spark and returns the
result as a DataFrame.  Jobs that stage tables write them below the
session's staging root (see :mod:`footfall.session`).
"""
