"""aidmart: relief-operations analytics on Spark.

Reads raw field feeds and a star-schema warehouse of aid deliveries, funding and
health visits; flags and scores data quality, loads typed facts, keeps versioned
beneficiary history, and answers ranking, trend, cost, delay, funding and
health-outcome questions under a per-country row filter.

Every job is a DataFrame plan: functions take DataFrames (or a folder of Parquet
tables, in :mod:`aidmart.jobs`) and return DataFrames, so Catalyst can prune,
push down and pick join strategies.
"""

__version__ = "0.1.0"
