"""yardsight: Spark-native analytics for yard and asset-movement data.

Inputs are an append-only scan log, truck GPS pings, machine telemetry,
raw scanner commands and a few fixed reference tables.  Every job is a
DataFrame plan: typed parquet scans, joins against dimension tables,
shuffled aggregations, windows and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
