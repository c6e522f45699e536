"""Publishing the dashboards' tables and checking the keys that connect them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import lookups
from ..session import fresh_store, pin_utc
from ..sources.tables import YardTables
from . import reports

# from_table, its key, to_table, its key
RELATIONSHIPS = [
    ("movement", "date_key", "date", "date_key"),
    ("stay", "arrival_date_key", "date", "date_key"),
    ("machine_hour", "date_key", "date", "date_key"),
    ("delivery", "departed_date_key", "date", "date_key"),
    ("exception", "date_key", "date", "date_key"),
    ("movement", "location_id", "location", "location_id"),
    ("inventory", "location_id", "location", "location_id"),
    ("stay", "location_id", "location", "location_id"),
    ("machine", "location_id", "location", "location_id"),
    ("exception", "location_id", "location", "location_id"),
    ("inventory", "product_id", "product", "product_id"),
    ("machine_hour", "machine_id", "machine", "machine_id"),
    ("ping", "delivery_id", "delivery", "delivery_id"),
]


def key_matches(tables: dict[str, DataFrame], from_table: str, key: str, to_table: str,
                to_key: str) -> DataFrame:
    """One row: the rows of from_table, those without a key and those whose key to_table lacks.

    Rows are counted by key before the join, so a key that many rows share is one row in it.
    """
    n = tables[from_table].groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    known = tables[to_table].select(F.col(to_key).alias("key")).distinct().withColumn("known", F.lit(True))

    def total(condition=F.lit(True)):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")

    absent = F.col("key").isNotNull() & F.col("known").isNull()
    return n.join(known, "key", "left").agg(
        total().alias("from_rows"), total(F.col("key").isNull()).alias("null_keys"),
        total(absent).alias("unmatched")).select(
            F.lit(from_table).alias("from_table"), F.lit(to_table).alias("to_table"), "*")


def model_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The eleven tables of the dashboards, by name."""
    pin_utc(spark)
    t = YardTables(spark, root)
    return {
        "date": reports.calendar_dim(spark, root),
        "location": t.locations,
        "product": t.products,
        "machine": t.machines,
        "movement": reports.fact_daily_movement(spark, root),
        "inventory": reports.current_inventory(spark, root),
        "stay": reports.location_stays(spark, root),
        "machine_hour": reports.machine_hourly(spark, root),
        "delivery": reports.deliveries_view(spark, root),
        "ping": reports.gps_ping_ingest(spark, root),
        "exception": lookups.scan_exceptions_view(t.scan_exceptions),
    }


def publish(spark: SparkSession, tables: dict[str, DataFrame], store: str) -> dict[str, DataFrame]:
    """Writes the tables under ``store`` and returns them as published."""
    for name, table in tables.items():
        table.write.parquet(f"{store}/{name}")
    return {name: spark.read.parquet(f"{store}/{name}") for name in tables}


def star_schema_publish(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Writes the eleven tables of the dashboards under ``store``; one row per relationship."""
    tables = publish(spark, model_tables(spark, root), store or fresh_store(spark, "star-schema"))
    return reduce(DataFrame.unionByName, [key_matches(tables, *r) for r in RELATIONSHIPS])
