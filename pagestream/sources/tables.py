"""Stored tables, read by name from a folder of Parquet tables.

Scans select only the columns a job needs so Parquet reads just those, and
filters written on top of the scan reach it as pushed-down predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagestream.session import use_utc

# Tables a deployment keeps, one Parquet table (file or folder) each.
TABLES = ["feed_captures", "raw_events", "clean_events", "page_log", "known_pages",
          "known_users", "user_day_tallies", "domain_firsts", "domain_tallies"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` under ``root``, optionally only ``columns``."""
    use_utc(spark)
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_log(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The event log (``page_log``): one row per appended event, ``id`` in arrival order."""
    return read_table(spark, root, "page_log", columns)
