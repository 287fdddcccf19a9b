"""Stored rollups: an hour is replaced whole, other hours stay as they are."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream.sources import parts


def _hour() -> Column:
    return F.coalesce(F.date_format("time_start", "yyyy-MM-dd-HH"), F.lit("none"))


def write_hours(tables: dict[str, DataFrame], spine: DataFrame, root: str) -> None:
    """Replace the hours of ``spine`` in some rollups; those without rows are empty from now on."""
    hours = parts.parts_of(spine, _hour())
    for name, df in tables.items():
        parts.write_parts(df, root, name, _hour(), ["time_start"], hours)


def read_hours(spark: SparkSession, root: str, table: str, hours: DataFrame | None = None) -> DataFrame:
    """Current rows of a rollup, or of the ``hours`` (time_start) alone, whose files are the only ones opened."""
    return parts.read_parts(spark, root, table, None if hours is None else parts.parts_of(hours, _hour()))
