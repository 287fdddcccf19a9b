"""Append-only table storage in batches.

Jobs never delete earlier output.  What a batch adds to its tables lies under
``batch_id=``/``attempt=``, and counts once the attempt is recorded as complete,
after its last file is in place.  Readers keep one attempt per batch, so a
replayed batch never counts twice.  Each folder is written by one Spark job commit.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_run_id() -> str:
    """Sortable id of one run: UTC time to the microsecond, then a random tag."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def read_if_any(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet rows below ``path``, or None where nothing has been written yet."""
    reader = spark.read.option("basePath", path)
    try:
        return (reader.schema(schema) if schema else reader).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def write_batch(df: DataFrame, root: str, table: str, batch_id: int, attempt: str,
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows of ``table`` (see ``commit_batch``, ``read_batches``)."""
    path = f"{root.rstrip('/')}/{table}/batch_id={batch_id}/attempt={attempt}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def commit_batch(spark: SparkSession, root: str, batch_id: int, attempt: str, offsets: dict[int, int] | None = None,
                 last_id: int | None = None) -> None:
    """Record that every table of ``attempt`` of ``batch_id`` is fully written, and how far the log has come with it.

    Readers only see committed attempts, so an attempt that failed half way
    through its writes is ignored and its batch's replay takes its place.
    """
    marker = spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"), F.lit(json.dumps(offsets or {})).alias("offsets"),
                                   F.lit(last_id).cast("long").alias("last_id"))
    marker.coalesce(1).write.mode("errorifexists").parquet(
        f"{root.rstrip('/')}/_commits/batch_id={batch_id}/attempt={attempt}")


def committed(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed attempt of each batch: one small row per batch."""
    marks = read_if_any(spark, f"{root.rstrip('/')}/_commits", "batch_id int, attempt string")
    marks = spark.createDataFrame([], "batch_id int, attempt string") if marks is None else marks
    return marks.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))


def read_batches(spark: SparkSession, root: str, table: str, commits: str | None = None,
                 after: int | None = None, schema: str | None = None) -> DataFrame:
    """All committed micro-batches of ``table``, one attempt per batch.

    ``commits`` names the folder whose ``_commits`` apply (default ``root``);
    ``after`` keeps only batches with a larger id (those not yet compacted).
    With ``schema``, that of its rows, a table may also have none yet.
    """
    base = f"{root.rstrip('/')}/{table}"
    if schema:
        schema = f"{schema}, batch_id int, attempt string"
        df = read_if_any(spark, base, schema)
        df = spark.createDataFrame([], schema) if df is None else df
    else:
        df = spark.read.option("basePath", base).parquet(base)
    if after is not None:
        df = df.where(F.col("batch_id") > after)  # prunes the batch_id partitions
    return df.join(committed(spark, commits or root), ["batch_id", "attempt"], "left_semi").drop("attempt")


def write_compaction(df: DataFrame, root: str, table: str, upto: int) -> None:
    """Store the combined state of ``table`` over batches ``<= upto``."""
    path = f"{root.rstrip('/')}/_compacted/{table}/upto={upto}/run={new_run_id()}"
    df.write.mode("errorifexists").parquet(path)


def latest_compaction(spark: SparkSession, root: str, table: str):
    """``(rows, upto)`` of the newest compaction of ``table``, or ``(None, None)``.

    Only the folder names are read to find ``upto``: one small value.
    """
    marks = read_if_any(spark, f"{root.rstrip('/')}/_compacted/{table}")
    if marks is None:
        return None, None
    upto = marks.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, None
    rows = marks.where(F.col("upto") == upto)
    newest = rows.agg(F.max("run")).first()[0]
    return rows.where(F.col("run") == newest).drop("upto", "run"), upto


__all__ = ["new_run_id", "read_if_any", "write_batch", "commit_batch", "committed", "read_batches"]
