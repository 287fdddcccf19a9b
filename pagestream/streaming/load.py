"""The loading stream: clean topic -> event log, six keyed tables, quarantine.

Each micro-batch is parsed and validated once (persisted), then:

* accepted events are appended to the log, partitioned by ``event_date``;
* rejected messages go to the quarantine with their reason;
* each keyed and counter table receives the batch's partial aggregate
  (last/first write per key with its arrival key, or a count);
* a one-row report records the batch's message, accepted and rejected counts.

Every write lands in ``<table>/batch_id=N/attempt=A``, and a commit record
is written once all tables of the attempt are in place.  A batch that Spark
replays after a failure writes a new attempt; readers keep the newest
committed attempt per batch, so every message counts once however often its
batch ran, and a half-written attempt is never read.
Readers merge the partials with the same ``max_by``/``min_by``/``sum`` the
batch jobs use, so the tables do not depend on how the stream was batched.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (BooleanType, DateType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from pagestream.operators import ingest
from pagestream.operators.keyed import arrival
from pagestream.schemas import ARRIVAL_ORDER, EVENT_COLUMNS, MESSAGE_KEY
from pagestream.sources import snapshots
from pagestream.streaming.common import with_trigger

log = logging.getLogger(__name__)

# Columns of the loaded log, for reading a log that has no rows yet.
LOADED_LOG_SCHEMA = StructType([
    StructField("msg_time", TimestampType()), StructField("msg_partition", IntegerType()),
    StructField("msg_offset", LongType()), StructField("domain", StringType()),
    StructField("created_at", TimestampType()), StructField("event_date", DateType()),
    StructField("page_id", LongType()), StructField("page_title", StringType()),
    StructField("user_id", LongType()), StructField("user_name", StringType()),
    StructField("comment", StringType()), StructField("user_is_bot", BooleanType()),
])

TABLES = ["pages_by_user", "pages_by_id", "domains_created", "domain_page_counts",
          "user_page_counts_by_date", "users"]


def batch_partials(events: DataFrame) -> dict[str, DataFrame]:
    """Per-batch partial aggregates of the six tables, each with its arrival key."""
    seq = arrival(ARRIVAL_ORDER)
    ev = events.withColumn("seq", seq)
    return {
        "pages_by_user": ev.groupBy("user_id", "page_id").agg(
            F.max("seq").alias("seq"), F.max_by("created_at", "seq").alias("dt")),
        "pages_by_id": ev.groupBy("page_id").agg(
            F.max("seq").alias("seq"),
            F.max_by(F.struct("page_title", "domain", F.col("created_at").alias("dt")), "seq").alias("w")),
        "domains_created": ev.groupBy("domain").agg(
            F.min("seq").alias("seq"), F.min_by("created_at", "seq").alias("created_at")),
        "domain_page_counts": ev.groupBy("domain").agg(F.count(F.lit(1)).alias("page_count")),
        "user_page_counts_by_date": ev.groupBy(F.col("event_date").alias("dt"), "user_id")
        .agg(F.count(F.lit(1)).alias("page_count")),
        "users": ev.groupBy("user_id").agg(
            F.max("seq").alias("seq"), F.max_by("user_name", "seq").alias("user_name")),
    }


def combine_partials(name: str, parts: DataFrame) -> DataFrame:
    """Combine partials (of any batches, or earlier combinations) into one partial per key.

    The combination is associative, so compacted state plus newer batches
    gives the same table as all batches at once.
    """
    if name == "pages_by_user":
        return parts.groupBy("user_id", "page_id").agg(F.max("seq").alias("seq"), F.max_by("dt", "seq").alias("dt"))
    if name == "pages_by_id":
        return parts.groupBy("page_id").agg(F.max("seq").alias("seq"), F.max_by("w", "seq").alias("w"))
    if name == "domains_created":
        return parts.groupBy("domain").agg(F.min("seq").alias("seq"),
                                           F.min_by("created_at", "seq").alias("created_at"))
    if name == "domain_page_counts":
        return parts.groupBy("domain").agg(F.sum("page_count").cast("long").alias("page_count"))
    if name == "user_page_counts_by_date":
        return parts.groupBy("dt", "user_id").agg(F.sum("page_count").cast("long").alias("page_count"))
    if name == "users":
        return parts.groupBy("user_id").agg(F.max("seq").alias("seq"), F.max_by("user_name", "seq").alias("user_name"))
    raise KeyError(name)


def merge_partials(name: str, parts: DataFrame) -> DataFrame:
    """The current table from partials: combined, then projected to its columns."""
    combined = combine_partials(name, parts)
    if name == "pages_by_id":
        return combined.select("page_id", "w.page_title", "w.domain", "w.dt")
    return combined.drop("seq")


def materialize_batch(batch: DataFrame, batch_id: int, out_root: str) -> dict[str, int]:
    """Apply one micro-batch of clean-topic messages to the log and the tables."""
    attempt = snapshots.new_run_id()
    classified = ingest.classify_clean(batch, keep=ARRIVAL_ORDER).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        events = ingest.accepted_events(classified, keep=ARRIVAL_ORDER)
        snapshots.write_batch(events, out_root, "log", batch_id, attempt, partition_by=["event_date"])
        snapshots.write_batch(ingest.rejected_messages(classified, keep=ARRIVAL_ORDER),
                              out_root, "rejects", batch_id, attempt)
        for table, part in batch_partials(events).items():
            snapshots.write_batch(part, out_root, table, batch_id, attempt)
        report = classified.agg(F.count(F.lit(1)).alias("messages"),
                                F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
                                F.count(F.col("reason")).alias("rejected"))
        snapshots.write_batch(report, out_root, "batch_reports", batch_id, attempt)
        snapshots.commit_batch(batch.sparkSession, out_root, batch_id, attempt)
        row = report.first()
        counts = {"messages": row["messages"], "accepted": row["accepted"], "rejected": row["rejected"]}
        log.info("batch %s: %s", batch_id, counts)
        return counts
    finally:
        classified.unpersist()


def start_load_stream(clean: DataFrame, out_root: str, checkpoint: str, *,
                      trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start the loading stream over a streaming DataFrame of clean-topic messages."""
    writer = (clean.writeStream
              .foreachBatch(lambda df, batch_id: materialize_batch(df, batch_id, out_root))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


# ---------------------------------------------------------------- readers

def _log_slices(spark: SparkSession, out_root: str) -> tuple[DataFrame | None, int | None]:
    """Compacted log slices (newest run of each) and the last batch they cover."""
    rows = snapshots.read_if_any(spark, f"{out_root.rstrip('/')}/_compacted/log")
    if rows is None:
        return None, None
    newest = rows.select("upto", "run").distinct().groupBy("upto").agg(F.max("run").alias("run"))
    upto = rows.agg(F.max("upto")).first()[0]
    return rows.join(newest, ["upto", "run"], "left_semi").drop("upto", "run"), upto


def read_loaded_log(spark: SparkSession, out_root: str) -> DataFrame:
    """The appended log: one row per accepted message, once per message.

    Compacted slices plus the committed batches after the last of them.
    """
    compacted, upto = _log_slices(spark, out_root)
    try:
        newer = snapshots.read_batches(spark, out_root, "log", after=upto).select(*ARRIVAL_ORDER, *EVENT_COLUMNS)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        # No batch has accepted an event yet: there are no data files to read.
        newer = spark.createDataFrame([], LOADED_LOG_SCHEMA)
    if compacted is None:
        return newer
    return compacted.select(*ARRIVAL_ORDER, *EVENT_COLUMNS).unionByName(newer)


#: A compacted slice has up to so many files of one day, each written by a task of its own.
LOG_FILES_PER_DAY = 32


def compact_log(spark: SparkSession, out_root: str, upto: int) -> None:
    """Rewrite the log batches after the last compaction and up to ``upto`` as one
    slice partitioned by ``event_date``: fewer, larger files for date-range scans."""
    _, done = _log_slices(spark, out_root)
    if done is not None and done >= upto:
        return
    rows = (snapshots.read_batches(spark, out_root, "log", after=done)
            .where(F.col("batch_id") <= upto).drop("batch_id"))
    path = f"{out_root.rstrip('/')}/_compacted/log/upto={upto}/run={snapshots.new_run_id()}"
    part = F.pmod(F.xxhash64(*MESSAGE_KEY), F.lit(LOG_FILES_PER_DAY))
    rows.repartition("event_date", part).write.mode("errorifexists").partitionBy("event_date").parquet(path)


def _current_partials(spark: SparkSession, out_root: str, name: str) -> tuple[DataFrame, int | None]:
    compacted, upto = snapshots.latest_compaction(spark, out_root, name)
    newer = snapshots.read_batches(spark, out_root, name, after=upto).drop("batch_id")
    return (newer if compacted is None else compacted.unionByName(newer)), upto


def read_loaded_table(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """One of the six tables: the newest compaction plus the batches after it."""
    parts, _ = _current_partials(spark, out_root, name)
    return merge_partials(name, parts)


def compact_tables(spark: SparkSession, out_root: str, upto: int) -> None:
    """Fold all committed batches ``<= upto`` of the six tables into one compaction each,
    and the log's new batches into a date-partitioned slice.

    Run it now and then (outside the stream, or from a batch job); later
    reads then merge one compacted table plus the few newer batches.  ``upto`` may
    not lie beyond the last committed batch, as batches that follow would be skipped.
    """
    last = snapshots.read_batches(spark, out_root, "batch_reports").agg(F.max("batch_id")).first()[0]
    if last is None or upto > last:
        raise ValueError(f"batch {upto} is not committed yet; the last one is {last}")
    for name in TABLES:
        compacted, done = snapshots.latest_compaction(spark, out_root, name)
        if done is not None and done >= upto:
            continue
        newer = (snapshots.read_batches(spark, out_root, name, after=done)
                 .where(F.col("batch_id") <= upto).drop("batch_id"))
        parts = newer if compacted is None else compacted.unionByName(newer)
        snapshots.write_compaction(combine_partials(name, parts), out_root, name, upto)
    compact_log(spark, out_root, upto)


def read_rejects(spark: SparkSession, out_root: str) -> DataFrame:
    return snapshots.read_batches(spark, out_root, "rejects").select(*MESSAGE_KEY, "reason", "raw")


def read_batch_reports(spark: SparkSession, out_root: str) -> DataFrame:
    return snapshots.read_batches(spark, out_root, "batch_reports").select(
        "batch_id", "messages", "accepted", "rejected")
