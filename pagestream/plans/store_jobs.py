"""Jobs that persist their results: rollup refresh and backfill, table rebuilds,
merged tables and the raw-topic ingest.

Each job writes below ``out_root`` (by default a fresh folder under the
session's checkpoint dir) and returns what it stored, read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream.operators import ingest, keyed, reports, rollups, sse
from pagestream.plans import merge_jobs
from pagestream.plans.log_jobs import AS_OF
from pagestream.schemas import ARRIVAL_ORDER, EVENT_COLUMNS, MESSAGE_KEY
from pagestream.session import work_dir
from pagestream.sources import intake, parts, sinks, snapshots
from pagestream.sources.tables import read_log, read_table
from pagestream.sources.topics import publish

def write_rollups(log: DataFrame, out_root: str, spine: DataFrame | None = None, order: str = "id") -> None:
    """Write the three rollups for the hours of ``spine``, or from the log's first hour to its last, each hour replaced whole.

    One pass over the log counts for all three, and for the summary of each hour that is stored with them.
    """
    groups = rollups.hourly_groups(log).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        spine = reports.log_hour_spine(groups.withColumnRenamed("time_start", "created_at")) if spine is None else spine
        tables = rollups.rollups_of(groups, log, order=order)
        tables[SUMMARY] = groups.groupBy("time_start").agg(F.sum("page_count").alias("events"), F.sum("created_by_bots").alias("bot_events"),
                                                           F.count_distinct("domain").alias("domains"))
        sinks.write_hours(tables, spine, out_root)
    finally:
        groups.unpersist()


#: The stored table with each hour's events, bot events and domains.
SUMMARY = "activity_by_hour"


def refresh_rollups(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                    out_root: str | None = None) -> DataFrame:
    """The hourly job: recompute the six complete hours before the latest one.

    Only the window's rows are scanned (the range filter reaches the Parquet
    scan).  Hours outside the window keep whatever earlier runs stored.
    Returns the stored domain rollup of the window.
    """
    out_root = out_root or work_dir(spark, "rollups")
    log = read_log(spark, data_dir, ["id", "domain", "created_at", "user_id", "user_name",
                                     "page_title", "user_is_bot"])
    window = rollups.trailing_hours(log, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    spine = reports.hour_spine(spark, as_of)
    try:
        write_rollups(window, out_root, spine)
    finally:
        window.unpersist()
    return sinks.read_hours(spark, out_root, "domain_stats_by_hour", spine).select("time_start", "domain", "page_count")


def backfill_rollups(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Compute and store the three rollups for every hour the log covers.

    Returns one summary row per hour: events, bot events, distinct domains
    and the number of ranked users stored for it.
    """
    out_root = out_root or work_dir(spark, "rollups")
    log = read_log(spark, data_dir, ["id", "domain", "created_at", "user_id", "user_name",
                                     "page_title", "user_is_bot"])
    write_rollups(log, out_root)
    ranked = sinks.read_hours(spark, out_root, "top_users_by_hour").groupBy("time_start").agg(F.count(F.lit(1)).alias("ranked_users"))
    return (sinks.read_hours(spark, out_root, SUMMARY).join(ranked, "time_start", "left")
            .select("time_start", "events", "bot_events", "domains", F.coalesce("ranked_users", F.lit(0)).cast("long").alias("ranked_users")))


def rebuild_tables(log: DataFrame, order, day) -> dict[str, DataFrame]:
    """The six keyed and counter tables, computed in full from events."""
    return {
        "pages_by_user": keyed.pages_by_user(log, order),
        "pages_by_id": keyed.pages_by_id(log, order),
        "domains_created": keyed.first_seen_domains(log, order),
        "domain_page_counts": keyed.domain_page_counts(log),
        "user_page_counts_by_date": keyed.user_daily_counts(log, day),
        "users": keyed.latest_user_names(log, order),
    }


def rebuild_tables_from_log(spark: SparkSession, data_dir: str,
                            out_root: str | None = None) -> DataFrame:
    """Rebuild the six tables from the log, each replacing its earlier version whole.

    Returns one row per table with its stored row count.
    """
    out_root = out_root or work_dir(spark, "tables")
    log = read_log(spark, data_dir, ["id", "domain", "created_at", "page_id", "page_title",
                                     "user_id", "user_name"])
    counts = None
    for table, df in rebuild_tables(log, F.col("id"), F.to_date("created_at")).items():
        stored = parts.read_parts(spark, out_root, table, version=parts.write_table(df, out_root, table))
        row = stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def merge_events(table: str, merge: merge_jobs.Merge, events: DataFrame, out_root: str, before: parts.Version | None,
                 start: DataFrame | None, offsets: dict[int, int]) -> parts.Version:
    """Merge new events into a keyed table; only the parts that hold their keys are read and written.

    ``before`` is the version to go on from; where there is none yet, the table begins as ``start``.
    ``offsets`` says how far the topic is merged with these events.
    """
    layout = parts.LAYOUTS[table]
    touched = stored = None
    if before is None:
        stored = start
    else:
        key = F.col("event_date") if layout.by == "dt" else F.col(layout.by)
        touched = parts.parts_of(events, layout.part(key.cast(before.columns[layout.by].dataType)))
        stored = parts.read_parts(events.sparkSession, out_root, table, touched, before)
    return parts.write_parts(merge.apply(stored, events), out_root, table, layout.part(), layout.keys, touched, before, offsets)


def _store(spark: SparkSession, data_dir: str, table: str, out_root: str | None) -> DataFrame:
    """Merge what is new in the topic into the table's current version and store it as the next one.

    The first merge starts from the table in ``data_dir``.  Messages that were merged before change nothing.
    """
    out_root = out_root or work_dir(spark, "tables")
    version = parts.read_version(spark, out_root, table)
    offsets = version.offsets if version else {}
    messages = intake.beyond(read_table(spark, data_dir, "clean_events"), offsets)
    upto = intake.ends(messages)
    if upto or version is None:
        events = ingest.load_clean(intake.up_to(messages, upto), keep=ARRIVAL_ORDER)
        start = None if version else merge_jobs.start_of(spark, data_dir, table)
        version = merge_events(table, merge_jobs.MERGES[table], events, out_root, version, start, offsets | upto)
    return parts.read_parts(spark, out_root, table, version=version)


def store_pages_by_id(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Merge the new stretch into the page table and store it as the current version."""
    return _store(spark, data_dir, "pages_by_id", out_root)


def store_users(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Merge the new stretch into the performer names and store them."""
    return _store(spark, data_dir, "users", out_root)


def store_domain_firsts(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Insert newly seen domains into the first-seen table and store it."""
    return _store(spark, data_dir, "domains_created", out_root)


def store_domain_counts(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Add the new stretch to the per-domain counters and store them."""
    return _store(spark, data_dir, "domain_page_counts", out_root)


def store_user_day_counts(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Add the new stretch to the per-day, per-performer counters and store them."""
    return _store(spark, data_dir, "user_page_counts_by_date", out_root)


def ingest_raw_topic(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Append what is new in the raw topic to the log by date, and quarantine the messages not accepted.

    The topic is parsed once for both.  Returns the whole log, earlier appends included.
    """
    out_root = out_root or work_dir(spark, "ingest")
    intake.append_messages(read_table(spark, data_dir, "raw_events"), out_root, ingest.classify_raw)
    return intake.read_log(spark, out_root).select(*MESSAGE_KEY, *EVENT_COLUMNS)


def publish_captures(spark: SparkSession, data_dir: str, out_root: str | None = None,
                     kafka_servers: str | None = None, topic: str = "input") -> DataFrame:
    """Publish the payloads of landed captures, each capture once.

    With Kafka the payloads go to ``topic`` (unkeyed, ``acks=all``) and the
    published capture ids are recorded under ``out_root``; without Kafka the
    file topic under ``out_root`` is itself the record.  Captures already
    recorded are skipped, so a rerun after a failure publishes nothing twice.
    Returns the recorded payloads.
    """
    out_root = out_root or work_dir(spark, "captures")
    return publish_new_captures(spark, data_dir, out_root, kafka_servers, topic).select("capture_id", "frame_no", "payload", "meta_id")


def publish_new_captures(spark: SparkSession, data_dir: str, out_root: str, kafka_servers: str | None = None, topic: str = "input") -> DataFrame:
    """Publish the captures that aren't recorded below ``out_root`` yet; returns all recorded payloads."""
    record = f"{out_root}/raw_topic"
    captures = read_table(spark, data_dir, "feed_captures", ["opened_at", "capture_id", "body"])
    published = snapshots.read_if_any(spark, record)
    if published is not None:
        captures = captures.join(published.select("capture_id").distinct(), "capture_id", "left_anti")
    payloads = sse.publishable(captures, keep=["opened_at", "capture_id"])
    if kafka_servers:
        payloads = payloads.persist(StorageLevel.MEMORY_AND_DISK)
        publish(payloads, servers=kafka_servers, topic=topic, value="payload")
    publish(payloads, path=record)
    return spark.read.parquet(record)
