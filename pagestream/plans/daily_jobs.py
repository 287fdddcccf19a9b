"""Jobs that add to stored state run by run: the log, the keyed tables, and the whole chain from the feed."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from pagestream.operators import ingest, keyed, reports
from pagestream.plans.merge_jobs import MERGES, Merge, start_of
from pagestream.plans.store_jobs import merge_events, publish_new_captures, rebuild_tables, write_rollups
from pagestream.schemas import ARRIVAL_ORDER
from pagestream.session import work_dir
from pagestream.sources import intake, parts, sinks, snapshots
from pagestream.sources.tables import read_log, read_table

#: Rows of the log and the quarantine that come straight from captures.
_FRAME = "opened_at timestamp, capture_id long, frame_no int"
FEED_LOG = (f"{_FRAME}, domain string, created_at timestamp, event_date date, page_id long, page_title string, user_id long, "
                              "user_name string, comment string, user_is_bot boolean")
FEED_REJECTS = f"{_FRAME}, reason string, raw string"


def _days(messages: DataFrame) -> list[dt.date]:
    """The UTC dates on which messages arrived, in order: one small value per run."""
    return [r[0] for r in messages.select(F.to_date("msg_time").alias("day")).distinct().orderBy("day").collect()]


def _until(messages: DataFrame, day: dt.date) -> DataFrame:
    """What arrived up to the end of a day."""
    return messages.where(F.col("msg_time") < F.lit(day + dt.timedelta(days=1)).cast("timestamp"))


def append_to_log(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Append the accepted events that arrived since the last run, day by day, and read the whole log back.

    New events go on from the log's largest id, in arrival order.  Rejected messages are quarantined.
    A run takes in what no earlier one has, wherever in a day that one ended or stopped.
    """
    out_root = out_root or work_dir(spark, "log")
    stored, messages = read_log(spark, data_dir), read_table(spark, data_dir, "clean_events")
    last = stored.agg(F.max("id")).first()[0] or 0
    for day in _days(intake.beyond(messages, intake.read_ledger(spark, out_root).offsets)):
        intake.append_messages(_until(messages, day), out_root, ingest.classify_clean, last)
    return stored.unionByName(intake.read_log(spark, out_root).select(*stored.columns))


def _changes(before: DataFrame, after: DataFrame, merge: Merge) -> DataFrame:
    """One row: how many keys ``after`` adds to ``before``, and of how many it changes the values."""
    old = before.dropDuplicates(merge.keys).select(*merge.keys, F.struct(*merge.values).alias("old"))
    both = after.select(*merge.keys, F.struct(*merge.values).alias("new")).join(old, merge.keys, "left")
    return both.agg(F.count_if(F.col("old").isNull()).alias("inserted"),
                    F.count_if(F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed"))


def _totals(table: DataFrame, merge: Merge) -> DataFrame:
    """One row: the table's size and the sum of its counts."""
    total = F.sum("page_count") if "page_count" in merge.values else F.lit(None)
    return table.agg(F.count(F.lit(1)).alias("total_rows"), total.cast("long").alias("page_total"))


def load_by_day(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Load the clean topic one arrival day at a time, each run updating the tables that the last one stored.

    Returns what every run changed in each of the six tables.  A version of a table says how far the
    topic is merged into it.  So a finished day is left as it is, a stopped run goes on where it was,
    and a day of which more has arrived since is merged anew, together with those after it.
    """
    out_root = out_root or work_dir(spark, "by-day")
    order = keyed.arrival(ARRIVAL_ORDER)
    merges = {**MERGES, "pages_by_user": Merge("pages_by_user", ["user_id", "page_id"], ["dt"],
                                               lambda stored, new: keyed.merge_pages_by_user(stored, new, order))}
    start = {name: start_of(spark, data_dir, name) for name in MERGES}
    start["pages_by_user"] = spark.createDataFrame([], "user_id long, page_id long, dt timestamp")
    done = {name: parts.read_versions(spark, out_root, name) for name in merges}
    current: dict[str, parts.Version | None] = dict.fromkeys(merges)
    events = ingest.load_clean(read_table(spark, data_dir, "clean_events"), keep=ARRIVAL_ORDER).persist(StorageLevel.MEMORY_AND_DISK)
    result, merged = spark.createDataFrame([], "run_date date, table_name string, inserted long, changed long, total_rows long, page_total long"), {}
    try:
        for day in _days(events):
            new = intake.beyond(_until(events, day), merged)
            merged = merged | intake.ends(new)
            for name, merge in merges.items():
                before = current[name]
                now = (next((v for v in reversed(done[name]) if v.offsets == merged), None)
                       or merge_events(name, merge, new, out_root, before, start[name], merged))
                written = [part for part, run in now.runs.items() if before is None or before.runs.get(part) != run]
                old = start[name] if before is None else parts.read_parts(spark, out_root, name, written, before)
                result = result.unionByName(
                    _changes(old, parts.read_parts(spark, out_root, name, written, now), merge)
                    .crossJoin(F.broadcast(_totals(parts.read_parts(spark, out_root, name, version=now), merge)))
                    .select(F.lit(day).alias("run_date"), F.lit(merge.start).alias("table_name"), "*"))
                current[name] = now
    finally:
        events.unpersist()
    return result


def feed_to_rollups(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The whole chain over landed captures: raw topic, clean topic, log, six tables and the hourly rollups.

    A capture that an earlier run published or appended isn't taken in again.

    Returns, per hour with an event, the domains' counts and the twenty busiest performers, from the
    stored rollups.  Events arrive in the order of their capture's opening, capture and frame.
    """
    out_root = out_root or work_dir(spark, "feed")
    arrival = ["opened_at", "capture_id", "frame_no"]
    raw = publish_new_captures(spark, data_dir, out_root).select(*arrival, F.col("payload").cast("binary").alias("value"))
    seen = [snapshots.read_batches(spark, out_root, name, schema=schema).select("capture_id") for name, schema in (("log", FEED_LOG), ("rejects", FEED_REJECTS))]
    new = raw.join(seen[0].union(seen[1]).distinct(), "capture_id", "left_anti")
    classified = ingest.classify_raw(new, keep=arrival).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not classified.isEmpty():
            batch, attempt = intake.read_ledger(spark, out_root).batches + 1, snapshots.new_run_id()
            for name, rows in (("clean_topic", ingest.encode_clean(ingest.drop_incomplete(classified)).select(*arrival, "value")),
                               ("log", ingest.accepted_events(classified, keep=arrival)), ("rejects", ingest.rejected_messages(classified, keep=arrival))):
                snapshots.write_batch(rows, out_root, name, batch, attempt, ["event_date"] if name == "log" else None)
            snapshots.commit_batch(spark, out_root, batch, attempt)
    finally:
        classified.unpersist()
    log = snapshots.read_batches(spark, out_root, "log", schema=FEED_LOG).withColumn("seq", keyed.arrival(arrival))
    for table, df in rebuild_tables(log, F.col("seq"), F.col("event_date")).items():
        parts.write_table(df, out_root, table)
    write_rollups(log, out_root, order="seq")
    keys = ["time_start", "domain"]
    bots = sinks.read_hours(spark, out_root, "bot_stats_by_hour").select(*keys, "created_by_bots")
    domains = (sinks.read_hours(spark, out_root, "domain_stats_by_hour").join(bots, keys, "left")
               .select(*keys, "page_count", F.coalesce("created_by_bots", F.lit(0)).cast("long").alias("created_by_bots")))
    statistics = reports.nest_by_hour(domains, ["domain", "page_count", "created_by_bots"], [F.col("domain")], "statistics")
    users = reports.nest_by_hour(sinks.read_hours(spark, out_root, "top_users_by_hour"),
                                 ["user_id", "user_name", "page_count", "page_titles"], [F.col("rank")], "users")
    none = F.array().cast(users.schema["users"].dataType)
    return statistics.join(users, "time_start", "left").select("time_start", "statistics", F.coalesce("users", none).alias("users"))
