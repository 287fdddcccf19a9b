"""Keyed and counter tables derived from events.

Each table keeps one row per key.  Page and performer tables keep the write
of the last-arriving event, the first-seen table that of the first-arriving
one, and counters add one per event.  Arrival order is a column (the log's
``id``, or ``(msg_time, msg_partition, msg_offset)`` on a topic), so every
table is a ``groupBy`` with ``max_by``/``min_by``/``count``; Spark combines
partial aggregates map-side, which also tames hot keys.

The ``merge_*`` functions apply a new stretch of events to a stored table:
stored rows rank before every new event, so one aggregation does the upsert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def arrival(cols: list[str] | str) -> Column:
    """An orderable arrival key from one column or several."""
    if isinstance(cols, str):
        return F.col(cols)
    return F.struct(*[F.col(c) for c in cols])


def pages_by_user(events: DataFrame, order: Column) -> DataFrame:
    """Last-arriving creation time per (user_id, page_id)."""
    return (events.where(F.col("user_id").isNotNull() & F.col("page_id").isNotNull())
            .groupBy("user_id", "page_id")
            .agg(F.max_by("created_at", order).alias("dt")))


def pages_by_id(events: DataFrame, order: Column) -> DataFrame:
    """Last-arriving title, domain and time per page_id (ids collide across sites)."""
    last = F.max_by(F.struct("page_title", "domain", "created_at"), order)
    return (events.where(F.col("page_id").isNotNull()).groupBy("page_id").agg(last.alias("w"))
            .select("page_id", "w.page_title", "w.domain", F.col("w.created_at").alias("dt")))


def first_seen_domains(events: DataFrame, order: Column) -> DataFrame:
    """Time of the first event to arrive per domain, not the earliest time."""
    return (events.where(F.col("domain").isNotNull()).groupBy("domain")
            .agg(F.min_by("created_at", order).alias("created_at")))


def latest_user_names(events: DataFrame, order: Column) -> DataFrame:
    """Name written by each performer's last-arriving event; a null name wins too."""
    return (events.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.max_by("user_name", order).alias("user_name")))


def domain_page_counts(events: DataFrame) -> DataFrame:
    """Events per domain (events, not distinct pages)."""
    return (events.where(F.col("domain").isNotNull()).groupBy("domain")
            .agg(F.count(F.lit(1)).alias("page_count")))


def user_daily_counts(events: DataFrame, day: Column) -> DataFrame:
    """Events per (day, user_id)."""
    return (events.where(F.col("user_id").isNotNull())
            .groupBy(day.alias("dt"), "user_id").agg(F.count(F.lit(1)).alias("page_count")))


# ---------------------------------------------------------------- merges

def _ranked(stored: DataFrame, new: DataFrame, order: Column, cols: list[str]) -> DataFrame:
    """Stored rows (rank 0) and new events (rank 1, then arrival) in one frame."""
    fresh = new.select(*cols, F.struct(F.lit(1).alias("r"), order.alias("s")).alias("_order"))
    arrival_type = fresh.schema["_order"].dataType["s"].dataType
    old = stored.select(*cols, F.struct(F.lit(0).alias("r"),
                                        F.lit(None).cast(arrival_type).alias("s")).alias("_order"))
    return old.unionByName(fresh)


def merge_pages_by_id(stored: DataFrame, new: DataFrame, order: Column) -> DataFrame:
    """Upsert the page table: the last-arriving new event wins, else the stored row."""
    both = _ranked(stored.select("page_id", "page_title", "domain", F.col("dt").alias("created_at")),
                   new.where(F.col("page_id").isNotNull()), order,
                   ["page_id", "page_title", "domain", "created_at"])
    return pages_by_id(both, F.col("_order"))


def merge_pages_by_user(stored: DataFrame, new: DataFrame, order: Column) -> DataFrame:
    """Upsert the per-performer page table: the last-arriving new event wins, else the stored row."""
    both = _ranked(stored.select("user_id", "page_id", F.col("dt").alias("created_at")), new, order,
                   ["user_id", "page_id", "created_at"])
    return pages_by_user(both, F.col("_order"))


def merge_users(stored: DataFrame, new: DataFrame, order: Column) -> DataFrame:
    """Upsert performer names: the last-arriving new name wins, null included."""
    both = _ranked(stored.select("user_id", "user_name"), new, order, ["user_id", "user_name"])
    return latest_user_names(both, F.col("_order"))


def merge_domain_firsts(stored: DataFrame, new: DataFrame, order: Column) -> DataFrame:
    """Insert newly seen domains; stored entries never change."""
    both = _ranked(stored.select("domain", "created_at"), new, order, ["domain", "created_at"])
    return first_seen_domains(both, F.col("_order"))


def merge_domain_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored per-domain counters plus the new events of each domain."""
    base = stored.groupBy("domain").agg(F.max("page_count").alias("page_count"))
    return (base.unionByName(domain_page_counts(new))
            .groupBy("domain").agg(F.sum("page_count").alias("page_count")))


def merge_user_day_counts(stored: DataFrame, new: DataFrame, day: Column) -> DataFrame:
    """Stored per-day, per-performer counters plus the new events."""
    base = stored.groupBy("dt", "user_id").agg(F.max("page_count").alias("page_count"))
    return (base.unionByName(user_daily_counts(new, day))
            .groupBy("dt", "user_id").agg(F.sum("page_count").alias("page_count")))
