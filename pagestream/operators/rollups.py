"""Hourly rollups over the event log.

Hours are UTC hours of ``created_at``.  The domain and bot rollups are plain
``groupBy(hour, domain).count()`` with map-side partial counts.  The top-user
rollup ranks performers on counts first and gathers titles only for the
winners, so a busy bot's titles travel once, not for every hour and group.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagestream.functions.timefn import as_timestamp, floor_hour


def with_hour(log: DataFrame, name: str = "time_start") -> DataFrame:
    return log.withColumn(name, floor_hour(F.col("created_at")))


def window_bounds(as_of, hours: int = 6, lag: int = 1):
    """``(start, end)`` literals of the ``hours`` complete hours ending ``lag`` hours
    before the hour holding ``as_of``: ``[H-(hours+lag)h, H-lag h)``."""
    h = floor_hour(as_of_ts(as_of))
    start = h - F.make_dt_interval(F.lit(0), F.lit(hours + lag))
    end = h - F.make_dt_interval(F.lit(0), F.lit(lag))
    return start, end


def as_of_ts(as_of):
    if isinstance(as_of, (_dt.datetime, str)):
        return as_timestamp(as_of)
    return as_of


def _between(log: DataFrame, start, end) -> DataFrame:
    rows = log.where((F.col("created_at") >= start) & (F.col("created_at") < end))
    if "event_date" in log.columns:
        # The log is partitioned by the date written in each event, which is
        # within a day of its UTC date: bound it too so whole days are pruned.
        rows = rows.where((F.col("event_date") >= F.date_sub(F.to_date(start), 1))
                          & (F.col("event_date") <= F.date_add(F.to_date(end), 1)))
    return rows


def time_range(log: DataFrame, start, end) -> DataFrame:
    """Rows with ``start <= created_at < end`` (a pushed-down range filter)."""
    return _between(log, as_of_ts(start), as_of_ts(end))


def trailing_hours(log: DataFrame, as_of, hours: int = 6, lag: int = 1) -> DataFrame:
    """Rows of the ``hours`` complete hours before the latest complete hour."""
    start, end = window_bounds(as_of, hours, lag)
    return _between(log, start, end)


def hourly_domain_counts(log: DataFrame) -> DataFrame:
    """Events per (hour, domain); bots and repeated rows count."""
    return (with_hour(log).groupBy("time_start", "domain")
            .agg(F.count(F.lit(1)).alias("page_count")))


def hourly_bot_counts(log: DataFrame) -> DataFrame:
    """Bot events per (hour, domain); domains without a bot event get no row."""
    return (with_hour(log).where(F.col("user_is_bot"))
            .groupBy("time_start", "domain").agg(F.count(F.lit(1)).alias("created_by_bots")))


def bot_share(log: DataFrame) -> DataFrame:
    """All events, bot events and the bot share per (hour, domain)."""
    bots = F.sum(F.when(F.col("user_is_bot"), 1).otherwise(0)).cast("long")
    return (with_hour(log).groupBy("time_start", "domain")
            .agg(F.count(F.lit(1)).alias("page_count"), bots.alias("created_by_bots"))
            .withColumn("bot_share", F.col("created_by_bots") / F.col("page_count")))


def _named(log: DataFrame) -> DataFrame:
    return with_hour(log).where(F.col("user_name").isNotNull())


CHUNK_ROWS = 1 << 16  # arrival ids per chunk when a group's titles are gathered
CHUNK_SECONDS = 60   # arrival seconds per chunk when arrival is a (time, ...) struct


def _chunk(order: str, df: DataFrame):
    """A coarse arrival key, increasing with ``order``, that splits big groups."""
    dtype = df.schema[order].dataType.simpleString()
    if dtype.startswith("struct"):
        return F.floor(F.unix_seconds(F.col(order).getField(df.schema[order].dataType.names[0]))
                       / CHUNK_SECONDS)
    return F.floor(F.col(order) / CHUNK_ROWS)


def gather_titles(rows: DataFrame, keys: list[str], order: str = "id",
                  name: str = "page_titles") -> DataFrame:
    """Per group of ``keys``: titles in arrival order, repeats kept, and the number of rows as ``title_rows``.

    Titles are first collected and sorted per (group, arrival chunk), so a
    group holding a large share of the rows is sorted in many tasks; the
    sorted chunks are then concatenated in chunk order.
    """
    first = (rows.withColumn("_chunk", _chunk(order, rows))
             .groupBy(*keys, "_chunk")
             .agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), "page_title"))).alias("_t"),
                  F.count(F.lit(1)).alias("_rows")))
    pieces = F.array_sort(F.collect_list(F.struct("_chunk", F.transform("_t", lambda x: x["page_title"]).alias("t"))))
    return first.groupBy(*keys).agg(F.flatten(F.transform(pieces, lambda p: p["t"])).alias(name),
                                    F.sum("_rows").alias("title_rows"))


def hourly_user_pages(log: DataFrame, order: str = "id") -> DataFrame:
    """Per (hour, user_id, user_name): event count and titles in arrival order.

    Rows without a name are left out; a renamed performer forms two groups.
    A null user_id with a name forms a group of its own, like any key.
    """
    keys = ["time_start", "user_id", "user_name"]
    titles = gather_titles(_named(log), keys, order)
    return titles.select(*keys, F.col("title_rows").alias("page_count"), "page_titles")


def top_user_groups(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest (user_id, user_name) groups of each hour, with ``rank``.

    Order: count descending, then user_id, then user_name (nulls last); ties
    at rank ``k`` are cut.  Spark plans the rank filter as a per-partition group limit
    before the window's shuffle.
    """
    return _rank(_named(log).groupBy("time_start", "user_id", "user_name").agg(F.count(F.lit(1)).alias("page_count")), k)


def _rank(counts: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("time_start").orderBy(
        F.desc("page_count"), F.asc_nulls_last("user_id"), F.asc_nulls_last("user_name"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def hourly_groups(log: DataFrame) -> DataFrame:
    """Events and bot events per (hour, domain, user_id, user_name): the counts from which all rollups follow."""
    return (with_hour(log).groupBy("time_start", "domain", "user_id", "user_name")
            .agg(F.count(F.lit(1)).alias("page_count"), F.count_if("user_is_bot").alias("created_by_bots")))


def rollups_of(groups: DataFrame, log: DataFrame, k: int = 20, order: str = "id") -> dict[str, DataFrame]:
    """The three hourly rollups from ``hourly_groups(log)``; the log itself is only read for the winners' titles."""
    total = lambda df, keys, name: df.groupBy("time_start", *keys).agg(F.sum(name).alias(name))
    users = total(groups.where(F.col("user_name").isNotNull()), ["user_id", "user_name"], "page_count")
    return {
        "domain_stats_by_hour": total(groups, ["domain"], "page_count"),
        "bot_stats_by_hour": total(groups.where("created_by_bots > 0"), ["domain"], "created_by_bots"),
        "top_users_by_hour": top_users_of(users, _named(log), k, order),
    }


def top_users_per_hour(log: DataFrame, k: int = 20, order: str = "id") -> DataFrame:
    """Top ``k`` performer groups per hour with their titles in arrival order."""
    return _with_titles(top_user_groups(log, k), _named(log), order)


def top_users_of(counts: DataFrame, titles: DataFrame, k: int = 20, order: str = "id") -> DataFrame:
    """The same from counts per (hour, user_id, user_name); ``titles`` are rows with these and their titles."""
    return _with_titles(_rank(counts, k), titles, order)


def _with_titles(winners: DataFrame, titles: DataFrame, order: str) -> DataFrame:
    keys = ["time_start", "user_id", "user_name"]
    winners, rows = winners.alias("w"), titles.alias("r")
    # Winners are at most k rows per hour; the join lets AQE broadcast them
    # when their measured size is small, else it shuffles both sides.
    # Keys compare null-safe: a named performer without an id is a group too.
    on = [F.col(f"r.{c}").eqNullSafe(F.col(f"w.{c}")) for c in keys]
    picked = rows.join(winners, on, "inner").select(
        *[F.col(f"w.{c}").alias(c) for c in keys], "w.rank", "w.page_count", F.col(f"r.{order}"),
        "r.page_title")
    return (gather_titles(picked, keys + ["rank", "page_count"], order)
            .select("time_start", F.col("rank").cast("int").alias("rank"), "user_id", "user_name",
                    "page_count", "page_titles"))
