"""Reports and lookups: the answers served to users.

Hourly reports always carry one row per hour of their window, empty hours
included: an hour spine is left-joined to the per-hour lists.  Lookups always
return one row, with defaults on a miss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagestream.functions.timefn import as_date, hour_text, lookup_time_text
from pagestream.operators import keyed, rollups
from pagestream.operators.ordering import number_rows


def _hour():
    return F.make_dt_interval(F.lit(0), F.lit(1))


def hour_spine(spark: SparkSession, as_of, hours: int = 6, lag: int = 1) -> DataFrame:
    """One row per hour of the report window: ``time_start`` timestamps."""
    start, _ = rollups.window_bounds(as_of, hours, lag)
    return spark.range(hours).select(
        (start + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("time_start"))


def log_hour_spine(log: DataFrame) -> DataFrame:
    """Every hour from the log's earliest to its latest ``created_at``."""
    bounds = log.agg(F.min("created_at").alias("lo"), F.max("created_at").alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence(
        F.date_trunc("hour", "lo"), F.date_trunc("hour", "hi"), _hour())).alias("time_start"))


def nest_by_hour(rows: DataFrame, entry: list[str], sort: list[Column], name: str) -> DataFrame:
    """Gather each hour's rows into one ordered list of ``entry`` records."""
    keys = []
    for i, c in enumerate(sort):  # nulls sort last
        keys += [c.isNull().alias(f"_n{i}"), c.alias(f"_k{i}")]
    items = F.array_sort(F.collect_list(F.struct(*keys, F.struct(*entry).alias("e"))))
    return rows.groupBy("time_start").agg(F.transform(items, lambda x: x["e"]).alias(name))


def fill_hours(spine: DataFrame, nested: DataFrame, name: str) -> DataFrame:
    """Spine left-joined to the lists; an hour without rows gets an empty list."""
    entry_type = nested.schema[name].dataType
    joined = spine.join(nested, "time_start", "left")
    return joined.select(
        hour_text(F.col("time_start")).alias("time_start"),
        hour_text(F.col("time_start") + _hour()).alias("time_end"),
        F.coalesce(F.col(name), F.array().cast(entry_type)).alias(name),
    ).orderBy("time_start")


def domain_stats_report(log: DataFrame, as_of, hours: int = 6, lag: int = 1) -> DataFrame:
    counts = rollups.hourly_domain_counts(rollups.trailing_hours(log, as_of, hours, lag))
    nested = nest_by_hour(counts, ["domain", "page_count"], [F.col("domain")], "statistics")
    return fill_hours(hour_spine(log.sparkSession, as_of, hours, lag), nested, "statistics")


def bot_stats_report(log: DataFrame, as_of, hours: int = 6, lag: int = 1) -> DataFrame:
    counts = rollups.hourly_bot_counts(rollups.trailing_hours(log, as_of, hours, lag))
    nested = nest_by_hour(counts, ["domain", "created_by_bots"], [F.col("domain")], "statistics")
    return fill_hours(hour_spine(log.sparkSession, as_of, hours, lag), nested, "statistics")


def top_users_report(log: DataFrame, as_of, hours: int = 6, lag: int = 1, k: int = 20,
                     order: str = "id") -> DataFrame:
    top = rollups.top_users_per_hour(rollups.trailing_hours(log, as_of, hours, lag), k, order)
    nested = nest_by_hour(top, ["user_id", "user_name", "page_count", "page_titles"],
                          [F.col("rank")], "users")
    return fill_hours(hour_spine(log.sparkSession, as_of, hours, lag), nested, "users")


def domain_stats_all_hours(log: DataFrame) -> DataFrame:
    """The hourly domain report over the log's whole time range, empty hours included."""
    counts = rollups.hourly_domain_counts(log)
    nested = nest_by_hour(counts, ["domain", "page_count"], [F.col("domain")], "statistics")
    return fill_hours(log_hour_spine(log), nested, "statistics")


def domain_list(domains: DataFrame) -> DataFrame:
    """Distinct domains except null and '', numbered in code-point order."""
    names = domains.select("domain").where(F.col("domain") != "").distinct()
    return number_rows(names, [F.col("domain")])


def domain_count(counts: DataFrame, domain: str) -> DataFrame:
    """One row: the domain as given and its count, 0 when unknown."""
    hit = counts.where(F.col("domain") == F.lit(domain)).agg(F.sum("page_count").alias("c"))
    return hit.select(F.lit(domain).alias("domain"),
                      F.coalesce(F.col("c"), F.lit(0)).cast("long").alias("page_count"))


def page_lookup(pages: DataFrame, page_id: int) -> DataFrame:
    """One row for a page id from a page table, or the miss row."""
    hit = pages.where(F.col("page_id") == F.lit(page_id)).agg(
        F.max_by(F.struct("page_title", "domain", "dt"), F.struct("dt")).alias("p"),
        F.count(F.lit(1)).alias("n"))
    found = F.col("n") > 0
    return hit.select(
        F.lit(page_id).cast("long").alias("page_id"),
        F.when(found, F.col("p.page_title")).otherwise(F.lit("Not found")).alias("page_title"),
        F.when(found, F.col("p.domain")).otherwise(F.lit("")).alias("domain"),
        F.when(found, lookup_time_text(F.col("p.dt"))).otherwise(F.lit("N/A")).alias("dt"))


def page_by_id(log: DataFrame, page_id: int, order: str = "id") -> DataFrame:
    """Page lookup straight from the log: the last-arriving event of the id wins."""
    rows = log.where(F.col("page_id") == F.lit(page_id))
    return page_lookup(keyed.pages_by_id(rows, F.col(order)), page_id)


def user_pages(log: DataFrame, user_id: int, order: str = "id") -> DataFrame:
    """Pages of one performer with the time of the last-arriving creation event."""
    rows = log.where(F.col("user_id") == F.lit(user_id))
    return keyed.pages_by_user(rows, F.col(order)).select("page_id", "dt")


def between_dates(df: DataFrame, day: Column, start_date, end_date) -> DataFrame:
    """Days in ``[start_date, end_date]``, both ends included; empty when start > end."""
    return df.where((day >= as_date(start_date)) & (day <= as_date(end_date)))


def user_totals(daily: DataFrame, start_date, end_date) -> DataFrame:
    """Per performer: the sum of daily counts in range and the first active day."""
    return (between_dates(daily, F.col("dt"), start_date, end_date)
            .where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.sum("page_count").cast("long").alias("page_count"), F.min("dt").alias("first_day")))


def user_activity(totals: DataFrame, names: DataFrame) -> DataFrame:
    """Totals with current names ('Unknown' when missing), most active first."""
    named = (totals.join(names.select("user_id", "user_name"), "user_id", "left")
             .withColumn("user_name", F.coalesce(F.col("user_name"), F.lit("Unknown"))))
    ranked = number_rows(named, [F.desc("page_count"), F.asc("first_day"), F.asc("user_id")])
    return ranked.select("user_id", "user_name", "page_count", "position")


def latest_events(log: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` events by created_at, then id, numbered from 1."""
    top = log.orderBy(F.desc("created_at"), F.desc("id")).limit(n)
    w = Window.orderBy(F.desc("created_at"), F.desc("id"))  # at most n rows
    return top.withColumn("position", F.row_number().over(w).cast("long"))


def registered_domain_counts(registered: DataFrame, counts: DataFrame) -> DataFrame:
    """Counts for every domain of a key table, 0 for those without events."""
    return (registered.select("domain").join(counts, "domain", "left")
            .select("domain", F.coalesce(F.col("page_count"), F.lit(0)).cast("long").alias("page_count")))


def top_users_all_time(log: DataFrame, k: int = 20, order: str = "id") -> DataFrame:
    """The ``k`` performers with the most events, with bot share and current name."""
    per_user = (log.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("page_count"),
                     F.avg(F.col("user_is_bot").cast("double")).alias("bot_share"),
                     F.max_by("user_name", F.col(order)).alias("user_name")))
    top = per_user.orderBy(F.desc("page_count"), F.asc("user_id")).limit(k)
    w = Window.orderBy(F.desc("page_count"), F.asc("user_id"))  # at most k rows
    return top.select(F.row_number().over(w).alias("rank"), "user_id", "user_name",
                      "page_count", "bot_share")


def preview(table: DataFrame, n: int = 5, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of a table, by ``order`` when given (a top-k), else any ``n``."""
    return (table.orderBy(*order) if order else table).limit(n)
