"""Jobs over the event log (``page_log``): keyed tables, rollups, reports, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream.operators import audits, keyed, reports, rollups, sketches
from pagestream.sources.tables import read_log, read_table

AS_OF = "2026-02-04 12:30:00"


def _arrival():
    """The log's serial id counts up in arrival order."""
    return F.col("id")


# ------------------------------------------------------------ keyed tables

def pages_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per performer and page, the creation time of the last-arriving event."""
    log = read_log(spark, data_dir, ["id", "user_id", "page_id", "created_at"])
    return keyed.pages_by_user(log, _arrival())


def pages_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page id, title, domain and time of the last-arriving event."""
    log = read_log(spark, data_dir, ["id", "page_id", "page_title", "domain", "created_at"])
    return keyed.pages_by_id(log, _arrival())


def first_seen_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain, the time of the first-arriving event (not the earliest time)."""
    log = read_log(spark, data_dir, ["id", "domain", "created_at"])
    return keyed.first_seen_domains(log, _arrival())


def latest_user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per performer, the name on the last-arriving event (null wins too)."""
    log = read_log(spark, data_dir, ["id", "user_id", "user_name"])
    return keyed.latest_user_names(log, _arrival())


def domain_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time events per domain."""
    return keyed.domain_page_counts(read_log(spark, data_dir, ["domain"]))


def user_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per UTC day and performer."""
    log = read_log(spark, data_dir, ["user_id", "created_at"])
    return keyed.user_daily_counts(log, F.to_date("created_at"))


def distinct_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every domain value seen in the log, '' included."""
    return read_log(spark, data_dir, ["domain"]).where(F.col("domain").isNotNull()).distinct()


# ------------------------------------------------------------ lookups

def domain_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domains with any page creation, except '', numbered in code-point order."""
    return reports.domain_list(read_log(spark, data_dir, ["domain"]).where(F.col("domain").isNotNull()))


def domain_count(spark: SparkSession, data_dir: str, domain: str = "facts.datahub.example") -> DataFrame:
    """Events of one domain, 0 when unknown."""
    counts = keyed.domain_page_counts(read_log(spark, data_dir, ["domain"])
                                      .where(F.col("domain") == F.lit(domain)))
    return reports.domain_count(counts, domain)


def page_by_id(spark: SparkSession, data_dir: str, page_id: int = 10000000100) -> DataFrame:
    """Title, domain and time of a page id's last-arriving event, or the miss row."""
    log = read_log(spark, data_dir, ["id", "page_id", "page_title", "domain", "created_at"])
    return reports.page_by_id(log, page_id)


def user_pages(spark: SparkSession, data_dir: str, user_id: int = 4112775) -> DataFrame:
    """Pages one performer created, with the last-arriving creation time."""
    log = read_log(spark, data_dir, ["id", "user_id", "page_id", "created_at"])
    return reports.user_pages(log, user_id)


def user_totals(spark: SparkSession, data_dir: str, start_date: str = "2026-02-03",
                end_date: str = "2026-02-04") -> DataFrame:
    """Per performer: events over an inclusive UTC date range and the first active day."""
    log = read_log(spark, data_dir, ["user_id", "created_at"])
    day = F.to_date("created_at")
    in_range = reports.between_dates(log, day, start_date, end_date)
    daily = keyed.user_daily_counts(in_range, day)
    return reports.user_totals(daily, start_date, end_date)


def user_activity(spark: SparkSession, data_dir: str, start_date: str = "2026-02-03",
                  end_date: str = "2026-02-04") -> DataFrame:
    """Events per performer over a date range with current names, most active first."""
    totals = user_totals(spark, data_dir, start_date, end_date)
    names = latest_user_names(spark, data_dir)
    return reports.user_activity(totals, names)


def latest_events(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The newest ``n`` events by event time."""
    log = read_log(spark, data_dir, ["id", "domain", "created_at", "page_id", "page_title",
                                     "user_id", "user_name", "user_is_bot"])
    return reports.latest_events(log, n).select(
        "position", "id", "domain", "created_at", "page_id", "page_title", "user_id",
        "user_name", "user_is_bot")


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the log, to see that the jobs fill it."""
    return reports.preview(read_log(spark, data_dir), n, ["id"])


def registered_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts for every domain of the first-seen table, 0 when none."""
    registered = read_table(spark, data_dir, "domain_firsts", ["domain"])
    counts = keyed.domain_page_counts(read_log(spark, data_dir, ["domain"]))
    return reports.registered_domain_counts(registered, counts)


def tally_days_between(spark: SparkSession, data_dir: str, start_date: str = "2026-01-25",
                       end_date: str = "2026-02-01") -> DataFrame:
    """Rows of the stored daily counter for an inclusive date range."""
    daily = read_table(spark, data_dir, "user_day_tallies", ["dt", "user_id", "page_count"])
    return reports.between_dates(daily, F.col("dt"), start_date, end_date)


# ------------------------------------------------------------ slices

_SLICE = ["id", "domain", "created_at", "user_id", "user_name", "page_title", "comment", "user_is_bot"]


def log_range_scan(spark: SparkSession, data_dir: str, start: str = "2026-02-03 00:00:00",
                   end: str = "2026-02-04 00:00:00") -> DataFrame:
    """The log columns the rollups read, for ``start <= created_at < end``."""
    return rollups.time_range(read_log(spark, data_dir, _SLICE), start, end)


def trailing_six_hours(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Log rows of the six complete hours before the latest complete hour."""
    return rollups.trailing_hours(read_log(spark, data_dir, _SLICE), as_of)


def bot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows created by bots."""
    return read_log(spark, data_dir, _SLICE).where(F.col("user_is_bot"))


# ------------------------------------------------------------ rollups

def hourly_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour and domain over the whole log."""
    return rollups.hourly_domain_counts(read_log(spark, data_dir, ["domain", "created_at"]))


def hourly_bot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot events per hour and domain over the whole log; no zero rows."""
    return rollups.hourly_bot_counts(read_log(spark, data_dir, ["domain", "created_at", "user_is_bot"]))


def hourly_user_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and named performer: event count and titles in arrival order."""
    log = read_log(spark, data_dir, ["id", "created_at", "user_id", "user_name", "page_title"])
    return rollups.hourly_user_pages(log)


def top_users_per_hour(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` largest performer groups of every hour, ranked, with titles."""
    log = read_log(spark, data_dir, ["id", "created_at", "user_id", "user_name", "page_title"])
    return rollups.top_users_per_hour(log, k)


def top_users_all_time(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` performers with the most events over the whole log."""
    log = read_log(spark, data_dir, ["id", "user_id", "user_name", "user_is_bot"])
    return reports.top_users_all_time(log, k)


def bot_share_by_domain_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and domain: all events, bot events and the bot share."""
    return rollups.bot_share(read_log(spark, data_dir, ["domain", "created_at", "user_is_bot"]))


def domain_stats_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Six hourly rows of page creations per domain, ending an hour before ``as_of``'s hour."""
    return reports.domain_stats_report(read_log(spark, data_dir, ["domain", "created_at"]), as_of)


def bot_stats_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Six hourly rows of bot page creations per domain."""
    log = read_log(spark, data_dir, ["domain", "created_at", "user_is_bot"])
    return reports.bot_stats_report(log, as_of)


def top_users_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Six hourly rows of the twenty most active performers with their titles."""
    log = read_log(spark, data_dir, ["id", "created_at", "user_id", "user_name", "page_title"])
    return reports.top_users_report(log, as_of)


def domain_stats_all_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly domain report over the log's whole time range, empty hours included."""
    return reports.domain_stats_all_hours(read_log(spark, data_dir, ["domain", "created_at"]))


def approx_top_users_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy performers per hour from mergeable summaries, with bounded count error."""
    return sketches.approx_top_users_per_hour(read_log(spark, data_dir, ["created_at", "user_id"]))


def approx_distinct_users_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct performers per hour and domain (HyperLogLog++)."""
    log = read_log(spark, data_dir, ["created_at", "domain", "user_id"])
    return sketches.approx_distinct_users_per_hour(log)


# ------------------------------------------------------------ audits

def rename_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performers seen under several names, in order of first arrival."""
    return audits.rename_history(read_log(spark, data_dir, ["id", "user_id", "user_name"]))


def page_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page ids carried by more than one domain."""
    return audits.page_id_collisions(read_log(spark, data_dir, ["page_id", "domain"]))


def repeated_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events appended to the log more than once."""
    return audits.repeated_log_events(read_log(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that arrived after later events, with their lateness in seconds."""
    return audits.late_arrivals(read_log(spark, data_dir, ["id", "created_at"]))


def log_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row checking the counting laws between the log and its derived tables."""
    log = read_log(spark, data_dir, ["id", "domain", "created_at", "user_id", "user_name",
                                     "page_title", "user_is_bot"])
    return audits.log_consistency(log)
