"""Answers served from stored tables, as an API over the pipeline's outputs.

The hourly reports read the rollups that ``store_jobs.refresh_rollups`` (or
``backfill_rollups``) stored; the lookups read the keyed tables stored by
``store_jobs.rebuild_tables_from_log`` (``source="snapshot"``) or kept by the
loading stream (``source="stream"``).  Each read opens only the files of
the hours or the key it asks for, and key filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream.operators import reports
from pagestream.plans.log_jobs import AS_OF
from pagestream.plans import store_jobs
from pagestream.session import use_utc
from pagestream.sources import parts, sinks
from pagestream.streaming import load


def _hours(spark: SparkSession, rollup_root: str, table: str, as_of) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    spine = reports.hour_spine(spark, as_of)
    return sinks.read_hours(spark, rollup_root, table, spine), spine


def domain_stats(spark: SparkSession, rollup_root: str, as_of=AS_OF) -> DataFrame:
    """Six hourly rows of page creations per domain, from the stored domain rollup."""
    rows, spine = _hours(spark, rollup_root, "domain_stats_by_hour", as_of)
    nested = reports.nest_by_hour(rows, ["domain", "page_count"], [F.col("domain")], "statistics")
    return reports.fill_hours(spine, nested, "statistics")


def bot_stats(spark: SparkSession, rollup_root: str, as_of=AS_OF) -> DataFrame:
    """Six hourly rows of bot page creations per domain, from the stored bot rollup."""
    rows, spine = _hours(spark, rollup_root, "bot_stats_by_hour", as_of)
    nested = reports.nest_by_hour(rows, ["domain", "created_by_bots"], [F.col("domain")], "statistics")
    return reports.fill_hours(spine, nested, "statistics")


def top_users(spark: SparkSession, rollup_root: str, as_of=AS_OF) -> DataFrame:
    """Six hourly rows of the most active performers, from the stored top-user rollup."""
    rows, spine = _hours(spark, rollup_root, "top_users_by_hour", as_of)
    nested = reports.nest_by_hour(rows, ["user_id", "user_name", "page_count", "page_titles"],
                                  [F.col("rank")], "users")
    return reports.fill_hours(spine, nested, "users")


def _table(spark: SparkSession, tables_root: str, name: str, source: str, key=None) -> DataFrame:
    """A stored table, or the part of it that holds ``key``."""
    use_utc(spark)
    if source == "snapshot":
        return parts.read_parts(spark, tables_root, name) if key is None else parts.read_key(spark, tables_root, name, key)
    if source == "stream":
        return load.read_loaded_table(spark, tables_root, name)
    raise ValueError(f"unknown source {source!r}")


def domains(spark: SparkSession, tables_root: str, source: str = "snapshot") -> DataFrame:
    """The sorted domain list from the first-seen table, '' left out."""
    return reports.domain_list(_table(spark, tables_root, "domains_created", source))


def user_pages(spark: SparkSession, tables_root: str, user_id: int, source: str = "snapshot") -> DataFrame:
    """One performer's pages with the time of their last-arriving creation."""
    pages = _table(spark, tables_root, "pages_by_user", source, user_id)
    return pages.where(F.col("user_id") == F.lit(user_id)).select("page_id", "dt")


def domain_count(spark: SparkSession, tables_root: str, domain: str, source: str = "snapshot") -> DataFrame:
    """One domain's event count, 0 when unknown."""
    return reports.domain_count(_table(spark, tables_root, "domain_page_counts", source, domain), domain)


def page_by_id(spark: SparkSession, tables_root: str, page_id: int, source: str = "snapshot") -> DataFrame:
    """Page lookup with the miss row."""
    return reports.page_lookup(_table(spark, tables_root, "pages_by_id", source, page_id), page_id)


def user_activity(spark: SparkSession, tables_root: str, start_date, end_date,
                  source: str = "snapshot") -> DataFrame:
    """Events per performer over an inclusive date range with current names, most active first."""
    daily = _table(spark, tables_root, "user_page_counts_by_date", source)
    names = _table(spark, tables_root, "users", source)
    return reports.user_activity(reports.user_totals(daily, start_date, end_date), names)


def domain_stats_from_rollups(spark: SparkSession, data_dir: str, as_of=AS_OF,
                              out_root: str | None = None) -> DataFrame:
    """The hourly job then the report, as deployed: refresh the stored rollups
    for ``as_of`` and serve the six-hour domain report from them."""
    from pagestream.session import work_dir
    out_root = out_root or work_dir(spark, "rollups")
    store_jobs.refresh_rollups(spark, data_dir, as_of=as_of, out_root=out_root)
    return domain_stats(spark, out_root, as_of)


def user_activity_from_tables(spark: SparkSession, data_dir: str, start_date="2026-02-03",
                              end_date="2026-02-04", out_root: str | None = None) -> DataFrame:
    """Rebuild the keyed tables from the log, then serve the activity lookup from them."""
    from pagestream.session import work_dir
    out_root = out_root or work_dir(spark, "tables")
    store_jobs.rebuild_tables_from_log(spark, data_dir, out_root=out_root)
    return user_activity(spark, out_root, start_date, end_date)
