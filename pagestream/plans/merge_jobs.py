"""Apply a new stretch of the clean topic to the stored keyed and counter tables.

The stored tables describe the state before the stretch; every new message
arrives after it.  Arrival order inside the stretch is
``(msg_time, msg_partition, msg_offset)``.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream.operators import ingest, keyed, reports
from pagestream.schemas import ARRIVAL_ORDER
from pagestream.sources.tables import read_table


def _order():
    return keyed.arrival(ARRIVAL_ORDER)


def new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events of the clean topic with their arrival coordinates."""
    return ingest.load_clean(read_table(spark, data_dir, "clean_events"), keep=ARRIVAL_ORDER)


class Merge(NamedTuple):
    """How a keyed table takes in new events."""
    start: str  # the table that holds its state before any stretch was merged
    keys: list[str]
    values: list[str]
    apply: Callable[[DataFrame, DataFrame], DataFrame]


#: By the name of the table that a merge keeps.
MERGES = {
    "pages_by_id": Merge("known_pages", ["page_id"], ["page_title", "domain", "dt"],
                         lambda stored, new: keyed.merge_pages_by_id(stored, new, _order())),
    "users": Merge("known_users", ["user_id"], ["user_name"],
                   lambda stored, new: keyed.merge_users(stored, new, _order())),
    "domains_created": Merge("domain_firsts", ["domain"], ["created_at"],
                             lambda stored, new: keyed.merge_domain_firsts(stored, new, _order())),
    "domain_page_counts": Merge("domain_tallies", ["domain"], ["page_count"], keyed.merge_domain_counts),
    "user_page_counts_by_date": Merge("user_day_tallies", ["dt", "user_id"], ["page_count"],
                                      lambda stored, new: keyed.merge_user_day_counts(stored, new, F.col("event_date"))),
}


def start_of(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The state of a keyed table before any stretch was merged."""
    merge = MERGES[table]
    return read_table(spark, data_dir, merge.start, merge.keys + merge.values)


def _merged(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return MERGES[table].apply(start_of(spark, data_dir, table), new_events(spark, data_dir))


def merge_pages_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page table upserted with the new stretch; the last-arriving write wins."""
    return _merged(spark, data_dir, "pages_by_id")


def merge_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performer names upserted with the new stretch; the last-arriving name wins, null too."""
    return _merged(spark, data_dir, "users")


def merge_domain_firsts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen table with newly seen domains inserted; stored entries never change."""
    return _merged(spark, data_dir, "domains_created")


def merge_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-domain counters plus the new stretch."""
    return _merged(spark, data_dir, "domain_page_counts")


def merge_user_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day, per-performer counters plus the new stretch, days as written in each event."""
    return _merged(spark, data_dir, "user_page_counts_by_date")


def clean_pages_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-performer page table built from the new stretch alone."""
    return keyed.pages_by_user(new_events(spark, data_dir), _order())


def user_activity_with_history(spark: SparkSession, data_dir: str, start_date: str = "2026-01-30",
                               end_date: str = "2026-02-05") -> DataFrame:
    """Events per performer over a date range from the merged counters, with merged names."""
    # Both merges read the same new events: parse the topic once for both.
    events = (new_events(spark, data_dir)
              .select(*ARRIVAL_ORDER, "user_id", "user_name", "event_date")
              .persist(StorageLevel.MEMORY_AND_DISK))
    stored_days = read_table(spark, data_dir, "user_day_tallies", ["dt", "user_id", "page_count"])
    stored_names = read_table(spark, data_dir, "known_users", ["user_id", "user_name"])
    daily = keyed.merge_user_day_counts(stored_days, events, F.col("event_date"))
    names = keyed.merge_users(stored_names, events, _order())
    totals = reports.user_totals(daily, start_date, end_date)
    return reports.user_activity(totals, names)


def domain_count_with_history(spark: SparkSession, data_dir: str,
                              domain: str = "facts.datahub.example") -> DataFrame:
    """One domain's count from the merged counters, 0 when unknown."""
    return reports.domain_count(merge_domain_counts(spark, data_dir), domain)


def page_by_id_with_history(spark: SparkSession, data_dir: str, page_id: int = 10000000005) -> DataFrame:
    """Page lookup against the merged page table, with the miss row."""
    return reports.page_lookup(merge_pages_by_id(spark, data_dir), page_id)


def domain_list_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted domain list of the merged first-seen table, '' left out."""
    return reports.domain_list(merge_domain_firsts(spark, data_dir))
