"""Jobs that find and mend what went wrong in stored state: repeated events, late events and skipped counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream.operators import ingest, keyed, rollups
from pagestream.plans.store_jobs import rebuild_tables, write_rollups
from pagestream.schemas import ARRIVAL_ORDER
from pagestream.session import work_dir
from pagestream.sources import parts
from pagestream.sources.tables import read_log, read_table

#: The hourly job writes an hour for the last time so many hours after the hour's start.
LAST_VISIT_HOURS = 7


def deduplicate_log(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Remove events that were appended twice, and rebuild the tables and rollups that counted them twice.

    Rows that are equal but for their id are copies, and the first of them stays.
    """
    out_root = out_root or work_dir(spark, "deduplicated")
    log = read_log(spark, data_dir)
    event = [c for c in log.columns if c != "id"]
    day = F.coalesce(F.to_date("created_at").cast("string"), F.lit("none"))
    stored = parts.write_parts(log.groupBy(*event).agg(F.min("id").alias("id")).select(*log.columns), out_root, "log", day, ["id"])
    once = parts.read_parts(spark, out_root, "log", version=stored)
    for table, df in rebuild_tables(once, F.col("id"), F.to_date("created_at")).items():
        parts.write_table(df, out_root, table)
    write_rollups(once, out_root)
    return once


def _differences(table: str, stored: DataFrame, counted: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose stored count isn't the counted one; a key that one side lacks counts 0 there."""
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    both = (stored.groupBy(*keys).agg(F.max("page_count").alias("stored_count"))
            .join(counted.withColumnRenamed("page_count", "log_count"), keys, "full"))
    key = lambda name, dtype: (F.col(name) if name in keys else F.lit(None)).cast(dtype).alias(name)
    return both.select(F.lit(table).alias("table_name"), key("dt", "date"), key("user_id", "long"), key("domain", "string"),
                       count("stored_count"), count("log_count")).where("stored_count != log_count")


def reconcile_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose stored counters disagree with the event log, as writes skipped in an outage leave them."""
    log = read_log(spark, data_dir, ["created_at", "user_id", "domain"])
    days = _differences("user_day_tallies", read_table(spark, data_dir, "user_day_tallies"),
                        keyed.user_daily_counts(log, F.to_date("created_at")), ["dt", "user_id"])
    return days.unionByName(_differences("domain_tallies", read_table(spark, data_dir, "domain_tallies"),
                                         keyed.domain_page_counts(log), ["domain"]))


def repair_late_hours(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Recompute the rollups of hours with events that arrived after the hourly job's last visit.

    Returns, per such hour and domain, what the hourly job had counted and the full counts.
    Only these hours are written.
    """
    out_root = out_root or work_dir(spark, "repaired")
    events = rollups.with_hour(ingest.load_clean(read_table(spark, data_dir, "clean_events"), keep=ARRIVAL_ORDER))
    in_time = F.col("msg_time") < F.col("time_start") + F.make_dt_interval(F.lit(0), F.lit(LAST_VISIT_HOURS))
    counts = (events.groupBy("time_start", "domain")
              .agg(F.count_if(in_time).alias("stored_count"), F.count(F.lit(1)).alias("page_count"),
                   F.count_if("user_is_bot").alias("created_by_bots")).where("page_count > stored_count"))
    hours = counts.select("time_start").distinct()
    late = events.join(hours, "time_start", "left_semi").drop("time_start").withColumn("seq", keyed.arrival(ARRIVAL_ORDER))
    write_rollups(late, out_root, hours, order="seq")
    return counts
