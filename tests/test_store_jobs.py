"""Stored rollups and tables: whole-hour replacement, reruns, rebuilds."""

import datetime as dt

from pyspark.sql import functions as F

from compare import duck, spark_rows
from pagestream.operators import keyed, rollups
from pagestream.plans import daily_jobs, merge_jobs, store_jobs, topic_jobs
from pagestream.sources import intake, parts, sinks, snapshots
from streams_util import scratch

AS_OF = "2026-02-04 12:30:00"


def test_refresh_replaces_window_hours_and_leaves_others(spark, small_dir):
    out = scratch()
    first = store_jobs.backfill_rollups(spark, small_dir, out_root=out)
    hours_before = {r["time_start"] for r in sinks.read_hours(spark, out, "domain_stats_by_hour")
                    .select("time_start").distinct().collect()}
    again = store_jobs.refresh_rollups(spark, small_dir, as_of=AS_OF, out_root=out)
    window = {dt.datetime(2026, 2, 4, 5) + dt.timedelta(hours=h) for h in range(6)}
    assert {r["time_start"] for r in again.collect()} <= window
    stored = sinks.read_hours(spark, out, "domain_stats_by_hour")
    assert {r["time_start"] for r in stored.select("time_start").distinct().collect()} == hours_before
    log = spark.read.parquet(f"{small_dir}/page_log.parquet")
    assert spark_rows(stored) == spark_rows(rollups.hourly_domain_counts(log).select(*stored.columns))
    assert first.count() == len(hours_before)


def test_rerun_with_same_as_of_changes_nothing(spark, small_dir):
    out = scratch()
    a = spark_rows(store_jobs.refresh_rollups(spark, small_dir, as_of=AS_OF, out_root=out))
    b = spark_rows(store_jobs.refresh_rollups(spark, small_dir, as_of=AS_OF, out_root=out))
    assert a == b
    top = sinks.read_hours(spark, out, "top_users_by_hour")
    assert top.groupBy("time_start").count().where("count > 20").count() == 0


def test_hour_that_recomputes_empty_loses_its_old_rows(spark):
    out = scratch()
    # A made-up log row for the test.
    rows = [(1, "a.org", dt.datetime(2026, 2, 4, 6, 5), 1, "ann", "T", "", False)]
    cols = "id long, domain string, created_at timestamp, user_id long, user_name string, page_title string, comment string, user_is_bot boolean"
    log = spark.createDataFrame(rows, cols)
    from pagestream.operators import reports
    spine = reports.hour_spine(spark, AS_OF)
    store_jobs.write_rollups(log, out, spine)
    assert sinks.read_hours(spark, out, "domain_stats_by_hour").count() == 1
    store_jobs.write_rollups(log.limit(0), out, spine)
    assert sinks.read_hours(spark, out, "domain_stats_by_hour").count() == 0


def test_backfill_summary_matches_sql(spark, small_dir):
    got = store_jobs.backfill_rollups(spark, small_dir, out_root=scratch())
    sql = """
    WITH g AS (SELECT time_bucket(INTERVAL 1 HOUR, created_at) h, user_id, user_name FROM page_log
               WHERE user_name IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2, 3),
    r AS (SELECT h, least(count(*), 20) AS ranked FROM g GROUP BY h),
    e AS (SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS h, count(*)::BIGINT AS events,
                 count(*) FILTER (WHERE user_is_bot)::BIGINT AS bots, count(DISTINCT domain)::BIGINT AS domains
          FROM page_log GROUP BY 1)
    SELECT e.h, events, bots, domains, coalesce(ranked, 0)::BIGINT FROM e LEFT JOIN r USING (h)"""
    from compare import duck_rows
    assert spark_rows(got) == duck_rows(duck(small_dir), sql)


def test_rebuild_counts(spark, small_dir):
    got = {r["table_name"]: r["row_count"] for r in store_jobs.rebuild_tables_from_log(
        spark, small_dir, out_root=scratch()).collect()}
    log = spark.read.parquet(f"{small_dir}/page_log.parquet")
    want = {name: df.count() for name, df in store_jobs.rebuild_tables(
        log, F.col("id"), F.to_date("created_at")).items()}
    assert got == want
    assert want["domain_page_counts"] == keyed.domain_page_counts(log).count()


def test_merged_tables_are_stored(spark, small_dir):
    out = scratch()
    stored = store_jobs.store_domain_counts(spark, small_dir, out_root=out)
    again = store_jobs.store_domain_counts(spark, small_dir, out_root=out)
    assert spark_rows(stored) == spark_rows(again)


def _slices(spark, data_dir, table):
    """The table's folder split in two stretches of a topic, by arrival."""
    folders = []
    rows = spark.read.parquet(f"{data_dir}/{table}.parquet")
    middle = rows.agg(F.percentile_approx(F.unix_micros("msg_time"), 0.5)).first()[0]
    for part in (F.unix_micros("msg_time") <= middle, F.unix_micros("msg_time") > middle):
        folders.append(scratch())
        rows.where(part).write.parquet(f"{folders[-1]}/{table}.parquet")
    return folders


def test_stretches_of_the_raw_topic_add_up(spark, small_dir):
    out = scratch()
    first, second = _slices(spark, small_dir, "raw_events")
    for stretch in (first, second, first):  # the first one again
        log = store_jobs.ingest_raw_topic(spark, stretch, out_root=out)
    assert spark_rows(log) == spark_rows(topic_jobs.raw_to_log(spark, small_dir))
    rejects = intake.read_rejects(spark, out).select("msg_partition", "msg_offset", "reason", "raw")
    assert spark_rows(rejects) == spark_rows(topic_jobs.raw_reject_rows(spark, small_dir))


def test_merges_go_on_from_stored_tables(spark, small_dir):
    out = scratch()
    first, second = _slices(spark, small_dir, "clean_events")
    for table in ("known_pages", "user_day_tallies"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{first}/{table}.parquet")
    for job, whole in ((store_jobs.store_pages_by_id, merge_jobs.merge_pages_by_id),
                       (store_jobs.store_user_day_counts, merge_jobs.merge_user_day_counts)):
        for stretch in (first, second, first):
            stored = job(spark, stretch, out_root=out)
        assert spark_rows(stored) == spark_rows(whole(spark, small_dir))


def test_daily_runs_end_like_one_merge(spark, small_dir):
    out = scratch()
    report = spark_rows(daily_jobs.load_by_day(spark, small_dir, out_root=out))
    assert spark_rows(daily_jobs.load_by_day(spark, small_dir, out_root=out)) == report
    for table, whole in (("users", merge_jobs.merge_users), ("domain_page_counts", merge_jobs.merge_domain_counts),
                         ("pages_by_user", merge_jobs.clean_pages_by_user)):
        assert spark_rows(parts.read_parts(spark, out, table)) == spark_rows(whole(spark, small_dir))


def test_feed_to_rollups_counts_every_accepted_event(spark, small_dir):
    out = scratch()
    hours = daily_jobs.feed_to_rollups(spark, small_dir, out_root=out).collect()
    log = snapshots.read_batches(spark, out, "log")
    assert hours and sum(s["page_count"] for h in hours for s in h["statistics"]) == log.count()
    assert sum(s["created_by_bots"] for h in hours for s in h["statistics"]) == log.where("user_is_bot").count()
    assert all(len(u["page_titles"]) == u["page_count"] for h in hours for u in h["users"])


def test_publishing_captures_twice_publishes_each_once(spark, small_dir):
    out = scratch()
    first = store_jobs.publish_captures(spark, small_dir, out_root=out)
    again = store_jobs.publish_captures(spark, small_dir, out_root=out)
    want = spark_rows(topic_jobs.capture_publish(spark, small_dir))
    assert spark_rows(first) == want
    assert spark_rows(again) == want
