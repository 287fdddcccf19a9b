"""Answers served from stored rollups and tables equal those computed from the log."""

import pytest

from compare import spark_rows
from pagestream.plans import log_jobs, serving, store_jobs
from streams_util import scratch

AS_OF = "2026-02-04 12:30:00"


@pytest.fixture(scope="module")
def stored(spark, odd_dir):
    rollup_root, tables_root = scratch(), scratch()
    store_jobs.refresh_rollups(spark, odd_dir, as_of=AS_OF, out_root=rollup_root)
    store_jobs.rebuild_tables_from_log(spark, odd_dir, out_root=tables_root)
    return rollup_root, tables_root


def test_hourly_reports_from_rollups(spark, odd_dir, stored):
    rollup_root, _ = stored
    assert spark_rows(serving.domain_stats(spark, rollup_root, AS_OF)) == \
        spark_rows(log_jobs.domain_stats_report(spark, odd_dir, AS_OF))
    assert spark_rows(serving.bot_stats(spark, rollup_root, AS_OF)) == \
        spark_rows(log_jobs.bot_stats_report(spark, odd_dir, AS_OF))
    assert spark_rows(serving.top_users(spark, rollup_root, AS_OF)) == \
        spark_rows(log_jobs.top_users_report(spark, odd_dir, AS_OF))


def test_lookups_from_tables(spark, odd_dir, stored):
    _, tables_root = stored
    log = spark.read.parquet(f"{odd_dir}/page_log.parquet")
    assert spark_rows(serving.domains(spark, tables_root)) == spark_rows(log_jobs.domain_list(spark, odd_dir))
    user = log.where("user_id is not null").select("user_id").first()["user_id"]
    assert spark_rows(serving.user_pages(spark, tables_root, user)) == \
        spark_rows(log_jobs.user_pages(spark, odd_dir, user))
    for domain in ["facts.datahub.example", "", "missing.example"]:
        assert spark_rows(serving.domain_count(spark, tables_root, domain)) == \
            spark_rows(log_jobs.domain_count(spark, odd_dir, domain))
    page = log.where("page_id is not null").select("page_id").first()["page_id"]
    for pid in [page, -1]:
        assert spark_rows(serving.page_by_id(spark, tables_root, pid)) == \
            spark_rows(log_jobs.page_by_id(spark, odd_dir, pid))
    got = serving.user_activity(spark, tables_root, "2026-02-03", "2026-02-04")
    assert spark_rows(got) == spark_rows(log_jobs.user_activity(spark, odd_dir))


def test_deployed_paths(spark, small_dir):
    assert spark_rows(serving.domain_stats_from_rollups(spark, small_dir, out_root=scratch())) == \
        spark_rows(log_jobs.domain_stats_report(spark, small_dir))
    assert spark_rows(serving.user_activity_from_tables(spark, small_dir, out_root=scratch())) == \
        spark_rows(log_jobs.user_activity(spark, small_dir))
