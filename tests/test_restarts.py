"""Stored jobs that stop at any of their writes, or run while a day's messages are still arriving, end like one clean run."""

import pytest
from pyspark.sql import DataFrameWriter, functions as F

from compare import spark_rows
from pagestream.plans import daily_jobs, merge_jobs, store_jobs
from pagestream.sources import intake, parts, snapshots
from streams_util import scratch

TABLES = ["known_pages", "known_users", "user_day_tallies", "domain_firsts", "domain_tallies", "page_log", "feed_captures"]


@pytest.fixture(scope="module")
def two_days(spark, small_dir):
    """The tables with the first two days of the clean topic, and with a part of them: the first day and a half."""
    topic = spark.read.parquet(f"{small_dir}/clean_events.parquet")
    first = topic.agg(F.to_date(F.min("msg_time"))).first()[0]
    hours = F.timestamp_diff("HOUR", F.lit(first).cast("timestamp"), F.col("msg_time"))
    folders = []
    for upto in (48, 36):
        folders.append(scratch())
        topic.where(hours < upto).write.parquet(f"{folders[-1]}/clean_events.parquet")
        for table in TABLES:
            spark.read.parquet(f"{small_dir}/{table}.parquet").limit(400).write.parquet(f"{folders[-1]}/{table}.parquet")
    return folders


def stop_at(monkeypatch, number, after):
    """Make the job's write of this number fail, before or after its files are written."""
    write, calls = DataFrameWriter.parquet, []

    def stopping(self, *args, **kwargs):
        calls.append(1)
        if len(calls) == number and not after:
            raise KeyboardInterrupt
        write(self, *args, **kwargs)
        if len(calls) == number:
            raise KeyboardInterrupt

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)


@pytest.fixture(scope="module")
def appended(spark, two_days):
    return spark_rows(daily_jobs.append_to_log(spark, two_days[0], out_root=scratch()))


@pytest.mark.parametrize("write", range(1, 7))
def test_a_stopped_append_goes_on(spark, two_days, appended, monkeypatch, write):
    out = scratch()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        stop_at(patch, write, after=write % 2)
        daily_jobs.append_to_log(spark, two_days[0], out_root=out)
    assert spark_rows(daily_jobs.append_to_log(spark, two_days[0], out_root=out)) == appended
    assert intake.read_rejects(spark, out).groupBy("msg_partition", "msg_offset").count().where("count > 1").isEmpty()


def test_appends_during_a_day_add_up(spark, two_days, appended):
    out = scratch()
    for folder in (two_days[1], two_days[0], two_days[0]):
        log = daily_jobs.append_to_log(spark, folder, out_root=out)
    assert spark_rows(log) == appended
    assert intake.read_ledger(spark, out).batches == 3


def rows_of(spark, out):
    return {table: spark_rows(parts.read_parts(spark, out, table)) for table in parts.LAYOUTS}


@pytest.fixture(scope="module")
def loaded(spark, two_days):
    out = scratch()
    return spark_rows(daily_jobs.load_by_day(spark, two_days[0], out_root=out)), rows_of(spark, out)


@pytest.mark.parametrize("write", [1, 2, 5, 12, 14, 23])
def test_a_stopped_load_goes_on(spark, two_days, loaded, monkeypatch, write):
    out = scratch()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        stop_at(patch, write, after=write % 2)
        daily_jobs.load_by_day(spark, two_days[0], out_root=out)
    assert (spark_rows(daily_jobs.load_by_day(spark, two_days[0], out_root=out)), rows_of(spark, out)) == loaded


def test_a_day_that_grows_is_loaded_anew(spark, two_days, loaded):
    out = scratch()
    daily_jobs.load_by_day(spark, two_days[1], out_root=out)
    assert (spark_rows(daily_jobs.load_by_day(spark, two_days[0], out_root=out)), rows_of(spark, out)) == loaded
    versions = len(parts.read_versions(spark, out, "users"))
    daily_jobs.load_by_day(spark, two_days[0], out_root=out)
    assert len(parts.read_versions(spark, out, "users")) == versions == 3


def test_the_whole_chain_again_adds_nothing(spark, two_days):
    out = scratch()
    first = spark_rows(daily_jobs.feed_to_rollups(spark, two_days[0], out_root=out))
    size = snapshots.read_batches(spark, out, "log").count()
    assert spark_rows(daily_jobs.feed_to_rollups(spark, two_days[0], out_root=out)) == first
    assert snapshots.read_batches(spark, out, "log").count() == size > 0


def test_a_small_merge_leaves_most_parts_alone(spark, two_days):
    out, few = scratch(), scratch()
    store_jobs.store_pages_by_id(spark, two_days[1], out_root=out)
    before = parts.read_version(spark, out, "pages_by_id")
    rest = intake.beyond(spark.read.parquet(f"{two_days[0]}/clean_events.parquet"), before.offsets).orderBy("msg_time").limit(3)
    rest.write.parquet(f"{few}/clean_events.parquet")
    store_jobs.store_pages_by_id(spark, few, out_root=out)
    after = parts.read_version(spark, out, "pages_by_id")
    rewritten = [part for part, run in after.runs.items() if before.runs.get(part) != run]
    assert after.number == 2 and 1 <= len(rewritten) <= 3 and len(after.runs) == parts.BUCKETS


def test_the_newest_version_is_found_by_a_few_tries():
    for newest in (0, 1, 2, 3, 7, 8, 1000):
        tried = []
        assert parts.last_number(lambda n: tried.append(n) or n <= newest) == newest
        assert len(tried) <= 2 * max(newest, 1).bit_length() + 1


def test_a_lookup_opens_one_part_and_few_row_groups(spark, tmp_path):
    import pyarrow.parquet as pq
    pages = spark.range(200_000).selectExpr("id as page_id", "uuid() as page_title", "'d' as domain", "timestamp_seconds(id) as dt")
    spark.conf.set("parquet.block.size", str(1 << 18))
    try:
        parts.write_table(pages, str(tmp_path), "pages_by_id")
    finally:
        spark.conf.unset("parquet.block.size")
    found = parts.read_key(spark, str(tmp_path), "pages_by_id", 77_777)
    assert [r.page_id for r in found.collect()] == [77_777]
    files = found.inputFiles()
    groups = [meta.row_group(i).column(0).statistics for f in files for meta in [pq.read_metadata(f.removeprefix("file://"))] for i in range(meta.num_row_groups)]
    assert len({f.split("/part=")[1].split("/")[0] for f in files}) == 1
    assert sum(g.min <= 77_777 <= g.max for g in groups) <= len(files)


def test_day_loads_equal_one_merge(spark, two_days, loaded):
    _, tables = loaded
    assert tables["user_page_counts_by_date"] == spark_rows(merge_jobs.merge_user_day_counts(spark, two_days[0]))
    assert tables["pages_by_id"] == spark_rows(merge_jobs.merge_pages_by_id(spark, two_days[0]))
