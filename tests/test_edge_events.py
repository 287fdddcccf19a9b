"""Hand-written raw messages covering window edges, nulls, duplicates and arrival order."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pagestream.operators import ingest, keyed, reports, rollups

# Made-up raw events for the test; line n arrives n-th (msg_offset = n).
LINES = [
    '{"meta":{"domain":"a.org","dt":"2024-03-01T23:59:59Z"},"page_id":10,"page_title":"Old","performer":{"user_id":2,"user_text":"bob","user_is_bot":false}}',
    '{"meta":{"domain":"a.org","dt":"2024-03-02T00:59:59Z"},"page_id":11,"page_title":"Before","performer":{"user_id":1,"user_text":"ann","user_is_bot":false}}',
    '{"meta":{"domain":"a.org","dt":"2024-03-02T01:00:00Z"},"page_id":12,"page_title":"Start","comment":"hi","page_is_redirect":true,"extra":1,"performer":{"user_id":1,"user_text":"ann","user_is_bot":false}}',
    '{"meta":{"domain":"b.org","dt":"2024-03-02T01:10:00Z"},"page_id":13,"page_title":"Auto","performer":{"user_id":3,"user_text":"robo","user_is_bot":true}}',
    '{"meta":{"domain":"a.org","dt":"2024-03-02T01:59:59.500Z"},"page_id":14,"page_title":"Київ","performer":{"user_id":1,"user_text":"ann"}}',
    '{"meta":{"domain":"b.org","dt":"2024-03-02T06:59:59Z"},"page_id":15,"page_title":"Last","performer":{"user_id":4,"user_is_bot":false}}',
    '{"meta":{"domain":"a.org","dt":"2024-03-02T07:00:00Z"},"page_id":16,"page_title":"After","performer":{"user_id":2,"user_text":"bob","user_is_bot":false}}',
    '{"meta":{"domain":"b.org","dt":"2024-03-02T00:20:00Z"},"page_id":12,"page_title":"Again","performer":{"user_id":1,"user_text":"ann","user_is_bot":false}}',
    '{"meta":{"domain":"b.org","dt":"2024-03-02T01:10:00Z"},"page_id":13,"page_title":"Auto","performer":{"user_id":3,"user_text":"robo","user_is_bot":true}}',
    '{"meta":{"domain":"","dt":"2024-03-02T03:00:00Z"},"page_id":17,"page_title":"Blank","performer":{"user_id":2,"user_text":"bobby","user_is_bot":false}}',
    '{"meta":{"domain":"b.org","dt":"2024-03-02T00:30:00+02:00"},"page_id":18,"page_title":"Offset","performer":{"user_id":5,"user_text":"eve","user_is_bot":false}}',
    '{"meta":{"domain":"a.org","dt":"12:30:00"},"page_id":19,"page_title":"BadTime","performer":{"user_id":1,"user_text":"ann"}}',
    '{"meta":{"domain":"a.org","dt":"2024-03-02T02:00:00Z"},"page_id":20,"page_title":"Anon","performer":{"user_text":"192.0.2.1"}}',
    '{"meta":{"domain":"a.org","dt":"2024-03-02T02:00:00Z"},"page_id":"21","page_title":"Typed","performer":{"user_id":1,"user_text":"ann"}}',
    '{"meta":{"domain":"a.org",',
]
AS_OF = "2024-03-02 08:30:00"


@pytest.fixture(scope="module")
def raw(spark):
    base = dt.datetime(2024, 3, 2, 9)
    rows = [(0, n, base + dt.timedelta(seconds=n), line.encode()) for n, line in enumerate(LINES, start=1)]
    return spark.createDataFrame(rows, "msg_partition int, msg_offset long, msg_time timestamp, value binary")


@pytest.fixture(scope="module")
def log(raw):
    events = ingest.raw_to_events(raw, keep=["msg_offset"])
    return events.withColumnRenamed("msg_offset", "id").cache()


def test_cleaning_keeps_complete_events(raw):
    kept = sorted(r["msg_offset"] for r in ingest.clean_raw(raw, keep=["msg_offset"]).collect())
    assert kept == list(range(1, 13))


def test_log_rejects_time_without_date(log):
    assert sorted(r["id"] for r in log.collect()) == list(range(1, 12))


def test_domain_report_window_edges(log):
    rows = reports.domain_stats_report(log, AS_OF).collect()
    got = {r["time_start"]: [(s["domain"], s["page_count"]) for s in r["statistics"]] for r in rows}
    assert got == {
        "2024-03-02T01:00:00": [("a.org", 2), ("b.org", 2)], "2024-03-02T02:00:00": [],
        "2024-03-02T03:00:00": [("", 1)], "2024-03-02T04:00:00": [], "2024-03-02T05:00:00": [],
        "2024-03-02T06:00:00": [("b.org", 1)]}
    assert [r["time_end"] for r in rows][0] == "2024-03-02T02:00:00"


def test_bot_report_has_no_zero_rows(log):
    rows = reports.bot_stats_report(log, AS_OF).collect()
    got = {r["time_start"]: [(s["domain"], s["created_by_bots"]) for s in r["statistics"]] for r in rows}
    assert got["2024-03-02T01:00:00"] == [("b.org", 2)]
    assert all(v == [] for k, v in got.items() if k != "2024-03-02T01:00:00")


def test_top_users_ties_and_null_names(log):
    rows = reports.top_users_report(log, AS_OF).collect()
    got = {r["time_start"]: [(u["user_name"], u["page_count"], u["page_titles"]) for u in r["users"]] for r in rows}
    assert got["2024-03-02T01:00:00"] == [("ann", 2, ["Start", "Київ"]), ("robo", 2, ["Auto", "Auto"])]
    assert got["2024-03-02T03:00:00"] == [("bobby", 1, ["Blank"])]
    assert sum(len(v) for v in got.values()) == 3


def test_lookups(spark, log):
    assert [r["domain"] for r in reports.domain_list(log).orderBy("position").collect()] == ["a.org", "b.org"]
    pages = {r["page_id"]: r["dt"] for r in reports.user_pages(log, 1).collect()}
    assert pages == {11: dt.datetime(2024, 3, 2, 0, 59, 59), 12: dt.datetime(2024, 3, 2, 0, 20),
                     14: dt.datetime(2024, 3, 2, 1, 59, 59, 500000)}
    counts = keyed.domain_page_counts(log)
    assert reports.domain_count(counts, "a.org").first()["page_count"] == 5
    assert reports.domain_count(counts, "b.org").first()["page_count"] == 5
    assert reports.domain_count(counts, "").first()["page_count"] == 1
    assert reports.domain_count(counts, "c.org").first()["page_count"] == 0
    hit = reports.page_by_id(log, 12).first()
    assert (hit["page_title"], hit["domain"], hit["dt"]) == ("Again", "b.org", "2024-03-02T00:20:00")
    miss = reports.page_by_id(log, 19).first()
    assert (miss["page_id"], miss["page_title"], miss["domain"], miss["dt"]) == (19, "Not found", "", "N/A")
    half = reports.page_by_id(log, 14).first()
    assert half["dt"] == "2024-03-02T01:59:59.500000"


def test_activity_uses_latest_names(log):
    daily = keyed.user_daily_counts(log, F.col("event_date"))
    totals = reports.user_totals(daily, "2024-03-01", "2024-03-02")
    names = keyed.latest_user_names(log, F.col("id"))
    rows = reports.user_activity(totals, names).orderBy("position").collect()
    assert [(r["user_name"], r["page_count"]) for r in rows] == [
        ("ann", 4), ("bobby", 3), ("robo", 2), ("Unknown", 1), ("eve", 1)]
    assert reports.user_totals(daily, "2024-03-03", "2024-03-01").count() == 0


def test_first_arrival_and_local_date(log):
    firsts = {r["domain"]: r["created_at"] for r in keyed.first_seen_domains(log, F.col("id")).collect()}
    assert firsts["b.org"] == dt.datetime(2024, 3, 2, 1, 10)
    daily = {(r["dt"], r["user_id"]): r["page_count"]
             for r in keyed.user_daily_counts(log, F.col("event_date")).collect()}
    assert daily[(dt.date(2024, 3, 2), 5)] == 1


def test_latest_events(log):
    rows = reports.latest_events(log, 3).orderBy("position").collect()
    assert [r["id"] for r in rows] == [7, 6, 10]


def test_trailing_hours_half_open(log):
    ids = sorted(r["id"] for r in rollups.trailing_hours(log, AS_OF).collect())
    assert ids == [3, 4, 5, 6, 9, 10]
