"""Distributed numbering, block-wise running maxima and the sketches."""

import datetime as dt
import random

from pyspark.sql import functions as F

from pagestream.operators import sketches
from pagestream.operators.ordering import number_rows


def test_number_rows_matches_a_sort(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 20), rng.choice(["a", "b", None])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, k long, s string")
    got = number_rows(df, [F.desc("k"), F.asc("s"), F.asc("id")], partitions=5).collect()
    want = sorted(rows, key=lambda r: (-r[1], (r[2] is not None, r[2] or ""), r[0]))
    assert {r["id"]: r["position"] for r in got} == {r[0]: i + 1 for i, r in enumerate(want)}


def test_misra_gries_bounds(spark):
    rng = random.Random(11)
    hour = dt.datetime(2026, 2, 2, 5)
    rows = []
    for u in range(3000):  # a long tail of small performers
        rows += [(hour + dt.timedelta(seconds=u % 3600), 1000 + u)] * rng.randint(1, 3)
    rows += [(hour, 1)] * 900 + [(hour, 2)] * 400  # two heavy performers
    df = spark.createDataFrame(rows, "created_at timestamp, user_id long").repartition(6)
    got = {r["user_id"]: r["est_count"] for r in sketches.approx_top_users_per_hour(df, counters=50).collect()}
    n = len(rows)
    true = {}
    for _, u in rows:
        true[u] = true.get(u, 0) + 1
    assert len(got) <= 20
    for u, c in true.items():
        if c >= 0.05 * n:
            assert u in got
    for u, est in got.items():
        assert true[u] - n / 51 <= est <= true[u]


def test_distinct_estimate(spark):
    hour = dt.datetime(2026, 2, 2, 5)
    rows = [(hour, "a.org", u % 700) for u in range(5000)]
    df = spark.createDataFrame(rows, "created_at timestamp, domain string, user_id long")
    est = sketches.approx_distinct_users_per_hour(df).collect()[0]["est_users"]
    assert abs(est - 700) <= 0.05 * 700


def test_titles_gathered_in_chunks_keep_arrival_order(spark, small_dir, monkeypatch):
    from compare import duck, duck_rows, spark_rows, sql_of
    from pagestream.operators import rollups
    monkeypatch.setattr(rollups, "CHUNK_ROWS", 3)  # many chunks per group
    log = spark.read.parquet(f"{small_dir}/page_log.parquet")
    assert spark_rows(rollups.hourly_user_pages(log)) == duck_rows(duck(small_dir), sql_of("hourly_user_pages"))
