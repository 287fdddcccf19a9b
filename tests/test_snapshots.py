"""Append-only storage: newest run wins, uncommitted batch attempts are never read."""

from compare import spark_rows
from pyspark.sql import functions as F

from pagestream.sources import parts, snapshots
from streams_util import scratch


def test_newest_run_replaces_the_table(spark):
    root = scratch()
    for row in [(1, "a"), (2, "b")]:
        parts.write_parts(spark.createDataFrame([row], "k long, v string"), root, "t", F.lit("all"), ["k"])
    assert [tuple(r) for r in parts.read_parts(spark, root, "t").collect()] == [(2, "b")]


def test_only_committed_attempts_count_once(spark):
    root = scratch()
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    snapshots.write_batch(rows, root, "t", 0, "0001")
    snapshots.commit_batch(spark, root, 0, "0001")
    snapshots.write_batch(rows, root, "t", 1, "0002")  # crashed before its commit
    snapshots.write_batch(rows, root, "t", 1, "0003")  # the replay of batch 1
    snapshots.commit_batch(spark, root, 1, "0003")
    snapshots.write_batch(rows.limit(1), root, "t", 2, "0004")  # never committed
    got = snapshots.read_batches(spark, root, "t").select("batch_id", "k", "v")
    assert spark_rows(got) == spark_rows(spark.createDataFrame(
        [(0, 1, "a"), (0, 2, "b"), (1, 1, "a"), (1, 2, "b")], "batch_id int, k long, v string"))
