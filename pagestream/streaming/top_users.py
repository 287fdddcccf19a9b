"""Top performers per hour kept current from the clean-topic stream.

Ranking is not a streaming operator, so each micro-batch (1) appends its
named events to a per-hour store partitioned by hour, (2) finds the hours it
touched and (3) re-ranks exactly those hours from the store, replacing their
stored top-k rows whole.  Reading the store for the touched hours prunes the
other hour partitions.  The result does not depend on batching: titles are
ordered by the arrival key, not by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagestream.functions.timefn import floor_hour
from pagestream.operators import rollups
from pagestream.operators.keyed import arrival
from pagestream.schemas import ARRIVAL_ORDER
from pagestream.sources import sinks, snapshots
from pagestream.streaming.common import with_trigger
from pagestream.streaming.tables import accepted_stream

ROWS = "hour_user_rows"
RANKED = "top_users_by_hour"


def _named_rows(events: DataFrame) -> DataFrame:
    return (events.where(F.col("user_name").isNotNull())
            .select(floor_hour(F.col("created_at")).alias("time_start"), "user_id", "user_name",
                    "page_title", arrival(ARRIVAL_ORDER).alias("seq"), "created_at"))


def rerank_batch(batch: DataFrame, batch_id: int, out_root: str, k: int = 20) -> None:
    spark = batch.sparkSession
    attempt = snapshots.new_run_id()
    # Rebalanced, an hour's rows lie in few files however many tasks read the batch.
    rows = _named_rows(batch).hint("rebalance", "time_start")
    snapshots.write_batch(rows, out_root, ROWS, batch_id, attempt, partition_by=["time_start"])
    snapshots.commit_batch(spark, f"{out_root}/{ROWS}", batch_id, attempt)
    stored = snapshots.read_batches(spark, out_root, ROWS, commits=f"{out_root}/{ROWS}")
    # From the stored rows' folders, so that the batch is parsed only once.
    touched = stored.where(F.col("batch_id") == batch_id).select("time_start").distinct()
    # The touched hours are few; joining on the partition column lets Spark
    # prune the store's other hour partitions.
    current = stored.join(F.broadcast(touched), "time_start", "left_semi")
    ranked = rollups.top_users_per_hour(current, k, order="seq")
    sinks.write_hours({RANKED: ranked}, touched, out_root)


def start_top_users_stream(clean: DataFrame, out_root: str, checkpoint: str, *, k: int = 20,
                           trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    events = accepted_stream(clean)
    writer = (events.writeStream
              .foreachBatch(lambda df, batch_id: rerank_batch(df, batch_id, out_root, k))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()


def read_top_users(spark: SparkSession, out_root: str) -> DataFrame:
    """Stored ranking: per hour the newest re-ranked rows."""
    return sinks.read_hours(spark, out_root, RANKED).select(
        "time_start", "rank", "user_id", "user_name", "page_count", "page_titles")
