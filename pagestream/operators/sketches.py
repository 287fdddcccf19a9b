"""Approximate hourly aggregates with bounded error.

``approx_top_users_per_hour`` keeps a Misra-Gries summary of each hour in each
input partition (at most ``counters`` performers), folding one Arrow batch
at a time into it, ships only those
summaries through the shuffle and merges them per hour: counters are summed
and the (counters+1)-th largest sum is subtracted.  Every estimate is at most
the true count and at least the true count minus N/(counters+1), N being the
hour's rows; with the default 1000 counters every performer holding 5% of an
hour is guaranteed to rank in its top 20.

``approx_distinct_users_per_hour`` uses Spark's HyperLogLog++ aggregate with a
2% relative standard deviation: 4096 registers (about 3 KB) per hour and
domain, and 99.7% of estimates within 6%.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The Arrow-batched helpers below run on executors; ship this module's code
# with them so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from pagestream.functions.timefn import floor_hour

SUMMARY_SCHEMA = "time_start timestamp, user_id long, c long"


def _reduce(counts: pd.Series, counters: int) -> pd.Series:
    """Keep at most ``counters`` entries: subtract the (counters+1)-th largest count."""
    if len(counts) <= counters:
        return counts
    cut = counts.nlargest(counters + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summaries(counters: int):
    """Misra-Gries summary per (input partition, hour).

    Each Arrow batch is counted exactly and folded into the running summary
    of its hour, which is cut back to ``counters`` entries; memory stays at
    about ``counters`` entries per hour however large the partition is.
    """
    def summarize(batches):
        running: dict = {}
        for batch in batches:
            if not len(batch):
                continue
            counts = batch.groupby(["time_start", "user_id"], sort=False).size()
            for hour, per_user in counts.groupby(level=0, sort=False):
                per_user = per_user.droplevel(0)
                if hour in running:
                    per_user = running[hour].add(per_user, fill_value=0)
                running[hour] = _reduce(per_user, counters)
        for hour, per_user in running.items():
            yield pd.DataFrame({"time_start": hour, "user_id": per_user.index.astype("int64"),
                                "c": per_user.to_numpy().astype("int64")})
    return summarize


def approx_top_users_per_hour(log: DataFrame, k: int = 20, counters: int = 1000) -> DataFrame:
    rows = (log.where(F.col("user_id").isNotNull())
            .select(floor_hour(F.col("created_at")).alias("time_start"), "user_id"))
    summaries = rows.mapInPandas(_summaries(counters), SUMMARY_SCHEMA)
    merged = (summaries.groupBy("time_start", "user_id").agg(F.sum("c").alias("c")))
    by_size = Window.partitionBy("time_start").orderBy(F.desc("c"), "user_id")
    ranked = merged.withColumn("_r", F.row_number().over(by_size))
    cut = (ranked.where(F.col("_r") == counters + 1)
           .select("time_start", F.col("c").alias("_cut")))
    estimated = (ranked.where(F.col("_r") <= k).join(cut, "time_start", "left")
                 .withColumn("est_count", F.col("c") - F.coalesce(F.col("_cut"), F.lit(0)))
                 .where(F.col("est_count") > 0))
    return estimated.select("time_start", "user_id", F.col("est_count").cast("long"))


def approx_distinct_users_per_hour(log: DataFrame, rsd: float = 0.02) -> DataFrame:
    return (log.groupBy(floor_hour(F.col("created_at")).alias("time_start"), "domain")
            .agg(F.approx_count_distinct("user_id", rsd).alias("est_users")))
