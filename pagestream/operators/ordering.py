"""Distributed row numbering.

A global ``row_number()`` window with no partition key runs in one task.
``number_rows`` instead range-partitions the rows by the sort key, numbers
them inside each partition and adds the row count of all earlier partitions,
so the work spreads over as many tasks as there are ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ID_SHIFT = 1 << 33  # monotonically_increasing_id puts the partition id above bit 33


def number_rows(df: DataFrame, order: list[Column], name: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order``.

    ``order`` must be a total order (end with a unique key) for the numbering
    to be repeatable.  ``partitions`` defaults to the shuffle partition count.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # Range bounds come from sampling, so two evaluations could split rows
    # differently.  A reliable checkpoint (in the cluster's checkpoint dir)
    # fixes each row's partition and index once; the counts and the numbers
    # below both read it, and a lost executor cannot change them.
    tagged = ranged.withColumns({"_part": F.spark_partition_id(),
                                 "_mid": F.monotonically_increasing_id()}).checkpoint(eager=True)
    local = tagged.withColumn("_local", F.col("_mid") - F.col("_part").cast("long") * _ID_SHIFT + 1)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    # One row per range partition: the size is bounded by ``n``.
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_part", "_mid", "_local", "_offset"))
