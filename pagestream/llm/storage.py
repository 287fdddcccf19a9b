"""Cutting lineage through the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagestream.session import work_dir


def prepare(spark: SparkSession) -> None:
    """Name the shared checkpoint folder to Spark, where that hasn't been done yet.

    The folder is the session's ``spark.checkpoint.dir``; where none is set, one beside the
    warehouse is used, which driver and executors share as well.
    """
    if not spark.sparkContext.getCheckpointDir():
        folder = (spark.conf.get("spark.checkpoint.dir", None)
                  or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
        spark.sparkContext.setCheckpointDir(folder)


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    Later steps then survive lost executors without repeating earlier ones.
    """
    prepare(df.sparkSession)
    return df.checkpoint()


def cut_texts(df: DataFrame) -> DataFrame:
    """Like ``cut``, but as a compressed table, which takes less room where rows hold texts."""
    prepare(df.sparkSession)
    path = work_dir(df.sparkSession, "texts")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
