"""Landing topic rows as files, one file per micro-batch, for stream tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from pagestream.sources.topics import MESSAGE_SCHEMA


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def land(df, folder: str, slices: int) -> list[str]:
    """Write ``df`` as ``slices`` folders in arrival order; returns their paths."""
    rows = df.orderBy("msg_time", "msg_partition", "msg_offset").collect()
    size = max(1, -(-len(rows) // slices))
    paths = []
    for i in range(0, len(rows), size):
        path = f"{folder}/slice-{i // size:04d}"
        df.sparkSession.createDataFrame(rows[i:i + size], df.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def topic_stream(spark, folder: str):
    return (spark.readStream.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", "1").parquet(folder))


def arrival_key():
    return F.struct("msg_time", "msg_partition", "msg_offset")
