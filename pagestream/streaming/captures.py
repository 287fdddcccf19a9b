"""Publishing landed feed captures as they arrive.

Captures land as Parquet files (``capture_id, stream, opened_at, body``).
The stream picks up new files, cuts each body into frames and publishes the
payloads of complete message frames that hold valid JSON: to Kafka
(unkeyed, ``acks=all``) or to a file topic.  The file source records in the
checkpoint which files it has read, so a restart skips captures already
published, and the file sink commits each batch once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampType)

from pagestream.operators import sse
from pagestream.session import use_utc
from pagestream.sources.topics import kafka_sink_options
from pagestream.streaming.common import with_trigger

CAPTURE_SCHEMA = StructType([
    StructField("capture_id", LongType()),
    StructField("stream", StringType()),
    StructField("opened_at", TimestampType()),
    StructField("body", StringType()),
])


def read_captures(spark: SparkSession, path: str, *, streaming: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed capture files as a batch or as a stream of new files."""
    use_utc(spark)
    if not streaming:
        return spark.read.schema(CAPTURE_SCHEMA).parquet(path)
    reader = spark.readStream.schema(CAPTURE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_capture_text(spark: SparkSession, path: str, *, streaming: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed raw event-stream text files, one capture per file.

    ``capture_id`` is a 64-bit hash of the file path and ``opened_at`` the
    file's modification time, so a re-read names each capture the same way.
    """
    use_utc(spark)
    if streaming:
        reader = spark.readStream.option("wholetext", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.text(path)
    else:
        df = spark.read.text(path, wholetext=True)
    return df.select(F.xxhash64("_metadata.file_path").alias("capture_id"),
                     F.lit("page-create").alias("stream"),
                     F.col("_metadata.file_modification_time").alias("opened_at"),
                     F.col("value").alias("body"))


def start_capture_stream(captures: DataFrame, checkpoint: str, *, topic_path: str | None = None,
                         kafka_servers: str | None = None, kafka_topic: str = "input",
                         trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Publish the payloads of a capture stream."""
    payloads = sse.publishable(captures)
    if kafka_servers:
        writer = (payloads.select(F.col("payload").cast("binary").alias("value")).writeStream
                  .format("kafka").options(**kafka_sink_options(kafka_servers, kafka_topic)))
    else:
        writer = payloads.writeStream.format("parquet").option("path", topic_path)
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()
