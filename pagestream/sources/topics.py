"""Topics: Kafka when a broker is configured, landed Parquet files otherwise.

A topic message has ``msg_partition``, ``msg_offset``, ``msg_time`` and a
binary ``value``.  The Kafka source names these ``partition``, ``offset``,
``timestamp``; ``from_kafka`` renames them so every job sees one envelope.
Arrival order is ``(msg_time, msg_partition, msg_offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StructField,
                               StructType, TimestampType)

from pagestream.session import use_utc

MESSAGE_SCHEMA = StructType([
    StructField("msg_partition", IntegerType()),
    StructField("msg_offset", LongType()),
    StructField("msg_time", TimestampType()),
    StructField("value", BinaryType()),
])


def kafka_options(servers: str, topic: str, starting: str = "latest",
                  extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options of a Kafka subscription; addresses and credentials come from the caller."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting,
            "failOnDataLoss": "true"}
    opts.update(extra or {})
    return opts


def from_kafka(df: DataFrame) -> DataFrame:
    """Kafka source columns to the message envelope."""
    return df.select(F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                     F.col("timestamp").alias("msg_time"), "value")


def read_topic(spark: SparkSession, *, path: str | None = None, kafka: dict[str, str] | None = None,
               streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a topic as a batch or a stream.

    ``kafka``: options from ``kafka_options`` ('earliest' replays the topic
    from its start).  ``path``: a folder of landed Parquet message files; a
    stream picks up new files as they land.
    """
    use_utc(spark)
    if kafka is not None:
        reader = spark.readStream if streaming else spark.read
        opts = dict(kafka)
        if not streaming:
            opts.setdefault("endingOffsets", "latest")
            if opts.get("startingOffsets") == "latest":
                opts["startingOffsets"] = "earliest"
        return from_kafka(reader.format("kafka").options(**opts).load())
    if path is None:
        raise ValueError("read_topic needs a path or Kafka options")
    if not streaming:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_sink_options(servers: str, topic: str, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Producer options: unkeyed messages acknowledged by all in-sync replicas."""
    opts = {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.acks": "all"}
    opts.update(extra or {})
    return opts


def to_kafka_frame(df: DataFrame, value: str = "value") -> DataFrame:
    """Only the message value: records are published without a key."""
    return df.select(F.col(value).cast("binary").alias("value"))


def publish(df: DataFrame, *, servers: str | None = None, topic: str | None = None,
            path: str | None = None, value: str = "value") -> None:
    """Publish rows' ``value`` as a batch: to Kafka (unkeyed, ``acks=all``) or as
    Parquet message files appended to a file topic folder."""
    if servers:
        (to_kafka_frame(df, value).write.format("kafka")
         .options(**kafka_sink_options(servers, topic or "input")).save())
    elif path:
        df.write.mode("append").parquet(path)
    else:
        raise ValueError("publish needs Kafka servers or a path")


def read_landed_lines(spark: SparkSession, path: str, *, streaming: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed JSON-lines files as topic messages, one message per non-empty line.

    A text source has no line numbers, so each file is read whole and split:
    ``msg_partition`` is a hash of the file path, ``msg_offset`` the line's
    position in its file and ``msg_time`` the file's modification time, which
    together give a repeatable arrival order.  Files are expected to be small
    landed chunks.
    """
    use_utc(spark)
    if streaming:
        reader = spark.readStream.option("wholetext", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        files = reader.text(path)
    else:
        files = spark.read.text(path, wholetext=True)
    lines = files.select(
        F.pmod(F.xxhash64("_metadata.file_path"), F.lit(1 << 31)).cast("int").alias("msg_partition"),
        F.col("_metadata.file_modification_time").alias("msg_time"),
        F.posexplode(F.split("value", "\n")).alias("pos", "line"))
    return lines.where(F.length("line") > 0).select(
        "msg_partition", F.col("pos").cast("long").alias("msg_offset"), "msg_time",
        F.col("line").cast("binary").alias("value"))
