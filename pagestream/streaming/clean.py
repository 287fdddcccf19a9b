"""The cleaning stream: raw topic -> clean topic.

Stateless: parse, flatten, drop incomplete events and re-encode, in one
code-generated stage per micro-batch.  With a Kafka sink the records are
published unkeyed with ``acks=all``; with a file sink the clean topic is a
folder of Parquet files that carries the raw message's coordinates.  The
checkpoint makes a restart neither lose nor repeat a message (the file sink
commits each batch once; Kafka delivery is at-least-once per Kafka's own
guarantees).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagestream.operators import ingest
from pagestream.schemas import ARRIVAL_ORDER
from pagestream.sources.topics import kafka_sink_options, to_kafka_frame
from pagestream.streaming.common import with_trigger


def cleaned(raw: DataFrame) -> DataFrame:
    """Clean-topic records of a raw message stream: envelope plus flat JSON value."""
    return (ingest.clean_raw(raw, keep=ARRIVAL_ORDER)
            .select(*ARRIVAL_ORDER, F.col("value").cast("binary").alias("value")))


def start_clean_stream(raw: DataFrame, checkpoint: str, *, topic_path: str | None = None,
                       kafka_servers: str | None = None, kafka_topic: str = "processed",
                       trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start the cleaning stream into a file topic (``topic_path``) or Kafka."""
    out = cleaned(raw)
    if kafka_servers:
        writer = (to_kafka_frame(out).writeStream.format("kafka")
                  .options(**kafka_sink_options(kafka_servers, kafka_topic)))
    else:
        writer = out.writeStream.format("parquet").option("path", topic_path)
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start()
