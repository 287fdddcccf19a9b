"""Jobs over the raw and clean topics and the landed feed captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream.functions.jsonfn import decode_utf8, json_kind, meta_id
from pagestream.operators import audits, ingest, reports, sse
from pagestream.operators.ordering import number_rows
from pagestream.plans.log_jobs import AS_OF
from pagestream.schemas import EVENT_COLUMNS, MESSAGE_KEY
from pagestream.sources.tables import read_table

KEY = MESSAGE_KEY


def _raw(spark, data_dir):
    return read_table(spark, data_dir, "raw_events")


def _clean(spark, data_dir):
    return read_table(spark, data_dir, "clean_events")


# ------------------------------------------------------------ raw topic

def valid_json_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages whose payload is one valid JSON value; ``is_object`` flags objects."""
    kinds = _raw(spark, data_dir).select(*KEY, json_kind(F.col("value")).alias("kind"))
    return kinds.where(F.col("kind").isNotNull()).select(*KEY, (F.col("kind") == "object").alias("is_object"))


def parse_flatten_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw message parsed with the nested event schema and flattened to nine fields."""
    return ingest.flatten_raw(ingest.parse_raw(_raw(spark, data_dir)), keep=KEY)


def clean_raw_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job over the raw topic: complete events re-encoded as flat JSON."""
    return ingest.clean_raw(_raw(spark, data_dir), keep=KEY)


def payload_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event id of each raw message as the producer logs it, 'no_id' when absent."""
    raw = _raw(spark, data_dir)
    return raw.select(*KEY, meta_id(decode_utf8(F.col("value"))).alias("meta_id"))


def replay_raw_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounded replay of the raw topic from its earliest offsets, numbered by arrival."""
    raw = _raw(spark, data_dir).select(*KEY, "msg_time", decode_utf8(F.col("value")).alias("text"))
    return number_rows(raw, [F.col("msg_time"), F.col("msg_partition"), F.col("msg_offset")])


def raw_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages delivered more than once with identical bytes."""
    return audits.raw_redeliveries(_raw(spark, data_dir))


def raw_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw topic straight to typed log events (required fields and time checked)."""
    return ingest.raw_to_events(_raw(spark, data_dir), keep=KEY)


def raw_reject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ingest's quarantine: raw messages not accepted, with the first reason."""
    return ingest.raw_rejects(_raw(spark, data_dir), keep=KEY)


def raw_to_domain_stats(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """From the raw topic to the six-hour domain report in one job."""
    events = ingest.raw_to_events(_raw(spark, data_dir))
    return reports.domain_stats_report(events.select("domain", "created_at"), as_of)


# ------------------------------------------------------------ clean topic

def parse_clean_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-topic messages parsed into the eight loader fields, bot flag as text."""
    parsed = ingest.parse_clean(_clean(spark, data_dir), keep=KEY)
    return parsed.select(*KEY, "domain", "created_at", "page_id", "page_title", "user_id",
                         "user_name", "comment", "user_is_bot")


def normalize_clean_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events from every clean message whose time parses; no required-field check."""
    parsed = ingest.parse_clean(_clean(spark, data_dir), keep=KEY)
    typed = ingest.normalize(parsed).where(F.col("created_at").isNotNull())
    return typed.select(*KEY, *EVENT_COLUMNS)


def load_clean_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted typed events of the clean topic, as the loader appends them to the log."""
    return ingest.load_clean(_clean(spark, data_dir), keep=KEY)


def reject_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: clean messages not loaded, with the first reason that applies."""
    classified = ingest.classify_clean(_clean(spark, data_dir), keep=KEY)
    return ingest.rejected_messages(classified, keep=KEY)


def reject_counts_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected clean messages per hour of broker time and reason."""
    classified = ingest.classify_clean(_clean(spark, data_dir), keep=KEY + ["msg_time"])
    return audits.reject_counts_by_reason(ingest.rejected_messages(classified, keep=["msg_time"]))


def offset_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events whose date as written differs from their UTC date."""
    return audits.offset_date_mismatch(ingest.load_clean(_clean(spark, data_dir), keep=KEY))


# ------------------------------------------------------------ captures

def sse_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete frame of the landed captures with type, id, data and publish flag."""
    return sse.sse_frames(read_table(spark, data_dir, "feed_captures", ["capture_id", "body"]))


def capture_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads the producer publishes from the landed captures."""
    return sse.publishable(read_table(spark, data_dir, "feed_captures", ["capture_id", "body"]))
