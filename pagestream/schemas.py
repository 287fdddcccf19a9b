"""Schemas of the events at each hop and of the derived tables."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, LongType, StringType, StructField,
                               StructType)

# Nested event as published on the raw topic; only these fields are read.
RAW_EVENT = StructType([
    StructField("meta", StructType([
        StructField("domain", StringType()),
        StructField("dt", StringType()),
    ])),
    StructField("page_id", LongType()),
    StructField("page_title", StringType()),
    StructField("comment", StringType()),
    StructField("page_is_redirect", BooleanType()),
    StructField("performer", StructType([
        StructField("user_id", LongType()),
        StructField("user_text", StringType()),
        StructField("user_is_bot", BooleanType()),
    ])),
])

# Flat event on the clean topic, in the order the cleaning job writes it.
CLEAN_FIELDS = ["domain", "created_at", "page_id", "page_title", "comment",
                "is_redirect", "user_id", "user_name", "user_is_bot"]

# The loader reads eight fields; the bot flag is read as text.
CLEAN_EVENT_READ = StructType([
    StructField("domain", StringType()),
    StructField("created_at", StringType()),
    StructField("page_id", LongType()),
    StructField("page_title", StringType()),
    StructField("user_id", LongType()),
    StructField("user_name", StringType()),
    StructField("comment", StringType()),
    StructField("user_is_bot", StringType()),
])

# Fields an event must carry to be kept.
REQUIRED_FIELDS = ["domain", "created_at", "page_id", "page_title", "user_id"]

# Columns of a typed, accepted event as appended to the log.
EVENT_COLUMNS = ["domain", "created_at", "event_date", "page_id", "page_title",
                 "user_id", "user_name", "comment", "user_is_bot"]

# Topic message envelope (Kafka-style).
MESSAGE_KEY = ["msg_partition", "msg_offset"]
ARRIVAL_ORDER = ["msg_time", "msg_partition", "msg_offset"]
