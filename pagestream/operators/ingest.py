"""From topic messages to typed events.

Raw messages carry a nested JSON event; the cleaning step flattens nine
fields, drops incomplete events and re-encodes them as compact flat JSON.
The loading step parses the flat JSON, checks required fields and the event
time, and produces typed events ready for the log.  All work is built-in
column expressions, so it fuses into one code-generated stage with no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from pagestream.functions.jsonfn import decode_utf8, parse_object
from pagestream.functions.timefn import local_date, parse_event_time
from pagestream.schemas import (CLEAN_EVENT_READ, CLEAN_FIELDS, EVENT_COLUMNS,
                                RAW_EVENT, REQUIRED_FIELDS)


def is_json_object(text: Column) -> Column:
    """True when the text parses as JSON and its value is an object."""
    return parse_object(text, StructType([StructField("any", BooleanType())])).isNotNull()


def parsed_once(parsed: Column) -> Column:
    """Wrap a parse so filters on its fields are not pushed beneath it.

    Catalyst would otherwise copy the whole ``from_json`` into every pushed
    predicate, parsing each message once per tested field.  A generator is a
    barrier for that rewrite, so the message is parsed exactly once.
    """
    return F.explode(F.array(parsed))


def parse_raw(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``event``: the message decoded with the nested raw event schema.

    Unknown fields are ignored, names match case-sensitively, a field of the
    wrong JSON type is null and anything that is not a JSON object gives a
    struct of nulls.
    """
    parsed = parse_object(decode_utf8(F.col(value)), RAW_EVENT)
    return df.select("*", parsed_once(parsed).alias("event"))


def flatten_raw(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Project the nine clean fields out of ``event`` (see ``parse_raw``)."""
    e = F.col("event")
    fields = [
        e["meta"]["domain"].alias("domain"),
        e["meta"]["dt"].alias("created_at"),
        e["page_id"].alias("page_id"),
        e["page_title"].alias("page_title"),
        e["comment"].alias("comment"),
        e["page_is_redirect"].alias("is_redirect"),
        e["performer"]["user_id"].alias("user_id"),
        e["performer"]["user_text"].alias("user_name"),
        e["performer"]["user_is_bot"].alias("user_is_bot"),
    ]
    return df.select(*(keep or []), *fields)


def drop_incomplete(df: DataFrame, required: list[str] = REQUIRED_FIELDS) -> DataFrame:
    """Drop events missing a required field; bots, redirects and '' stay."""
    return df.dropna(subset=required)


def encode_clean(df: DataFrame) -> DataFrame:
    """Add ``value``: the nine fields as compact JSON, null fields left out."""
    return df.withColumn("value", F.to_json(F.struct(*[F.col(c) for c in CLEAN_FIELDS])))


def clean_raw(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The cleaning job: parse, flatten, drop incomplete, encode."""
    return encode_clean(drop_incomplete(flatten_raw(parse_raw(df), keep)))


def parse_clean(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Decode clean-topic JSON into the eight fields the loader reads.

    A JSON ``true`` in the bot flag reads as the text ``'true'``; strings are
    kept as they are.  Keeps ``raw`` (the decoded text) for rejection reasons.
    """
    text = decode_utf8(F.col(value))
    parsed = df.select(*(keep or []), text.alias("raw")).select(
        "*", parsed_once(parse_object(F.col("raw"), CLEAN_EVENT_READ, flags=("user_is_bot",))).alias("event"))
    return parsed.select(*(keep or []), "raw",
                         *[F.col("event")[f.name].alias(f.name) for f in CLEAN_EVENT_READ.fields])


def bot_flag(text: Column) -> Column:
    """The bot flag is true only for the text 'true' in any case."""
    return F.coalesce(F.lower(text) == "true", F.lit(False))


def normalize(df: DataFrame) -> DataFrame:
    """Typed event: instant, date as written, default comment, boolean bot flag.

    Expects ``created_at`` as text.  ``user_is_bot`` may be text (clean
    topic) or boolean (raw topic).
    """
    flag = F.col("user_is_bot")
    bot = (F.coalesce(flag, F.lit(False)) if dict(df.dtypes)["user_is_bot"] == "boolean"
           else bot_flag(flag))
    return df.withColumns({
        "event_date": local_date(F.col("created_at")),
        "created_at": parse_event_time(F.col("created_at")),
        "comment": F.coalesce(F.col("comment"), F.lit("")),
        "user_is_bot": bot,
    })


def _reason(text: Column) -> Column:
    """'bad_json', 'missing_field' or 'bad_time' for parsed fields, null when accepted.

    A message whose required fields all parsed is a JSON object, so the
    second, validating parse only runs for messages with a missing field.
    """
    missing = F.lit(False)
    for name in REQUIRED_FIELDS:
        missing = missing | F.col(name).isNull()
    return (F.when(missing, F.when(is_json_object(text), F.lit("missing_field")).otherwise(F.lit("bad_json")))
            .when(parse_event_time(F.col("created_at")).isNull(), F.lit("bad_time")))


def reject_reason() -> Column:
    """First reason a parsed clean message is not loaded, null when accepted.

    Needs the columns made by ``parse_clean``.
    """
    return _reason(F.col("raw"))


def classify_clean(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse clean messages and tag each with its rejection ``reason``."""
    parsed = parse_clean(df, keep=keep)
    return parsed.withColumn("reason", reject_reason())


def accepted_events(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed events of the messages the loader accepts."""
    ok = classified.where(F.col("reason").isNull())
    return normalize(ok).select(*(keep or []), *EVENT_COLUMNS)


def rejected_messages(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The quarantine: messages not loaded, with reason and decoded text."""
    return classified.where(F.col("reason").isNotNull()).select(*(keep or []), "reason", "raw")


def load_clean(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Clean-topic messages to accepted typed events (required fields and time checked)."""
    return accepted_events(classify_clean(df, keep=keep), keep=keep)


def raw_to_events(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw-topic messages straight to accepted typed events."""
    flat = drop_incomplete(flatten_raw(parse_raw(df), keep))
    typed = normalize(flat)
    return typed.where(F.col("created_at").isNotNull()).select(*(keep or []), *EVENT_COLUMNS)


def classify_raw(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse raw messages and tag each with the ``reason`` why it isn't loaded, null when accepted."""
    flat = flatten_raw(parse_raw(df), [*(keep or []), "value"])
    return flat.withColumn("raw", decode_utf8(F.col("value"))).drop("value").withColumn("reason", _reason(F.col("raw")))


def raw_rejects(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw messages that ``raw_to_events`` does not accept, with a reason."""
    return rejected_messages(classify_raw(df, keep), keep)
