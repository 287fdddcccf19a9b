"""Server-sent-event captures: frames, their fields, and the payloads to publish.

A capture body is raw event-stream text.  Frames end at a blank line; a last
frame without its blank line was cut off and is dropped.  Lines starting
with ':' are comments, other lines are ``field: value`` with one space after
the colon removed.  A frame's type is its last ``event`` value
(``message`` by default) and its data all ``data`` values joined by a newline.
Everything is built-in array and string functions, one capture per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagestream.functions.jsonfn import json_kind, meta_id


def _frame_lines(body):
    """Array of complete frames, each an array of its lines, which end with CR, LF or both."""
    parts = F.split(F.regexp_replace(body, "\r\n?", "\n"), "\n\n")
    complete = F.slice(parts, 1, F.size(parts) - 1)  # the last piece is never closed
    return F.transform(complete, lambda t: F.split(t, "\n"))


def _is_field(line):
    return ~line.startswith(":") & (line != "")


def frames(captures: DataFrame, body: str = "body", only_fields: bool = False,
           keep: list[str] | None = None) -> DataFrame:
    """One row per complete frame: ``frame_pos`` (1-based) and its ``lines``.

    With ``only_fields`` frames holding nothing but comments are skipped
    before numbering.
    """
    keep = keep or ["capture_id"]
    arr = _frame_lines(F.col(body))
    if only_fields:
        arr = F.filter(arr, lambda ls: F.exists(ls, _is_field))
    exploded = captures.select(*keep, F.posexplode(arr).alias("pos", "lines"))
    return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("frame_pos"), "lines")


def frame_fields(framed: DataFrame) -> DataFrame:
    """Parse the lines of each frame into type, last id and data."""
    fields = F.filter("lines", _is_field)
    parsed = F.transform(fields, lambda ln: F.struct(
        F.when(ln.contains(":"), F.substring_index(ln, ":", 1)).otherwise(ln).alias("name"),
        F.when(ln.contains(":"),
               F.regexp_replace(F.substr(ln, F.instr(ln, ":") + 1), "^ ", ""))
        .otherwise(F.lit("")).alias("value")))
    out = framed.withColumn("_f", parsed)

    def values(name):
        return F.transform(F.filter("_f", lambda f: f["name"] == name), lambda f: f["value"])

    events, ids, data = values("event"), values("id"), values("data")
    return out.select(
        *[c for c in framed.columns if c != "lines"],
        F.coalesce(F.try_element_at(events, F.lit(-1)), F.lit("message")).alias("event_type"),
        F.try_element_at(ids, F.lit(-1)).alias("last_id"),
        F.when(F.size(data) > 0, F.array_join(data, "\n")).alias("data"))


def sse_frames(captures: DataFrame) -> DataFrame:
    """Every frame with at least one field line, numbered among such frames."""
    parsed = frame_fields(frames(captures, only_fields=True))
    publish = ((F.col("event_type") == "message") & F.col("data").rlike(r"\S")
               & json_kind(F.col("data")).isNotNull())
    return parsed.select("capture_id", F.col("frame_pos").alias("frame_no"),
                         "event_type", "last_id", "data",
                         F.coalesce(publish, F.lit(False)).alias("kept"))


def publishable(captures: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Payloads the producer publishes: message frames with non-blank JSON data.

    ``frame_no`` is the frame's position among all frames of its body.
    """
    keep = keep or ["capture_id"]
    parsed = frame_fields(frames(captures, keep=keep))
    msgs = parsed.where((F.col("event_type") == "message") & F.col("data").rlike(r"\S"))
    valid = msgs.where(json_kind(F.col("data")).isNotNull())
    return valid.select(*keep, F.col("frame_pos").alias("frame_no"),
                        F.col("data").alias("payload"), meta_id(F.col("data")).alias("meta_id"))
