"""Appending from a topic: every message once, whenever a job runs or stops.

Each append is a batch of its own: the accepted events in the log, the rejected messages in the
quarantine, and then a record that the batch is complete, with the offset up to which each of the
topic's partitions has been taken in and the largest row id.  The next append goes on from there.  An
append that stopped half way has no record, so its files are never read and its messages are still new.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream.operators import ingest
from pagestream.operators.ordering import number_rows
from pagestream.schemas import ARRIVAL_ORDER
from pagestream.sources import snapshots
from pagestream.sources.parts import last_number

_ARRIVAL = "msg_time timestamp, msg_partition int, msg_offset long"
LOG = (f"{_ARRIVAL}, domain string, created_at timestamp, event_date date, page_id long, page_title string, user_id long, "
                         "user_name string, comment string, user_is_bot boolean, id long")
REJECTS = f"{_ARRIVAL}, reason string, raw string"
#: ``offsets`` are JSON.
LEDGER = "attempt string, offsets string, last_id long"


class Ledger(NamedTuple):
    """How far appends have come: the number of batches, the last offset of each partition and the largest row id."""
    batches: int = 0
    offsets: dict[int, int] = {}
    last_id: int | None = None


def read_ledger(spark: SparkSession, root: str) -> Ledger:
    """The newest record; only a few records are opened to find it."""
    seen = {}

    def there(number: int) -> bool:
        found = snapshots.read_if_any(spark, f"{root.rstrip('/')}/_commits/batch_id={number}", LEDGER)
        seen[number] = None if found is None else found.orderBy(F.desc("attempt")).first()
        return seen[number] is not None

    number = last_number(there)
    if not number:
        return Ledger()
    return Ledger(number, {int(p): last for p, last in json.loads(seen[number]["offsets"]).items()}, seen[number]["last_id"])


def beyond(messages: DataFrame, offsets: dict[int, int]) -> DataFrame:
    """The messages behind the given offsets; the filter reaches the scan."""
    partition, offset = F.col("msg_partition"), F.col("msg_offset")
    later = [(partition == p) & (offset > last) for p, last in offsets.items()]
    return messages.where(reduce(lambda a, b: a | b, later, ~partition.isin(list(offsets)))) if offsets else messages


def up_to(messages: DataFrame, offsets: dict[int, int]) -> DataFrame:
    """The messages up to the given offsets, without those that have arrived since these were read."""
    return messages.where(reduce(lambda a, b: a | b, [(F.col("msg_partition") == p) & (F.col("msg_offset") <= last) for p, last in offsets.items()],
                                 F.lit(False)))


def ends(messages: DataFrame) -> dict[int, int]:
    """The last offset of each partition: one small row per partition."""
    return {r[0]: r[1] for r in messages.groupBy("msg_partition").agg(F.max("msg_offset")).collect()}


def append_messages(messages: DataFrame, root: str, classify: Callable[..., DataFrame], last_id: int | None = None) -> None:
    """Append the accepted events of all messages that aren't in the log yet, and quarantine the others.

    ``classify`` parses messages and gives each the reason why it isn't accepted, if any.  With
    ``last_id``, the largest id before the first append, events get an ``id`` and go on from there in
    arrival order.  A message that reaches a partition late, behind ones of other partitions that are
    already in the log, gets a later id than these.
    """
    spark, ledger = messages.sparkSession, read_ledger(messages.sparkSession, root)
    new = beyond(messages, ledger.offsets)
    upto = ends(new)
    if not upto:
        return
    batch, attempt = ledger.batches + 1, snapshots.new_run_id()
    last_id = ledger.last_id if ledger.last_id is not None else last_id
    classified = classify(up_to(new, upto), keep=ARRIVAL_ORDER).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        events = ingest.accepted_events(classified, keep=ARRIVAL_ORDER)
        if last_id is not None:
            events = number_rows(events, [F.col(c) for c in ARRIVAL_ORDER]).withColumn("id", F.col("position") + last_id).drop("position")
            last_id += classified.where("reason is null").count()
        snapshots.write_batch(events, root, "log", batch, attempt, ["event_date"])
        snapshots.write_batch(ingest.rejected_messages(classified, keep=ARRIVAL_ORDER), root, "rejects", batch, attempt)
    finally:
        classified.unpersist()
    snapshots.commit_batch(spark, root, batch, attempt, offsets=ledger.offsets | upto, last_id=last_id)


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """All events appended below ``root``, with their arrival order and, where they have one, their ``id``."""
    return snapshots.read_batches(spark, root, "log", schema=LOG)


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine: all rejected messages with their reason."""
    return snapshots.read_batches(spark, root, "rejects", schema=REJECTS)
