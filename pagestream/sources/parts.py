"""Tables in parts, of which a run replaces some.

A rollup's parts are its hours, and a keyed table's the buckets that its keys hash into.  A run writes
the parts it replaces into a folder of its own, and then a record of the table's new version: for every
part the run that holds it, and how far the table has read its topic.  Readers open only the folders
that the newest record names.  So a run that stopped half way is never read, its next attempt is not in
its way, and a read costs the same however many runs there have been.

Versions are numbered without gaps, so the newest is found by trying a few numbers.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagestream.sources.snapshots import new_run_id, read_if_any

#: ``state`` is the version as JSON: its parts' runs, its columns and offsets.
RECORD = "run string, state string"

#: Parts of a keyed table that hashes its keys.  Each is written by as many tasks as its size asks for.
BUCKETS = 16


class Layout(NamedTuple):
    """How a keyed table is stored: rows are sorted by ``keys`` within the parts that ``by`` decides."""
    keys: list[str]
    by: str
    buckets: int = BUCKETS

    def part(self, value: Column | None = None) -> Column:
        """The part of a row, or of a value of the column ``by``.  Dates have a part each."""
        value = F.col(self.by) if value is None else value
        return F.coalesce(value.cast("string"), F.lit("none")) if self.by == "dt" else F.pmod(F.xxhash64(value), F.lit(self.buckets)).cast("string")


LAYOUTS = {
    "pages_by_id": Layout(["page_id"], "page_id"),
    "pages_by_user": Layout(["user_id", "page_id"], "user_id"),
    "users": Layout(["user_id"], "user_id"),
    "user_page_counts_by_date": Layout(["dt", "user_id"], "dt"),
    "domains_created": Layout(["domain"], "domain", 1),
    "domain_page_counts": Layout(["domain"], "domain", 1),
}


class Version(NamedTuple):
    """A complete version of a table."""
    number: int
    runs: dict[str, str]
    columns: StructType
    offsets: dict[int, int]


def _record(spark: SparkSession, base: str, number: int) -> Row | None:
    """The newest complete record of a version; a stopped write leaves none."""
    found = read_if_any(spark, f"{base}/version={number}", RECORD)
    return None if found is None else found.orderBy(F.desc("run")).first()


def last_number(there: Callable[[int], bool]) -> int:
    """The largest number from 1 on for which ``there`` holds, 0 for none, where it holds for all smaller ones."""
    low, high = 0, 1
    while there(high):
        low, high = high, 2 * high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if there(middle) else (low, middle)
    return low


def read_version(spark: SparkSession, root: str, table: str, number: int | None = None) -> Version | None:
    """The newest version of ``table``, or the one with this number; None before the first."""
    base, seen = f"{root.rstrip('/')}/_versions/{table}", {}

    def there(n: int) -> bool:
        seen[n] = _record(spark, base, n)
        return seen[n] is not None

    number = last_number(there) if number is None else number
    row = (seen.get(number) or _record(spark, base, number)) if number else None
    return row and _version(number, row)


def _version(number: int, record: Row) -> Version:
    state = json.loads(record["state"])
    return Version(number, state["runs"], StructType.fromJson(state["columns"]), {int(p): last for p, last in state["offsets"].items()})


def read_versions(spark: SparkSession, root: str, table: str) -> list[Version]:
    """All complete versions of ``table``, oldest first: one small record each."""
    found = read_if_any(spark, f"{root.rstrip('/')}/_versions/{table}", f"{RECORD}, version int")
    newest = {} if found is None else {r["version"]: r for r in found.orderBy("version", "run").collect()}
    return [_version(number, record) for number, record in newest.items()]


def write_parts(df: DataFrame, root: str, table: str, part: Column, keys: list[str], replaced: Iterable[str] | None = None,
                before: Version | None = None, offsets: dict[int, int] | None = None) -> Version:
    """Store ``df`` as the ``replaced`` parts of ``table``, or as all of it; other parts stay as they were.

    That is as they were in the newest version, or in the one that ``before`` names.

    Parts are sorted by ``keys``, so that the files' statistics let a search for one key skip all but
    a few row groups.  A replaced part without rows is empty from now on.
    """
    spark, root = df.sparkSession, root.rstrip("/")
    newest = read_version(spark, root, table)
    run = new_run_id()
    (df.withColumn("part", part).repartition("part", F.pmod(F.xxhash64(*keys), F.lit(BUCKETS))).sortWithinPartitions("part", *keys)
     .write.mode("errorifexists").partitionBy("part").parquet(f"{root}/{table}/run={run}"))
    written = {file.rsplit("/part=", 1)[1].split("/")[0] for file in spark.read.schema("part string").parquet(f"{root}/{table}/run={run}").inputFiles()}
    before = before or newest
    kept = {} if replaced is None or before is None else {p: r for p, r in before.runs.items() if p not in set(replaced)}
    version = Version((newest.number if newest else 0) + 1, kept | dict.fromkeys(written, run), df.schema, offsets or {})
    state = json.dumps({"runs": version.runs, "columns": df.schema.jsonValue(), "offsets": version.offsets})
    spark.range(1).select(F.lit(run).alias("run"), F.lit(state).alias("state")).coalesce(1).write.mode("errorifexists").parquet(f"{root}/_versions/{table}/version={version.number}/run={run}")
    return version


def read_parts(spark: SparkSession, root: str, table: str, parts: Iterable[str] | None = None, version: Version | None = None) -> DataFrame:
    """The rows of ``table``, or of some of its ``parts``, in its newest version or the one given."""
    version = version or read_version(spark, root, table)
    if version is None:
        raise FileNotFoundError(f"no complete version of {table} below {root}")
    wanted = version.runs if parts is None else {p: version.runs[p] for p in set(parts) if p in version.runs}
    folders = [f"{root.rstrip('/')}/{table}/run={run}/part={part}" for part, run in wanted.items()]
    return spark.read.schema(version.columns).parquet(*folders) if folders else spark.createDataFrame([], version.columns)


def parts_of(df: DataFrame, part: Column) -> list[str]:
    """The parts that the rows of ``df`` belong to: at most as many as the table has."""
    return [r[0] for r in df.select(part.alias("part")).distinct().collect()]


def write_table(df: DataFrame, root: str, table: str) -> Version:
    """Replace a keyed table whole."""
    layout = LAYOUTS[table]
    return write_parts(df, root, table, layout.part(), layout.keys)


def read_key(spark: SparkSession, root: str, table: str, value: object) -> DataFrame:
    """The rows of a keyed table for one value of the column that decides its parts; only that part is opened."""
    version = read_version(spark, root, table)
    if version is None:
        raise FileNotFoundError(f"no complete version of {table} below {root}")
    layout = LAYOUTS[table]
    key = F.lit(value).cast(version.columns[layout.by].dataType)
    part = spark.range(1).select(layout.part(key)).first()[0]
    return read_parts(spark, root, table, [part], version).where(F.col(layout.by) == key)
