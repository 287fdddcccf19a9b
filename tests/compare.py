"""Helpers to compare Spark results with DuckDB and with plain-Python results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["feed_captures", "raw_events", "clean_events", "page_log", "known_pages", "known_users",
          "user_day_tallies", "domain_firsts", "domain_tallies"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    """A hashable, engine-neutral form of a value."""
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def sql_of(name: str) -> str:
    root = Path(__file__).resolve().parents[1] / "pagestream" / "plans" / "sql"
    return (root / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    root = Path(__file__).resolve().parents[1] / "pagestream" / "plans" / "sql"
    return sorted(p.stem for p in root.glob("*.sql"))
