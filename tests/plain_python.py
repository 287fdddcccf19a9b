"""Plain-Python statements of what the topic jobs compute, used as brute-force checks."""

from __future__ import annotations

import datetime as dt
import json
import re

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}(:?\d{2})?)?$")


def loads(value: bytes):
    if value is None:
        return None
    try:
        return json.loads(value.decode("utf-8", errors="replace"))
    except ValueError:
        return None


def _typed(obj, key, kind):
    if not isinstance(obj, dict):
        return None
    v = obj.get(key)
    if kind == "str":
        return v if isinstance(v, str) else None
    if kind == "int":
        return v if isinstance(v, int) and not isinstance(v, bool) else None
    if kind == "bool":
        return v if isinstance(v, bool) else None
    if kind == "text":  # read as text: JSON true/false become 'true'/'false'
        if isinstance(v, bool):
            return "true" if v else "false"
        return v if isinstance(v, str) else None
    raise KeyError(kind)


def flatten_raw(value: bytes) -> dict:
    o = loads(value)
    o = o if isinstance(o, dict) else {}
    meta = o.get("meta") if isinstance(o.get("meta"), dict) else {}
    perf = o.get("performer") if isinstance(o.get("performer"), dict) else {}
    return {
        "domain": _typed(meta, "domain", "str"), "created_at": _typed(meta, "dt", "str"),
        "page_id": _typed(o, "page_id", "int"), "page_title": _typed(o, "page_title", "str"),
        "comment": _typed(o, "comment", "str"), "is_redirect": _typed(o, "page_is_redirect", "bool"),
        "user_id": _typed(perf, "user_id", "int"), "user_name": _typed(perf, "user_text", "str"),
        "user_is_bot": _typed(perf, "user_is_bot", "bool"),
    }


REQUIRED = ["domain", "created_at", "page_id", "page_title", "user_id"]


def instant(text):
    if text is None or not ISO.match(text):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("z", "Z"))
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def local_day(text):
    return dt.date.fromisoformat(text[:10]) if instant(text) is not None else None


def parse_clean(value: bytes) -> dict:
    o = loads(value)
    o = o if isinstance(o, dict) else {}
    return {
        "domain": _typed(o, "domain", "str"), "created_at": _typed(o, "created_at", "str"),
        "page_id": _typed(o, "page_id", "int"), "page_title": _typed(o, "page_title", "str"),
        "user_id": _typed(o, "user_id", "int"), "user_name": _typed(o, "user_name", "str"),
        "comment": _typed(o, "comment", "str"), "user_is_bot": _typed(o, "user_is_bot", "text"),
    }


def reject_reason(value: bytes):
    o = loads(value)
    if not isinstance(o, dict):
        return "bad_json"
    f = parse_clean(value)
    if any(f[k] is None for k in REQUIRED):
        return "missing_field"
    if instant(f["created_at"]) is None:
        return "bad_time"
    return None


def typed_event(f: dict, bot_text: bool) -> dict:
    bot = f["user_is_bot"]
    return {
        "domain": f["domain"], "created_at": instant(f["created_at"]),
        "event_date": local_day(f["created_at"]), "page_id": f["page_id"],
        "page_title": f["page_title"], "user_id": f["user_id"], "user_name": f["user_name"],
        "comment": f["comment"] if f["comment"] is not None else "",
        "user_is_bot": (bot is not None and bot.lower() == "true") if bot_text else bool(bot),
    }
