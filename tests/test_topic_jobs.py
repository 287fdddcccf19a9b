"""Topic jobs against plain-Python statements of their results, on the small and odd tables."""

import json

import pyarrow.parquet as pq
import pytest

import plain_python as ref
from compare import norm
from pagestream.plans import merge_jobs, topic_jobs
from pagestream.schemas import EVENT_COLUMNS

FOLDERS = ["sf0.001", "odd"]


def _messages(data_root, folder, table):
    return pq.read_table(data_root / folder / f"{table}.parquet").to_pylist()


def _by_key(df, cols):
    return {(r["msg_partition"], r["msg_offset"]): tuple(norm(r[c]) for c in cols) for r in df.collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_flatten_raw(spark, data_root, folder):
    cols = ["domain", "created_at", "page_id", "page_title", "comment", "is_redirect", "user_id",
            "user_name", "user_is_bot"]
    got = _by_key(topic_jobs.parse_flatten_raw(spark, str(data_root / folder)), cols)
    msgs = _messages(data_root, folder, "raw_events")
    want = {(m["msg_partition"], m["msg_offset"]): tuple(norm(ref.flatten_raw(m["value"])[c]) for c in cols)
            for m in msgs}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_raw_topic_keeps_complete_events_and_round_trips(spark, data_root, folder):
    df = topic_jobs.clean_raw_topic(spark, str(data_root / folder))
    rows = {(r["msg_partition"], r["msg_offset"]): r for r in df.collect()}
    msgs = _messages(data_root, folder, "raw_events")
    want = {}
    for m in msgs:
        f = ref.flatten_raw(m["value"])
        if all(f[k] is not None for k in ref.REQUIRED):
            want[(m["msg_partition"], m["msg_offset"])] = f
    assert set(rows) == set(want)
    for key, row in rows.items():
        decoded = json.loads(row["value"])
        assert list(decoded) == [k for k, v in want[key].items() if v is not None]
        assert decoded == {k: v for k, v in want[key].items() if v is not None}


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_clean_topic(spark, data_root, folder):
    cols = ["domain", "created_at", "page_id", "page_title", "user_id", "user_name", "comment", "user_is_bot"]
    got = _by_key(topic_jobs.parse_clean_topic(spark, str(data_root / folder)), cols)
    msgs = _messages(data_root, folder, "clean_events")
    want = {(m["msg_partition"], m["msg_offset"]): tuple(norm(ref.parse_clean(m["value"])[c]) for c in cols)
            for m in msgs}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_accept_or_reject_every_clean_message(spark, data_root, folder):
    d = str(data_root / folder)
    accepted = _by_key(topic_jobs.load_clean_topic(spark, d), EVENT_COLUMNS)
    rejected = {(r["msg_partition"], r["msg_offset"]): r["reason"]
                for r in topic_jobs.reject_clean_rows(spark, d).collect()}
    want_acc, want_rej = {}, {}
    for m in _messages(data_root, folder, "clean_events"):
        key = (m["msg_partition"], m["msg_offset"])
        reason = ref.reject_reason(m["value"])
        if reason:
            want_rej[key] = reason
        else:
            ev = ref.typed_event(ref.parse_clean(m["value"]), bot_text=True)
            want_acc[key] = tuple(norm(ev[c]) for c in EVENT_COLUMNS)
    assert rejected == want_rej
    assert accepted == want_acc
    assert not set(accepted) & set(rejected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_raw_to_log(spark, data_root, folder):
    got = _by_key(topic_jobs.raw_to_log(spark, str(data_root / folder)), EVENT_COLUMNS)
    want = {}
    for m in _messages(data_root, folder, "raw_events"):
        f = ref.flatten_raw(m["value"])
        if all(f[k] is not None for k in ref.REQUIRED) and ref.instant(f["created_at"]) is not None:
            ev = ref.typed_event(f, bot_text=False)
            want[(m["msg_partition"], m["msg_offset"])] = tuple(norm(ev[c]) for c in EVENT_COLUMNS)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_ids_and_valid_json(spark, data_root, folder):
    d = str(data_root / folder)
    ids = {(r["msg_partition"], r["msg_offset"]): r["meta_id"] for r in topic_jobs.payload_ids(spark, d).collect()}
    valid = {(r["msg_partition"], r["msg_offset"]): r["is_object"]
             for r in topic_jobs.valid_json_payloads(spark, d).collect()}
    want_ids, want_valid = {}, {}
    for m in _messages(data_root, folder, "raw_events"):
        key = (m["msg_partition"], m["msg_offset"])
        try:
            o = json.loads(m["value"].decode("utf-8"))
            want_valid[key] = isinstance(o, dict)
        except (ValueError, UnicodeDecodeError, AttributeError):
            o = None
        meta = o.get("meta") if isinstance(o, dict) else None
        mid = meta.get("id") if isinstance(meta, dict) else None
        want_ids[key] = mid if isinstance(mid, str) else "no_id"
    assert ids == want_ids
    assert valid == want_valid


@pytest.mark.parametrize("folder", FOLDERS)
def test_replay_numbers_messages_in_arrival_order(spark, data_root, folder):
    rows = topic_jobs.replay_raw_topic(spark, str(data_root / folder)).collect()
    msgs = sorted(_messages(data_root, folder, "raw_events"),
                  key=lambda m: (m["msg_time"], m["msg_partition"], m["msg_offset"]))
    want = {(m["msg_partition"], m["msg_offset"]): i + 1 for i, m in enumerate(msgs)}
    assert {(r["msg_partition"], r["msg_offset"]): r["position"] for r in rows} == want
    texts = {(m["msg_partition"], m["msg_offset"]):
             None if m["value"] is None else m["value"].decode("utf-8", errors="replace") for m in msgs}
    assert all(r["text"] == texts[(r["msg_partition"], r["msg_offset"])] for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_raw_redeliveries(spark, data_root, folder):
    got = {(r["first_partition"], r["first_offset"]): r["copies"]
           for r in topic_jobs.raw_redeliveries(spark, str(data_root / folder)).collect()}
    groups = {}
    for m in _messages(data_root, folder, "raw_events"):
        groups.setdefault(m["value"], []).append(m)
    want = {}
    for copies in groups.values():
        if len(copies) >= 2:
            first = min(copies, key=lambda m: (m["msg_time"], m["msg_partition"], m["msg_offset"]))
            want[(first["msg_partition"], first["msg_offset"])] = len(copies)
    assert got == want


def _new_events(data_root, folder):
    out = []
    for m in sorted(_messages(data_root, folder, "clean_events"),
                    key=lambda m: (m["msg_time"], m["msg_partition"], m["msg_offset"])):
        if ref.reject_reason(m["value"]) is None:
            out.append(ref.typed_event(ref.parse_clean(m["value"]), bot_text=True))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_merges_apply_events_in_arrival_order(spark, data_root, folder):
    d = str(data_root / folder)
    events = _new_events(data_root, folder)
    pages = {r["page_id"]: (r["page_title"], r["domain"], r["dt"])
             for r in pq.read_table(data_root / folder / "known_pages.parquet").to_pylist()}
    users = {r["user_id"]: r["user_name"] for r in pq.read_table(data_root / folder / "known_users.parquet").to_pylist()}
    firsts = {r["domain"]: r["created_at"] for r in pq.read_table(data_root / folder / "domain_firsts.parquet").to_pylist()}
    counts = {r["domain"]: r["page_count"] for r in pq.read_table(data_root / folder / "domain_tallies.parquet").to_pylist()}
    daily = {(r["dt"], r["user_id"]): r["page_count"]
             for r in pq.read_table(data_root / folder / "user_day_tallies.parquet").to_pylist()}
    for e in events:
        pages[e["page_id"]] = (e["page_title"], e["domain"], e["created_at"])
        users[e["user_id"]] = e["user_name"]
        firsts.setdefault(e["domain"], e["created_at"])
        counts[e["domain"]] = counts.get(e["domain"], 0) + 1
        daily[(e["event_date"], e["user_id"])] = daily.get((e["event_date"], e["user_id"]), 0) + 1

    def got(df, n):
        return {norm(tuple(r)[:n]) if n > 1 else norm(r[0]): norm(tuple(r)[n:]) for r in df.collect()}

    assert got(merge_jobs.merge_pages_by_id(spark, d), 1) == {norm(k): norm(v) for k, v in pages.items()}
    assert got(merge_jobs.merge_users(spark, d), 1) == {norm(k): norm((v,)) for k, v in users.items()}
    assert got(merge_jobs.merge_domain_firsts(spark, d), 1) == {norm(k): norm((v,)) for k, v in firsts.items()}
    assert got(merge_jobs.merge_domain_counts(spark, d), 1) == {norm(k): norm((v,)) for k, v in counts.items()}
    assert got(merge_jobs.merge_user_day_counts(spark, d), 2) == {norm(k): norm((v,)) for k, v in daily.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_raw_rejects_complement_raw_to_log(spark, data_root, folder):
    d = str(data_root / folder)
    rejected = {(r["msg_partition"], r["msg_offset"]): r["reason"]
                for r in topic_jobs.raw_reject_rows(spark, d).collect()}
    accepted = {(r["msg_partition"], r["msg_offset"]) for r in topic_jobs.raw_to_log(spark, d).collect()}
    want = {}
    for m in _messages(data_root, folder, "raw_events"):
        o = ref.loads(m["value"])
        f = ref.flatten_raw(m["value"])
        if not isinstance(o, dict):
            reason = "bad_json"
        elif any(f[k] is None for k in ref.REQUIRED):
            reason = "missing_field"
        elif ref.instant(f["created_at"]) is None:
            reason = "bad_time"
        else:
            continue
        want[(m["msg_partition"], m["msg_offset"])] = reason
    assert rejected == want
    assert not set(rejected) & accepted
    assert len(rejected) + len(accepted) == len(_messages(data_root, folder, "raw_events"))


def test_landed_json_lines_become_messages(spark, tmp_path):
    from pagestream.operators import ingest
    from pagestream.sources.topics import read_landed_lines
    # Made-up raw events for the test, one JSON document per line.
    lines = ['{"meta":{"domain":"a.org","dt":"2024-03-02T01:00:00Z"},"page_id":1,"page_title":"A",'
             '"performer":{"user_id":1,"user_text":"ann"}}', '', '{"meta":', 'null']
    (tmp_path / "chunk-0.jsonl").write_text("\n".join(lines) + "\n")
    msgs = read_landed_lines(spark, str(tmp_path))
    assert sorted(r["msg_offset"] for r in msgs.collect()) == [0, 2, 3]
    events = ingest.raw_to_events(msgs).collect()
    assert [(e["domain"], e["page_id"], e["user_name"]) for e in events] == [("a.org", 1, "ann")]


@pytest.mark.parametrize("folder", FOLDERS)
def test_user_activity_with_history(spark, data_root, folder):
    import datetime as dt
    d = str(data_root / folder)
    events = _new_events(data_root, folder)
    users = {r["user_id"]: r["user_name"] for r in pq.read_table(data_root / folder / "known_users.parquet").to_pylist()}
    daily = {(r["dt"], r["user_id"]): r["page_count"]
             for r in pq.read_table(data_root / folder / "user_day_tallies.parquet").to_pylist()}
    for e in events:
        users[e["user_id"]] = e["user_name"]
        daily[(e["event_date"], e["user_id"])] = daily.get((e["event_date"], e["user_id"]), 0) + 1
    lo, hi = dt.date(2026, 1, 30), dt.date(2026, 2, 5)
    totals, first = {}, {}
    for (day, user), n in daily.items():
        if user is not None and lo <= day <= hi:
            totals[user] = totals.get(user, 0) + n
            first[user] = min(first.get(user, day), day)
    order = sorted(totals, key=lambda u: (-totals[u], first[u], u))
    want = {u: (users.get(u) or "Unknown", totals[u], i + 1) for i, u in enumerate(order)}
    got = {r["user_id"]: (r["user_name"], r["page_count"], r["position"])
           for r in merge_jobs.user_activity_with_history(spark, d).collect()}
    assert got == want
