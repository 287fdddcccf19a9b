"""Feed captures: frames, types, data and published payloads."""

import json

import pyarrow.parquet as pq
import pytest

from pagestream.operators import sse

# A made-up capture: a comment, a message, a ping, data split over two lines, blank data.
CAPTURE = (':ok\n\nevent: message\nid: 1\ndata: {"a":1}\n\nevent: ping\ndata: {"a":2}\n\n'
           'data: {"a":\ndata: 3}\n\nevent: message\ndata:  \n\n')


def _frames_py(body):
    """Plain-Python statement of the frame rules."""
    pieces = body.split("\n\n")[:-1]
    out = []
    for pos, text in enumerate(pieces, start=1):
        fields = []
        for line in text.split("\n"):
            if line == "" or line.startswith(":"):
                continue
            name, colon, value = line.partition(":")
            if colon and value.startswith(" "):
                value = value[1:]
            fields.append((name, value if colon else ""))
        events = [v for n, v in fields if n == "event"]
        ids = [v for n, v in fields if n == "id"]
        data = [v for n, v in fields if n == "data"]
        out.append({"pos": pos, "has_fields": bool(fields),
                    "event_type": events[-1] if events else "message",
                    "last_id": ids[-1] if ids else None,
                    "data": "\n".join(data) if data else None})
    return out


def _json_ok(text):
    try:
        json.loads(text)
        return True
    except (ValueError, TypeError):
        return False


def test_capture_example(spark):
    df = spark.createDataFrame([(1, CAPTURE)], "capture_id long, body string")
    pub = [(r["frame_no"], r["payload"]) for r in sse.publishable(df).orderBy("frame_no").collect()]
    assert pub == [(2, '{"a":1}'), (4, '{"a":\n3}')]
    frames = sse.sse_frames(df).orderBy("frame_no").collect()
    assert [r["event_type"] for r in frames] == ["message", "ping", "message", "message"]
    assert [r["kept"] for r in frames] == [True, False, True, False]


def test_unterminated_last_frame_is_dropped(spark):
    df = spark.createDataFrame([(1, 'data: {"a":1}\n\ndata: {"b":2}\n')], "capture_id long, body string")
    assert [r["payload"] for r in sse.publishable(df).collect()] == ['{"a":1}']


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_frames_match_plain_python(spark, data_root, folder):
    caps = pq.read_table(data_root / folder / "feed_captures.parquet").to_pylist()
    df = spark.read.parquet(str(data_root / folder / "feed_captures.parquet"))
    got_frames = {(r["capture_id"], r["frame_no"]): (r["event_type"], r["last_id"], r["data"], r["kept"])
                  for r in sse.sse_frames(df).collect()}
    got_pub = {(r["capture_id"], r["frame_no"]): (r["payload"], r["meta_id"])
               for r in sse.publishable(df).collect()}
    want_frames, want_pub = {}, {}
    for c in caps:
        numbered = [f for f in _frames_py(c["body"]) if f["has_fields"]]
        for no, f in enumerate(numbered, start=1):
            ok = f["event_type"] == "message" and f["data"] is not None and f["data"].strip() != "" \
                and _json_ok(f["data"])
            want_frames[(c["capture_id"], no)] = (f["event_type"], f["last_id"], f["data"], ok)
        for f in _frames_py(c["body"]):
            if f["event_type"] == "message" and f["data"] and f["data"].strip() and _json_ok(f["data"]):
                o = json.loads(f["data"])
                meta = o.get("meta") if isinstance(o, dict) else None
                mid = meta.get("id") if isinstance(meta, dict) else None
                want_pub[(c["capture_id"], f["pos"])] = (f["data"], mid if isinstance(mid, str) else "no_id")
    assert got_frames == want_frames
    assert got_pub == want_pub


def test_text_captures_read_one_per_file(spark, tmp_path):
    from pagestream.streaming.captures import read_capture_text
    for i in range(2):
        (tmp_path / f"cap-{i}.sse").write_text(CAPTURE)
    caps = read_capture_text(spark, str(tmp_path))
    assert caps.count() == 2
    pub = sse.publishable(caps).collect()
    assert sorted(r["payload"] for r in pub) == sorted(['{"a":1}', '{"a":\n3}'] * 2)


def test_line_ends(spark):
    """A made-up capture reads the same with either kind of line end."""
    from pagestream.operators.sse import frames
    body = "event: message\ndata: 1\n\nid: 2\n\n"
    df = spark.createDataFrame([(1, body), (2, body.replace("\n", "\r\n"))], "capture_id int, body string")
    rows = {(r.capture_id, r.frame_pos): r.lines for r in frames(df).collect()}
    assert rows[1, 1] == rows[2, 1] == ["event: message", "data: 1"] and len(rows) == 4
