"""Personal data, all of it made up for the tests, against the plain forms and planted contexts."""

import re

import pytest
from pyspark.sql import functions as F

from pagestream.llm import personal_data

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def by_forms(text):
    def right(kind, found):
        digits = [int(d) for d in found if d.isdigit()]
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15
    spans = [(m.start(), list(FORMS).index(k), m.end(), k) for k, form in FORMS.items() for m in re.finditer(form, text) if right(k, m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(spans)]


@pytest.mark.parametrize("text", [
    "", "no data", "a@b.c", "a@b.c_d@e.f", "x@@y.z a@b@c.d", "ä.o@mail-1.example.com.", "1.2.3.4.5.6.7.8", "300.1.1.1 001.02.3.255", "1.2.3", "0.0.0.0000000000001",
    "4111 1111 1111 1111", "4111-1111-1111-1111 4", "4111111111111112", "+1 (017) 555-7713", "+49 30 1234567 x", "+1 2", "+1 (017) 555-7713 4111111111111111",
    "++12345678901", "a+1234567890@b.de", "9" * 5000, "1." * 3000, "+" * 3000, "@" * 3000, "4" * 16 + "é" + "(212) 555-0100"])
def test_plain_forms(text):
    assert personal_data.plain_identifiers(text) == by_forms(text)


def test_surroundings_give_unseen_identifiers_away(spark):
    known = [(i, f"Reach me: phone: +1 (212) 555-{1000 + i} or later") for i in range(30)]
    cards = [(100 + i, f"the 41111111111111{i:02d} is a number") for i in range(30)]
    unseen = [(200, "My phone: 555 01 99 today"), (201, "the 5550177 of a year"), (202, "call 555-0199 or"), (203, None), (None, ""), (200, "phone: 555.0188")]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in known + cards + unseen], "doc_id long, text string, row int, kind int").repartition(4)
    found = personal_data.find_personal_data(docs)
    assert found.count() == len(known + cards + unseen)
    learned = found.select("doc_id", F.explode("learned").alias("s")).select("doc_id", "s.*").collect()
    assert sorted(map(tuple, learned)) == [(200, 7, 15, "phone"), (200, 10, 19, "phone"), (202, 5, 13, "phone")]


def test_whole_table(spark, data_root):
    folder = str(data_root / "sf0.01")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in personal_data.personal_data_report(spark, folder).collect():
        plain = by_forms(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for *_, k in plain) for kind in FORMS]
        assert {f"{k}:{a}:{b}" for a, b, k in plain} <= set(r.spans.split(","))


def test_an_empty_table(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
