"""Personal data in texts: forms that are plain by themselves, and others that their surroundings give away.

Addresses, IP numbers, cards and phone numbers with a country code are found by their form.  They are
the seeds: the words around them are patterns, such as ``phone:`` before a phone number.  A pattern is
as reliable as the share of known identifiers among all identifier-like texts in it.  Reliable patterns
make further texts known, which again support patterns, for a few rounds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pagestream.llm.storage import cut

KINDS = ["email", "ip", "card", "phone"]
#: A pattern counts from so many known identifiers on, and with this share of them.
SUPPORT = 10
RELIABLE = 0.8
#: A text is taken when the chance that all its patterns err is at most this.
DOUBT = 0.05
ROUNDS = 3
#: So many characters on each side are searched for the next words.
REACH = 64

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Everything that numbers of all kinds are made of; their forms are looked for within such stretches.
_NUMERIC = re.compile(r"[0-9+][0-9+ .()-]{4,}")
_FORMS = {"ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), "card": re.compile(r"[0-9]([ -]?[0-9])+"), "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]")}
_NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){4,}")
_WRITTEN_AT = re.compile(r"@|\(at\)|\[at\]")
_NO_DIGIT = re.compile(r"[^0-9]+")

MENTIONS = "array<struct<start:int,end:int,kind:string,known:boolean,name:string,contexts:array<string>>>"


def _luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _valid(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))
    digits = _NO_DIGIT.sub("", text)
    return 12 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def plain_identifiers(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of identifiers that their form gives away, by start and kind."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        match = _EMAIL.match(text, start)
        if match:
            found.append((start, end := match.end(), "email"))
        at = text.find("@", max(at + 1, end))
    for zone in _NUMERIC.finditer(text):
        for kind, form in _FORMS.items():
            found += [(*m.span(), kind) for m in form.finditer(text, *zone.span()) if _valid(kind, m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def possible_identifiers(text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """(start, end, kind) of texts apart from those ``taken`` that may be identifiers: numbers and written-out addresses."""
    found = []
    for zone in _NUMERIC.finditer(text):
        for m in _NUMBER.finditer(text, *zone.span()):
            digits = len(_NO_DIGIT.sub("", m[0]))
            found.append((*m.span(), "ip" if m[0].count(".") == 3 else "card" if 12 <= digits <= 19 else "phone"))
    if "@" in text or "at)" in text or "at]" in text:
        for m in _WRITTEN_AT.finditer(text):
            before, after = text[max(0, m.start() - REACH):m.start()], text[m.end():m.end() + REACH]
            if before[-1:].strip() and after[:1].strip():
                found.append((m.start() - len(before.split()[-1]), m.end() + len(after.split()[0]), "email"))
    free, borders = [], sorted(taken)
    at = 0
    for start, end, kind in sorted(found):
        while at < len(borders) and borders[at][1] <= start:
            at += 1
        if (at == len(borders) or borders[at][0] >= end) and (not free or free[-1][1] <= start):
            free.append((start, end, kind))
    return free


def _contexts(text: str, start: int, end: int) -> list[str]:
    """The words around a span: one and two before it, one behind it, and both sides together."""
    before = re.sub("[0-9]", "0", text[max(0, start - REACH):start].lower()).split()[-2:]
    after = re.sub("[0-9]", "0", text[end:end + REACH].lower()).split()[:1]
    left, right = " ".join(before[-1:]), " ".join(after)
    return [c for c, there in ((f"{left} _", before), (f"{' '.join(before)} _", before[1:]), (f"_ {right}", after), (f"{left} _ {right}", before and after)) if there]


def _mentions(text: str) -> list[dict]:
    plain = plain_identifiers(text)
    return [{"start": start, "end": end, "kind": kind, "known": known, "contexts": _contexts(text, start, end),
             "name": text[start:end].lower() if kind == "email" else _NO_DIGIT.sub("", text[start:end])}
            for known, spans in ((True, plain), (False, possible_identifiers(text, plain))) for start, end, kind in spans]


def mark_identifiers(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, mentions): all plain and possible identifiers of each text with their contexts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mentions = [_mentions(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(mentions, _ARROW)], ["id", "mentions"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id long, mentions {MENTIONS}")


_ARROW = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("known", pa.bool_()), ("name", pa.string()),
                             ("contexts", pa.list_(pa.string()))]))


def score_patterns(edges: DataFrame, support: int = SUPPORT, reliable: float = RELIABLE) -> DataFrame:
    """(context, kind, trust) of the reliable patterns, from the graph's edges (context, kind, name, known).

    ``trust`` is the share of known identifiers of the kind among all names in the context.
    """
    names = edges.groupBy("context").agg(F.count("*").alias("names"), *[F.count_if(F.col("known") & (F.col("kind") == k)).alias(k) for k in KINDS])
    counts = names.select("context", "names", F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("known")) for k in KINDS])).alias("k"))
    return (counts.select("context", "k.kind", "k.known", (F.col("k.known") / F.col("names")).alias("trust"))
            .where((F.col("known") >= support) & (F.col("trust") >= reliable)).drop("known"))


def discover(edges: DataFrame, support: int = SUPPORT, reliable: float = RELIABLE, doubt: float = DOUBT, rounds: int = ROUNDS) -> DataFrame:
    """(kind, name) of the identifiers that reliable patterns add to the known ones."""
    found = edges.select("kind", "name").limit(0)
    for _ in range(rounds):
        now = edges.join(found.withColumn("new", F.lit(True)), ["kind", "name"], "left").withColumn("known", F.col("known") | F.col("new").isNotNull())
        errs = F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(0.001))))
        more = cut(now.where("not known").join(score_patterns(now, support, reliable), ["context", "kind"])
                   .groupBy("kind", "name").agg(errs.alias("errs")).where(F.exp("errs") <= doubt).select("kind", "name"))
        if more.isEmpty():
            break
        found = found.union(more)
    return found


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits: float) -> DataFrame:
    """(id, plain, learned) for every row: lists of (start, end, kind) by start, in characters, ``end`` exclusive.

    ``plain`` are the identifiers known by their form, and ``learned`` those that patterns over the
    whole table add; the two never overlap.  ``limits`` are those of ``discover``.  Null texts have
    none.  Rows with a null or repeated id keep their own lists.
    """
    marked = cut(mark_identifiers(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id()))
    mentions = marked.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    edges = cut(mentions.select("kind", "name", "known", F.explode("contexts").alias("context"))
                .groupBy("context", "kind", "name").agg(F.max("known").alias("known")))
    span = F.struct("start", "end", "kind")
    learned = (mentions.where("not known").join(discover(edges, **limits), ["kind", "name"], "left_semi")
               .groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("learned")))
    plain = F.transform(F.filter("mentions", lambda m: m["known"]), lambda m: F.struct(m["start"], m["end"], m["kind"]))
    return (marked.join(learned, "row", "left")
            .select(F.col("id").alias(id_col), plain.alias("plain"), F.coalesce("learned", F.array().cast(learned.schema["learned"].dataType)).alias("learned")))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many plain identifiers of each kind it has, their digest, and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    place = F.array(*map(F.lit, KINDS))
    in_order = F.array_sort(F.transform(F.concat("plain", "learned"), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(place, s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind"))))
    counts = [F.size(F.expr(f"filter(plain, s -> s.kind = '{k}')")).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(F.col("plain")), 256).alias("base_sha256"), written(in_order).alias("spans"))
