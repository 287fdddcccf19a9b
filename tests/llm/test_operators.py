"""The text operators on small made-up rows, odd ones included, against plain Python statements."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pagestream.llm import bpe, exact_dedup, fingerprints, language, line_dedup, main_text, mixing, near_duplicates, toxicity, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, row int, size int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up_texts():
    """Random texts with copies, edited copies, shared passages, one very long text, and null, empty and blank ones."""
    draw = random.Random(5)
    some = lambda n: " ".join(draw.choice("abcdefghij") + draw.choice("klmnop") + str(draw.randrange(30)) for _ in range(n))
    passage = some(40)
    texts = [None, "", " \t\n", "One", "one", "One two three four", some(20_000)]
    for _ in range(12):
        base = some(draw.randrange(5, 120))
        texts += [base, base, base.replace(" ", "  "), base + " end"]
        for _ in range(3):
            copy = base.split()
            copy[draw.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    texts += [f"{passage} {some(6)}" for _ in range(45)] + [f"{some(5)}\n{passage}\n{some(9)}" for _ in range(5)]
    return texts


@pytest.fixture(scope="module")
def rows():
    made = [(i, t, "en", f"s{i % 4}" if i % 5 else None, len(t or ""), "x", 1, 2) for i, t in enumerate(made_up_texts())]
    return made


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def similar(a, b):
    common = len(a & b)
    return bool(a and b) and 100 * common >= 80 * (len(a) + len(b) - common)


@pytest.mark.parametrize("digest", [None, lambda text: F.length(text) % 7], ids=["sha", "clashing"])
def test_exact_copies(docs, rows, digest):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "")].append(r[0])
    want = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    marked = exact_dedup.mark_duplicates(docs, **({"digest": digest} if digest else {}))
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in marked.select("row.doc_id", "keep_id", "group_size", "kept").collect()} == want


def test_one_of_repeated_and_nameless_rows_stays(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    kept = exact_dedup.mark_duplicates(docs).where("kept").select("row.doc_id", "row.text").collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "a"), (None, "b")]


def test_similar_texts_link(docs, rows):
    sets = {r[0]: {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if (w := words(r[1])) else set() for r in rows}
    part = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and similar(sets[a], sets[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    have = near_duplicates.link_similar(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in have} == {i: (len(s), part[i]) for i, s in sets.items()}


def test_repeated_lines(docs, rows):
    lines = [(r[0], n, frozenset(w)) for r in rows for n, line in enumerate((r[1] or "").split("\n")) if (w := words(line))]
    want = {(i, n): min((a, b) for a, b, t in lines if similar(s, t)) for i, n, s in lines}
    assert {(r.doc_id, r.line): (r.match_id, r.match_line) for r in line_dedup.match_lines(docs).collect()} == want
    left = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert len(left) == len(rows) and left[0] is None and left[4] == ""


def test_long_lines_match_their_earliest_like(spark):
    draw = random.Random(8)
    some = lambda n: [f"w{draw.randrange(400)}" for _ in range(n)]
    rows = []
    for _ in range(15):
        base = some(draw.randrange(60, 300))
        for share in (0, 0.05, 0.1, 0.15):
            new = some(int(share * len(base)))
            rows.append((len(rows), " ".join(new + base[len(new):])))
    lines = [(i, frozenset(words(t))) for i, t in rows]
    want = {i: min(j for j, t in lines if similar(s, t)) for i, s in lines}
    assert len(set(want.values())) < len(rows)
    found = line_dedup.match_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.match_id for r in found} == want


def test_lines_alike_do_not_meet_in_all_pairs():
    count = 3000
    column = lambda value: np.full(count, value, dtype=np.int64)
    rows = [column(5), np.arange(count), column(0), column(77), column(20), column(0), column(-1), column(0)]
    table = pa.RecordBatch.from_arrays([pa.array(x) for x in rows], [*line_dedup._HELD, "after_id", "after_spot"])
    found = pa.Table.from_batches(line_dedup._search(1)([table.slice(0, 1000), table.slice(1000)])).to_pylist()
    assert sorted((r["b"]["id"], r["a"]["id"]) for r in found) == [(i, 0) for i in range(1, count)]


def test_lines_are_compared_until_one_is_similar(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "MORE", 2)
    draw = random.Random(4)
    base = [f"w{i}" for i in range(40)]
    texts = []
    for i in range(150):
        text = list(base)
        for at in draw.sample(range(40), draw.randrange(2, 6)):
            text[at] = f"n{draw.randrange(10_000)}"
        texts.append(" ".join(text))
    sets = [frozenset(words(t)) for t in texts]
    want = {i: min(j for j, t in enumerate(sets) if similar(s, t)) for i, s in enumerate(sets)}
    assert 5 < len(set(want.values())) < len(texts)
    found = line_dedup.match_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.match_id for r in found} == want


def test_unlike_lines_of_common_words_seldom_meet():
    draw = random.Random(3)
    texts = [" ".join(f"w{draw.randrange(3000)}" for _ in range(45)) for _ in range(3000)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(3000)), "text": texts})
    frequent = SimpleNamespace(value=(np.empty(0, np.uint64), np.empty(0, np.int64)))
    found = pa.Table.from_batches(line_dedup._signatures(frequent)([batch]))
    met = Counter(found["signature"].to_pylist())
    assert sum(n * (n - 1) // 2 for n in met.values()) < 10 * len(texts)


def test_only_lines_that_may_be_similar_go_on():
    draw = random.Random(6)
    texts = ["same " + " ".join(f"w{draw.randrange(10 ** 6)}" for _ in range(draw.randrange(8, 12))) for _ in range(400)]
    texts += ["x " * (i % 2) + "near " + " ".join(f"n{j}" for j in range(30)) for i in range(6)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(len(texts))), "text": texts})
    frequent = SimpleNamespace(value=(np.empty(0, np.uint64), np.empty(0, np.int64)))
    dealt = pa.Table.from_batches(line_dedup._deal(frequent, 3)([batch])).sort_by("share")
    found = pa.Table.from_batches(line_dedup._meet(dealt.to_batches(max_chunksize=2)))
    sketches = pa.Table.from_batches(line_dedup._places([batch])).drop_null()["sketch"].to_pylist()
    assert set(found["sketch"].to_pylist()) == set(sketches[400:])


def test_lines_of_repeated_ids_and_clashing_columns(spark):
    rows = [(1, "a b c", 1, 7), (1, "d e f", 2, 7), (2, "f e d", 3, 7), (2, "a b c\nnew", 4, 7), (None, "a b c", 5, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone long, id long")
    left = line_dedup.remove_repeated_lines(docs)
    assert left.columns == docs.columns
    assert sorted((r.gone, r.text) for r in left.collect()) == [(1, "a b c"), (2, "d e f"), (3, ""), (4, "new"), (5, "a b c")]


def test_mix_comes_near_its_targets(docs, rows):
    mixed = mixing.mix_sources(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "taken").collect()
    taken, target = defaultdict(int), {}
    for r in mixed:
        assert r.size == len(words(rows[r.doc_id][1])) and r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(r.size for r in mixed))
    assert all(abs(taken[s] - target[s]) <= 2 * mixing.BLOCK_WORDS for s in target)
    copies = mixing.mixed_documents(docs)
    assert copies.columns == docs.columns
    times = Counter(map(tuple, copies.collect()))
    assert set(times) <= set(rows)
    assert times == Counter({rows[r.doc_id]: n for r in mixed if r.size and (n := math.ceil(r.taken / r.size - 0.5))})


def test_sources_of_long_documents_keep_their_share(spark):
    made = [(i, f"{i} " + "word " * 299, "ab"[i % 2]) for i in range(400)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    taken = Counter(r.source for r in mixing.mixed_documents(docs, shard_words=300).collect())
    want = {r.source: r.target / 300 for r in mixing.mix_sources(docs).select("row.source", "target").distinct().collect()}
    assert all(abs(taken[s] - want[s]) <= 0.1 * want[s] for s in want)


def test_highest_quotients_win(spark):
    parties = spark.createDataFrame([("a", 53.0, 7), ("b", 24.0, 7), ("c", 23.0, 7)], "party string, votes double, seats long")
    assert {r.party: r.quota for r in mixing.apportion(parties, [], "party", "votes", "seats").collect()} == {"a": 3, "b": 2, "c": 2}


def test_fingerprints(docs, rows):
    have = {r.doc_id: r for r in fingerprints.compare_edited(docs).collect()}
    assert len(have) == len(rows)
    for i, r in enumerate(rows):
        text, after = r[1] or "", rows[(i + 1) % len(rows)][1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert have[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and have[i].n_chars == len(text)
        assert have[i].near_next == 1 or text != after
    assert have[7].fingerprint == have[8].fingerprint != have[20].fingerprint


def test_tokens_equal_those_of_tiktoken(docs, rows):
    import tiktoken
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)
    encoder = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(ranks), special_tokens={})
    extra = docs.sparkSession.createDataFrame([(1000, "a" * 300 + " <|endoftext|> é\n\n  日本 \x00")], "doc_id long, text string")
    coded = bpe.encode_and_decode(docs.select("doc_id", "text").union(extra), ranks).select("row.*", "tokens", "decoded").collect()
    assert len(coded) == len(rows) + 1
    for r in coded:
        assert r.tokens == encoder.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()


def test_short_words_are_contracted_together_without_sql():
    codec = bpe.Codec(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)))
    texts = ["", "aaaaaaa banana qzxvqzxv", "Größe 12345 \U0001f600!!  x\n\n"]  # made up
    tokens = codec.encode(texts)
    assert codec.decode(tokens).to_pylist() == [t.encode() for t in texts]
    assert codec.decode(tokens[1:]).to_pylist() == [t.encode() for t in texts[1:]]
    assert codec.sql is None
    codec.encode(["ab" * bpe.LONG_WORD])
    assert codec.sql is not None


def test_verdicts_spread_over_links(spark):
    urls = ["http://a.net/x", "https://B.com/1?q", "http://c.com/2#top", "http://d.com/de/", "http://e.org/fr/1", "no address", None, "http://f.com/z"]
    html = ['<link rel="canonical" href="http://b.com/1?q">', '<meta http-equiv=refresh content="0; url=http://c.com/2">', None, "",
            '<link rel=canonical href="http://f.com/z">', "", "", ""]
    pages = spark.createDataFrame(list(enumerate(zip(urls, html))), "page_id int, p struct<url:string,html:string>").select("page_id", "p.*")
    judged = url_filter.judge_urls(pages, url_filter.page_links(pages)).select("row.page_id", "host", "path", "rule", "verdict")
    assert [tuple(r)[1:] for r in judged.orderBy("page_id").collect()] == [
        ("a.net", "/x", "net/", "block"), ("b.com", "/1", None, "block"), ("c.com", "/2", None, "block"), ("d.com", "/de/", None, "allow"),
        ("e.org", "/fr/1", "org/fr/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("f.com", "/z", None, "allow")]


def test_link_forms(spark):
    forms = {
        """<meta http-equiv="refresh" content="0;url='http://b.com/1'">""": "b.com/1",
        """<meta http-equiv='refresh' content='0; URL="http://b.com/2"'>""": "b.com/2",
        """<meta http-equiv="refresh" content="0;url=&#39;/3?a=1&amp;b=2&#39;">""": "a.com/3?a=1&b=2",
        '<meta http-equiv="refresh" content="5; http://b.com/4">': "b.com/4",
        '<meta http-equiv="refresh" content="30">': None,
        '<link rel="canonical" href="http://b.com/5?a=1&amp;b=2">': "b.com/5?a=1&b=2",
        "<link rel=canonical href=6.html>": "a.com/x/6.html",
        '<link rel="canonical" href="../7?to=http://c.com/">': "a.com/7?to=http://c.com/",
        '<link rel="canonical" href="?page=8">': "a.com/x/y?page=8",
        '<link rel="canonical" href="/9">': "a.com/9",
        '<link rel="canonical" href="/\t/[b.com/10">': "[b.com/10",
        '<link rel="canonical" href="//b.com/it\'s">': "b.com/it's"}
    pages = spark.createDataFrame([("http://A.com/x/y?q#z", html) for html in forms], "url string, html string")
    assert [tuple(r) for r in url_filter.page_links(pages).collect()] == [("a.com/x/y?q", target) for target in forms.values()]


def test_held_out_accuracy(spark, data_root):
    folder = str(data_root / "sf0.01")
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    spoken = language.language_report(spark, folder).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert spoken.where("lang_pred = lang").count() >= 0.98 * spoken.count()
    scored = toxicity.toxicity_report(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    toxic, clean = scored[scored.toxic == 1].score, scored[scored.toxic == 0].score
    assert (toxic.values[:, None] > clean.values[None, :]).mean() > 0.8


def test_main_text_is_the_marked_article(spark, data_root):
    pages = spark.read.parquet(str(data_root / "sf0.01" / "pages.parquet"))
    have = main_text.extract_text(pages).select("row.html", "text").collect()
    inner = lambda html: re.sub(r"<[^>]*>", " ", re.search(r"(?s)<article>(.*?)(</article>|$)", html)[1])
    from html import unescape
    right = sum("".join(r.text.split()) == "".join(unescape(inner(r.html)).split()) for r in have)
    assert right >= 0.97 * len(have)


@pytest.mark.parametrize("change", [
    lambda html: re.sub("<(/?)article", r"<\1div", html),
    lambda html: html + " " * 20_000,
    lambda html: re.sub("<(/?)article", r"<\1div", html) + " " * 20_000], ids=["no article", "long pages", "neither"])
def test_main_text_of_tables_without_short_marked_pages(spark, data_root, change):
    pages = spark.read.parquet(str(data_root / "sf0.01" / "pages.parquet")).select("page_id", "html").collect()
    changed = spark.createDataFrame([(r.page_id, change(r.html)) for r in pages if r.html], "page_id long, html string")
    articles = {r.page_id: main_text.Page(re.search(main_text.ARTICLE, r.html)[1]).blocks for r in pages if re.search(main_text.ARTICLE, r.html or "")}
    have = {r.page_id: r.text for r in main_text.extract_text(changed).select("row.page_id", "text").collect()}
    right = [have[i] == "\n".join(text for _, text in blocks) for i, blocks in articles.items()]
    assert sum(right) >= 0.9 * len(right)


@pytest.mark.parametrize("html", [
    "<html><head><title>T</title><style>x</style><body><p>One</p><p>Two</p>",
    "<head><title>T<meta name=a></head><p>One</p><p>Two</p>",
    "<p>One</p><button>Share<p>Two</p>",
    "<div><p>One</p><button><b>Share</b></div><p>Two</p><button>Send</button>",
    "<p>One</p><select><option>A<option>B<p>Two</p><select><option>C</select>",
    "<p>One</p><iframe src=a>Two<object><object>",
    "<p>One</p><button><p>Hidden</p></button><svg><title>T</title></svg><p>Two</p>"])
def test_left_out_end_tags_hide_no_text(html):
    assert [text for _, text in main_text.Page(html).blocks] == ["One", "Two"]


def test_texts_without_letters_have_no_language(docs):
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs).collect()}
    assert found[0] == found[1] == found[2] == ("und", 0.0) and found[3][0] == "en"


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (exact_dedup.mark_duplicates(empty), near_duplicates.link_similar(empty), line_dedup.match_lines(empty), mixing.mix_sources(empty),
                   fingerprints.compare_edited(empty), bpe.token_digests(empty), language.identify_languages(empty),
                   toxicity.score_toxicity(empty, labels), main_text.extract_text(pages), url_filter.judge_urls(pages, url_filter.page_links(pages))):
        assert result.count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark, docs, data_root):
    folder = str(data_root / "sf0.001")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns, name
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.count() > 0 and tokens.where("not decodes").count() == 0
