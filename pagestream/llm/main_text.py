"""The main text of web pages: boosted trees judge the page's elements, and a tree decoding settles them together."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import escape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pagestream.llm.boosting import fit_trees, log_odds

SAMPLE_PAGES = 150
SAMPLE_CHARS = 20_000
ARTICLE = r"(?is)<article\b[^>]*>(.*?)</article>"
#: Elements whose content is never text of the page, those that flow within a line, and those without content.
HIDDEN = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "select", "button", "textarea"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "dfn", "del", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s",
          "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br", "img"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Hidden elements that may stand in one of their own kind, and what else than inline elements stands in hidden ones.
NESTING, CHOICES = {"object", "svg", "template"}, {"option", "optgroup"}
#: Words in tags, classes, ids and roles that tell what an element is for, by what they speak for.
SIGNS = [
    {"article", "main", "content", "post", "entry", "story", "body", "text"},
    {"nav", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "tabs", "toc"},
    {"header", "masthead", "banner", "topbar", "logo"},
    {"footer", "copyright", "colophon", "legal"},
    {"aside", "sidebar", "side", "widget", "related", "recommended", "complementary", "share", "social"},
    {"ad", "ads", "advert", "advertisement", "sponsored", "sponsor", "promo", "promotion"},
    {"comment", "comments", "reply", "replies", "discussion", "disqus", "respond"},
    {"cookie", "cookies", "consent", "notice", "alert", "popup", "modal", "newsletter", "subscribe", "gdpr", "warning"},
    {"form", "search", "login", "signup", "register", "input"},
]
_TOKEN = re.compile(r"[a-z]+")


class Page(HTMLParser):
    """Elements of a page that aren't inline, and blocks of text by the element they stand in.

    What a hidden element holds is kept until its end tag.  If that never comes, only what can
    stand in such an element is hidden, and the page goes on behind it.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parent, self.signs, self.links, self.controls = ["html"], [-1], [0], [0], [0]
        self.blocks: list[tuple[int, str]] = []
        self.open, self.hidden, self.link, self.words = [(0, "html")], "", 0, []
        self.held, self.unclosed = [], set()
        self.feed(re.sub(r"<[a-zA-Z/!][^<>]*$", "", html))
        self.close()
        while self.hidden:
            self.unclosed.add(self.hidden)
            self.go_on()
        self.end_block()

    def go_on(self) -> None:
        """Take up what was held back for a hidden element without end tag, from where that element can't reach further."""
        held, tag, self.held, self.hidden = self.held, self.hidden, [], ""
        inside = INLINE | CHOICES
        start = 0 if tag == "iframe" else next((i for i, (_, name, *_) in enumerate(held) if name and name not in inside), len(held))
        for handle, name, *rest in held[start:]:
            handle(*([name] if name else []), *rest)

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.blocks.append((self.open[-1][0], text))
        self.words = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == self.hidden and tag not in NESTING:
            self.go_on()
        if self.hidden:
            self.held.append((self.handle_starttag, tag, attrs))
            return
        if tag in ("html", "head", "body") or tag in self.unclosed:
            return
        if tag in HIDDEN:
            self.hidden = tag
            return
        if tag in INLINE:
            self.link += tag == "a"
            if tag == "br":
                self.words.append(" ")
            return
        self.end_block()
        if tag == "input":
            self.controls[self.open[-1][0]] += 1
        if tag in EMPTY:
            return
        closes = {"li": ("li",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "dd": ("dd", "dt"), "dt": ("dd", "dt")}.get(tag, ("p",))
        while self.open[-1][1] in closes or self.open[-1][1] == "p":
            self.open.pop()
        named = " ".join([tag] + [v or "" for k, v in attrs if k in ("class", "id", "role")])
        tokens = set(_TOKEN.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower()))
        self.tags.append(tag)
        self.parent.append(self.open[-1][0])
        self.signs.append(sum(1 << i for i, s in enumerate(SIGNS) if tokens & s))
        self.links.append(0)
        self.controls.append(0)
        self.open.append((len(self.tags) - 1, tag))

    def handle_endtag(self, tag: str) -> None:
        if tag == self.hidden:
            self.held, self.hidden = [], ""
        elif self.hidden:
            self.held.append((self.handle_endtag, tag))
        elif tag in INLINE:
            self.link -= tag == "a" and self.link > 0
        elif any(t == tag for _, t in self.open[1:]):
            self.end_block()
            while self.open.pop()[1] != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.hidden:
            self.held.append((self.handle_data, "", data))
        else:
            self.words.append(data)
            if self.link:
                self.links[self.open[-1][0]] += len(data)

    def features(self) -> np.ndarray:
        """One row per element: its size and density, links, place, siblings and what its names and its parents' speak for."""
        n = len(self.tags)
        parent = np.array(self.parent)
        own, blocks, links, controls, below = np.zeros(n), np.zeros(n), np.array(self.links, float), np.array(self.controls, float), np.ones(n)
        for at, text in self.blocks:
            own[at] += len(text)
            blocks[at] += 1
        total, all_blocks = own.copy(), blocks.copy()
        for i in range(n - 1, 0, -1):
            for values in (total, all_blocks, links, controls, below):
                values[parent[i]] += values[i]
        depth, above, order, siblings = np.zeros(n), np.array(self.signs), np.zeros(n), np.zeros(n)
        for i in range(1, n):
            p = parent[i]
            depth[i], order[i] = depth[p] + 1, siblings[p]
            siblings[p] += 1
            above[i] |= above[p]
        before = np.r_[0, np.cumsum(own)[:-1]] / max(total[0], 1)
        signs = [(np.array(self.signs) >> i & 1) for i in range(len(SIGNS))] + [above >> i & 1 for i in range(len(SIGNS))]
        paragraph = np.array([t in ("p", "h1", "h2", "h3", "h4", "pre", "blockquote") for t in self.tags])
        return np.stack([np.log1p(total), total / max(total[0], 1), total / below, links / np.maximum(total, 1), controls, np.log1p(all_blocks),
                         total / np.maximum(all_blocks, 1), depth, order, siblings[np.maximum(parent, 0)], before, paragraph, *signs], axis=1).astype(float)

    def decode(self, odds: np.ndarray) -> np.ndarray:
        """Which elements are main text: the likeliest choice in which main text is whole.

        An element is before the main text, in it or cut out of it.  Below one before it may stand
        either of the first two, below main text main text or a cut, and below a cut only the cut.
        """
        n = len(odds)
        best = np.stack([-odds, odds, -odds], axis=1)
        for i in range(n - 1, 0, -1):
            outside, inside, cut = best[i]
            best[self.parent[i]] += max(outside, inside), max(inside, cut), cut
        state = np.zeros(n, dtype=int)
        state[0] = int(best[0][1] > best[0][0])
        for i in range(1, n):
            up = state[self.parent[i]]
            state[i] = up if up == 2 or best[i][up] >= best[i][up + 1] else up + 1
        return state == 1


def made_article(html: str) -> str:
    """An article of a page's longer blocks of text, or of all if none is long, with headings and short paragraphs made of their beginnings."""
    blocks, parts = [text for _, text in Page(html).blocks], []
    for k, text in enumerate([text for text in blocks if len(text) >= 80] or blocks):
        if k % 3 == 0:
            parts.append(("h2" if k else "h1", text[:60]))
        parts += [("p", text), ("p", text[:10 + 17 * (k + len(text)) % 70])][:1 + (k + len(text)) % 2]
    return "".join(f"<{tag}>{escape(text)}</{tag}>" for tag, text in parts)


def example_pages(html: str, other: str, turn: int) -> list[str]:
    """Pages of several shapes around the article of one, whose parts are marked ``data-main``.

    Crawled pages that mark their article teach what main text looks like; set into other frames,
    with text of another page in comments, side columns, notices and forms, they teach it for
    pages that mark theirs otherwise.  For a page without article,
    one is made of its text.
    """
    found = re.search(ARTICLE, html)
    body = found[1] if found else made_article(html)
    if not body:
        return []
    text = " ".join(t for _, t in Page(other).blocks).split() or ["more"]
    piece = lambda n, k: escape(" ".join(text[(turn * 7 + k * 31) % len(text):][:n]) or text[0])
    links = "".join(f'<li><a href="/{i}">{piece(1 + i % 3, i)}</a></li>' for i in range(4 + turn % 5))
    frames = ['<article data-main="1">{}</article>', '<main><div class="post-content" data-main="1">{}</div></main>',
              '<div id="content"><div class="entry" data-main="1">{}</div></div>', '<div class="story" data-main="1">{}</div>',
              '<div data-main="1">{}</div>', '<section data-main="1">{}</section>']
    extras = [f'<div class="comments"><h3>{piece(2, 1)}</h3><div class="comment"><p>{piece(25, 2)}</p></div><div class="comment"><p>{piece(40, 3)}</p></div></div>',
              f'<aside class="sidebar"><h3>{piece(2, 4)}</h3><ul>{links}</ul><p>{piece(18, 5)}</p></aside>',
              f'<div class="cookie-notice"><p>{piece(20, 6)}</p></div>', f'<form action="/s"><p>{piece(6, 7)}</p><input name="q"><input type="submit"></form>',
              f'<section id="comments"><p>{piece(60, 8)}</p><p>{piece(30, 9)}</p></section>', f'<div class="related"><ul>{links}</ul></div>',
              f'<div class="ad">{piece(14, 10)}</div>', f'<div class="newsletter">{piece(16, 11)}<input></div>']
    pages = []
    for k in range(3):
        at = turn * 3 + k
        inner = body if at % 4 else body[:body.find("</p>") + 4]
        if at % 3 == 0 and at % 4:  # something foreign within the article
            middle = body.find("</p>") + 4
            inner = body[:middle] + extras[at % 8].replace("<div", '<div data-main="0"', 1).replace("<aside", '<aside data-main="0"', 1).replace(
                "<form", '<form data-main="0"', 1).replace("<section", '<section data-main="0"', 1) + body[middle:]
        pages.append(f'<html><body><header><h2>{piece(3, 12)}</h2></header><nav><ul>{links}</ul></nav>{extras[(at + 2) % 8]}{extras[6]}'
                     f'{frames[at % 6].format(inner)}{extras[(at + 5) % 8]}{extras[(at + 3) % 8]}<footer>&copy; {piece(12, 13)}</footer></body></html>')
    plain = re.sub(r"<(p|h1)\b", r'<\1 data-main="1"', body)
    return pages + [f"<html><body>{plain}</body></html>"] * (turn % 3 == 0) + [
        f'<html><body><nav><ul>{links}</ul></nav>{frames[0].format(body[:body.find("</p>") + 4])}{extras[6]}<footer>&copy; {piece(12, 13)}</footer></body></html>']


class _Marked(Page):
    """A page that also notes which elements stand in main text."""

    def __init__(self, html: str):
        self.main = [0.0]
        super().__init__(html)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        super().handle_starttag(tag, attrs)
        if len(self.tags) > len(self.main):
            self.main.append(float(dict(attrs).get("data-main", self.main[self.parent[-1]])))


def fit_pages(pages: list[str]) -> list[tuple]:
    """Trees for the elements of pages, learnt from examples made of ``pages``."""
    marked = [_Marked(e) for i, html in enumerate(pages) for e in example_pages(html, pages[i - 1], i)]
    if not marked:
        return []
    return fit_trees(np.concatenate([m.features() for m in marked]), np.concatenate([m.main for m in marked]))


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """Each row of ``pages`` as ``row`` with the main ``text`` of its whole html, one line per block.

    The trees are fitted on at most ``sample_pages`` pages, in the order of a hash of their ids:
    first those with an article, and shorter pages before longer ones, of which only the article
    or the beginning is used for fitting.
    Character references are decoded and white space within a block is one space.  Null and empty
    pages, and pages without main text, have an empty text.
    """
    html, article = F.col(html_col), F.regexp_extract(html_col, ARTICLE, 0)
    long = F.length(html) > SAMPLE_CHARS
    part = F.when(~long, html).when(F.length(article).between(1, SAMPLE_CHARS), article).otherwise(F.substring(html, 1, SAMPLE_CHARS))
    able = pages.where(F.length(html) > 0).select(part.alias("part"), long.alias("long"), F.xxhash64(id_col).alias("turn"))
    order = [~F.col("part").rlike(ARTICLE), F.col("long"), F.col("turn")]
    turns = [r[0] for r in able.orderBy(*order).select("turn").limit(sample_pages).collect()]
    sample = able.where(F.col("turn").isin(turns)).orderBy(*order, "part").limit(sample_pages).select("part")
    trees = pages.sparkSession.sparkContext.broadcast(fit_pages([r[0] for r in sample.collect()]))
    rows = pages.select(F.struct("*").alias("row"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                parsed = [Page(html) for html in part.column("html").to_pylist()]
                odds = log_odds(trees.value, np.concatenate([p.features() for p in parsed]))
                ends, texts = np.cumsum([0] + [len(p.tags) for p in parsed]), []
                for page, lo, hi in zip(parsed, ends[:-1], ends[1:]):
                    main = page.decode(odds[lo:hi])
                    texts.append("\n".join(text for i, text in page.blocks if main[i]))
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    return rows.mapInArrow(run, rows.select("row", F.lit("").alias("text")).schema)


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
