"""Allow and block decisions for page addresses, spread over redirects and canonical links."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pagestream.llm.components import connected_components

#: (verdict, host, start of the path), the rules for crawled pages.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

_TAG = r"(?is)<(?:link|meta)\b[^>]*>"
_VALUE = r"""\s*=\s*("[^"]*"|'[^']*'|["']?[^"'\s>]+)"""
_CANONICAL = r"(?is)^<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref" + _VALUE
_REFRESH = r"(?is)^<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\bcontent" + _VALUE
#: What stands before the address in a refresh: seconds, ``url=`` or both.
_DELAY = re.compile(r"\s*(?:[\d.]+\s*[;,\s]\s*(?:url\s*=\s*)?|url\s*=\s*)", re.I)
_SCHEME = re.compile(r"[a-z][a-z0-9+.-]*:", re.I)
_ROOT = re.compile(r"(.*?://[^/?#]*)(.*)", re.S)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """The longest fitting rule as (rule, verdict), or null; the first of equally long ones."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fit = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        fits = F.when(fit, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def address(url: Column) -> Column:
    """One form for spellings of an address: no scheme, no fragment, host in lower case."""
    return F.when(url.contains("://"), F.concat(
        host_of(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)))


def attribute_text(value: str) -> str:
    """An attribute's value without its quotes, with character references decoded."""
    return unescape(value[1:].removesuffix(value[0]) if value[0] in "\"'" else value).strip()


def refresh_address(content: str) -> str:
    """The address in a refresh's content, which may have quotes of its own; empty if there is none."""
    delay = _DELAY.match(content)
    link = content[delay.end():] if delay else ""
    return (link[1:].split(link[0])[0] if link[:1] in ("'", '"') else link).strip()


def resolve(page_url: str, link: str) -> str | None:
    """The whole address of a link on a page; relative ones start from the page's folder."""
    page, link = _ROOT.match(page_url), re.sub(r"^[\x00-\x20]+|[\t\r\n]", "", link)
    if not link or _SCHEME.match(link):
        return link or None
    if link.startswith("//"):
        return f"http:{link}"
    return page and page[1] + urljoin(f"http://host{page[2]}", link).removeprefix("http://host")


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(source, target) addresses of the canonical and redirect links that pages declare."""
    tag = F.col("tag")
    links = pages.where(F.col(url_col).isNotNull()).select(F.col(url_col).alias("page_url"), F.explode(
        F.regexp_extract_all(F.col(html_col), F.lit(_TAG), F.lit(0))).alias("tag")).where(
        tag.rlike(r"(?i)canonical|refresh"))
    values = links.select("page_url", F.regexp_extract(tag, _CANONICAL, 1).alias("href"), F.regexp_extract(tag, _REFRESH, 1).alias("content"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [resolve(url, attribute_text(href) if href else refresh_address(attribute_text(content)) if content else "")
                     for url, href, content in zip(*(column.to_pylist() for column in batch.columns))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(whole, pa.string())], ["page_url", "whole"])

    return values.mapInArrow(run, "page_url string, whole string").select(
        address(F.col("page_url")).alias("source"), address(F.col("whole")).alias("target"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]] = RULES,
               url_col: str = "url") -> DataFrame:
    """Each row of ``pages`` as ``row`` with host, path, rule and verdict.

    A page with a fitting rule gets that rule's verdict.  Any other page takes part in what its
    aliases are told: addresses joined by ``links`` (source, target), over any number of steps,
    are one place.  The place is allowed if one of its addresses is explicitly allowed, else
    blocked if one is blocked, else allowed.  Addresses that only links mention count too.  A null
    url, or one without ``://``, has an empty host and path, fits no rule and is allowed.
    """
    url = F.col(url_col)
    judged = (pages.select(F.struct("*").alias("row"), address(url).alias("address"),
                           host_of(url).alias("host"), path_of(url).alias("path"))
              .withColumn("own", longest_rule(F.col("host"), F.col("path"), rules)))
    key = lambda c: F.xxhash64(c)
    edges = links.select(key("source").alias("a"), key("target").alias("b")).where("source is not null and target is not null")
    ends = links.select(F.explode(F.array("source", "target")).alias("address")).where("address is not null").distinct()
    full = F.concat(F.lit("http://"), F.col("address"))
    places = connected_components(edges, "a", "b")
    told = (ends.select(key("address").alias("id"), longest_rule(host_of(full), path_of(full), rules)["verdict"].alias("verdict"))
            .join(places, "id").groupBy("component").agg(F.min("verdict").alias("place_verdict")))
    by_alias = places.join(told, "component").select(F.col("id").alias("alias_id"), "place_verdict")
    return (judged.join(by_alias, key("address") == F.col("alias_id"), "left")
            .select("row", "host", "path", "own.rule",
                    F.coalesce("own.verdict", "place_verdict", F.lit("allow")).alias("verdict")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return judge_urls(pages.select("page_id", "url"), page_links(pages)).select(
        "row.page_id", "host", "path", "rule", "verdict")
