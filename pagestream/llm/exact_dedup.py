"""Exact duplicates of whole texts, found by salted combining that compares full content."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pagestream.llm.storage import cut

SALTS = 64


def normalised(text: str) -> Column:
    """The text with every run of spaces, tabs and line ends as one space; null as ''.

    Single spaces are left alone by the pattern, as replacing them changes nothing.
    """
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")),
                            "[\\x09-\\x0D][\\x20\\x09-\\x0D]*|\\x20[\\x20\\x09-\\x0D]+", " ")


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    digest: Callable[[Column], Column] = lambda text: F.unhex(F.sha2(text, 256)),
                    salts: int = SALTS) -> DataFrame:
    """Each row of ``docs`` as ``row`` with keep_id, group_size, kept and digest.

    Texts are equal when their normalised forms are.  Equal texts combine in three stages: within
    a task before the shuffle, then within one of ``salts`` parts of a digest's rows, then over the
    parts.  All three group by the full text besides its digest, so a digest shared by different
    texts joins nothing.  The row with the smallest id stays.  Null texts count as empty.  A row
    without id stays only if none of its group has one; of rows that repeat an id and text, one
    stays.  Columns of ``docs`` keep their names inside ``row``, whatever they are.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), normalised(text_col).alias("body"))
    keyed = (rows.withColumn("digest", digest(F.col("body")))
             .withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)).cast("int")))
    parts = keyed.groupBy("digest", "salt", "body").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    groups = cut(parts.groupBy("digest", "body")
                 .agg(F.min("id").alias("keep_id"), F.sum("n").alias("group_size"), F.collect_list("salt").alias("salts"))
                 .drop("body"))
    clashes = cut(groups.groupBy("digest").count().where("count > 1").select("digest"))
    by_salt = groups.select("digest", F.explode("salts").alias("salt"), "keep_id", "group_size")
    if clashes.isEmpty():
        found = keyed.join(by_salt, ["digest", "salt"]).withColumn("part", F.lit(0).cast("long"))
    else:
        mixed = keyed.join(clashes, "digest", "left_semi")
        bodies = mixed.groupBy("digest", "body").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        found = (keyed.join(by_salt.join(clashes, "digest", "left_anti"), ["digest", "salt"])
                 .withColumn("part", F.lit(0).cast("long"))
                 .unionByName(mixed.join(bodies, ["digest", "body"]).withColumn("part", F.xxhash64("body"))))
    first = F.row_number().over(Window.partitionBy("digest", "salt", "part", "id").orderBy("id"))
    return found.select("row", "keep_id", "group_size", "digest",
                        (F.col("id").eqNullSafe(F.col("keep_id")) & (first == 1)).alias("kept"))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the one that stays for its text, how many share the text, and the text's SHA-256."""
    marked = mark_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return marked.select("row.doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
