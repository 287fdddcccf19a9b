"""From raw documents to training tokens: toxic texts and copies go, sources are mixed, and the rest is encoded."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from pagestream.llm import bpe, exact_dedup, mixing, near_duplicates, toxicity
from pagestream.llm.storage import prepare
from pagestream.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents below the toxicity threshold; those with null or empty text are among them."""
    scored = toxicity.score_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.where(F.col("score") < toxicity.THRESHOLD).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each set of equal texts: the one with the smallest id."""
    return exact_dedup.mark_duplicates(docs).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar texts: the one with the smallest id.  Rows without id stay."""
    gone = near_duplicates.link_similar(docs).where("component_id != doc_id").select(F.col("doc_id").alias("gone_id")).distinct()
    return docs.join(gone, F.col("doc_id") == F.col("gone_id"), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix of sources takes, as often as it takes them."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text; null texts have none."""
    coded = bpe.encode_and_decode(docs.select("doc_id", "source", "text"), os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))
    same = F.col("decoded") == F.coalesce("row.text", F.lit("")).cast("binary")
    return coded.select("row.doc_id", "row.source", F.size("tokens").cast("long").alias("n_tokens"), "tokens", same.alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written to the shared work folder and read again by the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    prepare(spark)
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
