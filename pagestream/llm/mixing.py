"""Mixing sources to target weights, in blocks of equally many words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

WORD = "[^\\x20\\x09-\\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 16
SHARD_WORDS = 1 << 18
GOLDEN_RATIO = (5 ** 0.5 - 1) / 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, target) for every source of ``sizes`` (source, size).

    Sources by code point, null last, weigh ``weights`` in turn and share the size of all
    documents.  A target ends at three times its source's size; what is above goes to the others
    by weight, until none is above.  Sources that reach that end do so in the order of size over
    weight, so running sums in this order say which do.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everywhere = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    left = lambda c, total: F.sum(total).over(everywhere) - F.coalesce(F.sum(c).over(before), F.lit(0))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", turn.cast("double"))
               .withColumn("most", F.col("source_size") * F.lit(float(MOST_REPEATS)))
               .withColumn("a_weight", left("most", "source_size") / left("weight", "weight"))
               .withColumn("ends", F.col("most") <= F.col("a_weight") * F.col("weight")))
    rest = lambda c, total: F.sum(total).over(everywhere) - F.coalesce(
        F.sum(F.when(F.col("ends"), F.col(c))).over(everywhere), F.lit(0))
    return sources.select("source", "source_size", F.when(F.col("ends"), F.col("most")).otherwise(
        F.col("weight") * rest("most", "source_size") / rest("weight", "weight")).alias("target"))


def apportion(parties: DataFrame, within: list[str], party: str, share: str, seats: str) -> DataFrame:
    """``parties`` with ``quota``: Sainte-Lague's division of ``seats`` by ``share`` within each group.

    A party's k-th seat has the quotient share / (2k - 1), and the highest quotients win; the
    smaller ``party`` wins a tie.  Only quotients near a party's rounded proportional share can
    decide, so those are ranked and the surer ones counted.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    fair = F.coalesce(F.try_divide(F.col(seats) * F.col(share), F.sum(share).over(group)), F.lit(0))
    near = F.ceil(fair * F.count("*").over(group) / F.greatest(F.col(seats), F.lit(1))) + 1
    sure = F.greatest(F.round(fair).cast("long") - near, F.lit(0))
    bounds = parties.withColumn("_sure", sure).withColumn("_near", near)
    bounds = bounds.withColumn("_open", F.col(seats) - F.sum("_sure").over(group))
    rank = F.row_number().over(group.orderBy(F.col("_quotient").desc(), F.col(party).asc_nulls_last(), "_seat"))
    names = parties.columns
    return (bounds.select("*", F.explode(F.expr("sequence(_sure, _sure + 2 * _near + 1)")).alias("_seat"))
            .withColumn("_quotient", F.col(share) / (2 * F.col("_seat") + 1))
            .withColumn("_won", (rank <= F.col("_open")) & (F.col(share) > 0))
            .groupBy(*names).agg((F.first("_sure") + F.sum(F.col("_won").cast("long"))).alias("quota")))


def words_in(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 7, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Each row of ``docs`` as ``row`` with its shard, and size, source_size, target and taken words.

    Every source's words are dealt by a seeded hash to shards of about ``shard_words``, where they
    stand in seeded order, cut into blocks of ``block_words``.  Sainte-Lague gives each source a
    whole number of blocks from its target, and each of its shards a quota of them.  A shard gives
    all its blocks as often as the quota holds them all, then the first ones of its seeded order.
    ``taken`` counts a document's words in the blocks given, repeats included, at most three times
    its size.  Null texts have size 0 and give nothing; a null source is a source of its own.
    The result depends on rows and seed alone, not on how Spark splits the work.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       words_in(text_col).alias("size"))
    targets = source_targets(rows.select("source", "size")).withColumn(
        "blocks", F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words).cast("long"))
    targets = (apportion(targets, [], "source", "target", "blocks").drop("blocks").withColumnRenamed("quota", "blocks")
               .withColumn("shards", F.ceil(F.col("source_size") / shard_words).cast("long")))
    named = lambda df: df.withColumnRenamed("source", "own_source")
    deal = F.pmod(F.xxhash64("id", F.lit(seed)), F.greatest("shards", F.lit(1)))
    dealt = (rows.join(named(targets), F.col("source").eqNullSafe(F.col("own_source"))).drop("own_source")
             .withColumn("shard", deal))
    shards = (rows.select("id", "source", "size").join(named(targets), F.col("source").eqNullSafe(F.col("own_source")))
              .withColumn("shard", deal).groupBy("source", "shard", "blocks").agg(F.sum("size").alias("shard_size")))
    quotas = apportion(shards, ["source"], "shard", "shard_size", "blocks").select(
        F.col("source").alias("own_source"), F.col("shard").alias("own_shard"), "shard_size", "quota")
    in_order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed), "id"), "id", "size")
    placed = dealt.withColumn("end", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    words = F.least(F.col("quota") * block_words, MOST_REPEATS * F.col("shard_size"))
    whole, part = F.expr("words div greatest(shard_size, 1)"), F.expr("words % greatest(shard_size, 1)")
    more = F.greatest(F.least("end", part) - (F.col("end") - F.col("size")), F.lit(0))
    return (placed.join(quotas, F.col("source").eqNullSafe(F.col("own_source")) & (F.col("shard") == F.col("own_shard")))
            .withColumn("words", words)
            .select("row", "shard", "size", "source_size", "target", (F.col("size") * whole + more).alias("taken")))


def mixed_documents(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The rows that the mix of ``docs`` holds, whole and as often as it takes them.

    Where a shard's quota ends within a document, that document's last copy comes whole or not at
    all.  In a source's first shard it comes if more than half of it is taken; the other shards
    have other thresholds, spread evenly, so that a source of long documents still gets its share.
    """
    threshold = F.pmod(F.lit(0.5) + F.col("shard") * F.lit(GOLDEN_RATIO), F.lit(1.0))
    length = F.greatest("size", F.lit(1))
    last = (F.col("taken") % length > threshold * length).cast("int")
    copies = F.expr("taken div greatest(size, 1)").cast("int") + last
    return (mix_sources(docs, shard_words=shard_words)
            .select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*"))


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("row.doc_id", "size", "source_size", "target", "taken")
