"""Document fingerprints by consistent weighted sampling over word counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pagestream.llm.storage import cut

SAMPLES = 32
_TOGETHER = 8  # samples drawn from one row, which keeps the generated code small enough to be compiled
_SIGN = 4  # hex digits kept of each sample


def _uniform(h: Column, bit: int) -> Column:
    """A number between 0 and 1 from 21 bits of a hash."""
    return (F.shiftrightunsigned(h, bit).bitwiseAND((1 << 21) - 1) + 0.5) / float(1 << 21)


def fingerprint(pieces: DataFrame, key: str, text_col: str, forms: list[str], samples: int = SAMPLES) -> DataFrame:
    """One row per key with a fingerprint column for each of ``forms``.

    A key may have several texts that share words: each row of ``pieces`` is a part of them, and
    the boolean column named like a form says whether that form contains the part.  Terms are
    words as written, weighted by how often they occur in the form.

    For each sample a term has a gamma-distributed step r, a uniform offset and a gamma-distributed
    c, all from hashes of the term.  Its weight, rounded down on a logarithmic grid of step r, gives
    the value ln c - r * (grid step + 1 - offset); the term with the smallest value is drawn.  Two
    texts draw the same term and grid step as often as their generalised Jaccard similarity says.
    The fingerprint holds four hex digits of each sample, zeros for a text without words.
    """
    together = min(samples, _TOGETHER)
    rows = (pieces.select(key, *forms, F.explode(F.split(text_col, "[\\x20\\x09-\\x0D]+")).alias("word"))
            .groupBy(key, F.when(F.col("word") != "", F.xxhash64("word")).alias("term"))
            .agg(*[F.sum(F.col(f).cast("long")).alias(f) for f in forms])
            .select(key, "term", *[F.when(F.col(f) > 0, F.log(f)).alias(f) for f in forms],
                    F.explode(F.expr(f"sequence(0, {samples // together - 1})")).alias("part")))
    each = range(together)
    rows = rows.select("*", *[F.xxhash64("term", "part", F.lit(j)).alias(f"h{j}") for j in each])
    rows = rows.select("*", *[F.xxhash64(f"h{j}").alias(f"g{j}") for j in each])
    rows = rows.select(key, "term", "part", *forms, *[c for j in each for c in (
        (-F.log(_uniform(F.col(f"h{j}"), 0) * _uniform(F.col(f"h{j}"), 21))).alias(f"r{j}"),
        _uniform(F.col(f"h{j}"), 42).alias(f"offset{j}"),
        F.log(-F.log(_uniform(F.col(f"g{j}"), 0) * _uniform(F.col(f"g{j}"), 21))).alias(f"c{j}"))])
    rows = rows.select("*", *[F.floor(F.col(f) / F.col(f"r{j}") + F.col(f"offset{j}")).alias(f"{f}_step{j}")
                              for j in each for f in forms])

    def drawn(j: int, form: str) -> Column:
        """The value as a rank in the upper half of a number, the drawn term's and step's hash in the lower."""
        step = F.col(f"{form}_step{j}")
        value = F.col(f"c{j}") - F.col(f"r{j}") * (step + 1 - F.col(f"offset{j}"))
        rank = F.greatest((value + 200) * float(1 << 22), F.lit(0.0)).cast("long")
        return F.when(F.col("term").isNotNull() & F.col(form).isNotNull(),
                      F.shiftleft(rank, 32).bitwiseOR(F.xxhash64("term", step).bitwiseAND((1 << 32) - 1)))

    least = rows.groupBy(key, "part").agg(*[F.min(drawn(j, f)).alias(f"{f}{j}") for j in each for f in forms])
    digits = lambda f: F.lower(F.concat(*[F.lpad(F.hex(
        F.coalesce(F.col(f"{f}{j}"), F.lit(0)).bitwiseAND(16 ** _SIGN - 1)), _SIGN, "0") for j in each]))
    parts = least.select(key, "part", *[digits(f).alias(f) for f in forms])
    whole = lambda f: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", f))), lambda p: p[f]), "")
    return parts.groupBy(key).agg(*[whole(f).alias(f) for f in forms])


def likeness(a: str, b: str) -> Column:
    """The share of samples that two fingerprints have in common."""
    same = F.expr(f"size(filter(sequence(0, length({a}) div {_SIGN} - 1), i -> "
                  f"substr({a}, {_SIGN} * i + 1, {_SIGN}) = substr({b}, {_SIGN} * i + 1, {_SIGN})))")
    return same / (F.length(a) / _SIGN)


def following_ids(ids: DataFrame) -> DataFrame:
    """``ids`` (id, half) with the next id in ascending order, and the first one after the last.

    Ids are sorted in ranges; only each range's first id is compared across ranges.
    """
    ranged = cut(ids.repartitionByRange("id").withColumn("range", F.spark_partition_id()))
    firsts = ranged.groupBy("range").agg(F.min("id").alias("first"))
    after = firsts.select("range", F.coalesce(F.lead("first").over(Window.orderBy("range")),
                                              F.min("first").over(Window.partitionBy(F.lit(0)))).alias("after"))
    follows = F.lead("id").over(Window.partitionBy("range").orderBy("id"))
    return ranged.withColumn("follows", follows).join(after, "range").select(
        "id", "half", F.coalesce("follows", "after").alias("next_id"))


def compare_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edited form, and how alike they and the next text's are.

    In the edited text, the last half of the code points makes room for as many first ones of the
    next document by id (or all it has); the first document follows the last.  Null texts count as
    empty.  Rows that repeat an id are one document with the greatest of their texts, and rows
    without id are left out, having no next document.
    """
    texts = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
             .where("id is not null").repartition("id").groupBy("id").agg(F.max("text").alias("text")))
    order = following_ids(docs.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.expr(f"coalesce(length(`{text_col}`), 0) div 2")).alias("half")))
    sent = (texts.join(order.select(F.col("next_id").alias("id"), F.col("id").alias("to"), "half"), "id")
            .select(F.col("to").alias("id"), F.expr("substr(text, 1, half)").alias("end")))
    edited = texts.join(sent, "id").withColumn(
        "edited", F.concat(F.expr("substr(text, 1, length(text) - length(text) div 2)"), "end"))
    before_cut = F.regexp_extract(F.expr("substr(text, 1, length(text) - length(text) div 2)"),
                                  "(?s)^.*[\\x20\\x09-\\x0D]", 0)
    part = lambda body, own, other: F.struct(body.alias("body"), F.lit(own).alias("fingerprint"), F.lit(other).alias("edited_fingerprint"))
    pieces = (edited.withColumn("both", before_cut).select("id", F.explode(F.array(
        part(F.col("both"), True, True),
        part(F.expr("substr(text, length(both) + 1)"), True, False),
        part(F.expr("substr(edited, length(both) + 1)"), False, True))).alias("piece")).select("id", "piece.*"))
    prints = fingerprint(pieces, "id", "body", ["fingerprint", "edited_fingerprint"])
    facts = edited.select("id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    own = cut(facts.join(prints, "id"))
    following = (order.select("id", "next_id").join(own.select(F.col("id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint")), "next_id"))
    return own.join(following, "id").select(
        F.col("id").alias(id_col), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"))


def edited_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents beside those of their edited texts and their neighbours."""
    return compare_edited(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
