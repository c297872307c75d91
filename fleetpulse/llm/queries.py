"""Each operator applied to the whole ``documents`` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import automata, contamination, divergence, language, licenses, line_quality, mixing, packing, quality_rules, spotsigs
from fleetpulse.llm import suffix_runs
from fleetpulse.llm import near_duplicates as minhash
from fleetpulse.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def adaptive_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is kept."""
    docs = read_table(spark, base, "documents", ["doc_id", "text", "lang", "source"])
    return quality_rules.rated(docs).select("doc.doc_id", *[F.col("counts")[c].alias(c) for c in quality_rules.COUNTS],
                                            "base_failed", "kept")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 512 to 4096 tokens, one row per piece."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix of sources weighted 5, 2, 1 in turn takes."""
    docs = read_table(spark, base, "documents", ["doc_id", "text", "source"])
    words = F.aggregate("draws", F.lit(0).cast("long"), lambda a, d: a + d["words"])
    return mixing.drawn(docs).select("doc.doc_id", "size", "source_size", "target", words.alias("taken"),
                                     F.transform("draws", lambda d: d["shard"]).alias("shards"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, base, "documents", ["doc_id", "text", "lang"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(docs.filter(~F.coalesce(held_out, F.lit(False))), tokenizer_file("piece_bpe_32k.model"))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc.doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The probability that every document is of good quality, learned from four fifths of the labels."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, base, "labels", ["doc_id", "quality"]).filter(~held_out)
    model = line_quality.fit(docs.join(labels, "doc_id"))
    return docs.select("doc_id", held_out.alias("held_out"), line_quality.score("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in all documents, with their wording differences."""
    return licenses.notices_in(read_table(spark, base, "documents", ["doc_id", "text"]))


def fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint, that of a half-replaced copy, and how like they are to each other and the next one's.

    The copy's second half gives way to the start of the next document in
    descending order of ids, which tells how far an edit moves a fingerprint.
    """
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    rows = spotsigs.with_next(read_table(spark, base, "documents", ["doc_id", "text"]), buckets=4 * int(parts))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next.text", F.lit(1), half))
    rows = rows.withColumn("edited", edited).withColumn("edited_spots", spotsigs.spots(F.col("edited")))
    return rows.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        spotsigs.fingerprint(F.col("spots")).alias("fingerprint"), spotsigs.fingerprint(F.col("edited_spots")).alias("edited_fingerprint"),
        spotsigs.likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        spotsigs.likeness(F.col("spots"), F.col("next.spots")).alias("near_next"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The class of near duplicates that every document is in."""
    return minhash.classified(read_table(spark, base, "documents", ["doc_id", "text"]))


def repeated_strings_removed(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without its 400-byte strings that occur elsewhere too."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    counts = [F.col("result")[c].alias(c) for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")]
    return suffix_runs.deduplicated(docs).select("doc.doc_id", *counts)


def repeated_passages_removed(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without its 35-word passages that occur elsewhere too."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    counts = [F.col("result")[c].alias(c) for c in ("n_words", "n_removed", "kept_sha256")]
    return automata.deduplicated(docs).select("doc.doc_id", *counts)


def source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the terms that each prefers."""
    return divergence.audited(read_table(spark, base, "documents", ["text", "lang", "source"])).select(
        "lang", "source", "part", "item", "value", "rank")


def benchmark_hits(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and which items those are."""
    found = contamination.hits(read_table(spark, base, "documents", ["doc_id", "text"]), read_table(spark, base, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
