"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, written as Parquet and read
again: documents of poor quality go, then near duplicates, then byte strings
that occur elsewhere; sources are mixed to their target weights; and the mix is
packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.llm import mixing, near_duplicates, packing, quality_rules, suffix_runs
from fleetpulse.llm.queries import tokenizer_file
from fleetpulse.session import work_dir
from fleetpulse.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality_rules.keep_good(docs)


def near_duplicate(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.keep_one(docs)


def repeated_strings(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without the strings of 400 bytes that occur more than once."""
    return suffix_runs.without_repeats(docs)


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as their source's target weight asks for, shuffled."""
    return mixing.mixed(docs)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The pieces of sequences that hold all documents' tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicate),
    ("repeated strings", repeated_strings),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs, path = read_table(spark, base, "documents"), work_dir(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        done = stage(spark, docs, base)
        done.write.parquet(f"{path}/{i}")
        docs = spark.read.schema(done.schema).parquet(f"{path}/{i}")
    return docs
