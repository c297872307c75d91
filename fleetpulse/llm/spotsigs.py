"""Document fingerprints from chains of content words behind common words.

Running text is full of common words, page furniture is not.  A signature
(spot) is a common word or a sentence's start with the next two content words,
common words in between skipped.  A text's fingerprint is the set of its spots;
two texts are alike as their sets are by Jaccard, and sets whose sizes alone
keep them under a threshold need no comparison.

Everything is built-in column functions.

Defined cases: a null text is an empty one; a text without a content word has
an empty fingerprint, which is like another empty one and unlike all others;
punctuation, digits and case don't matter; an empty table gives an empty
result.
"""

from __future__ import annotations

import math
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish.
COMMON = ("a an and are as at be by for from he in is it of on or that the this to was with you "
          "auch auf das dem den der des die ein eine für ist mit nicht sich sie und von war zu "
          "au ce dans du elle en est et il la le les ne pas pour que qui sur un une "
          "al como con de del el es las lo los más no para por se su una y").split()
START = "ª"  # a letter that stands for a sentence's start
NONE = -(1 << 63)


def any_of(words: list[str]) -> str:
    """A pattern for whole words, branching on the first letter."""
    by_letter = groupby(sorted({*words, START}), key=lambda w: w[0])
    return "(?:" + "|".join(f"{c}(?:{'|'.join(sorted((w[1:] for w in ws), key=len, reverse=True))})" for c, ws in by_letter) + r")(?!\p{L})"


SKIPPED = rf"\P{{L}}++(?:{any_of(COMMON)}\P{{L}}++)*+"
SPOT = rf"(?<!\p{{L}})(?=({any_of(COMMON)}(?:{SKIPPED}(?!{any_of(COMMON)})\p{{L}}++){{1,2}}+))"


def spots(text: Column) -> Column:
    """The set of a text's spots as sorted hashes."""
    marked = F.concat(F.lit(START + " "), F.regexp_replace(F.lower(text), r"[.!?\n]++", f" {START} "))
    found = F.regexp_extract_all(marked, F.lit(SPOT), F.lit(1))
    return F.array_sort(F.array_distinct(F.transform(found, lambda s: F.hash(F.regexp_replace(s, SKIPPED, " ")))))


def fingerprint(found: Column) -> Column:
    """A set of spots as a string."""
    return F.array_join(F.transform(found, lambda h: F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), " ")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two sets of spots; 0 without comparing them if their sizes keep it below ``least``."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (F.when(large == 0, 1.0).when(small < least * large, 0.0)
            .otherwise(common / (F.size(a) + F.size(b) - common)))


def similar(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs ``a`` < ``b`` of doc_ids whose sets of spots are at least ``least`` (over 0, under 1) alike, and their ``likeness``.

    Sets are partitioned by size so that similar ones are in the same partition
    or the next.  There, two sets are compared if they share one of their first
    spots: so many of each that similar sets can't do without.  Documents
    without a spot or an id are in no pair; rows of one id count as one document
    that is as like another as its likest row.
    """
    n, step = F.size("spots"), -math.log(least) * (1 + 1e-9)
    sets = (docs.filter("doc_id is not null").select("doc_id", spots(F.coalesce("text", F.lit(""))).alias("spots")).filter(n > 0).distinct()
            .withColumn("part", F.floor(F.log(n) / step)))
    first = sets.select("doc_id", "part", F.explode(F.slice("spots", F.lit(1), n - F.ceil(n * least - 1e-9).cast("int") + 1)).alias("spot"))
    shorter = first.select(F.col("doc_id").alias("a"), "spot", F.col("part").alias("own"), F.explode(F.array("part", F.col("part") + 1)).alias("part"))
    longer = first.withColumnRenamed("doc_id", "b")
    met = (shorter.join(longer, ["part", "spot"]).filter((F.col("a") < F.col("b")) | (F.col("own") < F.col("part")) & (F.col("a") > F.col("b")))
           .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    side = lambda k: sets.select(F.col("doc_id").alias(k), F.col("spots").alias(f"spots_{k}"))
    return (met.join(side("a"), "a").join(side("b"), "b").select("a", "b", likeness(F.col("spots_a"), F.col("spots_b"), least).alias("likeness"))
            .filter(F.col("likeness") >= least).groupBy("a", "b").agg(F.max("likeness").alias("likeness")))


def bucket_of(key: Column, bounds: list[int]) -> Column:
    """Number of bounds below a key, searched in two steps."""
    table, step = F.array(*[F.lit(b) for b in bounds]), max(1, int(len(bounds) ** 0.5))
    coarse = F.size(F.filter(F.array(*[F.lit(b) for b in bounds[step - 1::step]]), lambda b: b < key)) * step
    return coarse + F.size(F.filter(F.slice(table, coarse + 1, step), lambda b: b < key))


def with_next(docs: DataFrame, buckets: int) -> DataFrame:
    """doc_id, text and spots of every document, and those of the one with the next lower id; the first follows the last.

    Documents are dealt by id into ``buckets`` ranges of about equal size, and
    each range also gets the first document of the next one, so their texts
    are shuffled once.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(NONE)).alias("key"))
    bounds = rows.agg(F.percentile_approx("key", [i / buckets for i in range(1, buckets)], 20 * buckets)).first()[0] or []
    rows = rows.withColumn("bucket", bucket_of(F.col("key"), sorted(set(bounds))))
    firsts = sorted(tuple(r) for r in rows.groupBy("bucket").agg(F.max("key")).collect())
    follow = [(key, to) for (_, key), (to, _) in zip(firsts, firsts[1:] + firsts[:1])]
    ahead = F.broadcast(spark.createDataFrame(follow, "first long, to int"))
    guests = rows.join(ahead, F.col("key") == F.col("first")).select("doc_id", "text", "key", F.col("to").alias("bucket"), F.lit(1).alias("guest"))
    dealt = (rows.withColumn("guest", F.lit(0)).unionByName(guests).repartition("bucket").withColumn("spots", spots(F.col("text"))))
    order = Window.partitionBy("bucket").orderBy("guest", F.desc("key"), "text")
    return (dealt.withColumn("next", F.lead(F.struct("text", "spots")).over(order)).filter("guest = 0")
            .select("doc_id", "text", "spots", "next"))
