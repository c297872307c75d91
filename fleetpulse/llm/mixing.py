"""Mixing sources to target weights.

A source's documents are dealt into blocks by a seeded hash, which serves as a
random permutation.  Its target says how often the blocks are drawn: all of
them once or more, and those up to a cut point once again.  The draws of all
sources are shared among the output shards by a splitting tree: at each node
the left half's number of blocks of every source is drawn from the
multivariate hypergeometric distribution, so each shard gets a random mix with
exact totals, and shards take disjoint runs of the permuted blocks.  Within a
shard, documents are shuffled by another hash.

Only a row per source reaches the driver: source names are configuration, each
with a weight.  Cut points come from two rounds of block totals and a window
over the one cell of documents that the cut falls in, so no source is ever in
one task.

Defined cases: a null or blank text has size 0 and is never needed; a null
source comes last; rows repeated in the table are drawn like any others; an
empty table gives an empty mix; the mix is the same on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import work_dir

BITS = 12
BLOCKS = 1 << BITS
WORDS = r"[^\x20\x09-\x0D]+"


def reshared(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """``total`` shared by weight, none above ``most`` times its size; the excess goes to the others by weight."""
    target, free, left = [0.0] * len(sizes), set(range(len(sizes))), total
    while free:
        weight = sum(weights[i] for i in free)
        over = {i for i in free if left * weights[i] / weight > most * sizes[i]}
        for i in over or free:
            target[i] = most * sizes[i] if over else left * weights[i] / weight
        if not over:
            break
        free, left = free - over, left - sum(target[i] for i in over)
    return target


def split(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source for each shard (shards x sources) from each source's number of blocks."""
    if shards == 1:
        return quotas[None]
    half = shards // 2
    take = int(quotas.sum()) * half // shards
    left = rng.multivariate_hypergeometric(quotas, take, method="marginals")
    return np.concatenate([split(left, half, rng), split(quotas - left, shards - half, rng)])


def place(seed: int) -> Column:
    """A document's place in the permutation of its source, 0 to 2^48 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", F.length("text"), F.substring("text", 1, 64)), 16)


def sized(docs: DataFrame, seed: int) -> DataFrame:
    """``doc`` (the row as given), ``source``, ``size`` in words and ``place`` for every document."""
    return docs.select(F.struct("*").alias("doc"), F.col("source").cast("string").alias("source"),
                       F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
                       place(seed).alias("place"))


def cut_points(rows: DataFrame, needed: DataFrame) -> DataFrame:
    """For each source the place up to which documents hold ``needed`` words, and how many of that place's words to take.

    ``rows`` has source, size and place; ``needed`` has source and needed.
    """
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    at = F.broadcast(needed.select(F.col("source").alias("source_"), "needed", F.lit(0).cast("long").alias("low")))
    for level in (1, 2):
        width = 48 - BITS * level
        cell = F.shiftright("place", width)
        cells = (rows.join(at, same("source", "source_") & (F.shiftright("place", width + BITS) == F.shiftright("low", width + BITS)))
                 .groupBy("source", "needed", cell.alias("cell")).agg(F.sum("size").alias("words")))
        order = Window.partitionBy("source").orderBy("cell")
        before = F.sum("words").over(order) - F.col("words")
        at = F.broadcast(cells.withColumn("before", before).filter("before < needed and before + words >= needed")
                         .select(F.col("source").alias("source_"), (F.col("needed") - F.col("before")).alias("needed"),
                                 F.shiftleft("cell", width).alias("low")))
    last = rows.join(at, same("source", "source_") & (F.shiftright("place", 48 - 2 * BITS) == F.shiftright("low", 48 - 2 * BITS)))
    places = last.groupBy("source", "needed", "place").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("place")) - F.col("words")
    return (places.withColumn("before", before).filter("before < needed and before + words >= needed")
            .select("source", F.col("place").alias("cut"), ((F.col("needed") - F.col("before")) / F.col("words")).alias("part")))


def drawn(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
          shards: int = 64, seed: int = 20) -> DataFrame:
    """Every document with its source's figures and its draws.

    Sources in code point order, null last, get ``weights`` in turn and share
    ``share`` times the words of the table, none above ``most`` times its own.
    Columns: ``doc``, ``size``, ``source_size``, ``target`` and ``draws``, an
    array of the shards that a document goes to and the words that they take of
    it: all, but for the one document at which a source meets its target.
    """
    spark, rows, path = docs.sparkSession, sized(docs, seed), work_dir(docs.sparkSession, "mixing")
    rows.select("source", "size", "place").write.parquet(path)
    narrow = spark.read.schema("source string, size long, place long").parquet(path)
    found = narrow.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    targets = reshared(sizes, [weights[i % len(weights)] for i in range(len(found))], share * sum(sizes), most)
    rounds = [int(t // s) if s else 0 for t, s in zip(targets, sizes)]
    needs = [(r["source"], round(t) - n * s) for r, t, n, s in zip(found, targets, rounds, sizes)]
    partly = spark.createDataFrame([x for x in needs if x[1] > 0], "source string, needed long")
    cuts = {r["source"]: (r["cut"], r["part"]) for r in cut_points(narrow, partly).collect()} if any(x[1] > 0 for x in needs) else {}

    blocks = lambda s: (cuts[s][0] >> (48 - BITS)) + 1 if s in cuts else 0
    quotas = np.array([n * BLOCKS + blocks(r["source"]) for r, n in zip(found, rounds)], np.int64)
    bounds = split(quotas, shards, np.random.default_rng(seed)).cumsum(axis=0).T.tolist() if found else []
    table = spark.createDataFrame(
        [(r["source"], s, t, n, *cuts.get(r["source"], (-1, 0.0)), b)
         for r, s, t, n, b in zip(found, sizes, targets, rounds, bounds)],
        "source_ string, source_size long, target double, rounds int, cut long, part double, bounds array<long>")
    joined = rows.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("source_")), "left")
    block = F.shiftright("place", 48 - BITS)

    def draw(i: Column) -> Column:
        at = i * BLOCKS + block
        words = (F.when((i < F.col("rounds")) | (F.col("place") < F.col("cut")), F.col("size"))
                 .when(F.col("place") == F.col("cut"), F.round(F.col("size") * F.col("part")).cast("long")).otherwise(0))
        return F.struct(F.size(F.filter("bounds", lambda b: b <= at)).alias("shard"), words.cast("long").alias("words"))

    draws = F.filter(F.transform(F.sequence(F.lit(0), F.col("rounds")), draw), lambda d: d["words"] > 0)
    return joined.select("doc", "size", "source_size", "target", "place", draws.alias("draws"))


def mixed(docs: DataFrame, seed: int = 20, **options) -> DataFrame:
    """The documents of the mix, as often as they are drawn, shard by shard and shuffled within each.

    A document that a source's target cuts is taken whole if over half of it is
    needed.  Columns are those of ``docs``.
    """
    rows = drawn(docs, seed=seed, **options)
    whole = F.filter("draws", lambda d: 2 * d["words"] > F.col("size"))
    once = rows.select("doc", "place", F.posexplode(whole).alias("nth", "draw"))
    return (once.withColumn("at", F.xxhash64(F.lit(seed), "place", "nth"))
            .repartition(F.col("draw.shard"), F.pmod("at", F.lit(8))).sortWithinPartitions("draw.shard", "at").select("doc.*"))
