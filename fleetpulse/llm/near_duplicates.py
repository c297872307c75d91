"""Near duplicates by ProbMinHash signatures.

A text is the set of its five-word shingles.  A shingle weighs the logarithm of
its length, so long words count for more than short ones; how often it occurs
doesn't count.  Every shingle is a Poisson process whose rate is its weight: its
arrivals fall on random registers of the signature, and each register keeps the
shingle that arrived first.  Two signatures agree in a register with a
probability that is the probability Jaccard similarity of their texts.  As a
shingle weighs the same in every text, that is the weight of the shingles they
share over the weight of all they have, the measure that decides in the end.  A
shingle is dropped as soon as it arrives later than every register was filled,
so most give a few arrivals.

Texts whose signatures agree in a band of registers are compared by signature
within that band.  Each group of texts gives a spanning forest of its likeliest
links, not all pairs: it connects whatever the pairs connect by their estimated
likeness.  A group of very many texts is connected as a whole, without
estimates.  Texts connected so far meet, and those that pairs of sufficient exact
similarity connect form a class.  Estimates only decide which texts meet, never
which of them belong together.

Pages of one template are often connected without being near duplicates.  Where
connected texts are too many to meet at once, they are told apart by their rare
shingles first: a pair that is alike enough shares one of those that make up the
first part of either text's weight, rare shingles first.  Only texts connected by
these go on.  They are dealt into parts of limited size, and every two parts meet.

Defined cases: equal texts are in one class, whatever their length; texts under
five words are one shingle; a null text is in a class of its own row's id; rows
repeated in the table are in one class; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from fleetpulse.llm.components import components
from fleetpulse.llm.contamination import bit_table
from fleetpulse.session import work_dir

SHINGLE = 5
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
MARGIN = 0.2  # over five standard deviations of a likeness of 0.8 as REGISTERS estimate it
FACTOR = np.uint64(0xD6E8FEB86659FD93)
STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * FACTOR
    x = (x ^ (x >> np.uint64(32))) * FACTOR
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's different word windows, sorted, and their weights; case doesn't count."""
    from xxhash import xxh3_64_intdigest
    words = text.lower().encode().split() if text else []
    h = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    ends = np.cumsum([0, *map(len, words)])
    n, width = max(len(h) - SHINGLE + 1, min(len(h), 1)), min(SHINGLE, len(h))
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out += mixed(h[i:i + n] + STEPS[i])
    found, first = np.unique(mixed(out), return_index=True)
    # Whole sixteenths, so that sums don't depend on their order.
    return found, np.rint(16 * np.log2(1 + ends[first + width] - ends[first])).astype(np.uint16)


def signatures(texts: list[str | None]) -> np.ndarray:
    """The shingle that arrived first in each register, for each text with a word."""
    sets = [shingles(t) for t in texts]
    doc = np.repeat(np.arange(len(sets)), [len(s) for s, _ in sets])
    shingle, rate = (np.concatenate(c) for c in zip(*sets))
    first = np.full(len(sets) * REGISTERS, np.inf)
    winner = np.zeros(len(sets) * REGISTERS, np.uint64)
    time, latest, nth = np.zeros(len(doc)), np.full(len(sets), np.inf), 0
    while len(doc):
        nth += 1
        h = mixed(shingle + np.array([nth], np.uint64) * STEPS[0])
        time = time - np.log(((h >> np.uint64(24)) + np.uint64(1)) * 2.0 ** -40) / rate
        early = time < latest[doc]
        doc, shingle, rate, time, h = doc[early], shingle[early], rate[early], time[early], h[early]
        slot = doc * REGISTERS + (((h & np.uint64(0xFFFFFF)) * np.uint64(REGISTERS)) >> np.uint64(24)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        winner[slot[won]] = shingle[won]
        latest = first.reshape(-1, REGISTERS).max(axis=1)
    return winner.reshape(-1, REGISTERS)


def slices(texts: pa.Array, most: int = 256, size: int = 1 << 20) -> Iterator[list[str | None]]:
    """The texts in lists of at most ``most``, each ended by the text that takes it over ``size`` characters."""
    part, held = [], 0
    for text in texts:
        part.append(text.as_py())
        held += len(part[-1] or "")
        if len(part) == most or held > size:
            yield part
            part, held = [], 0
    if part:
        yield part


@F.arrow_udf(StructType([StructField("bands", ArrayType(LongType())), StructField("sketch", BinaryType())]))
def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A text's band keys and one byte of each register; no keys without a word."""
    for batch in batches:
        bands, sketches = [], []
        for texts in slices(batch):
            won = signatures(texts)
            keys = np.zeros((len(texts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for r in range(ROWS):
                keys = mixed(keys + won[:, r::ROWS] * STEPS[r])
            bands += [k if w.any() else k[:0] for w, k in zip(won, keys.astype(np.int64))]
            sketches += [s.tobytes() for s in won.astype(np.uint8)]
        yield pa.StructArray.from_arrays([pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())], ["bands", "sketch"])


def forest(sketches: np.ndarray, least: float) -> list[tuple[int, int]]:
    """The spanning forest of greatest likeness, without links under ``least``."""
    need = least * sketches.shape[1]
    if len(sketches) == 2:
        return [(0, 1)] if (sketches[0] == sketches[1]).sum() >= need else []
    alike = np.array([(sketches == s).sum(axis=1) for s in sketches])
    best, parent, out = alike[0].copy(), np.zeros(len(alike), np.int64), []
    best[0] = -1
    left = np.ones(len(alike), bool)
    left[0] = False
    for _ in range(len(alike) - 1):
        j = int(np.argmax(np.where(left, best, -1)))
        if best[j] >= need:
            out.append((int(parent[j]), j))
        left[j] = False
        closer = alike[j] > best
        best[closer], parent[closer] = alike[j][closer], j
    return out


def likely_links(least: float):
    """Links within each group of rows ``key, copy, sketch`` that come sorted by key."""
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, copies, sketches = None, [], []

        def linked() -> list[tuple]:
            if len(copies) < 2:
                return []
            pairs = forest(np.frombuffer(b"".join(sketches), np.uint8).reshape(len(copies), -1), least)
            return [(copies[i], copies[j]) for i, j in pairs]

        for batch in batches:
            found = []
            for k, copy, sketch in zip(batch["key"], batch["copy"], batch["sketch"]):
                if k != key:
                    found += linked()
                    key, copies, sketches = k, [], []
                copies.append(copy)
                sketches.append(sketch)
            yield pd.DataFrame(found, columns=["a", "b"])
        yield pd.DataFrame(linked(), columns=["a", "b"])

    return link


def candidates(texts: DataFrame, threshold: float, block: int = 512) -> DataFrame:
    """Links ``a``-``b`` that connect all likely pairs of the rows ``copy, bands, sketch``, one for each distinct text.

    Groups of over ``block`` texts link each text to their first one.  Where
    rows have a number ``near``, two texts only need to meet if the key they share is
    among the first ``near`` of one of them.
    """
    near = F.col("near") if "near" in texts.columns else F.size("bands")
    each = texts.select("copy", near.alias("near"), F.posexplode("bands").alias("at", "key")).withColumn("near", F.col("at") < F.col("near"))
    sizes = each.groupBy("key").agg(F.count("*").alias("n"), F.min(F.when(F.col("near"), F.col("copy"))).alias("lead"))
    shared = each.join(sizes.filter("n > 1 and lead is not null"), "key")
    kind = texts.schema["copy"].dataType.simpleString()
    links = (shared.filter(F.col("n") <= block).select("key", "copy").join(texts.select("copy", "sketch"), "copy")
             .repartition("key").sortWithinPartitions("key", "copy").select("key", "copy", "sketch")
             .mapInPandas(likely_links(threshold - MARGIN), f"a {kind}, b {kind}"))
    leads = shared.filter((F.col("n") > block) & (F.col("copy") != F.col("lead"))).select(F.col("lead").alias("a"), F.col("copy").alias("b"))
    return links.unionByName(leads).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


@F.arrow_udf(ArrayType(LongType()))
def shingle_keys(texts: pa.Array) -> pa.Array:
    return pa.array([shingles(t.as_py())[0].view(np.int64) for t in texts], pa.list_(pa.int64()))


def told_apart(texts: DataFrame, threshold: float, rare: int = 8) -> DataFrame:
    """``node`` and ``root`` of the rows ``node, root, sketch, text`` that can be alike; ``root`` is theirs alone.

    Two texts of at least ``threshold`` have at most 1 - threshold of their weight
    for themselves, and one of them at most (1 - threshold) / (1 + threshold).  So
    the first shingle they share, in an order that is the same for all, comes
    before that much of their weight is passed.  Shingles of over ``rare`` texts
    come last in the order; which those are changes the work, not the result.
    """
    spark, path = texts.sparkSession, work_dir(texts.sparkSession, "told_apart")
    counts = texts.select(F.explode(shingle_keys("text")).alias("fingerprint")).groupBy("fingerprint").count()
    counts.filter(F.col("count") > rare).select("fingerprint").write.parquet(f"{path}/common")
    common = spark.sparkContext.broadcast(bit_table(spark.read.schema("fingerprint long").parquet(f"{path}/common")))

    @F.arrow_udf("struct<near: int, bands: array<bigint>>")
    def first_part(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = common.value
        for batch in batches:
            near, keys = [], []
            for text in batch:
                found, weight = shingles(text.as_py())
                bit = found & np.uint64(8 * len(table) - 1)
                often = (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1
                order = np.argsort(often, kind="stable")
                passed = np.cumsum(weight[order], dtype=np.int64) - weight[order]
                # A little more than the bounds, so that rounding loses nothing.
                own = (1 - threshold + 1e-9) * weight.sum(dtype=np.int64)
                near.append(int(np.searchsorted(passed, own / (1 + threshold), "right")))
                keys.append(found[order[:np.searchsorted(passed, own, "right")]].view(np.int64))
            yield pa.StructArray.from_arrays([pa.array(near, pa.int32()), pa.array(keys, pa.list_(pa.int64()))], ["near", "bands"])

    keyed = texts.select("node", "root", "sketch", first_part("text").alias("p"))
    keyed = keyed.select(F.col("node").alias("copy"), "sketch", "p.near", F.transform("p.bands", lambda k: F.xxhash64("root", k)).alias("bands"))
    keyed.write.parquet(f"{path}/keyed")
    return components(candidates(spark.read.schema(keyed.schema).parquet(f"{path}/keyed"), threshold))


def exact_links(sets: list[tuple[np.ndarray, np.ndarray]], threshold: float) -> list[tuple[int, int]]:
    """Links that connect what all pairs of at least ``threshold`` exact similarity connect."""
    sizes, total = np.array([len(s) for s, _ in sets]), np.array([w.sum(dtype=np.int64) for _, w in sets])
    ends, ids = np.cumsum(sizes), np.unique(np.concatenate([s for s, _ in sets]), return_inverse=True)[1]
    own = np.zeros(ids.max() + 1, np.uint16)
    left, rest, reached, out = np.arange(len(sets)), ids, [], []
    while len(left):
        i = reached.pop() if reached else int(left[0])
        mine = ids[ends[i] - sizes[i]:ends[i]]
        own[mine] = sets[i][1]
        common = np.add.reduceat(own[rest], np.cumsum(sizes[left]) - sizes[left], dtype=np.int64)
        own[mine] = 0
        near = common / (total[i] + total[left] - common) >= threshold
        if near.any():
            found = [int(j) for j in left[near] if j != i]
            out += [(i, j) for j in found]
            reached += found
            rest, left = rest[np.repeat(~near, sizes[left])], left[~near]
    return out


def verified_links(threshold: float):
    """Exact links within each group of rows ``key, copy, text`` that come sorted by key and copy."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, copies, sets = None, [], []

        def linked() -> pa.RecordBatch:
            pairs = exact_links(sets, threshold) if len(copies) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([copies[p[end]] for p in pairs], pa.binary()) for end in (0, 1)], ["a", "b"])

        for batch in batches:
            for k, copy, text in zip(*(batch[c] for c in ("key", "copy", "text"))):
                if k.as_py() != key:
                    yield linked()
                    key, copies, sets = k.as_py(), [], []
                copies.append(copy.as_py())
                sets.append(shingles(text.as_py()))
        yield linked()

    return link


def meeting(members: DataFrame, part_bytes: int) -> DataFrame:
    """Rows ``id, copy, size, root`` with the ``keys`` under which they meet all others of their root."""
    parts = members.groupBy("root").agg(F.ceil(F.sum("size") / part_bytes).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("copy"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: (p != F.col("part")) | (F.col("parts") == 1))
    return members.join(parts, "root").withColumn("part", part).select(
        "id", "copy", F.transform(others, lambda p: F.xxhash64("root", F.least(p, "part"), F.greatest(p, "part"))).alias("keys"))


def row_key(text: Column) -> list[Column]:
    """What tells rows apart: the id and a digest of the text."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"), F.unhex(F.md5(text)).alias("copy")]


def classes(docs: DataFrame, threshold: float = 0.8, part_bytes: int = 4 << 20) -> DataFrame:
    """``id``, ``copy`` (the text's digest) and ``root`` (the digest that names its class) of every row."""
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "near_duplicates")
    (docs.select(*row_key(F.col("text")), F.octet_length("text").alias("size"), signed("text").alias("s")).select("id", "copy", "size", "s.*")
     .write.parquet(f"{path}/signed"))
    rows = spark.read.schema("id long, copy binary, size int, bands array<long>, sketch binary").parquet(f"{path}/signed")
    (rows.filter("copy is not null").groupBy("copy")
     .agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
     .write.parquet(f"{path}/texts"))
    texts = spark.read.schema("copy binary, id long, size int, bands array<long>, sketch binary").parquet(f"{path}/texts")
    # Short keys do here: should two texts share one, they only meet needlessly.
    likely = components(candidates(texts.select(F.xxhash64("copy").alias("copy"), "bands", "sketch"), threshold))
    members = texts.select("id", "copy", "size", "sketch", F.xxhash64("copy").alias("node")).join(likely, "node")
    members.write.parquet(f"{path}/members")
    members = spark.read.schema(members.schema).parquet(f"{path}/members")
    many = members.groupBy("root").agg(F.sum("size").alias("bytes")).filter(F.col("bytes") > part_bytes).select("root")
    if not many.isEmpty():
        crowd = members.join(many, "root")
        found = docs.select(*row_key(F.col("text")), "text").join(crowd, ["id", "copy"])
        found.dropDuplicates(["node"]).select("node", "root", "sketch", "text").write.parquet(f"{path}/crowd")
        left = told_apart(spark.read.schema("node long, root long, sketch binary, text string").parquet(f"{path}/crowd"), threshold)
        members = members.join(many, "root", "left_anti").unionByName(crowd.drop("root").join(left, "node"))
    fetched = (docs.select(*row_key(F.col("text")), "text").join(meeting(members, part_bytes), ["id", "copy"])
               .groupBy("id", "copy").agg(F.first("text").alias("text"), F.first("keys").alias("keys")))
    verified = (fetched.select(F.explode("keys").alias("key"), "copy", "text").repartition("key").sortWithinPartitions("key", "copy")
                .mapInArrow(verified_links(threshold), "a binary, b binary"))
    roots = components(verified).withColumnRenamed("node", "copy")
    return rows.select("id", "copy").join(roots, "copy", "left").select("id", "copy", F.coalesce("root", "copy").alias("root"))


def classified(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id`` and ``class_id``, the least id of its class, for every row."""
    rows = classes(docs, threshold)
    least = rows.filter("root is not null").groupBy("root").agg(F.min("id").alias("class_id"))
    own = F.when(F.col("id") != -(1 << 63), F.col("id"))
    return rows.join(least, "root", "left").select(own.alias("doc_id"), F.coalesce("class_id", own).alias("class_id"))


def keep_one(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One document of each class, the one with the least id; those with a null text all stay."""
    stay = classes(docs, threshold).filter("root is not null").groupBy("root").agg(F.min(F.struct("id", "copy")).alias("s")).select("s.*")
    rows = docs.select(*row_key(F.col("text")), F.struct("*").alias("doc"))
    kept = rows.filter("copy is not null").join(stay, ["id", "copy"]).groupBy("id", "copy").agg(F.first("doc").alias("doc"))
    return kept.select("doc.*").unionByName(docs.filter("text is null"))
