"""Passages of a benchmark that occur in a corpus, found by winnowing.

A window is ``length`` consecutive words of a benchmark item; an item with
fewer words is one window.  Every window keeps the least hash of its runs of
``gram`` words as its fingerprint.  Equal windows have equal fingerprints, so
no shared passage of a window's length is missed.  A bit table of the
benchmark's fingerprints, of 32 MB at most, tells which windows of a document
can match at all; around those the hit is extended to the whole window, which
must be equal word for word (as a 128-bit digest) to one of the benchmark's.
Windows are joined by fingerprint and digest, one row for each different
window, so neither a phrase common to many items nor one common to many
documents makes pairs.

Words are runs of digits, letters and characters beyond ASCII, with A-Z in
lower case.  Defined cases: a null text has no word; an item without a word
matches nothing; an item without an id marks words but is not listed; repeated
rows count one by one, repeated items once; an empty benchmark or corpus is
allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.repeats import joined_spans, least, mixed, run_hashes
from fleetpulse.session import work_dir

LENGTH = 10
GRAM = 5
MOST_BITS = 1 << 28
CODES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
WINDOW = "fingerprint: bigint, window: binary"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(CODES).split()


def fingerprints(words: list[bytes], size: int, gram: int) -> np.ndarray:
    """The least hash of the runs of ``gram`` words in every window of ``size`` words."""
    from xxhash import xxh3_64_intdigest
    if len(words) < size:
        return np.empty(0, np.uint64)
    values = mixed(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)))
    gram = min(gram, size)
    return least(run_hashes(values, gram), size - gram + 1)


def digest(words: list[bytes]) -> bytes:
    return blake2b(b" ".join(words), digest_size=16).digest()


def benchmark_windows(items: DataFrame, length: int, gram: int) -> DataFrame:
    """``item_id``, ``size``, ``fingerprint`` and ``window`` (its digest) of every window of every item."""

    @F.arrow_udf(f"array<struct<size: int, {WINDOW}>>")
    def windows(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("size", pa.int32()), ("fingerprint", pa.int64()), ("window", pa.binary())]))
        for batch in texts:
            out = []
            for text in batch.to_pylist():
                words = words_of(text)
                size = min(length, len(words))
                marks = fingerprints(words, size, gram).view(np.int64).tolist() if words else []
                out.append([(size, m, digest(words[i:i + size])) for i, m in enumerate(marks)])
            yield pa.array([[dict(zip(("size", "fingerprint", "window"), w)) for w in x] for x in out], kind)

    found = items.select(F.col("item_id").cast("string").alias("item_id"), windows(F.col("text").cast("binary")).alias("w"))
    return found.select("item_id", F.explode("w").alias("w")).select("item_id", "w.*").distinct()


def bit_table(windows: DataFrame) -> np.ndarray:
    """Bits that are set for the fingerprints of ``windows``: 256 for each, up to ``MOST_BITS`` in all."""
    count = windows.agg(F.approx_count_distinct("fingerprint")).first()[0]
    bits = min(max(1 << 16, 1 << (256 * count).bit_length()), MOST_BITS)
    at = F.pmod("fingerprint", F.lit(bits)) + 1
    rows = windows.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    table = np.zeros(bits // 8, np.uint8)
    for part, found in rows.collect():
        table[(part - 1) * 4096:part * 4096] = np.frombuffer(found, np.uint8)
    return table


def hits(docs: DataFrame, items: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``doc`` (the row without its text), ``n_words``, ``spans`` of hit words and ``items`` found, for every document.

    ``spans`` are (start, stop) in words, joined where they touch; ``items``
    are the ids, as sorted strings, of items with a window in the document.
    Both are empty in a clean document.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "contamination")
    benchmark = benchmark_windows(items, length, gram)
    benchmark.write.parquet(f"{path}/benchmark")
    benchmark = spark.read.schema(benchmark.schema).parquet(f"{path}/benchmark")
    sizes = sorted(r[0] for r in benchmark.select("size").distinct().collect())
    marks = spark.sparkContext.broadcast(bit_table(benchmark))

    @F.arrow_udf(f"struct<n_words: bigint, found: array<struct<size: int, {WINDOW}, starts: array<int>>>>")
    def scanned(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = marks.value
        one = pa.struct([("size", pa.int32()), ("fingerprint", pa.int64()), ("window", pa.binary()), ("starts", pa.list_(pa.int32()))])
        kind = pa.struct([("n_words", pa.int64()), ("found", pa.list_(one))])
        for batch in texts:
            out = []
            for text in batch:
                words = words_of(text.as_py())
                found: dict[tuple, list[int]] = {}
                for size in sizes:
                    prints = fingerprints(words, size, gram)
                    bit = prints & np.uint64(8 * len(table) - 1)
                    known = (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1
                    for i in np.flatnonzero(known).tolist():
                        found.setdefault((size, int(prints[i].view(np.int64)), digest(words[i:i + size])), []).append(i)
                out.append({"n_words": len(words), "found": [
                    {"size": s, "fingerprint": f, "window": w, "starts": at} for (s, f, w), at in found.items()]})
            yield pa.array(out, kind)

    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*rest).alias("doc"),
                       scanned(F.col("text").cast("binary")).alias("scan"))
    rows.write.parquet(f"{path}/documents")
    rows = spark.read.schema(rows.schema).parquet(f"{path}/documents")
    found = rows.filter(F.size("scan.found") > 0).select("row", F.explode("scan.found").alias("w")).select("row", "w.*")
    same = ["size", "fingerprint", "window"]

    @F.arrow_udf("array<struct<start: int, stop: int>>")
    def spans(sizes: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for lengths, places in zip(sizes.to_pylist(), starts.to_pylist()):
            all_spans = joined_spans([(i, i + n) for n, at in zip(lengths, places) for i in at])
            out.append([{"start": a, "stop": b} for a, b in all_spans])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))

    covered = (found.join(benchmark.select(*same).distinct(), same, "left_semi").groupBy("row")
               .agg(F.collect_list(F.struct("size", "starts")).alias("at"))
               .select("row", spans("at.size", "at.starts").alias("spans")))
    named = found.select("row", *same).join(benchmark, same).groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    result = rows.select("row", "doc", "scan.n_words").join(covered, "row", "left").join(named, "row", "left")
    none = lambda c: F.coalesce(c, F.array().cast(result.schema[c].dataType))
    return result.select("doc", "n_words", none("spans").alias("spans"), none("items").alias("items"))
