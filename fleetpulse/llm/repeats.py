"""Passages of a fixed length that occur more than once in a corpus: candidates, and what remains once they are known.

A text is a sequence of units (bytes, words).  Every window of ``length`` units
has an anchor: the run of ``gram`` units in it with the least hash.  Equal
windows have equal anchors at the same place, so only windows whose anchor
occurs twice can repeat.  Neighbouring windows mostly share their anchor, and a
text comes down to a few stretches of windows, each with the hash of its
anchor and of the whole stretch.

Stretches that occur twice repeat as a whole.  Those whose anchor alone does
are compared exactly by the caller's method, one copy of each different
stretch; stretches of an anchor with very many different ones are compared by
window hashes in a plain aggregation instead, so that no group is unbounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import work_dir

FACTOR = np.uint64(0xD6E8FEB86659FD93)
BASE = np.uint64(0x9E3779B97F4A7C15)
TEXT = "copy long, size int"
STRETCH = f"{TEXT}, id long, anchor long, stretch long, low int, high int, at int"
PIECE = f"{TEXT}, anchor long, low int, at int, windows int, alone boolean, units binary"
SPAN = f"{TEXT}, start int, stop int"


def schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_()}
    return pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in ddl.split(", ")])


def batch_of(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema(ddl)]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema(ddl))], schema=schema(ddl))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * FACTOR
    return x ^ (x >> np.uint64(29))


def run_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` values, by doubling."""
    done, total, at, power = 1, None, 0, np.array([BASE])
    hashes = values
    while True:
        if n & done:
            if total is None:
                total = hashes
            else:
                m = len(values) - at - done + 1
                total = total[:m] * power + hashes[at:at + m]
            at += done
        if 2 * done > n:
            return mixed(total)
        hashes = hashes[:-done] * power + hashes[done:]
        power, done = power * power, 2 * done


def least(values: np.ndarray, n: int) -> np.ndarray:
    """Least of every ``n`` neighbouring values, by doubling."""
    done = 1
    while 2 * done <= n:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return np.minimum(values[:len(values) - (n - done)], values[n - done:]) if n > done else values


@dataclass(frozen=True)
class Units:
    """How a text is cut: its units as bytes of ``width`` each, and a number for each unit."""

    of: Callable[[str | None], bytes]
    width: int
    length: int
    gram: int

    def values(self, raw: bytes) -> np.ndarray:
        return mixed(np.frombuffer(raw, f"<u{self.width}").astype(np.uint64) + BASE)

    def stretches(self, text: str | None) -> list[tuple[int, int, int, int, int]]:
        """(anchor's hash, stretch's hash, first window, last window, anchor's place) of each stretch of windows."""
        from xxhash import xxh3_64_intdigest
        raw = self.of(text)
        if len(raw) < self.length * self.width:
            return []
        h = run_hashes(self.values(raw), self.gram)
        places = least((h & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(h), dtype=np.uint64), self.length - self.gram + 1)
        places = (places & np.uint64(0xFFFFFFFF)).astype(np.int64)
        low = np.flatnonzero(np.diff(places, prepend=-1))
        high = np.append(low[1:], len(places)) - 1
        at = places[low]
        w, reach = self.width, self.length
        whole = np.array([xxh3_64_intdigest(raw[i * w:(j + reach) * w]) for i, j in zip(low.tolist(), high.tolist())], np.uint64)
        return list(zip(h[at].view(np.int64).tolist(), whole.view(np.int64).tolist(), low.tolist(), high.tolist(), at.tolist()))


def text_key() -> list[Column]:
    """Equal texts have equal keys."""
    text = F.coalesce("text", F.lit(""))
    return [F.xxhash64(text).alias("copy"), F.length(text).alias("size")]


def row_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id")


def joined_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans made one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def by_hash(pieces: DataFrame, units: Units) -> DataFrame:
    """Spans of repeated windows of pieces, from counts of all their windows' hashes."""
    window = f"{TEXT}, start int, hash long, other long"

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                h = run_hashes(units.values(r["units"]), units.length)
                g = run_hashes(mixed(units.values(r["units"])), units.length)
                yield batch_of([(r["copy"], r["size"], r["low"] + i, a, b) for i, (a, b) in
                                enumerate(zip(h.view(np.int64).tolist(), g.view(np.int64).tolist()))], window)

    each = pieces.mapInArrow(windows, window)
    twice = each.groupBy("hash", "other").count().filter("count > 1")
    return each.join(twice, ["hash", "other"], "left_semi").select("copy", "size", "start", (F.col("start") + units.length).alias("stop"))


def repeated_spans(docs: DataFrame, units: Units, compare: Callable[[DataFrame, Units], DataFrame], most: int = 5000) -> DataFrame:
    """``copy``, ``size`` and ``spans`` (start, stop) of the units covered by repeated windows, for each text with any.

    ``compare`` gets pieces of text whose windows may repeat in other pieces of
    the same anchor, and returns the spans of those that do; anchors with over
    ``most`` different pieces go by window hashes.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "repeats")

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = [c.to_pylist() for c in batch.slice(i, 256).columns]
                yield batch_of([(copy, size, id_, *s) for copy, size, id_, text in zip(*part) for s in units.stretches(text)], STRETCH)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = units.width
        for batch in batches:
            for i in range(0, len(batch), 256):
                rows = []
                for r in batch.slice(i, 256).to_pylist():
                    raw = units.of(r["text"])
                    rows += [(r["copy"], r["size"], p["anchor"], p["low"], p["at"], p["high"] - p["low"] + 1, p["alone"],
                              raw[p["low"] * w:(p["high"] + units.length) * w]) for p in r["parts"]]
                yield batch_of(rows, PIECE)

    found = docs.select(*text_key(), row_id(), "text").mapInArrow(stretches, STRETCH)
    shared = found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("stretch") != F.max("stretch")).alias("differ")).filter("n > 1")
    found.join(shared.select("anchor", "differ"), "anchor").write.parquet(f"{path}/shared")
    rows = spark.read.schema(f"{STRETCH}, differ boolean").parquet(f"{path}/shared")

    first = F.min(F.struct("id", "copy", "size", "low", "high", "at")).alias("first")
    kinds = rows.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), F.max("differ").alias("differ"), first)
    part = F.struct("anchor", "first.low", "first.high", "first.at", (F.col("n") == 1).alias("alone"))
    wanted = (kinds.filter("differ").groupBy("first.id", "first.copy", "first.size").agg(F.collect_list(part).alias("parts")))
    texts = docs.select(*text_key(), row_id(), "text")
    texts.join(wanted, ["copy", "size", "id"]).select("copy", "size", "text", "parts").mapInArrow(pieces, PIECE).write.parquet(f"{path}/pieces")
    cut = spark.read.schema(PIECE).parquet(f"{path}/pieces")

    many = cut.groupBy("anchor").count().filter(F.col("count") > most).select("anchor")
    spans = [rows.join(kinds.filter("n > 1").select("anchor", "stretch"), ["anchor", "stretch"], "left_semi")
             .select("copy", "size", F.col("low").alias("start"), (F.col("high") + units.length).alias("stop"))]
    if many.isEmpty():
        spans.append(compare(cut, units))
    else:
        spans += [compare(cut.join(many, "anchor", "left_anti"), units), by_hash(cut.join(many, "anchor", "left_semi"), units)]
    every = spans[0]
    for s in spans[1:]:
        every = every.unionByName(s)
    return every.distinct().groupBy("copy", "size").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc`` (the row as given) and the ``spans`` of its text, null if it has none."""
    return docs.select(*text_key(), F.struct("*").alias("doc")).join(spans, ["copy", "size"], "left").select("doc", "spans")
