"""Removing byte strings that a corpus holds more than once, by merging sorted runs of suffixes.

Suffixes are taken at anchors (see ``repeats``), with the bytes before them
kept along.  Each task sorts its suffixes into runs and front-codes them: a
suffix gives only what differs from the one before it, and the length of what
doesn't.  The runs of a bucket of anchors meet in one task, where a loser tree
merges them.  It knows how much each suffix has in common with the last one
that came out, so it compares two suffixes only where both have the same known
prefix, and only from its end.

The merged order has the common prefix of neighbours at hand.  Two windows are
equal if their suffixes have the part behind the anchor in common, and the
bytes before it are equal as well.

Defined cases: a null text is an empty one; texts shorter than the window lose
nothing by themselves; equal texts of at least that length lose everything;
rows repeated in the table count as different documents; bytes that remain
from a cut character are dropped where a text is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetpulse.llm.repeats import SPAN, Units, batch_of, joined_spans, repeated_spans, with_spans

LENGTH = 400
BYTES = Units(of=lambda text: (text or "").encode(), width=1, length=LENGTH, gram=64)
RUN = "bucket int, run long, nth int, common int, rest binary, before binary, copy long, size int, low int, windows int, alone boolean"


def common_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """Length of the common prefix of two strings that agree up to ``start``."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[start:n], "big") ^ int.from_bytes(b[start:n], "big")
    return n - (differ.bit_length() + 7) // 8


def common_suffix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = int.from_bytes(a[len(a) - n:], "big") ^ int.from_bytes(b[len(b) - n:], "big")
    return ((differ & -differ).bit_length() - 1) // 8 if differ else n


class Entry:
    """A run's next suffix, and how much of it is known to equal the last suffix that came out."""

    __slots__ = ("common", "suffix", "row", "run")

    def __init__(self, common: int, suffix: bytes, row: tuple, run: Iterator):
        self.common, self.suffix, self.row, self.run = common, suffix, row, run


def decoded(run: list[tuple]) -> Iterator[Entry]:
    """The suffixes of a front-coded run of rows ``(common, rest, *row)``."""
    suffix = b""
    entries = iter(run)

    def following() -> Iterator[Entry]:
        nonlocal suffix
        for common, rest, *row in entries:
            suffix = suffix[:common] + rest
            yield Entry(common, suffix, tuple(row), source)

    source = following()
    return source


def beats(a: Entry | None, b: Entry | None) -> bool:
    """Whether ``a`` comes before ``b``.  The loser's known prefix becomes what it has in common with the winner."""
    if a is None or b is None:
        return b is None
    if a.common != b.common:
        return a.common > b.common
    n = common_prefix(a.suffix, b.suffix, a.common)
    first = a.suffix[n:n + 1] <= b.suffix[n:n + 1]
    (b if first else a).common = n
    return first


def merged(runs: list[list[tuple]]) -> Iterator[tuple[int, bytes, tuple]]:
    """All runs' suffixes in order, each with the length of the prefix that it shares with the one before it."""
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    players = [next(decoded(r), None) for r in runs] + [None] * (leaves - len(runs))
    losers: list[Entry | None] = [None] * leaves
    level, base = players, leaves
    while len(level) > 1:
        base //= 2
        winners = []
        for i in range(0, len(level), 2):
            a, b = level[i], level[i + 1]
            won = beats(a, b)
            winners.append(a if won else b)
            losers[base + i // 2] = b if won else a
        level = winners
    winner = level[0] if level else None
    seat = {id(p.run): leaves + i for i, p in enumerate(players) if p is not None}
    while winner is not None:
        yield winner.common, winner.suffix, winner.row
        at = seat[id(winner.run)] // 2
        winner = next(winner.run, None)
        while at:
            if beats(losers[at], winner):
                losers[at], winner = winner, losers[at]
            at //= 2


def repeated_windows(group: list[tuple[int, bytes, tuple]], length: int) -> Iterator[tuple]:
    """Spans of the windows that repeat within suffixes of one anchor, for pieces that don't repeat as a whole.

    A window that starts ``d`` bytes before the anchor repeats if another piece
    has the same ``d`` bytes before it and ``length - d`` behind it.
    """
    shared = [g[0] for g in group]
    before = [g[2][0] for g in group]
    most = [len(b) for b in before]
    fewest = [len(b) - g[2][4] + 1 for b, g in zip(before, group)]
    alone = [g[2][5] for g in group]

    def span(i: int, d1: int, d2: int) -> tuple:
        _, copy, size, low, *_ = group[i][2]
        return copy, size, low + most[i] - d2, low + most[i] - d1 + length

    if len(group) <= 32:
        for i in range(len(group)):
            behind = 1 << 30
            for j in range(i + 1, len(group)):
                behind = min(behind, shared[j])
                if alone[i] or alone[j]:
                    ahead = common_suffix(before[i], before[j])
                    # Both pieces must have the window, or it belongs to another anchor of one of them.
                    d1, d2 = max(length - behind, 0), ahead
                    for k in (i, j):
                        low, high = max(d1, fewest[k]), min(d2, most[k])
                        if alone[k] and low <= high:
                            yield span(k, low, high)
        return
    widest = max(most)
    lefts = np.zeros((len(group), widest), np.uint64)
    for i, b in enumerate(before):
        lefts[i, :len(b)] = np.frombuffer(b, np.uint8)[::-1]
    least, top, behind = np.array(fewest), np.array(most), np.array(shared)
    hashes = np.zeros(len(group), np.uint64)
    for d in range(widest + 1):
        if d:
            hashes = (hashes ^ (lefts[:, d - 1] + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(32)
        has = np.flatnonzero((least <= d) & (d <= top))
        block = np.cumsum(behind < length - d).astype(np.uint64)
        code = (hashes + block * np.uint64(0xD6E8FEB86659FD93))[has]
        _, which, counts = np.unique(code, return_inverse=True, return_counts=True)
        for i in has[counts[which] > 1].tolist():
            if alone[i]:
                yield span(i, d, d)


def compare_suffixes(pieces: DataFrame, units: Units) -> DataFrame:
    """Spans of repeated windows among pieces of the same anchor."""
    buckets = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nth, batch in enumerate(batches):
            run = (TaskContext.get().partitionId() << 32) + nth
            rows = [(r["anchor"] % buckets, r["units"][r["at"] - r["low"]:], r["units"][:r["at"] - r["low"]],
                     r["copy"], r["size"], r["low"], r["windows"], r["alone"]) for r in batch.to_pylist()]
            rows.sort(key=lambda r: r[:2])
            out, last = [], (None, b"")
            for i, (bucket, suffix, *rest) in enumerate(rows):
                common = common_prefix(last[1], suffix) if last[0] == bucket else 0
                out.append((bucket, run, i, common, suffix[common:], *rest))
                last = (bucket, suffix)
            yield batch_of(out, RUN)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, waiting = None, {}

        def spans() -> pa.RecordBatch:
            found, group = [], []
            for entry in merged(list(waiting.values())):
                if entry[0] < units.gram and group:
                    found += repeated_windows(group, units.length)
                    group = []
                group.append(entry)
            return batch_of([*found, *repeated_windows(group, units.length)], SPAN)

        for batch in batches:
            for b, run, _, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if b != bucket:
                    if waiting:
                        yield spans()
                    bucket, waiting = b, {}
                common, rest, before, copy, size, low, windows, alone = row
                waiting.setdefault(run, []).append((common, rest, before, copy, size, low, windows, alone))
        if waiting:
            yield spans()

    return (pieces.mapInArrow(runs, RUN).repartition("bucket").sortWithinPartitions("bucket", "run", "nth").mapInArrow(merge, SPAN))


def without(raw: bytes, spans: list) -> tuple[bytes, list[tuple[int, int]]]:
    """What remains of a text's bytes, and the maximal spans that go."""
    gone = joined_spans([(s["start"], s["stop"]) for s in spans] if spans is not None else [])
    ends = [0, *[x for s in gone for x in s], len(raw)]
    return b"".join(raw[a:b] for a, b in zip(ends[::2], ends[1::2])), gone


@F.pandas_udf(StructType([StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
                         + [StructField("kept_sha256", StringType()), StructField("kept", StringType())]))
def removed(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, spans):
        raw = (text or "").encode()
        kept, gone = without(raw, found)
        rows.append((len(raw), len(raw) - len(kept), len(gone), sha256(kept).hexdigest(), kept.decode(errors="ignore") if gone else text))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def deduplicated(docs: DataFrame, units: Units = BYTES, most: int = 5000) -> DataFrame:
    """``doc`` (the row as given) and ``result``: counts of bytes and spans, a digest of what remains, and its text."""
    spans = repeated_spans(docs.select("doc_id", "text"), units, compare_suffixes, most)
    return with_spans(docs, spans).select("doc", removed(F.col("doc.text"), F.col("spans")).alias("result"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents without the bytes of repeated strings; all rows stay, with their own columns."""
    text: Column = F.col("result.kept")
    return deduplicated(docs).select(*[text.alias("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
