"""Removing word passages that a corpus holds more than once, with suffix automata.

Only pieces of text whose windows may repeat (see ``repeats``) take part.  They
are dealt into shards of a bounded size by their anchors, so that all equal
windows are in one shard.  Each shard's pieces make one suffix automaton, which
knows how often every passage occurs in them; the pieces then stream through
it, and wherever the longest match is long enough and occurs twice, its words
go.

Defined cases: a null text has no word; texts shorter than the window lose
nothing; equal texts of at least that length lose everything; rows repeated in
the table count as different documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetpulse.llm.repeats import PIECE, SPAN, Units, batch_of, joined_spans, repeated_spans, with_spans

LENGTH = 35
SHARD = 1000


def word_hashes(text: str | None) -> bytes:
    from xxhash import xxh3_64_intdigest
    words = (text or "").encode().split()
    return np.fromiter(map(xxh3_64_intdigest, words), "<u8", len(words)).tobytes()


WORDS = Units(of=word_hashes, width=8, length=LENGTH, gram=8)


class SuffixAutomaton:
    """All passages of the sequences added to it, and how often each occurs."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.longest = [0]
        self.count = [0]

    def state(self, longest: int, following: dict, link: int, count: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.longest.append(longest)
        self.count.append(count)
        return len(self.next) - 1

    def split(self, p: int, word: int, q: int) -> int:
        """The state for the passages of ``q`` that go on from ``p``, apart from its longer ones."""
        copy = self.state(self.longest[p] + 1, dict(self.next[q]), self.link[q], 0)
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            p, q = last, self.next[last].get(word)
            if q is not None:
                last = q if self.longest[q] == self.longest[p] + 1 else self.split(p, word, q)
                self.count[last] += 1
                continue
            last = self.state(self.longest[p] + 1, {}, 0, 1)
            while p >= 0 and word not in self.next[p]:
                self.next[p][word] = last
                p = self.link[p]
            if p >= 0:
                q = self.next[p][word]
                self.link[last] = q if self.longest[q] == self.longest[p] + 1 else self.split(p, word, q)

    def finish(self) -> None:
        """Adds up occurrences, longest passages first."""
        for s in sorted(range(1, len(self.next)), key=self.longest.__getitem__, reverse=True):
            if self.link[s] > 0:
                self.count[self.link[s]] += self.count[s]

    def repeated(self, words: list[int], length: int) -> Iterator[int]:
        """Starts of the windows that occur twice or more."""
        state = matched = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.longest[state]
            state = self.next[state].get(word, 0)
            matched = matched + 1 if state else 0
            while self.link[state] >= 0 and self.longest[self.link[state]] >= length:
                state = self.link[state]
                matched = self.longest[state]
            if matched >= length and self.count[state] > 1:
                yield i - length + 1


def compare_passages(pieces: DataFrame, units: Units) -> DataFrame:
    """Spans of repeated windows among pieces of the same anchor, for those that don't repeat as a whole."""
    shards = pieces.count() // SHARD + 1

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, waiting = None, []

        def spans() -> pa.RecordBatch:
            automaton = SuffixAutomaton()
            sequences = [np.frombuffer(r[-1], "<u8").tolist() for r in waiting]
            for words in sequences:
                automaton.add(words)
            automaton.finish()
            found = []
            for (copy, size, _, low, _, _, alone, _), words in zip(waiting, sequences):
                if alone:
                    starts = automaton.repeated(words, units.length)
                    found += [(copy, size, a, b) for a, b in joined_spans([(low + i, low + i + units.length) for i in starts])]
            return batch_of(found, SPAN)

        for batch in batches:
            for s, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if s != shard:
                    if waiting:
                        yield spans()
                    shard, waiting = s, []
                waiting.append(row)
        if waiting:
            yield spans()

    columns = [c.split()[0] for c in PIECE.split(", ")]
    return (pieces.select(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"), *columns)
            .repartition("shard").sortWithinPartitions("shard").mapInArrow(match, SPAN))


@F.pandas_udf(StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()),
                          StructField("kept_sha256", StringType()), StructField("kept", StringType())]))
def removed(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, spans):
        words = (text or "").encode().split()
        gone = joined_spans([(s["start"], s["stop"]) for s in found] if found is not None else [])
        ends = [0, *[x for s in gone for x in s], len(words)]
        kept = [w for a, b in zip(ends[::2], ends[1::2]) for w in words[a:b]]
        raw = b" ".join(kept)
        rows.append((len(words), len(words) - len(kept), sha256(raw).hexdigest(), raw.decode()))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256", "kept"])


def deduplicated(docs: DataFrame, units: Units = WORDS, most: int = 5000) -> DataFrame:
    """``doc`` (the row as given) and ``result``: numbers of words, a digest of those that remain, and their text."""
    spans = repeated_spans(docs.select("doc_id", "text"), units, compare_passages, most)
    return with_spans(docs, spans).select("doc", removed(F.col("doc.text"), F.col("spans")).alias("result"))
