"""Packing of tokenised documents into training sequences of several lengths.

Each document goes to the shortest window it fits (its tier); what is longer
than the longest window is first cut into full windows.  Every tier is packed
by itself, long tiers first, and the room left in a window is filled with
documents of shorter tiers, the last of them cut to fit.  So sequences are full
windows, and only what is left at the very end of a task's rows is shorter.
Those ends, less than one long window per task, are gathered from many tasks
and packed again.

Nothing but these ends is shuffled: a hot source or a very long document adds
tokens to the task that reads it and no more.

Defined cases: a null or empty text is the end-of-document id alone; repeated
rows are packed as often as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import deque
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import work_dir

TIERS = (512, 1024, 2048, 4096)
END_ID = 2
CACHED_CHUNKS = 200_000
#: Chunks encoded as one text, and what stands between them there.
JOINED, BETWEEN = 128, " | "
#: Marks between a letter and a blank; the pattern starts with the mark, which is quick to search for.
MARKS = re.compile(r"[.,!?;:](?<=[^\W\d_].)[.,!?;:]*(?=\s)")
PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
         "window int, step_group int, ids binary")
SCHEMA = pa.schema([(c.split()[0], {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[c.split()[1]])
                    for c in PIECE.split(", ")])


class ChunkEncoder:
    """Token ids of texts, remembering the ids of the chunks that they consist of.

    The tokenizer drops white space and case and never joins ids across white
    space or between a letter and a mark, so a text's ids are those of its
    words and marks in turn.  Chunks that haven't been met for long are
    forgotten, which bounds the memory.
    """

    def __init__(self, path: str):
        # Threads of the tokenizer's own would only compete with Spark's tasks, and each keeps memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.between = self.ids([BETWEEN])[0][0]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def chunks(self, text: str | None) -> list[str]:
        text = MARKS.sub(r" \g<0>", text or "")
        if "\u03a3" not in text and is_normalized("NFC", text):  # a sigma's lower case depends on its place
            text = text.lower()
        return text.replace("\n", " ").split(" ")

    def learn(self, chunks: set[str]) -> None:
        if len(self.known) > CACHED_CHUNKS:
            self.known, self.older = {}, self.known
        new = []
        for chunk in chunks.difference(self.known):
            ids = self.older.get(chunk)
            if ids is None:
                new.append(chunk)
            else:
                self.known[chunk] = ids
        for i in range(0, len(new), JOINED):
            self.known.update(zip(new[i:i + JOINED], self.encoded(new[i:i + JOINED])))

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encoded(self, chunks: list[str]) -> list[bytes]:
        """Each chunk's ids, from one text that holds them all, which is quicker."""
        ids = self.ids([BETWEEN.join(chunks)])[0]
        ends = (np.flatnonzero(ids == self.between) * 4).tolist()
        if len(ends) != len(chunks) - 1:  # a chunk holds the mark itself
            return [x.tobytes() for x in self.ids(chunks)]
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *(e + 4 for e in ends)], [*ends, len(raw)])]

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text, with the end-of-document id."""
        chunks = [self.chunks(x) for x in texts]
        self.learn(set().union(*chunks))
        end = np.array([END_ID], "<u4").tobytes()
        return [b"".join(map(self.known.__getitem__, x)) + end for x in chunks]


class Packer:
    """Packs pieces ``(doc_id, start, doc_tokens, ids)`` of one task.

    Windows are made whenever ``hold`` tokens wait, so memory doesn't grow with
    the task's rows.  Sequence ids start at ``first_id`` and step groups are
    dealt in turn per window length, which gives each group the same number of
    sequences of each length, give or take one per task.
    """

    def __init__(self, tiers: tuple[int, ...], groups: int, first_id: int, hold: int = 2_000_000):
        self.tiers, self.groups, self.next_id, self.hold = sorted(tiers), groups, first_id, hold
        self.waiting = {t: deque() for t in self.tiers}
        self.tokens = dict.fromkeys(self.tiers, 0)
        self.dealt = {t: (first_id >> 32) + 7 * i for i, t in enumerate(self.tiers)}
        self.out: list[tuple] = []

    def add(self, doc_id: int | None, start: int, doc_tokens: int, ids: bytes) -> None:
        longest = 4 * self.tiers[-1]
        while len(ids) >= longest:
            self.emit(self.tiers[-1], [(doc_id, start, doc_tokens, ids[:longest])])
            start, ids = start + longest // 4, ids[longest:]
        if ids:
            tier = next(t for t in self.tiers if len(ids) <= 4 * t)
            self.waiting[tier].append((doc_id, start, doc_tokens, ids))
            self.tokens[tier] += len(ids) // 4
        if sum(self.tokens.values()) >= self.hold:
            self.pack()

    def take(self, tier: int, room: int) -> tuple:
        """The next piece of a tier, cut to ``room`` tokens; its rest stays first in that tier."""
        doc_id, start, doc_tokens, ids = self.waiting[tier].popleft()
        if len(ids) > 4 * room:
            self.waiting[tier].appendleft((doc_id, start + room, doc_tokens, ids[4 * room:]))
            ids = ids[:4 * room]
        self.tokens[tier] -= len(ids) // 4
        return doc_id, start, doc_tokens, ids

    def fill(self, window: int) -> list[tuple]:
        """Pieces for one full window: whole ones of its own tier, then of ever shorter ones, and a cut one at the end."""
        pieces, room = [], window
        tiers = [t for t in reversed(self.tiers) if t <= window]
        for tier in tiers:
            while room and self.waiting[tier] and len(self.waiting[tier][0][3]) <= 4 * room:
                pieces.append(self.take(tier, room))
                room -= len(pieces[-1][3]) // 4
        while room:
            pieces.append(self.take(next(t for t in reversed(tiers) if self.waiting[t]), room))
            room -= len(pieces[-1][3]) // 4
        return pieces

    def emit(self, window: int, pieces: list[tuple], whole: bool = True) -> None:
        at = 0
        for doc_id, start, doc_tokens, ids in pieces:
            self.out.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), doc_tokens, self.next_id, at, window,
                             self.dealt[window] % self.groups, None if whole else ids))
            at += len(ids) // 4
        self.dealt[window] += 1
        self.next_id += 1

    def ready(self, window: int) -> bool:
        return sum(self.tokens[t] for t in self.tiers if t <= window) >= window

    def pack(self) -> None:
        """Full windows, long ones first, for as long as a tier has documents and enough to fill one."""
        for window in reversed(self.tiers):
            while self.waiting[window] and self.ready(window):
                self.emit(window, self.fill(window))

    def finish(self, last: bool) -> None:
        """Packs what waits.  The end, under one long window, is given out with its ids, or as sequences if ``last``."""
        self.pack()
        if last:
            for window in reversed(self.tiers):
                while self.ready(self.tiers[-1]) or sum(self.tokens.values()) >= window:
                    self.emit(window, self.spill(window))
        rest = self.spill(self.tiers[-1])
        if rest:
            self.emit(self.tiers[-1], rest, whole=last)

    def spill(self, room: int) -> list[tuple]:
        """Up to ``room`` waiting tokens of any tier."""
        pieces = []
        for tier in reversed(self.tiers):
            while room and self.waiting[tier]:
                pieces.append(self.take(tier, room))
                room -= len(pieces[-1][3]) // 4
        return pieces

    def taken(self) -> pa.RecordBatch:
        out, self.out = self.out, []
        columns = zip(*out) if out else [[] for _ in SCHEMA]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SCHEMA)], schema=SCHEMA)


def pack(docs: DataFrame, tokenizer: str, tiers: tuple[int, ...] = TIERS, groups: int = 64, gather: int = 64) -> DataFrame:
    """One row per piece of a document: where it starts and how long it is, and its sequence and place there.

    ``tokenizer`` is the path of a ``tokenizers`` file, readable on every
    executor.  ``window`` is the length the sequence was made for and
    ``step_group`` the training step group it belongs to, out of ``groups``
    of about equal size and mix of lengths.  The ends of ``gather`` tasks are
    packed together.
    """
    spark = docs.sparkSession

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = ChunkEncoder(tokenizer)
        packer = Packer(tiers, groups, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for i in range(0, len(batch), 256):
                doc_ids, texts = (c.to_pylist() for c in batch.slice(i, 256).columns)
                for doc_id, ids in zip(doc_ids, encode(texts)):
                    packer.add(doc_id, 0, len(ids) // 4, ids)
            yield packer.taken()
        packer.finish(last=False)
        yield packer.taken()

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(tiers, groups, (TaskContext.get().partitionId() << 32) + (1 << 62))
        for batch in batches:
            for piece in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens", "ids"))):
                packer.add(*piece)
            yield packer.taken()
        packer.finish(last=True)
        yield packer.taken()

    path = work_dir(spark, "packing")
    docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(first, PIECE).write.parquet(path)
    pieces = spark.read.schema(PIECE).parquet(path)
    ends = pieces.filter("ids is not null")
    task = F.shiftright("sequence_id", 32)
    tasks = (ends.agg(F.max(task)).first()[0] or 0) + 1
    gathered = (ends.repartition(max(1, -(-tasks // gather)), F.floor(task / gather))
                .sortWithinPartitions("sequence_id", "offset").mapInArrow(again, PIECE))
    return pieces.filter("ids is null").unionByName(gathered).drop("ids")
