"""Rare spellings grouped under the frequent words that they vary.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  Their letters, taken as a set of numbered letters, then differ
by at most two members: by two if the words are equally long, else by one.
Letters are dealt into parts, and every choice of parts that leaves out as many
as can differ makes a signature; near words share at least one.  As the words
also agree in their first or their last half, a signature carries that half
and the length, which keeps groups of equal signatures small without losing a
pair.  Words are joined on signatures, and the edit distance decides.

Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case.
Defined cases: a null text has no word; repeated rows count one by one; without
a word that is frequent enough the result is empty.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from fleetpulse.session import work_dir

CODES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 0xC0 or 97 <= c <= 122 else 32 for c in range(256))
#: Different words that a task counts before it passes them on.
HELD = 200_000
#: Parts that letters are dealt into, by the number of letters that may differ.
PARTS = {1: 3, 2: 4}


def unchanged(text: str | None) -> str | None:
    return text


def word_counts(docs: DataFrame, min_length: int, read: Callable[..., str | None] = unchanged, columns: Sequence[str] = ("text",)) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of at least ``min_length`` characters.

    ``read`` makes a row's text from its ``columns`` where words are counted, so that no changed copy of the texts is passed on.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        rows = lambda: pa.RecordBatch.from_pydict({"word": [w.decode("latin-1") for w in found], "n": list(found.values())})
        for batch in batches:
            for row in zip(*(batch[c] for c in columns)):
                words = (read(*(value.as_py() for value in row)) or "").encode("latin-1", "replace").translate(CODES).split()
                found.update([w for w in words if len(w) >= min_length])
                if len(found) > HELD:
                    yield rows()
                    found.clear()
        if found:
            yield rows()

    return docs.select(*columns).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def signatures(word: str, length: int, differ: int) -> Iterator[int]:
    """Hashes that ``word`` shares with a near word if ``differ`` letters differ and the shorter has ``length`` characters."""
    from xxhash import xxh3_64_intdigest
    letters, half = sorted(word), length // 2
    parts = ["".join(c for c in letters if ord(c) % PARTS[differ] == i) for i in range(PARTS[differ])]
    for kept in combinations(range(len(parts)), len(parts) - differ):
        same = " ".join(parts[i] for i in kept)
        for side, text in enumerate((word[:half], word[-half:])):
            yield xxh3_64_intdigest(f"{length} {differ} {kept} {side} {text} {same}") - (1 << 63)


@F.arrow_udf(StructType([StructField(side, ArrayType(LongType())) for side in ("shorter", "longer")]))
def sides(words: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Signatures of each word as the shorter and as the longer of a pair; those for equal lengths are in both."""
    kind = pa.struct([("shorter", pa.list_(pa.int64())), ("longer", pa.list_(pa.int64()))])
    for batch in words:
        out = []
        for w in batch.to_pylist():
            equal = list(signatures(w, len(w), 2))
            out.append({"shorter": [*equal, *signatures(w, len(w), 1)], "longer": [*equal, *signatures(w, len(w) - 1, 1)]})
        yield pa.array(out, kind)


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near words, ``near``: a struct (-n, word) of each."""
    keyed = words.select("word", "n", sides("word").alias("s"))
    # A word has dozens of signatures, which Spark's size estimates leave out: without the hint all of them may be broadcast.
    side = lambda name, to: keyed.select(F.struct("word", "n").alias(to), F.explode(f"s.{name}").alias("key")).hint("merge")
    pairs = side("shorter", "a").join(side("longer", "b"), "key").filter(
        ((F.length("a.word") < F.length("b.word")) | (F.col("a.word") < F.col("b.word"))) & (F.levenshtein("a.word", "b.word", 1) == 1))
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    other = F.struct((-F.col("p.b.n")).alias("less"), F.col("p.b.word").alias("word"))
    return both.groupBy(F.col("p.a.word").alias("word")).agg(F.collect_set(other).alias("near"))


def variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5,
             read: Callable[..., str | None] = unchanged, columns: Sequence[str] = ("text",)) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word with ``min_count`` occurrences.

    ``form`` is the most frequent near word if it occurs at least ``times`` as
    often, else null; ``root`` is where following forms ends.  ``read`` and
    ``columns`` are those of ``word_counts``.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "spelling")
    kept = lambda df, name: (df.write.parquet(f"{path}/{name}"), spark.read.schema(df.schema).parquet(f"{path}/{name}"))[1]
    words = kept(word_counts(docs, min_length, read, columns).filter(F.col("n") >= min_count), "words")
    best = F.array_min("near")
    found = words.join(near_words(words).hint("merge"), "word", "left").select(
        "word", "n", F.greatest(F.size("near"), F.lit(0)).cast("long").alias("n_near"),
        F.when(-best["less"] >= times * F.col("n"), best).alias("form"))
    found = kept(found.select("word", F.col("form.word").alias("form"), "n", "n_near", (-F.col("form.less")).alias("form_n")), "forms")
    roots, step = kept(found.filter("form is not null").select("word", F.col("form").alias("root")), "roots0"), 0
    while True:
        # Each pass doubles how far a root lies ahead; counts grow along a chain, so it is short.
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(ahead.hint("merge"), "root", "left")
        if moved.filter("next is not null").isEmpty():
            break
        step += 1
        roots = kept(moved.select("word", F.coalesce("next", "root").alias("root")), f"roots{step}")
    return found.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
