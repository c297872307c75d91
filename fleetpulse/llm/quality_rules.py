"""Quality rules whose cut-offs follow each language and source.

Fixed cut-offs ("at most 0.1 symbols a word") misjudge whole languages and
sources.  Here every group of documents sets its own: its text measures are
summed up in quantile sketches, a document is an outlier when a measure lies
far outside the middle half of its group, and the verdict comes from joining
documents with the table of limits.  Sketches merge, so a language's and the
corpus's sketches are made from those of their groups without another pass,
and serve groups with too few documents.

Defined cases: a null or blank text has no words and fails the base rules;
null languages and sources are groups of their own; an empty table gives an
empty result; other columns of the documents are carried along untouched,
whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetpulse.session import work_dir

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
ALL_COUNTS = [*COUNTS, "n_lines", "n_punctuation", "n_capitals"]

#: Measure -> (least spread that counts as one step, whether low values are outliers too).
MEASURES = {
    "word_length": (0.4, True),
    "symbols": (0.05, False),
    "punctuation": (0.1, False),
    "capitals": (0.1, False),
    "dup_lines": (0.1, False),
    "repeats": (0.08, False),
}

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def repeated_words(words: list[bytes]) -> int:
    """Words inside a 3-word window that is found twice or more."""
    if len(words) < 4:
        return 0
    first: dict[tuple, int] = {}
    marked = bytearray(len(words))
    for i, window in enumerate(zip(words, words[1:], words[2:])):
        j = first.setdefault(window, i)
        if j != i:
            marked[i:i + 3] = marked[j:j + 3] = b"\1\1\1"
    return marked.count(1)


def counts_of(text: str | None) -> tuple:
    """Counts of one text, in the order of ``ALL_COUNTS``."""
    if not text:
        return (0,) * 8
    raw = text.encode()
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
    blanks = sum(map(text.count, " \t\n\v\f\r"))
    return (len(words), len(text) - blanks, len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), len(raw) - len(raw.translate(None, PUNCTUATION)),
            len(raw) - len(raw.translate(None, CAPITALS)))


@F.arrow_udf(StructType([StructField(c, LongType()) for c in ALL_COUNTS]))
def text_counts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        # One text at a time: a batch of long texts as Python strings would take several times its size.
        counts = np.array([counts_of(x.as_py()) for x in batch], np.int64).reshape(-1, len(ALL_COUNTS))
        yield pa.StructArray.from_arrays([pa.array(c) for c in counts.T], ALL_COUNTS)


def measures(c: Column) -> dict[str, Column]:
    """Measures that don't depend on a text's length, from its counts; null without words."""
    ratio = lambda name, by: F.try_divide(c[name].cast("double"), c[by])
    return {"word_length": ratio("word_chars", "n_words"), "symbols": ratio("n_symbols", "n_words"),
            "punctuation": ratio("n_punctuation", "n_words"), "capitals": ratio("n_capitals", "word_chars"),
            "dup_lines": ratio("n_dup_lines", "n_lines"), "repeats": ratio("n_repeat_words", "n_words")}


def limits(counted: DataFrame, steps: float, min_rows: int) -> DataFrame:
    """Lowest and highest accepted value of each measure for every (lang, source) in ``counted``.

    One sketch per measure and group; the sketches of a language, then of the
    corpus, are merged from them and replace those of groups under ``min_rows``
    documents with a word.
    """
    m = measures(F.col("c"))
    groups = counted.groupBy("lang", "source").agg(
        F.count(m["word_length"]).alias("n"), *[F.kll_sketch_agg_double(x).alias(k) for k, x in m.items()])
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(k).alias(k) for k in m]]
    by_lang = groups.groupBy("lang").agg(*merged).select(
        F.col("lang").alias("lang_"), F.struct("n", *m).alias("of_lang"))
    whole = groups.agg(*merged).select(F.struct("n", *m).alias("of_all"))
    chosen = (groups.join(by_lang, F.col("lang").eqNullSafe(F.col("lang_"))).join(F.broadcast(whole))
              .select("lang", "source", F.when(F.col("n") >= min_rows, F.struct("n", *m))
                      .when(F.col("of_lang.n") >= min_rows, F.col("of_lang")).otherwise(F.col("of_all")).alias("s")))

    def bounds(name: str) -> Column:
        least, both = MEASURES[name]
        at = lambda q: F.kll_sketch_get_quantile_double(F.col("s")[name], F.lit(q))
        reach = steps * F.greatest(at(0.75) - at(0.25), F.lit(least))
        low = F.round(at(0.25) - reach, 2) if both else F.lit(0.0)
        found = F.struct(low.alias("low"), F.round(at(0.75) + reach, 2).alias("high"))
        return F.when(F.col("s.n") > 0, found).alias(name)

    return chosen.select(F.col("lang").alias("lang_"), F.col("source").alias("source_"),
                         F.struct(*[bounds(k) for k in m]).alias("limits"))


def rated(docs: DataFrame, steps: float = 4.0, min_rows: int = 200) -> DataFrame:
    """``doc`` (the row as given), ``counts``, ``limits``, ``base_failed`` and ``kept`` for every document.

    A document is kept when it passes the base rules (50 words, no more than
    half of them repeated) and no measure lies more than ``steps`` times the
    group's middle range beyond its quartiles.
    """
    counted = docs.select(F.struct("*").alias("doc"), text_counts("text").alias("c"))
    groups = docs.select("lang", "source", text_counts("text").alias("c"))
    # Read back from files, the limits have a known size: few enough go to where the texts are, else both sides are shuffled.
    table, path = limits(groups, steps, min_rows), work_dir(docs.sparkSession, "quality_rules")
    table.write.parquet(path)
    table = docs.sparkSession.read.schema(table.schema).parquet(path)
    joined = counted.join(table, F.col("doc.lang").eqNullSafe(F.col("lang_"))
                          & F.col("doc.source").eqNullSafe(F.col("source_")), "left")
    m = measures(F.col("c"))
    inside = reduce(lambda a, b: a & b, [
        F.coalesce(x.between(F.col("limits")[k]["low"], F.col("limits")[k]["high"]), F.lit(True)) for k, x in m.items()])
    failed = (F.col("c.n_words") < MIN_WORDS) | (100 * F.col("c.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("c.n_words"))
    return joined.select("doc", F.col("c").alias("counts"), "limits", failed.alias("base_failed"),
                         (~failed & inside).alias("kept"))


def keep_good(docs: DataFrame, **options) -> DataFrame:
    """The documents that pass, with their own columns."""
    return rated(docs, **options).filter("kept").select("doc.*")
