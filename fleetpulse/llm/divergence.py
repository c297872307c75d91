"""How differently the sources of each language use its words.

A language keeps the terms that at least ``min_docs`` of its documents use.
Every source, and the language as a whole, gives each of them a smoothed share
``p``, in billionths.  The divergence of ``p`` from another share ``q`` is the
sum of ``(p - q)^2 / q``, each rounded down, over all kept terms.

The vocabulary is dealt into blocks.  In each block terms are reordered so that
those with equal counts in a source lie together, and every source's counts
become runs of equal numbers.  For two sources the boundaries of their runs
are intersected, and each stretch between them adds its length times the value
of one term.  Most words are rare, so a source has few runs for many terms.
Blocks add up, so no task sees a whole vocabulary; one holds the sums of all
pairs of a language's sources, which are the result's own rows.

Defined cases: null text, language and source count as ''; sources without a
term take part; a language without kept terms gives pairs of value 0; repeated
rows count one by one; an empty table gives no row.  Sums are exact for sources
of up to 9 * 10^15 words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import work_dir

CODES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
COUNTED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("n", pa.int64()), ("docs", pa.int64())])
COMPARED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.binary()), ("value", pa.int64())])
HELD = 300_000


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of each term in parts of each source, and one row without a term for every source."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, tuple[Counter, Counter]] = {}

        def rows() -> pa.RecordBatch:
            flat = [(lang, source, term, n, used[term]) for (lang, source), (all_words, used) in groups.items() for term, n in all_words.items()]
            flat += [(*group, b"", 0, 0) for group in groups]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*flat), COUNTED)], schema=COUNTED)

        since = 0
        for batch in batches:
            for lang, source, text in zip(*(batch[c] for c in ("lang", "source", "text"))):
                words = text.as_py().translate(CODES).split()
                total, used = groups.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                before, distinct = len(total), set(words)
                total.update(words)
                used.update(distinct)
                since += len(total) - before
                if since > HELD:
                    yield rows()
                    groups, since = {}, 0
        if groups:
            yield rows()

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    given = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")], text.alias("text"))
    return given.mapInArrow(counted, "lang string, source string, term binary, n long, docs long")


def share(n: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(10^9 (n + 1) / total), by long division in steps of three digits."""
    rest, out = n + 1, np.zeros_like(n)
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // total, rest % total
    return out + 1


def diverging(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def runs(column: np.ndarray) -> np.ndarray:
    """Where each run of equal numbers starts."""
    return np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]]))


def clustered(columns: list[tuple[np.ndarray, np.ndarray]], terms: int) -> np.ndarray:
    """Each term's place in an order where terms with equal counts lie together, last column first."""
    order = np.arange(terms)
    for at, n in columns:
        column = np.zeros(terms, np.int64)
        column[at] = n
        order = order[np.argsort(column[order], kind="stable")]
    place = np.empty(terms, np.int64)
    place[order] = np.arange(terms)
    return place


def pair_sums(columns: list[tuple[np.ndarray, np.ndarray]], totals: list[int], terms: int) -> np.ndarray:
    """For all pairs of columns (places and counts of their terms), the divergence of the first from the second."""
    sums = np.zeros((len(columns), len(columns)), np.int64)
    if not terms:
        return sums
    place, coded = clustered(columns, terms), []
    for (at, n), total in zip(columns, totals):
        column = np.zeros(terms, np.int64)
        column[place[at]] = n
        starts = runs(column)
        coded.append((starts, share(column[starts], total)))
    for i, (a, p) in enumerate(coded):
        for j, (b, q) in enumerate(coded[:i]):
            bounds = np.union1d(a, b)
            length = np.diff(bounds, append=terms)
            x, y = p[np.searchsorted(a, bounds, "right") - 1], q[np.searchsorted(b, bounds, "right") - 1]
            sums[i, j], sums[j, i] = (diverging(x, y) * length).sum(), (diverging(y, x) * length).sum()
    return sums


def greatest(value: np.ndarray, terms: np.ndarray, most: int) -> list[tuple[int, bytes]]:
    """The ``most`` greatest values with their terms, ties by term."""
    if len(value) > most:
        last = np.partition(value, -most)[-most]
        above, ties = np.flatnonzero(value > last), np.flatnonzero(value == last)
        return [(int(value[i]), terms[i]) for i in above] + [(int(last), t) for t in nsmallest(most - len(above), terms[ties])]
    return list(zip(value.tolist(), terms))


def audited(docs: DataFrame, min_docs: int = 3, top: int = 200, block: int = 500_000) -> DataFrame:
    """Divergence between the sources of each language, and the terms that each source prefers.

    ``part`` is ``pair`` (``item``: another source) or ``term`` (``item``: one
    of the ``top`` terms whose share exceeds the language's), with ``value``
    and its ``rank`` in the source.  ``block`` is the number of term counts
    that one task compares.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "divergence")
    of_term = Window.partitionBy("lang", "term")
    counts = term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = counts.select("lang", "source", "term", "n", F.sum("n").over(of_term).alias("n_lang"), F.sum("docs").over(of_term).alias("docs"),
                           (F.min("source").over(of_term) == F.col("source")).alias("first"))
    counts = counts.filter((F.col("docs") >= min_docs) | (F.length("term") == 0)).drop("docs")
    counts.write.parquet(f"{path}/counts")
    counts = spark.read.schema(counts.schema).parquet(f"{path}/counts")
    blocks = 1 + counts.count() // block

    is_term = F.length("term") > 0
    sources = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if(is_term & F.col("first")).alias("terms"))
    of_lang = Window.partitionBy("lang")
    sources = sources.select("lang", "source", "total", F.sum("total").over(of_lang).alias("total_lang"), F.sum("terms").over(of_lang).alias("terms"))
    sources = sources.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    counts = counts.filter(is_term).withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int"))

    def compared(counts: pa.Table, sources: pa.Table) -> pa.Table:
        names, lang = sources["source"].to_pylist(), sources["lang"][0].as_py()
        n_terms = sources["terms"][0].as_py()
        totals = [t + n_terms for t in sources["total"].to_pylist()]
        coded = counts["term"].combine_chunks().dictionary_encode()
        if isinstance(coded, pa.ChunkedArray):
            coded = coded.combine_chunks()
        terms, at = np.array([*coded.dictionary.to_pylist(), None], object)[:-1], coded.indices.to_numpy(zero_copy_only=False)
        n, n_lang = (counts[c].to_numpy() for c in ("n", "n_lang"))
        number = {s: i for i, s in enumerate(names)}
        source = np.fromiter((number[s] for s in counts["source"].to_pylist()), np.int64, len(n))
        order = np.argsort(source, kind="stable")
        parts = np.split(order, np.searchsorted(source[order], np.arange(1, len(names))))
        out = []
        for i, rows in enumerate(parts):
            if len(rows):
                p, q = share(n[rows], totals[i]), share(n_lang[rows], sources["total_lang"][0].as_py() + n_terms)
                more = p > q
                best = greatest(diverging(p, q)[more], terms[at[rows[more]]], top)
                out += [(lang, names[i], "term", term, value) for value, term in best]
        sums = pair_sums([(at[rows], n[rows]) for rows in parts], totals, len(terms))
        out += [(lang, a, "pair", b.encode(), int(sums[i, j])) for i, a in enumerate(names) for j, b in enumerate(names) if i != j]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out) if out else [[]] * 5, COMPARED)], schema=COMPARED)

    parts = counts.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block")).applyInArrow(
        compared, "lang string, source string, part string, item binary, value long")
    parts = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return parts.withColumn("rank", rank).filter((F.col("part") == "pair") | (F.col("rank") <= top)).withColumn("item", F.col("item").cast("string"))
