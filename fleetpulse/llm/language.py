"""Language identification by unigram models of word pieces.

Each language has its own probabilities over one fixed public vocabulary of
word pieces.  A word can be cut into pieces in many ways; its probability in a
language is the sum over all of them, found by a forward pass over the word.
A text belongs to the language under which its words are likeliest, and the
score is that language's posterior probability.

The probabilities are learned by expectation maximisation from word counts of
labelled documents: the expectation step runs as a Spark job over the words,
and only a table of languages x pieces returns to the driver.

Defined cases: a text that is null or has no letter is ``und`` with score 0;
runs of over 31 letters are scored in parts of 31; languages that tie go in
alphabetical order; without any labelled document every text is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from fleetpulse.llm.sampling import drawn
from fleetpulse.session import work_dir

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")
START = "▁"
LONGEST = 31
CACHED_WORDS = 500_000
BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case; numerals that count as word characters may be among them."""
    return LETTERS.findall(text.lower()) if text else []


def parts_of(word: str) -> list[str]:
    """A run's letters in parts of limited length, the first with the mark of a word's start."""
    letters = word if word.isalpha() else "".join(filter(str.isalpha, word))
    parts = [letters[i:i + LONGEST] for i in range(0, len(letters), LONGEST)]
    return [START + parts[0], *parts[1:]] if parts else []


class Pieces:
    """The lower-case pieces of a ``sentencepiece`` vocabulary, found in many words at once by hash.

    Piece 0 stands for no piece and 1 for a character outside the vocabulary.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        pieces = {model.id_to_piece(i) for i in range(model.get_piece_size())}
        pieces = sorted(p for p in pieces if p == p.lower() and len(p) <= 16 and (p[1:] if p[0] == START else p).isalpha())
        self.longest = max(map(len, pieces))
        hashes = np.zeros(len(pieces), np.uint64)
        codes = np.array(pieces).view("<u4").reshape(len(pieces), -1)
        for i in range(self.longest):
            hashes = np.where(codes[:, i] > 0, self.extend(hashes, codes[:, i]), hashes)
        self.hashes = np.sort(hashes)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes >> np.uint64(44)] = True
        self.size = len(pieces) + 2

    @staticmethod
    def extend(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        h = (hashes ^ (codes.astype(np.uint64) + np.uint64(1))) * BASE
        return h ^ (h >> np.uint64(29))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(hashes), np.int32)
        maybe = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        out[maybe] = np.where(self.hashes[at] == hashes[maybe], at + 2, 0)
        return out

    def lattice(self, parts: list[str]) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray]]]:
        """Lengths of the parts, and which piece each has from every start to every end."""
        codes = np.array(parts).view("<u4").reshape(len(parts), -1)
        width, edges = codes.shape[1], []
        for i in range(width):
            h = np.zeros(len(parts), np.uint64)
            for j in range(i, min(width, i + self.longest)):
                h = self.extend(h, codes[:, j])
                piece = self.find(h)
                if j == i:
                    piece = np.where((piece == 0) & (codes[:, j] > 0), 1, piece)
                if piece.any():
                    edges.append((i, j + 1, piece))
        return (codes > 0).sum(axis=1), edges


@lru_cache(maxsize=1)
def pieces_of(path: str) -> Pieces:
    """The vocabulary, read once in each Python worker."""
    return Pieces(path)


@dataclass
class Model:
    """``probabilities`` has a row for each piece and a column for each language."""

    vocabulary: str
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray

    @property
    def pieces(self) -> Pieces:
        return pieces_of(self.vocabulary)

    def forward(self, lengths: np.ndarray, edges: list) -> np.ndarray:
        """Probability of each part up to each place, summed over all ways to cut it."""
        sums = np.zeros((int(lengths.max()) + 1, len(lengths), len(self.languages)))
        sums[0] = 1
        for i, j, piece in edges:
            on = np.flatnonzero(piece)
            sums[j, on] += sums[i, on] * self.probabilities[piece[on]]
        return sums

    def log_likelihood(self, parts: list[str]) -> np.ndarray:
        """Of each part in each language."""
        out = np.empty((len(parts), len(self.languages)))
        order = np.argsort([len(p) for p in parts], kind="stable")
        for i in range(0, len(parts), 4096):
            at = order[i:i + 4096]
            lengths, edges = self.pieces.lattice([parts[k] for k in at])
            out[at] = np.log(self.forward(lengths, edges)[lengths, np.arange(len(at))])
        return out

    def expected(self, parts: list[str], counts: np.ndarray) -> np.ndarray:
        """Expected number of times that each piece is used in each language."""
        out = np.zeros_like(self.probabilities)
        order = np.argsort([len(p) for p in parts], kind="stable")
        for i in range(0, len(parts), 4096):
            at = order[i:i + 4096]
            lengths, edges = self.pieces.lattice([parts[k] for k in at])
            before = self.forward(lengths, edges)
            rows = np.arange(len(at))
            after = np.zeros_like(before)
            after[lengths, rows] = counts[at] / before[lengths, rows]
            for a, b, piece in reversed(edges):
                on = np.flatnonzero(piece)
                use = after[b, on] * self.probabilities[piece[on]]
                np.add.at(out, piece[on], before[a, on] * use)
                after[a, on] += use
        return out


def fit(labelled: DataFrame, vocabulary: str, per_language: int = 4000, rounds: int = 3) -> Model | None:
    """Learns a model from the columns text and lang, null languages left out.

    Word counts come from about ``per_language`` documents of each language,
    drawn by a hash of ``doc_id``, if there is one, and text; priors come from all of them.
    """
    spark = labelled.sparkSession
    labelled = labelled.filter("lang is not null")
    found = sorted(tuple(r) for r in labelled.groupBy("lang").count().collect())
    if not found:
        return None
    languages, total = [k for k, _ in found], sum(n for _, n in found)
    share = F.create_map(*[F.lit(x) for k, n in found for x in (k, min(1.0, per_language / n))])
    sample = drawn(labelled, share[F.col("lang")]).select("lang", "text")

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(k, p) for k, text in zip(batch["lang"], batch["text"]) for w in words_of(text) for p in parts_of(w)]
            yield pd.DataFrame(rows, columns=["lang", "part"]).groupby(["lang", "part"], as_index=False).size()

    path = work_dir(spark, "language")
    (sample.mapInPandas(parts, "lang string, part string, size long").groupBy("part", "lang").agg(F.sum("size").alias("n"))
     .write.parquet(path))
    counts = spark.read.schema("part string, lang string, n long").parquet(path)
    size = pieces_of(vocabulary).size
    priors = np.log([(n + 1) / (total + len(found)) for _, n in found])
    model = Model(vocabulary, languages, priors, np.full((size, len(languages)), 1 / size))
    for _ in range(rounds):
        current = model

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            used = np.zeros_like(current.probabilities)
            for batch in batches:
                if len(batch):
                    of = np.zeros((len(batch), len(languages)))
                    of[np.arange(len(batch)), [languages.index(k) for k in batch["lang"]]] = batch["n"]
                    used += current.expected(list(batch["part"]), of)
            piece, language = np.nonzero(used)
            yield pd.DataFrame({"piece": piece, "language": language, "used": used[piece, language]})

        sums = (counts.mapInPandas(expect, "piece int, language int, used double")
                .groupBy("piece", "language").agg(F.sum("used").alias("used")).toPandas())
        used = np.full((size, len(languages)), 0.01)
        used[sums["piece"], sums["language"]] += sums["used"]
        model = Model(vocabulary, languages, priors, used / used.sum(axis=0))
    return model


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc`` (the row as given), ``lang_pred`` and ``score`` for every document, from its text alone."""
    @F.pandas_udf(StructType([StructField("lang", StringType()), StructField("score", DoubleType())]))
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        row_of, rows = {}, np.zeros((1, len(model.languages)))
        for batch in batches:
            found = []
            for i in range(0, len(batch), 512):
                texts = [words_of(t) for t in batch.iloc[i:i + 512]]
                if len(row_of) > CACHED_WORDS:
                    row_of, rows = {}, rows[:1]
                new = sorted(set().union(*texts).difference(row_of))
                parts = [parts_of(w) for w in new]
                flat = [p for ps in parts for p in ps]
                if flat:
                    of = np.repeat(np.arange(len(new)), [len(ps) for ps in parts])
                    sums = np.zeros((len(new), len(model.languages)))
                    np.add.at(sums, of, model.log_likelihood(flat))
                    row_of.update((w, len(rows) + k if ps else 0) for k, (w, ps) in enumerate(zip(new, parts)))
                    rows = np.concatenate([rows, sums])
                else:
                    row_of.update(dict.fromkeys(new, 0))
                for words in texts:
                    at = np.fromiter(map(row_of.__getitem__, words), np.int64, len(words))
                    if not at.any():
                        found.append((UNKNOWN, 0.0))
                        continue
                    p = rows[at].sum(axis=0) + model.priors
                    p = np.exp(p - p.max())
                    found.append((model.languages[p.argmax()], p.max() / p.sum()))
            yield pd.DataFrame(found, columns=["lang", "score"])

    rated = best("text") if model else F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return docs.select(F.struct("*").alias("doc"), rated.alias("best")).select(
        "doc", F.col("best.lang").alias("lang_pred"), F.col("best.score").alias("score"))
