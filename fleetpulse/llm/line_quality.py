"""A document's quality from the quality of its lines.

A linear-chain conditional random field labels every line good or bad, from
measures of the line and of its neighbours and from the labels of the lines
around it.  The probability that each line is good comes from a forward and a
backward pass; their average, weighted by the lines' lengths, is the document's
quality, which a logistic curve turns into the probability of its label.

Labels are known for documents only, so in learning each line has its
document's label.  The field is fitted on the driver from the line measures of
a bounded number of labelled documents; scoring is a column expression.

Defined cases: a null or empty text counts as one blank line; rows with the
same text get the same score; labels other than 0 and 1 are left out; with no
labelled document, or one label only, every score is the share of good ones
(one half without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from fleetpulse.llm.sampling import drawn

SYMBOLS = b"#*$%&|<>_=~^{}[]\\"
MARKS = b"!?;:\"'()/-"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
N_MEASURES = 11


def line_measures(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A row of measures for each line, and the lines' lengths in bytes."""
    lines = (text or "").encode().split(b"\n")
    seen: set[bytes] = set()
    rows = []
    for line in lines:
        words, size = line.split(), len(line)
        n, by = len(words), 1 / max(size, 1)
        rows.append((
            (size - len(line.translate(None, SYMBOLS))) * by, (size - len(line.translate(None, MARKS))) * by,
            (size - len(line.translate(None, CAPITALS))) * by, (size - len(line.translate(None, DIGITS))) * by,
            1 - len(set(words)) / n if n else 0, min(size / n, 20) / 10 if n else 0, np.log1p(n) / 5,
            n > 0 and line in seen, n == 0, n > 0 and words[-1][-1:] in b".!?", 0 < n < 4))
        seen.add(line)
    return np.array(rows, np.float64), np.fromiter(map(len, lines), np.float64) + 1


def with_neighbours(x: np.ndarray) -> np.ndarray:
    """The measures of each line, of the one before it and of the one after it, and a constant."""
    edge = np.zeros((1, x.shape[1]))
    return np.hstack([x, np.vstack([edge, x[:-1]]), np.vstack([x[1:], edge]), np.ones((len(x), 1))])


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Chains:
    """Documents as chains of lines, laid end to end, longest first, so that one step serves all of them."""

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        self.starts = (np.cumsum(lengths) - lengths)[order]
        self.active = np.searchsorted(-lengths[order], -np.arange(int(lengths.max())), side="left")

    def good(self, scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and the expected number of moves between labels.

        ``scores`` is each line's log-odds of being good by itself, ``moves``
        the weight of each pair of neighbouring labels.
        """
        own = np.stack([logistic(-scores), logistic(scores)], axis=1)
        ahead, back, scale = np.empty_like(own), np.ones_like(own), np.empty(len(own))
        for t, n in enumerate(self.active):
            at = self.starts[:n] + t
            a = own[at] if t == 0 else (ahead[at - 1] @ moves) * own[at]
            scale[at] = a.sum(axis=1)
            ahead[at] = a / scale[at, None]
        pairs = np.zeros((2, 2))
        for t in range(len(self.active) - 1, 0, -1):
            at = self.starts[:self.active[t]] + t
            after = own[at] * back[at] / scale[at, None]
            pairs += moves * (ahead[at - 1].T @ after)
            back[at - 1] = after @ moves.T
        return (ahead * back)[:, 1], pairs


@dataclass
class Model:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    curve: tuple[float, float]

    def quality(self, measured: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Log-odds of the length-weighted share of good lines of each document."""
        x = np.vstack([with_neighbours((m - self.mean) / self.spread) for m, _ in measured])
        lengths = np.array([len(m) for m, _ in measured])
        good, _ = Chains(lengths).good(x @ self.weights, self.moves)
        size = np.concatenate([s for _, s in measured])
        starts = np.cumsum(lengths) - lengths
        share = np.add.reduceat(good * size, starts) / np.add.reduceat(size, starts)
        share = np.clip(share, 1e-6, 1 - 1e-6)
        return np.log(share / (1 - share))

    def score(self, texts: list[str | None]) -> np.ndarray:
        slope, shift = self.curve
        return logistic(slope * self.quality([line_measures(t) for t in texts]) + shift)


def ascent(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam: steps along a running mean of the gradient, scaled by its running size."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for i in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x += rate * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-8)
    return x


def fit_field(measured: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 150) -> Model:
    """Maximises the likelihood of the lines' labels, then fits the curve from quality to label."""
    every = np.vstack([m for m, _ in measured])
    mean, spread = every.mean(axis=0), every.std(axis=0) + 1e-3
    x = np.vstack([with_neighbours((m - mean) / spread) for m, _ in measured])
    lengths = np.array([len(m) for m, _ in measured])
    y, chains = np.repeat(labels, lengths), Chains(lengths)
    inner = np.bincount(labels, lengths - 1, 2) / len(y)
    d = x.shape[1]

    def gradient(p: np.ndarray) -> np.ndarray:
        good, pairs = chains.good(x @ p[:d], np.exp(p[d:].reshape(2, 2)))
        return np.concatenate([x.T @ (y - good) / len(y) - 1e-3 * p[:d], (np.diag(inner) - pairs / len(y)).ravel() - 1e-2 * p[d:]])

    p = ascent(gradient, np.zeros(d + 4), steps, 0.05)
    model = Model(mean, spread, p[:d], np.exp(p[d:].reshape(2, 2)), (1.0, 0.0))
    q = model.quality(measured)
    slope, shift = ascent(lambda c: np.array([((labels - logistic(c[0] * q + c[1])) * q).mean() - 1e-3 * c[0],
                                              (labels - logistic(c[0] * q + c[1])).mean()]), np.array([1.0, 0.0]), 400, 0.05)
    model.curve = (float(slope), float(shift))
    return model


def fit(labelled: DataFrame, documents: int = 6000) -> Model | float:
    """Learns from the columns text and quality; a share instead of a model if only one label occurs.

    About ``documents`` rows are used, drawn by a hash of ``doc_id``, if there is one, and text.
    """
    labelled = labelled.filter("quality in (0, 1)")
    counts = {r["quality"]: r["count"] for r in labelled.groupBy("quality").count().collect()}
    total = sum(counts.values())
    if len(counts) < 2:
        return counts.get(1, 0) / total if total else 0.5
    share = min(1.0, documents / total)
    sample = drawn(labelled, F.lit(share)).select("text", "quality")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [line_measures(t) for t in batch["text"]]
            yield pd.DataFrame({"quality": batch["quality"], "measures": [m.tobytes() for m, _ in found],
                                "sizes": [s.tobytes() for _, s in found]})

    rows = sample.mapInPandas(measure, "quality int, measures binary, sizes binary").collect()
    rows.sort(key=lambda r: (r["quality"], bytes(r["measures"])))
    labels = np.array([r["quality"] for r in rows], np.int64)
    if len(set(labels)) < 2:
        return counts[1] / total
    return fit_field([(np.frombuffer(r["measures"]).reshape(-1, N_MEASURES), np.frombuffer(r["sizes"])) for r in rows], labels)


def score(text: Column | str, model: Model | float) -> Column:
    """Probability that a text's label is good."""
    if not isinstance(model, Model):
        return F.lit(float(model))

    @F.pandas_udf(DoubleType())
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [model.score(list(batch.iloc[i:i + 512])) for i in range(0, len(batch), 512)]
            yield pd.Series(np.concatenate(parts) if parts else np.empty(0))

    return scored(text)
