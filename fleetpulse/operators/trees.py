"""Gradient-boosted trees for several classes, grown on binned features.

Each round grows one tree per class.  A tree's next level needs only sums of
gradients per node, feature and bin, so rows stay where they are, packed as one
byte per feature: a level is one aggregation over blocks of rows, whatever
their number.  Features with few bins are counted together, and of two sister
nodes only one is counted.  When all rows fit one block, its sums are the totals already,
and the task that holds it grows all trees without a job per level.  Which rows
and features a round uses is drawn from hashes, so the trees don't depend on
how rows are dealt.

A node keeps the mean score of the rows below it.  Along a row's path each split
moves the score from one node's value to the next; counted for the feature that
is split on, these moves and the roots' values add up to the row's score.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.session import checkpoint_dir

#: Rows of a block: some 40 MB with 64 features.
BLOCK = 200_000
#: Combinations of bins that are counted together, if there are enough rows.
MOST_JOINED = 1024
#: Numbers counted in one go, so that a few rows don't take a call for every feature.
AT_ONCE = 12_000
#: Rounds after which the lineage of scores is cut.
KEPT = 25


@dataclass(frozen=True)
class Growth:
    """Settings of the trees; penalties and least weights are in units of rows' second derivatives."""
    classes: int
    rounds: int
    depth: int
    step: float
    row_share: float
    feature_share: float
    least_gain: float
    least_weight: float
    penalty: float
    shrink: float
    bins: int
    seed: int


@dataclass(frozen=True)
class Joined:
    """Features whose bins are numbered together, so that one count over rows serves all of them."""
    features: list[list[int]]
    sizes: list[list[int]]      # bins of each feature
    width: int                  # numbers that a group may use


@dataclass(frozen=True)
class Block:
    """Rows as bins and as numbers of joined bins (one line per row), labels, hashes for drawing rows, and scores so far.

    Bins and numbers are read feature by feature, so they are best laid out by column.
    """
    bins: np.ndarray
    joined: Joined
    codes: np.ndarray
    label: np.ndarray
    draw: np.ndarray
    score: np.ndarray
    grain: float            # derivatives are multiples of it, which makes their sums exact


@dataclass(frozen=True)
class Level:
    """Trees of one round, one line per class; node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""
    feature: np.ndarray     # split on, or -1
    cut: np.ndarray         # last bin that goes left
    slope: np.ndarray       # sum of first derivatives
    weight: np.ndarray      # sum of second derivatives
    open: np.ndarray        # numbers of the nodes to split next, over all classes


def uniform_hash(x: np.ndarray, seed: int) -> np.ndarray:
    """Reproducible numbers in [0, 1)."""
    x = (x ^ np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x >> np.uint64(11)).astype(float) / (1 << 53)


def joined(sizes: list[int], width: int) -> Joined:
    """Features in groups with at most ``width`` combinations of bins; a single feature may have more."""
    groups, held = [], width + 1
    for f in sorted(range(len(sizes)), key=lambda f: sizes[f]):
        held *= sizes[f]
        if held > width:
            groups.append([])
            held = sizes[f]
        groups[-1].append(f)
    each = [[sizes[f] for f in group] for group in groups]
    return Joined(groups, each, max(map(math.prod, each), default=1))


def codes_of(bins: np.ndarray, j: Joined) -> np.ndarray:
    out = np.empty((len(bins), len(j.features)), np.uint16, order="F")
    for i, (group, sizes) in enumerate(zip(j.features, j.sizes)):
        out[:, i] = np.ravel_multi_index(tuple(bins[:, f] for f in group), sizes)
    return out


def seeds(g: Growth) -> Level:
    """Roots only.  Of two classes one is grown: the derivatives of the other are the same with the opposite sign."""
    nodes = (g.classes, 2 ** (g.depth + 1) - 1)
    grown = 1 if g.classes == 2 else g.classes
    return Level(np.full(nodes, -1, np.int16), np.zeros(nodes, np.uint8), np.zeros(nodes), np.zeros(nodes), np.arange(grown) * nodes[1])


def complete(trees: Level) -> Level:
    """The trees of a round with the second of two classes filled in."""
    if len(trees.feature) != 2:
        return trees
    both = lambda a, sign=1: np.stack([a[0], sign * a[0]])
    return replace(trees, feature=both(trees.feature), cut=both(trees.cut), slope=both(trees.slope, -1), weight=both(trees.weight))


def looked_up(table: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``table[at]`` for places known to exist, which saves the time to check them."""
    return table.take(at, mode="clip")


def below(bins: np.ndarray, rows: np.ndarray, trees: Level, at: np.ndarray) -> np.ndarray:
    """The nodes (one line per class) that ``rows`` of ``bins`` reach one level below ``at``; rows in a leaf stay there."""
    columns, node = bins.T.reshape(-1), np.arange(trees.feature.shape[1])
    out = np.empty_like(at)
    for c, feature in enumerate(trees.feature):
        inner = feature >= 0
        value = looked_up(columns, looked_up(np.where(inner, feature, 0) * np.int64(len(bins)), at[c]) + rows)
        right = value > looked_up(np.where(inner, trees.cut[c], 255).astype(np.uint8), at[c])
        np.add(looked_up(np.where(inner, 2 * node + 1, node), at[c]), right, out=out[c])
    return out


def apart(sums: np.ndarray, group: list[int], sizes: list[int], out: np.ndarray) -> None:
    """Sums per node and joined number, added up for every single feature of the group into its place in ``out``."""
    kinds, nodes, numbers = sums.shape
    before = 1
    for f, n in zip(group, sizes):
        after = numbers // (before * n)
        part = sums.reshape(-1, after) @ np.ones(after) if after > 1 else sums
        part = part.reshape(kinds, nodes, before, n)
        out[:, f, :, :n] = np.ones(before) @ part if before > 1 else part[:, :, 0]
        before *= n


class Drawn:
    """The rows of a block that a round uses, with first and second derivatives, followed down the growing trees."""

    def __init__(self, block: Block, g: Growth, turn: int):
        used = np.flatnonzero(uniform_hash(block.draw, g.seed + turn) < g.row_share)
        score = block.score.take(used, 1)
        p = np.exp(score - score.max(0))
        p /= p.sum(0)
        exact = lambda x: np.rint(x / block.grain) * block.grain
        self.slope = exact(p - (block.label[used] == np.arange(g.classes)[:, None]))
        self.weight = exact(2 * p * (1 - p))
        self.used, self.bins, self.lines, self.joined, self.n_bins = used, block.bins, block.codes.T, block.joined, g.bins
        self.at, self.level = np.zeros(p.shape, np.int64), 0

    def sums(self, trees: Level, nodes: np.ndarray, level: int) -> np.ndarray:
        """Sums of the derivatives per feature, node of ``nodes`` (all of one level) and bin."""
        while self.level < level:
            self.at = below(self.bins, self.used, trees, self.at)
            self.level += 1
        out = np.zeros((2, self.bins.shape[1], len(nodes), self.n_bins))
        size, width = trees.feature.shape[1], self.joined.width
        ends = np.searchsorted(nodes, np.arange(len(self.at) + 1) * size)
        for c, (start, end) in enumerate(zip(ends, ends[1:])):
            if start == end:
                continue
            place = np.full(size, end - start, np.uint8 if end - start < 256 else int)
            place[nodes[start:end] - c * size] = np.arange(end - start)
            place = looked_up(place, self.at[c])
            # Node by node, so that the sums being added to stay in the processor's cache.
            order = np.argsort(place, kind="stable")[:np.count_nonzero(place < end - start)]
            rows, slot = looked_up(self.used, order), looked_up(place, order) * np.int64(width)
            slope, weight = looked_up(self.slope[c], order), looked_up(self.weight[c], order)
            step, cells = 1 + AT_ONCE // (1 + len(slot)), (end - start) * width
            for i in range(0, len(self.lines), step):
                part = self.lines[i:i + step].take(rows, 1, mode="clip")
                cell, values = slot + part[0], (slope, weight)
                if len(part) > 1:
                    cell = (slot + part + np.arange(len(part))[:, None] * cells).reshape(-1)
                    values = (np.tile(v, len(part)) for v in values)
                found = np.stack([np.bincount(cell, v, len(part) * cells).reshape(len(part), end - start, width) for v in values], 1)
                for joint, group, sizes in zip(found, self.joined.features[i:], self.joined.sizes[i:]):
                    apart(joint[:, :, :math.prod(sizes)], group, sizes, out[:, :, start:end])
        return out


def strength(slope: np.ndarray, g: Growth) -> np.ndarray:
    return slope if g.penalty == 0 else np.sign(slope) * np.maximum(np.abs(slope) - g.penalty, 0)


def split(trees: Level, sums: np.ndarray, g: Growth, turn: int) -> tuple[Level, np.ndarray]:
    """Each open node split where that gains most, if it gains enough; also the sums of the nodes that were split."""
    n_features = sums.shape[1]
    slope, weight = sums.cumsum(3)
    all_slope, all_weight = slope[:, :, -1:], weight[:, :, -1:]
    worth = lambda s, w: strength(s, g) ** 2 / (w + g.shrink)
    left, right = (slope[..., :-1], weight[..., :-1]), (all_slope - slope[..., :-1], all_weight - weight[..., :-1])
    gain = worth(*left) + worth(*right) - worth(all_slope, all_weight)
    gain[(left[1] < g.least_weight) | (right[1] < g.least_weight)] = -np.inf
    draws = uniform_hash(np.arange(n_features, dtype=np.uint64), ~(g.seed + turn))
    gain[draws > max(g.feature_share, draws.min())] = -np.inf
    gain = gain.transpose(1, 0, 2).reshape(len(trees.open), -1)
    best = gain.argmax(1)
    chosen = np.flatnonzero(gain[np.arange(len(best)), best] > g.least_gain)
    feature, cut = np.divmod(best[chosen], g.bins - 1)
    out = Level(trees.feature.copy(), trees.cut.copy(), trees.slope.copy(), trees.weight.copy(), trees.open)
    out.slope.flat[trees.open], out.weight.flat[trees.open] = all_slope[0, :, 0], all_weight[0, :, 0]
    node = trees.open[chosen]
    out.feature.flat[node], out.cut.flat[node] = feature, cut
    child = node + node % trees.feature.shape[1] + 1
    for side, at in ((left, child), (right, child + 1)):
        out.slope.flat[at], out.weight.flat[at] = side[0][feature, chosen, cut], side[1][feature, chosen, cut]
    return replace(out, open=np.sort(np.concatenate([child, child + 1]))), sums[:, :, chosen]


def values(trees: Level, g: Growth) -> np.ndarray:
    """Scores of the leaves, and above them the mean of what lies below."""
    value = -g.step * strength(trees.slope, g) / (trees.weight + g.shrink)
    for i in range(trees.feature.shape[1] // 2 - 1, -1, -1):
        below, weight = value[:, 2 * i + 1:2 * i + 3], trees.weight[:, 2 * i + 1:2 * i + 3]
        mean = (below * weight).sum(1) / np.maximum(weight.sum(1), 1e-300)
        value[:, i] = np.where(trees.feature[:, i] >= 0, mean, value[:, i])
    return value


def scored(block: Block, trees: Level, g: Growth) -> Block:
    at, rows = np.zeros(block.score.shape, np.int64), np.arange(len(block.bins))
    for _ in range(g.depth):
        at = below(block.bins, rows, trees, at)
    return replace(block, score=block.score + np.stack([looked_up(v, a) for v, a in zip(values(trees, g), at)]))


def grown(g: Growth, total: Callable[[int, Callable[[Drawn], np.ndarray]], np.ndarray], done: Callable[[Level], None]) -> list[Level]:
    """All rounds; ``total`` adds up what a function gives for each block's rows of a round, ``done`` moves the scores on.

    Of two sister nodes only the lighter is summed up; the other has the rest of the node above.
    """
    out = []
    for turn in range(g.rounds):
        trees, above = seeds(g), None
        for level in range(g.depth):
            if not len(trees.open):
                break
            now, nodes = trees, trees.open
            if level:
                left, right = nodes.reshape(-1, 2).T
                lighter = now.weight.flat[left] <= now.weight.flat[right]
                nodes = np.where(lighter, left, right)
            sums = total(turn, lambda drawn: drawn.sums(now, nodes, level))
            if level:
                lighter = lighter[:, None]
                sums = np.stack([np.where(lighter, sums, above - sums), np.where(lighter, above - sums, sums)], 3)
                sums = sums.reshape(*sums.shape[:2], -1, g.bins)
            trees, above = split(trees, sums, g, turn)
        trees = complete(trees)
        done(trees)
        out.append(trees)
    return out


def grown_in_task(block: Block, g: Growth) -> list[Level]:
    held, drawn = [block], {}

    def total(turn: int, f: Callable[[Drawn], np.ndarray]) -> np.ndarray:
        if turn not in drawn:
            drawn.clear()
            drawn[turn] = Drawn(held[0], g, turn)
        return f(drawn[turn])

    return grown(g, total, lambda trees: held.append(scored(held.pop(), trees, g)))


def grown_over_blocks(blocks, g: Growth) -> list[Level]:
    """The same over an RDD of blocks: one job per level, scores kept by the executors."""
    held = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]
    turn = [0]

    def done(trees: Level) -> None:
        now = held[-1].map(lambda b: scored(b, trees, g)).persist(StorageLevel.MEMORY_AND_DISK)
        turn[0] += 1
        if turn[0] % KEPT == 0:
            now.checkpoint()
            now.count()
        held.append(now)
        if len(held) > 2:
            held.pop(0).unpersist()

    try:
        return grown(g, lambda turn, f: held[-1].map(lambda b: f(Drawn(b, g, turn))).treeReduce(np.add), done)
    finally:
        for rdd in held:
            rdd.unpersist()


class BoostedTrees:
    """Fitted trees: per round, class and node the feature split on, its threshold and the node's value."""

    def __init__(self, feature: np.ndarray, threshold: np.ndarray, value: np.ndarray, n_features: int):
        self.feature, self.threshold, self.value, self.n_features = feature, threshold, value, n_features

    def followed(self, x: np.ndarray, step: Callable | None = None) -> np.ndarray:
        """Score of each row and class; ``step`` gets row, class, feature and change of score for every split passed."""
        rounds, classes, nodes = self.feature.shape
        feature, threshold, value = (a.reshape(-1) for a in (self.feature, self.threshold, self.value))
        start = np.arange(rounds * classes)[None] * nodes
        rows, at = np.arange(len(x))[:, None], np.zeros((len(x), rounds * classes), np.int64)
        for _ in range(nodes.bit_length() - 1):
            f = feature[start + at]
            right = ~(x[rows, f] <= threshold[start + at])
            to = np.where(f >= 0, 2 * at + 1 + right, at)
            if step is not None:
                r, t = np.nonzero(f >= 0)
                step(r, t % classes, f[r, t], value[t * nodes + to[r, t]] - value[t * nodes + at[r, t]])
            at = to
        return value[start + at].reshape(len(x), rounds, classes).sum(1)

    def contributions(self, x: np.ndarray) -> np.ndarray:
        """How much each feature raised the score of each class, per row; with ``constant`` they add up to the score."""
        classes, total = self.feature.shape[1], np.zeros(len(x) * self.feature.shape[1] * self.n_features)

        def step(row: np.ndarray, cls: np.ndarray, feature: np.ndarray, change: np.ndarray) -> None:
            total[:] += np.bincount((row * classes + cls) * self.n_features + feature, change, len(total))

        self.followed(x, step)
        return total.reshape(len(x), classes, self.n_features)

    @property
    def constant(self) -> np.ndarray:
        return self.value[:, :, 0].sum(0)

    def in_parts(self, vectors: pa.Array) -> list[np.ndarray]:
        """Rows in parts small enough to follow all trees at once."""
        x = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        return np.array_split(x, 1 + x.shape[0] * self.feature[:, :, 0].size // 2_000_000) if len(x) else []

    def _column(self, of: Callable[[np.ndarray], np.ndarray], kind: str, column: str):
        known = SparkSession.active().sparkContext.broadcast(self)

        @F.arrow_udf(kind)
        def computed(vectors: pa.Array) -> pa.Array:
            return pa.array([row for x in known.value.in_parts(vectors) for row in of(known.value, x).tolist()],
                            pa.list_(pa.float64()) if kind == "array<double>" else pa.list_(pa.list_(pa.float64())))
        return computed(vector_to_array(column))

    def transform(self, df: DataFrame, column: str = "features") -> DataFrame:
        """Adds ``scores``, one for each class."""
        return df.withColumn("scores", self._column(BoostedTrees.followed, "array<double>", column))

    def explained(self, df: DataFrame, column: str = "features") -> DataFrame:
        """Adds ``contributions``, for each class one for each feature."""
        return df.withColumn("contributions", self._column(BoostedTrees.contributions, "array<array<double>>", column))

    # Saved and loaded with the same calls as other models.
    def write(self) -> "BoostedTrees":
        return self

    def overwrite(self) -> "BoostedTrees":
        return self

    def save(self, path: str) -> None:
        rounds, classes, nodes = self.feature.shape
        used = np.zeros(self.feature.shape, bool)
        used[:, :, 0] = True
        for i in range(nodes // 2):
            used[:, :, 2 * i + 1] = used[:, :, 2 * i + 2] = self.feature[:, :, i] >= 0
        turn, cls, node = np.nonzero(used)
        table = pa.table({"round": turn, "class": cls, "node": node, "feature": self.feature[used].astype(int),
                          "threshold": self.threshold[used], "value": self.value[used]})
        spark = SparkSession.active()
        spark.createDataFrame(table).coalesce(1).write.mode("overwrite").parquet(f"{path}/nodes")
        shape = pa.table({"rounds": [rounds], "classes": [classes], "nodes": [nodes], "features": [self.n_features]})
        spark.createDataFrame(shape).coalesce(1).write.mode("overwrite").json(f"{path}/shape")

    @classmethod
    def load(cls, path: str) -> "BoostedTrees":
        spark = SparkSession.active()
        shape = spark.read.json(f"{path}/shape").first()
        size = (shape["rounds"], shape["classes"], shape["nodes"])
        nodes = spark.read.parquet(f"{path}/nodes").toArrow()
        at = tuple(nodes[c].to_numpy() for c in ("round", "class", "node"))
        arrays = [np.full(size, -1, np.int16), np.zeros(size), np.zeros(size)]
        for a, name in zip(arrays, ("feature", "threshold", "value")):
            a[at] = nodes[name].to_numpy()
        return cls(*arrays, shape["features"])


def fit(df: DataFrame, g: Growth, block: int = BLOCK) -> BoostedTrees:
    """Trees for the rows of ``df``: ``label`` (from 0) and the vector ``features``."""
    spark = df.sparkSession
    rows = df.select(F.col("label").cast("int").alias("label"), vector_to_array("features").alias("x"))
    n, width = rows.agg(F.count("*"), F.max(F.size("x"))).first()
    if not n:
        nodes = seeds(g).feature[None]
        return BoostedTrees(nodes, np.zeros(nodes.shape), np.zeros(nodes.shape), 0)
    at = [i / g.bins for i in range(1, g.bins)]
    found = rows.agg(*[F.percentile_approx(F.col("x")[i], at, 10_000).alias(f"c{i}") for i in range(width)]).first()
    cuts = [np.unique(c if c else [0.0]) for c in found]
    together = joined([len(c) + 1 for c in cuts], min(max(n // 64, g.bins), MOST_JOINED))
    n_blocks, grain = 1 + n // block, 2.0 ** (n.bit_length() - 52)

    def packed(batches):
        parts = [(b["label"].to_numpy(), b["draw"].to_numpy(), b["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(b), -1))
                 for b in map(lambda b: pa.table(b).combine_chunks().to_batches()[0], (b for b in batches if len(b)))]
        if parts:
            bins = np.concatenate([np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], 1).astype(np.uint8) for *_, x in parts])
            label, draw = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
            yield pa.RecordBatch.from_pydict({"bins": [bins.tobytes()], "label": [label.astype(np.int8).tobytes()], "draw": [draw.tobytes()]})

    dealt = rows.withColumn("draw", F.xxhash64("label", "x")).repartition(n_blocks, "draw").sortWithinPartitions("draw")
    dealt = dealt.mapInArrow(packed, "bins binary, label binary, draw binary")

    def read(row) -> Block:
        label = np.frombuffer(row["label"], np.int8)
        bins = np.asfortranarray(np.frombuffer(row["bins"], np.uint8).reshape(len(label), -1))
        return Block(bins, together, codes_of(bins, together), label, np.frombuffer(row["draw"], np.uint64),
                     np.zeros((g.classes, len(label))), grain)

    if n_blocks == 1:
        trees = [t for part in dealt.rdd.map(lambda r: grown_in_task(read(r), g)).collect() for t in part]
    else:
        checkpoint_dir(spark)
        trees = grown_over_blocks(dealt.rdd.map(read), g)
    feature = np.array([t.feature for t in trees])
    ends = np.array([np.pad(c, (0, len(at) - len(c)), "edge") for c in cuts]).reshape(-1, len(at))
    return BoostedTrees(feature, ends[feature, np.array([t.cut for t in trees])], np.array([values(t, g) for t in trees]), width)
