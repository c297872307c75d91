"""Learning operators on per-vehicle feature tables: folds, oversampling, estimators, out-of-fold scoring.

Feature tables are one row per vehicle, so they are small next to the event
tables; still, nothing here collects rows to the driver.  Boosted trees
are grown by ``trees``, other models by MLlib; independent fits (folds, bootstrap members, search trials) are
submitted from a thread pool so Spark runs them side by side.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.classification import (
    LogisticRegression, MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier, RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.arrays import normalise, padded, uniform
from fleetpulse.operators.labels import global_position
from fleetpulse.operators.neighbours import nearest_neighbours
from fleetpulse.operators.trees import BoostedTrees, Growth
from fleetpulse.operators.trees import fit as fit_trees

N_CLASSES = 5
#: Rows of a part that is read at every step of a fit; with far fewer, starting the tasks takes longer than their work.
PART = 50_000


def unit_hash(*cols: Column | str, seed: int = 0) -> Column:
    """A reproducible uniform draw in [0, 1) from the given columns and a seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42, out: str = "fold") -> DataFrame:
    """Fold ``0..k-1`` per row, dealt round-robin within each label in seeded-hash order.

    Fold sizes within a label differ by at most one; the result depends only
    on key, label, seed and the set of rows.  Positions come from a
    partitioned sort, not a window holding a whole label.
    """
    h = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    p = global_position(h, ["_h", key], group=label, out="_p", total=None)
    return p.withColumn(out, (F.col("_p") % k).cast("int")).drop("_h", "_p")


def features_vector(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)


def in_large_parts(df: DataFrame, rows: int = PART) -> DataFrame:
    """``df`` in parts of about ``rows``, for a fitter that goes over it many times; best on rows that are stored already."""
    return df.coalesce(1 + df.count() // rows)


def oversample(df: DataFrame, key: str, label: str, feats: str, k: int = 5, seed: int = 7) -> DataFrame:
    """Add synthetic rows until every label has as many rows as the largest one.

    A row ``x`` of a short label spawns children ``x + u * (y - x)`` with ``y``
    drawn among its ``k`` nearest rows of the same label (Euclidean) and
    ``u`` in [0, 1]; parents are dealt round-robin in seeded-hash order and
    every draw is a hash of (key, child, seed), so results do not depend on
    partitioning.  Neighbours come from an exact search over clusters that
    leaves out those that can't hold one.
    Output: key, label, ``synthetic`` flag, features array.
    """
    base = df.select(key, label, F.col(feats).alias("_x"))
    sizes = base.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    biggest = sizes.select(F.max("_c")).scalar()
    pos = global_position(base.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key))), ["_h", key], group=label,
                          out="_p", total="_c").drop("_h")
    deficit = biggest - F.col("_c")
    n_children = (F.floor(deficit / F.col("_c")) + F.when(F.col("_p") < deficit % F.col("_c"), 1).otherwise(0)).cast("int")
    parents = pos.withColumn("_nc", n_children).filter(F.col("_nc") > 0)
    short = base.join(sizes.filter(F.col("_c") < biggest).select(label), label, "left_semi")
    near = (nearest_neighbours(short, key, label, "_x", k, queries=parents.select(key), seed=seed)
            .select(key, F.transform("neighbours", lambda n: F.struct(n["rank"].alias("_r"), n["vec"].alias("_y")))
                    .alias("_nb"))
            .filter(F.size("_nb") > 0))
    kids = (parents.join(near, key, "left")
            .withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_nc") - 1))))
    nb = F.coalesce(F.col("_nb"), F.array(F.struct(F.lit(1).alias("_r"), F.col("_x").alias("_y"))))
    pick = (F.floor(unit_hash(key, "_j", seed=seed + 1) * F.size(nb)) + 1).cast("int")
    y = F.element_at(nb, pick)["_y"]
    u = unit_hash(key, "_j", seed=seed + 2)
    syn = kids.select(key, label, F.lit(True).alias("synthetic"),
                      F.zip_with("_x", y, lambda a, b: a + u * (b - a)).alias("features"))
    real = base.select(key, label, F.lit(False).alias("synthetic"), F.col("_x").alias("features"))
    return real.unionByName(syn)


# ---- estimators -------------------------------------------------------------------------------------------


def class_probabilities() -> Column:
    """A fitted classifier's probabilities, one for each class even if the training rows lacked the last ones."""
    return padded(vector_to_array(F.col("probability")), N_CLASSES)


@dataclass(frozen=True)
class Boosted:
    """Gradient-boosted trees of all classes with the tuned settings; scores become probabilities by softmax.

    ``penalty`` is an absolute amount that pays off from some thousand rows on
    (8.1 was tuned for 4,000); with a hundred rows it leaves no split.
    """
    rounds: int = 811
    depth: int = 6
    step: float = 0.015636639996524225
    row_share: float = 0.7094304184867286
    feature_share: float = 0.9597891550370852
    least_gain: float = 2.5685522883963454
    least_weight: float = 3.0
    penalty: float = 0.0
    shrink: float = 1.8354216844326943
    bins: int = 32
    seed: int = 42

    def fit(self, df: DataFrame) -> BoostedTrees:
        return fit_trees(df, Growth(classes=N_CLASSES, **asdict(self)))

    def probs(self, model, df: DataFrame) -> Column:
        return normalise(F.transform("scores", lambda z: F.exp(z - F.array_max("scores"))))


@dataclass(frozen=True)
class Forest:
    trees: int = 100
    depth: int = 8
    min_leaf: int = 1
    seed: int = 42

    def fit(self, df: DataFrame):
        return RandomForestClassifier(numTrees=self.trees, maxDepth=self.depth, minInstancesPerNode=self.min_leaf,
                                      seed=self.seed).fit(df)

    def probs(self, model, df: DataFrame) -> Column:
        return normalise(class_probabilities())


@dataclass(frozen=True)
class Neural:
    hidden: int = 32
    iters: int = 50
    seed: int = 42

    def fit(self, df: DataFrame):
        n_in = len(df.select("features").first()[0])   # input width, from one row
        return MultilayerPerceptronClassifier(layers=[n_in, self.hidden, N_CLASSES], maxIter=self.iters,
                                              seed=self.seed).fit(df)

    def probs(self, model, df: DataFrame) -> Column:
        return normalise(class_probabilities())


def hidden_signals(model: MultilayerPerceptronClassificationModel, x: np.ndarray) -> np.ndarray:
    """Outputs of the network's first hidden layer for each row of ``x``, all between 0 and 1."""
    n_in, n_out = model.getLayers()[:2]
    saved = np.array(model.weights.toArray())
    weights, bias = saved[:n_in * n_out].reshape(n_in, n_out), saved[n_in * n_out:(n_in + 1) * n_out]
    return 1 / (1 + np.exp(-(x @ weights + bias)))


@dataclass(frozen=True)
class Linear:
    """Multinomial logistic regression; ``c`` is the inverse L2 strength per row (sklearn-style)."""
    c: float = 1.0
    iters: int = 100
    elastic: float = 0.0

    def fit(self, df: DataFrame, n_rows: int | None = None):
        n = n_rows or df.count()
        return LogisticRegression(family="multinomial", regParam=1.0 / (self.c * max(n, 1)),
                                  elasticNetParam=self.elastic, maxIter=self.iters, standardization=False).fit(df)

    def probs(self, model, df: DataFrame) -> Column:
        return normalise(class_probabilities())


@dataclass(frozen=True)
class Uniform:
    """Stands in for a model family that can't be trained: every row gets the uniform 1/5 distribution."""

    def fit(self, df: DataFrame):
        return None


def predict(est, model, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    if model is None:
        return df.select(*keep, uniform(N_CLASSES).alias("p"))
    out = model.transform(df)
    return out.select(*keep, est.probs(model, out).alias("p"))


def parallel(tasks: Sequence[Callable[[], object]], workers: int = 8) -> list:
    """Run independent Spark actions (model fits) side by side from driver threads."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as ex:
        return list(ex.map(lambda f: f(), tasks))


def out_of_fold(df: DataFrame, est, k: int, key: str = "vehicle_id", label: str = "label",
                fold: str = "fold", train_prep: Callable[[DataFrame], DataFrame] | None = None,
                keep: Sequence[str] = (), train_sets: Sequence[DataFrame] | None = None) -> DataFrame:
    """Probabilities for every row from a model fitted on the other ``k - 1`` folds.

    ``train_sets[i]``, when given, is the prepared training set of fold ``i``
    (shared by several estimators); otherwise it is the other folds passed
    through ``train_prep``.
    """
    def one(i: int) -> DataFrame:
        if train_sets is not None:
            train = train_sets[i]
        else:
            train = df.filter(F.col(fold) != i)
            if train_prep is not None:
                train = train_prep(train)
        model = est.fit(train)
        return predict(est, model, df.filter(F.col(fold) == i), [key, fold, label, *keep])
    parts = parallel([lambda i=i: one(i) for i in range(k)])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def log_loss(p: Column, y: Column, floor: float = 1e-15) -> Column:
    return -F.log(F.greatest(F.element_at(p, y + 1), F.lit(floor)))


def poisson_weight(u: Column) -> Column:
    """Poisson(1) draw by inverse CDF of a uniform (bootstrap weight)."""
    expr, cdf, term = None, 0.0, math.exp(-1.0)
    for k in range(12):
        cdf += term
        expr = F.when(u < cdf, F.lit(float(k))) if expr is None else expr.when(u < cdf, F.lit(float(k)))
        term /= (k + 1)
    return expr.otherwise(F.lit(12.0))


def to_vector(col: str) -> Column:
    return array_to_vector(F.col(col))
