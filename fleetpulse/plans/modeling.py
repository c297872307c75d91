"""Feature matrix and health-model training.

The matrix joins six per-vehicle aggregates to the vehicle registry (one row
per vehicle, nulls filled with 0).  Training takes labelled vehicles (label =
latest service label), deals them into stratified folds, oversamples short
labels inside each training fold only, and produces out-of-fold class
probabilities of three model families.  The training stage is checkpointed
and kept for the rest of the application while the tables stay as they are, so
the calibration, blending and reporting jobs that follow reuse one fitted run.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, field
from types import SimpleNamespace

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.learn import (
    Boosted, Forest, Linear, Neural, Uniform, features_vector, hidden_signals, in_large_parts, oversample, out_of_fold, parallel,
    poisson_weight, stratified_folds, to_vector, unit_hash,
)
from fleetpulse.operators.scaling import fill_numeric, moments, standardise_with
from fleetpulse.plans import features as fx
from fleetpulse.plans.labels import decayed_fault_score, labelled_records, vehicle_labels_of
from fleetpulse.plans.profile import standardised_features
from fleetpulse.session import cut, work_dir
from fleetpulse.sources.sinks import log_run, tables_state, write_features

MODELS = ["boosted", "forest", "neural"]

# ---- feature matrix --------------------------------------------------------------------------------------


def feature_matrix(spark: SparkSession, base: str, as_of: str = fx.AS_OF, others: DataFrame | None = None) -> DataFrame:
    """One wide row per registered vehicle: profile, telemetry, fuel, trips, faults; numeric nulls as 0.

    Vehicles of ``others`` that the registry lacks get a row as well.
    """
    r = fx.telemetry_readings(spark, base)
    parts = [
        fx.telemetry_stats_of(r),
        fx.percentiles(r, "vehicle_id", fx._PCT_SPECS, exact=True),
        fx.trailing_stats_of(r),
        fx.weekly_slope_of(r),
        fx.fuel_efficiency_features(spark, base),
        fx.operations_features(spark, base),
        fx.fault_severity_counts(spark, base),
        decayed_fault_score(spark, base, as_of).withColumnRenamed("max_score", "fault_max_score")
        .withColumnRenamed("total_score", "fault_total_score").withColumnRenamed("major_count", "fault_major_count"),
    ]
    m = fx.vehicle_profile_features(spark, base, as_of)
    if others is not None:
        m = m.join(others.select("vehicle_id").distinct(), "vehicle_id", "full")
    for p in parts:
        m = m.join(p, "vehicle_id", "left")
    return fill_numeric(m)


def feature_columns(matrix: DataFrame) -> list[str]:
    return [c for c in matrix.columns if c not in ("vehicle_id", "vehicle_status", "label_idx")]


def vehicle_feature_matrix(spark: SparkSession, base: str, as_of: str = fx.AS_OF, out_dir: str | None = None) -> DataFrame:
    """Build and write the matrix (with the vehicle's label, null when unlabelled); returns the written rows."""
    lab = vehicle_labels_of(labelled_records(spark, base, as_of)).select("vehicle_id", "vehicle_status", "label_idx")
    m = feature_matrix(spark, base, as_of).join(lab, "vehicle_id", "left")
    out = out_dir or work_dir(spark, "vehicle_feature_matrix")
    write_features(m, f"{out}/matrix")
    spark.createDataFrame([(json.dumps(feature_columns(m)),)], "feature_order string").write.mode("overwrite").json(
        f"{out}/feature_order")
    return spark.read.parquet(f"{out}/matrix")


# ---- training ---------------------------------------------------------------------------------------------


@dataclass
class Settings:
    boosted: Boosted = field(default_factory=Boosted)
    forest: Forest = field(default_factory=Forest)
    neural: Neural = field(default_factory=Neural)
    k: int = 5
    seed: int = 42
    oversample_k: int = 5


@dataclass
class TrainingRun:
    matrix: DataFrame          # vehicle_id, features (standardised vector), label_idx (null when unlabelled)
    labelled: DataFrame        # vehicle_id, label, fold, features
    oof: DataFrame             # vehicle_id, model, fold, y, p
    estimators: dict
    models: dict
    feature_order: list
    moments: dict
    out_dir: str


_RUNS: dict = {}


def _standardised_matrix(spark: SparkSession, base: str, as_of: str) -> tuple[DataFrame, list[str], dict]:
    """Key, standardised features and label of every vehicle, the features' order and their moments."""
    lab = vehicle_labels_of(labelled_records(spark, base, as_of)).select("vehicle_id", "label_idx")
    m = cut(feature_matrix(spark, base, as_of, lab))
    cols = feature_columns(m)
    found = moments(m, cols)
    z = standardise_with(m, "vehicle_id", cols, found)
    z = features_vector(z, cols).select("vehicle_id", "features").join(lab, "vehicle_id", "left")
    return cut(z), cols, found


def training_run(spark: SparkSession, base: str, as_of: str = fx.AS_OF, settings: Settings | None = None) -> TrainingRun:
    """Fit the three model families out of fold (cached per application, inputs and settings)."""
    s = settings or Settings()
    key = (spark.sparkContext.applicationId, tables_state(spark, base), as_of, repr(s))
    if key in _RUNS:
        return _RUNS[key]
    out = work_dir(spark, "health_model_training")
    matrix, cols, found = _standardised_matrix(spark, base, as_of)
    labelled = stratified_folds(matrix.filter(F.col("label_idx").isNotNull()), "vehicle_id", "label_idx", s.k, s.seed)
    labelled = cut(labelled.withColumn("label", F.col("label_idx").cast("double")))

    def balance(train: DataFrame) -> DataFrame:
        arr = train.select("vehicle_id", "label", vector_to_array("features").alias("x"))
        ov = oversample(arr, "vehicle_id", "label", "x", k=s.oversample_k, seed=s.seed)
        # Iterative fitters scan their input many times: materialise the balanced set once.
        return cut(ov.select("vehicle_id", "label", to_vector("features").alias("features")))

    # The neural family needs two labels to tell apart in every training set; without them all folds get uniform rows.
    fewest = labelled.groupBy("label_idx").agg(F.count_distinct("fold").alias("n")).filter("n > 1").count()
    if fewest < 2:
        logging.getLogger(__name__).warning("neural model not trained: fewer than two labels in some training folds")
    ests = {"boosted": s.boosted, "forest": s.forest, "neural": s.neural if fewest >= 2 else Uniform()}
    *folds, full = parallel([lambda i=i: balance(labelled.filter(F.col("fold") != i)) for i in range(s.k)] + [lambda: balance(labelled)])
    # The models for all rows are fitted beside those of the folds: a boosted one keeps a single core busy for long.
    done = parallel([lambda e=e: e.fit(full) for e in ests.values()] +
                    [lambda e=e: out_of_fold(labelled, e, s.k, train_sets=folds) for e in ests.values()])
    fitted, oofs = done[:len(ests)], done[len(ests):]
    oof = None
    for name, part in zip(ests, oofs):
        part = part.select("vehicle_id", F.lit(name).alias("model"), "fold", F.col("label").cast("int").alias("y"), "p")
        oof = part if oof is None else oof.unionByName(part)
    oof = cut(oof)
    models = dict(zip(ests, fitted))
    for name, mdl in models.items():
        if mdl is not None:
            mdl.write().overwrite().save(f"{out}/models/{name}")
    spark.createDataFrame([(json.dumps(cols),)], "feature_order string").write.mode("overwrite").json(
        f"{out}/feature_order")
    run = TrainingRun(matrix, labelled, oof, ests, models, cols, found, out)
    _RUNS[key] = run
    return run


def health_model_training(spark: SparkSession, base: str, as_of: str = fx.AS_OF) -> DataFrame:
    """Out-of-fold probabilities of the three model families per labelled vehicle; logs the run."""
    run = training_run(spark, base, as_of)
    f1 = {m: macro_f1_of(run.oof.filter(F.col("model") == m)) for m in MODELS}
    log_run(spark, f"{run.out_dir}/run_log", run_id=run.out_dir.rsplit("/", 1)[-1],
            params={"as_of": as_of, "folds": 5, "models": MODELS, "features": len(run.feature_order)},
            metrics={f"macro_f1_{m}": [v] for m, v in f1.items()},
            artifacts=[f"{run.out_dir}/models/{m}" for m in MODELS])
    return run.oof


def macro_f1_of(pred: DataFrame, y: str = "y", p: str = "p") -> float:
    """Macro F1 of argmax(p) against y, as one number (a five-row aggregate reaches the driver)."""
    from fleetpulse.operators.metrics import class_report
    from fleetpulse.functions.arrays import argmax
    rep = class_report(pred.select(F.col(y).alias("y"), argmax(p).alias("pred")))
    return rep.filter(F.col("name") == "macro avg").select("f1").first()[0]


def model_oof(spark: SparkSession, base: str, model: str, as_of: str = fx.AS_OF) -> DataFrame:
    oof = training_run(spark, base, as_of).oof
    return oof.filter(F.col("model") == model).select("vehicle_id", "fold", "p")


def boosted_tree_oof(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-fold probabilities of the boosted-tree family: 811 rounds of depth 6."""
    return model_oof(spark, base, "boosted")


def short_boosted_tree_oof(spark: SparkSession, base: str, as_of: str = fx.AS_OF) -> DataFrame:
    """Out-of-fold probabilities of boosted trees with 12 rounds of depth 4, a quick estimate."""
    quick = Boosted(rounds=12, depth=4, step=0.3)
    return out_of_fold(training_run(spark, base, as_of).labelled, quick, 5).select("vehicle_id", "fold", "p")


def forest_oof(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-fold probabilities of the random-forest family."""
    return model_oof(spark, base, "forest")


def neural_oof(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-fold probabilities of the neural (multilayer perceptron) family."""
    return model_oof(spark, base, "neural")


def stratified_folds_of_vehicles(spark: SparkSession, base: str, as_of: str = fx.AS_OF, k: int = 5,
                                 seed: int = 42) -> DataFrame:
    """Five-fold assignment of labelled vehicles, stratified by label."""
    lab = vehicle_labels_of(labelled_records(spark, base, as_of)).select("vehicle_id", "label_idx")
    return stratified_folds(lab, "vehicle_id", "label_idx", k, seed).select("vehicle_id", "label_idx", "fold")


def interactions_of(rows: DataFrame, cols: list[str], fold: int, keep: int, network: Neural) -> DataFrame:
    """The signals of one fold's vehicles, from a network and scaling learned on the other folds."""
    train = F.col("fold") != fold
    found = moments(rows.filter(train), cols)
    z = features_vector(standardise_with(rows, "vehicle_id", cols, found), cols).select("vehicle_id", "features")
    z = cut(z.join(rows.select("vehicle_id", "fold", F.col("label_idx").cast("double").alias("label")), "vehicle_id"))
    if z.filter(train).select("label").distinct().count() < 2:
        return z.filter(~train).select("vehicle_id", "fold", F.array(*[F.lit(0.0)] * keep).alias("interactions"))
    model = network.fit(z.filter(train))
    # The model itself can't leave this process; its layers and weights are all that tasks need.
    layers = SimpleNamespace(getLayers=lambda sizes=model.getLayers(): sizes, weights=model.weights)

    @F.arrow_udf("array<double>")
    def signals(vectors: pa.Array) -> pa.Array:
        x = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), len(cols))
        return pa.array(hidden_signals(layers, x).tolist(), pa.list_(pa.float64()))

    z = z.select("vehicle_id", "fold", signals(vector_to_array("features")).alias("s"))
    spread = z.filter(train).select("s").agg(*[F.var_pop(F.col("s")[i]) for i in range(network.hidden)]).first()
    best = sorted(sorted(range(network.hidden), key=lambda i: (-spread[i], i))[:keep], key=lambda i: (spread[i], i))
    return z.filter(~train).select("vehicle_id", "fold", F.array(*[F.col("s")[i] for i in best]).alias("interactions"))


def learned_interaction_features(spark: SparkSession, base: str, as_of: str = fx.AS_OF, k: int = 5, keep: int = 4) -> DataFrame:
    """Per labelled vehicle, the ``keep`` most varied hidden signals of a classifier network that never saw it.

    The least varied of them comes first.  Without two labels to tell apart the signals are 0.
    """
    folds = stratified_folds_of_vehicles(spark, base, as_of, k)
    rows = feature_matrix(spark, base, as_of, folds)
    cols = feature_columns(rows)
    rows = cut(rows.join(folds, "vehicle_id"))
    parts = parallel([lambda i=i: interactions_of(rows, cols, i, keep, Neural()) for i in range(k)])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- learned features on the telemetry statistics ----------------------------------------------------------


def _labelled_telemetry(spark: SparkSession, base: str, as_of: str) -> tuple[DataFrame, list[str]]:
    z = standardised_features(spark, base)
    cols = fx.TELEMETRY_STAT_COLUMNS
    lab = vehicle_labels_of(labelled_records(spark, base, as_of)).select("vehicle_id", "label_idx")
    j = features_vector(z.join(lab, "vehicle_id"), cols).withColumn("label", F.col("label_idx").cast("double"))
    return cut(j), cols


def minority_oversampling(spark: SparkSession, base: str, as_of: str = fx.AS_OF, k: int = 5, seed: int = 7) -> DataFrame:
    """Standardised telemetry features of labelled vehicles, plus synthetic rows balancing the labels."""
    j, cols = _labelled_telemetry(spark, base, as_of)
    arr = j.select("vehicle_id", "label_idx", F.array(*[F.col(c) for c in cols]).alias("x"))
    return oversample(arr, "vehicle_id", "label_idx", "x", k=k, seed=seed)


def pca_latent_features(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Ten principal-component scores per vehicle of the standardised telemetry features."""
    z = standardised_features(spark, base)
    v = features_vector(z, fx.TELEMETRY_STAT_COLUMNS)
    model = PCA(k=k, inputCol="features", outputCol="pc").fit(v)
    return model.transform(v).select("vehicle_id", vector_to_array("pc").alias("latent"))


def _linear_model(spark: SparkSession, base: str, as_of: str):
    j, cols = _labelled_telemetry(spark, base, as_of)
    n = j.count()
    model = Linear(c=1.0).fit(j, n)
    return j, cols, model


def linear_feature_importance(spark: SparkSession, base: str, as_of: str = fx.AS_OF) -> DataFrame:
    """Mean over vehicles and classes of |coef(c, f) * (x_f - mean_f)| per feature, ranked."""
    j, cols, model = _linear_model(spark, base, as_of)
    coef = model.coefficientMatrix.toArray()          # classes x features, a model artifact
    mean_abs_coef = [float(sum(abs(coef[c][f]) for c in range(coef.shape[0])) / coef.shape[0]) for f in range(len(cols))]
    m = j.agg(*[F.avg(c).alias(c) for c in cols]).first().asDict()
    per = j.select(*[(F.abs(F.col(c) - F.lit(m[c]))).alias(c) for c in cols]).agg(*[F.avg(c).alias(c) for c in cols])
    rows = per.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("feature"), (F.col(c) * F.lit(mean_abs_coef[i])).alias("importance"))
        for i, c in enumerate(cols)])))
    ranked = rows.select(F.array_sort(F.collect_list(F.struct(-F.col("importance"), "pos", "feature", "importance"))).alias("a"))
    return ranked.select(F.posexplode("a")).select((F.col("pos") + 1).cast("int").alias("rank"),
                                                   F.col("col.feature").alias("feature"),
                                                   F.col("col.importance").alias("importance"))


def low_impact_features(spark: SparkSession, base: str, as_of: str = fx.AS_OF, eps: float = 0.001, k: int = 5) -> DataFrame:
    """Up to five features with importance below ``eps``, smallest first."""
    imp = linear_feature_importance(spark, base, as_of)
    return imp.filter(F.col("importance") < eps).orderBy("importance", "feature").limit(k).select("feature", "importance")


def feature_relevance_ranking(spark: SparkSession, base: str, as_of: str = fx.AS_OF) -> DataFrame:
    """Mean |d p_c / d x_f| of a multinomial linear classifier over vehicles and classes, ranked.

    For softmax outputs the sensitivity is ``p_c (W_cf - sum_k p_k W_kf)``,
    evaluated inside each row from the fitted coefficient matrix.
    """
    j, cols, model = _linear_model(spark, base, as_of)
    W = model.coefficientMatrix.toArray().tolist()
    nk = len(W)
    pr = model.transform(j).select(vector_to_array("probability").alias("p"),
                                   *[F.col(c) for c in cols])
    var = j.agg(*[F.var_pop(c).alias(c) for c in cols]).first().asDict()
    sens = []
    for f, c in enumerate(cols):
        wbar = sum(F.element_at("p", k + 1) * W[k][f] for k in range(nk))
        s = sum(F.abs(F.element_at("p", k + 1) * (F.lit(W[k][f]) - wbar)) for k in range(nk)) / nk
        sens.append((s if (var[c] or 0) > 0 else F.lit(0.0)).alias(c))
    per = pr.select(*sens).agg(*[F.avg(c).alias(c) for c in cols])
    rows = per.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("feature"), F.col(c).alias("relevance")) for i, c in enumerate(cols)])))
    ranked = rows.select(F.array_sort(F.collect_list(F.struct(-F.col("relevance"), "pos", "feature", "relevance"))).alias("a"))
    return ranked.select(F.posexplode("a")).select((F.col("pos") + 1).cast("int").alias("rank"),
                                                   F.col("col.feature").alias("feature"),
                                                   F.col("col.relevance").alias("relevance"))


def bootstrap_members(spark: SparkSession, base: str, as_of: str = fx.AS_OF, members: int = 30,
                      seed: int = 11) -> list[list[list[float]]]:
    """Per seeded bootstrap member and class, the weights of the telemetry features and then the intercept."""
    j, _ = _labelled_telemetry(spark, base, as_of)
    n = j.count()

    def member(b: int) -> list[list[float]]:
        w = j.withColumn("w", poisson_weight(unit_hash("vehicle_id", F.lit(b), seed=seed)))
        model = LogisticRegression(family="multinomial", regParam=1.0 / max(n, 1), maxIter=50,
                                   weightCol="w", standardization=False).fit(w)
        return [[*map(float, w), float(b0)] for w, b0 in zip(model.coefficientMatrix.toArray(), model.interceptVector)]
    return parallel([lambda b=b: member(b) for b in range(members)])


def uncertainty_of(z: DataFrame, cols: list[str], members: list[list[list[float]]]) -> DataFrame:
    """Spread of the members' class probabilities for standardised features, evaluated inside each row."""
    x = F.array(*[F.col(c) for c in cols], F.lit(1.0))
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, v: s + v)

    def softmax(logits: Column) -> Column:
        e = F.transform(logits, lambda v: F.exp(v - F.array_max(logits)))
        return F.transform(e, lambda v: v / total(e))

    rows = z.select("vehicle_id", x.alias("x"), F.from_json(F.lit(json.dumps(members)), "array<array<array<double>>>").alias("w"))
    logits = F.transform("w", lambda m: F.transform(m, lambda w: total(F.zip_with(w, "x", lambda a, b: a * b))))
    rows = rows.select("vehicle_id", logits.alias("logits")).select("vehicle_id", F.transform("logits", softmax).alias("p"))

    def spread_of(c: int) -> Column:
        of = F.transform("p", lambda p: p[c])
        mean = total(of) / len(members)
        return F.sqrt(total(F.transform(of, lambda v: (v - mean) * (v - mean))) / len(members))

    spread = [spread_of(c) for c in range(len(members[0]))]
    return rows.select("vehicle_id", (sum(spread[1:], spread[0]) / len(spread)).alias("uncertainty"))


def bootstrap_uncertainty(spark: SparkSession, base: str, as_of: str = fx.AS_OF, members: int = 30,
                          seed: int = 11) -> DataFrame:
    """Mean over classes of the population std of class probability across seeded bootstrap members."""
    return uncertainty_of(standardised_features(spark, base), fx.TELEMETRY_STAT_COLUMNS,
                          bootstrap_members(spark, base, as_of, members, seed))



def search_trials(n: int = 50, seed: int = 42) -> list[dict]:
    """Seeded random settings of the multinomial linear family."""
    import numpy as np
    rng = np.random.default_rng(seed)
    return [{"regParam": float(10 ** rng.uniform(-4, 0)), "elasticNetParam": float(rng.uniform(0, 1)),
             "maxIter": int(rng.choice([25, 50, 100]))} for _ in range(n)]


def hyperparameter_search(spark: SparkSession, base: str, as_of: str = fx.AS_OF, trials: int = 50,
                          seed: int = 42, k: int = 3) -> DataFrame:
    """Mean 3-fold cross-validated log loss of each seeded trial; the lowest is marked best."""
    from fleetpulse.operators.learn import log_loss
    matrix, _, _ = _standardised_matrix(spark, base, as_of)
    lab = stratified_folds(matrix.filter(F.col("label_idx").isNotNull()), "vehicle_id", "label_idx", k, seed)
    lab = cut(lab.withColumn("label", F.col("label_idx").cast("double")))
    settings = search_trials(trials, seed)
    train, test = ([in_large_parts(lab.filter(rows)) for rows in folds]
                   for folds in ([F.col("fold") != i for i in range(k)], [F.col("fold") == i for i in range(k)]))

    def run(t: int, i: int) -> tuple[float | None, int]:
        model = LogisticRegression(family="multinomial", standardization=False, **settings[t]).fit(train[i])
        loss = log_loss(vector_to_array("probability"), F.col("label_idx"))
        return model.transform(test[i]).select(loss.alias("ll")).agg(F.sum("ll"), F.count("ll")).first()
    found = parallel([lambda t=t, i=i: run(t, i) for t in range(trials) for i in range(k)],
                     workers=max(8, spark.sparkContext.defaultParallelism))
    by_fold = spark.createDataFrame([(j // k, *loss) for j, loss in enumerate(found)], "trial int, total double, n long")
    per = by_fold.groupBy("trial").agg((F.sum("total") / F.sum("n")).alias("log_loss"))
    best = per.agg(F.min_by("trial", F.struct("log_loss", "trial"))).first()[0]
    params = F.create_map(*[x for name in ("regParam", "elasticNetParam", "maxIter") for x in (
        F.lit(name), F.element_at(F.array(*[F.lit(str(s[name])) for s in settings]), F.col("trial") + 1))])
    return per.select(F.col("trial").cast("int"), params.alias("params"), "log_loss", (F.col("trial") == best).alias("best"))
