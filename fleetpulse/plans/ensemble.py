"""Calibration, blending, stacking, the strategy tournament, and per-vehicle scoring.

Searches (temperature grid, blend weights) are turned into data: candidate
values are expanded inside each row from a literal array and scored by one
aggregation per search, so no optimiser loop runs on the driver.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.arrays import argmax, temperature_softmax, weighted_sum
from fleetpulse.functions.columns import clip, decode
from fleetpulse.operators.learn import Forest, Linear, class_probabilities, out_of_fold, parallel, predict
from fleetpulse.operators.metrics import auc_ovr, class_report, confusion, roc_points
from fleetpulse.plans import features as fx
from fleetpulse.plans.labels import (
    ACTION_OF, RISK_OF, STATUS_OF, class_anchors_of, labelled_records, vehicle_labels_of,
)
from fleetpulse.plans.modeling import MODELS, training_run
from fleetpulse.session import cut, work_dir
from fleetpulse.sources.schema import LABELS
from fleetpulse.sources.sinks import tables_state, write_daily, write_json
from fleetpulse.sources.tables import read_table

STRATEGIES = ["simple_average", "weighted_blend", "linear_stacking", "forest_stacking"]
T_MIN, T_MAX = 0.1, 10.0
TEMPORAL_WEIGHT = 0.15


# ---- temperature ------------------------------------------------------------------------------------------


def _nll_by_candidate(probs: DataFrame, cand: Column) -> DataFrame:
    e = probs.select("model", "y", "p", F.explode(cand).alias("t"))
    q = temperature_softmax(F.col("p"), F.col("t"))
    nll = -F.log(F.greatest(F.element_at(q, F.col("y") + 1), F.lit(1e-300)))
    return e.groupBy("model", "t").agg(F.avg(nll).alias("nll"))


def fit_temperature(probs: DataFrame, coarse: int = 61, fine: int = 41) -> DataFrame:
    """Per model, the T in [0.1, 10] minimising mean -ln q_y: a log grid (with T = 1), then a finer grid around its best."""
    grid = sorted(set([float(T_MIN * (T_MAX / T_MIN) ** (i / (coarse - 1))) for i in range(coarse)] + [1.0]))
    first = _nll_by_candidate(probs, F.array(*[F.lit(t) for t in grid]))
    best = first.groupBy("model").agg(F.min_by("t", F.struct("nll", "t")).alias("t0"))
    step = math.log(T_MAX / T_MIN) / (coarse - 1)
    half = (fine - 1) // 2
    around = F.transform(F.sequence(F.lit(0), F.lit(fine - 1)),
                         lambda i: clip(F.col("t0") * F.exp((i - half) * (step / half)), T_MIN, T_MAX))
    probs2 = probs.join(F.broadcast(best), "model")   # one row per model
    second = _nll_by_candidate(probs2.withColumn("_c", around), F.col("_c"))
    return (first.unionByName(second).groupBy("model")
            .agg(F.min_by(F.struct("t", "nll"), F.struct("nll", "t")).alias("b"))
            .select("model", F.col("b.t").alias("temperature"), F.col("b.nll").alias("nll")))


def apply_temperature(probs: DataFrame, temps: DataFrame) -> DataFrame:
    """``q = softmax(ln p / T)`` per row, T matched by model (a table of one row per model)."""
    j = probs.join(F.broadcast(temps.select("model", "temperature")), "model")
    return j.withColumn("q", temperature_softmax(F.col("p"), F.col("temperature"))).drop("temperature")


def wide_by_model(long: DataFrame, value: str, keys=("vehicle_id",)) -> DataFrame:
    """One row per key with ``<value>_<model>`` arrays (vehicles lacking a model are dropped)."""
    g = long.groupBy(*keys).agg(*[F.first(F.when(F.col("model") == m, F.col(value)), ignorenulls=True).alias(f"{value}_{m}")
                                  for m in MODELS])
    return g.dropna(subset=[f"{value}_{m}" for m in MODELS])


def blend(wide: DataFrame, weights: dict[str, float] | None = None, value: str = "q", normalise: bool = False) -> Column:
    w = weights or {m: 1.0 / len(MODELS) for m in MODELS}
    ws = [w[m] for m in MODELS]
    if normalise:
        s = sum(ws)
        ws = [x / s for x in ws]
    return weighted_sum([F.col(f"{value}_{m}") for m in MODELS], ws)


# ---- metrics on predictions -------------------------------------------------------------------------------


def macro_f1_by(df: DataFrame, group: str, y: str = "y", pred: str = "pred") -> DataFrame:
    """Macro F1 of ``pred`` against ``y`` for every value of ``group`` in one aggregation."""
    aggs = []
    for c in range(len(LABELS)):
        tp = F.count_if((F.col(y) == c) & (F.col(pred) == c))
        fp = F.count_if((F.col(y) != c) & (F.col(pred) == c))
        fn = F.count_if((F.col(y) == c) & (F.col(pred) != c))
        aggs.append(F.when(2 * tp + fp + fn > 0, 2 * tp / (2 * tp + fp + fn)).otherwise(F.lit(0.0)))
    return df.groupBy(group).agg((sum(aggs) / len(aggs)).alias("macro_f1"))


def weight_candidates(n: int = 300, seed: int = 42) -> list[list[float]]:
    """Equal thirds first, then seeded Dirichlet draws; each normalised and rounded to 4 decimals."""
    rng = np.random.default_rng(seed)
    out = [[round(1 / 3, 4)] * 3]
    for _ in range(n - 1):
        w = rng.dirichlet([1.0, 1.0, 1.0])
        out.append([round(float(x), 4) for x in w / w.sum()])
    return out


def search_weights(wide: DataFrame, candidates: list[list[float]]) -> tuple[list[float], DataFrame]:
    """Best blend weights by macro F1 (ties: earliest candidate) and the per-candidate scores."""
    cand = F.array(*[F.struct(F.lit(i).alias("i"), F.array(*[F.lit(x) for x in w]).alias("w"))
                     for i, w in enumerate(candidates)])
    e = wide.select("y", *[f"q_{m}" for m in MODELS], F.explode(cand).alias("c"))
    # Written out class by class, which Spark compiles; there are hundreds of candidates for every vehicle.
    first, *others = [[F.col(f"q_{m}")[c] * F.col("c.w")[i] for c in range(len(LABELS))] for i, m in enumerate(MODELS)]
    p = F.array(*[sum(terms, start) for start, *terms in zip(first, *others)])
    scored = e.select("y", F.col("c.i").alias("cand"), argmax(p).alias("pred"))
    f1 = macro_f1_by(scored, "cand")
    best = f1.agg(F.max_by(F.struct("cand", "macro_f1"), F.struct("macro_f1", -F.col("cand"))).alias("b")).first()["b"]
    return candidates[best["cand"]], f1.filter(F.col("cand") == best["cand"])


def stacked_features(wide: DataFrame) -> Column:
    """The 15 calibrated probabilities in model then class order, as a vector."""
    return array_to_vector(F.concat(*[F.col(f"q_{m}") for m in MODELS]))


# ---- the ensemble run -------------------------------------------------------------------------------------


@dataclass
class EnsembleRun:
    temps: DataFrame          # model, temperature, nll
    calibrated: DataFrame     # vehicle_id, y, fold, q_<model>
    weights: dict
    blend_f1: float
    strategies: dict          # name -> DataFrame(vehicle_id, y, p)
    leaderboard: DataFrame    # strategy, macro_f1, champion
    champion: str
    meta_linear: object
    meta_forest: object
    out_dir: str


_RUNS: dict = {}


def ensemble_run(spark: SparkSession, base: str, as_of: str = fx.AS_OF, budget: int = 300) -> EnsembleRun:
    key = (spark.sparkContext.applicationId, tables_state(spark, base), as_of, budget)
    if key in _RUNS:
        return _RUNS[key]
    tr = training_run(spark, base, as_of)
    temps = cut(fit_temperature(tr.oof))
    cal = apply_temperature(tr.oof, temps)
    wide = cut(wide_by_model(cal, "q", keys=("vehicle_id", "y", "fold")))
    weights_list, _ = search_weights(wide, weight_candidates(budget))
    weights = dict(zip(MODELS, weights_list))
    simple = wide.select("vehicle_id", "y", blend(wide).alias("p"))
    weighted = wide.select("vehicle_id", "y", blend(wide, weights).alias("p"))
    stack_in = cut(wide.select("vehicle_id", "y", "fold", F.col("y").cast("double").alias("label"),
                               stacked_features(wide).alias("features")))
    n = stack_in.count()
    lin, fst = Linear(c=0.5), Forest(trees=100, depth=5, min_leaf=10)
    lin_oof, fst_oof = parallel([lambda: out_of_fold(stack_in, lin, 5, keep=["y"]),
                                 lambda: out_of_fold(stack_in, fst, 5, keep=["y"])], workers=2)
    meta_linear, meta_forest = parallel([lambda: lin.fit(stack_in, n), lambda: fst.fit(stack_in)], workers=2)
    strategies = {
        "simple_average": cut(simple),
        "weighted_blend": cut(weighted),
        "linear_stacking": cut(lin_oof.select("vehicle_id", "y", "p")),
        "forest_stacking": cut(fst_oof.select("vehicle_id", "y", "p")),
    }
    board = None
    for i, (name, df) in enumerate(strategies.items()):
        f = macro_f1_by(df.select(F.lit(name).alias("strategy"), "y", argmax("p").alias("pred")), "strategy") \
            .withColumn("_o", F.lit(i))
        board = f if board is None else board.unionByName(f)
    board = cut(board)
    champ = board.agg(F.max_by("strategy", F.struct("macro_f1", -F.col("_o")))).first()[0]
    leaderboard = board.select("strategy", "macro_f1", (F.col("strategy") == champ).alias("champion"), "_o") \
        .orderBy("_o").drop("_o")
    out = work_dir(spark, "ensemble_optimisation")
    summary = spark.createDataFrame([(
        champ, json.dumps(weights),
        json.dumps({r["model"]: r["temperature"] for r in temps.collect()}),
        json.dumps({r["strategy"]: r["macro_f1"] for r in leaderboard.collect()}))],
        "champion string, weights string, temperatures string, leaderboard string")
    write_json(summary, f"{out}/ensemble_config")
    blend_f1 = board.filter(F.col("strategy") == "weighted_blend").first()["macro_f1"]
    run = EnsembleRun(temps, wide, weights, blend_f1, strategies, leaderboard, champ, meta_linear, meta_forest, out)
    _RUNS[key] = run
    return run


def champion_oof(spark: SparkSession, base: str, as_of: str = fx.AS_OF) -> DataFrame:
    er = ensemble_run(spark, base, as_of)
    return er.strategies[er.champion]


# ---- registered ensemble jobs -----------------------------------------------------------------------------


def temperature_fit(spark: SparkSession, base: str) -> DataFrame:
    """Per model, the fitted temperature and the mean negative log-likelihood it reaches."""
    return ensemble_run(spark, base).temps


def temperature_scaling(spark: SparkSession, base: str) -> DataFrame:
    """Calibrated out-of-fold probabilities per vehicle and model."""
    er = ensemble_run(spark, base)
    return apply_temperature(training_run(spark, base).oof, er.temps).select("vehicle_id", "model", "q")


def blend_weight_search(spark: SparkSession, base: str) -> DataFrame:
    """Blend weights per model and the macro F1 they reach."""
    er = ensemble_run(spark, base)
    rows = [(m, float(er.weights[m]), float(er.blend_f1)) for m in MODELS]
    return spark.createDataFrame(rows, "model string, weight double, macro_f1 double")


def linear_stacking(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-fold probabilities of the multinomial logistic meta-model over the 15 stacked inputs."""
    p = ensemble_run(spark, base).strategies["linear_stacking"]
    return p.select("vehicle_id", "p", argmax("p").alias("pred"))


def forest_stacking(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-fold probabilities of the forest meta-model over the 15 stacked inputs."""
    p = ensemble_run(spark, base).strategies["forest_stacking"]
    return p.select("vehicle_id", "p", argmax("p").alias("pred"))


def champion_tournament(spark: SparkSession, base: str) -> DataFrame:
    """Leaderboard of the four strategies and the champion (stored as JSON with weights and temperatures)."""
    return ensemble_run(spark, base).leaderboard


def ensemble_optimisation(spark: SparkSession, base: str) -> DataFrame:
    """Whole ensemble step: temperatures, blend weights, leaderboard and champion, stored as JSON; returns the config."""
    er = ensemble_run(spark, base)
    return spark.read.json(f"{er.out_dir}/ensemble_config")


def meta_model_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients of the linear meta-model fitted on all vehicles, per class, source model and input class."""
    er = ensemble_run(spark, base)
    coef = er.meta_linear.coefficientMatrix.toArray()
    # A class without a vehicle has no coefficients of its own.
    rows = [(c, MODELS[j // 5], j % 5, float(coef[c][j]) if c < coef.shape[0] else 0.0) for c in range(5) for j in range(coef.shape[1])]
    return spark.createDataFrame(rows, "class_idx int, model string, input_class int, coefficient double")


def probability_blend(spark: SparkSession, base: str, weights: dict[str, float] | None = None,
                      normalise: bool = False) -> DataFrame:
    """Blend of the calibrated probabilities per vehicle, with the given weights or equal thirds."""
    wide = ensemble_run(spark, base).calibrated
    p = blend(wide, weights, normalise=normalise)
    return wide.select("vehicle_id", p.alias("p")).withColumn("pred", argmax("p"))


def _champ_pred(spark: SparkSession, base: str) -> DataFrame:
    return champion_oof(spark, base).select("vehicle_id", "y", "p", argmax("p").alias("pred"))


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-label precision, recall, F1, support of the champion's out-of-fold predictions, with summary rows."""
    return class_report(_champ_pred(spark, base))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """True label by predicted label counts of the champion's out-of-fold predictions."""
    return confusion(_champ_pred(spark, base))


def ovr_auc(spark: SparkSession, base: str) -> DataFrame:
    """One-vs-rest AUC per class and the macro mean, on the champion's out-of-fold probabilities."""
    return auc_ovr(_champ_pred(spark, base))


def roc_curve_points(spark: SparkSession, base: str) -> DataFrame:
    """ROC points per class at each distinct score of the champion's out-of-fold probabilities."""
    return roc_points(_champ_pred(spark, base))


# ---- scoring all vehicles ---------------------------------------------------------------------------------


def champion_probabilities(spark: SparkSession, base: str, as_of: str = fx.AS_OF) -> DataFrame:
    """Final class probabilities for every vehicle from the full-data models and the champion strategy."""
    tr, er = training_run(spark, base, as_of), ensemble_run(spark, base, as_of)
    registered = tr.matrix.join(read_table(spark, base, "vehicles", ["vehicle_id"]), "vehicle_id", "left_semi")
    parts = [predict(tr.estimators[m], tr.models[m], registered, ["vehicle_id"]).withColumn("model", F.lit(m)) for m in MODELS]
    meta = er.meta_forest if er.champion == "forest_stacking" else er.meta_linear
    return by_champion(parts, er.temps, er.weights, er.champion, meta)


def by_champion(parts: list[DataFrame], temps: DataFrame, weights: dict, champion: str, meta) -> DataFrame:
    """Calibrated probabilities of the three models, combined by the champion strategy."""
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2])
    wide = wide_by_model(apply_temperature(allp, temps), "q")
    if champion == "simple_average":
        return wide.select("vehicle_id", blend(wide).alias("p"))
    if champion == "weighted_blend":
        return wide.select("vehicle_id", blend(wide, weights).alias("p"))
    x = wide.select("vehicle_id", stacked_features(wide).alias("features"))
    return meta.transform(x).select("vehicle_id", class_probabilities().alias("p"))


def fuse(a: DataFrame, b: DataFrame, weight: float = TEMPORAL_WEIGHT) -> DataFrame:
    """``(1 - w) * a + w * b`` by vehicle key where ``b`` exists, else ``a``."""
    j = a.join(b.select("vehicle_id", F.col("p").alias("_b")), "vehicle_id", "left")
    mix = F.zip_with("p", "_b", lambda x, y: (1.0 - weight) * x + weight * y)
    return j.select("vehicle_id", F.when(F.col("_b").isNotNull(), mix).otherwise(F.col("p")).alias("p"),
                    F.col("_b").isNotNull().alias("fused"))


def score_rows(p: DataFrame, u: DataFrame | None, anchors: DataFrame) -> DataFrame:
    """Health score (probability-weighted anchors), predicted class and uncertainty-damped confidence."""
    # Five anchors, one per class: a bounded result that enters the plan as a literal array.
    anchor_arr = F.array(*[F.lit(float(r["anchor"])) for r in anchors.orderBy("class_idx").collect()])
    j = p if u is None else p.join(u, "vehicle_id", "left")
    uu = F.coalesce(F.col("uncertainty"), F.lit(0.0)) if u is not None else F.lit(0.0)
    score = F.aggregate(F.zip_with("p", anchor_arr, lambda x, y: x * y), F.lit(0.0), lambda s, z: s + z)
    pred = argmax("p")
    conf = F.array_max("p") * 100.0 * (F.lit(1.0) - clip(2.0 * uu, 0.0, 0.2))
    return j.select("vehicle_id", F.round(clip(score, 0.0, 100.0), 2).alias("overall_health_score"),
                    pred.alias("pred_idx"), decode(pred, LABELS).alias("vehicle_status"),
                    F.round(conf, 2).alias("confidence_level"), "p")


def health_score_and_confidence(spark: SparkSession, base: str, as_of: str = fx.AS_OF) -> DataFrame:
    """0-100 health score, predicted class and confidence per vehicle from the champion's probabilities."""
    from fleetpulse.plans.modeling import bootstrap_uncertainty
    p = champion_probabilities(spark, base, as_of)
    u = bootstrap_uncertainty(spark, base, as_of)
    anchors = class_anchors_of(spark, labelled_records(spark, base, as_of))
    return score_rows(p, u, anchors).drop("p")


def temporal_fusion(spark: SparkSession, base: str, as_of: str = fx.AS_OF) -> DataFrame:
    """Champion probabilities blended with the temporal channel at weight 0.15 where a temporal row exists."""
    from fleetpulse.plans.temporal import temporal_probabilities
    return fuse(champion_probabilities(spark, base, as_of), temporal_probabilities(spark, base, as_of))


def daily_health_scoring(spark: SparkSession, base: str, as_of: str = fx.AS_OF, out_dir: str | None = None) -> DataFrame:
    """Score every vehicle for ``as_of`` and replace that date's rows in the daily health table."""
    from fleetpulse.plans.modeling import bootstrap_uncertainty
    from fleetpulse.plans.profile import risk_evidence_of, vehicle_stats_filled
    from fleetpulse.plans.temporal import temporal_probabilities
    from fleetpulse.functions.columns import map_values
    lab = labelled_records(spark, base, as_of)
    p = fuse(champion_probabilities(spark, base, as_of), temporal_probabilities(spark, base, as_of)).drop("fused")
    s = score_rows(p, bootstrap_uncertainty(spark, base, as_of), class_anchors_of(spark, lab))
    ev = risk_evidence_of(vehicle_stats_filled(spark, base), vehicle_labels_of(lab))
    st = F.col("vehicle_status")
    rows = s.join(ev, "vehicle_id", "left").select(
        "vehicle_id", F.to_date(F.lit(as_of)).alias("assessment_date"), "overall_health_score",
        map_values(st, STATUS_OF).alias("health_status"),
        *[F.lit(None).cast("double").alias(c) for c in ("engine_health_score", "transmission_health_score",
                                                         "brake_system_score", "electrical_system_score")],
        F.lit(None).cast("int").alias("predicted_days_to_service"), F.lit(None).cast("date").alias("predicted_service_date"),
        "confidence_level", map_values(st, RISK_OF).alias("risk_category"),
        map_values(st, ACTION_OF).alias("recommended_action"),
        F.coalesce("risk_evidence", F.lit("No telemetry.")).alias("risk_evidence"),
        F.lit("fleetpulse-1").alias("model_version"))
    out = out_dir or work_dir(spark, "daily_health_scoring")
    write_daily(rows, f"{out}/health_scores", "assessment_date")
    return spark.read.parquet(f"{out}/health_scores").filter(F.col("assessment_date") == F.to_date(F.lit(as_of)))

