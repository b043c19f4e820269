"""Offline training: features, split, scaler, weights, boosted trees, early stopping, evaluation, save.

Fitted trees are stored in the node-table layout the scorer reads (log-odds leaves, the
``x <= threshold`` rule, covers), so scoring, attribution and early stopping share one code
path with the frozen model.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import scores as S
from churnwise.operators import training as TRN
from churnwise.operators import trees as TR
from churnwise.operators.boosting import Booster, Boosting, node_table
from churnwise.operators.cleaning import clean_event_log
from churnwise.operators.features import FEATURE_NAMES, complete_rows, training_features
from churnwise.operators.snapshots import churn_signals, churn_snapshots, training_serving_skew
from churnwise.operators.tuning import FOLDS, Race, with_folds
from churnwise.plans.common import Tables
from churnwise.plans.scoring import rescore_all
from churnwise.session import scratch_dir
from churnwise.sources.model_store import load_saved_model, save_model
from churnwise.sources.store import TableStore

log = logging.getLogger(__name__)
T = TypeVar("T")

TRAINED_VERSION = "trained"
#: The version under which a retrained model goes into service.
NEXT_VERSION = "1.1"
#: The settings that tuning compares.
SETTINGS = tuple(Boosting(depth=depth, rate=rate) for depth in (3, 6) for rate in (0.1, 0.3))


def feature_table(spark: SparkSession, scaler: dict, version: str = TRAINED_VERSION) -> DataFrame:
    """The feature order and scaler that belong to a fitted model; its base margin is 0."""
    return spark.createDataFrame(
        [(version, i, n, float(scaler[n][0]), float(scaler[n][1]), 0.0) for i, n in enumerate(FEATURE_NAMES)],
        "model_version string, feature_index int, feature_name string, mean double, scale double, base_margin double",
    )


def side_by_side(spark: SparkSession, steps: list[Callable[[], T]]) -> list[T]:
    """The results of ``steps``, run at the same time: their many small Spark jobs leave most cores free."""
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def boost(rows: DataFrame, test: DataFrame, scaler: dict, params: Boosting = Boosting(), patience: int = TRN.PATIENCE,
          version: str = TRAINED_VERSION, label: str = "churn", key: str = "userId", beside: tuple[Booster, ...] = ()):
    """(nodes, features, scan): boosting that goes on until ``patience`` rounds bring no better test AUC.

    ``rows`` are scaled and weighted training rows, ``test`` unscaled ones. Every ``patience``
    rounds the AUCs of the new rounds are looked at; the same fit then goes on. The fits
    ``beside`` it grow by as many rounds at the same time.
    """
    booster, feats = Booster(rows, FEATURE_NAMES, label, key, params), feature_table(rows.sparkSession, scaler, version)
    # Every look at the AUC reads these rows; without keeping them, each would split the table anew.
    test, aucs = test.select(key, F.col(label).alias("churn"), *FEATURE_NAMES).persist(), []
    while True:
        done = len(booster.trees)
        more = min(patience, params.rounds - done)
        side_by_side(rows.sparkSession, [partial(b.grow, more) for b in (booster, *beside)])
        nodes = booster.nodes(version)
        aucs += round_aucs(TR.load_model(nodes, feats, version), test, key, done)
        evaluated, best = TRN.pick_best_round(aucs, patience)
        if evaluated[-1][0] - best >= patience or len(booster.trees) >= params.rounds:
            test.unpersist()
            return nodes, feats, scan_table(rows.sparkSession, evaluated, best)


def round_margins(model: TR.TreeModel, features: DataFrame, key: str, since: int = 0) -> DataFrame:
    """(key, churn, round, margin): margin after the first k trees, for every k above ``since``.

    The margins of a row are summed where its trees are scored, so nothing is shuffled.
    """
    margins = F.slice(TR.running_margins(model, TR.scaled_columns(model, features)), since + 1, len(model.trees))
    exploded = features.select(key, "churn", F.posexplode(margins).alias("round", "margin"))
    return exploded.select(key, "churn", (F.col("round") + since + 1).alias("round"), "margin")


def round_aucs(model: TR.TreeModel, features: DataFrame, key: str, since: int = 0) -> list[tuple[int, float | None]]:
    """(round, AUC) of each tree prefix longer than ``since``, from one distributed job."""
    return [(int(r["round"]), r["auc"]) for r in TRN.roc_auc(round_margins(model, features, key, since), score="margin", keys=["round"]).collect()]


def scan_table(spark: SparkSession, evaluated: list[tuple[int, float | None]], best: int) -> DataFrame:
    return spark.createDataFrame([(k, a, k == best) for k, a in evaluated], "round int, auc double, is_best boolean")


def early_stopping(model: TR.TreeModel, features: DataFrame, key: str = "userId", patience: int = TRN.PATIENCE) -> DataFrame:
    """(round, auc, is_best): validation AUC of each tree prefix, scanned with the given patience.

    The scan over at most one number per round runs on the driver.
    """
    return scan_table(features.sparkSession, *TRN.pick_best_round(round_aucs(model, features, key), patience))


def truncate_model(nodes: DataFrame, rounds: int) -> DataFrame:
    """Keep the first ``rounds`` trees of a node table."""
    return nodes.where(F.col("tree_id") < rounds)


@dataclass
class TrainingResult:
    summary: DataFrame
    probabilities: DataFrame
    importance: DataFrame
    rounds: DataFrame
    model_dir: str


def train_churn_model(t: Tables, params: Boosting = Boosting(), store: TableStore | None = None,
                      model_dir: str | None = None, version: str = TRAINED_VERSION) -> TrainingResult:
    """Clean, build and persist features, split, scale, weight, fit, pick the best round, evaluate and save."""
    spark = t.spark
    store = store or TableStore(spark, scratch_dir(spark, "training"))
    clean = clean_event_log(t.delivered_log)
    store.commit({"training_features": training_features(clean)})
    feats = store.read("training_features")
    split = TRN.stratified_split(feats)
    scaled, scaler = TRN.standardize(split)
    weights = TRN.class_weights(split).first()
    weighted = TRN.with_weights(scaled, weights["pos_weight"])
    store.commit({"training_matrix": weighted})
    weighted = store.read("training_matrix")
    # The node table is in scaled units; score the unscaled features through its scaler.
    nodes, model_feats, rounds = boost(weighted.where(F.col("split") == "train"), split.where(F.col("split") == "test"), scaler, params, version=version)
    best = rounds.where("is_best").first()["round"]
    kept_nodes = truncate_model(nodes, best)
    model_dir = model_dir or scratch_dir(spark, "model")
    save_model(spark, kept_nodes, model_feats, model_dir, version)
    model = TR.load_model(kept_nodes, model_feats, version)
    x = TR.scaled_columns(model, split)
    probs = split.select("userId", "split", "churn", TR.probability(TR.margin_column(model, x)).alias("probability"))
    test = probs.where(F.col("split") == "test")
    auc = TRN.roc_auc(test).first()["auc"]
    metrics = TRN.classification_metrics(test).first()
    if auc is None or auc < TRN.AUC_TARGET:
        log.warning("test ROC AUC %s is below the %.2f target; the model is saved anyway", auc, TRN.AUC_TARGET)
    test_feats = split.where(F.col("split") == "test")
    importance = TR.global_importance(TR.shap_attributions(test_feats, model, key="userId"), model, n=len(FEATURE_NAMES))
    counts = split.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
        F.round(F.avg("churn"), 4).alias("churn_rate"),
    )
    summary = counts.select(
        "*",
        F.lit(auc).cast("double").alias("roc_auc"),
        F.lit(float(metrics["precision"])).alias("precision"),
        F.lit(float(metrics["recall"])).alias("recall"),
        F.lit(float(metrics["f1"])).alias("f1"),
        F.lit(int(best)).alias("best_round"),
        F.lit(bool(auc is not None and auc >= TRN.AUC_TARGET)).alias("passed"),
    )
    store.commit({"training_importance": importance})
    return TrainingResult(summary, probs.select("userId", "split", "probability"), store.read("training_importance"), rounds, model_dir)


def fit_on_history(rows: DataFrame, key: str, label: str, params: Boosting = Boosting()) -> TR.TreeModel:
    """A model fitted to all ``rows``; they alone decide its scaler, weights and number of rounds.

    A fifth of the rows is held back to find the number of rounds. The model itself learns from all
    rows; it grows at the same time and keeps that number of trees.
    """
    split = TRN.stratified_split(rows, key, label)
    scaled, scaler = TRN.standardize(split)
    weight = lambda part: TRN.class_weights(part, label).first()["pos_weight"]
    weighted = TRN.with_weights(scaled, weight(split), label).where(F.col("split") == "train")
    everyone = rows.withColumn("split", F.lit("train"))
    whole, whole_scaler = TRN.standardize(everyone)
    booster = Booster(TRN.with_weights(whole, weight(everyone), label), FEATURE_NAMES, label, key, params)
    scan = boost(weighted, split.where(F.col("split") == "test"), scaler, params, label=label, key=key, beside=(booster,))[2]
    nodes = truncate_model(booster.nodes(TRAINED_VERSION), scan.where("is_best").first()["round"])
    return TR.load_model(nodes, feature_table(rows.sparkSession, whole_scaler), TRAINED_VERSION)


def churn_backtest(snapshots: DataFrame, params: Boosting = Boosting()) -> DataFrame:
    """(cutoff, n_train, churned_train, n_test, churned_test, roc_auc) for every cutoff but the first.

    Each is predicted by a model fitted to the snapshots at earlier cutoffs. The AUC is null
    where the training or the test rows are all alike in their label.
    """
    label, key = "churn_next_30d", "row_id"
    rows = snapshots.withColumn(key, F.concat_ws("@", F.unix_micros("cutoff"), "userId"))
    sizes = sorted(rows.groupBy("cutoff").agg(F.count("*").alias("n"), F.sum(label).alias("churned")).collect(), key=lambda r: r["cutoff"])

    def predicted(i: int) -> tuple:
        test, n, churned, auc = sizes[i], sum(r["n"] for r in sizes[:i]), sum(r["churned"] for r in sizes[:i]), None
        if 0 < churned < n and 0 < test["churned"] < test["n"]:
            model = fit_on_history(rows.where(F.col("cutoff") < test["cutoff"]), key, label, params)
            later = rows.where(F.col("cutoff") == test["cutoff"])
            chance = TR.probability(TR.margin_column(model, TR.scaled_columns(model, later)))
            auc = TRN.roc_auc(later.select(label, chance.alias("probability")), label).first()["auc"]
        return test["cutoff"], n, churned, test["n"], test["churned"], auc

    out = side_by_side(rows.sparkSession, [partial(predicted, i) for i in range(1, len(sizes))])
    return rows.sparkSession.createDataFrame(out, "cutoff timestamp, n_train long, churned_train long, n_test long, churned_test long, roc_auc double")


def tune_churn_model(features: DataFrame, settings: tuple[Boosting, ...] = SETTINGS, patience: int = TRN.PATIENCE,
                     model_dir: str | None = None, version: str = TRAINED_VERSION) -> DataFrame:
    """(max_depth, learning_rate, fold, users, churned, roc_auc, chosen): quality of every setting on every fold.

    The setting with the highest mean AUC is chosen, of equals the smallest trees, then the
    lowest rate. Its model of all users is saved in ``model_dir`` with feature order and scaler;
    none is saved where all users are alike in their label. ``features`` should be a stored table.
    """
    spark = features.sparkSession
    store = TableStore(spark, scratch_dir(spark, "folds"))
    store.commit({"training_folds": with_folds(features)})
    rows = store.read("training_folds")
    race = Race(rows, FEATURE_NAMES, list(settings))
    race.run(patience)
    quality = race.quality()

    def rank(setting: Boosting) -> tuple:
        known = [auc for s, _, auc in quality if s == setting and auc is not None]
        return (-math.fsum(known) / len(known) if known else 0.0, setting.depth, setting.rate)

    best = min(settings, key=rank)
    if race.learnable(0):
        scaler = TRN.fit_scaler(rows.withColumn("split", F.lit("train")))
        cuts = [[(c - scaler[n][0]) / scaler[n][1] for c in own] for n, own in zip(FEATURE_NAMES, race.cuts[0])]
        save_model(spark, node_table(spark, race.model(best), cuts, version), feature_table(spark, scaler, version), model_dir or scratch_dir(spark, "model"), version)
    sizes = {f: race.sizes.get(f, (0, 0)) for f in range(1, FOLDS + 1)}
    return spark.createDataFrame(
        [(s.depth, s.rate, fold, *sizes[fold], auc, s == best) for s, fold, auc in quality],
        "max_depth int, learning_rate double, fold int, users long, churned long, roc_auc double, chosen boolean",
    )


def retrain_and_rescore(t: Tables, now=None, version: str = NEXT_VERSION, store: TableStore | None = None,
                        params: Boosting = Boosting()):
    """Train, save the model under ``version``, reload it and run the nightly rescore with it.

    The store gets the run, its summary and the verdicts on its tier mix (``rescore_tier_check``).
    """
    store = store or TableStore(t.spark, scratch_dir(t.spark, "store"))
    trained = train_churn_model(t, params, store, version=version)
    result = rescore_all(t, now, store, model=load_saved_model(t.spark, trained.model_dir, version))
    store.commit({"rescore_tier_check": S.tier_band_check(S.tier_counts(result.rows))})
    return result


# ------------------------------------------------------------- runners --

def _features(t: Tables) -> DataFrame:
    from churnwise.plans.reports import training_table

    return training_table(t)


def run_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded, class-preserving 80/20 split of the training users."""
    return TRN.stratified_split(_features(Tables(spark, data_dir))).select("userId", "split")


def run_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features scaled with train-only means and population deviations."""
    scaled, _ = TRN.standardize(TRN.stratified_split(_features(Tables(spark, data_dir))))
    return scaled.select("userId", "split", *FEATURE_NAMES)


def run_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train positives, negatives and the churned-class weight."""
    return TRN.class_weights(TRN.stratified_split(_features(Tables(spark, data_dir))))


def _frozen_probabilities(t: Tables) -> DataFrame:
    model = TR.load_model(t.store("model_nodes"), t.store("model_features"))
    feats = _features(t)
    x = TR.scaled_columns(model, feats)
    return feats.select("userId", "churn", TR.probability(TR.margin_column(model, x)).alias("probability"))


def run_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the frozen model on the training matrix, with the 0.82 pass flag."""
    return TRN.auc_check(TRN.roc_auc(_frozen_probabilities(Tables(spark, data_dir))))


def run_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix, precision, recall and F1 of the frozen model at probability > 0.5."""
    return TRN.classification_metrics(_frozen_probabilities(Tables(spark, data_dir)))


def run_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC of every prefix of the frozen model's trees and the round kept by patience."""
    t = Tables(spark, data_dir)
    model = TR.load_model(t.store("model_nodes"), t.store("model_features"))
    return early_stopping(model, _features(t))


def run_train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a boosted-tree model and return every user's split and churn probability."""
    return train_churn_model(Tables(spark, data_dir)).probabilities


def run_train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full offline training run; returns counts, churn rate, test metrics and the best round."""
    return train_churn_model(Tables(spark, data_dir)).summary


def stored_snapshots(t: Tables) -> DataFrame:
    """The snapshots of past users, written as a table for training and read back."""
    store = TableStore(t.spark, scratch_dir(t.spark, "snapshots"))
    store.commit({"churn_snapshots": churn_snapshots(t.delivered_log)})
    return store.read("churn_snapshots")


def run_churn_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of every current user 90, 60 and 30 days before the log ends, and whether they cancelled in the 30 days after."""
    return stored_snapshots(Tables(spark, data_dir))


def run_discover_churn_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages, and pairs of pages in one session, that users visit before they cancel."""
    t = Tables(spark, data_dir)
    return churn_signals(t.listen_log, stored_snapshots(t))


def run_churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well models trained on earlier snapshots predict who cancels after a later one."""
    return churn_backtest(stored_snapshots(Tables(spark, data_dir)))


def run_tune_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated quality of tree depths and learning rates; the best setting's model is saved."""
    return tune_churn_model(_features(Tables(spark, data_dir)))


def run_retrain_and_rescore(spark: SparkSession, data_dir: str, now=None, version: str = NEXT_VERSION) -> DataFrame:
    """Put a newly trained model into service; returns the accounts it scored."""
    return retrain_and_rescore(Tables(spark, data_dir), now, version).rows


def run_training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far served features differ from trained ones for the same users, per feature."""
    t = Tables(spark, data_dir)
    obs = F.timestamp_micros(F.lit(complete_rows(t.listen_log).agg(F.unix_micros(F.max("ts"))).first()[0]))
    return training_serving_skew(t.delivered_log, _features(t), obs)
