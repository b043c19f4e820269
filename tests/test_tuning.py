import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import training as TRN
from churnwise.operators import trees as TR
from churnwise.operators import tuning
from churnwise.operators.boosting import Booster, Boosting
from churnwise.operators.features import FEATURE_NAMES
from churnwise.operators.tuning import Race, with_folds
from churnwise.plans.training import tune_churn_model
from churnwise.sources.model_store import load_saved_model


def users(spark, n, seed=0, label=None):
    """Made-up users whose label depends on two features."""
    rng = np.random.default_rng(seed)
    x = np.round(rng.normal(size=(n, len(FEATURE_NAMES))), 1)
    y = (x[:, 0] + (x[:, 3] > 0.5) + rng.normal(size=n) > 1).astype(int) if label is None else np.full(n, label)
    rows = [(f"u{i}", *map(float, r), int(c)) for i, (r, c) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, ["userId", *FEATURE_NAMES, "churn"]).withColumn("churn", F.col("churn").cast("int"))


def test_folds_share_each_class_evenly(spark):
    data = users(spark, 203)
    rows = with_folds(data).collect()
    for label in (0, 1):
        own = [r for r in rows if r.churn == label]
        sizes = [sum(r.fold == f for r in own) for f in range(1, 6)]
        assert sizes == [len(own) // 5 + (f <= len(own) % 5) for f in range(1, 6)]
        assert abs(sum(r.held for r in own) - len(own) / 5) <= 1
    again = with_folds(data.repartition(7).orderBy("churn")).collect()
    assert {(r.userId, r.fold, r.held) for r in rows} == {(r.userId, r.fold, r.held) for r in again}


def test_models_equal_single_fits(spark, monkeypatch):
    monkeypatch.setattr(tuning, "BLOCK_ROWS", 60)
    settings = [Boosting(row_share=1.1, feature_share=0.9, depth=d, rate=r, rounds=4) for d, r in ((2, 0.1), (3, 0.3))]
    rows = with_folds(users(spark, 220, 2)).cache()
    race = Race(rows, FEATURE_NAMES, settings)
    race.run(patience=2)
    for fit in race.fits[::2]:
        if fit.fold not in (0, 3):
            continue
        learned = TRN.with_weights(rows.where(F.col("fold") != fit.fold), fit.weight)
        assert fit.weight == learned.where("churn = 0").count() / learned.where("churn = 1").count()
        single = Booster(learned, FEATURE_NAMES, params=fit.params)
        single.grow(len(fit.trees))
        assert 1 <= len(fit.trees) <= 4 and single.cuts == race.cuts[fit.fold]
        for a, b in zip(fit.trees, single.trees):
            assert (a.feature, a.split, a.left, a.right) == (b.feature, b.split, b.left, b.right)
            assert a.value == pytest.approx(b.value)


def test_quality_and_saved_model(spark, tmp_path):
    data = users(spark, 200, 4)
    settings = (Boosting(depth=2, rounds=6), Boosting(depth=1, rate=0.3, rounds=6))
    out = tune_churn_model(data, settings, patience=3, model_dir=str(tmp_path / "model"), version="t")
    rows = out.collect()
    assert len(rows) == 10 and sum(r.users for r in rows) == 400
    mean = {d: np.mean([r.roc_auc for r in rows if r.max_depth == d]) for d in (1, 2)}
    assert {r.max_depth for r in rows if r.chosen} == {1 if mean[1] >= mean[2] else 2}
    assert min(mean.values()) > 0.6
    model = load_saved_model(spark, str(tmp_path / "model"), "t")
    scored = data.select("churn", TR.probability(TR.margin_column(model, TR.scaled_columns(model, data))).alias("probability"))
    assert TRN.roc_auc(scored).first().auc > max(mean.values())


def test_classes_that_lack_rows(spark):
    settings = (Boosting(depth=1, rounds=2), Boosting(depth=1, rate=0.3, rounds=2))
    rows = tune_churn_model(users(spark, 12, label=0), settings, patience=1).collect()
    assert len(rows) == 10 and all(r.roc_auc is None for r in rows)
    assert {r.learning_rate for r in rows if r.chosen} == {0.1}
    few = users(spark, 12, label=0).withColumn("churn", (F.col("userId") == "u3").cast("int"))
    assert all(r.roc_auc is None for r in tune_churn_model(few, settings, patience=1).collect())


def test_margins_are_written_once_for_several_rounds(spark, monkeypatch):
    written, scratch = [], tuning.scratch_dir
    monkeypatch.setattr(tuning, "scratch_dir", lambda *a: written.append(a) or scratch(*a))
    race = Race(with_folds(users(spark, 120, 6)), FEATURE_NAMES, [Boosting(depth=1, rounds=3)])
    race.run(patience=3)
    assert len(written) == 2 and all(1 <= len(f.trees) <= 3 for f in race.fits[::2])
