"""Physical plans of the hot paths: no row-at-a-time Python, hash aggregation, pushed cutoffs."""

import os

import pytest

from churnwise.operators import cohorts as CO
from churnwise.operators import features as FT
from churnwise.operators import trees as TR
from churnwise.plans import reports as R
from churnwise.plans.common import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.01"))


NOW = "2025-04-30 00:00:00"


def test_live_features_hash_aggregates_and_pushes_the_cutoff(tables):
    plan = _plan(FT.live_features(tables.app_events, tables.accounts, NOW))
    assert "SortAggregate" not in plan
    assert "BatchEvalPython" not in plan
    assert "GreaterThanOrEqual(occurred_at" in plan


def test_training_features_hash_aggregates(tables):
    plan = _plan(FT.training_features(tables.listen_log, NOW))
    assert "SortAggregate" not in plan and "BatchEvalPython" not in plan


def test_cohort_retention_joins_after_reducing_to_hours(tables):
    plan = _plan(CO.cohort_retention(tables.accounts, tables.app_events))
    assert "SortAggregate" not in plan and "BatchEvalPython" not in plan
    # The events side of the accounts join is the (user, hour) aggregate, not raw events.
    assert "partial_min(unix_micros(occurred_at" in plan


def test_scoring_and_shap_are_arrow_batched(tables):
    model = TR.load_model(tables.store("model_nodes"), tables.store("model_features"))
    feats = FT.live_features(tables.app_events, tables.accounts, NOW)
    scored = _plan(TR.score_features(feats, model))
    assert "ArrowEvalPython" in scored and "BatchEvalPython" not in scored
    attributed = _plan(feats.select("user_id", TR.shap_column(model, feats)))
    assert "ArrowEvalPython" in attributed and "BatchEvalPython" not in attributed


def test_point_in_time_cut_reaches_the_scan(tables):
    plan = _plan(FT.training_features(tables.listen_log, "2025-04-01 00:00:00", point_in_time=True))
    assert "LessThanOrEqual(ts" in plan


def test_indicator_report_reads_the_raw_log_for_the_summary_alone(tables):
    plan = _plan(R.indicator_report(tables).drop("generated_at"))
    assert 0 < plan.count("listen_log.parquet") <= 8
