"""Reports on what followed scores and interventions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.functions.time import as_timestamp
from churnwise.operators import outcomes as O
from churnwise.operators.trees import MODEL_VERSION
from churnwise.plans.common import Tables
from churnwise.plans.scoring import rescore_all


def run_weekly_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with any store event, per UTC week and plan."""
    t = Tables(spark, data_dir)
    return O.weekly_active_accounts(t.accounts, t.app_events)


def run_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and observed churn per decile of each model version's scores."""
    t = Tables(spark, data_dir)
    return O.score_calibration(t.risk_scores, t.store("cancellations"))


def run_risk_threshold_crossings(spark: SparkSession, data_dir: str, threshold: int = O.DEFAULT_THRESHOLD) -> DataFrame:
    """Every time a paying account's score rose to the threshold."""
    t = Tables(spark, data_dir)
    return O.risk_threshold_crossings(t.accounts, t.risk_scores, threshold)


def run_intervention_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score changes and cancellations that followed each kind of customer-success action."""
    t = Tables(spark, data_dir)
    return O.intervention_outcomes(t.store("csm_feedback"), t.risk_scores, t.store("cancellations"))


def run_recalibrate_scores(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """A churn probability for every account of the nightly run, from what followed earlier scores."""
    t = Tables(spark, data_dir)
    return O.recalibrate(rescore_all(t, now).rows, t.risk_scores, t.store("cancellations"), MODEL_VERSION)


def run_account_survival(spark: SparkSession, data_dir: str, until="2025-08-01 00:00:00") -> DataFrame:
    """How long accounts of each plan stay, allowing for those that have not cancelled by ``until``."""
    t = Tables(spark, data_dir)
    return O.account_survival(t.accounts, t.store("cancellations"), as_timestamp(until))
