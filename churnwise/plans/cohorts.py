"""Cohort retention reports over the application store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import cohorts
from churnwise.plans.common import Tables
from churnwise.session import scratch_dir
from churnwise.sources.store import TableStore


def run_cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per signup month (UTC 'YYYY-MM'), including accounts without events."""
    return cohorts.cohort_sizes(Tables(spark, data_dir).accounts)


def run_post_signup_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's signup month and every week since signup in which it had an event."""
    t = Tables(spark, data_dir)
    return cohorts.post_signup_activity(t.accounts, t.app_events)


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention (weeks 0-12) per signup-month cohort, rounded exactly to one decimal."""
    t = Tables(spark, data_dir)
    return cohorts.cohort_retention(t.accounts, t.app_events)


def run_cohort_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort's retention as a week-ordered list of (week, retention_pct)."""
    return cohorts.cohort_curves(run_cohort_retention(spark, data_dir))


def run_cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention pivoted for charts: one row per week, one column per cohort."""
    # The matrix reads retention three times: for its columns, its last week and its values.
    store = TableStore(spark, scratch_dir(spark, "retention"))
    store.commit({"cohort_retention": run_cohort_retention(spark, data_dir)})
    return cohorts.cohort_matrix(store.read("cohort_retention"))
