"""Each query against its DuckDB reference SQL on the sf0.01 tables."""

import pytest

from churnwise.operators import cleaning, cohorts, events, features, profiling, scores, trees
from churnwise.operators import ingest as ingest_ops
from churnwise.operators import training as training_ops
from churnwise.operators import merging, outcomes
from churnwise.plans import outcomes as outcome_jobs
from churnwise.plans import cohorts as cohort_jobs
from churnwise.plans import ingest, reports, scoring, training
from tests.compare import assert_same_rows

CASES = [
    ("cohort_sizes", cohort_jobs.run_cohort_sizes, cohorts.COHORT_SIZES_SQL),
    ("post_signup_activity", cohort_jobs.run_post_signup_activity, cohorts.POST_SIGNUP_ACTIVITY_SQL),
    ("cohort_retention", cohort_jobs.run_cohort_retention, cohorts.COHORT_RETENTION_SQL),
    ("label_churn", ingest.run_label_churn, cleaning.LABEL_CHURN_SQL),
    ("cleaning_audit", ingest.run_cleaning_audit, cleaning.CLEANING_AUDIT_SQL),
    ("dataset_summary", ingest.run_dataset_summary, cleaning.DATASET_SUMMARY_SQL),
    ("training_features", reports.run_training_features, features.TRAINING_FEATURES_SQL),
    ("live_event_counts", reports.run_live_event_counts, features.LIVE_EVENT_COUNTS_SQL),
    ("span_per_event", reports.run_span_per_event, features.SPAN_PER_EVENT_SQL),
    ("gap_sessions", reports.run_gap_sessions, features.GAP_SESSIONS_SQL),
    ("plan_flag", reports.run_plan_flag, features.PLAN_FLAG_SQL),
    ("live_features", scoring.run_live_features, features.LIVE_FEATURES_SQL),
    ("score_features", scoring.run_score_features, trees.score_features_sql(features.LIVE_FEATURES_SQL)),
    ("tier_counts", scoring.run_tier_counts, trees.tier_counts_sql(features.LIVE_FEATURES_SQL)),
    ("risk_tier", reports.run_risk_tier, scores.RISK_TIER_SQL),
    ("at_risk_users", reports.run_at_risk_users, scores.AT_RISK_USERS_SQL),
    ("critical_users", reports.run_critical_users, scores.CRITICAL_USERS_SQL),
    ("latest_scores", reports.run_latest_scores, scores.LATEST_SCORES_SQL),
    ("at_risk_latest_users", reports.run_at_risk_latest_users, scores.AT_RISK_LATEST_USERS_SQL),
    ("resolve_score_requests", reports.run_resolve_score_requests, scores.RESOLVE_SCORE_REQUESTS_SQL),
    ("validate_tables", reports.run_validate_tables, scores.VALIDATE_TABLES_SQL),
    ("rule_explanation", scoring.run_rule_explanation, scores.RULE_EXPLANATION_SQL),
    ("drop_anonymous", ingest.run_drop_anonymous, cleaning.DROP_ANONYMOUS_SQL),
    ("parse_epoch_ms", ingest.run_parse_epoch_ms, cleaning.PARSE_EPOCH_MS_SQL),
    ("drop_incomplete", ingest.run_drop_incomplete, cleaning.DROP_INCOMPLETE_SQL),
    ("fill_defaults", ingest.run_fill_defaults, cleaning.FILL_DEFAULTS_SQL),
    ("map_page_events", ingest.run_map_page_events, ingest_ops.MAP_PAGE_EVENTS_SQL),
    ("reanchor_timestamps", ingest.run_reanchor_timestamps, ingest_ops.reanchor_timestamps_sql(ingest.DEFAULT_NOW_MS)),
    ("user_event_history", reports.run_user_event_history, events.USER_EVENT_HISTORY_SQL),
    ("user_context", reports.run_user_context, events.USER_CONTEXT_SQL),
    ("mean_difference", reports.run_mean_difference, profiling.MEAN_DIFFERENCE_SQL),
    ("feature_correlation", reports.run_feature_correlation, profiling.FEATURE_CORRELATION_SQL),
    ("feature_statistics", reports.run_feature_statistics, profiling.FEATURE_STATISTICS_SQL),
    ("churn_by_percentile", reports.run_churn_by_percentile, profiling.CHURN_BY_PERCENTILE_SQL),
    ("risk_multiplier", reports.run_risk_multiplier, profiling.RISK_MULTIPLIER_SQL),
    ("tier_transitions", reports.run_tier_transitions, scores.TIER_TRANSITIONS_SQL),
    ("score_drift", reports.run_score_drift, scores.SCORE_DRIFT_SQL),
    ("churn_by_signup_month", ingest.run_churn_by_signup_month, cleaning.CHURN_BY_SIGNUP_MONTH_SQL),
    ("point_in_time_training_features", reports.run_point_in_time_training_features,
     features.training_features_sql(reports.POINT_IN_TIME_OBS_MS)),
    ("gain_importance", scoring.run_gain_importance, trees.GAIN_IMPORTANCE_SQL),
    ("tier_band_check", scoring.run_tier_band_check, trees.tier_band_check_sql(features.LIVE_FEATURES_SQL)),
    ("top_indicators", reports.run_top_indicators, profiling.TOP_INDICATORS_SQL),
    ("roc_auc", training.run_roc_auc, trees.roc_auc_sql(features.TRAINING_FEATURES_SQL)),
    ("classification_metrics", training.run_classification_metrics,
     trees.classification_metrics_sql(features.TRAINING_FEATURES_SQL)),
    ("early_stopping", training.run_early_stopping, trees.early_stopping_sql(features.TRAINING_FEATURES_SQL)),
    ("cohort_curves", cohort_jobs.run_cohort_curves, cohorts.COHORT_CURVES_SQL),
    ("weekly_active_accounts", outcome_jobs.run_weekly_active_accounts, outcomes.WEEKLY_ACTIVE_ACCOUNTS_SQL),
    ("score_calibration", outcome_jobs.run_score_calibration, outcomes.SCORE_CALIBRATION_SQL),
    ("risk_threshold_crossings", outcome_jobs.run_risk_threshold_crossings, outcomes.RISK_THRESHOLD_CROSSINGS_SQL),
    ("intervention_outcomes", outcome_jobs.run_intervention_outcomes, outcomes.INTERVENTION_OUTCOMES_SQL),
    ("merge_duplicate_accounts", reports.run_merge_duplicate_accounts, merging.MERGE_DUPLICATE_ACCOUNTS_SQL),
    ("account_survival", outcome_jobs.run_account_survival, outcomes.ACCOUNT_SURVIVAL_SQL),
    ("class_weights", training.run_class_weights, training_ops.class_weights_sql(features.TRAINING_FEATURES_SQL)),
]


@pytest.mark.parametrize("name,runner,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, small_dir, duck, name, runner, sql):
    got = runner(spark, small_dir)
    expected_cur = duck.execute(sql)
    expected_cols = [d[0] for d in expected_cur.description]
    expected = expected_cur.fetchall()
    rows = got.select(*expected_cols).collect() if set(expected_cols) <= set(got.columns) else got.collect()
    assert_same_rows(rows, expected, name)


ODD_SKIP = {
    # The odd model table is deliberately damaged; scoring it must fail (tested elsewhere).
    "score_features", "tier_counts", "tier_band_check", "roc_auc", "classification_metrics", "early_stopping",
}


@pytest.mark.parametrize("name,runner,sql", [c for c in CASES if c[0] not in ODD_SKIP],
                         ids=[c[0] for c in CASES if c[0] not in ODD_SKIP])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_duck, name, runner, sql):
    got = runner(spark, odd_dir)
    cur = odd_duck.execute(sql)
    cols = [d[0] for d in cur.description]
    expected = cur.fetchall()
    rows = got.select(*cols).collect() if set(cols) <= set(got.columns) else got.collect()
    assert_same_rows(rows, expected, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_file_order_queries_match_reference_sql(spark, data_root, folder):
    import duckdb

    from churnwise.plans import reports as report_jobs

    path = f"{data_root}/{folder}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW listen_log_rows AS SELECT * FROM read_parquet('{path}/listen_log.parquet', file_row_number=true)")
    for runner, sql in ((ingest.run_user_profiles, ingest_ops.USER_PROFILES_SQL),
                        (report_jobs.run_latest_level, ingest_ops.LATEST_LEVEL_SQL)):
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        assert_same_rows(runner(spark, path).select(*cols).collect(), cur.fetchall(), runner.__name__)
