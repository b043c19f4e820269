"""Values of reports and jobs that other tests only run."""

import json
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import explain as X
from churnwise.operators import trees as TR
from churnwise.operators.cohorts import cohort_matrix
from churnwise.operators.features import FEATURE_NAMES
from churnwise.operators.ingest import derive_users
from churnwise.operators.profiling import churn_by_percentile_approx
from churnwise.plans import reports
from churnwise.plans.common import Tables


def matrix(spark, n):
    rng = np.random.default_rng(n)
    rows = [(f"u{i}", *map(float, np.round(rng.normal(size=8), 2)), int(rng.random() < 0.4)) for i in range(n)]
    return spark.createDataFrame(rows, "userId string, " + ", ".join(f"{f} double" for f in FEATURE_NAMES) + ", churn int"), np.array([r[1:9] for r in rows])


def test_approximate_percentiles_of_few_users(spark):
    for n in (1, 2, 9):
        frame, values = matrix(spark, n)
        for r in churn_by_percentile_approx(frame).collect():
            column = values[:, FEATURE_NAMES.index(r.feature)]
            assert r.value == pytest.approx(np.percentile(column, r.percentile), abs=1e-9)


def test_one_incomplete_indicator_spoils_the_reply(spark):
    frame, _ = matrix(spark, 30)
    good = {"feature": "thumbs_up_count", "insight": "fewer likes", "risk_multiplier": 2}

    def sources(*items):
        reply = json.dumps({"top_indicators": items, "summary": "made up for the test", "recommended_features": []})
        return {r.source for r in reports.indicator_analysis(frame, lambda prompt: reply).collect()}

    assert sources(good, {**good, "feature": "thumbs_down_count"}) == {"provider"}
    for bad in ({"feature": "thumbs_up_count", "risk_multiplier": 2}, {**good, "insight": " "}, {**good, "risk_multiplier": "2"}):
        assert sources(good, bad) == {"fallback"}
    assert sources() == sources({**good, "feature": "age"}) == {"fallback"}


def test_a_repeated_task_does_not_ask_again(tmp_path):
    import pandas as pd

    asked = []

    def provider(prompt):
        asked.append(prompt)
        if prompt == "dies":
            raise KeyboardInterrupt
        return prompt.upper()

    batch = pd.DataFrame({"id": ["1", "2", "3"], "prompt": ["a", "dies", "c"]})
    run = lambda: list(X._call_kernel(provider, 5, str(tmp_path))(iter([batch])))[0].reply.tolist()
    with pytest.raises(KeyboardInterrupt):
        run()
    assert run() == ["A", None, "C"] and run() == ["A", None, "C"]
    assert asked == ["a", "dies", "c"]


def test_many_deep_trees_are_tabulated_quickly():
    rng = np.random.default_rng(5)

    def tree(depth):
        nodes, todo = {}, [(0, 0, 1000.0)]
        while todo:
            n, level, cover = todo.pop()
            if level == depth:
                nodes[n] = TR.Node(n, None, None, None, None, float(rng.normal()), cover, None)
            else:
                share = rng.uniform(0.2, 0.8)
                nodes[n] = TR.Node(n, int(rng.integers(0, 8)), float(rng.normal()), 2 * n + 1, 2 * n + 2, None, cover, 1.0)
                todo += [(2 * n + 1, level + 1, cover * share), (2 * n + 2, level + 1, cover * (1 - share))]
        return nodes

    model = TR.TreeModel("m", list(FEATURE_NAMES), [0.0] * 8, [1.0] * 8, 0.0, [tree(6) for _ in range(400)], list(range(400)))
    started = time.process_time()
    leaves, expected = TR.tabulate_leaves(model)
    assert time.process_time() - started < 15
    assert TR.tabulate_leaves(model)[0] is leaves
    x = rng.normal(size=(3, 8))
    margins = TR._walk(model)(x).sum(axis=1)
    assert TR.shap_matrix(leaves, x, 8).sum(axis=1) + expected == pytest.approx(margins, abs=1e-8)


def test_derived_accounts(spark):
    rows = [("1", "paid", 5_000, 1_000), ("2", "Paid", 0, 2_000), ("3", None, None, 3_000)]
    profiles = spark.createDataFrame([(*r, 9_000) for r in rows], "userId string, level string, registration long, first_ts long, max_ts long")
    got = derive_users(profiles, 10_000).select("source_user_id", "plan_type", F.unix_millis("signup_date"), "id", "email").orderBy("source_user_id").collect()
    assert [tuple(r)[:3] for r in got] == [("1", "pro", 6_000), ("2", "free", 3_000), ("3", "free", 4_000)]
    assert len({r.id for r in got}) == len({r.email for r in got}) == 3


def test_cohort_matrix_values(spark):
    rows = spark.createDataFrame([("2025-01", 0, 90.0), ("2025-01", 3, 40.0), ("2025-02", 1, 70.5)], "cohort_week string, week int, retention_pct double")
    assert [tuple(r) for r in cohort_matrix(rows).collect()] == [(0, 90.0, None), (1, None, 70.5), (2, None, None), (3, 40.0, None)]


def test_global_importance_ranks_by_mean_size(spark):
    model = TR.TreeModel("m", ["a", "b", "c"], [], [], 0.0)
    values = spark.createDataFrame([({"a": -3.0, "b": 1.0, "c": 1.0},), ({"a": 1.0, "b": -1.0, "c": 1.0},)], "shap_values map<string,double>")
    assert [tuple(r) for r in TR.global_importance(values, model, 3).collect()] == [(1, "a", 2.0), (2, "b", 1.0), (3, "c", 1.0)]


def test_table_report_reads_every_column(spark, small_dir):
    t = Tables(spark, small_dir)
    got = {r.table_name: r for r in reports.read_report(t).collect()}
    assert set(got) == {"accounts", "app_events", "risk_scores"}
    events = t.app_events.toPandas()
    assert (got["app_events"].row_count, got["app_events"].distinct_ids) == (len(events), events["id"].nunique())
    assert got["app_events"].filled["event_metadata"] == events["event_metadata"].notna().sum()


def test_indicator_report_holds_the_single_reports(spark, small_dir):
    doc = reports.run_indicator_report(spark, small_dir).first()
    users = reports.training_table(Tables(spark, small_dir))
    assert doc.dataset_summary.users == users.count()
    assert doc.dataset_summary.churned_users == users.where("churn = 1").count()
    assert len(doc.indicator_analysis) == 5 and len(doc.churn_by_percentile) == 40
