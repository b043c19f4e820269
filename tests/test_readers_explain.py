"""Log readers and provider-reply parsing against plain-Python versions of the same rules."""

import json
import re

import pytest

from churnwise.operators import explain as X
from churnwise.plans.common import Tables
from churnwise.sources.tables import RAW_LOG_COLUMNS

PY_TYPES = {"bigint": (int,), "double": (int, float), "string": (str,)}


def _python_parse(lines_pdf):
    out = []
    for r in lines_pdf.itertuples():
        text = r.line
        if r.line_no == 1 and text.startswith("\ufeff"):
            text = text[1:]
        text = text.strip(" \t\r\n")
        if not text:
            continue
        try:
            obj = json.loads(text)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        ok = True
        for name, dtype in RAW_LOG_COLUMNS:
            v = obj.get(name)
            if v is None:
                continue
            if isinstance(v, bool) or not isinstance(v, PY_TYPES[dtype]):
                ok = False
            if dtype == "bigint" and isinstance(v, int) and not -(2**63) <= v < 2**63:
                ok = False
            if dtype == "double" and isinstance(v, float) and (v != v or v in (float("inf"), float("-inf"))):
                ok = False
        if ok:
            out.append((r.file_name, r.line_no, obj.get("ts"), obj.get("userId"), obj.get("page"), obj.get("length")))
    return out


def _python_explanation(reply):
    fallback = (X.FALLBACK_REASON, X.FALLBACK_ACTION, True)
    if reply is None:
        return fallback
    try:
        obj = json.loads(reply)
    except ValueError:
        return fallback
    if not isinstance(obj, dict):
        return fallback
    reason, action = obj.get("reason"), obj.get("action")
    if not isinstance(reason, str) or not isinstance(action, str) or not reason.strip() or not action.strip():
        return fallback
    return reason.strip(), action.strip(), False


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_explanations_matches_python(spark, data_root, folder):
    replies = Tables(spark, f"{data_root}/{folder}").store("provider_replies")
    got = {r.reply_id: (r.reason, r.action, r.fallback) for r in X.parse_explanations(replies).collect()}
    for r in replies.where("kind = 'explanation'").collect():
        assert got[r.reply_id] == _python_explanation(r.reply), r.reply


def _python_payload(reply):
    if reply is None:
        return None, False
    if "```json" in reply:
        rest = reply.split("```json", 1)[1]
        cand = rest.split("```", 1)[0].strip()
    elif "```" in reply:
        rest = reply.split("```", 1)[1]
        cand = rest.split("```", 1)[0].strip()
    else:
        i, j = reply.find("{"), reply.rfind("}")
        cand = reply[i:j + 1] if i != -1 and j != -1 and i < j else reply
    try:
        return json.loads(cand), True
    except ValueError:
        return None, False


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extract_json_payload_matches_python(spark, data_root, folder):
    replies = Tables(spark, f"{data_root}/{folder}").store("provider_replies")
    got = {r.reply_id: (r.payload, r.ok) for r in X.extract_json_payload(replies).collect()}
    for r in replies.collect():
        value, ok = _python_payload(r.reply)
        payload, got_ok = got[r.reply_id]
        assert got_ok == ok, r.reply
        if ok:
            assert json.loads(payload) == value


def test_driver_lines_padding_and_weights(spark):
    df = spark.createDataFrame([
        (["a", "b"], {"a": 0.12345, "b": -0.5}),
        (["a", "b", "c", "d"], None),
        (None, {"x": 1.0}),
    ], "d array<string>, w map<string,double>")
    got = [r.l for r in df.select(X.driver_lines(df.d, df.w).alias("l")).collect()]
    assert got[0] == ["a: increases risk (weight: 0.123)", "b: decreases risk (weight: -0.500)", X.NO_DRIVER_LINE]
    assert got[1] == ["a: (from model)", "b: (from model)", "c: (from model)"]
    assert got[2] == [X.NO_DRIVER_LINE] * 3


def test_provider_calls_capture_errors_and_timeouts(spark):
    prompts = spark.createDataFrame([("1", "ok"), ("2", "boom"), ("3", "slow"), ("4", "junk")], "id string, prompt string")

    # A stand-in provider with made-up replies, failures and a slow call.
    def provider(prompt):
        if prompt == "boom":
            raise RuntimeError("provider down")
        if prompt == "slow":
            import time

            time.sleep(3)
        if prompt == "junk":
            return "Sure! Here you go."
        return '{"reason": "  Quiet for weeks. ", "action": "Call them"}'

    out = {r.id: r for r in X.explain(prompts, provider, timeout=1).collect()}
    assert (out["1"].reason, out["1"].action, out["1"].error) == ("Quiet for weeks.", "Call them", None)
    assert out["2"].reason == X.FALLBACK_REASON and "provider down" in out["2"].error
    assert out["3"].action == X.FALLBACK_ACTION and out["3"].error == "timeout"
    assert (out["4"].reason, out["4"].action) == (X.FALLBACK_REASON, X.FALLBACK_ACTION)
    none = X.explain(prompts, None).collect()
    assert {r.error for r in none} == {"no provider configured"}


def test_prompt_names_score_plan_and_days(spark, small_dir):
    from churnwise.plans.reports import run_explanation_prompts

    rows = run_explanation_prompts(spark, small_dir).collect()
    assert rows and all(len(r.driver_lines) == 3 for r in rows)
    assert all(re.search(r"\d+/100", r.prompt) and '"reason"' in r.prompt for r in rows)


def test_indicator_analysis_uses_provider_or_falls_back(spark, small_dir):
    from churnwise.plans.reports import indicator_analysis, training_table

    feats = training_table(Tables(spark, small_dir))
    fallback = indicator_analysis(feats).collect()
    assert [r.source for r in fallback] == ["fallback"] * 5

    # Stand-in providers with made-up replies.
    def fenced(prompt):
        return ("Here you go:\n```json\n" + json.dumps({
            "top_indicators": [
                {"feature": "days_since_last_activity", "insight": "Long silences precede churn.", "risk_multiplier": 2.5},
                {"feature": "not_a_feature", "insight": "x", "risk_multiplier": 1.0},
            ],
            "summary": "Recency dominates.",
            "recommended_features": ["days_since_last_activity"],
        }) + "\n```")

    got = indicator_analysis(feats, fenced).collect()
    assert [(r.rank, r.feature, r.source) for r in got] == [(1, "days_since_last_activity", "provider")]

    def incomplete(prompt):
        return json.dumps({"top_indicators": [{"feature": "session_count_30d", "insight": "y", "risk_multiplier": 1.2}]})

    assert {r.source for r in indicator_analysis(feats, incomplete).collect()} == {"fallback"}
