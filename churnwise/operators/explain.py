"""Explanations from a language-model provider, as table enrichment.

A provider is any callable ``prompt -> text`` supplied by the caller. Prompts are
built with column expressions; calls run in ``mapInPandas`` with one provider per
partition, a per-row time limit and per-row error capture, so one failure never
fails the job. Replies are parsed with strict JSON rules on the JVM side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.jsonx import is_object, json_object, strict_json, string_field
from churnwise.functions.text import strip_unicode

FALLBACK_REASON = "Unable to analyze."
FALLBACK_ACTION = "Contact support."
NO_DRIVER_LINE = "(no additional drivers)"
CALL_TIMEOUT_SECONDS = 10

Provider = Callable[[str], str]


def driver_lines(drivers: F.Column, attributions: F.Column) -> F.Column:
    """Exactly three lines for the first three drivers, padded; weights with three decimals when known."""
    first = F.slice(F.coalesce(drivers, F.array().cast("array<string>")), 1, 3)
    has_attr = attributions.isNotNull() & (F.size(attributions) > 0)

    def line(name):
        w = F.coalesce(F.try_element_at(attributions, name), F.lit(0.0))
        direction = F.when(w > 0, "increases").otherwise("decreases")
        weighted = F.format_string("%s: %s risk (weight: %.3f)", name, direction, w)
        return F.when(has_attr, weighted).otherwise(F.format_string("%s: (from model)", name))

    lines = F.transform(first, line)
    pad = F.array_repeat(F.lit(NO_DRIVER_LINE), F.lit(3) - F.size(lines))
    return F.concat(lines, pad)


def explanation_prompt(score: F.Column, lines: F.Column, plan: F.Column, days_signup: F.Column, days_login: F.Column) -> F.Column:
    """Our prompt wording: the score, the three driver lines, account context and the reply format."""
    return F.concat_ws(
        "\n",
        F.lit("You are a customer-retention analyst. A churn model scored one account."),
        F.format_string("Churn risk score: %d/100", score),
        F.lit("Main model drivers:"),
        F.array_join(F.transform(lines, lambda x: F.concat(F.lit("- "), x)), "\n"),
        F.format_string("Plan: %s", plan),
        F.format_string("Days since signup: %d", days_signup),
        F.format_string("Days since last login: %d", days_login),
        F.lit('Reply with only a JSON object with two string fields: "reason" (one sentence on why the '
              'account is at risk) and "action" (one concrete retention step).'),
    )


def explanation_prompts(scores: DataFrame, context: DataFrame) -> DataFrame:
    """(id, driver_lines, prompt) per score row; context defaults plan 'unknown' and 0 days."""
    attrs = F.try_variant_get(json_object(F.col("shap_values")), "$", "map<string,double>")
    joined = scores.join(context, "user_id", "left")
    lines = driver_lines(F.col("top_drivers"), attrs)
    with_lines = joined.select("id", "risk_score", "plan_type", "days_since_signup", "days_since_last_login",
                               lines.alias("driver_lines"))
    prompt = explanation_prompt(
        F.col("risk_score"), F.col("driver_lines"),
        F.coalesce(F.col("plan_type"), F.lit("unknown")),
        F.coalesce(F.col("days_since_signup"), F.lit(0)),
        F.coalesce(F.col("days_since_last_login"), F.lit(0)),
    )
    return with_lines.select("id", "driver_lines", prompt.alias("prompt"))


def parse_explanation(reply: F.Column):
    """(reason, action, fallback) columns from a reply that must be exactly one JSON object."""
    obj = strict_json(reply)
    obj = F.when(is_object(obj), obj)
    reason = strip_unicode(string_field(obj, "reason"))
    action = strip_unicode(string_field(obj, "action"))
    good = F.coalesce((reason != "") & (action != ""), F.lit(False))
    return (
        F.when(good, reason).otherwise(F.lit(FALLBACK_REASON)),
        F.when(good, action).otherwise(F.lit(FALLBACK_ACTION)),
        ~good,
    )


def parse_explanations(replies: DataFrame) -> DataFrame:
    """(reply_id, reason, action, fallback) for explanation replies."""
    rows = replies.where(F.col("kind") == "explanation")
    reason, action, fallback = parse_explanation(F.col("reply"))
    return rows.select("reply_id", reason.alias("reason"), action.alias("action"), fallback.alias("fallback"))


class _Ledger:
    """What the provider was asked and what it answered, one small file each in a shared folder.

    A request is entered before the call. When its task runs again, after a lost executor say,
    the recorded answer counts; without one the call may have been made, and is not repeated.
    """

    def __init__(self, folder: str):
        from pyarrow import fs

        self.fs, self.folder = fs.FileSystem.from_uri(folder)
        self.fs.create_dir(self.folder, recursive=True)

    def _path(self, key: str, kind: str) -> str:
        import hashlib

        return f"{self.folder}/{hashlib.sha256(key.encode()).hexdigest()}.{kind}"

    def _write(self, key: str, kind: str, text: str) -> None:
        with self.fs.open_output_stream(self._path(key, kind)) as out:
            out.write(text.encode())

    def _read(self, key: str, kind: str) -> str | None:
        if not self.fs.get_file_info(self._path(key, kind)).is_file:
            return None
        with self.fs.open_input_stream(self._path(key, kind)) as stream:
            return stream.read().decode()

    def once(self, key: str, call) -> tuple:
        """(reply, error) of ``call``, made at most once for a key."""
        import json

        known = self._read(key, "answer")
        if known:
            return tuple(json.loads(known))
        if self._read(key, "asked") is not None:
            return None, "asked before, without a recorded answer"
        self._write(key, "asked", key)
        answer = call()
        self._write(key, "answer", json.dumps(answer))
        return answer


def _call_kernel(provider: Provider, timeout: float, ledger: str | None = None):
    """Per-partition caller shipped to Python workers by value: one worker thread per task,
    a time limit per call, and errors recorded per row."""

    def run(batches):
        import concurrent.futures

        import pandas as pd

        pool = concurrent.futures.ThreadPoolExecutor(max_workers=1)
        book = _Ledger(ledger) if ledger else None

        def ask(prompt):
            nonlocal pool
            try:
                return pool.submit(provider, prompt).result(timeout=timeout), None
            except concurrent.futures.TimeoutError:
                pool.shutdown(wait=False, cancel_futures=True)
                pool = concurrent.futures.ThreadPoolExecutor(max_workers=1)
                return None, "timeout"
            except Exception as exc:
                return None, f"{type(exc).__name__}: {exc}"

        try:
            for pdf in batches:
                answers = [book.once(i, lambda: ask(p)) if book else ask(p) for i, p in zip(pdf["id"], pdf["prompt"])]
                yield pd.DataFrame({"id": pdf["id"], "reply": [r for r, _ in answers], "error": [e for _, e in answers]})
        finally:
            pool.shutdown(wait=False, cancel_futures=True)

    return run


def call_provider(prompts: DataFrame, provider: Provider | None, timeout: float = CALL_TIMEOUT_SECONDS,
                  parallelism: int | None = None, ledger: str | None = None) -> DataFrame:
    """(id, reply, error): one provider call per prompt row. Materialise the result before reuse.

    With a ``ledger`` folder (shared by all executors) no ``id`` is asked for twice, also when
    a task is repeated.

    Calls wait on the network, so prompts are spread over ``parallelism`` tasks
    (default: the cluster's default parallelism) rather than left in however few
    partitions the score table happened to have.
    """
    if provider is None:
        # Nothing to call: every row gets the fallback, without starting Python workers.
        return prompts.select("id", F.lit(None).cast("string").alias("reply"), F.lit("no provider configured").alias("error"))
    parallelism = parallelism or prompts.sparkSession.sparkContext.defaultParallelism
    spread = prompts.select("id", "prompt").repartition(parallelism)
    return spread.mapInPandas(_call_kernel(provider, timeout, ledger), "id string, reply string, error string")


def explain(prompts: DataFrame, provider: Provider | None, timeout: float = CALL_TIMEOUT_SECONDS, ledger: str | None = None) -> DataFrame:
    """(id, reason, action, error): provider replies parsed, fallback texts on any failure."""
    called = call_provider(prompts, provider, timeout, ledger=ledger)
    reason, action, _ = parse_explanation(F.col("reply"))
    return called.select("id", reason.alias("reason"), action.alias("action"), "error")


# ---------------------------------------------------------- JSON payloads --

def extract_json_candidate(reply: F.Column) -> F.Column:
    """The text most likely to hold the JSON: a json-tagged fence, a plain fence, the outer braces, or all."""
    tagged = F.regexp_extract(reply, r"(?s)```json(.*?)(?:```|\z)", 1)
    plain = F.regexp_extract(reply, r"(?s)```(.*?)(?:```|\z)", 1)
    braces = F.regexp_extract(reply, r"(?s)(\{.*\})", 1)
    return (
        F.when(F.instr(reply, "```json") > 0, strip_unicode(tagged))
        .when(F.instr(reply, "```") > 0, strip_unicode(plain))
        .when(braces != "", braces)
        .otherwise(reply)
    )


def extract_json_payload(replies: DataFrame) -> DataFrame:
    """(reply_id, payload, ok): the first JSON value found in each reply, re-serialised."""
    value = strict_json(extract_json_candidate(F.col("reply")))
    ok = F.coalesce(value.isNotNull(), F.lit(False))
    return replies.select("reply_id", F.when(ok, F.to_json(value)).alias("payload"), ok.alias("ok"))
