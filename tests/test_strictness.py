"""Inputs that lenient readers accept: near-JSON text, near-ids, NaN and times before 1970."""

import math

import pytest
from pyspark.sql import functions as F

from churnwise.functions.ids import canonical_uuid
from churnwise.functions.jsonx import metadata_equals, strict_json
from churnwise.functions.ranges import count_below
from churnwise.operators.cleaning import fill_defaults
from churnwise.operators.explain import extract_json_payload


@pytest.fixture(autouse=True)
def _settings(spark):
    from churnwise.session import use_utc

    use_utc(spark)


def test_text_must_be_one_json_value(spark):
    good = ['{"a":1}', ' [1, 2] ', '"x"', "3", '{"a":1,"a":2}']
    bad = ['{"a":1}]', '{"a":1}],[2', '{"a":1},0],[', "{'a': 1}", '{"a":1} x', "", "1,2", "]", "[", "1],[2,3]"]
    got = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", F.to_json(strict_json(F.col("t"))).alias("v")).collect()
    assert [r.t for r in got if r.v is not None] == good
    assert got[4].v == '{"a":2}'


def test_metadata_must_be_strict(spark):
    good = ['{"s":"positive"}', '{"s":"negative","s":"positive"}', '{"x":[1],"s":"\\u0070ositive"}']
    bad = ["{'s': 'positive'}", '{"s":"positive"}]', '{"s":"positive","s":"negative"}', '[{"s":"positive"}]', None, '{"t":{"s":"positive"}}']
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select(metadata_equals(F.col("t"), "s", "positive").alias("m")).collect()
    assert [r.m for r in rows] == [True] * len(good) + [False] * len(bad)


def test_payload_in_a_fence_must_be_strict(spark):
    rows = spark.createDataFrame([(1, '```json\n{"a":1}]\n```'), (2, '```json\n{"a":1}\n```')], "reply_id long, reply string")
    assert {r.reply_id: r.ok for r in extract_json_payload(rows).collect()} == {1: False, 2: True}


def test_ids_end_where_they_end(spark):
    text = "0123456789abcdef" * 2
    rows = spark.createDataFrame([(text,), (text + "\n",), (text + "\r\n",), ("{" + text + "}",)], "t string")
    assert [r[0] is not None for r in rows.select(canonical_uuid(F.col("t"))).collect()] == [True, False, False, True]


def test_nan_is_a_value(spark):
    rows = fill_defaults(spark.createDataFrame([(float("nan"),), (None,)], "length double")).collect()
    assert math.isnan(rows[0].length) and rows[1].length == 0


def test_ranges_by_binary_search(spark):
    for size in (0, 1, 2, 5, 8):
        bounds = [10 * i for i in range(size)]
        got = spark.range(-5, 95).select("id", count_below(F.array(*[F.lit(b) for b in bounds]).cast("array<int>"), size, F.col("id")).alias("n")).collect()
        assert all(r.n == sum(b < r.id for b in bounds) for r in got)
