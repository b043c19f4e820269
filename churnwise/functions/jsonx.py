"""Strict JSON reading on the JVM side.

``try_parse_json`` stops at the end of the first value and ignores what follows,
so ``{"a": 1} thanks`` would parse. The text is one JSON value exactly when ``[text]``
has one element and ``[text,0]`` has two: if the text closed the added bracket itself,
both counts would end there and be equal. The counts use the streaming
``json_array_length`` (no values are built); the text itself is then parsed once into a
variant. Of repeated keys the last value counts, as in most JSON readers (the session
helper sets this).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _one_value(text: Column) -> Column:
    wrapped = lambda end: F.json_array_length(F.concat(F.lit("["), text, F.lit(end)))
    return (wrapped("]") == 1) & (wrapped(",0]") == 2)


def strict_json(text: Column) -> Column:
    """A variant holding the JSON value of ``text``, or null unless it is exactly one strict JSON value."""
    return F.when(_one_value(text), F.try_parse_json(text))


def is_object(value: Column) -> Column:
    """True when a variant holds a JSON object."""
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT<"), F.lit(False))


def json_object(text: Column) -> Column:
    """A variant for text that is one strict JSON object, else null."""
    v = strict_json(text)
    return F.when(is_object(v), v)


def string_field(obj: Column, key: str) -> Column:
    """The value of ``key`` when it is a JSON string, else null."""
    member = F.try_variant_get(obj, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(obj, f"$.{key}", "string"))


def metadata_field(text: Column, key: str) -> Column:
    """A string member of a JSON-object text column; null for null, empty, invalid or non-object text."""
    return string_field(json_object(text), key)


def metadata_equals(text: Column, key: str, value: str) -> Column:
    """True when the text is one strict JSON object whose ``key`` is exactly the string ``value``.

    ``get_json_object`` is a fast streaming read but lenient, and of repeated keys it sees
    the first. It only picks the rows (with those that repeat the key) that are then
    parsed strictly.
    """
    likely = (F.get_json_object(text, f"$.{key}") == F.lit(value)) | text.rlike(f'(?s)"{key}".*"{key}"')
    return F.coalesce(F.when(likely, metadata_field(text, key) == F.lit(value)), F.lit(False))
