"""Accounts that belong to one person, and their merge across all tables of the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.text import strip_unicode

#: Tables whose ``user_id`` names an account.
OWNED = ("app_events", "risk_scores", "csm_feedback", "cancellations")


def duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """(id, kept_id): accounts to merge, and the one of the same person that stays.

    Emails that agree in lower case and without surrounding white space belong to one person;
    blank ones to nobody. The earliest signup stays, among equal ones the smallest id. A signup
    without a date counts as the latest.
    """
    people = accounts.select("id", "signup_date", F.lower(strip_unicode(F.col("email"))).alias("person")).where("person <> '' AND id IS NOT NULL")
    order = F.struct(F.col("signup_date").isNull().alias("undated"), "signup_date", "id")
    kept = people.groupBy("person").agg(F.min(order).alias("kept"), F.count("*").alias("n")).where("n > 1").select("person", F.col("kept.id").alias("kept_id"))
    return people.join(kept, "person").where("id <> kept_id").groupBy("id").agg(F.min("kept_id").alias("kept_id"))


def merge_accounts(accounts: DataFrame, owned: dict[str, DataFrame], merged: DataFrame) -> dict[str, DataFrame]:
    """The tables without the ``merged`` accounts; what these owned belongs to the accounts that stay."""
    new_owner = merged.select(F.col("id").alias("user_id"), F.col("kept_id").alias("_kept_id"))
    out = {"accounts": accounts.join(merged.select("id"), "id", "left_anti").select(accounts.columns)}
    for name, table in owned.items():
        owner = F.coalesce("_kept_id", "user_id").alias("user_id")
        out[name] = table.join(new_owner, "user_id", "left").select(*[owner if c == "user_id" else c for c in table.columns])
    return out


def merge_report(merged: DataFrame, owned: dict[str, DataFrame]) -> DataFrame:
    """(id, kept_id, events_moved, scores_moved, feedback_moved, cancellations_moved); events that landed twice count once."""
    out = merged
    for name, column in zip(OWNED, ("events_moved", "scores_moved", "feedback_moved", "cancellations_moved")):
        rows = owned[name].join(merged.select(F.col("id").alias("user_id")), "user_id", "left_semi")
        if name == "app_events":
            rows = rows.select("user_id", "id").distinct()
        counts = rows.groupBy(F.col("user_id").alias("id")).agg(F.count("*").alias(column))
        out = out.join(counts, "id", "left").withColumn(column, F.coalesce(column, F.lit(0)))
    return out


# Reference SQL (DuckDB), used by the tests.
MERGE_DUPLICATE_ACCOUNTS_SQL = r"""
WITH people AS (
  SELECT id, signup_date, lower(regexp_replace(email, '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')) AS person FROM accounts
), ranked AS (
  SELECT id, first_value(id) OVER (PARTITION BY person ORDER BY signup_date NULLS LAST, id) AS kept_id FROM people WHERE person <> '' AND id IS NOT NULL
), merged AS (SELECT id, min(kept_id) AS kept_id FROM ranked WHERE id <> kept_id GROUP BY id)
SELECT id, kept_id, (SELECT count(DISTINCT e.id) FROM app_events e WHERE e.user_id = m.id) AS events_moved,
  (SELECT count(*) FROM risk_scores s WHERE s.user_id = m.id) AS scores_moved,
  (SELECT count(*) FROM csm_feedback f WHERE f.user_id = m.id) AS feedback_moved,
  (SELECT count(*) FROM cancellations c WHERE c.user_id = m.id) AS cancellations_moved
FROM merged m
"""
