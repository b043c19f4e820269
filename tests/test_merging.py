from churnwise.operators.merging import OWNED, duplicate_accounts
from churnwise.plans.common import Tables
from churnwise.plans.reports import run_merge_duplicate_accounts
from churnwise.session import scratch_dir
from churnwise.sources.store import TableStore


def test_who_stays(spark):
    rows = [("b", "Ann@x.org", "2025-01-02"), ("a", " ann@x.org\t", "2025-01-02"), ("c", "ann@X.org", None), ("d", " ", "2025-01-01"),
            ("e", "", "2025-01-01"), ("f", None, "2025-01-01"), ("g", "bo@x.org", "2025-01-01"), ("h", "bo@x.org", "2024-01-01")]
    frame = spark.createDataFrame(rows, "id string, email string, signup_date string").selectExpr("id", "email", "timestamp(signup_date) AS signup_date")
    assert sorted(map(tuple, duplicate_accounts(frame).collect())) == [("b", "a"), ("c", "a"), ("g", "h")]


def test_tables_after_a_merge(spark, small_dir):
    t, store = Tables(spark, small_dir), TableStore(spark, scratch_dir(spark, "test-store"))
    merged = {r.id: r.kept_id for r in run_merge_duplicate_accounts(spark, small_dir, store).collect()}
    accounts = store.read("accounts")
    assert merged and accounts.count() == t.accounts.count() - len(merged)
    assert duplicate_accounts(accounts).count() == 0
    for name in OWNED:
        rows = lambda df, owner: sorted(repr({**r.asDict(), "user_id": owner(r.user_id)}) for r in df.collect())
        assert store.read(name).columns == t.store(name).columns
        assert rows(store.read(name), lambda u: u) == rows(t.store(name), lambda u: merged.get(u, u)), name
