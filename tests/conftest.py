import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from churnwise.session import build_session

    session = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "8"})
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.01")


TABLES = (
    "listen_log", "log_lines", "accounts", "app_events", "risk_scores", "csm_feedback",
    "score_requests", "cancellations", "provider_replies", "model_nodes", "model_features",
)


def duck_views(folder):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(small_dir):
    return duck_views(small_dir)


@pytest.fixture(scope="session")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture(scope="session")
def odd_duck(odd_dir):
    return duck_views(odd_dir)
