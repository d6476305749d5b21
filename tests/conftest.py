import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from vitrine.session import local_session

TABLES = (
    "ads_views",
    "product_views",
    "advertiser_ids",
    "stored_top_products",
    "stored_top_ctr_products",
    "upload_lines",
    "advertiser_ids_history",
    "snapshot_files",
)


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="vitrine-tests")
    sc = session.sparkContext
    if sc.getConf().get("spark.checkpoint.dir", None) is None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vitrine-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return float(f"{v:.12g}") if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(df, expected_rows):
    got = as_multiset(df.collect())
    exp = as_multiset(expected_rows)
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp
