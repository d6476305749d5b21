"""Late events and published rankings, with rows written by hand. All ids and events are made up for the tests."""

import datetime as dt

import pytest

from tests.conftest import assert_same_rows
from vitrine.operators import log_audits as A
from vitrine.operators import lookups as L
from vitrine.plans import batch
from vitrine.session import new_run_folder
from vitrine.sources.tables import TOP_CTR_SCHEMA, TOP_PRODUCTS_SCHEMA

ADS = "advertiser_id STRING, product_id STRING, type STRING, date STRING, received_at TIMESTAMP"
VIEWS = "advertiser_id STRING, product_id STRING, date STRING, received_at TIMESTAMP"
DAY = dt.date(2024, 12, 15)
FIRED = dt.datetime(2024, 12, 16, 23)
LATE = FIRED + dt.timedelta(seconds=1)
FULL = [f"q{n:02}" for n in range(1, 21)]


@pytest.fixture(scope="module")
def root(spark):
    """``a1`` gets late events; ``a2`` has a full ranking, from which a late product pushes the last one."""
    folder = new_run_folder(spark, "late")
    views = [("a1", "p1", FIRED)] * 2 + [("a1", "p2", FIRED)] + [("a1", "p2", LATE)] * 2 + [("a1", "p3", LATE), ("a1", "p4", FIRED), ("gone", "p1", LATE)]
    views += [("a2", product, FIRED) for product in FULL] + [("a2", "q00", LATE)]
    ads = [
        ("a1", "p1", "click", FIRED), ("a1", "p1", "impression", FIRED), ("a1", "p1", "impression", FIRED),
        ("a1", "p1", "impression", LATE), ("a1", "p1", "impression", LATE),
        ("a1", "p2", "impression", FIRED), ("a1", "p2", "click", LATE),
        ("a1", "p5", "click", FIRED), ("a1", "p5", "impression", FIRED), ("a1", "p5", "click", LATE), ("a1", "p5", "impression", LATE),
    ]
    tables = {
        "product_views": ([(a, p, "2024-12-15", t) for a, p, t in views] + [("a1", "p1", "2024-12-16", FIRED)], VIEWS),
        "ads_views": ([(a, p, kind, "2024-12-14", t) for a, p, kind, t in ads], ADS),
        "advertiser_ids": ([("a1",), ("a2",), ("a2",)], "advertiser_id STRING"),
        "stored_top_products": (
            [("a1", "p1", 2, DAY)] * 2 + [("a1", "p2", 3, DAY), ("a1", "p2", 9, DAY), ("a1", "p4", 1, DAY), ("a1", "p9", 5, DAY)]
            + [("a1", "p8", 5, dt.date(2024, 12, 14))] + [("a2", product, 1, DAY) for product in ["q00", *FULL[:-1]]],
            TOP_PRODUCTS_SCHEMA,
        ),
        "stored_top_ctr_products": ([("a1", "p1", 1, 4, 0.25, DAY), ("a1", "p2", 2, 2, 1.0, DAY)], TOP_CTR_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_rankings_as_received_leave_late_rows_out(spark, root):
    views = [("a1", "p1", 2), ("a1", "p2", 1), ("a1", "p4", 1), *[("a2", product, 1) for product in FULL]]
    ctrs = [("a1", "p1", 1, 2, 0.5), ("a1", "p5", 1, 1, 1.0)]
    got = batch.rankings_as_received(spark, root, "2024-12-15").select(
        "model", "advertiser_id", "product_id", "views", "clicks", "impressions", "ctr", "date"
    )
    assert_same_rows(got, [("TopProducts", *v, None, None, None, DAY) for v in views] + [("TopCTR", a, p, None, c, i, r, DAY) for a, p, c, i, r in ctrs])


def test_restated_rankings_list_what_late_rows_changed(spark, root):
    assert_same_rows(batch.restated_rankings(spark, root, "2024-12-15"), [
        ("TopProducts", "a1", "p2", "changed", 1.0, 3.0),
        ("TopProducts", "a1", "p3", "entered", None, 1.0),
        ("TopProducts", "a2", "q00", "entered", None, 1.0),
        ("TopProducts", "a2", "q20", "left", 1.0, None),
        ("TopCTR", "a1", "p1", "changed", 0.5, 0.25),
        ("TopCTR", "a1", "p2", "entered", None, 1.0),
    ])


def test_published_rows_that_differ_from_the_logs(spark, root):
    """Repeated rows count once, one differing copy is enough, and equal rates of other counts differ."""
    assert_same_rows(batch.verify_published_rankings(spark, root, "2024-12-15"), [
        ("TopProducts", "a1", "p2", "changed", 9.0, 3.0),
        ("TopProducts", "a1", "p3", "missing", None, 1.0),
        ("TopProducts", "a1", "p9", "extra", 5.0, None),
        ("TopCTR", "a1", "p2", "changed", 1.0, 1.0),
        ("TopCTR", "a1", "p5", "missing", None, 1.0),
    ])


def test_changes_follow_an_advertisers_own_dates(spark):
    first, later, last = dt.date(2024, 12, 1), dt.date(2024, 12, 4), dt.date(2024, 12, 5)
    views = spark.createDataFrame([
        ("a1", "p1", 1, first), ("a1", "p2", 1, first), ("a1", "p2", 1, first),
        ("a1", "p2", 9, later), ("a1", "P1", 1, later), ("a1", "p2", 9, last), ("a1", "P1", 1, last), ("a2", "p1", 1, later),
    ], TOP_PRODUCTS_SCHEMA)
    ctrs = spark.createDataFrame([("a1", "p1", 1, 1, 1.0, first), ("a1", "p3", 1, 1, 1.0, last)], TOP_CTR_SCHEMA)
    got = L.ranking_changes(views, ctrs).select("model", "advertiser_id", "date", "prev_date", "product_id", "change")
    assert_same_rows(got, [
        ("TopProducts", "a1", later, first, "P1", "entered"), ("TopProducts", "a1", later, first, "p1", "left"),
        ("TopCTR", "a1", last, first, "p3", "entered"), ("TopCTR", "a1", last, first, "p1", "left"),
    ])


def test_late_arrivals_count_from_the_moment_the_run_fired(spark):
    ads = spark.createDataFrame([
        ("a1", "p1", "click", "2024-12-15", FIRED), ("a1", None, None, "2024-12-15 08:00:00", FIRED + dt.timedelta(hours=36)),
        ("a1", "p1", "click", "2024-12-15", FIRED + dt.timedelta(minutes=90)), ("a1", "p1", "click", None, LATE),
    ], ADS)
    views = spark.createDataFrame([(None, "p1", "2024-12-16", LATE), (None, "p1", "2024-12-16", LATE)], VIEWS)
    assert_same_rows(A.late_arrivals(ads, views), [
        ("ads_views", DAY, 3, 2, 36.0), ("product_views", dt.date(2024, 12, 16), 2, 0, None),
    ])
