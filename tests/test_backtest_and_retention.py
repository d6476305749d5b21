"""Backtests of published rankings and snapshot retention, with rows written by hand."""

import datetime as dt

from tests.conftest import assert_same_rows
from vitrine.operators.backtest import backtest
from vitrine.operators.retention import removable_snapshots, snapshot_catalogue
from vitrine.sources.tables import TOP_CTR_SCHEMA, TOP_PRODUCTS_SCHEMA

VIEWS = "advertiser_id STRING, product_id STRING, date STRING"
ADS = "advertiser_id STRING, product_id STRING, type STRING, date STRING"


def day(n: int) -> dt.date:
    return dt.date(2024, 12, n)


def test_share_of_the_next_seven_days(spark):
    stored = spark.createDataFrame(
        [("a", "p1", 9, day(1)), ("a", "p1", 9, day(1)), ("a", "p2", 5, day(1)), ("a", "p3", 1, day(3)), ("b", "p1", 1, day(1))], TOP_PRODUCTS_SCHEMA
    )
    ctr = spark.createDataFrame([("a", "p1", 1, 2, 0.5, day(20))], TOP_CTR_SCHEMA)
    views = [
        ("a", "p1", "2024-12-01"), ("a", "p1", "2024-12-02 00:00:00"), ("a", "p1", "2024-12-02"), ("a", "p2", "2024-12-08T23:59:59"),
        ("a", "p3", "2024-12-04"), ("a", "p3", "2024-12-10"), ("a", "P1", "2024-12-05"), ("a", None, "2024-12-05"), ("a", "p1", None),
        ("a", "p1", "2024/12/05"), ("a", "p1", "2024-12-11"), ("c", "p1", "2024-12-02"),
    ]
    ads = [("a", "p1", "click", "2024-12-21"), ("a", "p9", "click", "2024-12-27"), ("a", "p1", "Click", "2024-12-21"), ("a", "p1", "click", "2024-12-28")]
    got = backtest(spark.createDataFrame(ads, ADS), spark.createDataFrame(views, VIEWS), stored, ctr)
    assert_same_rows(got, [
        ("TopProducts", "a", day(1), 2, 5, 3, 0.6),
        ("TopProducts", "a", day(3), 1, 4, 2, 0.5),
        ("TopProducts", "b", day(1), 1, 0, 0, None),
        ("TopCTR", "a", day(20), 1, 2, 1, 0.5),
    ])
    nothing = backtest(spark.createDataFrame([], ADS), spark.createDataFrame(views, VIEWS), stored.limit(0), ctr.limit(0))
    assert nothing.isEmpty()


def test_snapshots_that_may_go(spark):
    files = [
        ("snapshots/top_products/run_date=2024-12-01/part-0", 5), ("snapshots/top_products/run_date=2024-12-01/_temporary/0/part-1", 7),
        ("snapshots/other set/run_date=2024-12-01/a", 1),
        # Published, too young, no real day, not a day at all, and beside the snapshots.
        ("snapshots/top_products/run_date=2024-12-02/part-0", 5), ("snapshots/top_products/run_date=2024-12-17/part-0", 5),
        ("snapshots/top_products/run_date=2024-11-31/part-0", 5), ("snapshots/top_products/run_date=2024-12-01.tmp/part-0", 5),
        ("snapshots/top_products/run_date=latest/part-0", 5), ("snapshots/old/top_products/run_date=2024-12-01/part-0", 5),
        ("snapshots/run_date=2024-12-01/part-0", 5), ("/snapshots/x/run_date=2024-12-01/part-0", 5), ("snapshots/x/run_date=2024-12-01", 5),
    ]
    listing = spark.createDataFrame(files, "path STRING, size_bytes BIGINT")
    published = spark.createDataFrame([(day(2),), (None,)], "date DATE")
    assert_same_rows(removable_snapshots(listing, published, "2024-12-31", 14), [
        ("snapshots/top_products/run_date=2024-12-01/", "top_products", day(1), 2, 12),
        ("snapshots/other set/run_date=2024-12-01/", "other set", day(1), 1, 1),
    ])
    assert snapshot_catalogue(listing).count() == 4
