"""The allow-list over time, with rows written by hand."""

import datetime as dt

import pytest

from tests.conftest import assert_same_rows
from vitrine.operators import rankings as R
from vitrine.operators.allow_lists import PERIODS_SCHEMA, update_periods
from vitrine.plans import batch
from vitrine.session import new_run_folder


def day(n: int) -> dt.date:
    return dt.date(2024, 12, n)


PERIODS = [
    ("stays", day(1), None),
    ("leaves", day(1), None), ("leaves", day(1), None),
    ("returns", day(1), day(5)),
    ("Gone", day(1), day(3)),
]


def test_update_closes_opens_and_then_changes_nothing(spark):
    listed = spark.createDataFrame([("stays",), ("stays",), ("returns",), ("new ",), (None,), ("gone",)], "advertiser_id STRING")
    once = update_periods(spark.createDataFrame(PERIODS, PERIODS_SCHEMA), listed, "2024-12-20")
    expected = [
        ("stays", day(1), None),
        ("leaves", day(1), day(20)), ("leaves", day(1), day(20)),
        ("returns", day(1), day(5)), ("returns", day(20), None),
        ("Gone", day(1), day(3)), ("gone", day(20), None),
        ("new ", day(20), None),
    ]
    assert_same_rows(once, expected)
    assert_same_rows(update_periods(once, listed, "2024-12-25"), expected)


@pytest.fixture
def root(spark):
    folder = new_run_folder(spark, "test-allow-lists")
    views = [(a, "p1", "2024-11-01") for a in ("back", "other", "back")] + [("back", "p2", "2024-12-03")]
    ads = [("back", "p1", t, "2024-11-01") for t in ("click", "impression")]
    spark.createDataFrame(views, "advertiser_id STRING, product_id STRING, date STRING").write.parquet(f"{folder}/product_views.parquet")
    spark.createDataFrame(ads, "advertiser_id STRING, product_id STRING, type STRING, date STRING").write.parquet(f"{folder}/ads_views.parquet")
    spark.createDataFrame([("other",)], "advertiser_id STRING").write.parquet(f"{folder}/advertiser_ids.parquet")
    periods = [("back", day(1), day(2)), ("back", day(4), None), ("back", day(4), None), ("other", day(3), day(4))]
    spark.createDataFrame(periods, PERIODS_SCHEMA).write.parquet(f"{folder}/advertiser_ids_history.parquet")
    return folder


def test_backfill_of_an_advertiser_that_left_and_came_back(spark, root):
    got = batch.backfill_with_past_allow_lists(spark, root, "2024-11-30", "2024-12-05")
    row = lambda a, p, n, d: (R.TOP_PRODUCTS, a, p, n, None, None, None, day(d))
    expected = [row("back", "p1", 2, 1), row("other", "p1", 1, 3)]
    for d in (4, 5):
        expected += [row("back", "p1", 2, d), row("back", "p2", 1, d)]
    expected += [(R.TOP_CTR, "back", "p1", None, 1, 1, 1.0, day(d)) for d in (1, 4, 5)]
    assert_same_rows(got, expected)


def test_backfill_reads_the_updated_history(spark, root):
    history = new_run_folder(spark, "test-history")
    for today in ("2024-12-05", "2024-12-09"):
        updated = batch.update_allow_list_history(spark, root, today, history)
        assert {(r.advertiser_id, r.valid_to) for r in updated.where("valid_from >= '2024-12-04'").collect()} == {("back", day(5)), ("other", None)}
    got = batch.backfill_with_past_allow_lists(spark, root, "2024-12-05", "2024-12-06", history=history)
    assert {(r.advertiser_id, r.date) for r in got.collect()} == {("other", day(5)), ("other", day(6))}
