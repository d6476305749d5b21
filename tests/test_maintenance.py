"""Mended logs and erased advertisers, with rows written by hand. All ids and events are made up for the tests."""

import datetime as dt

import pytest

from tests.conftest import as_multiset, assert_same_rows
from vitrine.operators.repair import mended, respellings
from vitrine.plans import maintenance
from vitrine.session import new_run_folder
from vitrine.sources.store import RankingStore
from vitrine.sources.tables import TOP_CTR_SCHEMA, TOP_PRODUCTS_SCHEMA, read_table
from vitrine.sources.versions import VersionedTable

ADS = "advertiser_id STRING, product_id STRING, type STRING, date STRING, received_at TIMESTAMP"
VIEWS = "advertiser_id STRING, product_id STRING, date STRING, received_at TIMESTAMP"
T = dt.datetime(2024, 12, 1, 12)


def test_one_spelling_for_each_id(spark):
    ads = spark.createDataFrame([
        ("A1", "p", "Click ", "x", T), ("a1", "P", "click", "x", T), ("A1", "P", "\tCLICK", "x", T),
        ("B", "q", None, None, T), ("b ", "q", None, None, T), (None, "P ", "click", "x", T), ("A1", None, "", "x", T),
    ], ADS)
    # The view of "P" decides between "p" and "P" for A1, and " Q" is another product than that of B.
    views = spark.createDataFrame([("A1", "P", "x", T), ("C", " Q", "x", T), ("C", " Q", "x", T), ("C", "q", "x", T)], VIEWS)
    changes = respellings(ads, views)
    new_ads, new_views = mended(ads, changes), mended(views, changes)
    assert_same_rows(new_ads, [("A1", "P", "click", "x", T), ("B", "q", None, None, T), (None, "P ", "click", "x", T), ("A1", None, "", "x", T)])
    assert_same_rows(new_views, [("A1", "P", "x", T), ("C", " Q", "x", T)])
    again = respellings(new_ads, new_views)
    assert again.isEmpty()
    assert_same_rows(mended(new_ads, again), new_ads.collect())


def test_mended_logs_lie_beside_the_originals(spark):
    root, out = new_run_folder(spark, "logs"), new_run_folder(spark, "mended")
    spark.createDataFrame([("A", "p", "click", "x", T), ("A", "p", "Click", "x", T)], ADS).write.parquet(f"{root}/ads_views.parquet")
    spark.createDataFrame([], VIEWS).write.parquet(f"{root}/product_views.parquet")
    expected = [("ads_views", "A", "p", "click", "x", T)]
    for _ in range(2):
        assert_same_rows(maintenance.repair_event_logs(spark, root, out), expected)
    assert read_table(spark, root, "ads_views").count() == 2
    assert_same_rows(maintenance.repair_event_logs(spark, out), expected)


LINES = [
    ("u/ads_views/d/1.csv", 1, "product_id,advertiser_id,type,date\r"), ("u/ads_views/d/1.csv", 2, 'p,"gone",click,never\r'),
    ("u/ads_views/d/1.csv", 3, ""), ("u/ads_views/d/1.csv", 4, "gone,here,click,2024-12-21"), ("u/ads_views/d/1.csv", 5, "p, gone,click,2024-12-21"),
    ("u/ads_views/d/2.csv", 1, "Advertiser_ID"), ("u/ads_views/d/2.csv", 2, "gone"), ("u/ads_views/d/3.csv", 2, "gone"),
]


@pytest.fixture
def store(spark):
    """Tables in which "gone" has left; "back" is listed again, "open" has an open period and "GONE" was never listed."""
    root = new_run_folder(spark, "held")
    day = dt.date(2024, 12, 1)
    left = dt.date(2024, 12, 31)
    rows = {
        "advertiser_ids": ([("here",), ("back",), (None,)], "advertiser_id STRING"),
        "advertiser_ids_history": (
            [("gone", day, left), ("gone", day, day), ("back", day, left), ("open", day, left), ("open", left, None), ("later", day, dt.date(2025, 1, 1)), ("unseen", day, day)],
            "advertiser_id STRING, valid_from DATE, valid_to DATE",
        ),
        "ads_views": ([(a, "p", "click", "x", T) for a in ("gone", "gone", "GONE", "gone ", "here", "here", "back", "open", "later", None)], ADS),
        "product_views": ([("here", "p", "x", T)], VIEWS),
        "stored_top_products": ([("gone", "p", 3, day), ("here", "p", 3, day)], TOP_PRODUCTS_SCHEMA),
        "stored_top_ctr_products": ([("gone", "p", 1, 2, 0.5, day)], TOP_CTR_SCHEMA),
        "upload_lines": (LINES, "file_name STRING, line_no BIGINT, line STRING"),
    }
    for name, (table, schema) in rows.items():
        spark.createDataFrame(table, schema).write.parquet(f"{root}/{name}.parquet")
    return root


REMOVED = {"ads_views": 2, "product_views": 0, "stored_top_products": 1, "stored_top_ctr_products": 1, "upload_lines": 1}


def contents(spark, store):
    published = RankingStore(spark, store)
    tables = {name: read_table(spark, store, name) for name in REMOVED if not name.startswith("stored")}
    tables |= {"stored_top_products": published.read("TopProducts"), "stored_top_ctr_products": published.read("TopCTR")}
    return {name: as_multiset(rows.collect()) for name, rows in tables.items()}


def test_departed_advertisers_leave_every_table(spark, store):
    report = maintenance.erase_departed_advertisers(spark, store, store)
    assert_same_rows(report, [(a, name, n if a == "gone" else 0) for a in ("gone", "unseen") for name, n in REMOVED.items()])
    after = contents(spark, store)
    assert sorted(str(r.advertiser_id) for r in read_table(spark, store, "ads_views").collect()) == ["GONE", "None", "back", "gone ", "here", "here", "later", "open"]
    assert_same_rows(read_table(spark, store, "upload_lines"), [line for line in LINES if line[2] != 'p,"gone",click,never\r'])
    assert after["stored_top_ctr_products"] == []
    assert maintenance.erase_departed_advertisers(spark, store, store).where("removed > 0").isEmpty()
    assert contents(spark, store) == after


def test_erasing_goes_on_after_a_stop(spark, store, monkeypatch):
    replace, calls = VersionedTable.replace, []

    def stops(self, *args, **kwargs):
        calls.append(self.path)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return replace(self, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "replace", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        maintenance.erase_departed_advertisers(spark, store, store)
    left = maintenance.erase_departed_advertisers(spark, store, store).where("removed > 0")
    assert left.count() == 2
    assert {name: len(rows) for name, rows in contents(spark, store).items()} == {
        "ads_views": 8, "product_views": 1, "stored_top_products": 1, "stored_top_ctr_products": 0, "upload_lines": 7,
    }
