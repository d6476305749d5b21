"""Hand-built cases for the reports over logs and stored tables."""

import datetime as dt

from vitrine.operators import log_audits as A
from vitrine.operators import store_audits as S

LOG = "advertiser_id STRING, product_id STRING, type STRING, date STRING, received_at TIMESTAMP"
VIEWS = "advertiser_id STRING, product_id STRING, date STRING, received_at TIMESTAMP"
T = dt.datetime(2024, 12, 1, 12)


def test_dropped_events_first_reason_in_order(spark):
    ads = spark.createDataFrame(
        [
            (None, "p1", "click", "nope", T),
            ("a9", "p1", "click", "nope", T),
            ("a1", "p1", "click", None, T),
            ("a1", "p1", "click", "2024-02-30", T),
            ("a1", None, "click", "2024-12-20", T),
            ("a1", None, "click", "2024-12-01", T),
            ("a1", "p1", "Click", "2024-12-01", T),
            ("a1", "p1", None, "2024-12-01", T),
            ("a1", "p1", "impression", "2024-12-01 23:59:59", T),
            ("a1", "p1", "impression", "2024-12-01 23:59:59", T),
        ],
        LOG,
    )
    views = spark.createDataFrame([("a1", "p1", "2024-12-01T10:00:00", T), ("a1 ", "p1", "2024-12-01", T)], VIEWS)
    allow = spark.createDataFrame([("a1",), ("a1",), (None,)], "advertiser_id STRING")
    got = {(r.log, r.reason): r.rows for r in A.dropped_events(ads, views, allow, "2024-12-15").collect()}
    assert got == {
        ("ads_views", "null_advertiser"): 1,
        ("ads_views", "inactive_advertiser"): 1,
        ("ads_views", "null_date"): 1,
        ("ads_views", "bad_date"): 1,
        ("ads_views", "after_run_date"): 1,
        ("ads_views", "null_product"): 1,
        ("ads_views", "other_type"): 2,
        ("ads_views", "counted"): 2,
        ("product_views", "counted"): 1,
        ("product_views", "inactive_advertiser"): 1,
    }
    assert sum(v for (log, _), v in got.items() if log == "ads_views") == ads.count()


def test_near_duplicate_ids_group_case_and_space_variants(spark):
    ads = spark.createDataFrame(
        [("ADV1", "SKU-1", "click", "2024-12-01", T), ("adv1", "sku-1", "click", "2024-12-01", T),
         ("ADV1 ", " SKU-1", "click", "2024-12-01", T), ("ADV2", "x", "click", "2024-12-01", T)],
        LOG,
    )
    views = spark.createDataFrame([("ADV1", "SKU-1", "2024-12-01", T)], VIEWS)
    allow = spark.createDataFrame([("ADV1",), ("ADV2",), ("adv2",)], "advertiser_id STRING")
    got = {(r.kind, r.advertiser_norm, r.product_norm): (r.spellings, r.rows)
           for r in A.near_duplicate_ids(ads, views, allow).collect()}
    assert got == {
        ("advertiser", "adv1", None): (["ADV1", "ADV1 ", "adv1"], 5),
        ("advertiser", "adv2", None): (["ADV2", "adv2"], 3),
        ("product", "adv1", "sku-1"): ([" SKU-1", "SKU-1", "sku-1"], 4),
    }


def test_stale_advertisers_and_missing_days(spark):
    views = spark.createDataFrame(
        [("a1", "p1", 3, dt.date(2024, 12, 1)), ("a1", "p1", 4, dt.date(2024, 12, 4)),
         ("a2", "p2", 1, dt.date(2024, 12, 1)), ("a2", "p2", 1, dt.date(2024, 12, 2))],
        "advertiser_id STRING, product_id STRING, views BIGINT, date DATE",
    )
    ctrs = spark.createDataFrame(
        [("a1", "p1", 1, 2, 0.5, dt.date(2024, 12, 4))],
        "advertiser_id STRING, product_id STRING, clicks BIGINT, impressions BIGINT, ctr DOUBLE, date DATE",
    )
    allow = spark.createDataFrame([("a1",)], "advertiser_id STRING")
    stale = [tuple(r) for r in S.stale_advertisers(views, ctrs, allow).collect()]
    assert stale == [("TopProducts", "a2", dt.date(2024, 12, 2), 2, False)]
    gaps = sorted(tuple(r) for r in S.missing_snapshot_days(views, ctrs).collect())
    assert gaps == [
        ("TopProducts", "advertiser", "a1", dt.date(2024, 12, 2)),
        ("TopProducts", "table", None, dt.date(2024, 12, 3)),
    ]
