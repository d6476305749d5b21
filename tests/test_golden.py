"""Small hand-built cases with nulls, repeats, ties and bad input."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from vitrine.operators import lookups as L
from vitrine.operators import rankings as R
from vitrine.operators.counts import click_impression_counts, product_ctr
from vitrine.operators.events import active_events, assert_valid_dates
from vitrine.sources.tables import require_columns

RUN = dt.date(2024, 12, 1)
ALLOW = [("a1",), ("a1",), ("a2",), ("a4",), (None,)]


def expand(rows):
    return [r[:-1] for r in rows for _ in range(r[-1])]


def views_df(spark):
    rows = [
        ("a1", "p1", "2024-11-29", 2),
        ("a1", "p1", "2024-12-01", 1),
        ("a1", "p2", "2024-11-30", 2),
        ("a1", "p3", "2024-12-01", 2),
        ("a1", "p3", "2024-12-02", 5),
        ("a1", None, "2024-11-30", 4),
        ("a1", "p4", None, 9),
        ("a2", "p1", "2024-11-30", 1),
        ("a3", "p1", "2024-11-30", 7),
    ]
    return spark.createDataFrame(expand(rows), "advertiser_id STRING, product_id STRING, date STRING")


def ads_df(spark):
    rows = [
        ("a1", "p1", "click", "2024-11-29", 1),
        ("a1", "p1", "impression", "2024-11-30", 4),
        ("a1", "p1", "click", "2024-12-02", 3),
        ("a1", "p2", "click", "2024-12-01", 3),
        ("a1", "p2", "impression", "2024-12-01", 2),
        ("a1", "p3", "impression", "2024-11-30", 5),
        ("a1", "p4", "click", "2024-11-30", 2),
        ("a1", "p5", "click", "2024-11-30", 2),
        ("a1", "p5", "impression", "2024-11-30", 8),
        ("a2", "p1", "Click", "2024-11-30", 1),
        ("a2", "p1", "impression", "2024-11-30", 1),
        ("a3", "p1", "click", "2024-11-30", 1),
        ("a3", "p1", "impression", "2024-11-30", 1),
    ]
    return spark.createDataFrame(expand(rows), "advertiser_id STRING, product_id STRING, type STRING, date STRING")


def allow_df(spark):
    return spark.createDataFrame(ALLOW, "advertiser_id STRING")


def test_top_products_cumulative_ties_and_nulls(spark):
    got = R.top_products(views_df(spark), allow_df(spark), RUN).orderBy("advertiser_id", F.desc("views"), "product_id")
    assert [tuple(r) for r in got.collect()] == [
        ("a1", "p1", 3, RUN),
        ("a1", "p2", 2, RUN),
        ("a1", "p3", 2, RUN),
        ("a2", "p1", 1, RUN),
    ]
    cut = R.top_products(views_df(spark), allow_df(spark), RUN, k=2)
    assert sorted((r.advertiser_id, r.product_id) for r in cut.collect()) == [("a1", "p1"), ("a1", "p2"), ("a2", "p1")]


def test_top_ctr_needs_both_sides_and_may_exceed_one(spark):
    got = R.top_ctr(ads_df(spark), allow_df(spark), RUN)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("a1", "p1", 1, 4, 0.25, RUN),
        ("a1", "p2", 3, 2, 1.5, RUN),
        ("a1", "p5", 2, 8, 0.25, RUN),
    ]
    cut = R.top_ctr(ads_df(spark), allow_df(spark), RUN, k=2)
    assert sorted(r.product_id for r in cut.collect()) == ["p1", "p2"]


def test_click_impression_counts_keep_one_sided_pairs(spark):
    got = {(r.product_id): (r.clicks, r.impressions) for r in click_impression_counts(ads_df(spark), allow_df(spark), RUN).collect() if r.advertiser_id == "a1"}
    assert got == {"p1": (1, 4), "p2": (3, 2), "p3": (0, 5), "p4": (2, 0), "p5": (2, 8)}
    assert product_ctr(ads_df(spark), allow_df(spark), RUN).where("clicks = 0 OR impressions = 0").count() == 0


def test_timestamp_on_run_date_counts_and_ids_stay_text(spark):
    views = spark.createDataFrame(
        [("a1", "007", "2024-12-01 10:00:00"), ("a1", "NA", "2024-12-01T23:59:59"), ("a1", "007", "2024-12-02 00:00:00")],
        "advertiser_id STRING, product_id STRING, date STRING",
    )
    got = sorted(tuple(r) for r in R.top_products(views, allow_df(spark), RUN).collect())
    assert got == [("a1", "007", 1, RUN), ("a1", "NA", 1, RUN)]


def test_allow_list_duplicates_never_multiply_rows(spark):
    kept = active_events(views_df(spark), allow_df(spark), RUN)
    assert kept.where("advertiser_id = 'a1'").count() == 2 + 1 + 2 + 2 + 4


def test_missing_columns_raise(spark):
    with pytest.raises(ValueError):
        require_columns(views_df(spark).drop("date"), ("advertiser_id", "product_id", "date"))
    with pytest.raises(ValueError):
        require_columns(ads_df(spark).drop("type"), ("advertiser_id", "product_id", "type"))


def test_bad_date_of_inactive_advertiser_fails_the_run(spark):
    bad = views_df(spark).unionByName(
        spark.createDataFrame([("a3", "p1", "nope")], "advertiser_id STRING, product_id STRING, date STRING")
    )
    with pytest.raises(ValueError):
        assert_valid_dates(bad)
    assert_valid_dates(views_df(spark))
    for text in ("2024-02-30", "2024/12/22", "2024-12-01 24:00:00", " 2024-12-01", "2024-12-01\n"):
        one = spark.createDataFrame([(text,)], "date STRING")
        with pytest.raises(ValueError):
            assert_valid_dates(one)


STORED_VIEWS = [
    ("a1", "p1", 5, "2024-12-03"),
    ("a1", "p1", 6, "2024-12-04"),
    ("a1", "p2", 4, "2024-12-04"),
    ("a1", "p1", 7, "2024-12-08"),
    ("a1", "p2", 7, "2024-12-08"),
    ("a1", "p1", 8, "2024-12-10"),
    ("a1", "p2", 9, "2024-12-10"),
    ("a2", "p9", 1, "2024-12-01"),
]
STORED_CTR = [("a1", "p1", 1, 4, 0.25, "2024-12-02"), ("a1", "p2", 1, 2, 0.5, "2024-12-08")]


def stored(spark):
    v = spark.createDataFrame(STORED_VIEWS, "advertiser_id STRING, product_id STRING, views BIGINT, d STRING")
    c = spark.createDataFrame(
        STORED_CTR, "advertiser_id STRING, product_id STRING, clicks BIGINT, impressions BIGINT, ctr DOUBLE, d STRING"
    )
    return (
        v.withColumn("date", F.to_date("d")).drop("d"),
        c.withColumn("date", F.to_date("d")).drop("d"),
    )


def test_recommendations_latest_per_advertiser_and_table(spark):
    v, c = stored(spark)
    rec = {(r.advertiser_id, r.position): (r.product_id, r.views) for r in L.recommendations(v, "TopProducts").collect()}
    assert rec == {("a1", 1): ("p2", 9), ("a1", 2): ("p1", 8), ("a2", 1): ("p9", 1)}
    ctr = [(r.advertiser_id, r.product_id, r.ctr) for r in L.recommendations(c, "TopCTR").collect()]
    assert ctr == [("a1", "p2", 0.5)]
    doc = L.recommendation_documents(c, "TopCTR", advertiser="a2").first()
    assert json.loads(doc.document) == {"recommendations": []}
    with pytest.raises(ValueError):
        L.recommendation_documents(c, "topctr")


def test_history_seven_days_gaps_and_ties(spark):
    v, c = stored(spark)
    h = [(r.product_id, r.views, r.date.isoformat()) for r in L.history(v, "TopProducts", "a1").orderBy(F.desc("date")).collect()]
    assert h == [("p2", 9, "2024-12-10"), ("p1", 7, "2024-12-08"), ("p1", 6, "2024-12-04")]
    hc = [(r.product_id, r.ctr) for r in L.history(c, "TopCTR", "a1").orderBy(F.desc("date")).collect()]
    assert hc == [("p2", 0.5), ("p1", 0.25)]
    docs = {r.advertiser_id: json.loads(r.document) for r in L.history_documents(v, c).collect()}
    assert docs["a2"]["history"]["top_ctr"] == []
    assert docs["a1"]["history"]["top_products"][0] == {"product_id": "p2", "views": 9, "date": "2024-12-10"}


def test_stats_report_ctr_table_count(spark):
    v, c = stored(spark)
    s = L.advertiser_stats(v, c).first()
    assert (s.advertiser_count, s.top_products_advertisers, s.top_ctr_advertisers) == (1, 2, 1)
