"""Backtests of how far rankings look back, and learned click shares."""

import datetime as dt
import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from vitrine.operators.backtest import compare_histories
from vitrine.operators.click_shares import click_shares, with_positions
from vitrine.operators.counts import click_impression_counts
from vitrine.plans.common import tables

VIEWS = "advertiser_id STRING, product_id STRING, date STRING"
ADS = "advertiser_id STRING, product_id STRING, type STRING, date STRING"
RUN_DATE = dt.date(2024, 12, 15)


def test_recent_events_foresee_a_change_of_taste(spark):
    listed = spark.createDataFrame([("a",), ("a",)], "advertiser_id STRING")
    views = (
        [("a", "old", "2024-12-01")] * 3 + [("a", "new", "2024-12-03")] * 2
        + [("a", "new", "2024-12-04")] * 3 + [("a", "old", "2024-12-05")] + [("b", "new", "2024-12-04")]
    )
    ads = [("a", "new", "impression", "2024-12-01"), ("a", "new", "click", "2024-12-03"), ("a", "old", "click", "2024-12-05")]
    got = compare_histories(
        spark.createDataFrame(ads, ADS), spark.createDataFrame(views, VIEWS), listed, "2024-12-03", "2024-12-05", {"2 days": 2, "all": None}, days=2, k=1
    )
    day = lambda n: dt.date(2024, 12, n)
    assert_same_rows(got, [
        # On the 3rd only "new" is within two days; of all events "old" leads. On the 5th nothing follows.
        ("TopProducts", "2 days", day(3), 4, 3, 0.75), ("TopProducts", "all", day(3), 4, 1, 0.25),
        ("TopProducts", "2 days", day(4), 1, 0, 0.0), ("TopProducts", "all", day(4), 1, 0, 0.0),
        ("TopProducts", "2 days", day(5), 0, 0, None), ("TopProducts", "all", day(5), 0, 0, None),
        # Two days never hold both a click and an impression.
        ("TopCTR", "2 days", day(3), 1, 0, 0.0), ("TopCTR", "all", day(3), 1, 0, 0.0),
        ("TopCTR", "2 days", day(4), 1, 0, 0.0), ("TopCTR", "all", day(4), 1, 0, 0.0),
        ("TopCTR", "2 days", day(5), 0, 0, None), ("TopCTR", "all", day(5), 0, 0, None),
    ])


def log_loss(shares, later, share):
    """Mean log loss of a predicted share over the later clicks and impressions of the same pairs."""
    pairs = shares.join(later.withColumnsRenamed({"clicks": "c", "impressions": "i"}), ["advertiser_id", "product_id"])
    return pairs.agg(F.sum(-F.col("c") * F.log(share) - F.col("i") * F.log(1 - share)) / F.sum(F.col("c") + F.col("i"))).first()[0]


def test_click_shares_foresee_later_clicks(spark):
    t = tables(spark, data_dir("sf0.1"))
    shares = click_shares(t.ads_views, t.advertiser_ids, RUN_DATE).cache()
    assert shares.where("click_share <= 0 OR click_share >= 1").isEmpty()
    assert_same_rows(shares.drop("click_share"), click_impression_counts(t.ads_views, t.advertiser_ids, RUN_DATE).collect())
    later = click_impression_counts(t.ads_views.where(F.col("date") >= "2024-12-16"), t.advertiser_ids, None)
    of = lambda w: (F.sum("clicks").over(w) + 0.5) / (F.sum(F.col("clicks") + F.col("impressions")).over(w) + 1)
    guesses = shares.withColumns({"own": of(Window.partitionBy("advertiser_id", "product_id")), "all": of(Window.partitionBy("advertiser_id"))})
    learned, own, advertiser = (log_loss(guesses, later, F.col(c)) for c in ("click_share", "own", "all"))
    assert learned < min(own, advertiser)


def test_click_shares_of_few_events(spark):
    listed = spark.createDataFrame([("a",), ("b",)], "advertiser_id STRING")
    steady = [("a", p, "click" if i % 10 == 0 else "impression", f"2024-12-{1 + i % 14:02}") for p in ("p", "q") for i in range(200)]
    ads = spark.createDataFrame([*steady, ("a", "lucky", "click", "2024-12-15"), ("b", "only", "impression", "2024-12-15"), ("b", None, "click", "2024-12-15")], ADS)
    got = {r.product_id: r for r in with_positions(click_shares(ads, listed, RUN_DATE)).collect()}
    assert set(got) == {"p", "q", "lucky", "only"}
    assert got["lucky"].click_share < 0.5 and 0 < got["only"].click_share < 0.5
    assert (got["p"].position, got["q"].position, got["only"].position) == (2, 3, 1)
    later = ads.union(spark.createDataFrame([("a", "p", "click", "2024-12-16")] * 50, ADS))
    again = {r.product_id: r for r in with_positions(click_shares(later, listed, RUN_DATE)).collect()}
    assert all(math.isclose(again[p].click_share, r.click_share, rel_tol=1e-12) for p, r in got.items())
    assert with_positions(click_shares(ads.limit(0), listed, RUN_DATE)).isEmpty()


def test_positions_of_a_large_advertiser(spark):
    shares = spark.range(5000).select(
        F.when(F.col("id") % 3 == 0, "b").otherwise("a").alias("advertiser_id"), F.col("id").cast("string").alias("product_id"), (F.col("id") % 97 / 100).alias("click_share")
    )
    plain = F.row_number().over(Window.partitionBy("advertiser_id").orderBy(F.desc("click_share"), "product_id"))
    assert_same_rows(with_positions(shares), shares.withColumn("position", plain).collect())
