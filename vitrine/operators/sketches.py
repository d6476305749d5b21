"""Approximate answers from mergeable sketches with bounded memory.

Each sketch is built per input partition and merged after the shuffle, so a
group's memory is bounded by the sketch size, not by its rows:

* distinct counts: HyperLogLog++ (``approx_count_distinct``);
* heavy hitters: the frequent-items sketch behind ``approx_top_k``;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.counts import view_counts
from vitrine.operators.events import counted_events
from vitrine.operators.lookups import tagged

# Relative standard deviation of the distinct-count estimates (1%).
DISTINCT_RSD = 0.01
# Items the frequent-items sketch tracks per group.
TRACKED_ITEMS = 4096
# Hash buckets that each offer one product, for advertisers without frequent ones.
FILLER_BUCKETS = 256
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)


def approx_advertiser_count(stored_top_products: DataFrame, stored_top_ctr: DataFrame) -> DataFrame:
    """Estimated distinct advertisers per stored table."""
    return (
        tagged(stored_top_products, stored_top_ctr)
        .groupBy("model")
        .agg(F.approx_count_distinct("advertiser_id", DISTINCT_RSD).cast("double").alias("estimate"))
    )


def approx_distinct_products(views: DataFrame, advertisers: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Estimated distinct viewed products per active advertiser."""
    rows = counted_events(views.select("advertiser_id", "product_id", "date"), advertisers, run_date)
    return rows.groupBy("advertiser_id").agg(
        F.approx_count_distinct("product_id", DISTINCT_RSD).cast("double").alias("estimate")
    )


def approx_top_products(
    views: DataFrame, advertisers: DataFrame, run_date: str | dt.date, k: int = 20, tracked: int = TRACKED_ITEMS
) -> DataFrame:
    """Approximate top ``k`` viewed products per advertiser from raw events.

    The sketch sees every counted event without an exact per-product count
    first, so an advertiser's memory is bounded by ``tracked`` items.
    """
    rows = counted_events(views.select("advertiser_id", "product_id", "date"), advertisers, run_date)
    top = rows.groupBy("advertiser_id").agg(F.expr(f"approx_top_k(product_id, {int(k)}, {int(tracked)})").alias("top"))
    frequent = top.select("advertiser_id", F.explode("top").alias("t")).select(
        "advertiser_id",
        F.col("t.item").alias("product_id"),
        F.col("t.count").cast("bigint").alias("views_estimate"),
    )
    # In a large flat catalog no product is frequent; any of them then fills the list.
    any_product = (
        rows.groupBy("advertiser_id", F.pmod(F.xxhash64("product_id"), F.lit(FILLER_BUCKETS)).alias("bucket"))
        .agg(F.min("product_id").alias("product_id"))
        .select("advertiser_id", "product_id", F.lit(0).cast("bigint").alias("views_estimate"))
    )
    estimates = frequent.unionByName(any_product).groupBy("advertiser_id", "product_id").agg(F.max("views_estimate").alias("views_estimate"))
    best = Window.partitionBy("advertiser_id").orderBy(F.desc("views_estimate"), "product_id")
    return estimates.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).drop("position")


def approx_views_quantiles(views: DataFrame, advertisers: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Approximate quantiles of per-product cumulative views, per advertiser."""
    counts = view_counts(views, advertisers, run_date)
    q = F.percentile_approx("views", list(QUANTILES), QUANTILE_ACCURACY)
    return counts.groupBy("advertiser_id").agg(F.count(F.lit(1)).alias("products"), q.alias("q")).select(
        "advertiser_id",
        "products",
        *[F.col("q")[i].cast("bigint").alias(f"p{round(p * 100)}") for i, p in enumerate(QUANTILES)],
    )
