"""Cumulative and daily counts per advertiser and product.

Every count is one ``groupBy`` with partial (map-side) aggregation, so a hot
advertiser or product is reduced to one row per input partition before the
shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.metrics import ctr
from vitrine.operators.events import AD_TYPES, CLICK, IMPRESSION, counted_events

KEYS = ["advertiser_id", "product_id"]


def view_counts(views: DataFrame, advertisers: DataFrame | None, run_date: str | dt.date | None) -> DataFrame:
    """Counted product views per (advertiser_id, product_id), no cut."""
    return (
        counted_events(views.select("advertiser_id", "product_id", "date"), advertisers, run_date)
        .groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("views"))
    )


def ad_events(ads: DataFrame, advertisers: DataFrame | None, run_date: str | dt.date | None) -> DataFrame:
    """Counted ad rows whose type is exactly 'click' or 'impression'."""
    typed = ads.select("advertiser_id", "product_id", "type", "date").where(F.col("type").isin(*AD_TYPES))
    return counted_events(typed, advertisers, run_date)


def click_impression_counts(ads: DataFrame, advertisers: DataFrame | None, run_date: str | dt.date | None) -> DataFrame:
    """Clicks and impressions per pair in one conditional aggregate.

    Pairs with only one of the two are kept with the other at 0.
    """
    return (
        ad_events(ads, advertisers, run_date)
        .groupBy(*KEYS)
        .agg(
            F.count_if(F.col("type") == CLICK).alias("clicks"),
            F.count_if(F.col("type") == IMPRESSION).alias("impressions"),
        )
    )


def with_ctr(counts: DataFrame) -> DataFrame:
    """Pairs with at least one click and one impression, with their CTR."""
    return counts.where((F.col("clicks") >= 1) & (F.col("impressions") >= 1)).withColumn("ctr", ctr())


def product_ctr(ads: DataFrame, advertisers: DataFrame | None, run_date: str | dt.date | None) -> DataFrame:
    return with_ctr(click_impression_counts(ads, advertisers, run_date))


def counted_rows(
    ads: DataFrame,
    views: DataFrame,
    advertisers: DataFrame | None,
    run_date: str | dt.date | None = None,
) -> DataFrame:
    """Counted rows of both logs on one narrow schema, before any aggregate.

    Each row is (advertiser_id, product_id, event_day) with 0/1 columns
    ``v``, ``c`` and ``i`` for a view, a click and an impression.
    """
    viewed = counted_events(views.select("advertiser_id", "product_id", "date"), advertisers, run_date).select(
        *KEYS, "event_day", F.lit(1).alias("v"), F.lit(0).alias("c"), F.lit(0).alias("i")
    )
    shown = ad_events(ads, advertisers, run_date).select(
        *KEYS,
        "event_day",
        F.lit(0).alias("v"),
        (F.col("type") == CLICK).cast("int").alias("c"),
        (F.col("type") == IMPRESSION).cast("int").alias("i"),
    )
    return viewed.unionByName(shown)


def summed(rows: DataFrame, *keys: str) -> DataFrame:
    """Views, clicks and impressions of :func:`counted_rows` summed per ``keys``."""
    return rows.groupBy(*keys).agg(
        F.sum("v").cast("bigint").alias("views"),
        F.sum("c").cast("bigint").alias("clicks"),
        F.sum("i").cast("bigint").alias("impressions"),
    )


def daily_event_counts(
    ads: DataFrame,
    views: DataFrame,
    advertisers: DataFrame | None,
    run_date: str | dt.date | None = None,
) -> DataFrame:
    """Views, clicks and impressions per (advertiser, product, event_day).

    Both logs are unioned onto one narrow schema and counted in one
    aggregate, so the two logs share a single shuffle.
    """
    return summed(counted_rows(ads, views, advertisers, run_date), *KEYS, "event_day")
