"""Reports over the raw logs: what the rankings count, drop, repeat or miss."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import as_date, event_day, is_malformed_date, utc_instant
from vitrine.functions.ids import normal_form
from vitrine.functions.metrics import ctr
from vitrine.operators.counts import KEYS, click_impression_counts, counted_rows
from vitrine.operators.events import AD_TYPES, CLICK, IMPRESSION, as_event_log, counted_events, listed_ids

ADS_LOG = "ads_views"
VIEWS_LOG = "product_views"


def both_logs(ads: DataFrame, views: DataFrame) -> DataFrame:
    """Both logs on one schema: log, ids, type (null for views), date, received_at."""
    return as_event_log(ads, ADS_LOG).unionByName(as_event_log(views, VIEWS_LOG))


def with_listed_flag(events: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Adds ``listed``: whether advertiser_id exactly matches a listed id.

    The allow-list is de-duplicated first so the outer join never
    multiplies rows.
    """
    listed = listed_ids(advertisers).distinct().withColumn("listed", F.lit(True))
    return events.join(listed, "advertiser_id", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))


def date_problems(ads: DataFrame, views: DataFrame) -> DataFrame:
    """Malformed date texts of both logs with how many rows carry each."""
    return (
        both_logs(ads, views)
        .where(is_malformed_date("date"))
        .groupBy("log", "date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def dropped_events(ads: DataFrame, views: DataFrame, advertisers: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Every log row by the first reason the daily run leaves it out (or 'counted')."""
    day = as_date(run_date)
    parsed = event_day("date")
    reason = (
        F.when(F.col("advertiser_id").isNull(), "null_advertiser")
        .when(~F.col("listed"), "inactive_advertiser")
        .when(F.col("date").isNull(), "null_date")
        .when(parsed.isNull(), "bad_date")
        .when(parsed > F.lit(day), "after_run_date")
        .when(F.col("product_id").isNull(), "null_product")
        .when((F.col("log") == ADS_LOG) & (F.col("type").isNull() | ~F.col("type").isin(*AD_TYPES)), "other_type")
        .otherwise("counted")
    )
    rows = both_logs(ads, views).select("log", "advertiser_id", "product_id", "type", "date")
    return (
        with_listed_flag(rows, advertisers)
        .groupBy("log", reason.alias("reason"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def duplicate_event_rows(ads: DataFrame, views: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once in their log, with copy counts."""
    cols = ["log", "advertiser_id", "product_id", "type", "date", "received_at"]
    return (
        both_logs(ads, views)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def near_duplicate_ids(ads: DataFrame, views: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Ids whose spellings differ only in case or surrounding white space.

    Each log is scanned once: rows are counted per raw (advertiser, product)
    pair, and both groupings are derived from those counts, so a hot id is
    one row before it is grouped under its normal form.
    """
    pairs = (
        ads.select(*KEYS)
        .unionByName(views.select(*KEYS))
        .groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    adv_rows = (
        pairs.select("advertiser_id", "n")
        .unionByName(advertisers.select("advertiser_id", F.lit(1).cast("bigint").alias("n")))
        .groupBy("advertiser_id")
        .agg(F.sum("n").alias("n"))
    )
    adv = (
        adv_rows.groupBy(normal_form("advertiser_id").alias("advertiser_norm"))
        .agg(F.array_sort(F.collect_list("advertiser_id")).alias("spellings"), F.sum("n").alias("rows"))
        .where(F.size("spellings") >= 2)
        .select(
            F.lit("advertiser").alias("kind"),
            "advertiser_norm",
            F.lit(None).cast("string").alias("product_norm"),
            "spellings",
            F.col("rows").cast("bigint").alias("rows"),
        )
    )
    # Null ids form groups whose spelling list is empty (collect_list skips
    # nulls), so they never qualify; filtering them out early would keep the
    # two groupings from sharing one scan of each log.
    prod_rows = pairs.groupBy(normal_form("advertiser_id").alias("advertiser_norm"), "product_id").agg(
        F.sum("n").alias("n")
    )
    prod = (
        prod_rows.groupBy("advertiser_norm", normal_form("product_id").alias("product_norm"))
        .agg(F.array_sort(F.collect_list("product_id")).alias("spellings"), F.sum("n").alias("rows"))
        .where(F.size("spellings") >= 2)
        .select(
            F.lit("product").alias("kind"), "advertiser_norm", "product_norm", "spellings",
            F.col("rows").cast("bigint").alias("rows"),
        )
    )
    return adv.unionByName(prod)


def event_type_values(ads: DataFrame) -> DataFrame:
    """Each raw type value (null included), its rows and what CTR counts it as."""
    return (
        ads.groupBy("type")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("counted_as", F.when(F.col("type").isin(*AD_TYPES), F.col("type")))
    )


def late_arrivals(ads: DataFrame, views: DataFrame, fire_hour: int = 23) -> DataFrame:
    """Rows per event day that arrived after that day's run fired (D+1 at 23:00 UTC)."""
    fired = utc_instant(F.col("event_day"), 24 + fire_hour)
    delay_hours = (F.unix_micros("received_at") - F.unix_micros(fired)).cast("double") / 3.6e9
    late = F.col("received_at") > fired
    return (
        both_logs(ads, views)
        .select("log", "received_at", event_day("date").alias("event_day"))
        .where(F.col("event_day").isNotNull())
        .groupBy("log", "event_day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(late).alias("late"),
            F.max(F.when(late, delay_hours)).alias("max_delay_hours"),
        )
    )


def allow_list_coverage(advertisers: DataFrame, ads: DataFrame, views: DataFrame) -> DataFrame:
    """Rows of each log per distinct listed advertiser, all dates and types."""
    per_log = (
        both_logs(ads, views)
        .select("log", "advertiser_id")
        .where(F.col("advertiser_id").isNotNull())
        .groupBy("advertiser_id")
        .agg(
            F.count_if(F.col("log") == ADS_LOG).alias("ad_events"),
            F.count_if(F.col("log") == VIEWS_LOG).alias("product_view_events"),
        )
    )
    return (
        listed_ids(advertisers)
        .distinct()
        .join(per_log, "advertiser_id", "left")
        .select(
            "advertiser_id",
            F.coalesce("ad_events", F.lit(0)).cast("bigint").alias("ad_events"),
            F.coalesce("product_view_events", F.lit(0)).cast("bigint").alias("product_view_events"),
        )
    )


def advertiser_activity_summary(
    ads: DataFrame, views: DataFrame, advertisers: DataFrame, run_date: str | dt.date
) -> DataFrame:
    """Cumulative activity of every listed advertiser up to ``run_date``.

    Per-pair totals are formed first (one shuffle), so the per-advertiser
    aggregate sees one row per product, and listed advertisers without
    activity get zeros.
    """
    per_pair = counted_rows(ads, views, advertisers, run_date).groupBy(*KEYS).agg(
        F.sum("v").alias("views"),
        F.sum("c").alias("clicks"),
        F.sum("i").alias("impressions"),
        F.min("event_day").alias("first_day"),
        F.max("event_day").alias("last_day"),
    )
    per_adv = per_pair.groupBy("advertiser_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("views").alias("views"),
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        listed_ids(advertisers)
        .distinct()
        .join(per_adv, "advertiser_id", "left")
        .select(
            "advertiser_id",
            F.coalesce("products", zero).alias("products"),
            F.coalesce(F.col("views").cast("bigint"), zero).alias("views"),
            F.coalesce(F.col("clicks").cast("bigint"), zero).alias("clicks"),
            F.coalesce(F.col("impressions").cast("bigint"), zero).alias("impressions"),
            ctr(F.col("clicks"), F.col("impressions")).alias("ctr"),
            "first_day",
            "last_day",
        )
    )


def first_seen_products(ads: DataFrame, views: DataFrame, advertisers: DataFrame) -> DataFrame:
    """First event day and log of each active pair, over all days and types."""
    rows = counted_events(both_logs(ads, views).select("log", *KEYS, "date"), advertisers)
    return (
        rows.groupBy(*KEYS)
        .agg(
            F.min("event_day").alias("first_day"),
            F.min(F.when(F.col("log") == VIEWS_LOG, F.col("event_day"))).alias("_first_view"),
            F.count(F.lit(1)).alias("events"),
        )
        .select(
            *KEYS,
            "first_day",
            F.when(F.col("_first_view") == F.col("first_day"), F.lit(VIEWS_LOG))
            .otherwise(F.lit(ADS_LOG))
            .alias("first_log"),
            "events",
        )
    )


def daily_advertiser_ctr(ads: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Clicks, impressions and CTR per active advertiser and event day."""
    rows = counted_events(
        ads.select(*KEYS, "type", "date").where(F.col("type").isin(*AD_TYPES)), advertisers
    )
    return (
        rows.groupBy("advertiser_id", "event_day")
        .agg(
            F.count_if(F.col("type") == CLICK).alias("clicks"),
            F.count_if(F.col("type") == IMPRESSION).alias("impressions"),
        )
        .withColumn("ctr", ctr())
    )


def ctr_anomalies(ads: DataFrame, advertisers: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Pairs with more clicks than impressions, by why CTR misleads."""
    return (
        click_impression_counts(ads, advertisers, run_date)
        .where(F.col("clicks") > F.col("impressions"))
        .withColumn(
            "reason",
            F.when(F.col("impressions") == 0, "clicks_without_impressions").otherwise("ctr_above_one"),
        )
    )


def unranked_active_advertisers(
    ads: DataFrame,
    views: DataFrame,
    advertisers: DataFrame,
    stored_top_products: DataFrame,
    stored_top_ctr: DataFrame,
    run_date: str | dt.date,
) -> DataFrame:
    """Listed advertisers with counted rows but no stored ranking in a model's table."""
    viewed = counted_events(views.select(*KEYS, "date"), advertisers, run_date).groupBy("advertiser_id").agg(
        F.count(F.lit(1)).alias("events")
    )
    shown = (
        counted_events(ads.select(*KEYS, "type", "date").where(F.col("type").isin(*AD_TYPES)), advertisers, run_date)
        .groupBy("advertiser_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    tp = viewed.join(stored_top_products.select("advertiser_id"), "advertiser_id", "left_anti").select(
        F.lit("TopProducts").alias("model"), "advertiser_id", "events"
    )
    tc = shown.join(stored_top_ctr.select("advertiser_id"), "advertiser_id", "left_anti").select(
        F.lit("TopCTR").alias("model"), "advertiser_id", "events"
    )
    return tp.unionByName(tc)
