"""Reports over the raw logs, for the people who run the daily job.

Reports count only ISO-dated rows and never stop on a malformed date;
``batch.validate_event_dates`` lists those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import log_audits as A
from vitrine.plans.common import REPORT_DATE, tables


def dropped_events_report(spark: SparkSession, root: str, run_date: str = REPORT_DATE) -> DataFrame:
    """Every log row the run leaves out, by log and first failing reason."""
    t = tables(spark, root)
    return A.dropped_events(t.ads_views, t.product_views, t.advertiser_ids, run_date)


def duplicate_event_rows(spark: SparkSession, root: str) -> DataFrame:
    """Log rows delivered more than once and their copy counts."""
    t = tables(spark, root)
    return A.duplicate_event_rows(t.ads_views, t.product_views)


def near_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids whose spellings differ only in case or surrounding white space."""
    t = tables(spark, root)
    return A.near_duplicate_ids(t.ads_views, t.product_views, t.advertiser_ids)


def event_type_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw event type values and which of them the CTR ranking counts."""
    return A.event_type_values(tables(spark, root).ads_views)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Rows per log and event day that missed that day's scheduled run."""
    t = tables(spark, root)
    return A.late_arrivals(t.ads_views, t.product_views)


def allow_list_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Events of each listed advertiser in each log."""
    t = tables(spark, root)
    return A.allow_list_coverage(t.advertiser_ids, t.ads_views, t.product_views)


def advertiser_activity_summary(spark: SparkSession, root: str, run_date: str = REPORT_DATE) -> DataFrame:
    """Cumulative activity of every listed advertiser up to the run date."""
    t = tables(spark, root)
    return A.advertiser_activity_summary(t.ads_views, t.product_views, t.advertiser_ids, run_date)


def first_seen_products(spark: SparkSession, root: str) -> DataFrame:
    """First event day and log of every active advertiser's products."""
    t = tables(spark, root)
    return A.first_seen_products(t.ads_views, t.product_views, t.advertiser_ids)


def daily_advertiser_ctr(spark: SparkSession, root: str) -> DataFrame:
    """Per active advertiser and event day: clicks, impressions and CTR."""
    t = tables(spark, root)
    return A.daily_advertiser_ctr(t.ads_views, t.advertiser_ids)


def ctr_anomalies(spark: SparkSession, root: str, run_date: str = REPORT_DATE) -> DataFrame:
    """Active pairs whose counts make CTR misleading or undefined."""
    t = tables(spark, root)
    return A.ctr_anomalies(t.ads_views, t.advertiser_ids, run_date)


def unranked_active_advertisers(spark: SparkSession, root: str, run_date: str = REPORT_DATE) -> DataFrame:
    """Listed advertisers with counted events but no stored ranking in a table."""
    t = tables(spark, root)
    return A.unranked_active_advertisers(
        t.ads_views, t.product_views, t.advertiser_ids, t.stored_top_products, t.stored_top_ctr, run_date
    )
