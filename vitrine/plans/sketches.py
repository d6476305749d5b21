"""Approximate reports for dashboards that can trade exactness for memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import sketches as K
from vitrine.plans.common import REPORT_DATE, tables


def approx_advertiser_count(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct advertisers in each stored ranking table."""
    t = tables(spark, root)
    return K.approx_advertiser_count(t.stored_top_products, t.stored_top_ctr)


def approx_distinct_products(spark: SparkSession, root: str, run_date: str = REPORT_DATE) -> DataFrame:
    """Estimated distinct viewed products per active advertiser up to the run date."""
    t = tables(spark, root)
    return K.approx_distinct_products(t.product_views, t.advertiser_ids, run_date)


def approx_top_products(spark: SparkSession, root: str, run_date: str = REPORT_DATE) -> DataFrame:
    """Approximate 20 most viewed products per active advertiser."""
    t = tables(spark, root)
    return K.approx_top_products(t.product_views, t.advertiser_ids, run_date)


def approx_views_quantiles(spark: SparkSession, root: str, run_date: str = REPORT_DATE) -> DataFrame:
    """Approximate p50, p90 and p99 of product views per active advertiser."""
    t = tables(spark, root)
    return K.approx_views_quantiles(t.product_views, t.advertiser_ids, run_date)
