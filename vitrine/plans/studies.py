"""Studies of how products should be ranked: which history to use, and what to learn from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.backtest import compare_histories
from vitrine.operators.click_shares import click_shares, with_positions
from vitrine.plans.common import REPORT_DATE, SCHEDULE_START, tables


def compare_ranking_windows(spark: SparkSession, root: str, start: str = SCHEDULE_START, end: str = "2024-12-24") -> DataFrame:
    """How well rankings of the last 7 days, the last 28 days and all events foresee the next seven days.

    ``end`` should lie seven days before the last complete day of the logs.
    """
    t = tables(spark, root)
    return compare_histories(t.ads_views, t.product_views, t.advertiser_ids, start, end)


def learn_click_ranking(spark: SparkSession, root: str, run_date: str = REPORT_DATE) -> DataFrame:
    """Every product by how likely its next ad event is a click, so that none leads by luck after a few impressions."""
    t = tables(spark, root)
    return with_positions(click_shares(t.ads_views, t.advertiser_ids, run_date))
