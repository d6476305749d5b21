"""Ranking metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ctr(clicks: str | Column = "clicks", impressions: str | Column = "impressions") -> Column:
    """Clicks divided by impressions as a double, unrounded and uncapped.

    Null when there are no impressions, so it never divides by zero.
    """
    clicks = F.col(clicks) if isinstance(clicks, str) else clicks
    impressions = F.col(impressions) if isinstance(impressions, str) else impressions
    return F.try_divide(clicks.cast("double"), impressions.cast("double"))
