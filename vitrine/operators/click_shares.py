"""How likely a product's next ad event is a click, learned from past events.

A product's own share of clicks says little after a few impressions, so it is
mixed with its advertiser's share, and that with the share of all events:

    share = (clicks + weight * share above) / (events + weight)

Each weight is learned from the log. Every day is predicted from the days
before it, and the weight whose predictions come closest is taken.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import as_date
from vitrine.operators.counts import KEYS, ad_events
from vitrine.operators.events import CLICK
from vitrine.session import shared_root

# Weights to choose from, in events.
WEIGHTS = tuple(2.0 ** (i / 2) for i in range(41))


def mixed(clicks: Column, events: Column, above: Column, weight: float) -> Column:
    """The share of clicks in some events, mixed with the share of a larger group as if seen in ``weight`` events more."""
    return (clicks + F.lit(weight) * above) / (events + F.lit(weight))


def seen_before(daily: DataFrame, *keys: str) -> DataFrame:
    """Add the clicks and events of all earlier days: ``past_clicks``, ``past_events``."""
    earlier = Window.partitionBy(*keys).orderBy("event_day").rowsBetween(Window.unboundedPreceding, -1)
    return daily.withColumns({f"past_{c}": F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("clicks", "events")})


def learned_weight(days: DataFrame, above: Column) -> float:
    """The weight that predicts each day's clicks best; the largest if there are no events.

    ``days`` holds ``clicks, events, past_clicks, past_events``; ``above`` is the larger group's share.
    """
    def loss(weight: float) -> Column:
        share = mixed(F.col("past_clicks"), F.col("past_events"), above, weight)
        return F.sum(-F.col("clicks") * F.log(share) - (F.col("events") - F.col("clicks")) * F.log(1 - share))

    losses = days.agg(*(loss(w).alias(str(i)) for i, w in enumerate(WEIGHTS))).first()
    return min(zip((math.inf if x is None else x for x in losses), (-w for w in WEIGHTS)))[1] * -1


def click_shares(ads: DataFrame, advertisers: DataFrame | None, run_date: str | dt.date) -> DataFrame:
    """``clicks``, ``impressions`` and the predicted ``click_share`` of each pair with ad events up to ``run_date``."""
    shared_root(ads.sparkSession)
    click = F.count_if(F.col("type") == CLICK).alias("clicks")
    daily = ad_events(ads, advertisers, as_date(run_date)).groupBy(*KEYS, "event_day").agg(click, F.count("*").alias("events")).checkpoint()
    sums = [F.sum("clicks").alias("clicks"), F.sum("events").alias("events")]
    clicks, events = daily.agg(*sums).first()
    overall = F.lit(((clicks or 0) + 0.5) / ((events or 0) + 1))

    by_advertiser = seen_before(daily.groupBy("advertiser_id", "event_day").agg(*sums), "advertiser_id")
    weight = learned_weight(by_advertiser, overall)
    expected = by_advertiser.select("advertiser_id", "event_day", mixed(F.col("past_clicks"), F.col("past_events"), overall, weight).alias("above"))
    own_weight = learned_weight(seen_before(daily, *KEYS).join(expected, ["advertiser_id", "event_day"]), F.col("above"))

    above = daily.groupBy("advertiser_id").agg(*sums).select("advertiser_id", mixed(F.col("clicks"), F.col("events"), overall, weight).alias("above"))
    return daily.groupBy(*KEYS).agg(*sums).join(above, "advertiser_id").select(
        *KEYS,
        "clicks",
        (F.col("events") - F.col("clicks")).alias("impressions"),
        mixed(F.col("clicks"), F.col("events"), F.col("above"), own_weight).alias("click_share"),
    )


def with_positions(shares: DataFrame) -> DataFrame:
    """Add each product's ``position`` within its advertiser, the likeliest click first, then by the smaller id.

    An advertiser may have any number of products: rows are sorted over all
    tasks, numbered within each, and moved on by what the tasks before hold.
    """
    shared_root(shares.sparkSession)
    order = [F.desc("click_share"), F.col("product_id")]
    spread = shares.repartitionByRange("advertiser_id", *order).withColumn("slice", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy("advertiser_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ahead = spread.groupBy("advertiser_id", "slice").count().select("advertiser_id", "slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("ahead"))
    here = F.row_number().over(Window.partitionBy("advertiser_id", "slice").orderBy(*order))
    return spread.withColumn("here", here).join(ahead, ["advertiser_id", "slice"]).select(
        *shares.columns, (F.col("ahead") + F.col("here")).cast("int").alias("position")
    )
