"""How well rankings foresaw what happened next: published ones, and those that other rules would have made."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import as_date, event_day, text_between
from vitrine.operators.counts import KEYS, daily_event_counts, with_ctr
from vitrine.operators.events import CLICK
from vitrine.operators.lookups import tagged
from vitrine.operators.rankings import DEFAULT_K, MODELS, TOP_CTR, TOP_PRODUCTS, running_totals, top_k
from vitrine.session import shared_root

DAYS_AHEAD = 7
# How far back a ranking may look, in days; None for all events.
HISTORIES = {"7 days": 7, "28 days": 28, "all": None}
METRICS = ["views", "clicks", "impressions"]


def daily_outcomes(ads: DataFrame, views: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """What each ranking tries to foresee, per product and day: views for the ranking by views, clicks for that by CTR."""
    wanted = text_between("date", first, last) & F.col("product_id").isNotNull() & F.col("advertiser_id").isNotNull()
    rows = [
        log.where(wanted).select(F.lit(model).alias("model"), "advertiser_id", "product_id", event_day("date").alias("day"))
        for model, log in ((TOP_PRODUCTS, views), (TOP_CTR, ads.where(F.col("type") == CLICK)))
    ]
    return rows[0].unionByName(rows[1]).where(F.col("day").isNotNull()).groupBy("model", "advertiser_id", "product_id", "day").agg(F.count("*").alias("n"))


def before(outcomes: DataFrame, days: int = DAYS_AHEAD) -> DataFrame:
    """Repeat daily counts for each run date that they follow by up to ``days`` days, as ``date``."""
    return outcomes.withColumn("date", F.explode(F.sequence(F.date_sub("day", days), F.date_sub("day", 1)))).drop("day")


def backtest(ads: DataFrame, views: DataFrame, stored_top_products: DataFrame, stored_top_ctr: DataFrame, days: int = DAYS_AHEAD) -> DataFrame:
    """The share of the next ``days`` days' views or clicks that fell on the products of each published ranking.

    Events are counted per day before they meet the run dates, so the logs are
    read once and no raw row is repeated.
    """
    published = tagged(stored_top_products, stored_top_ctr).select("model", "advertiser_id", "product_id", "date").distinct()
    first, last = published.agg(F.min("date"), F.max("date")).first()
    if first is None:
        first = last = dt.date(1970, 1, 1)
    counts = daily_outcomes(ads, views, first + dt.timedelta(days=1), last + dt.timedelta(days=days))
    run, product = ["model", "advertiser_id", "date"], ["model", "advertiser_id", "product_id"]
    total = before(counts.groupBy("model", "advertiser_id", "day").agg(F.sum("n").alias("n")), days).groupBy(*run).agg(F.sum("n").alias("outcomes"))
    hits = (
        before(counts.join(published.select(*product), product, "left_semi"), days)
        .join(published, [*product, "date"])
        .groupBy(*run)
        .agg(F.sum("n").alias("hits"))
    )
    runs = published.groupBy(*run).agg(F.count("*").alias("recommended"))
    return runs.join(total, run, "left").join(hits, run, "left").select(
        *run,
        "recommended",
        F.coalesce("outcomes", F.lit(0)).cast("bigint").alias("outcomes"),
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        (F.coalesce("hits", F.lit(0)) / F.col("outcomes")).alias("hit_rate"),
    )


def totals_by_history(daily: DataFrame, start: dt.date, end: dt.date, histories: dict[str, int | None]) -> DataFrame:
    """Counts per ``history``, pair and ``date`` from ``start`` to ``end``, of the days that each history looks back on.

    A day's counts are added on that day and taken away once the history no
    longer reaches back to it, so no day is repeated for the dates it counts on.
    """
    gone = lambda days: F.date_add("event_day", days) if days else F.lit(None).cast("date")
    spans = F.array(*(F.struct(F.lit(name).alias("history"), gone(days).alias("gone")) for name, days in histories.items()))
    spanned = daily.where(F.col("event_day") <= F.lit(end)).withColumn("span", F.explode(spans))
    spanned = spanned.select(*KEYS, "event_day", *METRICS, "span.*").where(F.col("gone").isNull() | (F.col("gone") > F.lit(start)))
    change = F.explode(F.create_map(F.lit(1), F.greatest("event_day", F.lit(start)), F.lit(-1), F.col("gone"))).alias("sign", "day")
    changes = (
        spanned.select("history", *KEYS, *METRICS, change)
        .where(F.col("day") <= F.lit(end))
        .groupBy("history", *KEYS, "day")
        .agg(*(F.sum(F.col(m) * F.col("sign")).alias(m) for m in METRICS))
    )
    return running_totals(changes, METRICS, end, ["history", *KEYS])


def compare_histories(
    ads: DataFrame,
    views: DataFrame,
    advertisers: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    histories: dict[str, int | None] = HISTORIES,
    days: int = DAYS_AHEAD,
    k: int = DEFAULT_K,
) -> DataFrame:
    """How much of the next ``days`` days' views or clicks each ranking foresees, by how far back it looks.

    Returns one row per ``model``, ``history`` and ``date`` from ``start`` to
    ``end``, also where nothing is ranked: ``outcomes`` of all listed
    advertisers, ``hits`` on ranked products and their share ``hit_rate``, null
    without outcomes. The logs are read once and reduced to daily counts.
    """
    start, end = as_date(start), as_date(end)
    shared_root(ads.sparkSession)
    daily = daily_event_counts(ads, views, advertisers, end + dt.timedelta(days=days)).checkpoint()
    totals = totals_by_history(daily, start, end, histories)
    group = ("history", "advertiser_id", "date")
    by_views = top_k(totals.where("views > 0"), "views", k, by=group).withColumn("model", F.lit(TOP_PRODUCTS))
    by_ctr = top_k(with_ctr(totals), "ctr", k, by=group).withColumn("model", F.lit(TOP_CTR))
    ranked = by_views.select("model", "history", *KEYS, "date").union(by_ctr.select("model", "history", *KEYS, "date"))
    foreseen = F.explode(F.create_map(F.lit(TOP_PRODUCTS), F.col("views"), F.lit(TOP_CTR), F.col("clicks"))).alias("model", "n")
    counts = daily.where(F.col("event_day") > F.lit(start)).select(*KEYS, F.col("event_day").alias("day"), foreseen).where("n > 0")
    total = before(counts.groupBy("model", "day").agg(F.sum("n").alias("n")), days).groupBy("model", "date").agg(F.sum("n").alias("outcomes"))
    ahead = before(counts, days).where(F.col("date").between(F.lit(start), F.lit(end))).groupBy("model", *KEYS, "date").agg(F.sum("n").alias("n"))
    hits = ranked.join(ahead, ["model", *KEYS, "date"]).groupBy("model", "history", "date").agg(F.sum("n").alias("hits"))
    dates = ads.sparkSession.range((end - start).days + 1).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    every = dates.withColumn("model", F.explode(F.array(*map(F.lit, MODELS)))).withColumn("history", F.explode(F.array(*map(F.lit, histories))))
    return every.join(total, ["model", "date"], "left").join(hits, ["model", "history", "date"], "left").select(
        "model",
        "history",
        "date",
        F.coalesce("outcomes", F.lit(0)).cast("bigint").alias("outcomes"),
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        (F.coalesce("hits", F.lit(0)) / F.col("outcomes")).alias("hit_rate"),
    )
