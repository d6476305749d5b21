"""Top products per advertiser by cumulative views and by CTR.

Top-k is ``row_number`` over a window partitioned by advertiser, ordered by
the metric descending and product_id ascending (code-point order), so ties
fall to the smaller id and a ranking never exceeds ``k`` rows. Spark plans
this with a partial ``WindowGroupLimit`` before the shuffle, so each input
partition forwards at most ``k`` rows per advertiser and a hot advertiser
never brings its whole catalog to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import as_date
from vitrine.operators.allow_lists import keep_listed_on_date
from vitrine.operators.counts import KEYS, click_impression_counts, view_counts, with_ctr
from vitrine.operators.events import AD_TYPES, CLICK, IMPRESSION, counted_events

DEFAULT_K = 20
TOP_PRODUCTS = "TopProducts"
TOP_CTR = "TopCTR"
MODELS = (TOP_PRODUCTS, TOP_CTR)
# The metric each model ranks by.
MODEL_METRIC = {TOP_PRODUCTS: "views", TOP_CTR: "ctr"}

RANKING_COLUMNS = ("model", "advertiser_id", "product_id", "views", "clicks", "impressions", "ctr", "date")
TOP_PRODUCTS_COLUMNS = ("advertiser_id", "product_id", "views", "date")
TOP_CTR_COLUMNS = ("advertiser_id", "product_id", "clicks", "impressions", "ctr", "date")


def rank_order(metric: str) -> list[Column]:
    return [F.col(metric).desc(), F.col("product_id").asc()]


# Salt buckets of the two-phase top-k used when k is above Spark's own
# partial-limit threshold.
TOP_K_SALTS = 64


def _partial_limit_threshold(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000")
    return int(value)


def top_k(
    df: DataFrame,
    metric: str,
    k: int = DEFAULT_K,
    by: tuple[str, ...] = ("advertiser_id",),
    position: str | None = None,
) -> DataFrame:
    """First ``k`` rows per ``by`` group by ``metric`` desc, then product_id asc.

    With ``position`` set, the 1-based rank is kept under that name. For
    ``k`` above Spark's partial-limit threshold the ranking is done in two
    phases: first within ``TOP_K_SALTS`` buckets of each group (by a hash of
    product_id), then over those candidates, so no group's whole input
    reaches one task. The result is exact, since a group's top ``k`` lies in
    the union of its buckets' top ``k``.
    """
    name = position or "_position"
    order = rank_order(metric)
    if k > _partial_limit_threshold(df):
        salted = df.withColumn("_salt", F.pmod(F.xxhash64("product_id"), F.lit(TOP_K_SALTS)))
        first = Window.partitionBy(*by, "_salt").orderBy(*order)
        df = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_salt", "_r")
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return ranked if position else ranked.drop(name)


def sorted_ranking(df: DataFrame, metric: str) -> DataFrame:
    """A ranking for reading: advertiser ascending, then best first.

    Only for presentation; no operator needs a global order.
    """
    return df.orderBy(F.col("advertiser_id").asc(), *rank_order(metric))


def top_products(
    views: DataFrame,
    advertisers: DataFrame,
    run_date: str | dt.date,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Top ``k`` products per active advertiser by cumulative views up to ``run_date``."""
    day = as_date(run_date)
    return top_k(view_counts(views, advertisers, day), "views", k).select(
        *KEYS, "views", F.lit(day).alias("date")
    )


def top_ctr(
    ads: DataFrame,
    advertisers: DataFrame,
    run_date: str | dt.date,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Top ``k`` products per active advertiser by cumulative CTR up to ``run_date``.

    Only pairs with both clicks and impressions rank; CTR may exceed 1.
    """
    day = as_date(run_date)
    return top_k(with_ctr(click_impression_counts(ads, advertisers, day)), "ctr", k).select(
        *KEYS, "clicks", "impressions", "ctr", F.lit(day).alias("date")
    )


def as_rankings(top_products_df: DataFrame | None = None, top_ctr_df: DataFrame | None = None) -> DataFrame:
    """Both rankings in one frame, tagged by model, other metrics null."""
    parts = []
    if top_products_df is not None:
        parts.append(
            top_products_df.select(
                F.lit(TOP_PRODUCTS).alias("model"),
                *KEYS,
                F.col("views").cast("bigint"),
                F.lit(None).cast("bigint").alias("clicks"),
                F.lit(None).cast("bigint").alias("impressions"),
                F.lit(None).cast("double").alias("ctr"),
                F.col("date").cast("date"),
            )
        )
    if top_ctr_df is not None:
        parts.append(
            top_ctr_df.select(
                F.lit(TOP_CTR).alias("model"),
                *KEYS,
                F.lit(None).cast("bigint").alias("views"),
                F.col("clicks").cast("bigint"),
                F.col("impressions").cast("bigint"),
                F.col("ctr").cast("double"),
                F.col("date").cast("date"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_rankings(rankings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Inverse of :func:`as_rankings`: the views and the CTR ranking."""
    views = rankings.where(F.col("model") == TOP_PRODUCTS).select(*TOP_PRODUCTS_COLUMNS)
    ctrs = rankings.where(F.col("model") == TOP_CTR).select(*TOP_CTR_COLUMNS)
    return views, ctrs


def daily_rankings_of(
    ads: DataFrame,
    views: DataFrame,
    advertisers: DataFrame,
    run_date: str | dt.date,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Both rankings of one run date, tagged by model."""
    return as_rankings(top_products(views, advertisers, run_date, k), top_ctr(ads, advertisers, run_date, k))


def running_totals(daily: DataFrame, metrics: list[str], end: dt.date, keys: list[str] = KEYS) -> DataFrame:
    """Cumulative ``metrics`` of every pair on every day from its first day to ``end``.

    ``daily`` holds one row per (pair, day) with that day's counts; ``keys`` name the pair. Running
    sums per pair are repeated until the day before the pair's next change
    (or ``end``), so a pair keeps its counts on days without events. Rows per
    pair are bounded by the number of days.
    """
    pair = Window.partitionBy(*keys).orderBy("day")
    running = pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        *keys,
        "day",
        *[F.sum(m).over(running).cast("bigint").alias(m) for m in metrics],
        F.coalesce(F.date_sub(F.lead("day").over(pair), 1), F.lit(end)).alias("until"),
    ).select(*keys, F.explode(F.sequence("day", "until")).alias("date"), *metrics)


def cumulative_view_counts(views: DataFrame, advertisers: DataFrame, start, end) -> DataFrame:
    """Cumulative views per pair and day in ``[start, end]``; earlier events fold into ``start``."""
    start, end = as_date(start), as_date(end)
    daily = (
        counted_events(views.select(*KEYS, "date"), advertisers, end)
        .groupBy(*KEYS, F.greatest(F.col("event_day"), F.lit(start)).alias("day"))
        .agg(F.count(F.lit(1)).alias("views"))
    )
    return running_totals(daily, ["views"], end)


def cumulative_ad_counts(ads: DataFrame, advertisers: DataFrame, start, end) -> DataFrame:
    """Cumulative clicks and impressions per pair and day in ``[start, end]``."""
    start, end = as_date(start), as_date(end)
    daily = (
        counted_events(ads.select(*KEYS, "type", "date").where(F.col("type").isin(*AD_TYPES)), advertisers, end)
        .groupBy(*KEYS, F.greatest(F.col("event_day"), F.lit(start)).alias("day"))
        .agg(
            F.count_if(F.col("type") == CLICK).alias("clicks"),
            F.count_if(F.col("type") == IMPRESSION).alias("impressions"),
        )
    )
    return running_totals(daily, ["clicks", "impressions"], end)


def backfill_rankings(
    ads: DataFrame,
    views: DataFrame,
    advertisers: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    k: int = DEFAULT_K,
    only: dict[str, list] | None = None,
) -> DataFrame:
    """Both rankings of every run date from ``start`` to ``end`` in one job.

    Each log is scanned once and never joined to the calendar; equals the
    union of :func:`daily_rankings_of` for each date, with one allow-list for
    all dates. ``only`` maps a model to the run dates wanted for it, applied
    before the top-k sort.
    """
    if as_date(start) > as_date(end):
        raise ValueError(f"backfill range is empty: {start} is after {end}")

    def keep(df: DataFrame, model: str) -> DataFrame:
        if only is None:
            return df
        return df.where(F.col("date").isin([as_date(d) for d in only.get(model, [])]))

    by_views = top_k(
        keep(cumulative_view_counts(views, advertisers, start, end), TOP_PRODUCTS), "views", k, by=("advertiser_id", "date")
    )
    by_ctr = top_k(
        with_ctr(keep(cumulative_ad_counts(ads, advertisers, start, end), TOP_CTR)), "ctr", k, by=("advertiser_id", "date")
    )
    return as_rankings(by_views, by_ctr)


def backfill_with_allow_list_history(
    ads: DataFrame,
    views: DataFrame,
    periods: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Backfill where each run date uses the allow-list as it stood that day.

    ``periods`` holds (advertiser_id, valid_from, valid_to). An advertiser's
    ranking on a day depends only on its own events, so this is the backfill
    over everyone ever listed, kept where the advertiser was listed on that
    run date.
    """
    return keep_listed_on_date(backfill_rankings(ads, views, periods, start, end, k), periods).select(*RANKING_COLUMNS)
