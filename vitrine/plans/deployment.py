"""Jobs that run a whole deployment: from delivered files to answers for the recommendation service."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import as_date
from vitrine.operators import lookups as L
from vitrine.operators import rankings as R
from vitrine.operators.events import active_events
from vitrine.plans.batch import daily_rankings, snapshot_folder, snapshot_rankings, staging_folder
from vitrine.plans.common import SCHEDULE_END, SCHEDULE_START, output_folder, tables, validated_logs
from vitrine.sources.snapshots import read_snapshot, write_snapshot
from vitrine.sources.store import RankingTables
from vitrine.sources.tables import TOP_CTR_SCHEMA, TOP_PRODUCTS_SCHEMA


def _both(store: RankingTables, answer) -> DataFrame:
    """What the store answers for each model, in one frame; the other model's metric is null."""
    parts = [answer(store.read(model), model).withColumn("model", F.lit(model)) for model in R.MODELS]
    return parts[0].unionByName(parts[1], allowMissingColumns=True)


def daily_rankings_from_csv(
    spark: SparkSession, root: str, run_date: str, k: int = R.DEFAULT_K, out: str | None = None
) -> DataFrame:
    """The daily job on delivered CSV files, with its results as CSV.

    ``root`` holds ``ads_views.csv``, ``product_views.csv`` and
    ``advertiser_ids.csv``, each a headed file or a folder of them. Both
    filtered logs and both rankings are written as the run date's snapshots.
    Returns the rankings as read back from there.
    """
    t = tables(spark, root)
    ads, views = validated_logs(t)
    advertisers = t.advertiser_ids
    folder = output_folder(spark, "daily_rankings_from_csv", out)
    for name, log in (("filtered_ads_views", ads), ("filtered_product_views", views)):
        write_snapshot(active_events(log, advertisers, run_date).drop("event_day"), folder, name, run_date, "csv")
    write_snapshot(R.top_products(views, advertisers, run_date, k), folder, "top_products", run_date, "csv")
    write_snapshot(R.top_ctr(ads, advertisers, run_date, k), folder, "top_ctr_products", run_date, "csv")
    return R.as_rankings(
        read_snapshot(spark, folder, "top_products", run_date, TOP_PRODUCTS_SCHEMA, "csv"),
        read_snapshot(spark, folder, "top_ctr_products", run_date, TOP_CTR_SCHEMA, "csv"),
    )


def refresh_recommendations(spark: SparkSession, root: str, store: RankingTables, run_date: str | None = None) -> DataFrame:
    """Publish the next (or the given) day's rankings, then answer every advertiser's recommendations from the store."""
    daily_rankings(spark, root, store, run_date)
    return _both(store, L.recommendations).select("model", "advertiser_id", "position", "product_id", "views", "ctr", "date")


def start_new_store(
    spark: SparkSession,
    root: str,
    store: RankingTables,
    start: str = SCHEDULE_START,
    end: str = SCHEDULE_END,
    days_at_once: int = 14,
    out: str | None = None,
) -> DataFrame:
    """Publish every run date into a new store, then answer each advertiser's seven-day history from it.

    Dates are published in order, ``days_at_once`` together. A job that was
    stopped goes on with the dates it was busy with; as the first write wins,
    those of them that were stored already stay as they are.
    """
    first, last = as_date(start), as_date(end)
    done = {r.model: r.date for r in store.read_all().groupBy("model").agg(F.max("date").alias("date")).collect()}
    reached = min(done.get(model, first) for model in R.MODELS)
    first += dt.timedelta(days=max(0, (min(reached, last) - first).days) // days_at_once * days_at_once)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    t = tables(spark, root)
    ads, views = validated_logs(t)
    folder = snapshot_folder(spark, store, "start_new_store", out)
    rankings = snapshot_rankings(R.backfill_rankings(ads, views, t.advertiser_ids, first, last), folder, days)
    for i in range(0, len(days), days_at_once):
        store.publish(rankings, staging_folder(spark, folder), dates=days[i : i + days_at_once])
    return _both(store, L.history).select("model", "advertiser_id", "date", "product_id", "views", "ctr")
