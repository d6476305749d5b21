"""A new deployment: CSV logs in, rankings published to an empty store, lookups from that store."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tests.test_golden import ads_df, allow_df, views_df
from vitrine.plans import batch, lookups
from vitrine.session import new_run_folder
from vitrine.sources.csv import write_csv
from vitrine.sources.store import RankingStore

EARLY = dt.datetime(2024, 11, 1)


def logs(spark) -> dict:
    arrived = lambda df: df if "received_at" in df.columns else df.withColumn("received_at", F.lit(EARLY))
    return {"ads_views": arrived(ads_df(spark)), "product_views": arrived(views_df(spark)), "advertiser_ids": allow_df(spark)}


def test_new_store_serves_what_the_daily_job_published_from_csv(spark):
    as_csv, as_parquet = new_run_folder(spark, "test-csv-logs"), new_run_folder(spark, "test-logs")
    for name, df in logs(spark).items():
        write_csv(df, f"{as_csv}/{name}.csv")
        df.write.parquet(f"{as_parquet}/{name}.parquet")
    store = RankingStore(spark, new_run_folder(spark, "test-new-store"))
    assert lookups.recommendations_top_products(spark, store.root).isEmpty()
    for day in (1, 2):
        got = batch.daily_rankings(spark, as_csv, store, first="2024-12-01").collect()
        assert {r.date for r in got} == {dt.date(2024, 12, day)}
    other = RankingStore(spark, new_run_folder(spark, "test-new-store"))
    expected = batch.daily_rankings(spark, as_parquet, other, "2024-12-02").collect()
    assert_same_rows(spark.createDataFrame(got, batch.RANKINGS_SCHEMA), expected)
    served = lookups.recommendations_top_products(spark, store.root)
    assert sorted((r.advertiser_id, r.product_id, r.views) for r in served.collect()) == sorted(
        (r.advertiser_id, r.product_id, r.views) for r in expected if r.model == "TopProducts"
    )
    assert batch.verify_published_rankings(spark, as_csv, "2024-12-02", store).isEmpty()


def test_incremental_run_stops_at_a_malformed_date(spark):
    root = new_run_folder(spark, "test-bad-date")
    tables = logs(spark)
    # Made up for the test: a row that arrives for the second run with a date that is none.
    bad = tables["product_views"].limit(1).withColumns({"date": F.lit("yesterday"), "received_at": F.lit(dt.datetime(2024, 12, 3, 5))})
    tables["product_views"] = tables["product_views"].unionByName(bad)
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    batch.incremental_rankings_as_received(spark, root, "2024-12-01", start="2024-12-01")
    with pytest.raises(ValueError, match="malformed"):
        batch.incremental_rankings_as_received(spark, root, "2024-12-02", start="2024-12-01")


def test_incremental_scans_are_bound_by_date_and_arrival(spark, sf001):
    log = batch.tables(spark, sf001).product_views
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = batch.arrived_for(log, dt.date(2024, 12, 5), False)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    plan = plan.split("PushedFilters:")[1]
    assert "GreaterThan(received_at" in plan and "LessThan(date,2024-12-06)" in plan
