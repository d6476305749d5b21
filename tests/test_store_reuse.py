"""Jobs that run again on the same store and output folder, and stores that start empty."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from vitrine.operators.sketches import approx_top_products
from vitrine.plans import batch
from vitrine.session import shared_root
from vitrine.sources.csv import read_csv, write_csv
from vitrine.sources.store import RankingStore


def test_catching_up_twice_appends_only_new_dates(spark, sf001):
    root = f"{shared_root(spark)}/{uuid.uuid4().hex}"
    store = RankingStore(spark, f"{root}/store")
    first = batch.catch_up_missed_runs(spark, sf001, store, "2024-12-20", "2024-12-21", out=f"{root}/out")
    assert {r.date for r in first.select("date").distinct().collect()} == {dt.date(2024, 12, 20), dt.date(2024, 12, 21)}
    again = batch.catch_up_missed_runs(spark, sf001, store, "2024-12-20", "2024-12-22", out=f"{root}/out")
    assert {r.date for r in again.select("date").distinct().collect()} == {dt.date(2024, 12, 22)}
    key = ["model", "advertiser_id", "product_id", "date"]
    assert store.read_all().groupBy(*key).count().where("count > 1").isEmpty()


def test_csv_keeps_outer_spaces_quotes_and_line_breaks(spark):
    ids = [("a1 ",), (" SKU-1",), ('5" x',), ("two\nlines",)]
    path = write_csv(spark.createDataFrame(ids, "id STRING"), f"{shared_root(spark)}/{uuid.uuid4().hex}")
    assert sorted(r.id for r in read_csv(spark, path).collect()) == sorted(i for i, in ids)


def test_flat_catalogs_still_fill_the_approximate_top_list(spark):
    views = spark.range(20000).select(F.lit("a").alias("advertiser_id"), F.col("id").cast("string").alias("product_id"), F.lit("2024-12-01").alias("date"))
    top = approx_top_products(views, spark.createDataFrame([("a",)], "advertiser_id STRING"), "2024-12-15")
    assert top.count() == 20
