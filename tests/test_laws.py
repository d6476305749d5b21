"""Laws of the writing jobs, and the shape of the physical plans."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tests.test_golden import RUN, ads_df, allow_df, stored, views_df
from vitrine.operators import rankings as R
from vitrine.operators.counts import daily_event_counts
from vitrine.operators.uploads import accepted_rows, classify_files
from vitrine.plans import batch
from vitrine.session import new_run_folder
from vitrine.sources.csv import read_csv, write_csv
from vitrine.sources.snapshots import read_snapshot, write_snapshot
from vitrine.sources.store import RankingStore
from vitrine.sources.tables import TOP_PRODUCTS_SCHEMA


def test_backfill_equals_union_of_daily_runs(spark):
    ads, views, allow = ads_df(spark), views_df(spark), allow_df(spark)
    start, end = dt.date(2024, 11, 28), dt.date(2024, 12, 3)
    back = R.backfill_rankings(ads, views, allow, start, end, k=2)
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    union = R.daily_rankings_of(ads, views, allow, days[0], k=2)
    for d in days[1:]:
        union = union.unionByName(R.daily_rankings_of(ads, views, allow, d, k=2))
    assert_same_rows(back, union.collect())


def test_publish_is_insert_ignore_and_idempotent(spark):
    v, c = stored(spark)
    store = RankingStore.create(spark, new_run_folder(spark, "test-store"), v, c)
    new = spark.createDataFrame(
        [("a1", "p1", 99, dt.date(2024, 12, 10)), ("a1", "p7", 1, dt.date(2024, 12, 10))], TOP_PRODUCTS_SCHEMA
    )
    batch_rows = R.as_rankings(new, None)
    first = store.publish(batch_rows, new_run_folder(spark, "test-publish"), dates=["2024-12-10"])
    assert sorted((r.product_id, r.views) for r in first.collect()) == [("p7", 1)]
    second = store.publish(batch_rows, new_run_folder(spark, "test-publish"), dates=["2024-12-10"])
    assert second.count() == 0
    day = store.read("TopProducts").where(F.col("date") == dt.date(2024, 12, 10))
    assert sorted((r.product_id, r.views) for r in day.collect()) == [("p1", 8), ("p2", 9), ("p7", 1)]


def test_empty_rerun_replaces_only_its_date(spark):
    root = new_run_folder(spark, "test-snapshots")
    v, _ = stored(spark)
    write_snapshot(v, root, "top_products", "2024-12-10")
    write_snapshot(v, root, "top_products", "2024-12-11")
    write_snapshot(v.where(F.lit(False)), root, "top_products", "2024-12-10")
    assert read_snapshot(spark, root, "top_products", "2024-12-10", TOP_PRODUCTS_SCHEMA).count() == 0
    assert read_snapshot(spark, root, "top_products", "2024-12-11", TOP_PRODUCTS_SCHEMA).count() == len(v.collect())


def test_csv_round_trip_by_header_name(spark):
    path = f"{new_run_folder(spark, 'test-csv')}/{uuid.uuid4().hex}"
    df = spark.createDataFrame(
        [("x", "007", "NA", 1 / 3), ("y", None, "a,\"b\"", 0.1 + 0.2)],
        "extra STRING, product_id STRING, advertiser_id STRING, ctr DOUBLE",
    )
    write_csv(df, path)
    back = read_csv(spark, path, "advertiser_id STRING, product_id STRING, ctr DOUBLE", ("advertiser_id",))
    assert sorted(tuple(r) for r in back.select("advertiser_id", "product_id", "ctr", "extra").collect()) == sorted(
        [("NA", "007", 1 / 3, "x"), ('a,"b"', None, 0.1 + 0.2, "y")]
    )


def test_upsert_does_not_depend_on_how_history_is_split(spark, sf001):
    state = new_run_folder(spark, "test-upsert")
    for day in ("2024-12-10", "2024-12-12", "2024-12-15"):
        merged = batch.upsert_cumulative_counts(spark, sf001, day=day, state=state)
    direct = batch.upsert_cumulative_counts(spark, sf001, day="2024-12-15")
    assert_same_rows(merged, direct.collect())


def test_daily_counts_sum_to_cumulative(spark):
    daily = daily_event_counts(ads_df(spark), views_df(spark), allow_df(spark), RUN)
    summed = daily.groupBy("advertiser_id", "product_id").agg(F.sum("views").alias("views")).where("views > 0")
    expected = R.top_products(views_df(spark), allow_df(spark), RUN, k=100).select("advertiser_id", "product_id", "views")
    assert_same_rows(summed, expected.collect())


def test_upload_parsing(spark):
    # Made-up upload files for the test.
    lines = [
        ("uploads/ads_views/2024-12-21/ads_views-a.csv", 1, 'date,"type",product_id,advertiser_id,campaign\r'),
        ("uploads/ads_views/2024-12-21/ads_views-a.csv", 2, '2024-12-21,click,"007","A,1",x\r'),
        ("uploads/ads_views/2024-12-21/ads_views-a.csv", 3, "\r"),
        ("uploads/ads_views/2024-12-21/ads_views-a.csv", 4, '2024-12-21 10:00:00,impression,,"say ""hi""",\r'),
        ("uploads/product_views/2024-12-22/product_views-b.csv", 1, "advertiser,product_id,date"),
        ("uploads/product_views/2024-12-22/product_views-b.csv", 2, "A1,p1,2024-12-22"),
        ("uploads/product_views/2024-12-23/product_views-c.csv", 1, "advertiser_id,product_id,date"),
        ("uploads/product_views/2024-12-23/product_views-c.csv", 2, "A1,p1,yesterday"),
        ("uploads/product_views/2024-12-24/product_views-d.csv", 1, "advertiser_id,product_id,date"),
        ("uploads/product_views/2024-12-24/product_views-d.csv", 2, "A1,p1,2024-12-24,extra"),
        ("uploads/advertiser_ids/2024-12-24/advertiser_ids-e.csv", 1, "advertiser_id"),
    ]
    df = spark.createDataFrame(lines, "file_name STRING, line_no BIGINT, line STRING")
    data, status = classify_files(df)
    st = {r.file_name.split("/")[-1]: (r.status, r.reason, r.data_lines, r.blank_lines) for r in status.collect()}
    assert st == {
        "ads_views-a.csv": ("accepted", None, 2, 1),
        "product_views-b.csv": ("rejected", "missing_column", 1, 0),
        "product_views-c.csv": ("rejected", "bad_date", 1, 0),
        "product_views-d.csv": ("rejected", "too_many_fields", 1, 0),
        "advertiser_ids-e.csv": ("accepted", None, 0, 0),
    }
    rows = sorted(tuple(r)[1:] for r in accepted_rows(data, status).collect())
    assert rows == [
        (2, "ads_views", "A,1", "007", "click", dt.date(2024, 12, 21)),
        (4, "ads_views", 'say "hi"', None, "impression", dt.date(2024, 12, 21)),
    ]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_ctr_plan_is_jvm_only_with_pushdown_and_partial_top_k(spark, sf001):
    t = batch.tables(spark, sf001)
    plan = _plan(R.top_ctr(t.ads_views, t.advertiser_ids, "2024-12-15"))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "LessThan(date,2024-12-16)" in plan
    assert "In(type, [click,impression])" in plan
    assert plan.count("WindowGroupLimit") >= 2


def test_incremental_as_received_continues_a_stored_state(spark, sf001):
    state = new_run_folder(spark, "test-received")
    batch.incremental_rankings_as_received(spark, sf001, run_date="2024-12-05", start="2024-12-01", state=state)
    continued = batch.incremental_rankings_as_received(spark, sf001, run_date="2024-12-08", start="2024-12-01", state=state)
    assert_same_rows(continued, batch.rankings_as_received(spark, sf001, run_date="2024-12-08").collect())
    again = batch.incremental_rankings_as_received(spark, sf001, run_date="2024-12-08", state=state)
    assert_same_rows(again, continued.collect())


def test_large_k_uses_exact_salted_top_k(spark, sf001):
    from vitrine.operators.counts import view_counts

    t = batch.tables(spark, sf001)
    counts = view_counts(t.product_views, t.advertiser_ids, "2024-12-15")
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "5")
    try:
        salted = R.top_k(counts, "views", 30, position="position")
        assert "_salt" in salted._jdf.queryExecution().optimizedPlan().toString()
        salted_rows = salted.collect()
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")
    plain = R.top_k(counts, "views", 30, position="position")
    assert_same_rows(spark.createDataFrame(salted_rows, plain.schema), plain.collect())


def test_daily_run_without_filtered_snapshot_gives_the_same_rankings(spark, sf001):
    t = batch.tables(spark, sf001)
    results = []
    for flag in (True, False):
        store = RankingStore.create(spark, new_run_folder(spark, "test-daily"), t.stored_top_products, t.stored_top_ctr)
        results.append(batch.daily_rankings(spark, sf001, store, "2024-12-21", filtered_snapshot=flag).collect())
    assert_same_rows(_df(spark, results[1]), results[0])


def _df(spark, rows):
    from vitrine.plans.batch import RANKINGS_SCHEMA

    return spark.createDataFrame(rows, RANKINGS_SCHEMA)


def test_upload_with_short_path_is_rejected_not_an_error(spark):
    # Made-up upload lines for the test.
    df = spark.createDataFrame([("loose.csv", 1, "advertiser_id"), ("loose.csv", 2, "a1")], "file_name STRING, line_no BIGINT, line STRING")
    _, status = classify_files(df)
    assert [(r.kind, r.status, r.reason) for r in status.collect()] == [(None, "rejected", "missing_column")]


def test_empty_backfill_range_is_an_error(spark):
    import pytest

    with pytest.raises(ValueError):
        R.backfill_rankings(ads_df(spark), views_df(spark), allow_df(spark), "2024-12-05", "2024-12-01")


def test_publish_works_on_any_ranking_tables(spark):
    from vitrine.sources.store import RankingTables

    class MemoryTables(RankingTables):
        """Ranking tables kept as in-session DataFrames, standing in for a database."""

        def __init__(self, views, ctrs):
            self.spark = spark
            self.tables = {"TopProducts": views, "TopCTR": ctrs}

        def read(self, model):
            return self.tables[model]

        def append(self, model, rows):
            self.tables[model] = self.tables[model].unionByName(spark.createDataFrame(rows.collect(), rows.schema))

    v, c = stored(spark)
    tables = MemoryTables(v, c)
    new = R.as_rankings(
        spark.createDataFrame([("a1", "p1", 99, dt.date(2024, 12, 10)), ("a1", "p7", 1, dt.date(2024, 12, 10))], TOP_PRODUCTS_SCHEMA),
        spark.createDataFrame(
            [("a1", "p2", 1, 2, 0.5, dt.date(2024, 12, 8)), ("a3", "p1", 2, 4, 0.5, dt.date(2024, 12, 8))],
            "advertiser_id STRING, product_id STRING, clicks BIGINT, impressions BIGINT, ctr DOUBLE, date DATE",
        ),
    )
    appended = tables.publish(new, new_run_folder(spark, "test-memory-publish"))
    assert sorted((r.model, r.advertiser_id, r.product_id) for r in appended.collect()) == [
        ("TopCTR", "a3", "p1"),
        ("TopProducts", "a1", "p7"),
    ]
    assert tables.publish(new, new_run_folder(spark, "test-memory-publish")).count() == 0


def test_backfill_rerun_replaces_dates_that_became_empty(spark):
    from vitrine.sources.snapshots import write_snapshots_by_date

    root = new_run_folder(spark, "test-by-date")
    v, _ = stored(spark)
    write_snapshots_by_date(v, root, "rankings", dates=[dt.date(2024, 12, 4), dt.date(2024, 12, 10)])
    write_snapshots_by_date(
        v.where(F.col("date") == dt.date(2024, 12, 10)), root, "rankings",
        dates=[dt.date(2024, 12, 4), dt.date(2024, 12, 10)],
    )
    back = read_snapshot(spark, root, "rankings", "2024-12-04", TOP_PRODUCTS_SCHEMA)
    assert back.count() == 0
    assert read_snapshot(spark, root, "rankings", "2024-12-10", TOP_PRODUCTS_SCHEMA).count() == 2
