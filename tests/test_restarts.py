"""Jobs that stop halfway, go on, or meet rows that come late."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tests.test_golden import allow_df
from vitrine.operators.rankings import as_rankings
from vitrine.plans import batch, deployment, lookups
from vitrine.session import new_run_folder
from vitrine.sources.csv import read_csv, write_csv
from vitrine.sources.store import RankingStore, RankingTables
from vitrine.sources.tables import TOP_CTR_SCHEMA, TOP_PRODUCTS_SCHEMA
from vitrine.sources.versions import VersionedTable

VIEWS = "advertiser_id STRING, product_id STRING, date STRING, received_at TIMESTAMP"
ADS = "advertiser_id STRING, product_id STRING, type STRING, date STRING, received_at TIMESTAMP"
# Ids that a careless CSV chain would change.
DIFFICULT = ["a1 ", " a1", 'say "hi"', "a,b", "two\nlines", "cr\r\nlf", "007", "NA", "null", "\\N", '"', "é'"]


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 12, day, 12)


def write_logs(spark, root, views, ads=()):
    for name, rows, schema in (("product_views", views, VIEWS), ("ads_views", ads, ADS)):
        spark.createDataFrame(list(rows), schema).write.mode("append").parquet(f"{root}/{name}.parquet")


def test_rows_that_come_late_count_once(spark):
    root, state = new_run_folder(spark, "test-late"), new_run_folder(spark, "test-state")
    allow_df(spark).write.parquet(f"{root}/advertiser_ids.parquet")
    counts = lambda day: {(r.product_id, r.views, r.clicks, r.as_of.day) for r in batch.upsert_cumulative_counts(spark, root, day, state).collect()}
    write_logs(spark, root, [("a1", "p1", "2024-12-01", at(1)), ("a1", "p1", "2024-12-02", at(2)), ("a1", "p1", "2024-12-03", at(2))])
    assert counts("2024-12-02") == {("p1", 2, 0, 2)}
    # For a day merged long ago, for the day merged last, and for the next one.
    write_logs(spark, root, [("a1", "p1", "2024-12-01", at(3)), ("a1", "p2", "2024-12-02", at(3)), ("a1", "p1", "2024-12-04", at(4))], [("a1", "p1", "click", "2024-12-01", at(3))])
    assert counts("2024-12-02") == {("p1", 3, 1, 2), ("p2", 1, 0, 2)}
    assert counts("2024-12-03") == {("p1", 4, 1, 3), ("p2", 1, 0, 3)}
    assert counts("2024-12-03") == {("p1", 4, 1, 3), ("p2", 1, 0, 3)}
    # An advertiser that joins the list later comes with its history.
    write_logs(spark, root, [("a7", "p7", "2024-12-01", at(5))])
    spark.createDataFrame([("a7",)], "advertiser_id STRING").write.mode("append").parquet(f"{root}/advertiser_ids.parquet")
    assert counts("2024-12-05") == {("p1", 5, 1, 5), ("p2", 1, 0, 5), ("p7", 1, 0, 5)}


@pytest.mark.parametrize("step", ["/versions/", "/finished"])
def test_a_table_stays_readable_when_its_replacement_stops(spark, monkeypatch, step):
    from pyspark.sql import DataFrameWriter

    store = RankingStore(spark, new_run_folder(spark, "test-store"))
    rows = spark.createDataFrame([("a", "p", 1, dt.date(2024, 12, 1))] * 2 + [("a", "p", 2, dt.date(2024, 12, 1))], TOP_PRODUCTS_SCHEMA)
    store.append("TopProducts", rows)
    write = DataFrameWriter.parquet

    def stop(self, path, *args, **kwargs):
        if step in path:
            raise RuntimeError("stopped")
        write(self, path, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(RuntimeError):
            lookups.dedupe_published_rankings(spark, store.root, store)
    assert store.read("TopProducts").count() == 3
    for _ in range(2):
        assert sorted(r.views for r in lookups.dedupe_published_rankings(spark, store.root, store).collect()) == [1, 2]
    assert len(spark.read.parquet(f"{store.root}/stored_top_products.versions/finished").collect()) == 1
    # Publishing goes on in the rewritten table.
    store.append("TopProducts", rows.limit(1).withColumn("date", F.lit(dt.date(2024, 12, 2))))
    assert lookups.recommendations_top_products(spark, store.root).count() == 1 and store.read("TopProducts").count() == 3


def test_newest_version_up_to_a_label(spark):
    table = VersionedTable(spark, new_run_folder(spark, "test-versions"), "x INT")
    assert table.folder() is None and table.read().isEmpty()
    for x, label in ((1, "b"), (2, "a"), (3, "b")):
        table.replace(spark.createDataFrame([(x,)], "x INT"), label)
    assert [table.read(upto).first() for upto in (None, "a", "bb", "0")] == [(3,), (2,), (3,), None]


def test_new_store_goes_on_where_it_stopped(spark, monkeypatch):
    root = new_run_folder(spark, "test-logs")
    allow_df(spark).write.parquet(f"{root}/advertiser_ids.parquet")
    views = [("a1", f"p{n % 3}", f"2024-12-{n:02}", at(n)) for n in range(1, 13) for _ in range(n)]
    ads = [("a2", "p1", t, f"2024-12-{n:02}", at(n)) for n in (1, 4) for t in ("click", "impression", "impression")]
    write_logs(spark, root, views, ads)
    run = lambda store: deployment.start_new_store(spark, root, store, "2024-12-01", "2024-12-12", days_at_once=5)
    whole = RankingStore(spark, new_run_folder(spark, "test-store"))
    expected = run(whole).collect()
    assert {(r.model, r.advertiser_id, r.date.day) for r in expected} == {(m, a, d) for m, a in (("TopProducts", "a1"), ("TopCTR", "a2")) for d in range(6, 13)}
    assert_same_rows(run(whole), expected)
    stored = as_rankings(whole.read("TopProducts"), whole.read("TopCTR")).collect()
    append = RankingStore.append
    for writes in (1, 2, 3, 5):
        store, left = RankingStore(spark, new_run_folder(spark, "test-store")), [writes]

        def stop(self, model, rows):
            if not left[0]:
                raise RuntimeError("stopped")
            left[0] -= 1
            append(self, model, rows)

        with monkeypatch.context() as m:
            m.setattr(RankingStore, "append", stop)
            with pytest.raises(RuntimeError):
                run(store)
        assert_same_rows(run(store), expected)
        assert_same_rows(store.read_all(), stored)


def test_difficult_ids_survive_the_job_on_csv_files(spark):
    source, delivered, out = (new_run_folder(spark, f"test-csv-{n}") for n in range(3))
    views = [(a, p, "2024-12-01 10:00:00", at(1)) for a in DIFFICULT for p in DIFFICULT]
    ads = [(a, a, t, "2024-12-02", at(2)) for a in DIFFICULT for t in ("click", "impression")]
    write_logs(spark, source, views + [("007", None, None, at(1))], ads)
    spark.createDataFrame([(a,) for a in DIFFICULT], "advertiser_id STRING").write.parquet(f"{source}/advertiser_ids.parquet")
    for name in ("product_views", "ads_views", "advertiser_ids"):
        df = spark.read.parquet(f"{source}/{name}.parquet")
        write_csv(df.select(F.lit("more").alias("extra"), *reversed(df.columns)).repartition(3), f"{delivered}/{name}.csv")
    got = deployment.daily_rankings_from_csv(spark, delivered, "2024-12-02", out=out)
    store = RankingStore(spark, new_run_folder(spark, "test-store"))
    expected = batch.run_day(spark, source, store, "2024-12-02").collect()
    assert len(expected) == len(DIFFICULT) * (len(DIFFICULT) + 1)
    assert_same_rows(got, expected)
    kept = read_csv(spark, f"{out}/filtered_product_views/run_date=2024-12-02", keep_empty=True)
    assert sorted((r.advertiser_id, r.product_id) for r in kept.collect()) == sorted((a, p) for a, p, *_ in views)
    write_csv(spark.createDataFrame([("a", "b", "someday")], "advertiser_id STRING, product_id STRING, date STRING"), f"{delivered}/product_views.csv")
    empty = new_run_folder(spark, "test-csv-out")
    with pytest.raises(ValueError, match="malformed"):
        deployment.daily_rankings_from_csv(spark, delivered, "2024-12-02", out=f"{empty}/new")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{empty}/new")


def test_export_keeps_empty_ids_and_empty_tables(spark):
    store = RankingStore(spark, new_run_folder(spark, "test-store"))
    rows = [(a, p, 1, dt.date(2024, 12, 1)) for a in ("", *DIFFICULT) for p in ("", "p")]
    store.append("TopProducts", spark.createDataFrame(rows, TOP_PRODUCTS_SCHEMA))
    store.append("TopCTR", spark.createDataFrame([], TOP_CTR_SCHEMA))
    assert_same_rows(lookups.export_rankings_csv(spark, store.root), store.read_all().collect())
    assert lookups.export_rankings_csv(spark, new_run_folder(spark, "test-nothing")).isEmpty()


def test_files_without_quoted_line_breaks_are_split(spark):
    folder = f"{new_run_folder(spark, 'test-csv')}/in"
    write_csv(spark.range(200_000).select(F.col("id").cast("string").alias("x"), F.lit('a "b"').alias("y")).coalesce(1), folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500000")
    try:
        assert read_csv(spark, folder).rdd.getNumPartitions() > 3
        write_csv(spark.createDataFrame([("1\n2", "z")], "x STRING, y STRING").coalesce(1), folder, mode="append")
        both = read_csv(spark, folder)
        assert both.rdd.getNumPartitions() > 3 and both.count() == 200_001 and both.where("y = 'z'").first().x == "1\n2"
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_daily_catch_up_and_rerun_share_one_snapshot(spark, sf001):
    store = RankingStore(spark, new_run_folder(spark, "test-store"))
    batch.catch_up_missed_runs(spark, sf001, store, "2024-12-15", "2024-12-15")
    read = lambda name: spark.read.parquet(f"{store.root}/snapshots/{name}/run_date=2024-12-15").collect()
    caught_up = {name: read(name) for name in ("top_products", "top_ctr_products")}
    batch.rerun_daily_rankings(spark, sf001, store, "2024-12-15")
    assert all(sorted(read(name)) == sorted(rows) and rows for name, rows in caught_up.items())
