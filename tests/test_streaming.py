"""Streaming jobs on small arriving files equal the batch operators on the
same rows, survive a restart, and quarantine or refuse what they should."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from vitrine.operators import rankings as R
from vitrine.operators.counts import click_impression_counts, view_counts
from vitrine.operators.uploads import accepted_rows, classify_files
from vitrine.session import new_run_folder
from vitrine.sources.uploads import UploadLog
from vitrine.streaming import jobs

VIEWS = "advertiser_id STRING, product_id STRING, date STRING, received_at TIMESTAMP"
ADS = "advertiser_id STRING, product_id STRING, type STRING, date STRING, received_at TIMESTAMP"


def ts(day: str, hour: int = 12) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)


def land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def view_batches():
    return [
        [("a1", "p1", "2024-12-01", ts("2024-12-01")), ("a1", "p1", "2024-12-01", ts("2024-12-01")),
         ("a1", "p2", "2024-12-01 08:00:00", ts("2024-12-01")), ("a3", "p1", "2024-12-01", ts("2024-12-01"))],
        [("a1", "p2", "2024-12-02", ts("2024-12-02")), ("a2", "p9", "2024-12-02T01:02:03", ts("2024-12-02")),
         ("a1", None, "2024-12-02", ts("2024-12-02")), ("a1", "p3", None, ts("2024-12-02"))],
        [("a1", "p3", "2024-12-03", ts("2024-12-03")), ("a2", "p9", "2024-12-01", ts("2024-12-05")),
         ("a1", "p1", "2024-12-03", ts("2024-12-03"))],
    ]


def allow(spark):
    return spark.createDataFrame([("a1",), ("a1",), ("a2",), (None,)], "advertiser_id STRING")


def test_view_counts_and_top_products_survive_a_restart(spark):
    folder = new_run_folder(spark, "test-stream-views")
    landing, out, ckpt = f"{folder}/in", f"{folder}/out", f"{folder}/ckpt"
    batches = view_batches()
    for b in batches[:2]:
        land(spark, landing, b, VIEWS)
    jobs.stream_view_counts(jobs.read_log_stream(spark, landing, "product_views", files_per_trigger=1), allow(spark), out, ckpt).awaitTermination()
    assert jobs.compact_counts(spark, out, ("views",)) == 1
    land(spark, landing, batches[2], VIEWS)
    jobs.stream_view_counts(jobs.read_log_stream(spark, landing, "product_views", files_per_trigger=1), allow(spark), out, ckpt).awaitTermination()
    everything = spark.createDataFrame([r for b in batches for r in b], VIEWS)
    assert_same_rows(jobs.current_view_counts(spark, out), view_counts(everything, allow(spark), None).collect())
    expected = R.top_k(view_counts(everything, allow(spark), None), "views", 2, position="position")
    assert_same_rows(
        jobs.current_top_products(spark, out, k=2),
        expected.select("advertiser_id", "position", "product_id", "views").collect(),
    )


def test_click_impression_counts_and_top_ctr(spark):
    folder = new_run_folder(spark, "test-stream-ads")
    rows = [
        ("a1", "p1", "click", "2024-12-01", ts("2024-12-01")),
        ("a1", "p1", "impression", "2024-12-01", ts("2024-12-01")),
        ("a1", "p1", "impression", "2024-12-02", ts("2024-12-02")),
        ("a1", "p2", "Click", "2024-12-02", ts("2024-12-02")),
        ("a1", "p2", "click", "2024-12-02", ts("2024-12-02")),
        ("a2", "p9", "impression", "2024-12-03", ts("2024-12-03")),
    ]
    for r in rows:
        land(spark, f"{folder}/in", [r], ADS)
    jobs.stream_click_impression_counts(
        jobs.read_log_stream(spark, f"{folder}/in", "ads_views", files_per_trigger=2), allow(spark), f"{folder}/out", f"{folder}/ckpt"
    ).awaitTermination()
    batch = click_impression_counts(spark.createDataFrame(rows, ADS), allow(spark), None)
    assert_same_rows(jobs.current_click_impression_counts(spark, f"{folder}/out"), batch.collect())
    top = jobs.current_top_ctr(spark, f"{folder}/out").collect()
    assert [(r.advertiser_id, r.position, r.product_id, r.ctr) for r in top] == [("a1", 1, "p1", 0.5)]


def test_active_events_quarantine_malformed_dates(spark):
    folder = new_run_folder(spark, "test-stream-filter")
    views = [("a1", "p1", "2024-12-01", ts("2024-12-01")), ("a1", "p1", "yesterday", ts("2024-12-01")),
             ("a3", "p1", "2024-12-01", ts("2024-12-01")), ("a1", "p2", None, ts("2024-12-01"))]
    ads = [("a2", "p9", "view", "2024-12-02 10:00:00", ts("2024-12-02"))]
    land(spark, f"{folder}/views", views, VIEWS)
    land(spark, f"{folder}/ads", ads, ADS)
    jobs.stream_active_events(
        jobs.read_log_stream(spark, f"{folder}/ads", "ads_views", files_per_trigger=1),
        jobs.read_log_stream(spark, f"{folder}/views", "product_views", files_per_trigger=1),
        allow(spark),
        f"{folder}/out",
        f"{folder}/ckpt",
    ).awaitTermination()
    got = sorted((r.log, r.product_id, r.date, r.event_day) for r in jobs.read_active_events(spark, f"{folder}/out").collect())
    assert got == [
        ("ads_views", "p9", "2024-12-02 10:00:00", dt.date(2024, 12, 2)),
        ("product_views", "p1", "2024-12-01", dt.date(2024, 12, 1)),
        ("product_views", "p2", None, None),
    ]
    quarantined = spark.read.parquet(f"{folder}/out/quarantine").collect()
    assert [r.date for r in quarantined] == ["yesterday"]


def test_daily_views_emit_after_allowance_and_count_late_rows(spark):
    folder = new_run_folder(spark, "test-stream-lateness")
    arrivals = [
        [("a1", "p1", "2024-12-01", ts("2024-12-01")), ("a1", "p2", "2024-12-01", ts("2024-12-02"))],
        [("a1", "p1", "2024-12-01", dt.datetime(2024, 12, 4, 0, 0, 0)), ("a2", "p9", "2024-12-03", ts("2024-12-03"))],
        [("a1", "p1", "2024-12-01", ts("2024-12-06")), ("a1", "p1", "2024-12-05", ts("2024-12-06"))],
        [(None, None, None, ts("2025-02-01"))],
        [(None, None, None, ts("2025-02-02"))],
    ]
    for rows in arrivals:
        land(spark, f"{folder}/in", rows, VIEWS)
    jobs.stream_daily_views_with_lateness(
        jobs.read_log_stream(spark, f"{folder}/in", "product_views", files_per_trigger=1), allow(spark), f"{folder}/out", f"{folder}/ckpt"
    ).awaitTermination()
    got = sorted(tuple(r) for r in jobs.read_daily_views(spark, f"{folder}/out").collect())
    assert got == [
        ("a1", dt.date(2024, 12, 1), 3, 1),
        ("a1", dt.date(2024, 12, 5), 1, 0),
        ("a2", dt.date(2024, 12, 3), 1, 0),
    ]


def test_daily_views_keep_rows_of_files_that_come_out_of_order(spark):
    folder = new_run_folder(spark, "test-stream-disorder")
    row = lambda day, hour: ("a1", "p1", "2024-12-01", ts(day, hour))
    arrivals = [
        [row("2024-12-01", 12)], [row("2024-12-01", 13)], [row("2024-12-01", 14)],
        [row("2024-12-01", 11), row("2024-12-01", 15)],
        [(None, None, None, ts("2025-02-01"))],
        # After the day was emitted: one row that had arrived in time, one that had not.
        [row("2024-12-02", 9), row("2024-12-09", 9)],
    ]
    for i, rows in enumerate(arrivals):
        land(spark, f"{folder}/in", rows, VIEWS)
        if i == 4:
            run = lambda: jobs.stream_daily_views_with_lateness(
                jobs.read_log_stream(spark, f"{folder}/in", "product_views"), allow(spark), f"{folder}/out", f"{folder}/ckpt"
            ).awaitTermination()
            run()
            assert [tuple(r) for r in jobs.read_daily_views(spark, f"{folder}/out").collect()] == [("a1", dt.date(2024, 12, 1), 5, 0)]
            assert spark.read.parquet(f"{folder}/out/open").select("batch_id").distinct().count() == 1
    run()
    assert [tuple(r) for r in jobs.read_daily_views(spark, f"{folder}/out").collect()] == [("a1", dt.date(2024, 12, 1), 6, 1)]


def test_uploads_offered_twice_load_once(spark):
    folder = new_run_folder(spark, "test-stream-uploads")
    # Made-up upload files for the test.
    first = [
        ("uploads/product_views/2024-12-22/product_views-x.csv", 1, "advertiser_id,product_id,date"),
        ("uploads/product_views/2024-12-22/product_views-x.csv", 2, "a1,007,2024-12-22"),
        ("uploads/product_views/2024-12-22/product_views-y.csv", 1, "advertiser_id,date"),
        ("uploads/product_views/2024-12-22/product_views-y.csv", 2, "a1,2024-12-22"),
    ]
    schema = "file_name STRING, line_no BIGINT, line STRING"
    land(spark, f"{folder}/in", first, schema)
    q = lambda: jobs.stream_ingest_uploads(jobs.read_upload_stream(spark, f"{folder}/in"), f"{folder}/out", f"{folder}/ckpt")
    q().awaitTermination()
    land(spark, f"{folder}/in", first[:2], schema)
    q().awaitTermination()
    second = [(f.replace("-x", "-z"), n, line) for f, n, line in first[:2]]
    land(spark, f"{folder}/in", second, schema)
    land(spark, f"{folder}/in", second, schema)
    jobs.stream_ingest_uploads(
        jobs.read_upload_stream(spark, f"{folder}/in", files_per_trigger=2), f"{folder}/out", f"{folder}/ckpt"
    ).awaitTermination()
    first = first + second
    got = jobs.read_ingested(spark, f"{folder}/out")
    data, status = classify_files(spark.createDataFrame(first, schema))
    assert_same_rows(got, accepted_rows(data, status).collect())
    rejected = UploadLog(spark, f"{folder}/out").rejected().collect()
    assert [(r.file_name.split("/")[-1], r.reason) for r in rejected] == [("product_views-y.csv", "missing_column")]
    assert got.where(F.col("product_id") == "007").groupBy("file_name").count().where("count > 1").count() == 0
    assert got.where(F.col("product_id") == "007").count() == 2


def test_counts_are_compacted_while_the_stream_runs(spark):
    folder = new_run_folder(spark, "test-stream-compact")
    rows = [("a1", f"p{i % 2}", "2024-12-01", ts("2024-12-01", i)) for i in range(5)]
    for row in rows:
        land(spark, f"{folder}/in", [row], VIEWS)
    stream = jobs.read_log_stream(spark, f"{folder}/in", "product_views", files_per_trigger=1)
    jobs.stream_view_counts(stream, allow(spark), f"{folder}/out", f"{folder}/ckpt", compact_every=2).awaitTermination()
    current = jobs.current_view_counts(spark, f"{folder}/out")
    assert_same_rows(current, [("a1", "p0", 3), ("a1", "p1", 2)])
    # Micro-batches 0 to 3 are compacted; of the changes only the last one is read.
    read = {f.split("batch_id=")[1].split("/")[0] for f in current.inputFiles() if "batch_id=" in f}
    assert read <= {"0", "1", "2", "3", "4"} and len(spark.read.parquet(f"{folder}/out/compacted/finished").collect()) == 2
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "batch_id#" in plan and "> 3" in plan
    assert_same_rows(jobs.current_counts(spark, f"{folder}/out", ("views",), through_batch=2), [("a1", "p0", 2), ("a1", "p1", 1)])


def test_open_days_hold_only_days_within_their_allowance(spark):
    folder = new_run_folder(spark, "test-stream-open")
    for n in range(1, 12):
        land(spark, f"{folder}/in", [("a1", "p1", f"2024-12-{n:02}", ts(f"2024-12-{n:02}"))], VIEWS)
    stream = jobs.read_log_stream(spark, f"{folder}/in", "product_views", files_per_trigger=1)
    jobs.stream_daily_views_with_lateness(stream, allow(spark), f"{folder}/out", f"{folder}/ckpt").awaitTermination()
    held = spark.read.parquet(f"{folder}/out/open").where("event_day IS NOT NULL").groupBy("batch_id").count()
    assert held.agg(F.max("count")).first()[0] <= 4
    assert {r.event_day.day for r in jobs.read_daily_views(spark, f"{folder}/out").collect()} == set(range(1, 9))
