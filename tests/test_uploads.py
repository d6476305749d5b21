"""The upload log: every file counts once, however often and in however many parts it comes."""

import pytest

from tests.conftest import assert_same_rows
from vitrine.operators.uploads import accepted_rows, classify_files
from vitrine.plans import uploads
from vitrine.session import new_run_folder
from vitrine.sources.uploads import LINES_SCHEMA, UploadLog
from vitrine.streaming import jobs

# Made-up upload files for the test.
VIEWS, ADS, IDS, BAD = (f"uploads/{k}/2024-12-30/{k}-{n}.csv" for k, n in (("product_views", 1), ("ads_views", 2), ("advertiser_ids", 3), ("ads_views", 4)))
LINES = [
    (VIEWS, 1, "product_id,advertiser_id,date"), (VIEWS, 2, "p1,a1,2024-12-30"), (VIEWS, 3, "p1,a1,2024-12-30"), (VIEWS, 4, "p2,a9,2024-12-31 10:00:00"),
    (ADS, 1, "advertiser_id,product_id,type,date"), (ADS, 2, "a9,p2,click,2024-12-30"), (ADS, 3, "a9,p2,impression,2024-12-30"),
    (IDS, 1, "advertiser_id"), (IDS, 2, "a9"),
    (BAD, 1, "advertiser_id,product_id,type,date"), (BAD, 2, "a1,p1,click,someday"),
]


def expected(spark, lines=LINES):
    return accepted_rows(*classify_files(spark.createDataFrame(lines, LINES_SCHEMA))).collect()


def test_loading_again_changes_nothing(spark):
    log = UploadLog(spark, new_run_folder(spark, "test-uploads"))
    assert log.rows().isEmpty() and log.files().isEmpty()
    for part in (LINES[:4], LINES[:7], LINES, LINES):
        log.load(spark.createDataFrame(part, LINES_SCHEMA))
    assert_same_rows(log.rows(), expected(spark))
    assert [(r.file_name, r.reason, r.bad_dates) for r in log.rejected().collect()] == [(BAD, "bad_date", 1)]


@pytest.mark.parametrize("step", ["/lines/", "/judged/", "/rows/", "/ledger"])
def test_a_load_that_stops_halfway_can_be_repeated(spark, monkeypatch, step):
    from pyspark.sql import DataFrameWriter

    log = UploadLog(spark, new_run_folder(spark, "test-uploads"))
    log.load(spark.createDataFrame(LINES[:4], LINES_SCHEMA))
    write = DataFrameWriter.parquet

    def stop(self, path, *args, **kwargs):
        if step in path:
            raise RuntimeError("stopped")
        write(self, path, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(RuntimeError):
            log.load(spark.createDataFrame(LINES, LINES_SCHEMA))
    assert_same_rows(log.rows(), expected(spark, LINES[:4]))
    log.load(spark.createDataFrame(LINES, LINES_SCHEMA))
    assert_same_rows(log.rows(), expected(spark))


def test_a_file_in_parts_is_judged_as_a_whole(spark):
    folder = new_run_folder(spark, "test-uploads")
    # Single lines arrive one after another, headers after data, and at last one that spoils its file.
    parts = [[line] for line in (LINES[1], LINES[0], *LINES[2:7])] + [LINES[7:], [(ADS, 4, "a9,p2,click,2024-12-30,more")]]
    for part in parts:
        spark.createDataFrame(part, LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    lines = jobs.read_upload_stream(spark, f"{folder}/in", files_per_trigger=2)
    jobs.stream_ingest_uploads(lines, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    assert_same_rows(jobs.read_ingested(spark, f"{folder}/out"), expected(spark, LINES + parts[-1]))
    assert {r.reason for r in UploadLog(spark, f"{folder}/out").rejected().collect()} == {"bad_date", "too_many_fields"}


def test_uploaded_rows_count_in_the_ranking(spark):
    root, out = new_run_folder(spark, "test-logs"), new_run_folder(spark, "test-out")
    # An advertiser that only an upload lists is active for its logged events too.
    views = [("a1", "p1", "2024-12-01"), ("a1", "p3", "2024-12-01"), ("a9", "p5", "2024-12-01"), ("a7", "p1", "2024-12-01")]
    spark.createDataFrame(views, "advertiser_id STRING, product_id STRING, date STRING").write.parquet(f"{root}/product_views.parquet")
    spark.createDataFrame([("a9", "p2", "impression", "2024-12-01")], "advertiser_id STRING, product_id STRING, type STRING, date STRING").write.parquet(f"{root}/ads_views.parquet")
    spark.createDataFrame([("a1",)], "advertiser_id STRING").write.parquet(f"{root}/advertiser_ids.parquet")
    spark.createDataFrame(LINES, LINES_SCHEMA).write.parquet(f"{root}/upload_lines.parquet")
    for _ in range(2):
        got = uploads.rank_uploaded_events(spark, root, out=out).collect()
        assert sorted((r.model, r.advertiser_id, r.product_id, r.views, r.clicks, r.impressions, r.ctr) for r in got) == [
            ("TopCTR", "a9", "p2", None, 1, 2, 0.5),
            ("TopProducts", "a1", "p1", 3, None, None, None),
            ("TopProducts", "a1", "p3", 1, None, None, None),
            ("TopProducts", "a9", "p2", 1, None, None, None),
            ("TopProducts", "a9", "p5", 1, None, None, None),
        ]
    assert spark.read.parquet(f"{out}/top_products/run_date=2024-12-31").count() == 4
