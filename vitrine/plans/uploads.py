"""Loading uploaded CSV files, and rankings that count their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.rankings import DEFAULT_K, as_rankings
from vitrine.operators.uploads import classify_files
from vitrine.plans.batch import rank_and_snapshot
from vitrine.plans.common import SCHEDULE_END, output_folder, tables, validated_logs
from vitrine.sources.uploads import UploadLog


def upload_file_status(spark: SparkSession, root: str) -> DataFrame:
    """Per uploaded file: kind, line counts, accepted or rejected and why."""
    _, status = classify_files(tables(spark, root).upload_lines)
    return status


def ingest_csv_uploads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load every uploaded file by header name; rejected files are quarantined.

    ``out`` holds the upload log. Files that it has already are skipped.
    Returns the rows of all accepted files of the log. Pass the folder as
    ``uploads`` to the daily job, and they count in its rankings.
    """
    log = UploadLog(spark, output_folder(spark, "ingest_csv_uploads", out))
    log.load(tables(spark, root).upload_lines)
    return log.rows()


def rank_uploaded_events(
    spark: SparkSession, root: str, run_date: str = SCHEDULE_END, k: int = DEFAULT_K, out: str | None = None
) -> DataFrame:
    """From raw file to ranking: load new uploads, then rank the day from logs and uploads together.

    Uploaded events join the logs and uploaded ids the allow-list. The upload
    log lies in ``<out>/uploads``, the rankings are the run date's snapshot.
    """
    folder = output_folder(spark, "rank_uploaded_events", out)
    ingest_csv_uploads(spark, root, f"{folder}/uploads")
    t = tables(spark, root, f"{folder}/uploads")
    ads, views = validated_logs(t)
    parts = rank_and_snapshot(ads, views, t.advertiser_ids, run_date, folder, k)
    return as_rankings(parts["views"], parts["ctr"])
