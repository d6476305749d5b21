"""Which dated snapshots a clean-up may remove."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import as_date

# A snapshot's folder, its dataset and its run date.
SNAPSHOT_FOLDER = r"^(snapshots/([^/]+)/run_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/)"


def snapshot_catalogue(files: DataFrame) -> DataFrame:
    """One row per snapshot folder of a file listing ``files (path, size_bytes)``.

    Files in subfolders belong to it; paths elsewhere, and folders whose name
    holds no real day, are left out.
    """
    part = lambda group: F.regexp_extract("path", SNAPSHOT_FOLDER, group)
    found = files.where(F.col("path").rlike(SNAPSHOT_FOLDER)).select(
        part(1).alias("folder"), part(2).alias("dataset"), F.try_to_date(part(3), "yyyy-MM-dd").alias("run_date"), "size_bytes"
    )
    return (
        found.where(F.col("run_date").isNotNull())
        .groupBy("folder", "dataset", "run_date")
        .agg(F.count("*").alias("files"), F.sum("size_bytes").cast("bigint").alias("bytes"))
    )


def removable_snapshots(files: DataFrame, published: DataFrame, today: str | dt.date, keep_days: int) -> DataFrame:
    """Snapshots more than ``keep_days`` days old whose run date no row of ``published (date)`` has."""
    oldest = as_date(today) - dt.timedelta(days=keep_days)
    dates = published.select(F.col("date").alias("run_date")).distinct()
    return snapshot_catalogue(files).where(F.col("run_date") < F.lit(oldest)).join(dates, "run_date", "left_anti").select(
        "folder", "dataset", "run_date", "files", "bytes"
    )
