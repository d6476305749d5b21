"""Dated snapshots: one folder per dataset and run date.

A snapshot lives at ``<root>/<name>/run_date=YYYY-MM-DD``. Writing a date
replaces that folder only (even with an empty result) and never touches
other dates; reading one date prunes to its folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import iso_day
from vitrine.sources.csv import read_csv, write_csv


def snapshot_path(root: str, name: str, run_date: str | dt.date) -> str:
    return f"{root.rstrip('/')}/{name}/run_date={iso_day(run_date)}"


def write_snapshot(df: DataFrame, root: str, name: str, run_date: str | dt.date, fmt: str = "parquet") -> str:
    """Replace the ``run_date`` snapshot of ``name`` with ``df``; return its path.

    The date's folder is overwritten directly rather than through dynamic
    partition overwrite, which would leave an old folder in place when the
    new result is empty.
    """
    path = snapshot_path(root, name, run_date)
    if fmt == "csv":
        return write_csv(df, path, keep_empty=True)
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def write_snapshots_by_date(
    df: DataFrame, root: str, name: str, date_col: str = "date", dates: list | None = None
) -> str:
    """Write one snapshot folder per distinct ``date_col`` value in one job.

    Dates present in ``df`` replace their folders; other dates stay. When
    ``dates`` lists every run date the job covers, dates without rows get an
    empty snapshot, so an earlier snapshot of such a date is replaced too.
    ``df`` is then persisted while its dates are listed and written, so it is
    computed once; use this for results of bounded size such as rankings.
    """
    path = f"{root.rstrip('/')}/{name}"
    if dates:
        df = df.persist()
        present = {r[0] for r in df.select(F.date_format(date_col, "yyyy-MM-dd")).distinct().collect()}
    (
        df.withColumn("run_date", F.date_format(date_col, "yyyy-MM-dd"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(path)
    )
    if dates:
        for day in sorted({iso_day(d) for d in dates} - present):
            write_snapshot(df.where(F.lit(False)), root, name, day)
        df.unpersist()
    return path


def read_snapshot(
    spark: SparkSession, root: str, name: str, run_date: str | dt.date, schema: str, fmt: str = "parquet"
) -> DataFrame:
    """Read the ``run_date`` snapshot of ``name`` with an explicit schema."""
    path = snapshot_path(root, name, run_date)
    if fmt == "csv":
        return read_csv(spark, path, schema, keep_empty=True)
    return spark.read.schema(schema).format(fmt).load(path)


def read_snapshots(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """All snapshots of ``name`` with their ``run_date``; filter it to prune folders."""
    return (
        spark.read.schema(f"{schema}, run_date DATE")
        .option("basePath", f"{root.rstrip('/')}/{name}")
        .parquet(f"{root.rstrip('/')}/{name}")
    )
