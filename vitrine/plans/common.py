"""Defaults and helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.events import assert_valid_dates_of
from vitrine.session import new_run_folder
from vitrine.sources.tables import Tables
from vitrine.sources.uploads import UploadLog

# Run date the reports and single-day jobs use unless told otherwise.
REPORT_DATE = "2024-12-15"
# Range the scheduled job covers: its catch-up start date and the last event day.
SCHEDULE_START = "2024-11-29"
SCHEDULE_END = "2024-12-31"


def tables(spark: SparkSession, root: str, uploads: str | None = None) -> Tables:
    """The tables of ``root``, with what was loaded into the upload log at ``uploads``."""
    return Tables(spark, root, UploadLog(spark, uploads).rows() if uploads else None)


def validated_logs(t: Tables, ads: bool = True, views: bool = True) -> tuple[DataFrame | None, DataFrame | None]:
    """Load the logs and fail on any malformed date before planning further."""
    a = t.ads_views if ads else None
    v = t.product_views if views else None
    assert_valid_dates_of({n: df for n, df in (("ads_views", a), ("product_views", v)) if df is not None})
    return a, v


def output_folder(spark: SparkSession, job: str, out: str | None) -> str:
    return out.rstrip("/") if out else new_run_folder(spark, job)
