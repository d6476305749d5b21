"""Which log rows a ranking counts.

A row counts when its advertiser is on the allow-list (exact text match to a
non-null listed id), its product is not null and its date is an ISO day or
timestamp on or before the run date. Repeated rows all count. The allow-list
is applied as a semi join, so duplicate listed ids never multiply rows; Spark
broadcasts it when its measured size is under the broadcast threshold and
falls back to a shuffled semi join (with adaptive skew splitting) otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import event_day, is_malformed_date, on_or_before

CLICK = "click"
IMPRESSION = "impression"
AD_TYPES = (CLICK, IMPRESSION)

# Output columns of the combined filtered log.
EVENT_COLUMNS = ("log", "advertiser_id", "product_id", "type", "date", "received_at", "event_day")


def listed_ids(advertisers: DataFrame) -> DataFrame:
    """Non-null listed advertiser ids; duplicates are harmless to a semi join."""
    return advertisers.select("advertiser_id").where(F.col("advertiser_id").isNotNull())


def keep_listed(events: DataFrame, advertisers: DataFrame | None) -> DataFrame:
    """Rows whose advertiser_id exactly equals a listed id (left semi join); without a list, all rows with an id."""
    if advertisers is None:
        return events.where(F.col("advertiser_id").isNotNull())
    return events.join(listed_ids(advertisers), "advertiser_id", "left_semi")


def assert_valid_dates(log: DataFrame, name: str = "log") -> None:
    """Fail before anything is written if any non-null date is not ISO.

    Runs as its own single-job pass over the date column: a bad row on an
    inactive advertiser must still stop the run, and a filtered plan could
    drop such a row before parsing it.
    """
    assert_valid_dates_of({name: log})


def assert_valid_dates_of(logs: dict[str, DataFrame]) -> None:
    """:func:`assert_valid_dates` for several logs in one job."""
    dates = None
    for name, log in logs.items():
        part = log.select(F.lit(name).alias("log"), "date")
        dates = part if dates is None else dates.unionByName(part)
    bad = F.when(is_malformed_date("date"), F.struct(F.col("date").alias("date"), F.col("log").alias("log")))
    found = dates.select(bad.alias("bad")).agg(F.count("bad").alias("n"), F.min("bad").alias("first")).first()
    if found["n"]:
        first = found["first"]
        raise ValueError(f"{first['log']} holds malformed dates ({found['n']} rows), e.g. {first['date']!r}")


def active_events(
    log: DataFrame,
    advertisers: DataFrame | None,
    run_date: str | dt.date | None = None,
) -> DataFrame:
    """Rows of listed advertisers with an ISO date (on or before ``run_date``).

    Null and later dates are dropped; null product or type is kept. Adds
    ``event_day``, the parsed calendar day; input columns pass unchanged.
    """
    kept = keep_listed(log, advertisers)
    if run_date is not None:
        kept = kept.where(on_or_before("date", run_date))
    return kept.withColumn("event_day", event_day("date")).where(F.col("event_day").isNotNull())


def counted_events(
    log: DataFrame,
    advertisers: DataFrame | None,
    run_date: str | dt.date | None = None,
) -> DataFrame:
    """Active events that a ranking counts: additionally a non-null product."""
    return active_events(log.where(F.col("product_id").isNotNull()), advertisers, run_date)


def as_event_log(log: DataFrame, name: str) -> DataFrame:
    """Project a log onto the combined event schema, tagged with its name."""
    type_col = F.col("type") if "type" in log.columns else F.lit(None).cast("string")
    received = F.col("received_at") if "received_at" in log.columns else F.lit(None).cast("timestamp")
    return log.select(
        F.lit(name).alias("log"),
        "advertiser_id",
        "product_id",
        type_col.alias("type"),
        "date",
        received.alias("received_at"),
        *(["event_day"] if "event_day" in log.columns else []),
    )
