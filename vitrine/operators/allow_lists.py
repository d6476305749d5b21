"""The allow-list over time: periods in which an advertiser was listed.

A period runs from ``valid_from`` to the day before ``valid_to``, and is open
while ``valid_to`` is null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import as_date
from vitrine.operators.events import listed_ids

PERIODS_SCHEMA = "advertiser_id STRING, valid_from DATE, valid_to DATE"


def update_periods(periods: DataFrame, advertisers: DataFrame, today: str | dt.date) -> DataFrame:
    """Close the periods of advertisers that left the list, and open one for each that joined.

    Afterwards those with an open period are exactly the listed ones. Repeated
    rows stay and are closed alike.
    """
    day = F.lit(as_date(today))
    listed = listed_ids(advertisers).distinct()
    known = periods.join(listed.withColumn("_listed", F.lit(True)), "advertiser_id", "left")
    left = F.col("valid_to").isNull() & F.col("_listed").isNull()
    kept = known.select("advertiser_id", "valid_from", F.when(left, day).otherwise(F.col("valid_to")).alias("valid_to"))
    joined = listed.join(periods.where(F.col("valid_to").isNull()), "advertiser_id", "left_anti")
    return kept.unionByName(joined.select("advertiser_id", day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to")))


def keep_listed_on_date(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """Rows ``(advertiser_id, date, ...)`` whose advertiser was listed on that date."""
    p = periods.select(F.col("advertiser_id").alias("_id"), "valid_from", "valid_to")
    within = (F.col("valid_from") <= F.col("date")) & (F.col("valid_to").isNull() | (F.col("date") < F.col("valid_to")))
    return rows.join(p, (F.col("advertiser_id") == F.col("_id")) & within, "left_semi")
