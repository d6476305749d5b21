"""Which advertisers have left, and what the tables hold of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import as_date
from vitrine.operators.events import listed_ids


def departed_advertisers(periods: DataFrame, advertisers: DataFrame, today: str | dt.date) -> DataFrame:
    """Advertisers that were listed once, whose periods are all over by ``today`` and that the allow-list lacks."""
    over = F.coalesce(F.col("valid_to") <= F.lit(as_date(today)), F.lit(False))
    former = listed_ids(periods.where("advertiser_id IS NOT NULL").groupBy("advertiser_id").agg(F.bool_and(over).alias("over")).where("over"))
    return former.join(listed_ids(advertisers), "advertiser_id", "left_anti")


def rows_of_others(rows: DataFrame, gone: DataFrame, owner: str = "advertiser_id") -> DataFrame:
    """Rows whose ``owner`` isn't one of the advertisers ``gone``; those without an owner stay."""
    ids = gone.select(F.col("advertiser_id").alias("_gone"))
    return rows.join(ids, F.col(owner) == F.col("_gone"), "left_anti")


def rows_held(owners: dict[str, DataFrame], gone: DataFrame) -> DataFrame:
    """How many rows each table holds of each advertiser in ``gone``: ``advertiser_id, table_name, removed``.

    ``owners`` gives the ``advertiser_id`` of every row of a table, by its name.
    """
    counts = None
    for name, ids in owners.items():
        own = ids.select("advertiser_id").join(gone, "advertiser_id", "left_semi").groupBy("advertiser_id").agg(F.count("*").alias("n"))
        own = own.withColumn("table_name", F.lit(name))
        counts = own if counts is None else counts.unionByName(own)
    every = gone.withColumn("table_name", F.explode(F.array(*map(F.lit, owners))))
    return every.join(counts, ["advertiser_id", "table_name"], "left").select(
        "advertiser_id", "table_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("removed")
    )
