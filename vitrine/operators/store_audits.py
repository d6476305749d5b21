"""Checks on the stored ranking tables: staleness, gaps, repeats, sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.events import listed_ids
from vitrine.operators.lookups import tagged
from vitrine.operators.rankings import DEFAULT_K, TOP_CTR, TOP_PRODUCTS


def latest_snapshot_dates(stored_top_products: DataFrame, stored_top_ctr: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Latest stored date per table and current listing, per known advertiser."""
    known = (
        tagged(stored_top_products, stored_top_ctr)
        .select("advertiser_id", "model", "date", F.lit(False).alias("listed"))
        .unionByName(
            listed_ids(advertisers).select(
                "advertiser_id",
                F.lit(None).cast("string").alias("model"),
                F.lit(None).cast("date").alias("date"),
                F.lit(True).alias("listed"),
            )
        )
        .where(F.col("advertiser_id").isNotNull())
    )
    return known.groupBy("advertiser_id").agg(
        F.max(F.when(F.col("model") == TOP_PRODUCTS, F.col("date"))).alias("latest_top_products"),
        F.max(F.when(F.col("model") == TOP_CTR, F.col("date"))).alias("latest_top_ctr"),
        F.max("listed").alias("listed"),
    )


def stale_advertisers(stored_top_products: DataFrame, stored_top_ctr: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Advertisers whose latest date is before their table's latest run date.

    The table's latest date is a scalar subquery, computed once and
    broadcast as a value.
    """
    parts = []
    for model, stored in ((TOP_PRODUCTS, stored_top_products), (TOP_CTR, stored_top_ctr)):
        table_latest = stored.select(F.max("date")).scalar()
        parts.append(
            stored.groupBy("advertiser_id")
            .agg(F.max("date").alias("latest_date"))
            .where(F.col("latest_date") < table_latest)
            .select(
                F.lit(model).alias("model"),
                "advertiser_id",
                "latest_date",
                F.datediff(table_latest, F.col("latest_date")).alias("days_behind"),
            )
        )
    behind = parts[0].unionByName(parts[1])
    listed = listed_ids(advertisers).distinct().withColumn("listed", F.lit(True))
    return behind.join(listed, "advertiser_id", "left").select(
        "model", "advertiser_id", "latest_date", "days_behind", F.coalesce("listed", F.lit(False)).alias("listed")
    )


def missing_snapshot_days(stored_top_products: DataFrame, stored_top_ctr: DataFrame) -> DataFrame:
    """Calendar days without rows, table-wide and per advertiser.

    Calendars come from ``sequence`` between first and last dates, so their
    size is bounded by the span of run dates, not by the data.
    """
    present = tagged(stored_top_products, stored_top_ctr).select("model", "advertiser_id", "date").distinct()
    table_days = present.select("model", "date").distinct()
    table_gaps = (
        table_days.groupBy("model")
        .agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
        .select("model", F.explode(F.sequence("lo", "hi")).alias("date"))
        .join(table_days, ["model", "date"], "left_anti")
    )
    adv_gaps = (
        present.groupBy("model", "advertiser_id")
        .agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
        .select("model", "advertiser_id", F.explode(F.sequence("lo", "hi")).alias("date"))
        .join(present, ["model", "advertiser_id", "date"], "left_anti")
        .join(table_gaps, ["model", "date"], "left_anti")
    )
    return table_gaps.select(
        "model", F.lit("table").alias("scope"), F.lit(None).cast("string").alias("advertiser_id"), "date"
    ).unionByName(adv_gaps.select("model", F.lit("advertiser").alias("scope"), "advertiser_id", "date"))


def duplicate_published_rows(stored_top_products: DataFrame, stored_top_ctr: DataFrame) -> DataFrame:
    """Keys (advertiser, product, date) stored more than once, and whether the
    copies agree in every column."""
    parts = []
    for model, stored in ((TOP_PRODUCTS, stored_top_products), (TOP_CTR, stored_top_ctr)):
        row = F.struct(*[F.col(c) for c in stored.columns])
        parts.append(
            stored.groupBy("advertiser_id", "product_id", "date")
            .agg(F.count(F.lit(1)).alias("copies"), (F.min(row) == F.max(row)).alias("identical"))
            .where(F.col("copies") > 1)
            .select(F.lit(model).alias("model"), "advertiser_id", "product_id", "date", "copies", "identical")
        )
    return parts[0].unionByName(parts[1])


def oversized_snapshots(stored_top_products: DataFrame, stored_top_ctr: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Advertiser-days holding more than ``k`` stored rows."""
    return (
        tagged(stored_top_products, stored_top_ctr)
        .groupBy("model", "advertiser_id", "date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("product_id").alias("products"))
        .where(F.col("rows") > k)
    )


def dedupe_rows(stored: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one; differing rows all stay."""
    return stored.distinct()

