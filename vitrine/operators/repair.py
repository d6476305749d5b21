"""Mending logs: one spelling for each id, and each event once.

Deliveries change the case of ids or add spaces around them, and send events
again. Only spellings that have to change are joined to the logs, which are
few, so most rows are passed on as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.ids import normal_form, stripped
from vitrine.operators.counts import KEYS
from vitrine.session import shared_root


def respellings(*logs: DataFrame) -> DataFrame:
    """Pairs of ids as written that need another spelling: ``advertiser_id, product_id, new_advertiser, new_product``.

    The spelling that most rows of all logs carry wins, of equally frequent
    ones the smallest. Products are compared within their advertiser, whatever
    its spelling. Rows without an advertiser need none.
    """
    shared_root(logs[0].sparkSession)
    written = logs[0].select(*KEYS)
    for log in logs[1:]:
        written = written.unionByName(log.select(*KEYS))
    pairs = (
        written.where(F.col("advertiser_id").isNotNull())
        .groupBy(*KEYS)
        .agg(F.count("*").alias("n"))
        .withColumns({"advertiser": normal_form("advertiser_id"), "product": normal_form("product_id")})
        .checkpoint()
    )

    def most_frequent(spelling: str, new: str, *same: str) -> DataFrame:
        counted = pairs.where(F.col(spelling).isNotNull()).groupBy(*same, spelling).agg(F.sum("n").alias("n"))
        first = F.min(F.struct(-F.col("n"), F.col(spelling).alias("spelling")))
        return counted.groupBy(*same).agg(first["spelling"].alias(new))

    return (
        pairs.join(most_frequent("advertiser_id", "new_advertiser", "advertiser"), "advertiser")
        .join(most_frequent("product_id", "new_product", "advertiser", "product"), ["advertiser", "product"], "left")
        .where((F.col("advertiser_id") != F.col("new_advertiser")) | ~F.col("product_id").eqNullSafe(F.col("new_product")))
        .select(*KEYS, "new_advertiser", "new_product")
    )


def mended(log: DataFrame, respelled: DataFrame) -> DataFrame:
    """``log`` with ids respelled, event types in lower case without outer spaces, and equal rows once.

    Other columns stay as they are and count in the comparison; nulls are equal.
    """
    new = respelled.select(F.col("advertiser_id").alias("_advertiser"), F.col("product_id").alias("_product"), "new_advertiser", "new_product")
    same = (F.col("advertiser_id") == F.col("_advertiser")) & F.col("product_id").eqNullSafe(F.col("_product"))
    changed = F.col("_advertiser").isNotNull()
    columns = {
        "advertiser_id": F.when(changed, F.col("new_advertiser")).otherwise(F.col("advertiser_id")),
        "product_id": F.when(changed, F.col("new_product")).otherwise(F.col("product_id")),
    }
    if "type" in log.columns:
        columns["type"] = F.lower(stripped("type"))
    return log.join(new, same, "left").withColumns(columns).drop(*new.columns).distinct()
