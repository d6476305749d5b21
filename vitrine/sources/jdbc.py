"""Ranking tables in a relational database, through Spark's JDBC source.

Connection details come from the caller. Filters on the read side are pushed
into the database's SQL by Spark; writes use batched inserts, one
transaction per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    batchsize: int = 10000,
    column_types: str | None = None,
) -> None:
    """Append ``df`` to ``table``, matching columns by name."""
    writer = df.write.mode("append").option("batchsize", batchsize)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})
