"""The two append-only ranking tables: Parquet folders by run date, or JDBC tables.

Publishing is insert-ignore on the key (advertiser_id, product_id, date):
new rows whose key is already stored are skipped, so the first write wins and
publishing the same rankings twice appends nothing. The new batch is
de-duplicated on the key, compared only with the stored dates it touches
(partition pruning), and materialised before it is appended, so the job
never reads its own inserts. The two tables are handled independently.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import as_date
from vitrine.operators.rankings import RANKING_COLUMNS, TOP_CTR, TOP_PRODUCTS, as_rankings, split_rankings
from vitrine.sources.jdbc import append_jdbc, read_jdbc
from vitrine.sources.tables import (
    STORED_TOP_CTR,
    STORED_TOP_PRODUCTS,
    TOP_CTR_SCHEMA,
    TOP_PRODUCTS_SCHEMA,
    table_path,
)
from vitrine.sources.versions import VersionedTable, read_if_any

STORE_KEY = ["advertiser_id", "product_id", "date"]
TABLE_OF = {TOP_PRODUCTS: STORED_TOP_PRODUCTS, TOP_CTR: STORED_TOP_CTR}
SCHEMA_OF = {TOP_PRODUCTS: TOP_PRODUCTS_SCHEMA, TOP_CTR: TOP_CTR_SCHEMA}
RANKINGS_SCHEMA = (
    "model STRING, advertiser_id STRING, product_id STRING, views BIGINT, clicks BIGINT, "
    "impressions BIGINT, ctr DOUBLE, date DATE"
)


def insert_ignore(new: DataFrame, stored: DataFrame, key: list[str] = STORE_KEY) -> DataFrame:
    """Rows of ``new`` whose key is not in ``stored``, one per key."""
    return new.dropDuplicates(key).join(stored.select(*key), key, "left_anti")


def columns_of(model: str) -> list[str]:
    return [c.split()[0] for c in SCHEMA_OF[model].split(", ")]


class RankingTables:
    """The two published ranking tables, wherever they are kept.

    Subclasses say how to read a table and append to it; publishing is the
    same everywhere.
    """

    spark: SparkSession

    def read(self, model: str) -> DataFrame:
        """The stored rows of one model's table, repeats included."""
        raise NotImplementedError

    def append(self, model: str, rows: DataFrame) -> None:
        raise NotImplementedError

    def read_all(self) -> DataFrame:
        """Both tables tagged by model."""
        return as_rankings(self.read(TOP_PRODUCTS), self.read(TOP_CTR))

    def publish(
        self,
        rankings: DataFrame,
        staging: str,
        dates: list[str | dt.date] | None = None,
    ) -> DataFrame:
        """Append the unstored rows of model-tagged ``rankings``; return them.

        ``dates`` names the run dates to publish, rows of others are left out,
        so only those stored dates are read for the comparison (partition pruning on Parquet, a
        pushed-down ``WHERE`` over JDBC). ``staging`` receives both models'
        new rows in one job before they are appended, so the append never
        re-reads the table.
        """
        key = ["model", *STORE_KEY]
        day_filter = None if dates is None else F.col("date").isin([as_date(d) for d in dates])
        stored = self.read_all().select(*key)
        if day_filter is not None:
            stored, rankings = stored.where(day_filter), rankings.where(day_filter)
        batch_path = staging.rstrip("/")
        insert_ignore(rankings.select(*RANKING_COLUMNS), stored, key).write.mode("overwrite").partitionBy(
            "model"
        ).parquet(batch_path)
        batch = self.spark.read.schema(RANKINGS_SCHEMA).parquet(batch_path).select(*RANKING_COLUMNS)
        new_views, new_ctr = split_rankings(batch)
        self.append(TOP_PRODUCTS, new_views)
        self.append(TOP_CTR, new_ctr)
        return batch


class RankingStore(RankingTables):
    """Ranking tables as Parquet folders: ``<root>/<table>.parquet/date=YYYY-MM-DD/``.

    A table that was rewritten lies in the newest version under
    ``<root>/<table>.versions`` instead. The lookup and audit jobs read the
    same paths, so they take a store's folder as their root.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self, model: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{TABLE_OF[model]}.versions", SCHEMA_OF[model])

    def path(self, model: str) -> str:
        return self._versions(model).folder() or table_path(self.root, TABLE_OF[model])

    def read(self, model: str) -> DataFrame:
        """The stored rows; none if nothing was ever appended."""
        return read_if_any(self.spark, self.path(model), SCHEMA_OF[model])

    def append(self, model: str, rows: DataFrame) -> None:
        rows.select(*columns_of(model)).write.mode("append").partitionBy("date").parquet(self.path(model))

    @classmethod
    def create(cls, spark: SparkSession, root: str, top_products: DataFrame, top_ctr: DataFrame) -> "RankingStore":
        """Start a store at ``root`` holding the given rows as stored."""
        store = cls(spark, root)
        store.append(TOP_PRODUCTS, top_products)
        store.append(TOP_CTR, top_ctr)
        return store

    def replace(self, model: str, rows: DataFrame) -> None:
        """Replace one table with ``rows``, which may come from the table itself.

        Until they are written to the end, readers see the old rows.
        """
        self._versions(model).replace(rows.select(*columns_of(model)), partition_by=("date",))


class JdbcRankingTables(RankingTables):
    """Ranking tables in a relational database, read and appended through JDBC.

    Ids are declared as VARCHAR when Spark creates a table, so text ids keep
    their leading zeros.
    """

    COLUMN_TYPES = {
        TOP_PRODUCTS: "advertiser_id VARCHAR(255), product_id VARCHAR(1024)",
        TOP_CTR: "advertiser_id VARCHAR(255), product_id VARCHAR(1024)",
    }

    def __init__(self, spark: SparkSession, url: str, properties: dict | None = None, names: dict | None = None):
        self.spark = spark
        self.url = url
        self.properties = properties or {}
        self.names = names or {TOP_PRODUCTS: "top_products", TOP_CTR: "top_ctr_products"}

    def read(self, model: str) -> DataFrame:
        df = read_jdbc(self.spark, self.url, self.names[model], self.properties)
        return df.select(*[F.col(c).cast(t).alias(c) for c, t in (f.split() for f in SCHEMA_OF[model].split(", "))])

    def append(self, model: str, rows: DataFrame) -> None:
        append_jdbc(
            rows.select(*columns_of(model)),
            self.url,
            self.names[model],
            self.properties,
            column_types=self.COLUMN_TYPES[model],
        )
