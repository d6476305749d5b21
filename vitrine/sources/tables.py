"""The job's input tables and their expected columns.

A table lies in its folder as ``<name>.parquet`` or, where there is none, as
headed CSV in ``<name>.csv``. If a job replaced it, the newest version under
``<name>.versions`` counts. Inputs are read by column name; extra columns pass
through. Each log must carry the columns a job needs, checked before any plan
is built.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import format_day
from vitrine.sources.csv import read_csv, require_columns
from vitrine.sources.versions import VersionedTable

ADS_VIEWS = "ads_views"
PRODUCT_VIEWS = "product_views"
ADVERTISER_IDS = "advertiser_ids"
STORED_TOP_PRODUCTS = "stored_top_products"
STORED_TOP_CTR = "stored_top_ctr_products"
UPLOAD_LINES = "upload_lines"
ADVERTISER_IDS_HISTORY = "advertiser_ids_history"
SNAPSHOT_FILES = "snapshot_files"

# Columns each input must hold, by table.
REQUIRED_COLUMNS = {
    ADS_VIEWS: ("advertiser_id", "product_id", "type", "date"),
    PRODUCT_VIEWS: ("advertiser_id", "product_id", "date"),
    ADVERTISER_IDS: ("advertiser_id",),
}

# Schemas of the two published ranking tables.
TOP_PRODUCTS_SCHEMA = "advertiser_id STRING, product_id STRING, views BIGINT, date DATE"
TOP_CTR_SCHEMA = (
    "advertiser_id STRING, product_id STRING, clicks BIGINT, impressions BIGINT, ctr DOUBLE, date DATE"
)

# Types of the columns that aren't text, for tables kept as CSV.
CSV_TYPES = {
    ADS_VIEWS: "received_at TIMESTAMP",
    PRODUCT_VIEWS: "received_at TIMESTAMP",
    STORED_TOP_PRODUCTS: TOP_PRODUCTS_SCHEMA,
    STORED_TOP_CTR: TOP_CTR_SCHEMA,
    UPLOAD_LINES: "line_no BIGINT",
    ADVERTISER_IDS_HISTORY: "valid_from DATE, valid_to DATE",
    SNAPSHOT_FILES: "size_bytes BIGINT, modified_at TIMESTAMP",
}


# Columns that uploaded rows bring to each table.
UPLOADED = {
    ADS_VIEWS: ("advertiser_id", "product_id", "type", "date"),
    PRODUCT_VIEWS: ("advertiser_id", "product_id", "date"),
    ADVERTISER_IDS: ("advertiser_id",),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def versions(spark: SparkSession, root: str, name: str) -> VersionedTable:
    """Where jobs that replace a whole table of the folder keep it."""
    return VersionedTable(spark, f"{root.rstrip('/')}/{name}.versions")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table of the folder, Parquet before CSV; required columns are checked for the logs."""
    path = versions(spark, root, name).folder() or table_path(root, name)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        df = read_csv(spark, f"{path.removesuffix('.parquet')}.csv", CSV_TYPES.get(name))
    if name in REQUIRED_COLUMNS:
        require_columns(df, REQUIRED_COLUMNS[name], name)
    return df


class Tables:
    """Lazy handles on the tables of one folder.

    ``uploads``, rows of an upload log, join the tables of their kind.
    """

    def __init__(self, spark: SparkSession, root: str, uploads: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.uploads = uploads

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        table = read_table(self.spark, self.root, name)
        if self.uploads is None or name not in UPLOADED:
            return table
        own = self.uploads.where(F.col("kind") == name).withColumn("date", format_day("date")).select(*UPLOADED[name])
        return table.unionByName(own, allowMissingColumns=True)

    @property
    def stored_top_ctr(self) -> DataFrame:
        return read_table(self.spark, self.root, STORED_TOP_CTR)
