"""Tables that are replaced whole, and stay readable whenever a job stops.

Each version of a table has a folder of its own, and a short list names those
that were written to the end. Readers take the newest one on the list, so they
see all old rows or all new ones.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_LISTED = "number BIGINT, folder STRING, label STRING"


def read_if_any(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet rows at ``path``; none if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class VersionedTable:
    """The versions of one table under ``path``. One job at a time may write.

    Without a ``schema``, the table can only be found and replaced.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def newest(self, upto: str | None = None) -> Row | None:
        """``folder`` and ``label`` of the newest version, or of the one with the greatest label up to ``upto``."""
        listed = read_if_any(self.spark, f"{self.path}/finished", _LISTED)
        if upto is not None:
            listed = listed.where(F.col("label") <= upto)
        return listed.orderBy(*[F.desc(c) for c in (["number"] if upto is None else ["label", "number"])]).first()

    def folder(self, upto: str | None = None) -> str | None:
        """Where that version lies; None if there is none."""
        newest = self.newest(upto)
        return newest and f"{self.path}/{newest.folder}"

    def read(self, upto: str | None = None) -> DataFrame:
        """The rows of that version; none if nothing was ever written."""
        folder = self.folder(upto)
        return self.spark.read.schema(self.schema).parquet(folder) if folder else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, label: str = "", partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``rows``, which may come from the table itself, as the newest version and read them back."""
        last = read_if_any(self.spark, f"{self.path}/finished", _LISTED).agg(F.max("number")).first()[0]
        folder = f"versions/{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(f"{self.path}/{folder}")
        listed = self.spark.createDataFrame([((last or 0) + 1, folder, label)], _LISTED)
        listed.coalesce(1).write.mode("append").parquet(f"{self.path}/finished")
        return self.spark.read.schema(self.schema or rows.schema).parquet(f"{self.path}/{folder}")
