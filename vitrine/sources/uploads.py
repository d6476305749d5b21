"""Uploaded CSV files and their rows, each file loaded exactly once.

A load keeps the new lines, reads every file that they belong to anew and
writes its rows, each under a folder of its own. Only then is the file entered
in the ledger, with the folder that holds its rows, and only entered rows are
ever read. So a load that stops halfway leaves nothing behind that counts, and
repeating it, or offering a file again, changes nothing.

A file may arrive in parts. Each part makes the file be judged again as a
whole, and the rows of that judgement replace the earlier ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators.uploads import accepted_rows, classify_files
from vitrine.sources.versions import read_if_any

LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"
ROWS_SCHEMA = "file_name STRING, line_no BIGINT, kind STRING, advertiser_id STRING, product_id STRING, type STRING, date DATE"
LEDGER_SCHEMA = "load_no BIGINT, load STRING, file_name STRING, kind STRING, status STRING, reason STRING, bad_dates BIGINT"
# A file whose header line hasn't arrived yet.
WAITING = "waiting"


class UploadLog:
    """Everything loaded into the folder ``path``. One job at a time may load."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _ledger(self) -> DataFrame:
        return read_if_any(self.spark, f"{self.path}/ledger", LEDGER_SCHEMA)

    def files(self) -> DataFrame:
        """One row per loaded file: its ``kind``, ``status``, ``reason`` and the ``load`` that holds its rows."""
        last = Window.partitionBy("file_name").orderBy(F.desc("load_no"))
        return self._ledger().withColumn("_n", F.row_number().over(last)).where(F.col("_n") == 1).drop("_n")

    def rejected(self) -> DataFrame:
        """The quarantined files and why; their lines stay in the log's ``lines`` folder."""
        return self.files().where(F.col("status") == "rejected").select("file_name", "kind", "reason", "bad_dates")

    def rows(self) -> DataFrame:
        """The rows of all accepted files."""
        accepted = self.files().where(F.col("status") == "accepted").select("load", "file_name")
        written = read_if_any(self.spark, f"{self.path}/rows", f"{ROWS_SCHEMA}, load STRING")
        return written.join(accepted, ["load", "file_name"], "left_semi").drop("load")

    def load(self, lines: DataFrame) -> None:
        """Load uploaded ``lines (file_name, line_no, line)``; lines that the log has already are skipped."""
        ledger = self._ledger()
        offered = lines.select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no"])
        # Only lines of files that come again are looked up, in the loads that brought them.
        again = ledger.select("load", "file_name").join(lines.select("file_name").distinct(), "file_name", "left_semi")
        earlier = read_if_any(self.spark, f"{self.path}/lines", f"{LINES_SCHEMA}, load STRING").join(again, ["load", "file_name"], "left_semi")
        load = uuid.uuid4().hex
        offered.join(earlier, ["file_name", "line_no"], "left_anti").write.parquet(f"{self.path}/lines/load={load}")
        fresh = self.spark.read.schema(LINES_SCHEMA).parquet(f"{self.path}/lines/load={load}")
        if fresh.isEmpty():
            return
        touched = fresh.select("file_name").distinct()
        data, status = classify_files(fresh.unionByName(earlier.drop("load").join(touched, "file_name", "left_semi")))
        number = 1 + (ledger.agg(F.max("load_no")).first()[0] or 0)
        entries = touched.join(status, "file_name", "left").select(
            F.lit(number).cast("bigint").alias("load_no"),
            F.lit(load).alias("load"),
            "file_name",
            "kind",
            F.coalesce("status", F.lit(WAITING)).alias("status"),
            "reason",
            "bad_dates",
        )
        entries.write.parquet(f"{self.path}/judged/load={load}")
        judged = self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.path}/judged/load={load}")
        accepted_rows(data, judged).write.parquet(f"{self.path}/rows/load={load}")
        # One file, so that all entries of the load appear at once.
        judged.withColumn("load", F.lit(load)).coalesce(1).write.mode("append").parquet(f"{self.path}/ledger")
