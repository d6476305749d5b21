"""A content-addressed archive of web records.

Payload bytes are stored once under their SHA-256 digest, the header of every
record is kept apart, exactly as written, and a join puts the original records
together again. Records can also leave as compressed WARC files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import new_run_folder
from vitrine.sources.tables import table_path

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every row of ``pages``, read the archive back and describe each record."""
    folder = new_run_folder(spark, "archive")
    write_archive(page_records(spark.read.parquet(table_path(root, "pages"))), folder)
    records = read_archive(spark, folder)
    return records.select(
        F.col("record_id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        field("WARC-Type").alias("record_type"),
        F.nullif(F.regexp_extract("header", r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>", 1), F.lit("")).cast("long").alias("refers_to"),
    )


def field(name: str) -> Column:
    """A field of a record's header."""
    return F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)", 1)


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest of bytes in base 32, as WARC headers write it."""
    digest = F.sha1(data)
    letters = []
    for i in range(0, 40, 5):
        # Five hexadecimal digits are four letters.
        bits = F.conv(F.substring(digest, i + 1, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(_BASE32), F.shiftright(bits, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*letters)


def page_records(pages: DataFrame, revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """WARC records ``record_id, header, payload`` of ``pages (page_id, url, html)``.

    Of pages with equal payloads of at least ``revisit_bytes`` the one with the
    largest id is the response and the others revisit it. A null page is empty,
    a null address leaves its field out, and line breaks in one are escaped.
    Pages without an id are responses.
    """
    own = pages.select(
        F.col("page_id").cast("long").alias("record_id"), "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    last = own.where(F.octet_length("payload") >= revisit_bytes).groupBy("digest").agg(F.max("record_id").alias("last"))
    own = own.join(last, "digest", "left")
    revisit = F.coalesce(F.col("record_id") < F.col("last"), F.lit(False))
    urn = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": urn(F.col("record_id")),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": address,
        "WARC-Refers-To": F.when(revisit, urn(F.col("last"))),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_sha1(F.col("payload"))),
        "Content-Length": F.when(revisit, F.lit("0")).otherwise(F.octet_length("payload").cast("string")),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    return own.select("record_id", F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).alias("header"), "payload")


def write_archive(records: DataFrame, path: str) -> None:
    """Store ``records (record_id, header, payload)`` in a new folder: each payload once, and every header."""
    keyed = records.withColumn("digest", F.sha2("payload", 256))
    keyed.select("digest", "payload").dropDuplicates(["digest"]).write.option("compression", "zstd").parquet(f"{path}/payloads")
    keyed.select("record_id", "header", "digest").write.option("compression", "zstd").parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The original records. A payload that doesn't match its digest fails the read."""
    stored = spark.read.parquet(f"{path}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
    broken = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")
    payloads = stored.select("digest", F.coalesce(intact, broken).alias("payload"))
    return spark.read.parquet(f"{path}/headers").join(payloads, "digest").select("record_id", "header", "payload")


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as compressed WARC files; those that revisit another have no block."""
    block = F.when(field("WARC-Type") == "revisit", F.lit("")).otherwise(F.col("payload").cast("string"))
    lines = records.select(F.concat("header", F.lit("\r\n\r\n"), block).alias("value"))
    lines.write.option("compression", "gzip").option("lineSep", "\r\n\r\n").text(path)
