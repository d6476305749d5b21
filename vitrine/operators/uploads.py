"""Loading uploaded CSV files held as lines: ``(file_name, line_no, line)``.

Every step is a column expression or a join, so files of any size and
number load in parallel:

* one trailing carriage return is removed; empty lines are skipped;
* fields are split on commas with standard quoting (``"a,b"``, doubled
  quotes inside quotes) by one regular expression, then unquoted;
* each data line takes its column names from line 1 of its file (a join on
  file_name that adaptive execution turns into a broadcast when the headers
  are small);
* a file is rejected whole when a required column is missing, a line has
  more fields than the header, or a non-null date is not ISO.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import event_day, is_malformed_date

# Columns each kind of upload must name in its header.
REQUIRED_BY_KIND = {
    "ads_views": ("advertiser_id", "product_id", "type", "date"),
    "product_views": ("advertiser_id", "product_id", "date"),
    "advertiser_ids": ("advertiser_id",),
}
OUTPUT_FIELDS = ("advertiser_id", "product_id", "type", "date")
# One CSV field after a comma: quoted (with "" for a quote) or plain. The quoted
# form never gives back what it took, so that long fields need no deep stack.
FIELD_PATTERN = r',("(?:[^"]|"")*+"|[^,]*)'
REASONS = ("missing_column", "too_many_fields", "bad_date")


def split_fields(text: Column) -> Column:
    """CSV fields of a line; empty fields become null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        value = F.when(quoted, F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
        return F.when(value != "", value)

    return F.transform(raw, unquote)


def upload_kind(file_name: Column) -> Column:
    """Kind of upload: the third-to-last path segment (null for shorter paths)."""
    return F.try_element_at(F.split(file_name, "/"), F.lit(-3))


def parsed_lines(upload_lines: DataFrame) -> DataFrame:
    """Lines with their kind, text without one trailing CR and split fields."""
    text = F.regexp_replace("line", r"\r\z", "")
    return upload_lines.select(
        "file_name",
        "line_no",
        upload_kind(F.col("file_name")).alias("kind"),
        text.alias("text"),
    ).withColumn("fields", split_fields(F.col("text")))


def _required_present(header: Column, kind: Column) -> Column:
    checks = None
    for k, cols in REQUIRED_BY_KIND.items():
        ok = F.lit(True)
        for c in cols:
            # An unnamed column makes the answer null where the name is missing.
            ok = ok & F.coalesce(F.array_contains(header, c), F.lit(False))
        checks = F.when(kind == k, ok) if checks is None else checks.when(kind == k, ok)
    return checks.otherwise(F.lit(False))


def _field(fields: Column, header: Column, name: str) -> Column:
    pos = F.array_position(header, name)
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))


def with_field(upload_lines: DataFrame, name: str) -> DataFrame:
    """Lines as uploaded, and what each data line holds in the column that its file's header calls ``name``.

    Null for headers, blank lines and files without that column.
    """
    fields = split_fields(F.regexp_replace("line", r"\r\z", ""))
    headers = upload_lines.where(F.col("line_no") == 1).select(F.col("file_name").alias("_file"), fields.alias("_header"))
    value = F.when(F.col("line_no") > 1, _field(fields, F.col("_header"), name))
    return upload_lines.join(headers, F.col("file_name") == F.col("_file"), "left").withColumn(name, value).drop("_file", "_header")


def classify_files(upload_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(data lines with their values, one status row per file)."""
    lines = parsed_lines(upload_lines)
    headers = lines.where(F.col("line_no") == 1).select("file_name", "kind", F.col("fields").alias("header"))
    body = lines.where(F.col("line_no") > 1)
    blanks = body.groupBy("file_name").agg(F.count_if(F.col("text") == "").alias("blank_lines"))
    data = (
        body.where(F.col("text") != "")
        .join(headers.drop("kind"), "file_name")
        .select(
            "file_name",
            "line_no",
            "kind",
            (F.size("fields") > F.size("header")).alias("too_many"),
            *[_field(F.col("fields"), F.col("header"), c).alias(c) for c in OUTPUT_FIELDS],
        )
    )
    stats = data.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.max(F.col("too_many").cast("int")).alias("too_many"),
        F.count_if(is_malformed_date("date")).alias("bad_dates"),
    )
    files = (
        headers.join(stats, "file_name", "left")
        .join(blanks, "file_name", "left")
        .select(
            "file_name",
            "kind",
            F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
            F.coalesce("blank_lines", F.lit(0)).cast("bigint").alias("blank_lines"),
            _required_present(F.col("header"), F.col("kind")).alias("_has_required"),
            F.coalesce(F.col("too_many") == 1, F.lit(False)).alias("_too_many"),
            F.coalesce("bad_dates", F.lit(0)).cast("bigint").alias("bad_dates"),
        )
    )
    reason = (
        F.when(~F.col("_has_required"), "missing_column")
        .when(F.col("_too_many"), "too_many_fields")
        .when(F.col("bad_dates") > 0, "bad_date")
    )
    status = files.withColumn("reason", reason).select(
        "file_name",
        "kind",
        "data_lines",
        "blank_lines",
        F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"),
        "reason",
        "bad_dates",
    )
    return data, status


def accepted_rows(data: DataFrame, status: DataFrame) -> DataFrame:
    """Typed rows of accepted files; columns a kind lacks are null."""
    accepted = status.where(F.col("status") == "accepted").select("file_name")
    return data.join(accepted, "file_name", "left_semi").select(
        "file_name",
        "line_no",
        "kind",
        "advertiser_id",
        "product_id",
        "type",
        event_day("date").alias("date"),
    )
