"""Headed CSV files, read and written by column name.

Values are read as text with their header and then cast by name, so extra
columns do no harm and ``007`` and ``NA`` stay text. Files are split among
tasks; only those that hold line breaks inside quotes are read by one task each.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark trims the outer spaces of values it writes unless told otherwise.
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Headers of all files have to agree, as Spark takes the columns' places from one of them.
READ_OPTIONS = {"header": "true", "escape": '"', "inferSchema": "false", "enforceSchema": "false", "emptyValue": ""}


def require_columns(df: DataFrame, columns: tuple[str, ...] | list[str], table: str = "input") -> DataFrame:
    """Raise ``ValueError`` if ``df`` lacks any of ``columns``; return ``df``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table} is missing required column(s): {', '.join(missing)}")
    return df


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    required: tuple[str, ...] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Read headed CSV at ``path``; cast the columns named in ``schema``.

    An empty field is null. With ``keep_empty`` only an unquoted one is, and
    ``""`` is an empty text. A folder without files is an empty table of ``schema``.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    # A text that is the null value becomes null: the empty one, or one that no file holds.
    reader = lambda: spark.read.options(**READ_OPTIONS).option("nullValue", "\0" if keep_empty else "")
    try:
        whole, split = _files(spark, path)
        if not whole:
            df = reader().csv(path)
        elif not split:
            df = reader().option("multiLine", True).csv(path)
        else:
            parts = [reader().option("basePath", path).option("multiLine", m).csv(files) for m, files in ((True, whole), (False, split))]
            df = parts[0].unionByName(parts[1])
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA" or struct is None:
            raise
        df = spark.createDataFrame([], struct)
    require_columns(df, required, path)
    if struct is None:
        return df
    return df.withColumns({f.name: F.col(f.name).cast(f.dataType) for f in struct.fields if f.name in df.columns})


def _files(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """Files with line breaks inside quotes, and the others.

    Such a break leaves an odd number of quotes on both of its lines.
    """
    lines = spark.read.text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    broken = {r[0] for r in lines.where(quotes % 2 == 1).select(F.input_file_name()).distinct().collect()}
    names = lambda files: [unquote(f) for f in sorted(files)]
    return names(broken), names(set(lines.inputFiles()) - broken) if broken else []


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", keep_empty: bool = False, partition_by: tuple[str, ...] = ()) -> str:
    """Write headed CSV without an index column. Doubles use their shortest
    exact text form, so they read back to the same value. With ``keep_empty``
    an empty text is written as ``""`` and can be told from null."""
    writer = df.write.mode(mode).options(**WRITE_OPTIONS).option("emptyValue", '""' if keep_empty else "")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).csv(path)
    return path
