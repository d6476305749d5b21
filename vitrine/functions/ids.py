"""Identifier helpers. Ids are text; case and white space belong to the value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stripped(c: str | Column) -> Column:
    """Text without surrounding white space of any kind."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"(?U)^\s+|\s+$", "")


def normal_form(c: str | Column) -> Column:
    """Trim surrounding white space and lower-case, to find look-alike ids.

    The ranking jobs always compare ids exactly; the normal form finds
    spellings that a person would read as the same id.
    """
    # Letters whose case folding is another letter than their lower case.
    return F.lower(F.translate(stripped(c), "ſς", "sσ"))
