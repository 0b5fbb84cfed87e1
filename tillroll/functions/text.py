"""Text normalisation used for headers and for matching names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_header(c: Column) -> Column:
    """Header rule as a column: strip white space, spaces to '_', upper-case."""
    stripped = F.trim(c, F.lit(" \t\n\x0b\f\r"))
    return F.upper(F.replace(stripped, F.lit(" "), F.lit("_")))


def name_key(c: Column) -> Column:
    """Matching key: trimmed, inner white-space runs collapsed to one space, upper-cased."""
    collapsed = F.regexp_replace(c, r"\s+", " ")
    return F.upper(F.regexp_replace(collapsed, r"^ | $", ""))


def trimmed_upper(c: Column) -> Column:
    """Key form of a supplier name: surrounding white space removed, upper-cased."""
    return F.upper(F.trim(c, F.lit(" \t\n\x0b\f\r")))


def trimmed(c: Column) -> Column:
    """Surrounding white space removed."""
    return F.trim(c, F.lit(" \t\n\x0b\f\r"))
