"""Text helpers: Unicode-aware trimming and broker code extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's plain \s misses U+3000 (ideographic space) and other Unicode blanks;
# (?U) switches \s to the Unicode white-space class.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A broker branch code: the first run of four ASCII letters or digits.
BROKER_CODE = r"[A-Za-z0-9]{4}"


def strip_all(col: Column) -> Column:
    """Remove leading and trailing white space of any kind, including CR and U+3000."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def blank_to_null(col: Column) -> Column:
    s = strip_all(col)
    return F.when(s != "", s)


def broker_code(label: Column) -> Column:
    """The broker code inside a label, or NULL when the label holds none."""
    code = F.regexp_extract(label, BROKER_CODE, 0)
    return F.when(code != "", code)


def broker_name(label: Column) -> Column:
    """Label text after the code, trimmed."""
    return strip_all(F.regexp_extract(label, r"(?s)^.*?[A-Za-z0-9]{4}(.*)$", 1))
