"""Text-field expressions shared by the line validators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits, optional point with
# fraction digits, optional exponent.  Words such as NaN, Infinity or NA and
# forms such as "1,25" do not match.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

_EDGE_SPACE = r"^\s+|\s+$"


def trim_space(col: Column) -> Column:
    """Strip leading and trailing white space, carriage returns included."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_blank(col: Column) -> Column:
    """True for an empty string or one made only of white space."""
    return col.rlike(r"^\s*$")


def tab_fields(line: Column) -> Column:
    """Split on every tab, keeping trailing empty fields (an empty line has one)."""
    return F.split(line, "\t", -1)
