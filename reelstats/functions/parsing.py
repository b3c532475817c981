"""Strict parsing of raw input text. Invalid values return null instead of raising an error.

Spark's casts alone are too lenient here: they accept ``4f``, ``nan`` and hexadecimal as ratings.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats.functions.stars import is_finite

_INTEGER_PATTERN = r"\A[ \t]*[+-]?[0-9]+[ \t]*\z"
_DECIMAL_PATTERN = (
    r"\A[ \t]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[ \t]*\z"
)
# Values matching these patterns are guaranteed to parse without overflowing their type.
_FAST_PATH_PATTERNS = {
    "bigint": r"[0-9]{1,18}+",
    "int": r"[0-9]{1,9}+",
    "double": r"[0-9]{1,18}+(?:\.[0-9]*+)?+",
    "string": r"[^,]*+",
}


def split_fields(line: Column | str) -> Column:
    """Split a line on every comma. The format does not support quoting."""
    return F.split(line, ",")


def is_blank(line: Column | str) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return F.btrim(line, F.lit(" \t")) == ""


def matches_fast_path(line: Column | str, sql_types: Iterable[str]) -> Column:
    """Check with one cheap regex that all fields are safe to cast. Nearly all valid lines match."""
    return F.rlike(
        line,
        F.lit(
            rf"\A{','.join(_FAST_PATH_PATTERNS[sql_type] for sql_type in sql_types)}\z"
        ),
    )


def parse_field(text: Column, sql_type: str) -> Column:
    """Parse text as ``string`` (as is), ``double`` (finite), ``int`` or ``bigint`` (in range)."""
    if sql_type == "string":
        return text
    number = text.try_cast(sql_type)
    if sql_type == "double":
        return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)
    return F.when(text.rlike(_INTEGER_PATTERN), number)
