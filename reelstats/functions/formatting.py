"""Column expressions for formatting report lines."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstats.functions import as_column

EMPTY_CELL = "N/A"


def format_two_decimals(col_name: str) -> Column:
    """Format a double's exact value to two decimals, rounding half to even (4.125 gives ``4.12``).

    ``round``, ``bround`` and ``%.2f`` start from the double's shortest decimal representation,
    which changes the last digit of some means. ``format_number`` with a pattern is exact below
    2^46, but pads larger values with zeros.
    """
    is_large = f"abs({col_name}) >= pow(2, 46) AND abs({col_name}) < double('inf')"
    return F.expr(
        f"if({is_large}, {_format_large_double_sql(col_name)}, format_number({col_name}, '0.00'))"
    )


def format_mean_cell(mean_col: str, count_col: Column | str) -> Column:
    """Format a mean and count as ``3.50(12)``, or ``N/A`` if the mean is null."""
    cell = F.concat(
        format_two_decimals(mean_col),
        F.lit("("),
        as_column(count_col).cast("string"),
        F.lit(")"),
    )
    return F.coalesce(cell, F.lit(EMPTY_CELL))


def format_labelled_line(fields: Mapping[str, Column | str]) -> Column:
    """Format fields as ``Label: value, Label: value``, rendering nulls as empty strings."""
    labelled = (
        F.concat_ws(": ", F.lit(label), _to_string_or_empty(value))
        for label, value in fields.items()
    )
    return F.concat_ws(", ", *labelled)


def _to_string_or_empty(value: Column | str) -> Column:
    return F.coalesce(as_column(value).cast("string"), F.lit(""))


def _format_large_double_sql(col_name: str) -> str:
    """Build SQL that formats a large double with all of its digits.

    The value is halved until it fits a bigint, then scaled back up by doubling its digit array.
    """
    exponent = f"int(greatest(log2(abs({col_name})) - 60, 0))"
    digits = f"split(lpad(floor(abs({col_name}) / pow(2, {exponent})), 309, '0'), '')::array<int>"
    doubled = "transform(digits, (digit, i) -> digit * 2 % 10 + if(get(digits, i + 1) > 4, 1, 0))"
    integer_digits = (
        f"aggregate(array_repeat(0, {exponent}), {digits}, (digits, step) -> {doubled})"
    )
    sign = f"if({col_name} < 0, '-', '')"
    decimals = f"right(format_number({col_name} % 1, '0.00'), 3)"
    return f"concat({sign}, trim(LEADING '0' FROM array_join({integer_digits}, '')), {decimals})"
