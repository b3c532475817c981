"""Column expressions. All use Spark built-in functions and run inside the JVM."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions, F.lit(True))


def all_present(*col_names: str) -> Column:
    """Return true where all of the named columns are non-null."""
    return all_of(F.isnotnull(col_name) for col_name in col_names)
