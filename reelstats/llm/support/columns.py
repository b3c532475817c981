"""Column expressions for reading documents and passing unused columns through operators."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names of the columns returned by `build_document_key`.
DOC_KEY_COLUMNS = ["doc", "version"]
_MAX_DOC_ID = (1 << 63) - 1


class PassthroughColumns(NamedTuple):
    """Expressions that alias columns to internal names and restore their original names."""

    hidden: list[Column]
    restored: list[Column]


def doc_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitize_text() -> Column:
    """Return ``text`` as valid UTF-8: null becomes empty and invalid bytes become U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def build_document_key() -> list[Column]:
    """Return a non-null composite key that identifies documents and sorts them by ascending id.

    Null ids sort last. Rows with the same id and text are treated as the same document.
    """
    return [
        F.coalesce(doc_id(), F.lit(_MAX_DOC_ID)).alias("doc"),
        F.xxhash64("text").alias("version"),
    ]


def alias_passthrough_columns(
    df: DataFrame, replaced: Iterable[str] = ()
) -> PassthroughColumns:
    """Alias all columns except ``replaced`` to avoid name collisions inside an operator."""
    replaced = set(replaced)
    passthrough = dict(
        enumerate(name for name in df.columns if name.lower() not in replaced)
    )
    quoted = {
        index: "`" + name.replace("`", "``") + "`"
        for index, name in passthrough.items()
    }
    return PassthroughColumns(
        [F.col(name).alias(f"carried_{index}") for index, name in quoted.items()],
        [F.col(f"carried_{index}").alias(name) for index, name in passthrough.items()],
    )
