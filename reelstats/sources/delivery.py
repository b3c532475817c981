"""Parsing and validation for the four comma-separated formats in a text delivery."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions import all_present
from reelstats.functions.parsing import (
    is_blank,
    matches_fast_path,
    parse_field,
    split_fields,
)
from reelstats.runtime import files


@dataclass(frozen=True, eq=False)
class LineFormat:
    """The format of one type of delivered file.

    Attributes:
        table: Name of the typed table that the lines are parsed into.
        source: Name of the raw line table, also used in quarantine and audit output.
        file_names: Expected files in a delivery directory, one per shard.
        fields: Field names mapped to SQL types, in field order.
    """

    table: str
    source: str
    file_names: tuple[str, ...]
    fields: Mapping[str, str]

    def paths(self, input_dir: str) -> list[str]:
        """Return the paths of this format's files in a delivery directory."""
        return [files.join_path(input_dir, name) for name in self.file_names]

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add ``field_count`` and one typed column per field, null if missing or unparsable."""
        record = F.when(
            self._is_plain(), self._record(lambda col, dtype: col.try_cast(dtype))
        )
        record = record.otherwise(self._record(parse_field))
        # The generator blocks predicate pushdown, so downstream filters don't re-parse each line.
        parsed = F.inline(F.array(record))
        return lines.withColumn("_fields", split_fields("line")).select(
            *lines.columns, parsed
        )

    def is_well_formed(self) -> Column:
        """Return whether a parsed line has the expected field count and valid numeric fields."""
        return (F.col("field_count") == len(self.fields)) & all_present(*self.fields)

    def accepted(self, lines: DataFrame) -> DataFrame:
        """Return the well-formed lines as typed records, keeping their source positions."""
        return (
            self.parse(lines).filter(self.is_well_formed()).drop("line", "field_count")
        )

    def rejected(self, lines: DataFrame) -> DataFrame:
        """Return the malformed lines, with ``source, field_count, reason`` and ``bad_field``."""
        malformed = self.parse(lines.filter(~self._is_plain())).filter(
            ~self.is_well_formed()
        )
        error_cols = (col.alias(name) for name, col in self.faults().items())
        source = F.lit(self.source).alias("source")
        return malformed.select(source, *lines.columns, "field_count", *error_cols)

    def faults(self) -> dict[str, Column]:
        """Return columns for a malformed line's rejection ``reason`` and first ``bad_field``."""
        field_count = F.col("field_count")
        expected = len(self.fields)
        reason = (
            F.when(is_blank("line"), "blank")
            .when(field_count < expected, "too_few_fields")
            .when(field_count > expected, "too_many_fields")
            .otherwise("bad_number")
        )
        first_bad_field = F.coalesce(
            *(F.when(F.isnull(name), name) for name in self.fields)
        )
        return {
            "reason": reason,
            "bad_field": F.when(field_count == expected, first_bad_field),
        }

    def _is_plain(self) -> Column:
        return matches_fast_path("line", self.fields.values())

    def _record(self, convert: Callable[[Column, str], Column]) -> Column:
        values = (
            convert(F.get("_fields", position), sql_type).alias(name)
            for position, (name, sql_type) in enumerate(self.fields.items())
        )
        return F.struct(F.size("_fields").alias("field_count"), *values)


RATINGS = LineFormat(
    table="ratings",
    source="rating_lines",
    file_names=("ratings_1.txt", "ratings_2.txt"),
    fields={
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "ts": "bigint",
    },
)
MOVIES = LineFormat(
    table="movies",
    source="movie_lines",
    file_names=("movies.txt",),
    fields={"movie_id": "bigint", "title": "string", "genres": "string"},
)
USERS = LineFormat(
    table="users",
    source="user_lines",
    file_names=("users.txt",),
    fields={
        "user_id": "bigint",
        "gender": "string",
        "age": "int",
        "occupation_id": "bigint",
        "zip_code": "string",
    },
)
OCCUPATIONS = LineFormat(
    table="occupations",
    source="occupation_lines",
    file_names=("occupation.txt",),
    fields={"occupation_id": "bigint", "occupation": "string"},
)
FORMATS = (RATINGS, MOVIES, USERS, OCCUPATIONS)


def require_files(
    spark: SparkSession, input_dir: str, formats: Iterable[LineFormat]
) -> list[str]:
    """Return the file paths for the given formats, failing fast if any are missing."""
    paths = [path for line_format in formats for path in line_format.paths(input_dir)]
    missing = [path for path in paths if not files.exists(spark, path)]
    if missing:
        raise FileNotFoundError(
            f"the delivery is incomplete; missing: {', '.join(missing)}"
        )
    return paths
