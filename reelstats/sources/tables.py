"""Parquet tables in a data directory, each a file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from reelstats.runtime import files

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint, shard int",
    "movies": "line_no bigint, movie_id bigint, title string, genres string",
    "users": (
        "line_no bigint, user_id bigint, gender string, age int, occupation_id bigint,"
        " zip_code string"
    ),
    "user_versions": (
        "line_no bigint, user_id bigint, valid_from bigint, gender string, age int,"
        " occupation_id bigint, zip_code string"
    ),
    "occupations": "line_no bigint, occupation_id bigint, occupation string",
    "rating_lines": "line_no bigint, shard int, line string",
    "movie_lines": "line_no bigint, line string",
    "user_lines": "line_no bigint, line string",
    "occupation_lines": "line_no bigint, line string",
}


def file_name(table: str) -> str:
    """Return a table's file name within a data directory."""
    return f"{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        files.join_path(data_dir, file_name(table))
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]
