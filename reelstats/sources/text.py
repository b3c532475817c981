"""Read text files with line numbers.

Line numbers determine precedence between lines with the same id and let operators locate rejected
lines. Spark reads a large file as many input splits, so the numbers are derived from split sizes.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.runtime.scratch import materialize

# Up to this many splits, offsets are looked up in a map literal instead of joined.
_MAX_LITERAL_SPLITS = 64
# Up to this many splits (32 MB of offsets for 256 TB of text), offsets are broadcast.
_MAX_BROADCAST_SPLITS = 2_000_000
_NUMBER_PAD_WIDTH = 20
_SAMPLE_ONE_IN = 100


def read_lines(
    spark: SparkSession,
    paths: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read UTF-8 text with CRLF or LF line endings into ``shard, line, line_no`` rows.

    Each path is one shard, numbered from 1: either a file, or a directory whose files are
    concatenated in name order. ``line_no`` starts at 1 within each shard.

    The text is scanned once and materialized, because a second scan may produce different splits
    if the cluster is resized. ``transform`` can add or change columns before the write, so that
    parsing also runs only once; it must preserve every row. ``options`` are passed to the writer.
    """
    lines = _scan_shards(spark, paths)
    lines = materialize(
        transform(lines) if transform else lines, "lines", options=options
    )
    return _with_line_numbers(
        lines, _compute_split_sizes(lines, "_split", "shard", "_file", "_start")
    )


def read_lines_with_sample(
    spark: SparkSession,
    paths: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    column: str,
) -> tuple[DataFrame, DataFrame]:
    """Like `read_lines`, but also return a materialized 1% sample of the transformed ``column``.

    The sample is drawn while computing the split sizes, so it needs no extra scan.
    """
    lines = materialize(transform(_scan_shards(spark, paths)), "lines")
    # Every line counts towards its split. Each sampled line is also duplicated into its own group.
    copy_flags = F.when(F.xxhash64("_row") % _SAMPLE_ONE_IN == 0, F.lit([False, True]))
    exploded = lines.withColumn(
        "_is_copy", F.explode(copy_flags.otherwise(F.lit([False])))
    )
    is_copy = F.col("_is_copy")
    keys = [F.when(~is_copy, F.col("_file")).alias("_file")]
    keys += [F.when(is_copy, F.col(name)).alias(name) for name in ("_row", column)]
    groups = materialize(
        _compute_split_sizes(exploded, is_copy, "_split", "shard", "_start", *keys),
        "sample",
    )
    return _with_line_numbers(lines, groups.filter(~is_copy)), groups.filter(
        is_copy
    ).select(column)


def _scan_shards(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    scans = (
        _scan_shard(spark, path, shard) for shard, path in enumerate(paths, start=1)
    )
    return reduce(DataFrame.unionByName, scans)


def _with_line_numbers(lines: DataFrame, splits: DataFrame) -> DataFrame:
    with_offsets = _with_split_offset(lines, _compute_split_offsets(splits))
    numbered = with_offsets.withColumn("line_no", F.col("_row") + F.col("_shift"))
    return numbered.drop("_file", "_start", "_split", "_row", "_shift")


def _scan_shard(spark: SparkSession, path: str, shard: int) -> DataFrame:
    return spark.read.text(path).selectExpr(
        f"{shard} AS shard",
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _start",
        f"xxhash64({shard}, _metadata.file_path, _metadata.file_block_start) AS _split",
        "monotonically_increasing_id() AS _row",
        "value AS line",
    )


def _compute_split_sizes(lines: DataFrame, *keys: Column | str) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.min("_row").alias("first"), F.count("*").alias("size")
    )


def _compute_split_offsets(splits: DataFrame) -> DataFrame:
    """Compute each split's offset (``_shift``) from its consecutive row ids to line numbers."""
    shard_window = Window.partitionBy("shard").orderBy(
        _natural_sort_key("_file"), "_file", "_start"
    )
    lines_before = F.sum("size").over(shard_window) - F.col("size")
    return splits.select("_split", (lines_before + 1 - F.col("first")).alias("_shift"))


def _with_split_offset(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    collected = offsets.limit(_MAX_BROADCAST_SPLITS + 1).toArrow()
    if 0 < len(collected) <= _MAX_LITERAL_SPLITS:
        entries = ", ".join(
            f"{row['_split']}L, {row['_shift']}L" for row in collected.to_pylist()
        )
        return lines.withColumn("_shift", F.expr(f"map({entries})[_split]"))
    if len(collected) <= _MAX_BROADCAST_SPLITS:
        lookup_df = F.broadcast(lines.sparkSession.createDataFrame(collected))
    else:
        lookup_df = materialize(offsets, "shifts")
    return lines.join(lookup_df, "_split", "left")


def _natural_sort_key(column: str) -> Column:
    """Zero-pad the numbers in a column so that ``part-100000`` sorts after ``part-99999``."""
    padded = F.regexp_replace(column, "([0-9]+)", "0" * _NUMBER_PAD_WIDTH + "$1")
    return F.regexp_replace(padded, f"0*([0-9]{{{_NUMBER_PAD_WIDTH},}})", "$1")
