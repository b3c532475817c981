"""Partition a table into size-bounded shards by extendible hashing, using only Spark SQL.

A shard holds the rows whose key hashes share a bit prefix. All rows start in one bucket, and only
buckets over the size limit are split on their next bit. A row's shard is therefore determined by
its key, rows are evenly distributed, and adding data splits some shards without moving rows between
the others.

An *address* is a 1 followed by 60 hash bits, and a *bucket* is an address prefix. Its parent is
``bucket >> 1``, and its ``depth`` is the number of hash bits it contains.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import as_column
from reelstats.llm.support.columns import alias_passthrough_columns
from reelstats.operators.lookups import salted_lookup
from reelstats.operators.ordering import with_rank
from reelstats.operators.totals import aggregate
from reelstats.runtime import files
from reelstats.runtime.scratch import (
    frees_scratch,
    materialize,
    materialize_with_metrics,
)

MAX_BYTES = 64 << 20
ADDED_COLUMNS = ("row_bytes", "shard", "shard_no", "depth", "shard_bytes")

_HASH_BITS = 60
# Hash bits resolved per aggregation pass, so a billion shards need three or four passes.
_BITS_PER_PASS = 10


class Shards(NamedTuple):
    """The input rows with `ADDED_COLUMNS`, and a directory with one row per shard.

    The directory columns are ``shard`` (the name), ``shard_no`` (zero-based), ``depth``,
    ``shard_bytes`` and ``shard_rows``.
    """

    rows: DataFrame
    directory: DataFrame


@frees_scratch
def assign_shards(
    rows: DataFrame,
    max_bytes: int = MAX_BYTES,
    key: Column | str = "doc_id",
    size: Column | None = None,
) -> Shards:
    """Build the shard directory and assign each row to a shard.

    Shard names are ``h`` followed by the hash prefix. ``size`` is the row size in bytes and
    defaults to the byte length of ``text``; null counts as 0. Shards are never empty, and only
    single-row shards can exceed ``max_bytes``. Existing columns named in `ADDED_COLUMNS` are
    replaced. Empty input produces no shards.

    Rows with the same key, including null, share a shard if they fit. Otherwise, since no further
    hash bit can separate them, they go to overflow shards (``o`` followed by the hash prefix),
    which are built in the same way from generated row ids.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    passthrough = alias_passthrough_columns(rows, replaced=ADDED_COLUMNS)
    row_bytes = F.coalesce(F.octet_length("text") if size is None else size, F.lit(0))
    entries = rows.select(
        _hash_address(as_column(key)),
        row_bytes.cast("bigint").alias("row_bytes"),
        *passthrough.hidden,
    )
    buckets = _compute_leaf_buckets(
        materialize(entries.select("address", "row_bytes"), "sizes"), max_bytes
    )
    is_overflow = (F.col("shard_bytes") > max_bytes) & (F.col("shard_rows") > 1)
    directory = _assign_shard_names(buckets.filter(~is_overflow), "h", first_number=0)
    assigned = _assign_to_shards(entries, directory)

    if not buckets.filter(is_overflow).isEmpty():
        overflow_rows = _assign_to_shards(entries, buckets.filter(is_overflow)).select(
            entries.columns
        )
        # Materialize because the generated row ids can change when a task is retried.
        overflow_rows = materialize(
            overflow_rows.withColumn(
                "address", _hash_address(F.monotonically_increasing_id())
            ),
            "overflow",
        )
        overflow_shards = _assign_shard_names(
            _compute_leaf_buckets(overflow_rows, max_bytes),
            "o",
            first_number=directory.count(),
        )
        assigned = assigned.union(_assign_to_shards(overflow_rows, overflow_shards))
        directory = directory.union(overflow_shards)
    return Shards(
        assigned.select(*passthrough.restored, *ADDED_COLUMNS), directory.drop("bucket")
    )


def write_shards(shards: Shards, output_dir: str) -> DataFrame:
    """Write one Parquet file per shard to ``<output_dir>/rows/shard=<name>/``; return that table.

    Each task writes exactly one shard. The ``<output_dir>/directory`` table is written last and
    serves as the completion marker. Neither table may already exist.
    """
    path = files.join_path(output_dir, "rows")
    num_partitions = max(1, shards.directory.count())
    shards.rows.repartitionById(num_partitions, F.col("shard_no")).write.partitionBy(
        "shard"
    ).parquet(path)
    shards.directory.write.parquet(files.join_path(output_dir, "directory"))
    return shards.rows.sparkSession.read.schema(shards.rows.schema).parquet(path)


def _hash_address(key: Column) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(key), 64 - _HASH_BITS)
    return bits.bitwiseOR(1 << _HASH_BITS).alias("address")


def _ancestor_bucket(bucket: Column | str, levels: Column | int) -> Column:
    """Return the ancestor of ``bucket`` the given number of ``levels`` up."""
    return F.call_function("shiftright", as_column(bucket), F.lit(levels))


def _compute_leaf_buckets(entries: DataFrame, max_bytes: int) -> DataFrame:
    """Return the unsplit buckets: ``bucket``, ``depth``, ``shard_bytes`` and ``shard_rows``."""
    leaf_buckets = []
    for depth in range(_BITS_PER_PASS, _HASH_BITS + 1, _BITS_PER_PASS):
        address_prefix = _ancestor_bucket("address", _HASH_BITS - depth)
        entries = entries.select("address", "row_bytes", address_prefix.alias("bucket"))
        buckets, metrics = materialize_with_metrics(
            _split_buckets(entries, depth, max_bytes),
            "directory",
            oversized=F.count_if("splits"),
        )
        leaf_buckets.append(buckets.filter("NOT splits").drop("splits"))
        if not metrics["oversized"]:
            break
        entries = salted_lookup(
            entries, buckets.filter("splits").select("bucket"), "bucket"
        )
    return reduce(DataFrame.union, leaf_buckets)


def _split_buckets(entries: DataFrame, depth: int, max_bytes: int) -> DataFrame:
    """Split oversized buckets down to ``depth``; ``splits`` flags those that need another pass."""
    bucket_stats = aggregate(
        entries,
        "bucket",
        shard_bytes=F.sum("row_bytes"),
        shard_rows=F.count("*"),
        low=F.min("address"),
        high=F.max("address"),
    )
    first_depth = 0 if depth == _BITS_PER_PASS else depth - _BITS_PER_PASS + 1
    buckets = aggregate(
        bucket_stats.withColumn(
            "depth", F.explode(F.sequence(F.lit(first_depth), F.lit(depth)))
        ),
        _ancestor_bucket("bucket", depth - F.col("depth")).alias("bucket"),
        "depth",
        shard_bytes=F.sum("shard_bytes"),
        shard_rows=F.sum("shard_rows"),
        low=F.min("low"),
        high=F.max("high"),
    )
    sibling_window = Window.partitionBy(_ancestor_bucket("bucket", 1))
    is_parent_split = (F.sum("shard_bytes").over(sibling_window) > max_bytes) & (
        F.min("low").over(sibling_window) < F.max("high").over(sibling_window)
    )
    return (
        buckets.withColumn("exists", is_parent_split | (F.col("depth") == 0))
        .withColumn(
            "splits",
            (F.col("shard_bytes") > max_bytes) & (F.col("low") < F.col("high")),
        )
        .filter(F.col("exists") & (~F.col("splits") | (F.col("depth") == depth)))
        .select("bucket", "depth", "shard_bytes", "shard_rows", "splits")
    )


def _assign_shard_names(
    buckets: DataFrame, name_prefix: str, first_number: int
) -> DataFrame:
    return with_rank(buckets, [F.bin("bucket")], sql_type="int").select(
        F.overlay(F.bin("bucket"), F.lit(name_prefix), 1, 1).alias("shard"),
        (F.col("rank_no") + (first_number - 1)).alias("shard_no"),
        *buckets.columns,
    )


def _assign_to_shards(entries: DataFrame, directory: DataFrame) -> DataFrame:
    """Join each entry to its directory row, dropping unmatched entries.

    The join key is the address prefix at the minimum bucket depth. Each slot lists its few
    descendant buckets, so a single deep bucket does not repeatedly double the directory size.
    """
    index_bits = directory.agg(F.min("depth")).first()[0] or 0
    slots = aggregate(
        directory,
        _ancestor_bucket("bucket", F.col("depth") - index_bits).alias("slot"),
        buckets=F.collect_list(F.struct(*directory.columns)),
    )
    indexed = entries.withColumn(
        "slot", _ancestor_bucket("address", _HASH_BITS - index_bits)
    )
    return (
        salted_lookup(indexed, materialize(slots, "slots"), "slot")
        .select(*entries.columns, F.inline("buckets"))
        .filter(
            _ancestor_bucket("address", _HASH_BITS - F.col("depth")) == F.col("bucket")
        )
    )
