"""Shuffle narrow numeric rows as compressed columnar batches, cutting shuffle size by over half.

Spark hashes the rows into buckets and shuffles the batches. Each bucket runs as one task, which
keeps the build side of a join in memory and streams the probe side. The bucket count scales with
the size of both sides.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from reelstats.operators.lookups import is_hot_key
from reelstats.operators.parcel_kernels import (
    BucketKernel,
    contents_of,
    process_buckets,
    pack_by_bucket,
    filter_unmatched,
)
from reelstats.operators.spread import estimate_row_count

PACKED_SCHEMA = "bucket int, is_held boolean, content binary"
HELD_ROWS = 400_000
STREAMED_ROWS = 3_000_000
# Minimum number of rows that justifies a separate task.
_MIN_ROWS = 100_000


def estimate_bucket_count(build_df: DataFrame, probe_df: DataFrame) -> int:
    """Estimate the number of buckets that `cogroup_buckets` needs for two tables.

    The build side must fit in task memory, so it is counted exactly. The probe side stays
    compressed until it is processed, so an estimate from file sizes is enough when available.
    """
    build_count = build_df.count()
    probe_count = estimate_row_count(probe_df) or probe_df.count()
    parallelism = min(
        build_df.sparkSession.sparkContext.defaultParallelism, probe_count // _MIN_ROWS
    )
    return max(
        1,
        parallelism,
        math.ceil(build_count / HELD_ROWS),
        math.ceil(probe_count / STREAMED_ROWS),
    )


def with_buckets(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Add a ``bucket`` column to both inputs that co-locates rows with matching ``keys``.

    Facts with a hot key are salted across buckets, and that key's distinct rows in ``table`` are
    replicated to every bucket. This requires a second scan of ``table``, so it only applies to keys
    that would fill a tenth of a bucket. The join keys must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys)
    all_keys = facts.select(*keys).union(table.select(*keys))
    is_hot = is_hot_key(key_hash, all_keys, min_rows=HELD_ROWS // 10)
    base_bucket = F.pmod(key_hash, buckets)
    # Unlike a random salt, the partition id is stable across task retries.
    salted_bucket = F.pmod(
        base_bucket + F.when(is_hot, F.spark_partition_id()).otherwise(0), buckets
    )
    all_buckets = F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))
    replicated = table.where(is_hot).distinct().withColumn("bucket", all_buckets)
    return _with_bucket_id(facts, salted_bucket), _with_bucket_id(
        table.where(~is_hot), base_bucket
    ).union(replicated)


def cogroup_buckets(
    build_df: DataFrame,
    probe_df: DataFrame,
    buckets: int,
    job: BucketKernel,
    schema: str,
) -> DataFrame:
    """Cogroup by bucket and apply ``job`` to each bucket's build rows and streamed probe chunks."""
    build_schema = to_arrow_schema(build_df.drop("bucket").schema)
    packed_batches = build_df.mapInArrow(
        lambda rows: pack_by_bucket(rows, True), PACKED_SCHEMA
    ).union(
        probe_df.mapInArrow(lambda rows: pack_by_bucket(rows, False), PACKED_SCHEMA)
    )
    partitioned = packed_batches.repartitionById(buckets, F.col("bucket"))
    build_side_first = partitioned.sortWithinPartitions(F.desc("is_held"))
    return build_side_first.mapInArrow(
        lambda bucket: process_buckets(bucket, job, build_schema), schema
    )


def shuffle_and_unpack(
    packed_batches: DataFrame, buckets: int, schema: str
) -> DataFrame:
    """Repartition ``packed_batches`` by bucket and unpack them into rows."""
    return packed_batches.repartitionById(buckets, F.col("bucket")).mapInArrow(
        contents_of, schema
    )


def anti_join(rows: DataFrame, right_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join two materialized tables. Either side may have any number of duplicate keys."""
    keys, buckets = list(keys), estimate_bucket_count(rows, right_df)
    left_df = rows.select(*keys, *rows.drop(*keys).columns)
    build_df, probe_df = with_buckets(left_df, right_df.select(keys), keys, buckets)
    unmatched_df = cogroup_buckets(
        build_df,
        probe_df,
        buckets,
        lambda *sides: filter_unmatched(*sides, keys),
        left_df.schema.toDDL(),
    )
    return unmatched_df.select(rows.columns)


def _with_bucket_id(rows: DataFrame, bucket: Column) -> DataFrame:
    return rows.withColumn("bucket", bucket.cast("int"))
