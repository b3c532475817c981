"""Joins from a large, possibly skewed fact table to a lookup table.

Movies and users grow with the ratings, so a lookup table is broadcast only if its size is under
the session's ``spark.sql.autoBroadcastJoinThreshold``. Larger tables are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelstats.functions import UNKNOWN, all_of, all_present

# Any key ranked below this by frequency has under 1% of the rows, so it is left to Spark.
_MAX_HOT_KEYS = 100
_SKEW_SAMPLE_FRACTION = 0.01
# Salts are hashed to partitions, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 4


def get_latest_per_key(
    df: DataFrame, key: str | Sequence[str], order: str = "line_no"
) -> DataFrame:
    """Return the row with the highest ``order`` for each non-null key. Tied rows must be identical.

    One aggregate per column lets Spark pre-aggregate before the shuffle and prune unused columns.
    """
    keys = _as_list(key)
    latest = (
        F.max_by(name, order).alias(name) for name in df.columns if name not in keys
    )
    return df.filter(all_present(*keys)).groupBy(keys).agg(*latest)


def lookup(
    facts: DataFrame, lookup_df: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an equi-join whose skewed partitions adaptive query execution (AQE) can always split.

    AQE can split them only if both sides are shuffled directly before the join and nothing downstream
    reuses that partitioning. An aggregate on the same key, such as `get_latest_per_key`, silently
    prevents this. Joining on the first key's bitwise NOT (integers) or reverse (strings) matches the
    same rows but forces dedicated shuffles for the join.
    """
    first_key, *other_keys = keys = _as_list(key)
    renamed = {name: f"_lookup_{name}" for name in keys}
    transform_key = (
        F.reverse
        if isinstance(lookup_df.schema[first_key].dataType, StringType)
        else F.bitwise_not
    )
    conditions = [transform_key(first_key) == transform_key(renamed[first_key])]
    conditions += [F.col(name) == F.col(renamed[name]) for name in other_keys]
    joined = facts.join(lookup_df.withColumnsRenamed(renamed), all_of(conditions), how)
    return joined.drop(*renamed.values())


def salted_lookup(
    facts: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Run `lookup` on unaggregated facts, salting hot keys. ``lookup_df`` should have few rows per key.

    AQE detects skew by compressed partition size, so it misses large numbers of identical rows.
    Unless the lookup table can be broadcast, hot keys are therefore detected in a sample and salted:
    each input task joins its rows for those keys to a different replica of the lookup row.
    The sample affects only partition balance, never the result. ``census`` is an optional DataFrame
    with the same keys that is cheaper to sample than ``facts``. If ``tasks`` is set, a shuffle join
    runs in exactly that many tasks, regardless of the session's partition count and size settings.
    """
    keys = _as_list(key)
    if is_broadcastable(lookup_df):
        joined = facts.join(F.broadcast(lookup_df), keys, how)
        return joined.select(*facts.columns, *joined.drop(*facts.columns).columns)

    key_hash = F.xxhash64(
        *(F.col(name).try_cast(facts.schema[name].dataType) for name in keys)
    )
    is_hot = is_hot_key(key_hash, facts if census is None else census)

    num_partitions = tasks or int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_salts = _SALTS_PER_PARTITION * num_partitions
    # Unlike a random salt, the partition id is stable across task retries.
    salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    replicated = lookup_df.withColumn("_salt", F.explode(all_salts))
    if is_broadcastable(lookup_df, parts=num_partitions):
        # A shuffle hash join avoids sorting the fact table.
        replicated = replicated.hint("shuffle_hash")
    salted, keys = facts.withColumn("_salt", salt), [*keys, "_salt"]
    if tasks:
        salted, replicated = (
            _repartition_for_lookup(side, keys, tasks) for side in (salted, replicated)
        )
    return lookup(salted, replicated, keys, how).drop("_salt")


def is_hot_key(key_hash: Column, census: DataFrame, min_rows: int = 0) -> Column:
    """Return whether ``key_hash`` is among its most frequent values in a sample of ``census``.

    Values with an estimated total of fewer than ``min_rows`` rows are excluded.
    """
    sample = census.sample(_SKEW_SAMPLE_FRACTION, seed=0)
    top_keys = (
        sample.groupBy(key_hash).count().orderBy(F.desc("count")).limit(_MAX_HOT_KEYS)
    )
    min_sample_count = min_rows * _SKEW_SAMPLE_FRACTION
    return key_hash.isin(
        [value for value, count in top_keys.collect() if count >= min_sample_count]
    )


def lookup_or_default(
    facts: DataFrame,
    lookup_df: DataFrame,
    key: str,
    default: str = UNKNOWN,
    tasks: int | None = None,
) -> DataFrame:
    """Left join the lookup table's string columns, filling unmatched or null values with ``default``."""
    value_columns = [name for name in lookup_df.columns if name != key]
    return salted_lookup(facts, lookup_df, key, "left", tasks=tasks).fillna(
        default, value_columns
    )


def is_broadcastable(df: DataFrame, parts: int = 1) -> bool:
    """Return whether Spark's size estimate, divided by ``parts``, is within the broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= parts * threshold
    )


def _repartition_for_lookup(
    df: DataFrame, keys: Sequence[str], tasks: int
) -> DataFrame:
    """Repartition by the exact join expressions of `lookup`, so the join needs no further shuffle."""
    first_key, *other_keys = keys
    transform_key = (
        F.reverse
        if isinstance(df.schema[first_key].dataType, StringType)
        else F.bitwise_not
    )
    return df.repartition(tasks, transform_key(first_key), *other_keys)


def _as_list(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)
