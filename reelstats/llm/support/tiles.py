"""Partition bucket members into tiles of bounded size for pairwise comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.lookups import salted_lookup
from reelstats.operators.totals import aggregate
from reelstats.runtime.scratch import materialize

TILE_KEYS = ("bucket", "tile")
NO_CLIQUE = -1


def with_tiles(members: DataFrame, rows_per_part: int) -> DataFrame:
    """Add ``tile`` and ``side`` so that each ``node`` pair in a ``bucket`` is compared exactly once.

    A normal bucket is a single tile. An oversized bucket is hashed into parts of about
    ``rows_per_part`` rows, with one tile per part (side 0, compared with itself) and one per pair
    of parts (side -1 compared with side 1). This distributes a skewed bucket across the cluster
    without dropping any pairs.

    An optional ``clique`` column marks nodes that need not be compared with each other. The largest
    clique in an oversized bucket gets dedicated parts, which are paired only with the other parts.
    """
    oversized = materialize(
        _find_oversized_buckets(members, rows_per_part), "oversized"
    )
    node_hash = F.xxhash64("node")
    other_part = F.col("other")
    loose_parts, num_parts = (
        F.coalesce(name, F.lit(1)) for name in ("loose_parts", "parts")
    )
    in_largest_clique = F.expr(
        "clique = largest" if "clique" in members.columns else "false"
    )
    part = F.when(
        in_largest_clique, loose_parts + F.pmod(node_hash, num_parts - loose_parts)
    ).otherwise(F.pmod(node_hash, loose_parts))
    fanout = F.when(in_largest_clique, loose_parts).otherwise(num_parts)
    return (
        salted_lookup(members, oversized, "bucket", "left")
        .withColumn(
            "other", F.explode(F.when(fanout > 0, F.sequence(F.lit(0), fanout - 1)))
        )
        .select(
            *members.columns,
            (
                F.least(part, other_part) * num_parts + F.greatest(part, other_part)
            ).alias("tile"),
            F.signum(part - other_part).cast("tinyint").alias("side"),
        )
    )


def repartition_by_tile(tiled: DataFrame, *sort_columns: str) -> DataFrame:
    """Repartition by tile and sort each partition by tile, side and ``sort_columns``."""
    return tiled.repartition(*TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, "side", *sort_columns
    )


def _find_oversized_buckets(members: DataFrame, rows_per_part: int) -> DataFrame:
    """Count each oversized bucket's ``parts``; ``loose_parts`` excludes the ``largest`` clique."""
    if "clique" in members.columns:
        clique_size = F.when(F.col("clique") != NO_CLIQUE, F.col("size"))
        sizes = aggregate(
            aggregate(members, "bucket", "clique", size=F.count("*")),
            "bucket",
            total=F.sum("size"),
            apart=F.zeroifnull(F.max(clique_size)),
            largest=F.max_by("clique", clique_size),
        )
    else:
        sizes = aggregate(members, "bucket", total=F.count("*"), apart=F.lit(0))
    loose_parts = F.ceil((F.col("total") - F.col("apart")) / rows_per_part)
    part_counts = {
        "loose_parts": loose_parts,
        "parts": loose_parts + F.ceil(F.col("apart") / rows_per_part),
    }
    return (
        sizes.filter(F.col("total") > rows_per_part)
        .withColumns(part_counts)
        .drop("total", "apart")
    )
