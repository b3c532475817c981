"""Find member pairs that share enough groups, e.g. movies sharing raters or accounts sharing hash buckets.

A self-join of the memberships would shuffle a row for every pair in every group. This module instead
computes a sparse matrix product, split into tiles that emit only the qualifying pairs. The
result is exact.

* A tile is a range of members with a bounded number of pairs, and a pair belongs to the tile of its
  lower member. A group sends a suffix of its sorted member list to each tile it has members in, so
  at most one list entry is shuffled per pair, regardless of the number of tiles.
* The largest (hot) groups, at most ``min_shared - 1`` of them, are excluded from the product. A
  qualifying pair must share another group, so it is still found; their contribution is added afterwards.
* A member with too many pairs for one tile gets several, and its groups are salted across them.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.kernels import pack_suffixes_by_tile, count_tile_overlaps
from reelstats.operators.lookups import lookup
from reelstats.operators.ordering import with_running_aggregates
from reelstats.operators.spread import spread
from reelstats.operators.totals import aggregate
from reelstats.runtime.scratch import frees_scratch, materialize

# Multiplications per tile. Each uses up to 25 bytes of memory.
WORK_PER_TILE = 2_000_000
# Each excluded hot group costs one bit per list entry.
_MAX_HOT_GROUPS = 8


@frees_scratch
def overlaps(
    memberships: DataFrame,
    min_shared: int,
    tile_work: int = WORK_PER_TILE,
    closest: int | None = None,
) -> DataFrame:
    """Return all pairs of members that share at least ``min_shared`` groups.

    Args:
        memberships: 64-bit ``group`` and ``member``, unique together, and a double ``weight``. It
            is read several times, so it should be materialized.
        closest: If set, a tile drops a pair when both members have that many higher-ranked
            partners in the tile, ranked by Jaccard similarity and then by lower id.

    Returns:
        ``member_a`` and ``member_b`` (the member with fewer groups first), ``shared`` (the number of
        shared groups), ``product`` (the dot product of their weights over those groups), and each
        member's group count (``size_a``, ``size_b``) and the Euclidean norm of all its weights
        (``norm_a``, ``norm_b``).
    """
    group_sizes = aggregate(
        spread(memberships.select("group"), "group"), "group", size=F.count("*")
    )
    largest_groups = group_sizes.filter("size > 1").orderBy(F.desc("size"), "group")
    hot_groups = [
        row.group
        for row in largest_groups.limit(min(min_shared - 1, _MAX_HOT_GROUPS)).collect()
    ]

    members = aggregate(
        memberships,
        "member",
        size=F.count("*"),
        norm=F.sqrt(F.sum(F.col("weight") * F.col("weight"))),
        aside=_member_weights(hot_groups),
    )
    members = materialize(members.filter(F.col("size") >= min_shared), "members")
    # Pack one membership bit per hot group, with the size in the higher bits if the tiles need it.
    hot_bits = (
        F.isnotnull(F.col("aside")[n]).cast("int") * 2**n
        for n in range(len(hot_groups))
    )
    marks = sum(
        hot_bits, F.col("size") * (2**_MAX_HOT_GROUPS if closest else 0)
    ).alias("marks")
    entries = lookup(
        memberships.filter(~F.col("group").isin(*hot_groups)),
        members.select("member", marks),
        "member",
    )
    sorted_entries = F.sort_array(F.collect_list(F.struct("member", "weight", "marks")))
    member_lists = aggregate(
        spread(entries, "group"), "group", listed=sorted_entries
    ).filter("size(listed) > 1")
    member_lists = member_lists.select(
        "group", "listed.member", "listed.weight", "listed.marks"
    )
    pairs = _compute_pair_products(
        materialize(member_lists, "lists"), tile_work, min_shared, closest
    )
    return _finalize_pairs(pairs, members, len(hot_groups)).filter(
        F.col("shared") >= min_shared
    )


def _member_weights(groups: Sequence[int]) -> Column:
    """Return an array of a member's weight per group (null where absent), or null if it is in none."""
    weights = (
        F.max(F.when(F.col("group") == group, F.col("weight"))) for group in groups
    )
    return F.when(
        F.bool_or(F.col("group").isin(*groups)), F.array(*weights).cast("array<double>")
    )


def _compute_pair_products(
    member_lists: DataFrame, tile_work: int, min_shared: int, closest: int | None
) -> DataFrame:
    """Compute ``shared`` and ``product`` over the member lists for each candidate pair."""
    ranges = _plan_tile_ranges(member_lists, tile_work)
    num_tiles = max(1, sum(ranges["salts"].to_pylist()))
    tile_results = (
        member_lists.withColumn("group", F.xxhash64("group"))
        .mapInArrow(
            lambda batches: pack_suffixes_by_tile(batches, ranges),
            "tile int, tails binary",
        )
        .repartitionById(num_tiles, F.col("tile"))
        .groupBy("tile")
        .applyInArrow(
            lambda tile: count_tile_overlaps(
                tile, min_shared, closest, _MAX_HOT_GROUPS
            ),
            "member_a long, member_b long, shared long, product double, is_salted boolean",
        )
    )
    tile_results = materialize(tile_results, "products")
    sums = {name: F.sum(name) for name in ("shared", "product")}
    merged = aggregate(tile_results.filter("is_salted"), "member_a", "member_b", **sums)
    return tile_results.filter("NOT is_salted").drop("is_salted").unionByName(merged)


def _plan_tile_ranges(member_lists: DataFrame, tile_work: int) -> pa.Table:
    """Return each range's ``first`` member and tile count (``salts``), sorted by ``first``."""
    positions = member_lists.select(
        F.size("member").alias("size"), F.posexplode("member")
    )
    workloads = aggregate(
        positions, F.col("col").alias("member"), work=F.expr("sum(size - pos - 1)")
    )
    workloads = with_running_aggregates(
        workloads, ["member"], {"so_far": (F.sum, F.col("work"))}
    )
    # A member with more than one tile of work always starts a new work interval and gets its own range.
    ranges = aggregate(
        workloads,
        F.expr(f"so_far DIV {tile_work}"),
        F.greatest(F.ceil(F.col("work") / tile_work), F.lit(1)).alias("salts"),
        first=F.min("member"),
    )
    return ranges.select("first", "salts").toArrow().sort_by("first")


def _finalize_pairs(
    pairs: DataFrame, members: DataFrame, num_hot_groups: int
) -> DataFrame:
    """Join both members' statistics, add the hot groups' contribution and put the smaller member first."""
    for side in "ab":
        member_stats = members.toDF(*(f"{name}_{side}" for name in members.columns))
        pairs = lookup(pairs, member_stats, f"member_{side}")
    hot_products = [
        F.expr(f"aside_a[{n}] * aside_b[{n}]") for n in range(num_hot_groups)
    ]
    is_ordered = F.col("size_a") <= F.col("size_b")
    ordered_columns = {
        f"{name}_{target}": F.when(is_ordered, F.col(f"{name}_{target}")).otherwise(
            F.col(f"{name}_{other}")
        )
        for name in ("member", "size", "norm")
        for target, other in ("ab", "ba")
    }
    return pairs.withColumns(
        {
            **ordered_columns,
            "shared": sum(
                (F.isnotnull(product).cast("int") for product in hot_products),
                F.col("shared"),
            ),
            "product": sum(
                (F.zeroifnull(product) for product in hot_products), F.col("product")
            ),
        }
    ).drop("aside_a", "aside_b")
