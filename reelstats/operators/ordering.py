"""Ranks and running aggregates over tables too large for one task.

A window over a whole table, or over one huge group, runs in a single task. These operators
range-partition the rows into blocks, process the blocks in parallel and exchange only one summary row
per block. The blocks are materialized first because Spark resamples range boundaries on every action.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.runtime.scratch import materialize

SortOrder = Sequence[Column | str]
RunningAggregate = tuple[Callable[[str], Column], Column]

# ``monotonically_increasing_id`` stores the row index within a partition in its lowest 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def order_by_mean_desc(tie_break: str) -> list[Column | str]:
    """Return the sort order for all rankings by mean: unrounded mean descending, ``tie_break`` ascending."""
    return [F.desc("avg_rating"), tie_break]


def top_per_group(
    df: DataFrame, group: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with ``rank_no`` starting at 1.

    Spark also applies this limit (up to 1000) in every task before the shuffle, so a huge
    group shuffles only ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)


def with_rank(
    df: DataFrame, order: SortOrder, name: str = "rank_no", sql_type: str = "bigint"
) -> DataFrame:
    """Add a consecutive global rank starting at 1. ``order`` must have no ties."""
    indexed = df.orderBy(*order).withColumns(
        {
            "_block": F.spark_partition_id(),
            name: F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
        }
    )
    blocks = materialize(indexed, "ranked")
    rank = (_block_start_rank(blocks) + F.col(name)).cast(sql_type)
    return blocks.withColumn(name, rank).drop("_block")


def _block_start_rank(blocks: DataFrame) -> Column:
    """Return the starting rank of each row's block. Collects one count per shuffle partition."""
    if len(blocks.inputFiles()) <= 1:
        return F.lit(1)
    sizes = dict(blocks.groupBy("_block").count().collect())
    start_ranks = accumulate(
        (sizes.get(block, 0) for block in range(max(sizes, default=0))), initial=1
    )
    return F.expr(f"array({', '.join(f'{rank}L' for rank in start_ranks)})[_block]")


def with_running_aggregates(
    df: DataFrame,
    order: SortOrder,
    aggregates: Mapping[str, RunningAggregate],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates within each group. ``order`` must have no ties within a group.

    ``aggregates`` maps each output column name to ``(F.sum, F.min or F.max, value)``. Without
    ``group``, the whole table is treated as one group.
    """
    partitioned = df.repartitionByRange(*group, *order).withColumns(
        {
            "_series": F.struct(*group) if group else F.lit(0),
            "_block": F.spark_partition_id(),
            **{name: value for name, (_, value) in aggregates.items()},
        }
    )
    blocks = materialize(partitioned, "running")
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}

    # When a group spans blocks, prepend a carry-in row holding the aggregates of its preceding blocks.
    series_window = Window.partitionBy("_series").orderBy("_block")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_in_rows = (
        blocks.groupBy("_series", "_block")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {name: expr.over(preceding_window) for name, expr in agg_exprs.items()}
        )
        .withColumn("_carried", F.row_number().over(series_window) > 1)
        .filter("_carried")
    )
    running_window = (
        Window.partitionBy("_series", "_block")
        .orderBy(F.desc_nulls_last("_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        blocks.unionByName(carry_in_rows, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .filter(F.isnull("_carried"))
        .select(*df.columns, *aggregates)
    )
