"""Select each user's top unseen movies from shared ranked lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.lookups import lookup, salted_lookup
from reelstats.operators.ordering import (
    SortOrder,
    top_per_group,
    with_running_aggregates,
)
from reelstats.operators.totals import aggregate
from reelstats.runtime.scratch import materialize, materialize_with_metrics


def find_first_unseen(
    user_lists: DataFrame,
    entries: DataFrame,
    seen: DataFrame,
    list_key: Sequence[str],
    order: SortOrder,
    count: int,
) -> DataFrame:
    """Return the first ``count`` unseen entries for each user and list.

    Joining users to full lists would cost O(users * movies), so the lists are split into small
    pages. Every user reads the first page, and reads a later page only if the previous one has
    fewer than ``count`` unseen movies. The result is exact regardless of how many movies a user has
    seen, and the cost scales only with the number of seen rows.

    Args:
        user_lists: ``user_id`` and the ``list_key`` of a list assigned to that user.
        entries: ``list_key``, ``movie_id`` and the sort columns used by ``order``.
        seen: ``user_id, movie_id`` pairs; may contain duplicates.

    Returns:
        ``user_id``, the columns of ``entries`` and a 1-based ``rank_no`` per user and list.
    """
    page_size = 2 * count
    user_list_key = ["user_id", *list_key]
    page_key = [*user_list_key, "page"]

    # A user's search depth is bounded by the number of movies they have seen plus ``count``.
    depths, metrics = materialize_with_metrics(
        aggregate(seen, "user_id", depth=F.count("*") + count).join(
            user_lists, "user_id"
        ),
        "depths",
        deepest=F.coalesce(F.max("depth"), F.lit(count)),
    )
    ranked = with_running_aggregates(
        entries, order, {"place": (F.sum, F.lit(1))}, group=list_key
    )
    ranked = materialize(ranked.filter(F.col("place") <= metrics["deepest"]), "lists")

    seen_with_depth = salted_lookup(
        seen.select("user_id", "movie_id"), depths, "user_id"
    )
    seen_by_page = aggregate(
        salted_lookup(seen_with_depth, ranked, ["movie_id", *list_key]).filter(
            "place <= depth"
        ),
        *user_list_key,
        F.expr(f"(place - 1) DIV {page_size}").alias("page"),
        taken=F.collect_set("place"),
    )
    seen_by_page = materialize(seen_by_page, "seen-pages")

    mostly_seen_pages = seen_by_page.filter(F.size("taken") > page_size - count)
    pages_to_read = user_lists.selectExpr(*user_list_key, "0L AS page").unionByName(
        mostly_seen_pages.selectExpr(*user_list_key, "page + 1 AS page")
    )
    positions = F.sequence(
        F.col("page") * page_size + 1, (F.col("page") + 1) * page_size
    )
    unseen_positions = F.coalesce(F.array_except(positions, "taken"), positions)
    candidates = pages_to_read.join(seen_by_page, page_key, "left").select(
        *user_list_key, F.explode(F.slice(unseen_positions, 1, count)).alias("place")
    )
    top_unseen = top_per_group(candidates, user_list_key, ["place"], count)
    return lookup(top_unseen, ranked, ["place", *list_key]).drop("place")
