"""Edge lists built from ratings, each with one row (link) per user-movie pair."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.stars import is_like
from reelstats.operators.lookups import lookup
from reelstats.operators.totals import USER_MOVIE_KEY, aggregate, filter_valid_ratings
from reelstats.runtime.scratch import materialize, materialize_with_metrics

HIGH_DEGREE_THRESHOLD = 50_000
_LINKS_PER_TASK = 2_000_000
# Blocks are hash-partitioned, so each task needs several for the load to be balanced.
_BLOCKS_PER_TASK = 4


def links(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, movie_id`` pairs that have a finite rating."""
    return (
        filter_valid_ratings(ratings, *USER_MOVIE_KEY)
        .select(*USER_MOVIE_KEY)
        .distinct()
    )


def build_like_links(ratings: DataFrame) -> DataFrame:
    """Return the links with at least one rating that counts as a like."""
    return links(ratings.filter(is_like("rating")))


def build_mean_rating_links(ratings: DataFrame) -> DataFrame:
    """Return the links with ``vote``, the user's mean rating of the movie."""
    return aggregate(
        filter_valid_ratings(ratings, *USER_MOVIE_KEY),
        *USER_MOVIE_KEY,
        vote=F.avg("rating"),
    )


class LinkBlocks:
    """Materialized links, partitioned once so that iterations shuffle only vertex attributes.

    Links are hashed into blocks by ``key`` (the user or movie id) and cached. A key with more than
    ``max_links`` links is flagged ``is_busy`` and salted across several blocks. A routing table
    lists the neighbour ids each block needs, so an iteration sends each block one message of their
    attributes and shuffles no links. Lost cache partitions are recomputed from the materialized
    links. Use as a context manager, which unpersists the cache on exit.
    """

    def __init__(
        self, links_df: DataFrame, key: str, max_links: int = HIGH_DEGREE_THRESHOLD
    ):
        self.key, (self._partner,) = key, set(USER_MOVIE_KEY) - {key}
        self._columns = links_df.columns
        salt_counts = aggregate(links_df, key, parts=F.ceil(F.count("*") / max_links))
        high_degree_keys, metrics = materialize_with_metrics(
            salt_counts.filter("parts > 1"), "busy", ids=F.count("*")
        )
        self._has_busy = metrics["ids"] > 0

        num_cores = links_df.sparkSession.sparkContext.defaultParallelism
        self._tasks = max(num_cores, math.ceil(links_df.count() / _LINKS_PER_TASK))
        salt = F.pmod(F.xxhash64(self._partner), "parts")
        block = F.pmod(F.xxhash64(key, salt), _BLOCKS_PER_TASK * self._tasks)
        slot = F.dense_rank().over(Window.partitionBy("block").orderBy(self._partner))
        self._links = (
            lookup(links_df, high_degree_keys, key, "left")
            .select(
                *self._columns,
                block.alias("block"),
                F.isnotnull("parts").alias("is_busy"),
            )
            .repartition(self._tasks, "block")
            .withColumn("slot", slot)
            .sortWithinPartitions("block", key)
        )

    def __enter__(self) -> "LinkBlocks":
        # This also populates the cache, which Spark needs before it can plan with its partitioning.
        routes = self._links.persist().select("block", "slot", self._partner).distinct()
        self._routes = materialize(routes, "routes")
        return self

    def __exit__(self, *_: object) -> None:
        self._links.unpersist()

    def with_figures(self, neighbour_attrs: DataFrame) -> DataFrame:
        """Add the attributes of each link's non-key endpoint, or nulls if it has none."""
        attr_names = neighbour_attrs.drop(self._partner).columns
        routed_attrs = lookup(self._routes, neighbour_attrs, self._partner, "left")
        messages = aggregate(
            routed_attrs.repartition(self._tasks, "block"),
            "block",
            parcel=F.sort_array(F.collect_list(F.struct("slot", *attr_names))),
        )
        attr_cols = (
            F.element_at("parcel", F.col("slot"))[name].alias(name)
            for name in attr_names
        )
        joined = self._links.join(messages.hint("shuffle_hash"), "block")
        return joined.select(*self._links.columns, *attr_cols)

    def with_totals(self, neighbour_attrs: DataFrame, **agg_exprs: Column) -> DataFrame:
        """Apply `with_figures`, then add plain aggregates over all links with the same ``key``."""
        enriched = self.with_figures(neighbour_attrs)
        key_window = Window.partitionBy("block", self.key)
        result = enriched.filter("NOT is_busy").withColumns(
            {name: expr.over(key_window) for name, expr in agg_exprs.items()}
        )
        if self._has_busy:
            high_degree_links = enriched.filter("is_busy")
            totals = materialize(
                aggregate(high_degree_links, self.key, **agg_exprs), "busy-totals"
            )
            result = result.unionByName(lookup(high_degree_links, totals, self.key))
        return result.drop("block", "is_busy", "slot")
