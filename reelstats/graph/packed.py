"""Block-partitioned links for long-running iterative message passing between movies and users."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.graph.kernels import (
    MULTIPLIER,
    PRIME,
    BlockGroup,
    Block,
    merge_partial_sums,
    band_movies,
    select_high_degree_sums,
    movie_parcels,
    pack_block,
    build_routing_table,
    pack_partial_sums,
    user_parcel,
)
from reelstats.graph.links import HIGH_DEGREE_THRESHOLD
from reelstats.operators.lookups import lookup
from reelstats.operators.totals import USER_MOVIE_KEY, aggregate
from reelstats.runtime.scratch import materialize, materialize_with_metrics

BLOCK_LINKS = 2_000_000
# Fewer links than this do not justify the overhead of a separate task.
_MIN_BLOCK_LINKS = 100_000
_MESSAGE_SCHEMA = "band int, shelf int, content binary"

BlockAggregator = Callable[[Block], np.ndarray]


class PackedLinks:
    """Materialized links (``user_id, movie_id``, optional ``value``) in blocks of ``block_links``.

    Links are partitioned by user, so user attributes need no shuffle. Only users with more than
    ``max_links`` links, flagged ``is_busy``, may span blocks. Movies are hashed into shards (the
    ``shelf`` column). Each iteration sends one attribute array from each shard to each block and
    one array of sums back, both in routing table order, so neither links nor ids are shuffled.
    Blocks and shards are bounded in size, and their number grows with the link count. For shard
    sizing, one movie's sums count as ``links_per_sum`` links.

    More blocks mean more copies of each movie's attributes. So once every core has a block, up to
    ``band_blocks`` blocks form a block group (the ``band`` column), which receives a movie's
    attributes once and returns one sum. This suits narrow sums, since a task holds the sums of its
    whole group in memory.

    Blocks and shards are cached on executor disks, and lost partitions are recomputed from scratch
    tables. Use as a context manager, which unpersists the cache on exit.
    """

    def __init__(
        self,
        links_df: DataFrame,
        block_links: int = BLOCK_LINKS,
        max_links: int = HIGH_DEGREE_THRESHOLD,
        links_per_sum: int = 5,
        band_blocks: int = 1,
    ):
        degrees = aggregate(links_df, "user_id", links=F.count("*"))
        self.busy, metrics = materialize_with_metrics(
            degrees.filter(degrees.links > max_links), "busy", ids=F.count("*")
        )
        self.has_busy = metrics["ids"] > 0

        num_links = links_df.count()
        num_cores = links_df.sparkSession.sparkContext.defaultParallelism
        self.blocks = max(
            1,
            min(num_cores, num_links // _MIN_BLOCK_LINKS),
            math.ceil(num_links / block_links),
        )
        num_groups = max(
            min(num_cores, self.blocks), math.ceil(self.blocks / band_blocks)
        )
        value = (
            F.col("value").cast("double") if "value" in links_df.columns else F.lit(1.0)
        )
        partitioned = (
            lookup(
                links_df,
                self.busy if self.has_busy else self.busy.limit(0),
                "user_id",
                "left",
            )
            .select(
                *USER_MOVIE_KEY,
                value.alias("value"),
                F.isnotnull("links").alias("is_busy"),
            )
            .repartitionByRange(
                self.blocks, "user_id", F.when(F.col("is_busy"), F.col("movie_id"))
            )
            .withColumn("block", F.spark_partition_id())
        )
        packed = partitioned.mapInArrow(
            pack_block,
            "block int, movie_count long, user_ids array<long>, users binary, movies binary,"
            " links binary",
        )
        packed, metrics = materialize_with_metrics(
            packed, "blocks", routes=F.zeroifnull(F.sum("movie_count"))
        )
        packed = packed.withColumn("band", F.col("block") % num_groups)
        self._homes = packed.select("band", F.explode("user_ids").alias("user_id"))

        group_movies = packed.select("band", "movies")
        if num_groups < self.blocks:
            schema = "band int, movie_count long, movies binary"
            merged = group_movies.groupBy("band").applyInArrow(band_movies, schema)
            group_movies, metrics = materialize_with_metrics(
                merged, "wanted", routes=F.sum("movie_count")
            )
        sums_size_in_links = links_per_sum * metrics["routes"]
        num_shards = max(
            min(num_cores, self.blocks), math.ceil(sums_size_in_links / block_links)
        )
        routes = group_movies.mapInArrow(
            lambda batches: build_routing_table(batches, num_shards), _MESSAGE_SCHEMA
        )
        self._shelves = num_shards
        max_tasks = max(num_cores, num_links // _MIN_BLOCK_LINKS)
        self._tasks = {
            "band": min(num_groups, max_tasks),
            "shelf": min(num_shards, max_tasks),
        }
        self._cached = {
            "band": self._dealt(
                packed.select("band", "block", "users", "movies", "links"), "band"
            ),
            "shelf": self._dealt(materialize(routes, "routes"), "shelf"),
        }

    def __enter__(self) -> "PackedLinks":
        # Populate each cache eagerly; until then Spark does not plan with its partitioning.
        for table in self._cached.values():
            table.persist(StorageLevel.DISK_ONLY).count()
        return self

    def __exit__(self, *_: object) -> None:
        for table in self._cached.values():
            table.unpersist()

    def apply(
        self,
        func: Callable[[Block], pa.Table],
        schema: str,
        movies: DataFrame,
        users: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block and return the combined rows.

        Args:
            movies: ``movie_id`` and the attributes to send to the blocks.
            users: Messages returned by `user_parcels` or `busy_totals`.
        """
        return self._visit(
            lambda group: pa.concat_tables(map(func, group)), schema, movies, users
        )

    def movie_sums(
        self,
        aggregator: BlockAggregator,
        movies: DataFrame,
        users: DataFrame | None = None,
        decode: Callable[[np.ndarray, int], np.ndarray] | None = None,
        finalize: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> DataFrame:
        """Sum the per-movie rows from ``aggregator`` across all blocks, as ``movie_id, sums``.

        If indexing the aggregator's result yields rows in a compact encoding, ``decode`` restores
        them from that encoding and the row count; such an aggregator requires one block per group.
        ``finalize`` transforms the merged rows before they are returned, avoiding the second Python
        worker per task that a downstream UDF would need.
        """
        num_shards = self._shelves
        partial_sums = self._visit(
            lambda group: pack_partial_sums(
                group, group.movie_sums(aggregator), num_shards
            ),
            _MESSAGE_SCHEMA,
            movies,
            users,
        )
        return self._meet(
            "shelf",
            partial_sums,
            lambda routes, messages: merge_partial_sums(
                routes, messages, decode, finalize
            ),
            "movie_id long, sums array<double>",
        )

    def user_parcels(self, user_attrs: DataFrame) -> DataFrame:
        """Pack attributes keyed by ``user_id`` into messages for those users' block groups."""
        routed_attrs = lookup(self._homes, user_attrs, "user_id")
        return routed_attrs.groupBy("band").applyInArrow(user_parcel, _MESSAGE_SCHEMA)

    def busy_totals(
        self, aggregator: BlockAggregator, movies: DataFrame
    ) -> DataFrame | None:
        """Sum the rows from ``aggregator`` across all blocks for each high-degree user.

        Return the totals as messages for `Block.whole`, or None if there are no such users.
        """
        if not self.has_busy:
            return None
        partial_sums = self.apply(
            lambda block: select_high_degree_sums(block, aggregator(block)),
            "user_id long, sums array<double>",
            movies,
        )
        exploded = partial_sums.select(
            "user_id", F.posexplode("sums").alias("place", "term")
        )
        sums = aggregate(exploded, "user_id", "place", total=F.sum("term"))
        ordered_totals = F.sort_array(F.collect_list(F.struct("place", "total")))
        return self.user_parcels(
            aggregate(sums, "user_id", totals=ordered_totals["total"])
        )

    def _visit(
        self,
        func: Callable[[BlockGroup], pa.Table],
        schema: str,
        movies: DataFrame,
        users: DataFrame | None,
    ) -> DataFrame:
        num_shards = self._shelves
        shard = (F.pmod("movie_id", PRIME) * MULTIPLIER % PRIME % num_shards).cast(
            "int"
        )
        movie_messages = self._meet(
            "shelf", movies.withColumn("shelf", shard), movie_parcels, _MESSAGE_SCHEMA
        )
        return self._meet(
            "band",
            movie_messages if users is None else movie_messages.union(users),
            lambda packed, messages: func(BlockGroup(packed, messages, num_shards)),
            schema,
        )

    def _meet(self, key: str, df: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Cogroup the cached block groups or shards with ``df``, shuffling only ``df``."""
        cached = self._cached[key]
        aliased = cached.select(*(F.col(name).alias(name) for name in cached.columns))
        cogrouped = aliased.groupBy(key).cogroup(self._dealt(df, key).groupBy(key))
        return cogrouped.applyInArrow(func, schema)

    def _dealt(self, df: DataFrame, key: str) -> DataFrame:
        return df.repartitionById(self._tasks[key], F.col(key))
