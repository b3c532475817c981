"""Permanently delete the rows of departed users from all data files.

An append-only commit table retains deleted rows, so this store uses two blue/green directories
instead, one of them active. An erasure writes the remaining rows to the inactive directory,
activates it by adding one marker file, and then overwrites the old one with empty tables. Erasure
is atomic for readers and idempotent across reruns and restarts.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.lookups import salted_lookup
from reelstats.plans.core import movie_totals
from reelstats.runtime import files
from reelstats.runtime.scratch import frees_scratch, materialize_with_metrics
from reelstats.sources.delivery import USERS
from reelstats.sources.outputs import write_table
from reelstats.sources.tables import SCHEMAS

_TABLE_SCHEMAS = {
    "users": SCHEMAS["users"],
    "ratings": SCHEMAS["ratings"],
    "totals": "movie_id bigint, erased_count bigint, rating_sum double, rating_count bigint",
}

log = logging.getLogger(__name__)


class ErasableStore:
    """Stores ``users``, ``ratings`` and per-movie ``totals`` in ``folder``. Single writer only."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._switches = files.join_path(folder, "switches")

    def seed(self, users: DataFrame, ratings: DataFrame) -> None:
        """Initialize the store with all given rows. No-op if the store already exists."""
        if not self._generation():
            self._switch_to(users, ratings, self._no_rows("totals"))

    @frees_scratch
    def erase_departed(self, user_lines: DataFrame) -> int:
        """Erase stored users whose id is missing from ``user_lines`` and return their count.

        A listed user is retained even if the line's other fields are invalid. Ratings whose user
        is not in the ``users`` table are also retained.
        """
        delivered_ids = USERS.parse(user_lines).select("user_id").distinct()
        stored_ids = self.read("users").select("user_id").dropna().distinct()
        departed = stored_ids.join(delivered_ids, "user_id", "left_anti")
        departed, metrics = materialize_with_metrics(
            departed, "departed", users=F.count("*")
        )
        if metrics["users"]:
            users, ratings = (
                salted_lookup(self.read(table), departed, "user_id", "left_anti")
                for table in ("users", "ratings")
            )
            self._switch_to(users, ratings, self.read("totals"))
        # Always truncate the inactive tables: an earlier run may have failed just before this step.
        for table in _TABLE_SCHEMAS:
            write_table(self._no_rows(table), self._side(self._generation() + 1), table)
        log.info("erased %d users from %s", metrics["users"], self.folder)
        return metrics["users"]

    def read(self, table: str) -> DataFrame:
        """Read a table's current state. An erasure invalidates the returned DataFrame."""
        if not (generation := self._generation()):
            raise FileNotFoundError(f"{self.folder} holds no store yet")
        path = files.join_path(self._side(generation), table)
        return self.spark.read.schema(_TABLE_SCHEMAS[table]).parquet(path)

    def movie_figures(self) -> DataFrame:
        """Return the erased count, remaining count and mean rating of every movie ever rated."""
        return self.read("totals").selectExpr(
            "movie_id",
            "erased_count",
            "rating_count",
            "rating_sum / rating_count AS avg_rating",
        )

    def _switch_to(
        self, users: DataFrame, ratings: DataFrame, prev_totals: DataFrame
    ) -> None:
        generation = self._generation() + 1
        target_dir = self._side(generation)
        write_table(users, target_dir, "users")
        # Recompute the totals: subtracting an extreme rating from a sum would lose precision.
        recomputed = movie_totals(write_table(ratings, target_dir, "ratings"))
        lifetime_counts = prev_totals.selectExpr(
            "movie_id", "erased_count + rating_count AS ever"
        )
        totals = recomputed.join(lifetime_counts, "movie_id", "full").selectExpr(
            "movie_id",
            "nvl(ever - nvl(rating_count, 0), 0) AS erased_count",
            "rating_sum",
            "nvl(rating_count, 0) AS rating_count",
        )
        write_table(totals, target_dir, "totals")
        files.touch(self.spark, files.join_path(self._switches, str(generation)))

    def _generation(self) -> int:
        return max(map(int, files.list_names(self.spark, self._switches)), default=0)

    def _side(self, generation: int) -> str:
        return files.join_path(self.folder, f"side-{generation % 2}")

    def _no_rows(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], _TABLE_SCHEMAS[table]).limit(0)
