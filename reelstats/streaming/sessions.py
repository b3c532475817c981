"""Gap-based sessionization of each user's ratings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.dates import SECONDS_PER_DAY
from reelstats.operators.spread import spread
from reelstats.operators.totals import (
    filter_valid_ratings,
    roll_up,
    totals_by,
    with_mean,
)
from reelstats.streaming.base import UpsertStreamJob

# The first pass merges a user's time slots within periods of this many seconds.
_PERIOD_SECONDS = 30 * SECONDS_PER_DAY


class RatingSessions(UpsertStreamJob):
    """Sessions separated by more than ``max_gap`` seconds. A late rating can merge two sessions.

    Without a watermark, Spark's session windows emit every session in every micro-batch. However,
    ratings in the same ``max_gap``-second time slot always share a session. The slots are therefore
    kept as state, each micro-batch writes only those it updated, and they are merged on read.
    """

    has_many_groups = True

    def __init__(self, spark: SparkSession, output_dir: str, max_gap: int = 1800):
        super().__init__(spark, output_dir)
        self.max_gap = max_gap
        self.slots = self._table(
            "slots",
            "user_id bigint, slot bigint, start_ts bigint, end_ts bigint, rating_sum double,"
            " rating_count bigint",
            key=["user_id", "slot"],
        )

    def result(self) -> DataFrame:
        """Return all sessions, including each user's latest.

        Only the first and last sessions of a period can cross its boundaries, so even the most
        active user sends at most two rows per period to the task that merges across periods.
        """
        slots_df = self.slots.read().withColumn(
            "period", F.floor(F.col("start_ts") / _PERIOD_SECONDS)
        )
        last_session_no = F.max("session_no").over(
            Window.partitionBy("user_id", "period")
        )
        is_interior = (F.col("session_no") > 1) & (
            F.col("session_no") < last_session_no
        )
        partial_df = self._joined_up(slots_df).withColumn(
            "period", F.when(is_interior, F.col("period"))
        )
        return with_mean(self._joined_up(partial_df)).select(
            "user_id", "start_ts", "end_ts", "avg_rating", "rating_count"
        )

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        slot = F.floor(F.col("ts") / self.max_gap).alias("slot")
        valid_df = filter_valid_ratings(stream_df, "user_id", dated=True)
        return totals_by(
            valid_df, "user_id", slot, **_aggregate_session_bounds("ts", "ts")
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.slots.commit(batch_id, batch_df)

    def _joined_up(self, intervals_df: DataFrame) -> DataFrame:
        """Merge intervals at most ``max_gap`` seconds apart, per user and ``period``."""
        intervals_df = spread(intervals_df, "user_id", "period")
        window = Window.partitionBy("user_id", "period").orderBy("start_ts")
        gap = F.col("start_ts") - F.lag("end_ts").over(window)
        numbered_df = intervals_df.withColumn(
            "opens", F.isnull(gap) | (gap > self.max_gap)
        ).withColumn("session_no", F.count_if("opens").over(window))
        return roll_up(
            numbered_df,
            "user_id",
            "period",
            "session_no",
            **_aggregate_session_bounds("start_ts", "end_ts")
        )


def _aggregate_session_bounds(start_col: str, end_col: str) -> dict[str, Column]:
    return {"start_ts": F.min(start_col), "end_ts": F.max(end_col)}
