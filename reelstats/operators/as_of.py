"""As-of join: match each event to the version of its key that was valid at event time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.lookups import lookup, salted_lookup
from reelstats.operators.ordering import with_running_aggregates
from reelstats.operators.totals import aggregate
from reelstats.runtime.scratch import materialize, materialize_with_metrics

MAX_SHORT_HISTORY = 64


def as_of_lookup(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    max_short_history: int = MAX_SHORT_HISTORY,
) -> DataFrame:
    """Add the columns of the version with the latest ``valid_from`` at or before each event's ``ts``.

    Ties on ``valid_from`` are broken by the highest ``line_no``. Events with a null key or
    timestamp, or that precede their key's first version, get nulls.

    Short histories are collected into one array per key and joined with an equi-join. Scanning a
    long history for every event would cost O(events * versions), so those versions and events are
    instead unioned and sorted across the cluster, and the latest version is forward-filled.
    """
    attribute_cols = versions.drop(key, "valid_from", "line_no").columns
    versions = versions.dropna(subset=[key, "valid_from"]).select(
        key, F.struct("valid_from", "line_no", *attribute_cols).alias("version")
    )
    long_history_keys = (
        versions.groupBy(key).count().filter(F.col("count") > max_short_history)
    )
    long_history_keys, metrics = materialize_with_metrics(
        long_history_keys.select(key), "long-histories", keys=F.count("*")
    )

    short_histories = aggregate(
        lookup(versions, long_history_keys, key, "left_anti"),
        key,
        history=F.collect_list("version"),
    )
    valid_version = F.array_max(
        F.filter("history", lambda version: version.valid_from <= F.col("ts"))
    )
    short_history_events = (
        salted_lookup(events, long_history_keys, key, "left_anti")
        if metrics["keys"]
        else events
    )
    matched = salted_lookup(
        short_history_events,
        materialize(short_histories, "histories"),
        key,
        "left",
        census=events,
    )
    matched = matched.select(*events.columns, valid_version.alias("valid"))

    if metrics["keys"]:
        long_history_versions = lookup(versions, long_history_keys, key, "left_semi")
        timeline = salted_lookup(
            events, long_history_keys, key, "left_semi"
        ).unionByName(
            long_history_versions.withColumn("ts", F.col("version.valid_from")),
            allowMissingColumns=True,
        )
        # Materialize unique row ids as a tiebreaker so that duplicate events cannot skew the sort.
        timeline = materialize(
            timeline.withColumn("row_no", F.monotonically_increasing_id()), "series"
        )
        sort_keys = ["ts", F.isnull("version"), "row_no"]
        forward_filled = with_running_aggregates(
            timeline, sort_keys, {"valid": (F.max, F.col("version"))}, group=[key]
        )
        matched = matched.union(
            forward_filled.filter(F.isnull("version")).select(matched.columns)
        )
    return matched.select(
        *events.columns, *(f"valid.{name}" for name in attribute_cols)
    )
