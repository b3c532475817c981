"""Tests for streaming sessionization, late data and incremental processing."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from reelstats.functions.dates import SECONDS_PER_DAY
from reelstats.sources.tables import SCHEMAS
from reelstats.streaming.base import rating_stream
from reelstats.streaming.ingest import DistinctRatings
from reelstats.streaming.sessions import RatingSessions
from tests.support import make_arrow_table, assert_same_rows, records_moved


@pytest.fixture
def inbox(tmp_path) -> Path:
    """Create the source directory for the file stream."""
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def feed_ratings(job, source_dir, *ratings):
    """Write ``(user_id, movie_id, rating, ts)`` rows, run the job and return its result."""
    table = make_arrow_table([(*row, 1) for row in ratings], SCHEMAS["ratings"])
    pq.write_table(table, source_dir / f"{len(list(source_dir.iterdir()))}.parquet")
    return job.catch_up(rating_stream(job.spark, str(source_dir)))


def test_late_rating_merges_two_sessions(spark, inbox, tmp_path):
    job = RatingSessions(spark, str(tmp_path / "job"))
    initial_sessions = feed_ratings(
        job, inbox, (1, 1, 1.0, 0), (1, 2, 2.0, 3600), (1, 3, 5.0, 5401)
    )
    assert initial_sessions.count() == 3
    merged_sessions = feed_ratings(job, inbox, (1, None, 3.0, 1800))
    assert_same_rows(merged_sessions, [(1, 0, 3600, 2.0, 3), (1, 5401, 5401, 5.0, 1)])


def test_session_spans_multiple_periods(spark, inbox, tmp_path):
    job = RatingSessions(spark, str(tmp_path / "job"), max_gap=10 * SECONDS_PER_DAY)
    days = [0, 12, 25, *range(35, 96, 10), 106, 119]
    sessions = feed_ratings(
        job, inbox, *((1, 1, 4.0, day * SECONDS_PER_DAY) for day in days)
    )
    spans = sessions.selectExpr(
        f"start_ts DIV {SECONDS_PER_DAY}",
        f"end_ts DIV {SECONDS_PER_DAY}",
        "rating_count",
    )
    assert_same_rows(
        spans, [(0, 0, 1), (12, 12, 1), (25, 95, 8), (106, 106, 1), (119, 119, 1)]
    )


@pytest.mark.parametrize("kind", [RatingSessions, DistinctRatings])
def test_new_rating_does_not_reprocess_history(spark, small_dir, inbox, tmp_path, kind):
    job = kind(spark, str(tmp_path / "job"))
    pq.write_table(
        pq.read_table(f"{small_dir}/ratings.parquet"), inbox / "history.parquet"
    )
    job.catch_up(rating_stream(spark, str(inbox)))
    with records_moved(spark) as metrics:
        feed_ratings(job, inbox, (-5, 1, 4.0, 1_600_000_000))
    assert metrics["read"] == 1 and 1 <= metrics["wrote"] <= 7
