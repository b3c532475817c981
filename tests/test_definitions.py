"""Tests that every query with a SQL definition returns the same result as that definition."""

import re

import pytest
from pyspark.sql import SparkSession

from reelstats.definitions import read_sql_definition, get_definition_path
from reelstats.registry import QUERIES
from reelstats.runtime.session import run_concurrently
from tests.support import assert_matches_sql, get_executed_plan

QUERIES_WITH_DEFINITIONS = [
    name for name, query in QUERIES.items() if get_definition_path(query).exists()
]
# Matches cross joins, row-at-a-time Python UDFs and windows without a partition key.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|windowspecdefinition\(\S+ (ASC|DESC)"
    r"|windowspecdefinition\(specifiedwindowframe"
)


@pytest.fixture(scope="module")
def without_shortcuts(spark) -> SparkSession:
    """Return a session with auto-broadcast and partition coalescing off, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition(
    spark, without_shortcuts, small_dir, awkward_dir, empty_dir, name
):
    query = QUERIES[name]

    def check_query(data_dir):
        result_df = query(
            without_shortcuts if data_dir == awkward_dir else spark, data_dir
        )
        assert_matches_sql(result_df, data_dir, read_sql_definition(query))
        assert not UNSCALABLE_PLAN_PATTERN.search(get_executed_plan(result_df))

    run_concurrently(spark, check_query, [awkward_dir, small_dir, empty_dir])
