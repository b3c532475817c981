"""Tests for sharding by extendible hashing against a recursive reference implementation."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from reelstats.llm.sharding import ADDED_COLUMNS, assign_shards, write_shards
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_executed_plan


def compute_expected_shards(sizes, max_bytes, prefix=""):
    if sum(sizes.values()) <= max_bytes or len(sizes) == 1:
        return dict.fromkeys(sizes, f"h{prefix}")
    buckets = {"0": {}, "1": {}}
    for id_, size in sizes.items():
        digest = xxhash.xxh64_intdigest(id_.to_bytes(8, "little", signed=True), 42)
        buckets[f"{digest:064b}"[len(prefix)]][id_] = size
    left, right = (
        compute_expected_shards(bucket, max_bytes, prefix + bit)
        for bit, bucket in buckets.items()
    )
    return left | right


@pytest.mark.parametrize("max_bytes", [10**9, 20_000, 150])
def test_only_oversized_buckets_are_split(at_scale, max_bytes):
    rng = random.Random(1)
    sizes = {id_: int(rng.lognormvariate(4, 1)) for id_ in range(-100, 2000)}
    docs_df = make_documents_df(
        at_scale, [(id_, "x" * size) for id_, size in sizes.items()]
    )
    assigned_df = assign_shards(docs_df, max_bytes).rows.select(
        "doc_id", "shard", "depth"
    )
    expected = [
        (id_, name, len(name) - 1)
        for id_, name in compute_expected_shards(sizes, max_bytes).items()
    ]
    assert_same_rows(assigned_df, expected)
    assert "Python" not in get_executed_plan(
        assigned_df
    ) and "InArrow" not in get_executed_plan(assigned_df)


def test_shard_files_respect_size_limit_with_hot_keys_and_edge_cases(
    at_scale, tmp_path
):
    rows = [(7, "é" * 10)] * 200 + [(None, f"no id {n}") for n in range(200)]
    rows += [(n, "x" * n) for n in range(10, 60)] + [
        (1, None),
        (2, ""),
        (3, "y" * 1_000_000),
    ]
    docs_df = with_clashing_columns(make_documents_df(at_scale, rows)).withColumn(
        "Shard", F.lit(1)
    )
    assignment = assign_shards(docs_df, max_bytes=500)
    assert assignment.rows.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        *ADDED_COLUMNS,
    ]
    written_df = write_shards(assignment, str(tmp_path / "shards"))
    assert_same_rows(
        written_df.drop(*ADDED_COLUMNS),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows],
    )

    files = defaultdict(list)
    for path in tmp_path.glob("shards/rows/*/*.parquet"):
        files[path.parent.name].append(pq.ParquetFile(path).read().to_pydict())
    directory = at_scale.read.parquet(str(tmp_path / "shards/directory")).collect()
    assert sorted(entry.shard_no for entry in directory) == list(range(len(files)))
    for entry in directory:
        (shard,) = files[f"shard={entry.shard}"]
        size = sum(len((text or "").encode()) for text in shard["text"])
        assert (entry.shard_bytes, entry.shard_rows) == (size, len(shard["text"]))
        assert size <= 500 or shard["doc_id"] == [3]


def test_empty_table_has_no_shards(spark, tmp_path):
    assert (
        write_shards(
            assign_shards(make_documents_df(spark, [])), str(tmp_path / "none")
        ).collect()
        == []
    )
