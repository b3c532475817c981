"""Tests for line numbering, safe output overwrites and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from reelstats.operators.lookups import is_hot_key
from reelstats.runtime.scratch import (
    IterationState,
    frees_scratch,
    materialize,
    get_checkpoint_dir,
)
from reelstats.sources.outputs import write_table
from reelstats.sources.text import read_lines, read_lines_with_sample
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    get_executed_plan,
    settings,
)

COUNTS_SCHEMA = "id bigint, n bigint"


@pytest.mark.parametrize(("line_end", "split_bytes"), [("\n", "301"), ("\r\n", "41")])
def test_lines_are_numbered_across_input_splits(spark, tmp_path, line_end, split_bytes):
    lines = ["" if number % 7 == 0 else f"dòng {number}" for number in range(1, 401)]
    (tmp_path / "a file.txt").write_bytes(line_end.join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        numbered_lines = read_lines(spark, [str(tmp_path / "a file.txt")])
    assert_same_rows(
        numbered_lines.select("line_no", "line"), enumerate(lines, start=1)
    )


def test_lines_are_numbered_when_split_count_exceeds_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("reelstats.sources.text._MAX_LITERAL_SPLITS", 1)
    monkeypatch.setattr("reelstats.sources.text._MAX_BROADCAST_SPLITS", 2)
    lines = [f"line {number}" for number in range(100)]
    (tmp_path / "lines.txt").write_text("\n".join(lines))
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "101", **NO_BROADCAST_CONF}
    ):
        numbered_lines = read_lines(spark, [str(tmp_path / "lines.txt")]).select(
            "line_no", "line"
        )
        assert_same_rows(numbered_lines, enumerate(lines, start=1))
    assert "Broadcast" not in get_executed_plan(numbered_lines)


def test_part_files_are_read_in_order_with_one_shard_per_path(spark, tmp_path):
    (tmp_path / "parts").mkdir()
    contents = {
        "part-99999": "a\nb\n",
        "part-100000": "long c\nlong d\n",
        "part-100001": "",
    }
    for name, text in contents.items():
        (tmp_path / "parts" / name).write_text(text)
    (tmp_path / "single").write_text("e")
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        numbered_lines = read_lines(
            spark, [str(tmp_path / "parts"), str(tmp_path / "single")]
        )
    expected = [
        (1, "a", 1),
        (1, "b", 2),
        (1, "long c", 3),
        (1, "long d", 4),
        (2, "e", 1),
    ]
    assert_same_rows(numbered_lines, expected)


def test_sampling_detects_hot_key_at_end_of_file_and_preserves_line_numbers(
    spark, tmp_path
):
    raw_lines = [*map(str, range(1, 400_001)), *["0"] * 100_000]
    (path := tmp_path / "lines.txt").write_text("\n".join(raw_lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300k"}):
        lines, sample = read_lines_with_sample(
            spark, [str(path)], lambda df: df, "line"
        )
    assert lines.filter("line = if(line_no <= 400000, line_no, 0)").count() == len(
        raw_lines
    )
    assert sample.count() < 0.02 * len(raw_lines)
    assert lines.filter(is_hot_key(F.col("line"), sample)).count() >= 100_000


def test_write_table_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "result").mkdir()
    (tmp_path / "result" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(spark.range(1), str(tmp_path), "result")
    assert (tmp_path / "result" / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("name", ["", ".", "..", "a/b", "/a"])
def test_write_table_rejects_unsafe_output_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="plain folder name"):
        write_table(spark.range(1), str(tmp_path / "out" / "deep"), name)


def get_input_folders(df):
    return {Path(file).parent for file in df.inputFiles()}


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    checkpoint_dir = urlparse(get_checkpoint_dir(spark)).path
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(
        urlparse(file).path.startswith(checkpoint_dir) for file in files
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_iteration_state_retains_only_last_two_checkpoints(spark):
    state = IterationState(spark, "test")
    df = spark.range(1)
    for _ in range(4):
        df, metrics = state.save(df.selectExpr("id + 1 AS id"), last=F.max("id"))
    assert metrics == {"last": 4}
    state_dir = Path(urlparse(df.inputFiles()[0]).path).parents[1]
    assert sorted(entry.name for entry in state_dir.iterdir()) == ["pass-2", "pass-3"]


def test_cleanup_retains_only_scratch_tables_referenced_by_result(spark):
    scratch_tables = []

    def increment(df):
        scratch_tables.append(materialize(df.selectExpr("id + 1 AS id"), "test"))
        return scratch_tables[-1]

    inner_job = frees_scratch(lambda df: increment(increment(df)))
    result = frees_scratch(
        lambda: inner_job(inner_job(spark.range(1))).union(increment(spark.range(1)))
    )()
    assert_same_rows(result, [(4,), (1,)])
    retained = [
        Path(urlparse(table.inputFiles()[0]).path).exists() for table in scratch_tables
    ]
    assert retained == [False, False, False, True, True]
