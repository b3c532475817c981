"""End-to-end tests for the CLI commands."""

import pytest

from reelstats.cli import main
from reelstats.jobs.erasure import ErasableStore
from tests.datasets import SAMPLE_RAW_FILES, write_raw_files
from tests.support import collect_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def folders(tmp_path) -> list[str]:
    """Write raw files with one malformed line and return the input and output CLI options."""
    files = SAMPLE_RAW_FILES | {
        "ratings_1.txt": [*SAMPLE_RAW_FILES["ratings_1.txt"], "1,1,four,0"]
    }
    return [
        "--input",
        write_raw_files(tmp_path / "in", files),
        "--output",
        str(tmp_path / "out"),
    ]


def test_reports_writes_only_selected_reports(folders, tmp_path):
    main(["reports", *folders, "--only", "yearly_report"])
    assert {entry.name for entry in (tmp_path / "out").iterdir()} == {
        "yearly_report",
        "quarantine",
    }


def test_missing_file_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["load", "--input", str(tmp_path), "--output", str(tmp_path / "out")])
    assert exc_info.value.code == 1
    assert "movies.txt" in capsys.readouterr().err


def test_audit_reports_file_and_line_of_malformed_record(spark, folders, tmp_path):
    main(["audit", *folders])
    malformed_df = spark.read.parquet(str(tmp_path / "out" / "malformed_lines"))
    actual_df = malformed_df.select("source", "shard", "line_no", "line", "bad_field")
    assert collect_rows(actual_df) == [("rating_lines", 1, 10, "1,1,four,0", "rating")]


def test_loaded_data_can_be_queried(spark, folders, tmp_path):
    main(["load", *folders])
    main(
        [
            "query",
            "top_movie",
            "--data",
            str(tmp_path / "out"),
            "--output",
            str(tmp_path),
        ]
    )
    top_movie_df = spark.read.parquet(str(tmp_path / "top_movie"))
    assert collect_rows(top_movie_df) == [(1, "Harbor Lights (1990)", 4.0, 5)]


def test_refresh_writes_analyses_for_both_versions(spark, folders, empty_dir, tmp_path):
    main(["refresh", *folders, "--store", str(tmp_path / "store"), "--data", empty_dir])
    yearly_dfs = (
        spark.read.parquet(f"{tmp_path}/out/version_{n}/yearly_stats") for n in (1, 2)
    )
    assert [df.isEmpty() for df in yearly_dfs] == [True, False]


def test_erase_keeps_only_users_listed_in_input(spark, folders, awkward_dir, tmp_path):
    main(["erase", *folders, "--data", awkward_dir])
    remaining_df = (
        ErasableStore(spark, str(tmp_path / "out"))
        .read("users")
        .select("user_id")
        .dropna()
    )
    listed_ids = {int(line.split(",")[0]) for line in SAMPLE_RAW_FILES["users.txt"]}
    assert set() < {user_id for (user_id,) in remaining_df.collect()} <= listed_ids


def test_repeated_merge_commits_once_after_initial_load(folders, empty_dir, tmp_path):
    for _ in range(2):
        main(["merge", "movies", *folders, "--data", empty_dir])
    assert len(list((tmp_path / "out" / "table").iterdir())) == 2


def test_stream_processes_available_files_and_prints_result(tmp_path, capsys):
    input_dir = write_raw_files(tmp_path / "in", {"ratings_2.txt": ["1,1,4.5,77"]})
    main(
        [
            "stream",
            "ingest_ratings",
            "--input",
            input_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert "|2|1|0|4.5|77|77|" in capsys.readouterr().out.replace(" ", "")


def test_stream_with_lookups_requires_data_option(folders, capsys):
    with pytest.raises(SystemExit):
        main(["stream", "movie_stats", *folders])
    assert "needs --data" in capsys.readouterr().err


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert lines[0].split(maxsplit=1)[0] == "movie_stats"
    assert all(line.endswith(".") for line in lines)
