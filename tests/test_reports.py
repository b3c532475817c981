"""End-to-end tests for the report job, from raw text input to text reports."""

from pathlib import Path

import pytest

from reelstats.jobs import reports
from reelstats.jobs.queries import stored_movie_report
from reelstats.jobs.reports import read_reports, run_reports
from reelstats.plans import report_layouts as layouts
from reelstats.plans.report_layouts import REPORTS
from tests.datasets import SAMPLE_RAW_FILES, write_raw_files
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    records_moved,
    settings,
    fetch_sql_rows,
)

LISTING_REPORTS = ["movie_report", "movie_gender_report", "movie_age_report"]
EXPECTED_REPORTS = {
    "movie_report": [
        "--- DANH SÁCH PHIM - ĐIỂM TRUNG BÌNH - SỐ LƯỢT ĐÁNH GIÁ ---",
        "MovieID: 1, Title: Harbor Lights (1990), Avg: 4.00, Count: 5",
        "MovieID: 2, Title: Paper Kites (2001), Avg: 4.00, Count: 5",
        "MovieID: 3, Title: Quiet Engine (2010), Avg: 4.12, Count: 4",
        "MovieID: 5, Title: Echo Room (1999), Avg: 2.00, Count: 1",
        "MovieID: 6, Title: No Label (2005), Avg: 1.00, Count: 1",
        "",
        "--- PHIM CÓ ĐIỂM TRUNG BÌNH CAO NHẤT (>= 5 LƯỢT ĐÁNH GIÁ) ---",
        "Title: Harbor Lights (1990), Avg: 4.00, Count: 5",
    ],
    "genre_report": [
        "--- ĐIỂM TRUNG BÌNH THEO THỂ LOẠI PHIM ---",
        "Genre: Sci-Fi, Avg: 4.12, Count: 4",
        "Genre: Drama, Avg: 4.06, Count: 9",
        "Genre: Crime, Avg: 4.00, Count: 5",
        "Genre: Comedy, Avg: 3.43, Count: 7",
        "Genre: , Avg: 1.00, Count: 1",
    ],
    "movie_gender_report": [
        "--- ĐIỂM TRUNG BÌNH MỖI PHIM THEO GIỚI TÍNH ---",
        "MovieID: 1, Title: Harbor Lights (1990), F: 4.50(2), M: 3.67(3)",
        "MovieID: 2, Title: Paper Kites (2001), F: 3.75(2), M: 3.75(2)",
        "MovieID: 3, Title: Quiet Engine (2010), F: 4.12(4), M: N/A",
        "MovieID: 5, Title: Echo Room (1999), F: N/A, M: N/A",
        "MovieID: 6, Title: No Label (2005), F: N/A, M: 1.00(1)",
    ],
    "movie_age_report": [
        "--- ĐIỂM TRUNG BÌNH MỖI PHIM THEO NHÓM TUỔI ---",
        "MovieID: 1, Title: Harbor Lights (1990), Under 18: 4.00(1), 18-24: 4.00(2),"
        " 25-34: 4.00(2), 35-44: N/A, 45-54: N/A, 55+: N/A",
        "MovieID: 2, Title: Paper Kites (2001), Under 18: N/A, 18-24: N/A,"
        " 25-34: 3.50(1), 35-44: 4.25(2), 45-54: 3.00(1), 55+: 5.00(1)",
        "MovieID: 3, Title: Quiet Engine (2010), Under 18: 4.00(1), 18-24: 4.50(1),"
        " 25-34: 4.00(1), 35-44: N/A, 45-54: 4.00(1), 55+: N/A",
        "MovieID: 5, Title: Echo Room (1999), Under 18: N/A, 18-24: N/A,"
        " 25-34: N/A, 35-44: N/A, 45-54: N/A, 55+: N/A",
        "MovieID: 6, Title: No Label (2005), Under 18: N/A, 18-24: 1.00(1),"
        " 25-34: N/A, 35-44: N/A, 45-54: N/A, 55+: N/A",
    ],
    "occupation_report": [
        "--- ĐIỂM TRUNG BÌNH VÀ SỐ LƯỢT ĐÁNH GIÁ THEO NGHỀ NGHIỆP ---",
        "Occupation: Baker, Avg: 4.25, Count: 8",
        "Occupation: Unknown, Avg: 3.00, Count: 2",
        "Occupation: Pilot, Avg: 2.86, Count: 7",
    ],
    "yearly_report": [
        "--- TỔNG LƯỢT ĐÁNH GIÁ VÀ ĐIỂM TRUNG BÌNH THEO NĂM ---",
        "Year: 2019, Avg: 2.25, Count: 2",
        "Year: 2020, Avg: 4.06, Count: 9",
        "Year: 2021, Avg: 3.17, Count: 6",
    ],
}


def read_report(output_dir: Path, name: str) -> list[str]:
    """Concatenate a report's part files in order and return its lines."""
    parts = sorted((output_dir / name).glob("part-*"))
    return b"".join(part.read_bytes() for part in parts).decode().split("\n")[:-1]


def test_all_reports_preserve_line_order_across_part_files(spark, tmp_path):
    output_dir = tmp_path / "out"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        run_reports(spark, write_raw_files(tmp_path / "in"), str(output_dir))

    assert len(list((output_dir / "movie_report").glob("part-*"))) > 1
    assert {name: read_report(output_dir, name) for name in REPORTS} == EXPECTED_REPORTS
    numbered_lines = [
        (name, *line)
        for name in EXPECTED_REPORTS
        for line in enumerate(EXPECTED_REPORTS[name], start=1)
    ]
    assert_same_rows(read_reports(spark, str(output_dir)), numbered_lines)


def test_line_is_quarantined_only_by_reports_that_use_its_invalid_field(
    spark, tmp_path
):
    # Lines corrupted on purpose for this test.
    lines = [
        "x,1,4.0,0",
        "1,x,2.0,0",
        "1,1,3.0,1577836800000",
        "1,1,four,0",
        "1,1,5.0,0,web",
    ]
    files = SAMPLE_RAW_FILES | {"ratings_1.txt": [], "ratings_2.txt": lines}
    output_dir = tmp_path / "out"
    input_dir = write_raw_files(tmp_path / "in", files, line_end="\n")
    run_reports(spark, input_dir, str(output_dir), ["movie_report", "yearly_report"])

    assert read_report(output_dir, "movie_report")[1:] == [
        "MovieID: 1, Title: Harbor Lights (1990), Avg: 4.00, Count: 3",
        "Không có phim nào có >= 5 lượt đánh giá.",
    ]
    assert read_report(output_dir, "yearly_report")[1:] == [
        "Year: 1970, Avg: 3.67, Count: 3"
    ]
    for name, invalid_fields in {
        "movie_report": {2: "movie_id"},
        "yearly_report": {3: "ts"},
    }.items():
        expected = [
            ("rating_lines", 2, line_no, lines[line_no - 1], field)
            for line_no, field in (invalid_fields | {4: "rating"}).items()
        ]
        assert_same_rows(
            spark.read.parquet(str(output_dir / "quarantine" / name)), expected
        )


def test_all_reports_share_ratings_scans(spark, tmp_path):
    lines = [f"{n % 500},{n % 7},4.0,{n}" for n in range(20_000)]
    input_dir = write_raw_files(
        tmp_path / "in", SAMPLE_RAW_FILES | {"ratings_1.txt": lines}
    )
    with settings(spark, NO_BROADCAST_CONF), records_moved(spark) as metrics:
        run_reports(spark, input_dir, str(tmp_path / "out"))
    # Five scans: parsing, line numbering, quarantine, hot user detection and aggregation.
    assert metrics["read"] < 5.1 * len(lines)
    assert metrics["shuffled"] < 1.3 * len(lines)


def test_hot_user_detection_adds_no_extra_scan(spark, tmp_path):
    lines = [f"{n % 500},{n % 7},4.0,{n}" for n in range(20_000)] + [
        "made up to be faulty"
    ]
    input_dir = write_raw_files(
        tmp_path / "in", SAMPLE_RAW_FILES | {"ratings_1.txt": lines}
    )
    with settings(spark, NO_BROADCAST_CONF), records_moved(
        spark
    ) as shuffle_join_metrics:
        run_reports(spark, input_dir, str(tmp_path / "out"), ["occupation_report"])
    with records_moved(spark) as broadcast_join_metrics:
        run_reports(spark, input_dir, str(tmp_path / "other"), ["occupation_report"])
    assert shuffle_join_metrics["read"] - broadcast_join_metrics["read"] < 0.02 * len(
        lines
    )


def test_listing_reports_share_one_movies_join(spark, tmp_path):
    movies = [f"{n},Title {n},Farce" for n in range(5000)]
    input_dir = write_raw_files(
        tmp_path / "in", SAMPLE_RAW_FILES | {"movies.txt": movies}
    )
    with settings(spark, NO_BROADCAST_CONF), records_moved(spark) as metrics:
        run_reports(spark, input_dir, str(tmp_path / "out"), LISTING_REPORTS)
    assert metrics["shuffled"] < 1.1 * len(movies)


def test_combined_listing_run_matches_separate_runs_on_malformed_input(spark, tmp_path):
    # Lines corrupted on purpose for this test. Movie 2 has no rating with a user id.
    malformed_files = {
        "movies.txt": [
            "1,First,Farce",
            "1,First,Farce",
            "1",
            "x,No id,",
            "2,,",
            "",
            "3,No genres",
        ],
        "ratings_1.txt": [
            "1,1,4.0,0",
            "1,1,4.0,0",
            "x,2,3.0,0",
            "1,x,2.0,0",
            "",
            "404,3,1,x",
        ],
        "ratings_2.txt": [],
    }
    input_dir = write_raw_files(tmp_path / "in", SAMPLE_RAW_FILES | malformed_files)
    run_reports(spark, input_dir, str(tmp_path / "together"), LISTING_REPORTS)
    for name, line_count in zip(LISTING_REPORTS, (6, 4, 4), strict=True):
        run_reports(spark, input_dir, str(tmp_path / "alone"), [name])
        assert read_report(tmp_path / "together", name) == read_report(
            tmp_path / "alone", name
        )
        assert len(read_report(tmp_path / "together", name)) == line_count


def test_reports_without_ratings_keep_their_headers(spark, tmp_path):
    input_dir = write_raw_files(tmp_path / "in", dict.fromkeys(SAMPLE_RAW_FILES, ()))
    run_reports(spark, input_dir, str(tmp_path / "out"))
    expected = {name: lines[:1] for name, lines in EXPECTED_REPORTS.items()}
    expected["movie_report"].append("Không có phim nào có >= 5 lượt đánh giá.")
    assert {name: read_report(tmp_path / "out", name) for name in REPORTS} == expected


def test_missing_input_files_fail_before_any_write(spark, tmp_path):
    input_dir = write_raw_files(
        tmp_path / "in", {"ratings_1.txt": [], "movies.txt": []}
    )
    with pytest.raises(
        FileNotFoundError, match="ratings_2.txt.*users.txt.*occupation.txt"
    ):
        run_reports(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_restart_reruns_only_incomplete_reports(spark, tmp_path, monkeypatch):
    names = ["genre_report", "yearly_report"]
    input_dir = write_raw_files(tmp_path / "in")
    output_dir = tmp_path / "out"
    write_text = reports.write_text

    def interrupt_genre_write(lines, target_dir, name):
        if name != "genre_report":
            return write_text(lines, target_dir, name)
        write_text(lines.limit(2), target_dir, name)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reports, "write_text", interrupt_genre_write)
        run_reports(spark, input_dir, str(output_dir), names)
    with pytest.raises(FileNotFoundError, match="no finished report"):
        read_reports(spark, str(output_dir), ["genre_report"])

    assert run_reports(spark, input_dir, str(output_dir), names) == ["genre_report"]
    assert run_reports(spark, input_dir, str(output_dir), names) == []
    assert all(
        read_report(output_dir, name) == EXPECTED_REPORTS[name] for name in names
    )


def test_changed_input_rebuilds_dependent_reports(spark, tmp_path):
    names = ["genre_report", "yearly_report"]
    input_dir = write_raw_files(tmp_path / "in")
    output_dir = tmp_path / "out"
    run_reports(spark, input_dir, str(output_dir), names)

    write_raw_files(
        tmp_path / "in", {"movies.txt": ["2,Old,Drama", "2,Kites, Paper,Comedy", "2,X"]}
    )
    assert run_reports(spark, input_dir, str(output_dir), names) == ["genre_report"]
    assert read_report(output_dir, "genre_report")[1:] == [
        "Genre:  Paper, Avg: 4.00, Count: 5"
    ]
    assert (
        run_reports(spark, input_dir, str(output_dir), names[1:], resume=False)
        == names[1:]
    )


def test_stored_movie_report_lists_every_rated_movie_row(spark, awkward_dir):
    stats = fetch_sql_rows(
        awkward_dir,
        "SELECT movie_id, coalesce(title, ''), avg_rating, rating_count"
        " FROM movies JOIN movie_figures USING (movie_id) ORDER BY movie_id, line_no",
    )
    listing = [
        "MovieID: {}, Title: {}, Avg: {:.2f}, Count: {}".format(*row) for row in stats
    ]
    lines = [
        row.line
        for row in stored_movie_report(spark, awkward_dir).sort("row_no").collect()
    ]
    assert lines[:-2] == [layouts.MOVIE_HEADER, *listing, ""]
