"""Layouts and required input fields for the six text reports."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions import all_present
from reelstats.functions.attributes import AGE_BANDS, GENDERS
from reelstats.functions.dates import is_valid_timestamp
from reelstats.functions.formatting import (
    format_labelled_line,
    format_mean_cell,
    format_two_decimals,
)
from reelstats.operators.dimensions import join_catalogue_lines, with_occupation
from reelstats.operators.ordering import SortOrder, order_by_mean_desc
from reelstats.operators.totals import MIN_RATINGS, roll_up, with_mean
from reelstats.plans import core
from reelstats.plans.report_totals import ReportTotals
from reelstats.sources.delivery import MOVIES, OCCUPATIONS, RATINGS, USERS, LineFormat

# Static report text, which the reports' readers expect in Vietnamese.
MOVIE_HEADER = "--- DANH SÁCH PHIM - ĐIỂM TRUNG BÌNH - SỐ LƯỢT ĐÁNH GIÁ ---"
BEST_MOVIE_HEADER = (
    "--- PHIM CÓ ĐIỂM TRUNG BÌNH CAO NHẤT (>= {min_count} LƯỢT ĐÁNH GIÁ) ---"
)
NO_BEST_MOVIE = "Không có phim nào có >= {min_count} lượt đánh giá."
GENRE_HEADER = "--- ĐIỂM TRUNG BÌNH THEO THỂ LOẠI PHIM ---"
GENDER_HEADER = "--- ĐIỂM TRUNG BÌNH MỖI PHIM THEO GIỚI TÍNH ---"
AGE_HEADER = "--- ĐIỂM TRUNG BÌNH MỖI PHIM THEO NHÓM TUỔI ---"
OCCUPATION_HEADER = "--- ĐIỂM TRUNG BÌNH VÀ SỐ LƯỢT ĐÁNH GIÁ THEO NGHỀ NGHIỆP ---"
YEAR_HEADER = "--- TỔNG LƯỢT ĐÁNH GIÁ VÀ ĐIỂM TRUNG BÌNH THEO NĂM ---"


def movie_report(
    totals: DataFrame,
    movies: DataFrame,
    min_count: int = MIN_RATINGS,
    header: str = MOVIE_HEADER,
) -> DataFrame:
    """Render per-movie totals sorted by id, followed by the top-rated qualified movie."""
    stats = _ensure_titles(with_mean(totals), movies)
    line = format_stats_line(MovieID="movie_id", Title="title")
    footer = best_movie_lines(stats, min_count)
    return _build_sorted_lines(header, stats, line, ["movie_id", "line_no"], footer)


def best_movie_lines(
    stats: DataFrame,
    min_count: int = MIN_RATINGS,
    header: str = BEST_MOVIE_HEADER,
    fallback: str = NO_BEST_MOVIE,
) -> DataFrame:
    """Render the top movie in `core.movie_stats`, or ``fallback``, as ``position, line`` rows."""
    top_movie = core.select_top_movie(stats, min_count)
    top_movie_line = top_movie.agg(
        F.first(format_stats_line(Title="title")).alias("winner")
    )
    section_lines = F.array(
        F.lit(""), F.lit(header.format(min_count=min_count)), "winner"
    )
    fallback_lines = F.lit([fallback.format(min_count=min_count)])
    lines = F.when(F.isnull("winner"), fallback_lines).otherwise(section_lines)
    return top_movie_line.select(F.posexplode(lines).alias("position", "line"))


def genre_report(
    totals: DataFrame, movies: DataFrame, header: str = GENRE_HEADER
) -> DataFrame:
    """Render genres by descending mean rating, given per-movie totals."""
    means = core.means_per_genre(totals, movies)
    return _build_sorted_lines(
        header, means, format_stats_line(Genre="genre"), order_by_mean_desc("genre")
    )


def movie_gender_report(
    cells: DataFrame, movies: DataFrame, header: str = GENDER_HEADER
) -> DataFrame:
    """Render `core.movie_cells` sorted by movie id, with one cell each for F and M."""
    stats = _ensure_titles(cells, movies)
    return _build_sorted_lines(
        header, stats, format_cells_line(GENDERS), ["movie_id", "line_no"]
    )


def movie_age_report(
    cells: DataFrame, movies: DataFrame, header: str = AGE_HEADER
) -> DataFrame:
    """Render `core.movie_cells` sorted by movie id, with one cell per age band."""
    stats = _ensure_titles(cells, movies)
    return _build_sorted_lines(
        header, stats, format_cells_line(AGE_BANDS), ["movie_id", "line_no"]
    )


def occupation_report(
    totals: DataFrame, occupations: DataFrame, header: str = OCCUPATION_HEADER
) -> DataFrame:
    """Render occupations by descending mean rating, given totals per ``occupation_id``."""
    means = with_mean(roll_up(with_occupation(totals, occupations), "occupation"))
    return _build_sorted_lines(
        header,
        means,
        format_stats_line(Occupation="occupation"),
        order_by_mean_desc("occupation"),
    )


def yearly_report(totals: DataFrame, header: str = YEAR_HEADER) -> DataFrame:
    """Render totals per ``rating_year`` in ascending year order."""
    return _build_sorted_lines(
        header,
        with_mean(totals),
        format_stats_line(Year="rating_year"),
        ["rating_year"],
    )


def format_stats_line(**leading_columns: str) -> Column:
    """Format the labelled ``leading_columns``, followed by the row's mean and count."""
    return format_labelled_line(
        {
            **leading_columns,
            "Avg": format_two_decimals("avg_rating"),
            "Count": "rating_count",
        }
    )


def format_cells_line(cells: Mapping[str, str]) -> Column:
    """Format a movie's id and title, followed by one cell per ``label: column prefix`` entry."""
    formatted_cells = {
        label: format_mean_cell(f"{prefix}_avg", f"{prefix}_count")
        for label, prefix in cells.items()
    }
    return format_labelled_line(
        {"MovieID": "movie_id", "Title": "title", **formatted_cells}
    )


def _ensure_titles(stats: DataFrame, movies: DataFrame) -> DataFrame:
    """Join ``stats`` to the catalogue lines, unless `ReportTotals.with_titles` already did."""
    return stats if "title" in stats.columns else join_catalogue_lines(stats, movies)


def _build_sorted_lines(
    header: str,
    body: DataFrame,
    line: Column,
    order: SortOrder,
    footer: DataFrame | None = None,
) -> DataFrame:
    """Return one sorted ``line`` column, range-partitioned so that executors can write it."""
    header_df = body.sparkSession.range(1, numPartitions=1).select(
        F.lit(header).alias("line")
    )
    sections = [header_df, body]
    if footer is not None:
        sections.append(footer)
        order = [*order, "position"]
    indexed_sections = (
        df.withColumn("section", F.lit(index)) for index, df in enumerate(sections)
    )
    report = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), indexed_sections
    )
    return report.orderBy("section", *order).select(
        F.coalesce("line", line).alias("line")
    )


@dataclass(frozen=True)
class Report:
    """A report's layout and input requirements.

    Attributes:
        layout: Renders the report from its aggregates, plus movies or occupations if required.
        key: The grouping key for aggregating ratings.
        figures: Selects the report's aggregates from the shared totals.
        needs: The required fields for each input format.
    """

    layout: Callable[..., DataFrame]
    key: str
    figures: Callable[[ReportTotals], DataFrame]
    needs: Mapping[LineFormat, Sequence[str]]

    def can_use(self, line_format: LineFormat) -> Column:
        """Check that a parsed line's required fields are valid, ignoring errors in other fields."""
        required_fields = self.needs[line_format]
        has_required_fields = all_present(*required_fields)
        return (
            has_required_fields & is_valid_timestamp("ts")
            if "ts" in required_fields
            else has_required_fields
        )


REPORTS = {
    "movie_report": Report(
        movie_report,
        "movie_id",
        lambda totals: totals.by("movie_id"),
        {RATINGS: ["movie_id", "rating"], MOVIES: ["movie_id", "title"]},
    ),
    "genre_report": Report(
        genre_report,
        "movie_id",
        lambda totals: totals.by("movie_id"),
        {RATINGS: ["movie_id", "rating"], MOVIES: ["movie_id", "genres"]},
    ),
    "movie_gender_report": Report(
        movie_gender_report,
        "movie_id",
        lambda totals: totals.movie_cells(GENDERS),
        {
            RATINGS: ["user_id", "movie_id", "rating"],
            USERS: ["user_id", "gender"],
            MOVIES: ["movie_id", "title"],
        },
    ),
    "movie_age_report": Report(
        movie_age_report,
        "movie_id",
        lambda totals: totals.movie_cells(AGE_BANDS),
        {
            RATINGS: ["user_id", "movie_id", "rating"],
            USERS: ["user_id", "age"],
            MOVIES: ["movie_id", "title"],
        },
    ),
    "occupation_report": Report(
        occupation_report,
        "occupation_id",
        ReportTotals.by_occupation,
        {
            RATINGS: ["user_id", "rating"],
            USERS: ["user_id", "occupation_id"],
            OCCUPATIONS: ["occupation_id", "occupation"],
        },
    ),
    "yearly_report": Report(
        yearly_report,
        "rating_year",
        lambda totals: totals.by("rating_year"),
        {RATINGS: ["rating", "ts"]},
    ),
}
