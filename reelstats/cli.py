"""Movie-rating reports, loads, merges, streams and analyses. Paths may be on any Hadoop storage."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelstats.jobs import loads
from reelstats.jobs.erasure import ErasableStore
from reelstats.jobs.merges import (
    MovieCatalogue,
    MovieTotals,
    OccupationList,
    RatingHistory,
    UserHistory,
)
from reelstats.jobs.refresh import refresh
from reelstats.jobs.reports import run_reports
from reelstats.plans.quality import malformed_line_audit
from reelstats.plans.report_layouts import REPORTS
from reelstats.registry import QUERIES
from reelstats.runtime import files
from reelstats.runtime.session import start_session
from reelstats.sources.delivery import FORMATS, USERS, LineFormat, require_files
from reelstats.sources.outputs import write_table
from reelstats.sources.tables import read_table, read_tables
from reelstats.sources.text import read_lines
from reelstats.streaming.base import rating_stream
from reelstats.streaming.ingest import (
    DistinctRatings,
    IngestRatings,
    rating_line_stream,
)
from reelstats.streaming.movies import MovieStats, OneVoteStats, TrendingMovies
from reelstats.streaming.segments import AudienceYearlyStats, GenreDailyStats
from reelstats.streaming.sessions import RatingSessions

STORES = {
    "movies": MovieCatalogue,
    "users": UserHistory,
    "occupations": OccupationList,
    "ratings": RatingHistory,
    "movie_totals": MovieTotals,
}
STREAMS = {
    "ingest_ratings": IngestRatings,
    "distinct_ratings": DistinctRatings,
    "movie_stats": MovieStats,
    "one_vote_stats": OneVoteStats,
    "trending_movies": TrendingMovies,
    "genre_daily_stats": GenreDailyStats,
    "audience_yearly_stats": AudienceYearlyStats,
    "rating_sessions": RatingSessions,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command; exit with status 1 on a missing file or an output folder it does not own."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.run is _run_stream
        and STREAMS[options.job].lookup_tables
        and not options.data
    ):
        parser.error(f"the stream {options.job} needs --data for its lookup tables")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelstats").setLevel(logging.INFO)
    try:
        options.run(options)
    except (FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"reelstats: {error}\n")


def _run_reports(options: argparse.Namespace) -> None:
    """Write the text reports for a delivery, resuming an unfinished run."""
    spark = start_session("reelstats reports")
    run_reports(
        spark, options.input, options.output, options.only, resume=not options.force
    )


def _run_audit(options: argparse.Namespace) -> None:
    """List a delivery's malformed lines and print how many there are of each kind."""
    spark = start_session("reelstats audit")
    lines_by_format = dict(
        zip(FORMATS, _read_input_lines(spark, options.input, *FORMATS), strict=True)
    )
    malformed = write_table(
        malformed_line_audit(lines_by_format), options.output, "malformed_lines"
    )
    malformed.groupBy("source", "reason").count().orderBy("source", "reason").show(
        truncate=False
    )


def _run_load(options: argparse.Namespace) -> None:
    """Load a delivery into a data folder of typed tables."""
    spark = start_session("reelstats load")
    ratings, movies, users, occupations = _read_input_lines(
        spark, options.input, *FORMATS
    )
    loads.load_ratings(ratings, options.output)
    loads.load_movies(movies, options.output)
    loads.load_users(users, occupations, options.output)


def _run_merge(options: argparse.Namespace) -> None:
    """Merge a delivery into a store, exactly once."""
    spark = start_session("reelstats merge")
    store = STORES[options.store](spark, options.output)
    (lines,) = _read_input_lines(spark, options.input, store.line_format)
    if options.data:
        store.seed(read_table(spark, options.data, store.line_format.table))
    store.merge(lines)
    store.read().show()


def _run_refresh(options: argparse.Namespace) -> None:
    """Merge a whole delivery into a store as a new version, and write each version's analyses."""
    spark = start_session("reelstats refresh")
    refresh(spark, options.store, options.input, options.output, options.data)


def _run_erase(options: argparse.Namespace) -> None:
    """Erase from a store the users that a delivery no longer lists, with all their ratings."""
    spark = start_session("reelstats erase")
    store = ErasableStore(spark, options.output)
    (lines,) = _read_input_lines(spark, options.input, USERS)
    if options.data:
        store.seed(*read_tables(spark, options.data, "users", "ratings"))
    store.erase_departed(lines)


def _run_stream(options: argparse.Namespace) -> None:
    """Follow a folder of arriving ratings: text files for ingest_ratings, else Parquet."""
    spark = start_session(f"reelstats {options.job}")
    job_cls = STREAMS[options.job]
    job = job_cls(
        spark, options.output, *read_tables(spark, options.data, *job_cls.lookup_tables)
    )
    source = rating_line_stream if job_cls is IngestRatings else rating_stream
    job.start(
        source(spark, options.input, job.batch_bytes()), options.every
    ).awaitTermination()
    job.result().show()


def _run_query(options: argparse.Namespace) -> None:
    """Run a named query on a data folder; write its result or print the first rows."""
    spark = start_session(f"reelstats {options.name}")
    query = QUERIES[options.name]
    folders = [options.data]
    if options.output and "output_dir" in inspect.signature(query).parameters:
        folders.append(files.join_path(options.output, f"{options.name}.job"))
    result = query(spark, *folders)
    if options.output:
        write_table(result, options.output, options.name)
    else:
        result.show(truncate=60)


def _list_queries(_: argparse.Namespace) -> None:
    """Print the name and purpose of every query."""
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query)}")


def _read_input_lines(
    spark: SparkSession, input_dir: str, *formats: LineFormat
) -> list[DataFrame]:
    require_files(spark, input_dir, formats)
    return [read_lines(spark, line_format.paths(input_dir)) for line_format in formats]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelstats", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, with_folders: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if with_folders:
            subparser.add_argument(
                "--input", required=True, help="the folder with the input files"
            )
            subparser.add_argument(
                "--output", required=True, help="the folder for the job's outputs"
            )
        return subparser

    reports_parser = add_command("reports", _run_reports)
    reports_parser.add_argument(
        "--only", nargs="+", choices=REPORTS, default=list(REPORTS)
    )
    reports_parser.add_argument(
        "--force", action="store_true", help="also rewrite finished reports"
    )
    add_command("audit", _run_audit)
    add_command("load", _run_load)

    merge_parser = add_command("merge", _run_merge)
    merge_parser.add_argument("store", choices=STORES)
    merge_parser.add_argument(
        "--data", help="the data folder whose table a new store starts from"
    )

    refresh_parser = add_command("refresh", _run_refresh)
    refresh_parser.add_argument(
        "--store", required=True, help="the folder of the versioned tables"
    )
    for store_parser in (refresh_parser, add_command("erase", _run_erase)):
        store_parser.add_argument(
            "--data", help="the data folder whose tables a new store starts from"
        )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("--data", help="the data folder with the lookup tables")
    stream_parser.add_argument(
        "--every", help="keep polling at this interval, such as '1 minute'"
    )

    query_parser = add_command("query", _run_query, with_folders=False)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command 'list'"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder with the Parquet tables"
    )
    query_parser.add_argument(
        "--output", help="write the result as the Parquet table <output>/<name>"
    )
    add_command("list", _list_queries, with_folders=False)
    return parser
