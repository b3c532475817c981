"""Generate reports from a folder of text files.

Each report is written to ``<report>/`` as UTF-8 part files that concatenate in name order, and its
rejected lines go to ``quarantine/<report>/``. A report is complete once its folder contains a
marker named with the fingerprint of the input files. A rerun skips reports whose marker still
matches the inputs and rewrites all others.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from operator import xor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions import all_of
from reelstats.plans.report_layouts import REPORTS, Report
from reelstats.plans.report_totals import ReportTotals
from reelstats.runtime import files
from reelstats.runtime.scratch import frees_scratch, materialize
from reelstats.runtime.session import run_concurrently
from reelstats.sources.delivery import (
    FORMATS,
    MOVIES,
    RATINGS,
    USERS,
    LineFormat,
    require_files,
)
from reelstats.sources.outputs import write_quarantine, write_text
from reelstats.sources.text import read_lines, read_lines_with_sample

FINISHED_MARKER_PREFIX = "_FINISHED-"
# Reports that need only these movie fields share a single join with the movies table.
_TITLE_FIELDS = ["movie_id", "title"]

log = logging.getLogger(__name__)


@frees_scratch
def run_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    names: Iterable[str] = tuple(REPORTS),
    resume: bool = True,
) -> list[str]:
    """Write the requested reports and return the names of those written by this run.

    Each input file is parsed once, scanned for invalid lines once and aggregated once, regardless
    of the number of reports. If ``resume`` is false, completed reports are rewritten too.
    """
    reports = {name: REPORTS[name] for name in names}
    formats = _get_required_formats(reports.values())
    require_files(spark, input_dir, formats)
    fingerprints = {
        fmt: files.fingerprint(spark, fmt.paths(input_dir)) for fmt in formats
    }

    def get_marker_path(name: str) -> str:
        digest = reduce(
            xor, (fingerprints[line_format] for line_format in reports[name].needs)
        )
        return files.join_path(
            output_dir, name, f"{FINISHED_MARKER_PREFIX}{digest:016x}"
        )

    pending = [
        name
        for name in reports
        if not (resume and files.exists(spark, get_marker_path(name)))
    ]
    log.info("%d of %d reports to write", len(pending), len(reports))
    if not pending:
        return pending
    parsed, user_id_sample = _parse_inputs(
        spark, input_dir, [reports[name] for name in pending]
    )
    group_keys = {reports[name].key for name in pending}
    tasks = [
        lambda: ReportTotals(
            parsed[RATINGS], parsed.get(USERS), group_keys, user_id_sample
        ),
        lambda: _materialize_invalid_lines(parsed),
    ]
    totals, invalid_lines = run_concurrently(spark, lambda task: task(), tasks)
    totals_by_report = dict.fromkeys(pending, totals)
    title_reports = [
        name for name in pending if reports[name].needs.get(MOVIES) == _TITLE_FIELDS
    ]
    if len(title_reports) > 1:
        movies = parsed[MOVIES].filter(reports[title_reports[0]].can_use(MOVIES))
        totals_by_report |= dict.fromkeys(title_reports, totals.with_titles(movies))

    def write_report(name: str) -> None:
        write_quarantine(
            _get_rejected_lines(reports[name], invalid_lines), output_dir, name
        )
        write_text(
            _render_report_lines(reports[name], totals_by_report[name], parsed),
            output_dir,
            name,
        )
        files.touch(spark, get_marker_path(name))
        log.info("finished %s", name)

    run_concurrently(spark, write_report, pending)
    return pending


def read_reports(
    spark: SparkSession, output_dir: str, names: Sequence[str] = tuple(REPORTS)
) -> DataFrame:
    """Read the written reports as ``report, row_no, line``. Raise if any report is incomplete."""
    folders = [files.join_path(output_dir, name) for name in names]
    for folder in folders:
        if not any(
            entry.startswith(FINISHED_MARKER_PREFIX)
            for entry in files.list_names(spark, folder)
        ):
            raise FileNotFoundError(f"{folder} holds no finished report")
    return read_lines(spark, folders).select(
        F.element_at(F.lit(list(names)), F.col("shard")).alias("report"),
        F.col("line_no").alias("row_no"),
        "line",
    )


def _get_required_formats(reports: Iterable[Report]) -> list[LineFormat]:
    required = {line_format for report in reports for line_format in report.needs}
    return [line_format for line_format in FORMATS if line_format in required]


def _parse_inputs(
    spark: SparkSession, input_dir: str, reports: Sequence[Report]
) -> tuple[dict[LineFormat, DataFrame], DataFrame | None]:
    """Parse each input's required fields, and sample the ratings' user ids if users are required.

    The raw text is retained only for lines that will be quarantined.
    """
    formats = _get_required_formats(reports)

    def parse_input(line_format: LineFormat) -> tuple[DataFrame, DataFrame | None]:
        consumers = [report for report in reports if line_format in report.needs]
        unused_fields = set(line_format.fields).difference(
            *(report.needs[line_format] for report in consumers)
        )
        rejected_text = F.when(
            ~all_of(report.can_use(line_format) for report in consumers), F.col("line")
        )

        def parse_and_prune(lines: DataFrame) -> DataFrame:
            parsed = line_format.parse(lines).withColumn("line", rejected_text)
            return parsed.drop("field_count", *unused_fields)

        paths = line_format.paths(input_dir)
        if line_format is RATINGS and USERS in formats:
            return read_lines_with_sample(spark, paths, parse_and_prune, "user_id")
        return read_lines(spark, paths, parse_and_prune), None

    tables, samples = zip(*run_concurrently(spark, parse_input, formats), strict=True)
    return dict(zip(formats, tables, strict=True)), samples[formats.index(RATINGS)]


def _render_report_lines(
    report: Report, totals: ReportTotals, parsed: Mapping[LineFormat, DataFrame]
) -> DataFrame:
    lookup_tables = (
        parsed[line_format]
        .filter(report.can_use(line_format))
        .select("line_no", *fields)
        for line_format, fields in report.needs.items()
        if line_format not in (RATINGS, USERS)
    )
    return report.layout(report.figures(totals), *lookup_tables)


def _materialize_invalid_lines(parsed: Mapping[LineFormat, DataFrame]) -> DataFrame:
    """Materialize the lines from all inputs that at least one report rejects."""
    invalid_dfs = (
        lines.filter(F.isnotnull("line")).withColumn(
            "source", F.lit(line_format.source)
        )
        for line_format, lines in parsed.items()
    )
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return materialize(reduce(union, invalid_dfs).hint("rebalance"), "faulty-lines")


def _get_rejected_lines(report: Report, invalid_lines: DataFrame) -> DataFrame:
    """Return the lines that the report rejects, each with its first invalid required field."""

    def get_bad_field(line_format: LineFormat, fields: Sequence[str]) -> Column:
        # If no required field is null, the only possible cause is an out-of-range ts.
        first_bad = F.coalesce(
            *(F.when(F.isnull(name), name) for name in fields), F.lit("ts")
        )
        return F.when(
            (F.col("source") == line_format.source) & ~report.can_use(line_format),
            first_bad,
        )

    bad_field = F.coalesce(
        *(get_bad_field(*item) for item in report.needs.items())
    ).alias("bad_field")
    return invalid_lines.select("source", "shard", "line_no", "line", bad_field).filter(
        "bad_field IS NOT NULL"
    )
