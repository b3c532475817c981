"""Detect licence statements in documents using only Spark SQL.

A licence is a small part of a document, so whole-document similarity is not useful. Instead, the
text is split into overlapping windows sized for each template size class. MinHash LSH retrieves
candidate templates for each window, and exact shingle containment verifies each candidate.

The containment threshold gives a lower bound on the Jaccard similarity between a matching window
and its template. Each size class uses enough bands to meet the target miss probability at that
bound. Windows with too few template phrases cannot match and are filtered out before MinHashing,
which skips nearly all of a typical corpus. Only windows with an LSH candidate are shuffled.
"""

import math
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.license_templates import TEMPLATES, LicenseTemplate
from reelstats.llm.support.columns import doc_id
from reelstats.operators.totals import aggregate

# The templates are broadcast, so their total size is limited.
MAX_TEMPLATE_CHARACTERS = 1_000_000


class ScanPlan(NamedTuple):
    """Window and LSH parameters for one template size class. Lengths are in shingles."""

    scale: int
    width: int  # Words per shingle.
    length: int
    stride: int
    needed: (
        int  # Minimum number of shingles a window must share with a template to match.
    )
    bands: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.8,
    shingle_words: int = 5,
    band_rows: int = 2,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Return one row per document and template where some window reaches ``min_containment``.

    The output has ``doc_id``; the ``template`` index, ``license`` and ``wording``; ``containment``,
    the fraction of the template's shingles in the best window; ``start_word`` and ``end_word`` of
    the first such match (zero-based, end-exclusive); and ``is_best``, which is false if another
    template with the same wording scores higher for the document. The probability of missing a
    match is at most ``miss_probability``.

    Text is lowercased and tokenised into runs of letters and digits. A template shorter than
    ``shingle_words`` forms a single shingle. Unmatched documents, including null or empty ones,
    produce no rows. Rows with the same id, including null, are reported as one document. Text is
    never truncated, other columns are ignored, and empty input produces empty output.
    """
    if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
        raise ValueError("min_containment and miss_probability must be between 0 and 1")
    catalogue = _build_template_catalogue(docs.sparkSession, templates, shingle_words)
    sizes = sorted(
        catalogue.select("scale", "width", "length", F.size("expected")).collect()
    )
    plans = [
        _plan_scan(list(group), min_containment, band_rows, miss_probability)
        for _, group in groupby(sizes, key=lambda row: row.scale)
    ]
    band_counts = F.create_map(
        *(F.lit(value) for plan in plans for value in (plan.scale, plan.bands))
    )
    band_key = F.explode(
        _minhash_band_keys(band_counts[F.col("scale")], band_rows)
    ).alias("band")

    lsh_index = catalogue.withColumn("hashes", _hash_shingles("expected")).select(
        "template", band_key
    )
    candidates = (
        _build_candidate_windows(docs, catalogue, plans)
        .withColumn("hashes", _hash_shingles("shingles"))
        .select("doc_id", "start", "shingles", band_key)
        .join(F.broadcast(lsh_index), "band")
        .drop("band")
        .distinct()
    )
    return _verify_candidates(
        candidates.join(F.broadcast(catalogue), "template"), min_containment
    )


def compute_band_count(
    similarity: float, band_rows: int, miss_probability: float
) -> int:
    """Return the number of LSH bands needed to meet ``miss_probability`` at this similarity."""
    if similarity >= 1:
        return 1
    return math.ceil(math.log(miss_probability) / math.log1p(-(similarity**band_rows)))


def _build_template_catalogue(
    spark: SparkSession, templates: Sequence[LicenseTemplate], shingle_words: int
) -> DataFrame:
    """Build a template DataFrame with ``expected`` shingles and a log2 size class, ``scale``."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(f"the templates exceed {MAX_TEMPLATE_CHARACTERS} characters")
    if not templates or not all(
        any(map(str.isalnum, template.text)) for template in templates
    ):
        raise ValueError("there must be templates, and each needs a word")
    rows = [
        {"template": index, **template._asdict()}
        for index, template in enumerate(templates)
    ]
    size_class = F.ceil(F.log2("length")).cast("int")
    return (
        spark.createDataFrame(pa.Table.from_pylist(rows))
        .withColumn("words", _tokenize_text())
        .withColumn("width", F.least(F.size("words"), F.lit(shingle_words)))
        .withColumns(
            {
                "expected": F.array_distinct(_build_shingles()),
                "length": F.size(_build_shingles()),
            }
        )
        .withColumn("scale", F.col("width") + size_class)
        .drop("text")
    )


def _plan_scan(
    template_sizes: list[Row],
    min_containment: float,
    band_rows: int,
    miss_probability: float,
) -> ScanPlan:
    """Plan overlapping windows so each template fits within one, allowing for inserted words."""
    scale, width, max_length, _ = template_sizes[-1]
    span = math.floor(max_length / min_containment)
    stride = math.ceil(span / 2)
    length = span + stride - 1
    min_shared = {
        size: math.ceil(min_containment * size - 1e-9) for *_, size in template_sizes
    }
    min_jaccard = min(
        shared / (length + size - shared) for size, shared in min_shared.items()
    )
    num_bands = compute_band_count(min_jaccard, band_rows, miss_probability)
    return ScanPlan(scale, width, length, stride, min(min_shared.values()), num_bands)


def _build_candidate_windows(
    docs: DataFrame, catalogue: DataFrame, plans: list[ScanPlan]
) -> DataFrame:
    """Return the ``start`` and ``shingles`` of each window that could match at its ``scale``."""
    phrase_positions = _find_template_phrases(
        catalogue, min(plan.width for plan in plans)
    )

    def build_windows(plan: ScanPlan) -> Column:
        def find_covering_windows(position: Column) -> Column:
            first_window = F.greatest(
                F.ceil((position - plan.length + 1) / plan.stride), F.lit(0)
            )
            return F.sequence(first_window, F.floor(position / plan.stride))

        def build_window_struct(window_index: Column) -> Column:
            start = (window_index * plan.stride).cast("int")
            return F.struct(
                *(
                    F.lit(getattr(plan, name)).alias(name)
                    for name in ("scale", "width", "needed")
                ),
                start.alias("start"),
                F.slice("words", start + 1, plan.length + plan.width - 1).alias(
                    "words"
                ),
            )

        return F.transform(
            F.array_distinct(F.flatten(F.transform("known", find_covering_windows))),
            build_window_struct,
        )

    return (
        docs.select(doc_id(), _tokenize_text().alias("words"))
        .withColumn("known", phrase_positions)
        .select("doc_id", F.inline(F.concat(*map(build_windows, plans))))
        .filter(
            (F.size(phrase_positions) >= F.col("needed"))
            & (F.size("words") >= F.col("width"))
        )
        .select("doc_id", "scale", "start", _build_shingles().alias("shingles"))
    )


def _find_template_phrases(catalogue: DataFrame, width: int) -> Column:
    """Return the start positions in ``words`` of ``width``-word phrases found in any template."""
    hash_expr = (
        f"xxhash64({', '.join(f'words[at + {offset}]' for offset in range(width))})"
    )
    positions_expr = (
        f"if(size(words) >= {width}, sequence(0, size(words) - {width}), array())"
    )
    hash_rows = catalogue.selectExpr(
        f"transform({positions_expr}, at -> {hash_expr})"
    ).collect()
    hash_literals = ", ".join(
        sorted({f"{value}L" for row in hash_rows for value in row[0]})
    )
    return F.expr(f"filter({positions_expr}, at -> {hash_expr} IN ({hash_literals}))")


def _tokenize_text() -> Column:
    return F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")


def _build_shingles() -> Column:
    starts = F.sequence(F.lit(1), F.size("words") - F.col("width") + 1)
    return F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, "width"), " ")
    )


def _hash_shingles(shingles_col: str) -> Column:
    return F.transform(shingles_col, lambda shingle: F.xxhash64(shingle))


def _minhash_band_keys(num_bands: Column, band_rows: int) -> Column:
    """Return an LSH key for each band of the MinHash signature of ``hashes``."""

    def compute_minhash(band: Column, row: int) -> Column:
        return F.array_min(
            F.transform("hashes", lambda h: F.xxhash64(h, band * band_rows + row))
        )

    return F.transform(
        F.sequence(F.lit(1), num_bands),
        lambda band: F.xxhash64(
            "scale", *(compute_minhash(band, row) for row in range(band_rows))
        ),
    )


def _verify_candidates(candidates: DataFrame, min_containment: float) -> DataFrame:
    def get_word_offset(shingle: Column) -> Column:
        return F.col("start") + F.array_position("shingles", shingle) - 1

    match = F.struct(
        (-F.size("shared")).alias("fewer_first"),
        get_word_offset(F.element_at("shared", 1)).alias("start_word"),
        (get_word_offset(F.element_at("shared", -1)) + F.col("width")).alias(
            "end_word"
        ),
    )
    verified = (
        candidates.withColumn("shared", F.array_intersect("shingles", "expected"))
        .withColumn("containment", F.size("shared") / F.size("expected"))
        .filter(F.col("containment") >= min_containment)
    )
    keys = ["doc_id", "template", "license", "wording"]
    best_matches = aggregate(
        verified, *keys, containment=F.max("containment"), match=F.min(match)
    )
    max_containment = F.max("containment").over(Window.partitionBy("doc_id", "wording"))
    is_best = (F.col("containment") == max_containment).alias("is_best")
    return best_matches.select(
        *keys, "containment", "match.start_word", "match.end_word", is_best
    )
