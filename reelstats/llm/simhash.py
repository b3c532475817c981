"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints.

The popcounts of a fingerprint's 16 segments map it to a point on a grid. Flipping a bit changes one
count by one, so the Manhattan distance between two points is a lower bound on the Hamming distance.
A range join on the grid therefore finds all close pairs with few false positives, and only those
candidates are compared bit by bit.

Spark performs the coarse join: points within distance d differ on at most d axes, so they share a
cell in at least one of a few grids that each omit some axes. Within a cell, a task refines the grid
one axis at a time and prunes the cell pairs that are out of range.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.support.arrays import (
    Batches,
    columns_to_numpy,
    lengths_to_offsets,
    find_run_offsets,
    rebatch_by_group,
)
from reelstats.llm.support.columns import (
    DOC_KEY_COLUMNS,
    alias_passthrough_columns,
    doc_id,
    build_document_key,
    sanitize_text,
)
from reelstats.llm.support.components import (
    EDGE_SCHEMA,
    build_star_edges,
    with_component_ids,
    with_roots,
)
from reelstats.llm.support.tiles import TILE_KEYS, repartition_by_tile, with_tiles
from reelstats.operators.lookups import salted_lookup
from reelstats.operators.totals import aggregate
from reelstats.runtime.scratch import frees_scratch, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
ROWS_PER_PART = 250_000

_HASH_SEED = 42
_AXES, _SEGMENT_BITS = 16, 4
# Maximum number of shingles or cell pairs that a task processes at once.
_CHUNK_SIZE = 1 << 17


class _GridLevel(NamedTuple):
    """The non-empty cells after splitting on one more axis, in sorted point order."""

    first_child: (
        np.ndarray
    )  # Index of the first child of each cell in the parent level.
    coordinate: np.ndarray
    size: np.ndarray


@frees_scratch
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    part_rows: int = ROWS_PER_PART,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the lowest id in the connected component. No matching pair is missed. A grid
    cell with more than ``part_rows`` fingerprints is split across tasks.

    Null or blank text has fingerprint 0 and is matched like any other. Duplicate rows are
    preserved. Rows with null ids are matched but never supply the component id, which is null if
    the group has only such rows. Texts are never truncated, other columns are ignored, and empty
    input returns no rows.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    nodes = materialize(
        aggregate(fingerprints, "node", first_id=F.min("doc_id")), "distinct"
    )
    nodes_with_roots = with_roots(nodes, _links(nodes, max_distance, part_rows))
    components = materialize(
        with_component_ids(nodes_with_roots, "first_id").drop("first_id"), "groups"
    )
    return salted_lookup(fingerprints, components, "node").selectExpr(
        "doc_id", "node AS fingerprint", "component_id"
    )


@frees_scratch
def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per group found by `near_duplicate_groups`.

    The row with the lowest id is kept, with null ids sorted last and ties broken by a hash of the
    text. Exact duplicates are reduced to one row. Null and blank texts form one group.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    nodes = materialize(
        aggregate(fingerprints, "node", first=F.min(F.struct(*DOC_KEY_COLUMNS))),
        "distinct",
    )
    nodes_with_roots = with_roots(nodes, _links(nodes, max_distance, ROWS_PER_PART))
    canonical_keys = materialize(
        aggregate(nodes_with_roots, "root", first=F.min("first")).select("first.*"),
        "kept",
    )
    passthrough = alias_passthrough_columns(docs)
    unique_docs = docs.select(
        *build_document_key(), *passthrough.hidden
    ).dropDuplicates(DOC_KEY_COLUMNS)
    return unique_docs.join(canonical_keys, DOC_KEY_COLUMNS, "semi").select(
        passthrough.restored
    )


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed SimHash of UTF-8 text: the bitwise majority of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _CHUNK_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(chunk)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's id and document key, with its fingerprint as ``node``."""

    def hash_texts(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = [
                compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield batch.drop_columns("text").append_column(
                "node", pa.array(fingerprints, pa.int64())
            )

    texts = docs.select(
        doc_id(), *build_document_key(), sanitize_text().cast("binary").alias("text")
    )
    schema = "doc_id bigint, doc bigint, version bigint, node bigint"
    return materialize(texts.mapInArrow(hash_texts, schema), "fingerprints")


def _links(nodes: DataFrame, max_distance: int, part_rows: int) -> DataFrame:
    """Return star edges with the same connected components as all matching fingerprint pairs."""
    if not 0 <= max_distance <= _AXES - 2:
        raise ValueError(f"max_distance must be between 0 and {_AXES - 2}")
    cell_keys = [
        F.xxhash64(F.lit(mask), F.col("point").bitwiseAND(mask))
        for mask in _build_grid_masks(max_distance)
    ]
    points = nodes.select("node", _segment_popcounts(F.col("node")).alias("point"))
    tiled = with_tiles(
        points.withColumn("bucket", F.explode(F.array(cell_keys))), part_rows
    )
    return repartition_by_tile(tiled, "point").mapInArrow(
        partial(_find_tile_edges, limit=max_distance), EDGE_SCHEMA
    )


def _segment_popcounts(bits: Column) -> Column:
    """Replace each 4-bit segment with its number of set bits."""
    low_bit_mask = 0x1111111111111111
    shifted = (F.shiftrightunsigned(bits, shift) for shift in range(_SEGMENT_BITS))
    return sum(value.bitwiseAND(low_bit_mask) for value in shifted)


def _build_grid_masks(max_distance: int) -> list[int]:
    """Return one axis mask per grid, each covering a pair of axis groups.

    With ``max_distance + 2`` groups, any two points in range agree on at least two of them.
    """
    num_groups = max_distance + 2
    axis_masks = [0b111 << _SEGMENT_BITS * axis for axis in range(_AXES)]
    return [
        a | b
        for a, b in combinations(
            (sum(axis_masks[group::num_groups]) for group in range(num_groups)), 2
        )
    ]


def _find_tile_edges(batches: Batches, limit: int) -> Batches:
    for batch in rebatch_by_group(batches, *TILE_KEYS):
        *tile_keys, side, point, node = columns_to_numpy(
            batch, *TILE_KEYS, "side", "point", "node"
        )
        side_offsets = find_run_offsets(*tile_keys, side)
        left = np.flatnonzero(side[side_offsets[:-1]] <= 0)
        right = left - side[side_offsets[left]]
        is_valid_pair = (left == right) | ~np.isin(
            side_offsets[right], find_run_offsets(*tile_keys)
        )
        left = left[is_valid_pair]
        right = right[is_valid_pair]
        distance_budget = np.full(len(left), limit, np.int8)
        for a, b in _iter_pairs_in_range(
            _build_grid_levels(side_offsets, point), left, right, distance_budget
        ):
            is_close = np.bitwise_count((node[a] ^ node[b]).view(np.uint64)) <= limit
            yield build_star_edges(node[a[is_close]], node[b[is_close]])


def _build_grid_levels(
    cell_offsets: np.ndarray, points: np.ndarray
) -> list[_GridLevel]:
    """Split cells of sorted points one axis at a time, ending with a level of single points."""
    is_boundary = np.zeros(len(points) + 1, bool)
    is_boundary[cell_offsets] = True
    levels = []
    for axis in reversed(range(_AXES)):
        coordinate = (points >> _SEGMENT_BITS * axis & 0b111).astype(np.int8)
        is_boundary[1:-1] |= coordinate[1:] != coordinate[:-1]
        child_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        levels.append(
            _GridLevel(
                child_offsets.searchsorted(cell_offsets),
                coordinate[child_offsets[:-1]],
                np.diff(child_offsets),
            )
        )
        cell_offsets = child_offsets
    return [
        *levels,
        _GridLevel(
            cell_offsets, np.zeros(len(points), np.int8), np.ones(len(points), np.int8)
        ),
    ]


def _iter_pairs_in_range(
    levels: list[_GridLevel], a: np.ndarray, b: np.ndarray, distance_budget: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield point pairs in cells ``a``, ``b`` within ``distance_budget`` on the remaining axes."""
    if not levels:
        yield a, b
        return
    first_child, coordinate, size = levels[0]
    num_children_b = (first_child[b + 1] - first_child[b]).astype(np.int64)
    offsets = lengths_to_offsets((first_child[a + 1] - first_child[a]) * num_children_b)
    for start in range(0, offsets[-1], _CHUNK_SIZE):
        flat_indices = np.arange(start, min(start + _CHUNK_SIZE, offsets[-1]))
        parent_pair = offsets.searchsorted(flat_indices, "right") - 1
        child_a, child_b = np.divmod(
            flat_indices - offsets[parent_pair], num_children_b[parent_pair]
        )
        child_a = child_a + first_child[a[parent_pair]]
        child_b = child_b + first_child[b[parent_pair]]
        remaining_budget = distance_budget[parent_pair] - np.abs(
            coordinate[child_a] - coordinate[child_b]
        )
        is_candidate = (remaining_budget >= 0) & (
            (child_a < child_b) | (child_a == child_b) & (size[child_a] > 1)
        )
        yield from _iter_pairs_in_range(
            levels[1:],
            child_a[is_candidate],
            child_b[is_candidate],
            remaining_budget[is_candidate],
        )
