"""Near-duplicate detection for embeddings, using learnt binary codes for candidate retrieval.

Identical vectors are deduplicated first. Only the 32-byte codes are replicated to every Hamming
table; a full vector is shuffled only to buckets where its code has a candidate, for reranking by
exact cosine similarity. Each pair is counted in the first table that retrieves it. Instead of pairs,
tasks emit a link count per vector and one edge per vector that keeps its component connected.

A large cluster of near-duplicates would still take quadratic time. However, vectors within half the
threshold angle of a common centre are guaranteed to be linked to each other. The centres of these
large *cliques* are estimated from the sample, and their internal links are counted without pairwise
comparison.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.binary_codes import (
    HammingTables,
    Quantiser,
    fit_quantiser,
    pack_codes,
    plan_hash_tables,
)
from reelstats.llm.support.arrays import (
    Batches,
    to_binary_array,
    to_byte_buffer,
    columns_to_numpy,
    find_run_offsets,
    rebatch_by_group,
)
from reelstats.llm.support.components import (
    EDGE_SCHEMA,
    find_component_roots,
    with_component_ids,
    with_roots,
)
from reelstats.llm.support.tiles import (
    NO_CLIQUE,
    TILE_KEYS,
    repartition_by_tile,
    with_tiles,
)
from reelstats.llm.support.vectors import (
    normalise_rows,
    draw_sample,
    is_comparable,
    to_matrix,
    rescale_rows,
    compute_vector_stats,
    select_vectors,
)
from reelstats.operators.lookups import lookup, salted_lookup
from reelstats.operators.totals import aggregate
from reelstats.runtime.scratch import (
    frees_scratch,
    materialize,
    materialize_with_metrics,
)

# Two independent hashes form the join key between input rows and their deduplicated vector.
_DIGEST_COLUMNS = ["digest", "second_digest"]
# Number of sampled vectors tried as clique seeds, and the minimum clique size within the sample.
_CLIQUE_SEEDS, _CLIQUE_SAMPLE = 512, 8


@frees_scratch
def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.99,
    sample_rows: int = 8192,
    part_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    A retrieved pair is linked if its double-precision cosine similarity is at least ``min_cosine``.
    Recall is about ``recall`` for pairs exactly at the threshold, and higher for more similar pairs.
    ``n_links`` counts a row's direct links. ``component_id`` is the minimum id in its connected
    component, and that id is marked ``kept``. Every vector is indexed; at most ``sample_rows`` are
    collected to the driver to learn the codes. Buckets over ``part_rows`` are split across tasks.

    A vector has no links if it is null, zero, not of the most common dimension, or contains a null
    or non-finite value. Duplicate rows link to each other and get the same result. A row with a null
    id is linked as usual, but never supplies a component id and is not kept. Other columns are
    ignored, and empty input returns no rows.
    """
    if not (0 < min_cosine <= 1 and 0 < recall <= 1):
        raise ValueError("min_cosine and recall must be between 0 and 1")
    rows = select_vectors(embeddings)
    stats = compute_vector_stats(rows)
    rows = rows.withColumn("is_comparable", is_comparable(stats)).withColumns(
        {
            name: F.when(F.col("is_comparable"), F.xxhash64(F.lit(name), "embedding"))
            for name in _DIGEST_COLUMNS
        }
    )
    distinct = aggregate(
        rows.filter("is_comparable"),
        *_DIGEST_COLUMNS,
        embedding=F.first("embedding"),
        first_id=F.min("vec_id"),
        copies=F.count("*"),
    )
    nodes, metrics = materialize_with_metrics(
        distinct.withColumn("node", F.monotonically_increasing_id()),
        "vectors",
        rows=F.count("*"),
    )

    rng = np.random.default_rng(seed)
    sample = draw_sample(nodes.select("embedding"), metrics["rows"], sample_rows)
    sample = (
        to_matrix(sample, stats.dimension)
        if len(sample)
        else np.ones((1, stats.dimension))
    )
    quantiser = fit_quantiser(sample[1::2], rng)
    tables = plan_hash_tables(
        quantiser, sample[::2], metrics["rows"], min_cosine, recall, rng
    )
    # Cosine of half the threshold angle, tightened slightly to allow for rounding error.
    clique_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9
    min_members = max(
        _CLIQUE_SAMPLE, part_rows / 4 * len(sample) / max(metrics["rows"], 1)
    )
    centres = _find_clique_centres(normalise_rows(sample), clique_cosine, min_members)
    codes = materialize(
        _encode_nodes(nodes, quantiser, tables, centres, clique_cosine), "codes"
    )
    links = _links(nodes, codes, tables, stats.dimension, min_cosine, part_rows)
    links = materialize(
        links.union(_build_clique_links(codes)) if len(centres) else links, "links"
    )

    nodes_with_roots = with_roots(
        nodes.drop("embedding"), links.filter("node != root").drop("links")
    )
    results = (
        with_component_ids(nodes_with_roots, "first_id")
        .join(aggregate(links, "node", links=F.sum("links")), "node", "left")
        .selectExpr(
            *_DIGEST_COLUMNS,
            "coalesce(links, 0) + copies - 1 AS n_links",
            "component_id",
        )
    )
    ids = rows.select("vec_id", *_DIGEST_COLUMNS)
    return (
        salted_lookup(ids, materialize(results, "groups"), _DIGEST_COLUMNS, "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("coalesce(vec_id = component_id, false)"))
    )


def _find_clique_centres(
    sample: np.ndarray, clique_cosine: float, min_members: float
) -> np.ndarray:
    """Find centres with at least ``min_members`` sampled vectors within ``clique_cosine``."""
    centres = []
    is_unassigned = np.ones(len(sample), bool)
    for is_neighbour in sample[:_CLIQUE_SEEDS] @ sample.T >= clique_cosine:
        if (is_neighbour & is_unassigned).sum() >= min_members:
            centres.append(
                normalise_rows(sample[is_neighbour & is_unassigned].sum(axis=0))
            )
            is_unassigned &= sample @ centres[-1] < clique_cosine
    return np.reshape(centres, (-1, sample.shape[1]))


def _encode_nodes(
    nodes: DataFrame,
    quantiser: Quantiser,
    tables: HammingTables,
    centres: np.ndarray,
    clique_cosine: float,
) -> DataFrame:
    """Replace each node's vector with its ``code``, ``buckets`` and ``clique``."""

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            vectors = to_matrix(batch["embedding"], len(quantiser.centre))
            bits = quantiser.bits(vectors)
            row_offsets = np.arange(len(batch) + 1)
            codes = pack_codes(bits)
            buckets = tables.buckets(bits)
            cosines = np.insert(
                normalise_rows(vectors) @ centres.T, 0, clique_cosine, axis=1
            )
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "copies": batch["copies"],
                    "clique": NO_CLIQUE + cosines.argmax(axis=1),
                    "code": to_binary_array(
                        codes.ravel(), row_offsets * codes.strides[0]
                    ),
                    "buckets": pa.ListArray.from_arrays(
                        row_offsets * buckets.shape[1], buckets.ravel()
                    ),
                }
            )

    schema = (
        "node bigint, copies bigint, clique bigint, code binary, buckets array<bigint>"
    )
    return nodes.select("node", "copies", "embedding").mapInArrow(encode, schema)


def _build_clique_links(codes: DataFrame) -> DataFrame:
    members = codes.filter(F.col("clique") != NO_CLIQUE)
    cliques = aggregate(members, "clique", root=F.min("node"), size=F.sum("copies"))
    # Safe to broadcast: there is at most one clique per seed.
    joined = members.join(F.broadcast(cliques), "clique")
    return joined.selectExpr("node", "root", "size - copies AS links")


def _links(
    nodes: DataFrame,
    codes: DataFrame,
    tables: HammingTables,
    dimension: int,
    min_cosine: float,
    part_rows: int,
) -> DataFrame:
    """Return the ``links`` count and component ``root`` of each linked ``node`` within each tile."""

    def filter_candidates(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, *TILE_KEYS):
            has_candidate = np.zeros(len(batch), bool)
            for a, b in _iter_candidate_pairs(batch, tables):
                has_candidate[a] = has_candidate[b] = True
            yield batch.filter(has_candidate)

    bucketed = codes.selectExpr("node", "clique", "code", "explode(buckets) AS bucket")
    tiled = with_tiles(bucketed, part_rows)
    candidates = repartition_by_tile(tiled).mapInArrow(filter_candidates, tiled.schema)
    with_vectors = lookup(
        candidates, nodes.select("node", "embedding", "copies"), "node"
    )
    rerank = partial(_rerank, tables=tables, dimension=dimension, min_cosine=min_cosine)
    return repartition_by_tile(with_vectors, "node").mapInArrow(
        rerank, f"{EDGE_SCHEMA}, links bigint"
    )


def _iter_candidate_pairs(
    batch: pa.RecordBatch, tables: HammingTables
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs within the Hamming radius for each tile.

    Pairs that share a clique or are retrieved by an earlier table are skipped.
    """
    bucket, tile, side, clique = columns_to_numpy(batch, *TILE_KEYS, "side", "clique")
    code_blocks = (
        to_byte_buffer(batch["code"])[0]
        .view(np.uint64)
        .reshape(len(batch), -1)
        .T.copy()
    )
    masks = tables.masks()
    for start, end in pairwise(find_run_offsets(bucket, tile)):
        left = start + np.flatnonzero(side[start:end] <= 0)
        right = start + np.flatnonzero(side[start:end] >= 0)
        distances = np.zeros((len(left), len(right)), np.uint16)
        for block in code_blocks:
            distances += np.bitwise_count(block[left, None] ^ block[right])
        needs_comparison = (clique[left, None] != clique[right]) | (
            clique[right] == NO_CLIQUE
        )
        a, b = np.nonzero(
            needs_comparison & (distances <= tables.radius) & (left[:, None] < right)
        )
        a, b = left[a], right[b]
        for mask in masks[: tables.table_of(bucket[start])]:
            differs = np.zeros(len(a), bool)
            for block, block_mask in zip(
                code_blocks[mask > 0, start:end], mask[mask > 0], strict=True
            ):
                differs |= (block[a - start] ^ block[b - start]) & block_mask > 0
            a, b = a[differs], b[differs]
            if not len(a):
                break
        if len(a):
            yield a, b


def _rerank(
    batches: Batches, tables: HammingTables, dimension: int, min_cosine: float
) -> Batches:
    for batch in rebatch_by_group(batches, *TILE_KEYS):
        node, copies = columns_to_numpy(batch, "node", "copies")
        vectors = rescale_rows(to_matrix(batch["embedding"], dimension))
        norms = np.linalg.norm(vectors, axis=1)
        link_counts = np.zeros(len(batch), np.int64)
        root = node.copy()
        for a, b in _iter_candidate_pairs(batch, tables):
            left = slice(a.min(), a.max() + 1)
            right = slice(b.min(), b.max() + 1)
            dot_products = (vectors[left] @ vectors[right].T)[
                a - left.start, b - right.start
            ]
            is_link = dot_products / (norms[a] * norms[b]) >= min_cosine
            a, b = a[is_link], b[is_link]
            np.add.at(link_counts, a, copies[b])
            np.add.at(link_counts, b, copies[a])
            tile = slice(left.start, right.stop)
            members, inverse = np.unique(node[tile], return_inverse=True)
            root_indices = find_component_roots(
                len(members), inverse[a - tile.start], inverse[b - tile.start]
            )
            root[tile] = members[root_indices[inverse]]
        yield pa.record_batch(
            {"node": node, "root": root, "links": link_counts}
        ).filter(link_counts > 0)
