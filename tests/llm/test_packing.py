"""Tests that sequence packing preserves all tokens, respects the length limit and packs tightly."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelstats.llm.packing import (
    assemble_sequences,
    best_two_fit,
    split_into_chunks,
    pack,
)
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, with_clashing_columns
from tests.support import assert_same_rows, make_df


def make_encoded_df(spark, rows):
    rows = [
        (id_, None if ids is None else np.array(ids, "<u4").tobytes())
        for id_, ids in rows
    ]
    return spark.createDataFrame(rows, "doc_id bigint, ids binary")


def unpack_ids(id_bytes):
    return np.frombuffer(id_bytes, "<u4").tolist()


def test_best_two_fit_swaps_smallest_chunk_for_better_fitting_pair():
    # Greedy filling alone pairs 5 with 4 and needs a third sequence.
    lengths = [5, 4, 3, 3, 3, 2]
    sequences = [
        sorted(lengths[chunk] for chunk in seq) for seq in best_two_fit(lengths, 10)
    ]
    assert sequences == [[2, 3, 5], [3, 3, 4]]


@given(st.lists(st.integers(1, 20)))
def test_each_chunk_is_packed_once_and_no_later_chunk_fits_remaining_space(lengths):
    sequences = list(best_two_fit(lengths, 20))
    assert sorted(sum(sequences, [])) == list(range(len(lengths)))
    for index, sequence in enumerate(sequences):
        gap = 20 - sum(lengths[chunk] for chunk in sequence)
        assert (
            0
            <= gap
            < min((lengths[c] for c in sum(sequences[index + 1 :], [])), default=21)
        )


def test_splits_only_long_documents_with_remainder_in_first_chunk(spark):
    rows = [
        (1, None),
        (2, []),
        (2, []),
        (None, [1, 2, 3]),
        (4, [1, 2, 3, 4]),
        (5, range(1, 8)),
    ]
    chunks = split_into_chunks(make_encoded_df(spark, rows), max_tokens=4).collect()
    expected = [
        (1, 0, 0, 1, [0]),
        (2, 0, 0, 1, [0]),
        (2, 0, 0, 1, [0]),
        (None, 0, 0, 4, [1, 2, 3, 0]),
        (4, 0, 0, 1, [1]),
        (4, 1, 1, 4, [2, 3, 4, 0]),
        (5, 0, 0, 4, [1, 2, 3, 4]),
        (5, 1, 4, 4, [5, 6, 7, 0]),
    ]
    assert_same_rows([(*row[:4], unpack_ids(row.ids)) for row in chunks], expected)


def test_documents_round_trip_through_tightly_packed_sequences(at_scale):
    rng = random.Random(1)
    sizes = [int(rng.lognormvariate(4, 1)) for _ in range(2000)] + [300_000]
    docs = {
        id_: rng.choices(range(1, 70_000), k=size) for id_, size in enumerate(sizes)
    }
    packed_df = pack(
        split_into_chunks(make_encoded_df(at_scale, docs.items()), 256),
        256,
        block_pieces=1000,
    )
    sequences = {
        row.sequence_id: unpack_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    reconstructed = defaultdict(list)
    for row in packed_df.drop("ids").orderBy("piece").collect():
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    total_tokens = sum(sizes) + len(sizes)
    assert reconstructed == {id_: [*ids, 0] for id_, ids in docs.items()}
    assert sum(map(len, sequences.values())) == total_tokens
    assert max(map(len, sequences.values())) == 256
    assert len(sequences) <= math.ceil(total_tokens / 256) + 4


def test_pack_preserves_extra_columns_and_gives_duplicate_rows_distinct_offsets(spark):
    chunks_df = with_clashing_columns(
        make_df(spark, [(3, 99)] * 2, "length int, offset int")
    )
    packed_df = pack(chunks_df, 6)
    assert packed_df.columns == [
        "length",
        *CONFLICTING_COLUMN_NAMES,
        "sequence_id",
        "offset",
    ]
    assert_same_rows(
        packed_df.drop("sequence_id"),
        [(3, *CONFLICTING_COLUMN_NAMES, 0), (3, *CONFLICTING_COLUMN_NAMES, 3)],
    )
    assert (
        assemble_sequences(
            pack(split_into_chunks(make_encoded_df(spark, [])))
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 7])
def test_pack_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="length"):
        pack(make_df(spark, [(length,)], "length int"), 6)
