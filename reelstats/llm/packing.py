"""Pack tokenised documents into fixed-length training sequences using best-two-fit bin packing.

Documents are split only if they exceed the sequence length. Each sequence is filled greedily,
longest chunk first. Its smallest chunk is then swapped for the two unpacked chunks that best fill
the resulting space (based on Friesen and Langston 1991).

    sequences = assemble_sequences(pack(split_into_chunks(encode(docs, vocabulary))))
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.bpe.corpus import ID_TYPE, token_count
from reelstats.llm.support.columns import alias_passthrough_columns
from reelstats.operators.totals import aggregate
from reelstats.runtime.scratch import frees_scratch, materialize_with_metrics

MAX_TOKENS = 2048
SEPARATOR_ID = 0
CHUNKS_PER_BLOCK = 50_000


def split_into_chunks(
    encoded: DataFrame, max_tokens: int = MAX_TOKENS, separator_id: int = SEPARATOR_ID
) -> DataFrame:
    """Append the separator to each row's ``ids`` and split into chunks of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids``. Only
    a document's first chunk can be shorter than ``max_tokens``. A null or empty document yields
    just the separator. Each row is a separate document, even if its id is null or duplicated.
    """
    separator = F.lit(np.array(separator_id, ID_TYPE).tobytes())
    with_separator = encoded.select(
        "doc_id", F.coalesce(F.concat("ids", separator), separator).alias("ids")
    )
    end_offsets = F.sequence(
        (token_count() - 1) % max_tokens + 1, token_count(), F.lit(max_tokens)
    )
    start = F.greatest(F.col("end") - max_tokens, F.lit(0))
    length = F.col("end") - start
    byte_offset, byte_count = (
        (count * ID_TYPE.itemsize).cast("int") for count in (start, length)
    )
    return with_separator.select(
        "doc_id", "ids", F.posexplode(end_offsets).alias("piece", "end")
    ).select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        F.substring("ids", byte_offset + 1, byte_count).alias("ids"),
    )


@frees_scratch
def pack(
    pieces: DataFrame,
    max_tokens: int = MAX_TOKENS,
    block_pieces: int = CHUNKS_PER_BLOCK,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, placing chunks contiguously from 0.

    Only ``length`` is read, and it must be between 1 and ``max_tokens``. Other columns are passed
    through, but existing ``sequence_id`` and ``offset`` columns are replaced. Chunks of equal
    length are interchangeable, duplicate rows are packed separately, and empty input produces no
    sequences.

    Chunks are hash-partitioned into blocks of about ``block_pieces`` and packed in parallel. Each
    block has the same length distribution as the corpus, so the overhead is about one sequence per
    block.
    """
    passthrough = alias_passthrough_columns(pieces, replaced=["sequence_id", "offset"])
    indexed_chunks, metrics = materialize_with_metrics(
        pieces.select(
            F.monotonically_increasing_id().alias("serial"),
            "length",
            *passthrough.hidden,
        ),
        "pieces",
        pieces=F.count("*"),
        fitting=F.count_if(F.col("length").between(1, max_tokens)),
    )
    if metrics["fitting"] < metrics["pieces"]:
        raise ValueError(f"every piece needs a length between 1 and {max_tokens}")

    def pack_block(block: pa.Table) -> pa.Table:
        # Sort so that assignments are deterministic across task retries.
        row_ids, lengths = (
            block.select(["serial", "length"]).sort_by("serial").to_pydict().values()
        )
        assignments = []
        for sequence in best_two_fit(lengths, max_tokens):
            offset = 0
            for chunk_index in sequence:
                assignments.append((row_ids[chunk_index], row_ids[sequence[0]], offset))
                offset += lengths[chunk_index]
        return pa.table(list(zip(*assignments)), ["serial", "sequence_id", "offset"])

    num_blocks = max(1, math.ceil(metrics["pieces"] / block_pieces))
    assignments = (
        indexed_chunks.select(
            "serial", "length", F.pmod(F.xxhash64("serial"), num_blocks).alias("block")
        )
        .groupBy("block")
        .applyInArrow(pack_block, "serial bigint, sequence_id bigint, offset bigint")
    )
    return indexed_chunks.join(assignments, "serial").select(
        *passthrough.restored, "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate chunk ``ids`` per ``sequence_id`` and collect ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return aggregate(packed, "sequence_id", pieces=sorted_chunks).select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Pack chunks using best-two-fit and yield the chunk indices of each sequence."""
    pool = _ChunkPool(lengths)
    while pool.sizes:
        sequence, remaining = [], capacity
        while True:
            while size := pool.largest_up_to(remaining):
                sequence.append(pool.take(size))
                remaining -= size
            smallest = min(sequence, key=lengths.__getitem__)
            # Never swap out a sequence's only chunk, as it would just start another sequence.
            pair = (
                remaining
                and len(sequence) > 1
                and pool.best_pair(remaining + lengths[smallest])
            )
            if not pair or sum(pair) <= lengths[smallest]:
                break
            sequence.remove(smallest)
            sequence += map(pool.take, pair)
            pool.put(smallest, lengths[smallest])
            remaining -= sum(pair) - lengths[smallest]
        yield sequence


class _ChunkPool:
    """Unpacked chunks grouped by length. ``sizes`` lists available lengths in ascending order."""

    def __init__(self, lengths: Sequence[int]):
        self.sizes: list[int] = []
        self._pieces = defaultdict(list)
        for chunk_index in reversed(range(len(lengths))):
            self.put(chunk_index, lengths[chunk_index])

    def put(self, chunk_index: int, size: int) -> None:
        if not self._pieces[size]:
            insort(self.sizes, size)
        self._pieces[size].append(chunk_index)

    def take(self, size: int) -> int:
        if len(self._pieces[size]) == 1:
            del self.sizes[bisect_left(self.sizes, size)]
        return self._pieces[size].pop()

    def largest_up_to(self, capacity: int) -> int:
        """Return the largest available length that fits in ``capacity``, or 0 if none does."""
        index = bisect_right(self.sizes, capacity)
        return index and self.sizes[index - 1]

    def best_pair(self, capacity: int) -> tuple[int, ...]:
        """Return the lengths of the two chunks that best fill ``capacity``, or () if no pair fits.

        Ties go to the most balanced pair, which saves short chunks for small gaps.
        """
        best = ()
        for shorter in reversed(self.sizes[: bisect_right(self.sizes, capacity // 2)]):
            longer = self.largest_up_to(capacity - shorter)
            if shorter + longer > sum(best) and (
                longer > shorter or len(self._pieces[longer]) > 1
            ):
                best = (longer, shorter)
                if sum(best) == capacity:
                    break
        return best
