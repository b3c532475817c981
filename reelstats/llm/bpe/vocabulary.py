"""Lookup tables for a byte-level BPE tokenizer, and an exact implementation of BPE merging."""

import heapq
import json
from array import array
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reelstats.llm.support.arrays import (
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
)

# Words up to this many bytes use vectorised merging; longer ones are merged one by one with a heap.
_SHORT_WORD_LENGTH = 64
_NO_MERGE_RULE = np.iinfo(np.uint32).max
# Unsupported tokenizer options that would change the token ids.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's tokens and merge rules, with rules ordered by rank (highest priority first)."""

    spellings: pa.Array  # Token bytes, indexed by id.
    byte_ids: np.ndarray
    pairs: pd.Index  # One key per merge rule: left id * 2^32 + right id.
    merged_ids: np.ndarray
    added_tokens: dict[bytes, int]

    def merge(self, words: pa.Array) -> pa.Array:
        """Encode each word by applying the lowest-rank, leftmost merge until none applies."""
        data, offsets = to_byte_buffer(words)
        starts, counts = offsets[:-1], np.diff(offsets)
        # Merged ids overwrite each word's byte ids in place, from its start offset.
        ids = self.byte_ids[data]
        added_indices = pc.index_in(
            words, pa.array(list(self.added_tokens), words.type)
        )
        is_regular = added_indices.is_null().to_numpy(zero_copy_only=False)
        is_long = counts > _SHORT_WORD_LENGTH
        ids[starts[~is_regular]] = np.take(
            list(self.added_tokens.values()), added_indices.drop_null()
        )
        counts[~is_regular] = 1
        self._merge_short(ids, starts, counts, np.flatnonzero(is_regular & ~is_long))
        ranks = dict(zip(self.pairs.tolist(), count())) if is_long.any() else {}
        for i in np.flatnonzero(is_regular & is_long):
            merged = self._merge_long(ids[offsets[i] : offsets[i + 1]], ranks)
            ids[starts[i] : starts[i] + len(merged)], counts[i] = merged, len(merged)
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(counts), ids[concat_ranges(starts, counts)]
        )

    def _merge_short(
        self,
        ids: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        word_indices: np.ndarray,
    ) -> None:
        """Merge in place, batching equal-length words in a matrix that loses a column per merge."""
        lengths = counts[word_indices]
        max_length = lengths.max(initial=0)
        active = word_indices[:0]
        symbols = np.empty((0, max_length), np.int64)
        for width in range(max_length, 0, -1):
            new_indices = word_indices[lengths == width]
            columns = np.arange(width)
            active = np.concatenate([active, new_indices])
            symbols = np.concatenate(
                [symbols, ids[starts[new_indices, None] + columns]]
            )
            pairs = symbols[:, :-1] << 32 | symbols[:, 1:]
            ranks = np.full(symbols.shape, _NO_MERGE_RULE, np.uint32)
            ranks[:, :-1] = self.pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(merge_pos)), merge_pos]

            done = min_rank == _NO_MERGE_RULE
            ids[starts[active[done], None] + columns], counts[active[done]] = (
                symbols[done],
                width,
            )
            active = active[~done]
            symbols = symbols[~done]
            merge_pos = merge_pos[~done]
            min_rank = min_rank[~done]
            symbols = np.where(
                columns[:-1] < merge_pos[:, None], symbols[:, :-1], symbols[:, 1:]
            )
            symbols[np.arange(len(merge_pos)), merge_pos] = self.merged_ids[min_rank]

    def _merge_long(self, ids: np.ndarray, ranks: dict[int, int]) -> list[int]:
        """Merge one word in O(n log n) as a linked list; -1 marks its ends and removed symbols."""
        symbols = array("i", [-1, *ids.tolist(), -1])
        prev_pos = array("i", range(-1, len(symbols)))
        next_pos = array("i", range(1, len(symbols) + 1))
        heap = []

        def get_rank(pos: int) -> int | None:
            return ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        def push_candidate(pos: int) -> None:
            if (rank := get_rank(pos)) is not None:
                heapq.heappush(heap, rank << 32 | pos)

        for pos in range(1, len(ids)):
            push_candidate(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if rank == get_rank(pos):
                removed_pos = next_pos[pos]
                symbols[pos], symbols[removed_pos] = self.merged_ids[rank], -1
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [symbol for symbol in symbols if symbol >= 0]


def load_vocabulary(tokenizer_file: str) -> Vocabulary:
    """Load a local ``tokenizers`` JSON file, which must describe plain byte-level BPE."""
    tokenizer = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(tokenizer):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    ids = tokenizer["model"]["vocab"]
    alphabet = _build_byte_alphabet()
    added_tokens = {
        token["content"].encode(): token["id"] for token in tokenizer["added_tokens"]
    }
    rules = [
        rule.split(" ") if isinstance(rule, str) else rule
        for rule in tokenizer["model"]["merges"]
    ]
    byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
    bytes_by_id = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in ids.items()
    }
    bytes_by_id |= {token_id: token for token, token_id in added_tokens.items()}
    return Vocabulary(
        spellings=pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]
        ),
        byte_ids=np.array([ids[char] for char in alphabet], np.int32),
        pairs=pd.Index(
            [ids[left] << 32 | ids[right] for left, right in rules], np.int64
        ),
        merged_ids=np.array([ids[left + right] for left, right in rules], np.int32),
        added_tokens=added_tokens,
    )


def _is_plain_byte_level(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    added_tokens = tokenizer["added_tokens"]
    return (
        (model["type"], pre_tokenizer.get("type"), tokenizer["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in _MODEL_OPTIONS)
        and not any(
            token[option] for token in added_tokens for option in _TOKEN_OPTIONS
        )
    )


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-Unicode table: visible bytes map to themselves, the rest to U+0100 and up."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in characters
    ]
