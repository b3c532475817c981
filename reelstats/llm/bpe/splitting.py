r"""Pre-tokenization: splitting texts into the words that BPE merges are applied within.

Words are the matches of the standard byte-level regex, vectorised over a whole batch:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import pre_tokenizers

from reelstats.llm.support.arrays import to_binary_array, to_byte_buffer, concat_ranges
from reelstats.llm.support.words import classify_bytes, find_run_boundaries

# Suffixes that form a single word with a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


def split_words(
    texts: pa.Array, added_tokens: Collection[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and each text's offsets into that array.

    Each occurrence of an added token is one word, and the pattern applies on either side of it.
    """
    data, offsets = to_byte_buffer(texts)
    token_starts, token_ends = _find_token_spans(data, offsets, added_tokens)
    segment_boundaries = np.concatenate([offsets, token_starts, token_ends])
    is_segment_boundary = np.zeros(len(data) + 1, bool)
    is_segment_boundary[segment_boundaries] = True

    char_classes = classify_bytes(data, _classify_character)
    is_word_start = find_run_boundaries(char_classes, segment_boundaries)
    _split_trailing_whitespace(is_word_start, data, char_classes, is_segment_boundary)
    _join_contractions(is_word_start, data, is_segment_boundary)
    is_word_start[concat_ranges(token_starts + 1, token_ends - token_starts - 1)] = (
        False
    )

    word_offsets = np.flatnonzero(is_word_start)
    return to_binary_array(data, word_offsets), word_offsets.searchsorted(offsets)


def _classify_character(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


def _find_token_spans(
    data: np.ndarray, offsets: np.ndarray, tokens: Collection[bytes]
) -> np.ndarray:
    """Return the start and end offsets of the leftmost-longest token matches in each text."""
    spans = []
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
    )
    if tokens and pattern.search(data.data):
        for start, end in pairwise(offsets):
            spans += [match.span() for match in pattern.finditer(data.data, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _split_trailing_whitespace(
    is_word_start: np.ndarray,
    data: np.ndarray,
    char_classes: np.ndarray,
    is_segment_boundary: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word, attaching an ASCII space to the word."""
    is_last_space = (
        (char_classes == _SPACE) & is_word_start[1:] & ~is_segment_boundary[1:]
    )
    is_word_start[1:] &= ~(is_last_space & (data == ord(" ")))
    is_word_start[:-1] |= is_last_space & (data < 0x80)
    multibyte_positions = np.flatnonzero(is_last_space & (data >= 0x80))
    while (is_continuation := data[multibyte_positions] < 0xC0).any():
        multibyte_positions -= is_continuation
    is_word_start[multibyte_positions] = True


def _join_contractions(
    is_word_start: np.ndarray, data: np.ndarray, is_segment_boundary: np.ndarray
) -> None:
    """Join each word-initial apostrophe with the contraction suffix that follows it, if any."""
    apostrophes = np.flatnonzero(is_word_start[:-1] & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~is_segment_boundary[positions + offset]]
            positions = positions[data[positions + offset] == letter]
        is_word_start[positions + 1] = False
        is_word_start[positions + 1 + len(suffix)] = True
