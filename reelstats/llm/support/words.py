"""Vectorised word tokenisation and hashing over UTF-8 byte buffers."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from reelstats.llm.support.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
# Masks that keep the lowest 0 to 8 bytes of a uint64.
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """The byte range and source row index of each word."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def classify_bytes(data: np.ndarray, classify_char: Callable[[str], int]) -> np.ndarray:
    """Map valid UTF-8 bytes to character classes, classifying each distinct character once."""
    ascii_table = bytes(classify_char(chr(code)) for code in range(128)) + bytes(128)
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    codes = np.frombuffer(data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4")
    unique_codes = np.unique(codes)
    code_classes = np.array(
        [classify_char(chr(code)) for code in unique_codes], np.uint8
    )
    classes[non_ascii] = code_classes[unique_codes.searchsorted(codes)][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return classes


def find_run_boundaries(classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask marking text starts, character class changes and the end of the buffer."""
    is_boundary = np.empty(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    return is_boundary


def find_words(classes: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Split each text into runs of one character class, treating class 0 as a delimiter."""
    boundaries = np.flatnonzero(find_run_boundaries(classes, offsets))
    runs = np.flatnonzero(classes[boundaries[:-1]])
    starts = boundaries[runs]
    return WordSpans(
        starts,
        boundaries[runs + 1],
        offsets_to_segment_ids(starts.searchsorted(offsets)),
    )


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each full byte range, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_lanes(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        lanes = uint64_windows[offsets] & _BYTE_MASKS[np.minimum(bytes_left, 8)]
        return mix_bits(lanes + bytes_left.view(np.uint64) * _HASH_MULTIPLIERS[1])

    hashes = hash_lanes(starts, ends - starts)
    long_words = np.flatnonzero(ends - starts > 8)
    extra_lanes = (ends[long_words] - starts[long_words] - 1) // 8
    lane_offsets = np.repeat(starts[long_words], extra_lanes) + 8 * concat_ranges(
        np.ones_like(extra_lanes), extra_lanes
    )
    tail_hashes = hash_lanes(
        lane_offsets, np.repeat(ends[long_words], extra_lanes) - lane_offsets
    )
    hashes[long_words] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(extra_lanes)[:-1]
    )
    return hashes


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values."""
    values = (values ^ values >> 30) * _HASH_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _HASH_MULTIPLIERS[1]
    return values ^ values >> 31
