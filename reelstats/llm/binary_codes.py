"""Binary codes for normalised vectors, and multi-index hash tables for Hamming search.

Iterative quantisation (ITQ, Gong and Lazebnik 2011) rotates the centred principal components to
minimise the distance from the points to the vertices of a hypercube. The signs then give balanced
bits with low quantisation error. Multi-index hashing (Norouzi et al. 2012) indexes each code by
several bit substrings, since similar codes are likely to match exactly on at least one.
"""

import math
from dataclasses import dataclass

import numpy as np

from reelstats.llm.support.vectors import normalise_rows

CODE_BITS = 256

_ROTATION_STEPS = 25
# Shrink the mean with a prior of this many zero vectors, so the centre cannot overfit a tiny sample.
_CENTRE_PRIOR = 64
# Substring length scales with the row count so that a bucket holds about this many codes.
_TARGET_BUCKET_ROWS = 256
_MIN_SUBSTRING_BITS = 8
# Substrings are shortened if the target recall would need more tables than this.
_MAX_TABLES = 256
_CALIBRATION_PAIRS = 2048
# Added to the maximum Hamming distance among the calibration pairs.
_RADIUS_MARGIN = 4


@dataclass(frozen=True)
class Quantiser:
    """Encodes a normalised vector by its side of each hyperplane through ``centre``."""

    centre: np.ndarray
    planes: np.ndarray

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        """Return `CODE_BITS` bits for each vector."""
        return (normalise_rows(vectors) - self.centre) @ self.planes > 0


@dataclass(frozen=True)
class HammingTables:
    """Hash tables whose candidate pairs share a substring and differ in at most ``radius`` bits."""

    substrings: np.ndarray  # Bit positions used by each table.
    radius: int

    def buckets(self, bits: np.ndarray) -> np.ndarray:
        """Return a bucket key per code and table: the table index, then the substring bits."""
        buckets = np.tile(np.arange(len(self.substrings)), (len(bits), 1))
        for positions in self.substrings.T:
            buckets = buckets << 1 | bits[:, positions]
        return buckets

    def table_of(self, bucket: int) -> int:
        """Return the table index encoded in a bucket key."""
        return bucket >> self.substrings.shape[1]

    def masks(self) -> np.ndarray:
        """Return a bit mask for each substring, in `pack_codes` format."""
        mask_bits = np.zeros((len(self.substrings), CODE_BITS), bool)
        np.put_along_axis(mask_bits, self.substrings, True, axis=1)
        return pack_codes(mask_bits)


def pack_codes(bits: np.ndarray) -> np.ndarray:
    """Pack each row of bits into unsigned 64-bit integers."""
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.uint64)


def fit_quantiser(vectors: np.ndarray, rng: np.random.Generator) -> Quantiser:
    """Fit an ITQ rotation, or several from random starts if there are fewer dimensions than bits."""
    points = normalise_rows(vectors)
    centre = points.sum(axis=0) / (len(points) + _CENTRE_PRIOR)
    points = points - centre
    components = np.linalg.eigh(points.T @ points).eigenvectors[:, -CODE_BITS:]
    points = points @ components
    n_components = components.shape[1]
    planes = []
    for _ in range(math.ceil(CODE_BITS / n_components)):
        rotation = np.linalg.qr(rng.standard_normal((n_components, n_components))).Q
        for _ in range(_ROTATION_STEPS):
            # The regularisation term preserves the rotation in directions the data doesn't constrain.
            u, _, vh = np.linalg.svd(
                points.T @ np.sign(points @ rotation) + 1e-6 * rotation
            )
            rotation = u @ vh
        planes.append(components @ rotation)
    return Quantiser(centre, np.hstack(planes)[:, :CODE_BITS])


def plan_hash_tables(
    quantiser: Quantiser,
    vectors: np.ndarray,
    row_count: int,
    min_cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> HammingTables:
    """Choose the fewest tables for ``row_count`` codes that reach ``recall`` at ``min_cosine``.

    The Hamming distance of pairs at the threshold depends on the data, so it is calibrated
    empirically: ``vectors``, which should be held out from quantiser training, are rotated to
    exactly ``min_cosine``, once in random directions and once in directions the data varies in.
    """
    anchors, a, b = normalise_rows(vectors)[
        rng.integers(len(vectors), size=(3, _CALIBRATION_PAIRS))
    ]
    noise = rng.standard_normal(anchors.shape)
    rotated_sets = (
        _rotate_towards(anchors, directions, min_cosine)
        for directions in (noise, a - b + 1e-6 * noise)
    )
    bit_flips = np.stack(
        [quantiser.bits(anchors) != quantiser.bits(rotated) for rotated in rotated_sets]
    )
    radius = int(bit_flips.sum(axis=-1).max()) + _RADIUS_MARGIN

    for length in range(
        max(_MIN_SUBSTRING_BITS, (row_count // _TARGET_BUCKET_ROWS).bit_length()), 0, -1
    ):
        substrings = _sample_substrings(length, rng)
        collisions = np.stack(
            [~bit_flips[..., positions].any(axis=-1) for positions in substrings]
        )
        cumulative_recall = (
            np.logical_or.accumulate(collisions).mean(axis=-1).min(axis=-1)
        )
        if cumulative_recall[-1] >= recall:
            return HammingTables(
                substrings[: cumulative_recall.searchsorted(recall) + 1], radius
            )
    return HammingTables(np.empty((1, 0), np.int64), radius)


def _rotate_towards(
    vectors: np.ndarray, directions: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = (
        directions - vectors * np.einsum("ij,ij->i", vectors, directions)[:, None]
    )
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-300)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def _sample_substrings(length: int, rng: np.random.Generator) -> np.ndarray:
    """Split the bit positions into disjoint substrings, then permute them to generate more."""
    substrings_per_code = CODE_BITS // length
    permutations = [np.arange(CODE_BITS)]
    permutations += [
        rng.permutation(CODE_BITS) for _ in range(_MAX_TABLES // substrings_per_code)
    ]
    return np.array(permutations)[:, : substrings_per_code * length].reshape(
        -1, length
    )[:_MAX_TABLES]
