"""Shingle sets and their parity sketches.

A sketch is an array of cells, and each shingle is XORed into the cell selected by its hash. Shared
shingles cancel out, so the number of cells in which two sketches differ is a lower bound on the
symmetric difference of their sets. One-bit cells give a compact filter. With 64-bit cells, called
blocks here, equal cells almost certainly contain the same shingles and can be used as join keys.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd constants with well-mixed bits.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

# Extra blocks allow a set to exclude its most frequent blocks from the join.
_BLOCKS_PER_DIFFERENCE = 1.5
_EXTRA_BLOCKS = 64
_FILTER_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in `words` and the Jaccard `threshold` at which two texts match.

    Set sizes are bucketed into power-of-two bands, and a pair is matched in its smaller set's band.
    """

    words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]"
            )
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )

    def shingles(self, raw: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. A text shorter than `words` is one shingle."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, raw.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = (
                hashes * _HASH_INCREMENT + word_hashes[offset : offset + len(hashes)]
            )
        hashes = np.sort((hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER)
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def max_difference(self, combined_size: int | np.ndarray) -> int | np.ndarray:
        """Return the largest symmetric difference at which two sets of this combined size match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return combined_size * (denominator - numerator) // (denominator + numerator)

    def bands(self, size: int) -> dict[int, int]:
        """Map each band in which a set could have a match to the maximum difference allowed there."""
        numerator, denominator = self.threshold.as_integer_ratio()
        own_band = size.bit_length()
        min_band = (-(-size * numerator // denominator)).bit_length()
        max_sizes = {band: 2**band - 1 for band in range(min_band, own_band)}
        max_sizes[own_band] = size * denominator // numerator
        return {
            band: self.max_difference(size + other_size)
            for band, other_size in max_sizes.items()
            if size
        }

    def block_keys(self, shingles: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (band, maximum difference, block join keys) for each of a set's bands.

        By the pigeonhole principle, a matching set shares at least one of any `max_diff + 1` blocks.
        Empty blocks are common to very many sets, so they are only used to pad up to that count.
        """
        for band, max_diff in self.bands(len(shingles)).items():
            band_max_diff = self.bands(2**band - 1)[band]
            num_blocks = int(band_max_diff * _BLOCKS_PER_DIFFERENCE) + _EXTRA_BLOCKS
            blocks = _build_parity_sketch(shingles, shingles, num_blocks)
            indices = np.flatnonzero(blocks)
            if len(indices) <= max_diff:
                indices = np.append(
                    indices, np.flatnonzero(blocks == 0)[: max_diff + 1 - len(indices)]
                )
            block_ids = (indices + (band << 40)).astype(np.uint64)
            yield band, max_diff, (blocks[indices] + block_ids * _HASH_INCREMENT).view(
                np.int64
            )

    def merge_labels(
        self, labels: np.ndarray, sets: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return the minimum label in each set's connected component, where matches are edges.

        Sets that share a label are already connected and are not compared. Other pairs are compared
        exactly only if their bit sketches are close enough for a match to be possible.
        """
        labels = labels.copy()
        sizes = np.array([len(shingles) for shingles in sets])
        width = int(sizes.mean()) * _FILTER_BITS_PER_SHINGLE // 64 + 1
        sketches = np.stack([build_bit_sketch(shingles, width) for shingles in sets])
        for i, shingles in enumerate(sets):
            others = i + np.flatnonzero(labels[i:] != labels[i])
            max_diffs = self.max_difference(sizes[others] + len(shingles))
            hamming_distances = np.bitwise_count(sketches[others] ^ sketches[i]).sum(
                axis=1
            )
            is_candidate = (
                np.maximum(hamming_distances, np.abs(sizes[others] - len(shingles)))
                <= max_diffs
            )
            for j, max_diff in zip(others[is_candidate], max_diffs[is_candidate]):
                if (
                    labels[j] != labels[i]
                    and _symmetric_difference_size(shingles, sets[j]) <= max_diff
                ):
                    low, high = sorted(labels[[i, j]].tolist())
                    labels[labels == high] = low
        return labels


def build_bit_sketch(shingles: np.ndarray, width: int) -> np.ndarray:
    """Build a sketch of `width` 64-bit words in which each shingle flips one bit."""
    return _build_parity_sketch(shingles, np.uint64(1) << (shingles & 63), width)


def _build_parity_sketch(
    shingles: np.ndarray, xor_masks: np.ndarray, width: int
) -> np.ndarray:
    cells = np.zeros(width, np.uint64)
    np.bitwise_xor.at(
        cells, (((shingles >> 32) * width) >> 32).view(np.int64), xor_masks
    )
    return cells


def _symmetric_difference_size(left: np.ndarray, right: np.ndarray) -> int:
    intersection_size = np.count_nonzero(
        left.take(left.searchsorted(right), mode="clip") == right
    )
    return len(left) + len(right) - 2 * intersection_size
