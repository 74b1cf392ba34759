"""Task-local word shingling, MinHash signatures, Bayesian candidate pruning and exact Jaccard verification."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from roomnights.llm.batches import (
    lengths_to_offsets,
    hash_strings,
    concat_ranges,
    mix_bits,
    split_words,
)

SIGNATURE_TYPE = np.dtype("<u2")
_PAIRS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A pair at the default threshold shares no band with probability 3e-6, and is even less likely to be pruned.
    Both false negative rates drop sharply as similarity increases.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_values: int = 5
    values_per_step: int = 32
    tolerance: float = 1e-7

    @property
    def signature_values(self) -> int:
        return self.bands * self.band_values

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches for a pair to remain a candidate, keyed by the number of signature values compared.

        Under a uniform prior, ``m`` matches in ``n`` values give a Beta(m + 1, n - m + 1) posterior for the
        similarity. The probability that it reaches the threshold ``t`` is P(Binomial(n + 1, t) <= m).
        """

        def compute_min_matches(n: int) -> int:
            t = self.threshold
            posteriors = accumulate(
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            return sum(posterior < self.tolerance for posterior in posteriors)

        return {
            n: compute_min_matches(n)
            for n in range(
                self.values_per_step, self.signature_values + 1, self.values_per_step
            )
        }


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. Short or empty texts are padded to one shingle."""
    words = split_words(texts)
    counts = np.diff(words.bounds)
    padded_counts = np.maximum(counts, shingle_words)
    offsets = lengths_to_offsets(padded_counts)
    padded = np.ones(offsets[-1] + shingle_words, np.uint64)
    padded[concat_ranges(offsets[:-1], counts)] = hash_strings(words.vocabulary)[
        words.codes
    ]
    hashes = np.zeros(offsets[-1], np.uint64)
    for i in range(shingle_words):
        hashes = mix_bits(hashes + padded[i : i + len(hashes)])
    sorted_hashes = [
        np.sort(hashes[start : end - shingle_words + 1])
        for start, end in pairwise(offsets)
    ]
    return [
        values[np.append(True, values[1:] != values[:-1])] for values in sorted_hashes
    ]


def compute_minhash_signatures(
    shingle_sets: list[np.ndarray], n_hashes: int
) -> np.ndarray:
    """Return one MinHash signature per set. Values are truncated to 16 bits, which can only inflate similarity."""
    values = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(np.uint32)
    starts = lengths_to_offsets([len(shingles) for shingles in shingle_sets])[:-1]
    multipliers = mix_bits(
        mix_bits(np.arange(1, n_hashes + 1, dtype=np.uint64))
    ).astype(np.uint32) | np.uint32(1)
    permuted = np.empty_like(values)
    min_hashes = [
        np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
        for factor in multipliers
    ]
    return np.column_stack(min_hashes).astype(SIGNATURE_TYPE)


def prune_candidates(
    candidates: np.ndarray, signatures: np.ndarray, band: int, config: SimilarityConfig
) -> np.ndarray:
    """Filter a square candidate mask to pairs that first collide in ``band`` and may reach the threshold."""
    by_band = signatures.reshape(len(signatures), config.bands, -1)[
        :, : band + 1
    ].astype(np.uint64)
    band_keys = np.zeros(by_band.shape[:2], np.uint64)
    for i in range(config.band_values):
        band_keys = mix_bits(band_keys + by_band[:, :, i])
    candidates = candidates & (band_keys[:, band, None] == band_keys[:, band])
    all_left, all_right = np.nonzero(candidates)
    keep_mask = np.zeros_like(candidates)
    previous_band_keys = band_keys.T[:band].copy()
    for start in range(0, len(all_left), _PAIRS_PER_BATCH):
        left = all_left[start : start + _PAIRS_PER_BATCH]
        right = all_right[start : start + _PAIRS_PER_BATCH]
        for keys in previous_band_keys:
            is_new = keys[left] != keys[right]
            left, right = left[is_new], right[is_new]
        matches = np.zeros(len(left), np.int64)
        for n_compared, min_matches in config.least_matches.items():
            signature_slice = signatures[
                :, n_compared - config.values_per_step : n_compared
            ]
            matches += np.count_nonzero(
                signature_slice[left] == signature_slice[right], axis=1
            )
            has_enough_matches = matches >= min_matches
            left = left[has_enough_matches]
            right = right[has_enough_matches]
            matches = matches[has_enough_matches]
        keep_mask[left, right] = True
    return keep_mask


def verify_candidates(
    candidates: np.ndarray, shingle_sets: list[np.ndarray], threshold: float
) -> np.ndarray:
    """Filter a square candidate mask to pairs whose exact Jaccard similarity is at least ``threshold``.

    Each set is first replaced by its symmetric difference with the shingles present in most sets. This preserves
    pairwise Hamming distances and greatly shrinks sets that are nearly identical.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, codes, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    majority_codes = np.flatnonzero(2 * counts > len(shingle_sets))
    diffs = [
        np.setxor1d(set_codes, majority_codes, assume_unique=True)
        for set_codes in np.split(codes, np.cumsum(sizes)[:-1])
    ]
    diff_sizes = np.array([len(diff) for diff in diffs])
    flat_diffs = np.concatenate(diffs)
    diff_offsets = lengths_to_offsets(diff_sizes)

    is_similar = np.zeros_like(candidates)
    in_left_diff = np.zeros(len(counts), bool)
    for left in np.flatnonzero(candidates.any(axis=1)):
        right = np.flatnonzero(candidates[left])
        in_left_diff[diffs[left]] = True
        cumulative_overlap = lengths_to_offsets(
            in_left_diff[
                flat_diffs[concat_ranges(diff_offsets[right], diff_sizes[right])]
            ]
        )
        in_left_diff[diffs[left]] = False
        distance = (
            diff_sizes[left]
            + diff_sizes[right]
            - 2 * np.diff(cumulative_overlap[lengths_to_offsets(diff_sizes[right])])
        )
        total_size = sizes[left] + sizes[right]
        is_similar[left, right] = (total_size - distance) / (
            total_size + distance
        ) >= threshold
    return is_similar
