"""Shingling, MinHash signatures, and two pairwise similarity tests.

The first is a sequential Bayesian test (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search", 2012): it compares signatures batch by batch and prunes a pair as soon as the posterior probability
that it is similar drops below a bound. The second computes the exact Jaccard index of the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import xxhash

_HASH_BATCH_SIZE = 32
_SHINGLE_CHUNK_SIZE = 256
_GRID_POINTS = 4000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SimilarityConfig:
    """Similarity threshold and false-negative budget for near-duplicate detection.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. A text's shingle set holds its distinct
    n-grams of ``shingle_words`` words, or a single shingle of all its words if it is shorter. Each shingle is stored as
    a 64-bit hash. Two texts are similar if the Jaccard index of their shingle sets is at least ``threshold``.

    A signature stores one byte for each of ``hashes`` MinHash values. ``miss_probability`` is split evenly between
    a pair at the threshold sharing no LSH band and the Bayesian test pruning a similar pair.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        miss_probability: float = 1e-5,
        hashes: int = 256,
    ) -> None:
        if not (0 < threshold <= 1 and 0 < miss_probability < 1 and shingle_words >= 1):
            raise ValueError(
                "threshold and miss_probability must lie between 0 and 1, and shingles must have a word"
            )
        if hashes < _HASH_BATCH_SIZE or hashes % _HASH_BATCH_SIZE:
            raise ValueError(
                f"hashes must be a multiple of {_HASH_BATCH_SIZE}, not {hashes}"
            )
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        self.shingle_words = shingle_words
        self.hashes = hashes
        self.band_rows = _max_band_size(threshold, hashes, miss_probability / 2)
        hash_counts = range(_HASH_BATCH_SIZE, hashes + 1, _HASH_BATCH_SIZE)
        self.least_matches = [
            _least_matches(threshold, n, miss_probability / 2 / len(hash_counts))
            for n in hash_counts
        ]
        self._multipliers = np.array(
            [xxhash.xxh32_intdigest(b"%d" % i) | 1 for i in range(hashes)], np.uint32
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of a UTF-8 encoded text."""
        words = text.lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = min(self.shingle_words, len(words))
        shingle_hashes = np.zeros(len(words) - width + 1 if words else 0, np.uint64)
        for offset in range(width):
            shingle_hashes = (
                shingle_hashes ^ word_hashes[offset : offset + len(shingle_hashes)]
            ) * _HASH_MULTIPLIER
            shingle_hashes ^= shingle_hashes >> np.uint64(32)
        shingle_hashes.sort()
        return np.delete(
            shingle_hashes, np.flatnonzero(shingle_hashes[1:] == shingle_hashes[:-1])
        )

    def sketch(self, text: bytes) -> tuple[int, bytes, bytes]:
        """Return the size, 128-bit digest and MinHash signature of a text's shingle set."""
        shingles = self.shingles(text)
        hashes_32 = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        min_hashes = np.full(self.hashes, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(hashes_32), _SHINGLE_CHUNK_SIZE):
            permuted = (
                hashes_32[start : start + _SHINGLE_CHUNK_SIZE, None] * self._multipliers
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        signature = (min_hashes * _HASH_MULTIPLIER >> np.uint64(56)).astype(np.uint8)
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles.tobytes()),
            signature.tobytes(),
        )


class SignatureTest:
    """Sequential Bayesian signature test for a block of documents, each identified by its index in the block."""

    def __init__(self, similarity: SimilarityConfig, members: Sequence[dict]) -> None:
        signatures = np.frombuffer(
            b"".join(member["signature"] for member in members), np.uint8
        )
        self._batches = signatures.reshape(len(members), -1, _HASH_BATCH_SIZE).swapaxes(
            0, 1
        )
        self._least_matches = similarity.least_matches

    def __call__(self, idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that may be similar to the document at ``idx``."""
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in zip(self._batches, self._least_matches):
            matches += (batch[candidates] == batch[idx]).sum(axis=1)
            keep_mask = matches >= min_matches
            candidates = candidates[keep_mask]
            matches = matches[keep_mask]
            if not len(candidates):
                break
        return candidates


class ExactJaccardTest:
    """Prune pairs with the Bayesian test, then verify the rest by their exact Jaccard index.

    Each shingle set is stored as a delta: its symmetric difference from the shingles shared by most of the block. Two
    sets differ exactly where their deltas do, and near duplicates have small deltas, so an inverted index over the
    deltas is fast to search.
    """

    def __init__(self, similarity: SimilarityConfig, members: Sequence[dict]) -> None:
        self._survivors = SignatureTest(similarity, members)
        self._threshold = similarity.threshold
        shingle_sets = [similarity.shingles(member["text"]) for member in members]
        shingles, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_counts=True
        )
        common = shingles[2 * doc_freqs > len(shingle_sets)]
        self._changes = [
            np.setxor1d(shingle_set, common, assume_unique=True)
            for shingle_set in shingle_sets
        ]
        self._sizes, self._change_counts = np.array(
            [*map(len, shingle_sets)]
        ), np.array([*map(len, self._changes)])
        deltas = np.concatenate(self._changes)
        order = np.argsort(deltas)
        self._index, self._owners = (
            deltas[order],
            np.repeat(np.arange(len(shingle_sets)), self._change_counts)[order],
        )

    def __call__(self, idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that are similar to the document at ``idx``."""
        candidates = self._survivors(idx, candidates)
        if not len(candidates):
            return candidates
        starts, ends = (
            np.searchsorted(self._index, self._changes[idx], side)
            for side in ("left", "right")
        )
        counts = ends - starts
        postings = np.repeat(ends - np.cumsum(counts), counts) + np.arange(counts.sum())
        delta_overlap = np.bincount(self._owners[postings], minlength=len(self._sizes))[
            candidates
        ]
        sym_diff = (
            self._change_counts[idx]
            + self._change_counts[candidates]
            - 2 * delta_overlap
        )
        intersection = (self._sizes[idx] + self._sizes[candidates] - sym_diff) // 2
        return candidates[
            self._threshold.denominator * intersection
            >= self._threshold.numerator * (intersection + sym_diff)
        ]


def _max_band_size(threshold: float, num_hashes: int, miss_probability: float) -> int:
    """Return the largest band size (fewest false positives) within ``miss_probability`` for a pair at the threshold."""
    valid_sizes = [
        rows
        for rows in range(1, num_hashes + 1)
        if (1 - threshold**rows) ** (num_hashes // rows) <= miss_probability
    ]
    if not valid_sizes:
        raise ValueError(
            f"{num_hashes} hashes cannot find a similarity of {threshold} so surely"
        )
    return max(valid_sizes)


def _least_matches(threshold: float, num_hashes: int, min_posterior: float) -> int:
    """Return the fewest matches out of ``num_hashes`` at which P(Jaccard >= threshold) is at least ``min_posterior``.

    Assumes a uniform prior on the Jaccard index. Different hashes collide on their one byte with probability 1/256.
    """
    jaccard = (np.arange(_GRID_POINTS) + 0.5) / _GRID_POINTS
    match_prob = jaccard + (1 - jaccard) / 256
    matches = np.arange(num_hashes + 1)[:, None]
    log_likelihood = matches * np.log(match_prob) + (num_hashes - matches) * np.log1p(
        -match_prob
    )
    posterior = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
    is_similar = jaccard >= threshold - 1 / _GRID_POINTS
    return int(
        np.argmax(
            posterior[:, is_similar].sum(axis=1)
            >= min_posterior * posterior.sum(axis=1)
        )
    )
