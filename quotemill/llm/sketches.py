"""Shingle sets and their b-bit MinHash sketches (Li and König, "b-Bit Minwise Hashing", 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from quotemill.llm.batches import split_words


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a bijection on 64-bit integers in which each output bit depends on all input bits."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_words`` words as 64-bit hashes, after ASCII lowercasing.

    A text with fewer words yields a single shingle containing all of them.
    """
    words = split_words(pc.ascii_lower(texts))
    encoded = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))[
        words.code
    ]
    shingles = hashes.copy()
    for offset in range(1, shingle_words):
        shingles = splitmix64(shingles)
        shingles[:-offset] += hashes[offset:] * (
            words.owner[offset:] == words.owner[:-offset]
        )
    counts = np.bincount(words.owner, minlength=len(texts))
    starts = np.cumsum(counts) - counts
    shingle_counts = np.maximum(counts - shingle_words + 1, counts > 0)
    return [
        _distinct(shingles[start : start + count])
        for start, count in zip(starts, shingle_counts)
    ]


class Sketches(NamedTuple):
    """One row per set: a 128-bit fingerprint, one LSH bucket hash per band, and the packed b-bit signature."""

    fingerprints: np.ndarray
    buckets: np.ndarray
    signatures: np.ndarray


@dataclass(frozen=True)
class MinHash:
    """MinHash with ``bands * rows`` hash functions, keeping ``bits`` bits of each minimum for similarity estimates.

    With the defaults, the LSH false negative rate is 1 in 4 million at similarity 0.85 and 1 in 17,000 at 0.8. A pair
    is pruned only if its estimate is ``margin`` standard deviations below the threshold.
    """

    bands: int = 32
    rows: int = 6
    bits: int = 2
    margin: float = 5.5

    def __post_init__(self) -> None:
        if 64 % self.bits or self.hashes * self.bits % 64:
            raise ValueError("the kept bits must fill whole 64-bit words")

    @property
    def hashes(self) -> int:
        return self.bands * self.rows

    def sketch(self, sets: list[np.ndarray]) -> Sketches:
        """Compute a sketch for each set of hashes. Rows for empty sets are placeholders and should be ignored."""
        padded_sets = [
            members if len(members) else np.zeros(1, np.uint64) for members in sets
        ]
        starts = np.cumsum([0, *map(len, padded_sets[:-1])])
        values = splitmix64(np.concatenate(padded_sets))
        fingerprints = np.stack(
            [
                np.add.reduceat(values, starts),
                np.add.reduceat(splitmix64(values), starts),
            ],
            axis=1,
        )
        # Multiplying by an odd number permutes the odd 32-bit integers.
        odd = values.astype(np.uint32) | 1
        seeds = splitmix64(np.arange(self.hashes, dtype=np.uint64))
        minima = np.stack(
            [
                np.minimum.reduceat(odd * factor, starts)
                for factor in seeds.astype(np.uint32) | 1
            ],
            axis=1,
        )
        minhashes = splitmix64(minima + seeds)
        buckets = minhashes.reshape(len(sets), self.bands, self.rows).sum(axis=2)
        low_bits = (minhashes & np.uint64(2**self.bits - 1)).reshape(
            len(sets), -1, 64 // self.bits
        )
        return Sketches(
            fingerprints,
            buckets,
            (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(axis=2),
        )

    def estimate(self, signatures: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from packed signatures, correcting for random collisions in the low bits."""
        differences = mismatch_bits = signatures ^ other
        for shift in range(1, self.bits):
            mismatch_bits = mismatch_bits | differences >> np.uint64(shift)
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        match_rate = (
            1
            - np.bitwise_count(mismatch_bits & low_bit_mask).sum(axis=-1) / self.hashes
        )
        collision_prob = 2.0**-self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def least_estimate(self, similarity: float) -> float:
        """Return the cutoff estimate below which a pair is assumed not to reach ``similarity``."""
        collision_prob = 2.0**-self.bits
        match_rate = collision_prob + (1 - collision_prob) * similarity
        return similarity - self.margin * math.sqrt(
            match_rate * (1 - match_rate) / self.hashes
        ) / (1 - collision_prob)
