"""Sets of word shingles and their min-max hash signatures (Ji et al., 2013), computed inside tasks.

Under a random permutation two sets have the same minimum with a probability that is their Jaccard
similarity, and so it is with the maximum. Keeping both gives two unbiased values for one evaluation,
and as they are negatively correlated, their mean varies less than that of two minima.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from crosstown.llm.batches import (
    list_array,
    mix64,
    lengths_to_offsets,
    iter_slices,
    split_words,
)

# Shingles that are permuted at once, so that the work stays in the processor's cache.
SHINGLES_PER_BATCH = 2048
PARITY_WORDS = 16


@dataclass(frozen=True)
class Similarity:
    """When two texts are near-duplicates, and how their signatures are banded.

    Words are what stands between ASCII white space, with A-Z in lower case. A text's set is its distinct
    runs of `shingle_words` words; a shorter text is one shingle, and one without words has none.
    Sets are linked from a Jaccard similarity of `threshold` on. There are as many bands as it takes
    for a pair right at the threshold to share none with a probability of only `miss_rate`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations_per_band: int = 3
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold in whole numbers, so that a pair right at it is not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def bands(self) -> int:
        differs = 1 - self.threshold ** (2 * self.permutations_per_band)
        return math.ceil(math.log(self.miss_rate) / math.log(differs)) if differs else 1

    def hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """For each text, the distinct 64-bit hashes of its shingles in ascending order."""
        for rows in iter_slices(texts):
            words = split_words(pc.ascii_lower(texts[rows]))
            spelled = words.distinct.cast(pa.large_binary()).to_pylist()
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, spelled), np.uint64)[
                words.codes
            ]
            runs = [hashes]
            for width in range(1, self.shingle_words):
                runs.append(mix64(runs[-1][:-1]) + hashes[width:])
            for start, end in pairwise(words.offsets.tolist()):
                width = max(1, min(end - start, self.shingle_words))
                shingles = np.sort(runs[width - 1][start : end - width + 1])
                yield np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )

    def signatures(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The size of each text's set, and its (minimum, maximum) under each permutation."""
        permutations = self.bands * self.permutations_per_band
        # Multiplying by an odd number permutes the 32-bit numbers, and the shingles are scrambled already.
        factors = (
            np.random.default_rng(self.seed).integers(
                2**32, size=(permutations, 1), dtype=np.uint32
            )
            | 1
        )
        sizes = np.zeros(len(texts), np.int64)
        lowest = np.full((len(texts), permutations), 2**32 - 1, np.uint32)
        highest = np.zeros_like(lowest)
        for row, shingles in enumerate(self.hashed_sets(texts)):
            sizes[row] = len(shingles)
            for start in range(0, len(shingles), SHINGLES_PER_BATCH):
                permuted = factors * (
                    shingles[start : start + SHINGLES_PER_BATCH] >> 32
                ).astype(np.uint32)
                np.minimum(lowest[row], permuted.min(axis=1), out=lowest[row])
                np.maximum(highest[row], permuted.max(axis=1), out=highest[row])
        return sizes, np.stack([lowest, highest], axis=2)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Per text, the `size` of its set and its `buckets`: a hash of each band of the signature."""
        sizes, signatures = self.signatures(texts)
        values = signatures.reshape(
            len(texts), self.bands, 2 * self.permutations_per_band
        )
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for place in range(values.shape[2]):
            buckets = mix64(buckets + values[:, :, place])
        lists = list_array(
            buckets.view(np.int64).ravel(), np.arange(len(texts) + 1) * self.bands
        )
        return pa.StructArray.from_arrays([pa.array(sizes), lists], ["size", "buckets"])

    def spell_out(self, texts: pa.Array) -> list[pa.Array]:
        """Per text, its hashed shingles, and a bitmap with the parity of the shingles that fall on each bit.

        Two bitmaps never differ in more bits than the sets do in shingles (Sandes et al., 2017).
        """
        sets = list(self.hashed_sets(texts))
        bits = 64 * PARITY_WORDS
        parities = [
            np.packbits(
                np.bincount((shingles % bits).view(np.int64), minlength=bits) & 1
            )
            for shingles in sets
        ]
        return [
            list_array(
                np.concatenate(sets).view(np.int64),
                lengths_to_offsets([len(shingles) for shingles in sets]),
            ),
            list_array(
                np.concatenate(parities).view(np.int64),
                np.arange(len(sets) + 1) * PARITY_WORDS,
            ),
        ]

    def are_linked(self, pairs: pa.StructArray) -> pa.Array:
        """Whether pairs of UTF-8 texts reach the threshold, from the shingles themselves and no hashes."""
        ratio = self.ratio

        def is_linked(first: set, second: set) -> bool:
            shared = len(first & second)
            return shared > 0 and shared >= ratio * (len(first) + len(second) - shared)

        left, right = (map(self._exact_set, texts) for texts in pairs.flatten())
        return pa.array(list(map(is_linked, left, right)), pa.bool_())

    def _exact_set(self, text: pa.BinaryScalar) -> set[tuple[bytes, ...]]:
        words = (text.as_py() or b"").lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )
