"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): a self-indexed integer sequence.

Values are stored as one bit plane per bit, most significant first. Between planes, the values are
stably partitioned with zeros before ones. Using rank and select on the planes, access, rank and
select queries take one step per plane without decoding the rest of the sequence.
"""

from dataclasses import dataclass

import numpy as np

# One 32-bit count per eight 64-bit words gives a space overhead of 1/16.
WORDS_PER_BLOCK = 8
BLOCK_BITS = 64 * WORDS_PER_BLOCK


@dataclass(frozen=True)
class BitPlane:
    """A bit vector packed into `blocks` of words, with rank and select support.

    `ones` holds the number of set bits before each block. The last block is never full.
    """

    blocks: np.ndarray
    ones: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        packed = np.zeros((len(bits) // BLOCK_BITS + 1) * BLOCK_BITS // 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        blocks = packed.view("<u8").reshape(-1, WORDS_PER_BLOCK)
        counts = np.bitwise_count(blocks).sum(axis=1)
        return cls(blocks, (np.cumsum(counts) - counts).astype("<u4"))

    def unpack(self, length: int) -> np.ndarray:
        return np.unpackbits(
            self.blocks.view(np.uint8), count=length, bitorder="little"
        ).view(bool)

    def bits(self, positions: np.ndarray) -> np.ndarray:
        return self.blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, offset = np.divmod(positions, BLOCK_BITS)
        prefix_lengths = np.clip(
            offset[:, None] - 64 * np.arange(WORDS_PER_BLOCK), 0, 64
        ).astype(np.uint64)
        words = np.where(
            prefix_lengths > 0, self.blocks[block] << (64 - prefix_lengths) % 64, 0
        )
        return self.ones[block] + np.bitwise_count(words).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of `bit` with the given zero-based `ranks`."""
        block_ranks = (
            self.ones if bit else BLOCK_BITS * np.arange(len(self.ones)) - self.ones
        )
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        matches = (
            np.unpackbits(self.blocks[block].view(np.uint8), axis=1, bitorder="little")
            == bit
        )
        exceeds_rank = (
            np.cumsum(matches, axis=1, dtype=np.int16)
            > (ranks - block_ranks[block])[:, None]
        )
        return block * BLOCK_BITS + exceeds_rank.argmax(axis=1)


class WaveletMatrix:
    """An indexed sequence of fewer than 2**32 non-negative integers."""

    def __init__(self, length: int, planes: list[BitPlane]):
        self.length = length
        self._planes = planes
        self._zeros = [
            length - int(plane.rank(np.array([length]))[0]) for plane in planes
        ]

    @classmethod
    def of(cls, values: np.ndarray) -> "WaveletMatrix":
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        for shift in reversed(range(max_value.bit_length())):
            bits = values & (1 << shift) > 0
            planes.append(BitPlane.of(bits))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        return cls(len(values), planes)

    @classmethod
    def from_bytes(cls, length: int, planes: bytes, ranks: bytes) -> "WaveletMatrix":
        ones = np.frombuffer(ranks, "<u4").reshape(-1, length // BLOCK_BITS + 1)
        blocks = np.frombuffer(planes, "<u8").reshape(*ones.shape, WORDS_PER_BLOCK)
        return cls(length, list(map(BitPlane, blocks, ones)))

    def to_bytes(self) -> tuple[bytes, bytes]:
        """Serialize the bit planes and the per-block counts used by rank and select."""
        return b"".join(plane.blocks for plane in self._planes), b"".join(
            plane.ones for plane in self._planes
        )

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting the partitions, starting from the last plane."""
        dtype = np.min_scalar_type(2 ** len(self._planes) - 1)
        values = np.zeros(self.length, dtype)
        for shift, (plane, zeros) in enumerate(
            zip(self._planes[::-1], self._zeros[::-1])
        ):
            bits = plane.unpack(self.length)
            merged = np.empty_like(values)
            merged[np.flatnonzero(~bits)] = values[:zeros]
            merged[np.flatnonzero(bits)] = values[zeros:] | (1 << shift)
            values = merged
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane, zeros in zip(self._planes, self._zeros):
            bits = plane.bits(positions)
            ones = plane.rank(positions)
            values = values << 1 | bits
            positions = np.where(bits, zeros + ones, positions - ones)
        return values

    def rank(self, value: int, end: int | None = None) -> int:
        """Count the occurrences of `value` before position `end`, or in the whole sequence if `end` is None."""
        return len(self._descend(value, self.length if end is None else end))

    def select(self, value: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of `value` with the given zero-based `ranks`."""
        positions = self._descend(value, 0).start + ranks
        for shift, (plane, zeros) in enumerate(
            zip(self._planes[::-1], self._zeros[::-1])
        ):
            bit = value >> shift & 1
            positions = plane.select(bit, positions - bit * zeros)
        return positions

    def _descend(self, value: int, end: int) -> range:
        """Map the occurrences of `value` before `end` to their contiguous range after the last partition."""
        if not 0 <= value < 2 ** len(self._planes):
            return range(0)
        bounds = np.array([0, end])
        for shift, plane, zeros in zip(
            reversed(range(len(self._planes))), self._planes, self._zeros
        ):
            ones = plane.rank(bounds)
            bounds = zeros + ones if value >> shift & 1 else bounds - ones
        return range(*bounds.tolist())
