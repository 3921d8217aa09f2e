"""A cache of token ids for short pieces of text, backed by fixed-size arrays.

A slot uses a third of the memory of a dictionary entry, and lookups are vectorized over a whole batch.
Pieces are compared byte by byte, so hash collisions cannot cause false hits.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from crosstown.llm.batches import mix64

# A key holds a piece's zero-padded bytes, with its length in the last byte.
KEY_BYTES = 24
MAX_IDS = 12
MAX_PROBES = 6


class PieceCache:
    """Open-addressing hash table with `capacity` slots. An insert that finds no free slot evicts an entry."""

    def __init__(self, capacity: int, max_token_id: int):
        self._keys = np.zeros((capacity, KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((capacity, MAX_IDS), np.min_scalar_type(max_token_id))
        self._counts = np.zeros(capacity, np.uint8)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of cache hits, their concatenated token ids, and the token count of each hit."""
        slots = self._slots(keys)
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        padded_ids = self._ids.take(slots[is_hit], axis=0)
        counts = self._counts[slots[is_hit]]
        return is_hit, padded_ids[np.arange(MAX_IDS) < counts[:, None]], counts

    def put(self, keys: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray) -> None:
        """Cache the `token_ids` between consecutive `offsets`, skipping pieces that do not fit in a slot."""
        counts = np.diff(offsets)
        cacheable_indices = np.flatnonzero(
            (keys.view(np.uint8)[:, -1] < KEY_BYTES) & (counts <= MAX_IDS)
        )
        slots, first_indices = np.unique(
            self._slots(keys[cacheable_indices]), return_index=True
        )
        insert_indices = cacheable_indices[first_indices]
        self._keys[slots], self._counts[slots] = (
            keys[insert_indices],
            counts[insert_indices],
        )
        self._ids[slots] = _gather_windows(token_ids, offsets[insert_indices], MAX_IDS)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the first matching or empty slot in each key's probe sequence, or else the last slot probed."""
        hashes = np.zeros(len(keys), np.uint64)
        for word in keys.T:
            hashes = mix64(hashes + word)
        slots = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        for _ in range(MAX_PROBES):
            hashes = mix64(hashes)
            slots[pending] = hashes % np.uint64(len(self._keys))
            stored_keys = self._keys.take(slots[pending], axis=0)
            is_collision = (stored_keys[:, -1] != 0) & (
                stored_keys != keys.take(pending, axis=0)
            ).any(axis=1)
            pending = pending[is_collision]
            hashes = hashes[is_collision]
        return slots


def piece_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build cache keys from the bytes between consecutive `offsets`. Keys of oversized pieces are never stored."""
    lengths = np.minimum(np.diff(offsets), KEY_BYTES).astype(np.uint8)
    keys = _gather_windows(data, offsets[:-1], KEY_BYTES) * (
        np.arange(KEY_BYTES, dtype=np.uint8) < lengths[:, None]
    )
    keys[:, -1] = lengths
    return keys.view(np.uint64)


def _gather_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    return sliding_window_view(np.pad(values, (0, width)), width)[starts]
