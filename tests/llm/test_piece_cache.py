import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from crosstown.llm.batches import binary_buffers, lengths_to_offsets
from crosstown.llm.piece_cache import KEY_BYTES, MAX_IDS, PieceCache, piece_keys

# Pieces that differ only in trailing null bytes, or only in bytes beyond the cache key length.
SIMILAR_PIECES = [
    b"a",
    b"a\0",
    b"\0",
    *(
        b"x" * length + suffix
        for length in range(21, 26)
        for suffix in (b"", b"\0", b"y")
    ),
]


def ids_of(piece):
    return [
        70_000 + sum(piece) + len(piece) + n for n in range(sum(piece) % (MAX_IDS + 3))
    ]


def make_cache_keys(pieces):
    return piece_keys(*binary_buffers(pa.array(pieces, pa.binary())))


def put(cache, pieces):
    id_lists = list(map(ids_of, pieces))
    cache.put(
        make_cache_keys(pieces),
        np.array(sum(id_lists, []), np.int32),
        lengths_to_offsets(list(map(len, id_lists))),
    )


@settings(deadline=None)
@given(
    st.integers(1, 40),
    st.lists(
        st.lists(st.sampled_from(SIMILAR_PIECES) | st.binary(min_size=1), unique=True)
    ),
)
def test_cache_hits_are_correct_at_any_load_factor(capacity, batches):
    cache = PieceCache(capacity, 2**20)
    for pieces in batches * 2:
        hit_mask, ids, counts = cache.get(make_cache_keys(pieces))
        expected = [ids_of(piece) for piece, is_hit in zip(pieces, hit_mask) if is_hit]
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )
        put(cache, pieces)


def test_oversized_entries_are_not_cached():
    pieces = [
        b"\0" * (KEY_BYTES - 1),
        b"\0" * KEY_BYTES,
        bytes([MAX_IDS]),
        bytes([MAX_IDS + 1]),
    ]
    cache = PieceCache(1000, 2**20)
    put(cache, pieces)
    assert cache.get(make_cache_keys(pieces))[0].tolist() == [True, False, True, False]
