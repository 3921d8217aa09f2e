"""Tokenizing each distinct word once.

A tokenizer never merges across the places where its pre-tokenizer splits. Texts are therefore cut at
places where a split is certain, and each distinct piece is encoded once and remembered.
"""

import os
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from crosstown.llm.batches import (
    binary_array,
    binary_buffers,
    lengths_to_offsets,
    to_python_list,
)
from crosstown.llm.piece_cache import PieceCache, piece_keys

PIECES_PER_CALL = 4096

# The first bytes of the white space characters beyond ASCII.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_LETTER, _MARK, _SOLID = 1, 2, 4
_PROBE_TEXT = (
    "It's  done,\n\nsaid (she) ; x1 2.5  l'été...\r\n\tEND\n "
    + "a".join(string.punctuation)
    + "  "
)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's JSON file, from `folder` or else the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class PieceEncoder:
    """Encodes texts through `encode`, which gives the ids of each of a list of pieces.

    It remembers up to `capacity` short pieces, at some 50 bytes each. Where every token spells its own
    bytes, new pieces are joined into longer texts for `encode`, as a call costs more than a word does.
    If a trial shows that the tokenizer does not split at the usual places, a piece is a whole text.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
        capacity: int,
    ):
        self._encode = encode
        self._cache = PieceCache(capacity, max(tokenizer.get_vocab().values()))
        self._token_bytes = _token_bytes(tokenizer)
        added = tokenizer.get_added_tokens_decoder().values()
        reserved = "".join(token.content for token in added).encode()
        self._kinds = np.zeros(256, np.uint8)
        self._kinds[0x21:] = _SOLID
        self._kinds[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added),
            ]
        ] = 0
        self._kinds[list(string.ascii_letters.encode())] |= _LETTER
        self._kinds[
            [
                byte
                for byte in f"{string.punctuation}\n".encode()
                if byte not in reserved
            ]
        ] |= _MARK

        spans_cuts = b" " in reserved or any(
            token.lstrip or token.rstrip or token.single_word for token in added
        )
        if (
            spans_cuts
            or self(pa.array([_PROBE_TEXT]))[0].tolist()
            != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            self._kinds[:] = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets that divide them. Null counts as empty."""
        data, offsets = binary_buffers(texts)
        cuts = self._cuts(data, offsets)
        pieces = binary_array(data, cuts).dictionary_encode()
        packed, ends = binary_buffers(
            self._packed_ids(pieces.dictionary).take(pieces.indices)
        )
        return packed.view("<i4"), ends[np.searchsorted(cuts, offsets)] // 4

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Between texts, between a letter and a mark, and before the last space ahead of a word."""
        kinds = self._kinds[data]
        is_cut = _is_word_start(data, kinds)
        is_cut[1:-1] |= (kinds[:-1] & _LETTER > 0) & (kinds[1:] & _MARK > 0)
        is_cut[offsets] = True
        return np.flatnonzero(is_cut)

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        """The ids of each distinct piece, as bytes."""
        keys = piece_keys(*binary_buffers(pieces))
        is_known, known_ids, known_counts = self._cache.get(keys)
        ids = [known_ids]
        counts = [known_counts]
        missing = np.flatnonzero(~is_known)
        for start in range(0, len(missing), PIECES_PER_CALL):
            places = missing[start : start + PIECES_PER_CALL]
            new_ids, bounds = self._encode_new(*binary_buffers(pieces.take(places)))
            self._cache.put(keys[places], new_ids, bounds)
            ids.append(new_ids)
            counts.append(np.diff(bounds))
        known_first = binary_array(
            np.concatenate(ids).astype("<i4"),
            4 * lengths_to_offsets(np.concatenate(counts)),
        )
        return known_first.take(
            np.where(
                is_known, np.cumsum(is_known), len(known_counts) + np.cumsum(~is_known)
            )
            - 1
        )

    def _encode_new(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `_encode_each`, but a piece that starts with a certain split shares a call with the one before it."""
        if self._token_bytes is not None:
            is_joined = _is_word_start(data, self._kinds[data])[offsets[:-1]] & (
                np.diff(offsets) > 1
            )
            is_joined[0] = False
            ids, _ = self._encode_each(
                data, np.append(offsets[:-1][~is_joined], len(data))
            )
            spelled = lengths_to_offsets(self._token_bytes[ids])
            # Bytes that are no UTF-8 come back as longer replacement characters.
            if spelled[-1] == len(data):
                return ids, np.searchsorted(spelled, offsets)
        return self._encode_each(data, offsets)

    def _encode_each(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts between consecutive `offsets` in a row, and the offsets that divide them."""
        texts = [
            text.decode(errors="replace")
            for text in to_python_list(binary_array(data, offsets))
        ]
        lists = list(self._encode(texts))
        return np.fromiter(chain.from_iterable(lists), np.int32), lengths_to_offsets(
            np.fromiter(map(len, lists), np.int64)
        )


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer that takes whole texts, on one thread since a task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _is_word_start(data: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """For each place from 0 to the length, whether the last space ahead of a word stands there."""
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = (data[:-1] == ord(" ")) & (kinds[1:] & _SOLID > 0)
    return is_start


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """How many bytes of text each id stands for, or nothing if the tokenizer may change or drop some."""
    splitter = tokenizer.pre_tokenizer
    vocabulary = tokenizer.get_vocab()
    is_verbatim = (
        tokenizer.normalizer is None
        and isinstance(splitter, ByteLevel)
        and not splitter.add_prefix_space
    )
    if not is_verbatim or not vocabulary.keys() >= set(ByteLevel.alphabet()):
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    for number, token in tokenizer.get_added_tokens_decoder().items():
        sizes[number] = len(token.content.encode())
    return sizes
