"""Backtracking byte-pair encoding (van Antwerpen and Neubeck, 2024) and offset-table decoding.

A token sequence is the correct BPE encoding if and only if every adjacent pair is compatible, meaning
that encoding just the pair's text yields the same two tokens. The encoder therefore never applies merges.
It takes the longest Aho-Corasick match at each position, tries shorter tokens while the match is
incompatible with the previous token, and backtracks if none is compatible. It never advances to the
same position twice, so it runs in linear time.
"""

import json
import math
import re
from collections.abc import Callable, Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from crosstown.llm.batches import (
    WorkerSingleton,
    binary_array,
    list_array,
    map_column,
    lengths_to_offsets,
)
from crosstown.llm.pieces import PieceEncoder, load_tokenizer

MAX_REMEMBERED_PIECES = 900_000
MAX_REMEMBERED_PAIRS = 150_000
# Byte-level vocabularies map these bytes to themselves and all others to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Code point offset added to a word's last symbol, so end-of-word tokens match only there.
_WORD_END = 0x1000


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Replace `text` with its untruncated token `ids`, empty for null text. `tokenizer` is a JSON definition string."""
    codec = _broadcast_codec(docs, tokenizer)
    return map_column(
        docs, "text", lambda texts: [codec.get().encode(texts)], "ids array<int>"
    )


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Replace `ids` with the decoded `text`, including special tokens. Null and unknown ids are skipped."""
    codec = _broadcast_codec(encoded, tokenizer)
    return map_column(
        encoded, "ids", lambda ids: [codec.get().decode(ids)], "text string"
    )


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Like `encode`, but also add the `decoded` text, as a model will see it, in the same pass."""
    codec = _broadcast_codec(docs, tokenizer)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = codec.get().encode(texts)
        return [ids, codec.get().decode(ids)]

    return map_column(docs, "text", encode_and_decode, "ids array<int>, decoded string")


class BacktrackingEncoder:
    """Encodes a single word written in the vocabulary's symbols. `suffix` marks end-of-word tokens."""

    def __init__(
        self, vocabulary: dict[str, int], merges: list[list[str]], suffix: str = ""
    ):
        self._suffix = suffix
        self._size = max(vocabulary.values()) + 1
        self._merge_ranks: dict[int, int] = {}
        self._ranks = [-1] * self._size
        self._halves: dict[int, tuple[int, int]] = {}
        self._compatible: dict[int, bool] = {}

        token_symbols = self._reachable_tokens(vocabulary, merges)
        self._lengths = [
            len(token_symbols.get(token, "")) for token in range(self._size)
        ]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, symbols in token_symbols.items():
            self._automaton.add_word(symbols, token)
        self._automaton.make_automaton()
        self._shorter = {
            token: self._longest_prefix(symbols)
            for token, symbols in token_symbols.items()
        }

    def __call__(self, word: str) -> list[int]:
        lengths = self._lengths
        pair_cache = self._compatible
        longest_match = [-1] * (len(word) + 1)
        for last_index, token in self._automaton.iter(
            self._mark_end(word) if self._suffix else word
        ):
            longest_match[last_index + 1 - lengths[token]] = token

        tokens: list[int] = []
        dead_ends = set()
        pos, token = 0, longest_match[0]
        while pos < len(word):
            if token < 0:
                if not tokens:
                    raise ValueError(f"The vocabulary cannot spell {word[:50]!r}.")
                dead_ends.add(pos)
                pos -= lengths[tokens[-1]]
                token = self._shorter[tokens.pop()]
                continue
            end = pos + lengths[token]
            is_valid = end not in dead_ends and (
                not tokens or pair_cache.get(tokens[-1] * self._size + token)
            )
            if is_valid or (is_valid is None and self._enter_pair(tokens[-1], token)):
                tokens.append(token)
                pos, token = end, longest_match[end]
            else:
                token = self._shorter[token]
        return tokens

    def _reachable_tokens(
        self, vocabulary: dict[str, int], merges: list[list[str]]
    ) -> dict[int, str]:
        """Register the merges that can apply, and return the symbols of each reachable token."""
        token_symbols = {
            token: text for text, token in vocabulary.items() if len(text) == 1
        }
        if self._suffix:
            word_endings = (text for text in vocabulary if text[1:] == self._suffix)
            token_symbols |= {
                vocabulary[text]: self._mark_end(text[0]) for text in word_endings
            }
        forward_refs = set()
        for rank, (left_text, right_text) in enumerate(merges):
            left, right, token = (
                vocabulary[left_text],
                vocabulary[right_text],
                vocabulary[left_text + right_text],
            )
            if left not in token_symbols or right not in token_symbols:
                forward_refs.update(
                    operand for operand in (left, right) if operand not in token_symbols
                )
            elif self._stay_apart(left, right):
                if token in forward_refs:
                    raise ValueError(
                        f"The token {left_text + right_text!r} is merged before it is made."
                    )
                self._merge_ranks[left * self._size + right] = self._ranks[token] = rank
                self._halves[token] = left, right
                token_symbols[token] = token_symbols[left] + token_symbols[right]
        return token_symbols

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across two tokens' boundary takes priority, by undoing their merges in reverse order."""
        rank_limit = math.inf
        while self._merge_ranks.get(left * self._size + right, math.inf) >= rank_limit:
            if self._ranks[left] > self._ranks[right]:
                rank_limit = self._ranks[left]
                left = self._halves[left][1]
            elif self._ranks[right] >= 0:
                # Equal-rank merges apply left to right, so a boundary merge wins a tie with the right token.
                rank_limit = self._ranks[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def _enter_pair(self, left: int, right: int) -> bool:
        """Compute and cache a token pair's compatibility. A precomputed table would have billions of entries."""
        if len(self._compatible) >= MAX_REMEMBERED_PAIRS:
            self._compatible.clear()
        is_compatible = self._compatible[left * self._size + right] = self._stay_apart(
            left, right
        )
        return is_compatible

    def _longest_prefix(self, symbols: str) -> int:
        prefixes = (
            self._automaton.get(symbols[:length], -1)
            for length in range(len(symbols) - 1, 0, -1)
        )
        return next((token for token in prefixes if token >= 0), -1)

    @staticmethod
    def _mark_end(word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + _WORD_END)


class Codec:
    """A byte-level BPE tokenizer. Its own normalizer and pre-tokenizer find the words."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        tokenizer = load_tokenizer(tokenizer_json)
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        encode_piece = _build_piece_encoder(spec["model"], added_tokens, tokenizer)
        self._pieces = PieceEncoder(
            tokenizer, partial(map, encode_piece), MAX_REMEMBERED_PIECES
        )

        # Without a decoder, decoding joins the raw vocabulary strings with spaces.
        self._as_bytes = spec["decoder"] is not None
        id_to_token = {
            token: text
            for text, token in (spec["model"]["vocab"] | added_tokens).items()
        }
        token_bytes = list(
            self._spell(
                [id_to_token.get(token, "") for token in range(max(id_to_token) + 1)]
            )
        )
        self._lengths = np.array([len(value) for value in token_bytes])
        self._offset_table = binary_array(
            np.frombuffer(b"".join(token_bytes), np.uint8),
            lengths_to_offsets(self._lengths),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return list_array(*self._pieces(texts))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        is_known = (
            (ids >= 0)
            & (ids < len(self._lengths))
            & (self._lengths.take(ids, mode="clip") > 0)
        )
        offsets = lengths_to_offsets(is_known)[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        separator = pa.scalar(b"" if self._as_bytes else b" ", pa.large_binary())
        joined = pc.binary_join(
            list_array(self._offset_table.take(ids[is_known]), offsets), separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _spell(self, tokens: list[str]) -> Iterator[bytes]:
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        symbol_to_byte = dict(
            zip(
                map(chr, [*_PRINTABLE_BYTES, *range(256, 512)]),
                [*_PRINTABLE_BYTES, *non_printable],
            )
        )
        for token in tokens:
            is_bytes = self._as_bytes and all(
                symbol in symbol_to_byte for symbol in token
            )
            yield bytes(map(symbol_to_byte.get, token)) if is_bytes else token.encode()


def _build_piece_encoder(
    model: dict, added_tokens: dict[str, int], tokenizer: Tokenizer
) -> Callable[[str], list[int]]:
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    encode_word = BacktrackingEncoder(
        model["vocab"], merges, model.get("end_of_word_suffix") or ""
    )
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    alternation = "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
    added_token_pattern = re.compile(f"({alternation or '(?!)'})")

    def encode_piece(piece: str) -> list[int]:
        ids = []
        for part in added_token_pattern.split(piece):
            if part in added_tokens:
                ids.append(added_tokens[part])
            elif part:
                for word, _ in pre_tokenize(normalize(part)):
                    ids += encode_word(word)
        return ids

    return encode_piece


def _broadcast_codec(df: DataFrame, tokenizer_json: str) -> WorkerSingleton[Codec]:
    """Validate and broadcast a tokenizer, failing on the driver if this encoder cannot reproduce its ids."""
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    )
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
        or (spec["decoder"] or {}).get("type") not in (None, "ByteLevel")
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers, with or without word ends, are supported."
        )
    return WorkerSingleton(df.sparkSession, Codec, tokenizer_json)
