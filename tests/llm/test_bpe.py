import json
import random
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crosstown.llm import bpe, queries
from crosstown.llm.pieces import PieceEncoder, read_tokenizer
from tests.helpers import assert_rows, table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)

BYTES, WORDS = map(read_tokenizer, (queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER))
FRAGMENTS = [
    *" \n\t.,'<|!aAsé1Σ\x85\xa0\N{EM SPACE}\N{COMBINING ACUTE ACCENT}",
    "  ",
    "'ll",
    "ing",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@pytest.fixture(scope="module", params=[BYTES, WORDS], ids=["bytes", "words"])
def rivals(request):
    return bpe.Codec(request.param), Tokenizer.from_str(request.param)


def assert_matches_reference(codec, reference, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    encodings = reference.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert ids.to_pylist() == [encoding.ids for encoding in encodings]
    assert codec.decode(ids).to_pylist() == reference.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXT_STRATEGY, max_size=4))
def test_codec_matches_reference_on_arbitrary_text(rivals, texts):
    assert_matches_reference(*rivals, texts)


def test_codec_matches_reference_on_edge_cases_long_words_and_vocabulary(
    rivals, monkeypatch
):
    monkeypatch.setattr(bpe, "MAX_REMEMBERED_PIECES", 100)
    monkeypatch.setattr(bpe, "MAX_REMEMBERED_PAIRS", 100)
    tokens = [
        token.removesuffix("</w>").replace("Ġ", " ")
        for token in sorted(rivals[1].get_vocab())
    ]
    assert_matches_reference(*rivals, tokens)
    assert_matches_reference(
        *rivals,
        [
            *EDGE_CASE_TEXTS,
            "".join(random_words("word", 20_000)),
            "".join(random.Random(0).sample(tokens, 9000)),
        ],
    )


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    vocabulary = {"a": 0, "b": 1}
    merges = []
    while len(merges) < 14:
        pair = rng.choices(list(vocabulary), k=2)
        if "".join(pair) not in vocabulary and len("".join(pair)) < 7:
            vocabulary["".join(pair)] = len(vocabulary)
            merges.append(pair)
    encode = bpe.BacktrackingEncoder(vocabulary, merges)
    for _ in range(200):
        tokens = rng.choices("ab", k=rng.randint(1, 20))
        while candidates := [
            (merges.index([*pair]), n)
            for n, pair in enumerate(pairwise(tokens))
            if [*pair] in merges
        ]:
            _, n = min(candidates)
            tokens[n : n + 2] = [tokens[n] + tokens[n + 1]]
        assert encode("".join(tokens)) == [vocabulary[token] for token in tokens]


def test_unrecognized_pre_tokenizer_falls_back_to_whole_texts():
    spec = json.loads(BYTES)
    spec["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(spec))
    encode = PieceEncoder(
        tokenizer,
        lambda texts: [encoding.ids for encoding in tokenizer.encode_batch(texts)],
        100,
    )
    assert (
        encode(pa.array(["Well, well."]))[0].tolist()
        == tokenizer.encode("Well, well.").ids
    )


def test_byte_level_round_trip_is_lossless(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (20, " ".join(random_words("long", 2000) * 200)),
    ]
    decoded_df = bpe.decode(
        bpe.encode(with_conflicting_columns(documents(spark, docs)), BYTES), BYTES
    )
    assert_rows(
        decoded_df,
        [(doc_id, *CONFLICTING_COLUMNS, text or "") for doc_id, text in docs],
    )
    assert bpe.round_trip(documents(spark, []), BYTES).count() == 0


def test_decode_handles_null_empty_and_invalid_ids(spark):
    encoded_df = spark.createDataFrame(
        [(None,), ([],), ([64, None, -1, 999_999, 65],), ([127],)], "ids array<int>"
    )
    assert_rows(
        bpe.decode(encoded_df.coalesce(1), BYTES), [("",), ("",), ("ab",), ("�",)]
    )


def test_rejects_unsupported_tokenizer(spark):
    spec = json.loads(BYTES)
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="byte-level BPE"):
        bpe.encode(documents(spark, []), json.dumps(spec))


def test_token_digests_query_matches_reference(spark, data_dir):
    tokenizer = Tokenizer.from_str(WORDS)
    expected = []
    for row in table(data_dir, "documents"):
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        results = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(result.encode()).hexdigest() for result in results),
            )
        )
    assert_rows(queries.token_digests(spark, data_dir), expected)
