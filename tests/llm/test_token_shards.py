import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crosstown.llm import batches, queries
from crosstown.llm.pieces import PieceEncoder, read_tokenizer
from crosstown.llm.token_shards import TokenShards, write_token_shards
from crosstown.llm.wavelet import WaveletMatrix
from tests.helpers import assert_rows, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)

DEFINITION = read_tokenizer(queries.BYTE_TOKENIZER)


def get_document_offsets(docs):
    """Return (doc_id, start offset, token IDs) for each document, sorted by doc_id with nulls first."""
    docs = sorted(docs, key=lambda doc: (doc[0] is not None, doc[0]))
    encodings = Tokenizer.from_str(DEFINITION).encode_batch(
        [text or "" for _, text in docs], add_special_tokens=False
    )
    id_lists = [[*encoding.ids, 0] for encoding in encodings]
    return list(
        zip(
            (doc_id for doc_id, _ in docs),
            accumulate(map(len, id_lists), initial=0),
            id_lists,
        )
    )


@settings(deadline=None, max_examples=60)
@given(
    st.sampled_from([0, 1, 64, 511, 512, 513, 3000]),
    st.sampled_from([1, 2, 256, 50_257, 2**20]),
    st.integers(0),
)
def test_wavelet_matrix_access_rank_and_select(length, alphabet_size, seed):
    values = np.random.default_rng(seed).zipf(1.2, length) % alphabet_size
    matrix = WaveletMatrix.from_bytes(length, *WaveletMatrix.of(values).to_bytes())
    assert (
        matrix.values().tolist()
        == matrix.access(np.arange(length)).tolist()
        == values.tolist()
    )
    for value in {-1, 0, 1, 2**21, *values[:3].tolist()}:
        assert matrix.rank(value, length // 2) == np.sum(values[: length // 2] == value)
        assert (
            matrix.select(value, np.arange(matrix.rank(value))).tolist()
            == np.flatnonzero(values == value).tolist()
        )


@pytest.mark.parametrize("stray", [b"", b"\xff", b"\xf0\x9f\x98"])
def test_batching_pieces_into_one_call_preserves_token_ids(stray):
    tokenizer = Tokenizer.from_str(DEFINITION)
    batch_sizes = []

    def encode(texts):
        batch_sizes.append(len(texts))
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]

    encoder = PieceEncoder(tokenizer, encode, 100)
    encoder(pa.array([" ".join(random_words("joined", 500))]))
    assert batch_sizes[-1] == 1

    # The `stray` bytes simulate invalid UTF-8.
    fragments = [
        *map(str.encode, [*"   \n\t'.<sa7é漢\xa0", "'ll", "the", "<|endoftext|>"]),
        stray,
    ]
    rng = random.Random(0)
    for _ in range(200):
        texts = [
            b"".join(rng.choices(fragments, k=rng.choice([0, 1, 2, 12])))
            for _ in range(20)
        ]
        ids, offsets = encoder(pa.array(texts))
        expected = encode([text.decode(errors="replace") for text in texts])
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_writes_and_queries_edge_case_rows_across_many_shards(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(batches, "SLICE_BYTES", 500)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" the ".join(random_words(n, 30)) for n in range(60)),
        " ".join(random_words("long", 30_000)),
    ]
    docs = [
        *zip(range(100, -200, -3), texts),
        (None, "no id"),
        (2**62, "twice"),
        (2**62, "twice"),
    ]
    path = tmp_path / "shards"
    write_token_shards(
        with_conflicting_columns(documents(spark, docs)),
        str(path),
        DEFINITION,
        shard_tokens=300,
    )
    files = list(path.glob("*.parquet"))
    assert len(files) > 16
    assert all(pq.read_metadata(file).num_rows == 1 for file in files)

    shards = TokenShards(spark, str(path))
    expected = get_document_offsets(docs)
    assert_rows(
        shards.documents(),
        [(doc_id, start, len(ids), ids) for doc_id, start, ids in expected],
    )
    corpus = [token for *_, ids in expected for token in ids]
    the_token_id = 262
    assert_rows(
        shards.count([0, the_token_id, 99_999]),
        [(0, corpus.count(0)), (the_token_id, corpus.count(the_token_id)), (99_999, 0)],
    )
    assert_rows(
        shards.tokens_between(len(corpus) - 9000, len(corpus) + 5),
        list(enumerate(corpus))[-9000:],
    )
    occurrences = [
        (start + n, doc_id, n)
        for doc_id, start, ids in expected
        for n, token in enumerate(ids)
        if token == the_token_id
    ]
    assert_rows(shards.occurrences(the_token_id), occurrences)


def test_writes_empty_table_and_rejects_existing_path(spark, tmp_path):
    path = str(tmp_path / "shards")
    write_token_shards(documents(spark, []), path, DEFINITION)
    assert TokenShards(spark, path).documents().count() == 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_shards(documents(spark, []), path, DEFINITION)


def test_stored_tokens_query_matches_reference(spark, data_dir):
    encoded_docs = get_document_offsets(
        [(row["doc_id"], row["text"]) for row in table(data_dir, "documents")]
    )
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in encoded_docs
    ]
    assert_rows(queries.stored_tokens(spark, data_dir), expected)
