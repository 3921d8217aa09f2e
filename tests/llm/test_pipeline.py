import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from crosstown.llm.pieces import read_tokenizer
from crosstown.llm.queries import WORD_TOKENIZER
from tests.helpers import assert_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, random_words


def write_tables(data_dir, docs, labels, benchmark_items):
    def write_table(name, columns, rows):
        records = [dict(zip(columns, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            data_dir / f"{name}.parquet",
        )

    extra_columns = dict.fromkeys(
        ["lang", "score", "kept", *CONFLICTING_COLUMNS], pa.string()
    )
    write_table(
        "documents", {"doc_id": pa.int64(), "text": pa.string(), **extra_columns}, docs
    )
    write_table("labels", {"doc_id": pa.int64(), "toxic": pa.int32()}, labels)
    write_table(
        "benchmark", {"item_id": pa.int64(), "text": pa.string()}, benchmark_items
    )


def test_drops_toxic_duplicate_and_contaminated_documents(spark, tmp_path):
    # The toxic term is a made-up word.
    toxic = [(n, " ".join([*random_words(n, 50), "grobblesnark"])) for n in range(30)]
    clean = [(n, " ".join(random_words(n, 60))) for n in range(30, 120)] + [
        (120, None),
        (None, "a text with no id"),
    ]
    item = " ".join(random_words("item", 20))
    duplicates = [clean[0], (200, clean[1][1].replace(" ", "\n")), (201, "")]
    near_duplicates = [(202, f"{clean[2][1]} and more"), (203, clean[3][1].upper())]
    # Near-deduplication drops document 205; decontamination then drops the original, 204.
    contaminated = [
        (204, f"{' '.join(random_words('host', 500))} {item}"),
        (205, f"{' '.join(random_words('host', 500))} {item} too"),
    ]
    labels = [(n, int(n < 30)) for n in range(120)]
    write_tables(
        tmp_path,
        toxic + clean + duplicates + near_duplicates + contaminated,
        labels,
        [(0, item)],
    )

    result_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert result_df.columns[:4] == ["doc_id", "lang", "score", "kept"]
    tokenizer = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in clean
    ]
    assert_rows(result_df.select("doc_id", "ids"), expected)


def test_empty_tables(spark, tmp_path):
    write_tables(tmp_path, [], [], [])
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).count() == 0
