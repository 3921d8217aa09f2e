"""End-to-end tests for the corpus CLI commands. All texts, insults, pages and URLs are synthetic."""

import os
from dataclasses import astuple
from pathlib import Path

import numpy as np
import pytest

from crosstown.llm.cli import main
from crosstown.llm.license_templates import TEMPLATES
from crosstown.llm.lstm import BiLstm
from crosstown.llm.model_files import load_model, save_model
from crosstown.llm.queries import BYTE_TOKENIZER
from crosstown.llm.token_shards import TokenShards
from crosstown.llm.toxicity import ToxicityModel
from tests.helpers import assert_rows
from tests.llm.corpus import documents, random_words


def run_cli(*args):
    main(list(map(str, args)))


def text(seed, length=60):
    return " ".join(random_words(seed, length))


@pytest.fixture
def write(tmp_path):
    def write_table(name, df):
        df.write.parquet(f"{tmp_path}/{name}")
        return tmp_path / name

    return write_table


@pytest.fixture
def read(spark, tmp_path):
    return lambda name: spark.read.parquet(f"{tmp_path}/{name}")


def test_saved_model_round_trips_and_rejects_wrong_type_or_overwrite(spark, tmp_path):
    model = BiLstm.random(5, 3, np.random.default_rng(0))
    path = f"{tmp_path}/model"
    save_model(spark, model, path)
    for loaded, saved in zip(
        astuple(load_model(spark, BiLstm, path)), astuple(model), strict=True
    ):
        np.testing.assert_array_equal(loaded, saved, strict=True)
    with pytest.raises(ValueError, match="no complete ToxicityModel"):
        load_model(spark, ToxicityModel, path)
    with pytest.raises(FileExistsError):
        save_model(spark, model, path)


def test_cleans_incremental_crawl_with_saved_model_and_index(
    spark, tmp_path, write, read
):
    initial_path = write(
        "first",
        documents(spark, [text(n) + " grobblesnark" * (n < 30) for n in range(120)]),
    )
    labels_path = write(
        "labels", spark.range(120).selectExpr("id AS doc_id", "int(id < 30) AS toxic")
    )
    run_cli("train-toxicity", initial_path, labels_path, tmp_path / "model")
    run_cli(
        "drop-copies",
        initial_path,
        tmp_path / "index",
        tmp_path / "indexed",
        "--buckets",
        2,
    )

    rejected_texts = [
        f"{text('rude')} grobblesnark",
        text(50),
        f"{text('new')} too",
        f"{text('host')} {text('item', 20)}",
    ]
    incremental_path = write(
        "later",
        documents(spark, list(enumerate([text("new"), None, *rejected_texts], 200))),
    )
    benchmark_path = write(
        "benchmark", documents(spark, [text("item", 20)]).toDF("item_id", "text")
    )
    run_cli("drop-toxic", incremental_path, tmp_path / "model", tmp_path / "polite")
    run_cli("drop-copies", tmp_path / "polite", tmp_path / "index", tmp_path / "fresh")
    run_cli(
        "drop-near-copies",
        tmp_path / "fresh",
        tmp_path / "distinct",
        "--threshold",
        0.9,
    )
    run_cli(
        "decontaminate",
        tmp_path / "distinct",
        benchmark_path,
        tmp_path / "clean",
        "--shingle-words",
        8,
    )
    assert_rows(read("clean"), [(200, text("new")), (201, None)])


def test_classifies_urls_and_extracts_text_with_saved_models(
    spark, tmp_path, write, read
):
    labelled_urls = [
        (f"https://a.example.com/{'7' * 40 if n % 2 else 'news'}/{n}", bool(n % 2))
        for n in range(40)
    ]
    run_cli(
        "train-urls",
        write("urls", spark.createDataFrame(labelled_urls, ["url", "blocked"])),
        tmp_path / "trees",
    )
    urls = [
        f"https://a.example.com/{'7' * 40}/99",
        "https://a.example.com/news/98",
        "https://example.net/news/1",
    ]
    html = "<nav><a href='/'>Home</a></nav><article><p>{}</p></article><footer>Imprint</footer>"
    rows = [(url, html.format(text(url))) for url in urls]
    pages_path = write("pages", spark.createDataFrame(rows, ["url", "html"]))
    rules_path = write(
        "rules",
        spark.createDataFrame([("net", "/", "block")], ["host", "path", "verdict"]),
    )
    run_cli(
        "mark-urls", pages_path, rules_path, tmp_path / "trees", tmp_path / "marked"
    )
    run_cli("train-extractor", pages_path, tmp_path / "labeller")
    run_cli(
        "extract-text", tmp_path / "marked", tmp_path / "labeller", tmp_path / "texts"
    )
    assert_rows(
        read("texts").select("text", "verdict"),
        list(zip(map(text, urls), ["block", "allow", "block"])),
    )


def test_detects_licenses_with_saved_model(spark, tmp_path, write, read):
    family, notices = next(iter(TEMPLATES.items()))
    docs_path = write("docs", documents(spark, [f"{text(0)}\n{notices[0]}", text(1)]))
    run_cli("train-licenses", docs_path, tmp_path / "model")
    run_cli("mark-licenses", docs_path, tmp_path / "model", tmp_path / "marked")
    assert_rows(
        read("marked").select("doc_id", "license"), [(0, family), (1, "unknown")]
    )


def test_tokenization_and_sharding_commands(spark, tmp_path, write, read):
    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    texts = [text(n) for n in range(6)]
    docs_path = write(
        "docs", documents(spark, texts).selectExpr("*", "doc_id % 2 AS site")
    )
    run_cli("encode", docs_path, tokenizer_path, tmp_path / "ids")
    run_cli("decode", tmp_path / "ids", tokenizer_path, tmp_path / "decoded")
    assert_rows(read("decoded").select("doc_id", "text"), list(enumerate(texts)))
    run_cli(
        "store-tokens",
        docs_path,
        tokenizer_path,
        tmp_path / "tokens",
        "--end-id",
        50256,
    )
    assert_rows(TokenShards(spark, f"{tmp_path}/tokens").count([50256]), [(50256, 6)])
    run_cli(
        "mix-shards", docs_path, tmp_path / "shards", "--shards", 3, "--source", "site"
    )
    assert_rows(
        read("shards").select("shard", "site"),
        [(shard, site) for shard in range(3) for site in range(2)],
    )
