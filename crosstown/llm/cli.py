"""Command-line interface for running corpus operators on Parquet tables: `python -m crosstown.llm --help`."""

import argparse
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from crosstown.llm import bpe, toxicity
from crosstown.llm.decontamination import drop_contaminated
from crosstown.llm.exact_dedup import DigestIndex
from crosstown.llm.html_extraction import extract_main_text, fit_block_labeller
from crosstown.llm.licenses import LicenseModel, fit_license_model, scan_licenses
from crosstown.llm.lstm import BiLstm
from crosstown.llm.minmax_hash import Similarity
from crosstown.llm.model_files import load_model, save_model
from crosstown.llm.near_dedup import drop_near_duplicates
from crosstown.llm.sharding import write_shards
from crosstown.llm.token_shards import write_token_shards
from crosstown.llm.url_filter import UrlModel, fit_url_model, classify_urls
from crosstown.session import build_session

# Omitted options are not forwarded, so each operator's own default applies.
ARGUMENTS = {
    "docs": {"help": "Parquet table with doc_id and text"},
    "pages": {"help": "Parquet table with url and html"},
    "labels": {"help": "Parquet table with doc_id and toxic (0 or 1)"},
    "urls": {"help": "Parquet table with url and blocked"},
    "rules": {"help": "Parquet table with host, path and verdict (allow or block)"},
    "benchmark": {"help": "Parquet table with item_id and text"},
    "encoded": {"help": "Parquet table with ids"},
    "model": {"help": "model folder, which must be new for training"},
    "index": {"help": "folder of the digest index, which is created or added to"},
    "tokenizer": {"type": Path, "help": "JSON file of a byte-level BPE tokenizer"},
    "output": {"help": "new folder for the result"},
    "--threshold": {
        "type": float,
        "help": "score or similarity, from 0 to 1, at which a row is rejected",
    },
    "--shingle-words": {"type": int, "help": "words in a shingle"},
    "--buckets": {
        "type": int,
        "help": "buckets of a new index: one for every few million texts expected",
    },
    "--end-id": {"type": int, "help": "id that follows each document"},
    "--shards": {"type": int, "required": True, "help": "number of shards"},
    "--source": {"help": "column whose mixture every shard keeps"},
    "--seed": {"type": int, "help": "seed of the shuffle"},
}


def train_extractor(spark: SparkSession, pages: str, model: str) -> None:
    """Train a model on page markup to identify main-content blocks."""
    save_model(spark, fit_block_labeller(spark.read.parquet(pages)), model)


def extract_text(spark: SparkSession, pages: str, model: str, output: str) -> None:
    """Replace each page's HTML with its extracted main text."""
    extract_main_text(
        spark.read.parquet(pages), load_model(spark, BiLstm, model)
    ).write.parquet(output)


def train_urls(spark: SparkSession, urls: str, model: str) -> None:
    """Train a classifier on labelled URLs to predict which to block."""
    save_model(spark, fit_url_model(spark.read.parquet(urls)), model)


def mark_urls(
    spark: SparkSession,
    pages: str,
    rules: str,
    model: str,
    output: str,
    **options: float
) -> None:
    """Classify each page's URL as allow or block using the rules, falling back to the model."""
    url_model = load_model(spark, UrlModel, model)
    classify_urls(
        spark.read.parquet(pages), spark.read.parquet(rules), url_model, **options
    ).write.parquet(output)


def train_licenses(spark: SparkSession, docs: str, model: str) -> None:
    """Train a classifier to distinguish license notices from each other and from ordinary paragraphs."""
    save_model(spark, fit_license_model(spark.read.parquet(docs)), model)


def mark_licenses(spark: SparkSession, docs: str, model: str, output: str) -> None:
    """Tag each document with the license families detected in it."""
    scan_licenses(
        spark.read.parquet(docs), load_model(spark, LicenseModel, model)
    ).write.parquet(output)


def train_toxicity(spark: SparkSession, docs: str, labels: str, model: str) -> None:
    """Train a toxicity classifier on labelled documents."""
    save_model(
        spark,
        toxicity.fit_toxicity(spark.read.parquet(docs), spark.read.parquet(labels)),
        model,
    )


def drop_toxic(
    spark: SparkSession, docs: str, model: str, output: str, **options: float
) -> None:
    """Drop documents that a saved model classifies as toxic."""
    toxicity_model = load_model(spark, toxicity.ToxicityModel, model)
    toxicity.drop_toxic(
        spark.read.parquet(docs), toxicity_model, **options
    ).write.parquet(output)


def drop_copies(
    spark: SparkSession, docs: str, index: str, output: str, **options: int
) -> None:
    """Deduplicate documents within this delivery and against earlier ones, and add new texts to the index."""
    DigestIndex(spark, index, **options).drop_copies(
        spark.read.parquet(docs)
    ).write.parquet(output)


def drop_near_copies(
    spark: SparkSession, docs: str, output: str, **options: float
) -> None:
    """Keep one document per near-duplicate cluster."""
    drop_near_duplicates(spark.read.parquet(docs), Similarity(**options)).write.parquet(
        output
    )


def decontaminate(
    spark: SparkSession, docs: str, benchmark: str, output: str, **options: float
) -> None:
    """Drop documents that contain a benchmark item."""
    drop_contaminated(
        spark.read.parquet(docs), spark.read.parquet(benchmark), **options
    ).write.parquet(output)


def encode(spark: SparkSession, docs: str, tokenizer: Path, output: str) -> None:
    """Replace each text with its token ids."""
    bpe.encode(
        spark.read.parquet(docs), tokenizer.read_text(encoding="utf-8")
    ).write.parquet(output)


def decode(spark: SparkSession, encoded: str, tokenizer: Path, output: str) -> None:
    """Replace each list of token ids with its decoded text."""
    bpe.decode(
        spark.read.parquet(encoded), tokenizer.read_text(encoding="utf-8")
    ).write.parquet(output)


def store_tokens(
    spark: SparkSession, docs: str, tokenizer: Path, output: str, **options: int
) -> None:
    """Write the documents' token ids as shards that can be read, counted and searched."""
    write_token_shards(
        spark.read.parquet(docs),
        output,
        tokenizer.read_text(encoding="utf-8"),
        **options
    )


def mix_shards(
    spark: SparkSession, docs: str, output: str, **options: int | str
) -> None:
    """Shuffle the documents into equal-sized shards, stratified by source."""
    write_shards(spark.read.parquet(docs), output, **options)


COMMANDS: dict[Callable[..., None], str] = {
    train_extractor: "pages model",
    extract_text: "pages model output",
    train_urls: "urls model",
    mark_urls: "pages rules model output --threshold",
    train_licenses: "docs model",
    mark_licenses: "docs model output",
    train_toxicity: "docs labels model",
    drop_toxic: "docs model output --threshold",
    drop_copies: "docs index output --buckets",
    drop_near_copies: "docs output --shingle-words --threshold",
    decontaminate: "docs benchmark output --shingle-words --threshold",
    encode: "docs tokenizer output",
    decode: "encoded tokenizer output",
    store_tokens: "docs tokenizer output --end-id",
    mix_shards: "docs output --shards --source --seed",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    options.pop("command")(
        SparkSession.getActiveSession() or build_session(), **options
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m crosstown.llm")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arguments in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name in arguments.split():
            subparser.add_argument(name, default=argparse.SUPPRESS, **ARGUMENTS[name])
    return parser
