"""Paragraph-level detection of licence notices in documents.

A multinomial logistic regression on binary word n-gram features classifies each paragraph as a licence family
or as unknown. The families are trained on augmented templates, and the unknown class on hard negatives and
paragraphs sampled from the corpus. The odds of unknown are calibrated on a holdout set (Platt, 1999).
A prediction is confirmed if the paragraph overlaps enough with one of that family's templates.

The weights are fitted with MLlib. Inference is a single projection of DataFrame functions, with no shuffle.
"""

import json
import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstown.llm.documents import normalized_words
from crosstown.llm.license_templates import (
    NOTICE_PREFIXES,
    HARD_NEGATIVES,
    STOP_WORDS,
    TEMPLATES,
)
from crosstown.llm.training import bounded_sample
from crosstown.operators.frames import unique_column_name
from crosstown.scratch import store

UNKNOWN = "unknown"
VARIANTS_PER_TEMPLATE = 48
# One-in-N rates for dropping words from noisy variants and for assigning examples to the holdout set.
WORD_DROPOUT_ONE_IN = 8
HOLD_OUT_ONE_IN = 4
FINDING_SCHEMA = "struct<paragraph: int, family: string, probability: double, similarity: double, confirmed: boolean>"


@dataclass(frozen=True)
class LicenseModel:
    """Fitted licence classifier.

    Class 0 is unknown. `weights` has one row per n-gram in `grams`, and `templates` holds template bigrams by class.
    """

    families: list[str]
    grams: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    templates: list[list[list[str]]]
    # Platt scaling: the calibrated log-odds of a notice are `slope` * raw log-odds + `shift`.
    slope: float = 1.0
    shift: float = 0.0

    def features(self, words: Column) -> Column:
        """Return the distinct vocabulary indices of the n-grams in a paragraph."""
        return F.array_distinct(
            F.array_compact(
                F.transform(_ngrams(words), _build_index_lookup(self.grams))
            )
        )

    def logits(self, words: Column) -> Column:
        weights = _nested_literal(self.weights, "array<array<double>>")
        intercepts = _nested_literal(self.intercepts, "array<double>")
        return F.aggregate(
            self.features(words),
            intercepts,
            lambda acc, i: F.zip_with(acc, weights[i], _add),
        )

    def similarity(self, words: Column, family_index: Column) -> Column:
        """Return the highest fraction of a template's bigrams found in a paragraph, over a class's templates."""
        templates = _nested_literal(self.templates, "array<array<array<string>>>")[
            family_index
        ]
        return _evaluate_once(
            _bigrams(words),
            lambda bigrams: _max_template_similarity(templates, bigrams),
        )


def fit_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_paragraphs: int = 3000,
) -> LicenseModel:
    """Fit the classifier on augmented `templates` and at most `max_paragraphs` negatives sampled from `docs`."""
    families = [UNKNOWN, *templates]
    texts_by_class = _nested_literal(
        [HARD_NEGATIVES, *templates.values()], "array<array<string>>"
    )
    seeds = (
        docs.sparkSession.range(1, numPartitions=1)
        .select(F.posexplode(texts_by_class).alias("label", "texts"))
        .selectExpr(
            "label",
            f"explode(transform(texts, text -> {normalized_words('text')})) AS words",
        )
    )
    bigram_rows = (
        seeds.select("label", F.array_distinct(_bigrams(F.col("words"))))
        .filter("label > 0")
        .collect()
    )
    family_bigrams = [
        [bigrams for label, bigrams in bigram_rows if label == i]
        for i in range(len(families))
    ]
    vocab = _build_vocabulary(seeds)

    negatives = _sample_negative_paragraphs(
        docs, vocab, [bigrams for _, bigrams in bigram_rows], max_paragraphs
    )
    examples = store(
        _augment_seeds(seeds)
        .unionByName(negatives)
        .repartition(1)
        .sortWithinPartitions("draw")
    ).frame
    is_holdout = F.pmod("draw", F.lit(HOLD_OUT_ONE_IN)) == 0
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocab, inputCol="grams", outputCol="features", binary=True
    )
    train_df = vectorizer.transform(
        examples.filter(~is_holdout).withColumn("grams", _ngrams(F.col("words")))
    )
    fitted = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    ).fit(train_df)
    weights = fitted.coefficientMatrix.toArray().T.round(3).tolist()
    model = LicenseModel(
        families,
        vocab,
        weights,
        fitted.interceptVector.toArray().tolist(),
        family_bigrams,
    )
    return _calibrate(model, examples.filter(is_holdout))


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.6,
    separator: str = "\n",
) -> DataFrame:
    """Add `findings`, `licenses` (the confirmed families) and `license` (the most probable of those, or unknown).

    Each text is split into paragraphs on the regex `separator`, and every paragraph is classified.
    A prediction of at least `min_probability` is reported as a finding with its zero-based paragraph index, and is
    `confirmed` if its `similarity` to a template is at least `min_similarity`. Null and empty texts, and
    paragraphs with none of the model's n-grams, are unknown.
    """

    def classify_paragraph(words: Column, index: Column) -> Column:
        def build_finding(logits: Column) -> Column:
            family_logits = F.slice(logits, 2, len(model.families))
            family_index = F.array_position(
                family_logits, F.array_max(family_logits)
            ).cast("int")
            notice_probability = 1 / (
                1 + F.exp(-model.slope * _license_log_odds(logits) - model.shift)
            )
            probability = notice_probability * F.exp(
                F.array_max(family_logits) - _log_sum_exp(family_logits)
            )
            family_name = _nested_literal(model.families, "array<string>")[family_index]
            finding = _evaluate_once(
                model.similarity(words, family_index),
                lambda similarity: F.struct(
                    index,
                    family_name,
                    probability,
                    similarity,
                    similarity >= min_similarity,
                ),
            )
            return F.when(probability >= min_probability, finding.cast(FINDING_SCHEMA))

        return F.when(
            _contains_any_ngram(words, model.grams),
            _evaluate_once(model.logits(words), build_finding),
        )

    temp_col = unique_column_name("found", docs)
    findings = F.array_compact(
        F.transform(_tokenize_paragraphs(separator), classify_paragraph)
    )
    # Wrap the scan in a generator so that Spark does not re-evaluate it for each derived column.
    scanned_df = docs.withColumn(temp_col, F.explode(F.array(findings)))
    confirmed = F.filter(temp_col, lambda finding: finding.confirmed)
    top_finding = F.array_max(
        F.transform(
            confirmed, lambda finding: F.struct(finding.probability, finding.family)
        )
    )
    output_columns = {
        "license": F.coalesce(top_finding["family"], F.lit(UNKNOWN)),
        "licenses": F.array_sort(F.array_distinct(confirmed["family"])),
        "findings": F.col(temp_col),
    }
    return scanned_df.withColumns(output_columns).drop(temp_col)


def _tokenize_paragraphs(separator: str = "\n") -> Column:
    """Split the `text` column into paragraphs, each an array of normalized words."""
    pattern = f"string(X'{separator.encode().hex()}')"
    return F.expr(
        f"transform(split(coalesce(text, ''), {pattern}), paragraph -> {normalized_words('paragraph')})"
    )


def _bigrams(words: Column) -> Column:
    return F.array_compact(
        F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
    )


def _ngrams(words: Column) -> Column:
    return F.concat(words, _bigrams(words))


def _contains_any_ngram(words: Column, vocab: list[str]) -> Column:
    """Check whether `words` contains any n-gram in `vocab`.

    Checking unigrams is enough, because every bigram has a word that is also in the vocabulary.
    """
    return F.exists(
        words, lambda word: word.isin([ngram for ngram in vocab if " " not in ngram])
    )


def _notice_prefix_words() -> Column:
    prefixes_sql = ", ".join(f"'{prefix}'" for prefix in NOTICE_PREFIXES)
    return F.expr(
        f"transform(array({prefixes_sql}), lead_in -> {normalized_words('lead_in')})"
    )


def _build_vocabulary(seeds: DataFrame) -> list[str]:
    """Return the sorted n-grams of the prefixed seeds, excluding those made up only of stop words and numbers."""
    df = seeds.withColumn("lead_in", F.explode(_notice_prefix_words())).selectExpr(
        "concat(lead_in, words) AS words"
    )
    ngrams = (
        df.select(F.explode(_ngrams(F.col("words"))).alias("gram"))
        .agg(F.collect_set("gram"))
        .first()[0]
    )
    return sorted(
        ngram
        for ngram in ngrams
        if not all(word in STOP_WORDS or word.isdigit() for word in ngram.split())
    )


def _augment_seeds(seeds: DataFrame) -> DataFrame:
    """Generate variants of each seed by adding notice prefixes and applying word dropout to half of them."""
    variants_df = seeds.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS_PER_TEMPLATE - 1)))
    )
    variant = F.col("variant")
    row_hash = F.xxhash64("words", "variant")
    # Half of the variants get no prefix, and hard negatives never get one.
    prefix = F.when(
        F.col("label") > 0,
        F.get(_notice_prefix_words(), variant % (2 * len(NOTICE_PREFIXES))),
    )
    prefixed_words = F.concat(F.coalesce(prefix, F.array()), "words")
    skip_dropout = (variant < VARIANTS_PER_TEMPLATE // 2) | (
        F.size("words") < WORD_DROPOUT_ONE_IN
    )
    words = F.filter(
        prefixed_words,
        lambda _, i: skip_dropout
        | (F.xxhash64(row_hash, i) % WORD_DROPOUT_ONE_IN != 0),
    )
    return variants_df.select("label", words.alias("words"), row_hash.alias("draw"))


def _sample_negative_paragraphs(
    docs: DataFrame, vocab: list[str], templates: list[list[str]], limit: int
) -> DataFrame:
    texts = store(
        bounded_sample(docs.select("text"), F.col("text"), max(limit // 4, 1))
    ).frame
    paragraphs = bounded_sample(
        texts.select(F.explode(_tokenize_paragraphs()).alias("words")),
        F.col("words"),
        limit,
    )
    templates_lit = _nested_literal(templates, "array<array<string>>")
    overlap = _evaluate_once(
        _bigrams(F.col("words")),
        lambda bigrams: _max_template_similarity(templates_lit, bigrams),
    )
    negatives = paragraphs.filter(
        ~_contains_any_ngram(F.col("words"), vocab) | (overlap < 0.5)
    )
    return negatives.selectExpr("0 AS label", "words", "hash(words) AS draw")


def _calibrate(model: LicenseModel, holdout_df: DataFrame) -> LicenseModel:
    """Calibrate the model with Platt scaling. Smoothed targets keep the fit finite on perfectly separable data."""
    log_odds = _evaluate_once(model.logits(F.col("words")), _license_log_odds)
    scores = holdout_df.select(
        array_to_vector(F.array(log_odds)).alias("features"),
        F.expr("label > 0 AS is_notice"),
    )
    checkpoint = store(scores, notices="count_if(is_notice)")
    n_positive = checkpoint.measures["notices"]
    n_negative = checkpoint.rows - checkpoint.measures["notices"]
    target = f"if(is_notice, {(n_positive + 1) / (n_positive + 2)!r}D, {1 / (n_negative + 2)!r}D)"
    weighted = checkpoint.frame.selectExpr(
        "features", f"stack(2, 1D, {target}, 0D, 1 - {target}) AS (label, weight)"
    )
    calibrator = LogisticRegression(weightCol="weight", maxIter=20).fit(weighted)
    return replace(
        model, slope=float(calibrator.coefficients[0]), shift=calibrator.intercept
    )


def _license_log_odds(logits: Column) -> Column:
    """Return the uncalibrated log-odds of any licence family versus unknown."""
    return _log_sum_exp(F.slice(logits, 2, F.size(logits))) - logits[0]


def _log_sum_exp(values: Column) -> Column:
    def shifted_log_sum_exp(max_value: Column) -> Column:
        return max_value + F.log(
            F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.exp(x - max_value))
        )

    return _evaluate_once(F.array_max(values), shifted_log_sum_exp)


def _max_template_similarity(templates: Column, bigrams: Column) -> Column:
    overlaps = F.transform(
        templates,
        lambda tmpl: F.try_divide(
            F.size(F.array_intersect(bigrams, tmpl)), F.size(tmpl)
        ),
    )
    return F.coalesce(F.array_max(overlaps), F.lit(0.0))


def _build_index_lookup(terms: Sequence[str]) -> Callable[[Column], Column]:
    """Build a function that maps a term to its index in `terms`, or null if it is absent.

    Terms are bucketed by hash because a map lookup in Spark is a linear scan.
    """
    buckets: list[dict[str, int]] = [{} for _ in terms]
    for index, term in enumerate(terms):
        buckets[zlib.crc32(term.encode()) % len(terms)][term] = index
    hash_table = _nested_literal(buckets, "array<map<string, int>>")
    return lambda term: hash_table[
        (F.crc32(term.cast("binary")) % len(terms)).cast("int")
    ][term]


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal from JSON in a single call rather than one call per element."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), schema)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once."""
    return F.transform(F.array(value), func)[0]


def _add(left: Column, right: Column) -> Column:
    return left + right
