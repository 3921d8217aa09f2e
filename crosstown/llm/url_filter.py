"""URL filtering with explicit allow/block rules, falling back to gradient-boosted trees.

The model uses only lexical URL features (Ma et al., 2009), so it can classify hosts that no rule covers.
It is trained with MLlib and then compiled to a single SQL expression. Inference is a projection and a
few lookup joins, using only DataFrame and SQL functions.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstown.llm.training import bounded_sample
from crosstown.operators.frames import (
    aggregate,
    quote_identifier,
    with_columns_evaluated_once,
)
from crosstown.operators.skew import lookup_join
from crosstown.scratch import SizedCheckpoint, store, checkpoint_lookup

# Hostname tokens that indicate gambling, pharmacy, adult, advertising and spam sites.
BLOCKED_TERMS = (
    *(
        "casino",
        "bet",
        "bets",
        "poker",
        "slots",
        "pills",
        "pharma",
        "viagra",
        "adult",
        "porn",
        "xxx",
    ),
    *("ads", "adserver", "tracker", "spam", "warez"),
)
# Prior weight, in URLs, for smoothing a suffix's block rate towards the overall rate.
PRIOR_URLS = 20
EXAMPLES_PER_TASK = 25_000


def _ascii_lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _char_count(text: str, characters: str) -> str:
    return f"(length({text}) - length(translate({text}, '{characters}', '')))"


def _char_ratio(text: str, characters: str) -> str:
    return f"{_char_count(text, characters)} / greatest(length({text}), 1)"


def _entropy(text: str) -> str:
    """Build SQL for Shannon entropy in bits per character, using sorted run lengths as character counts."""
    run_ends = "filter(transform(sorted, (c, i) -> if(c <=> get(sorted, i + 1), 0, i + 1)), e -> e > 0)"
    counts = "transform(ends, (e, i) -> e - coalesce(get(ends, i - 1), 0))"
    entropy = f"aggregate({counts}, 0D, (sum, n) -> sum + n * log2(size(sorted) / n)) / greatest(size(sorted), 1)"
    entropy_from_sorted = f"transform(array({run_ends}), ends -> {entropy})[0]"
    return f"transform(array(sort_array(split({text}, ''))), sorted -> {entropy_from_sorted})[0]"


HOST = _ascii_lower("coalesce(regexp_extract(url, '://([^/?#]*)'), '')")
PATH = "coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)'), '')"
SUFFIXES = {
    "top_domain": "substring_index(substring_index(host, '.', -1), ':', 1)",
    "extension": _ascii_lower(r"regexp_extract(path, r'\.([A-Za-z0-9]{1,5})\z')"),
}
FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "query_length": "length(query)",
    "longest_label": r"array_max(transform(split(host, r'\.'), label -> length(label)))",
    "host_depth": _char_count("host", "."),
    "path_depth": _char_count("path", "/"),
    "host_hyphens": _char_count("host", "-"),
    "url_digit_ratio": _char_ratio("url", string.digits),
    "host_digit_ratio": _char_ratio("host", string.digits),
    "host_vowel_ratio": _char_ratio("host", "aeiou"),
    "url_entropy": _entropy("url"),
    "host_entropy": _entropy("host"),
    "parameters": f"if(query = '', 0, 1 + {_char_count('query', '&')})",
    "parameter_values": _char_count("query", "="),
    "escapes": _char_count("url", "%@"),
    **{
        f"{suffix}_{metric}": f"coalesce({suffix}_{metric}, 0)"
        for suffix in SUFFIXES
        for metric in ("share", "risk")
    },
}


@dataclass(frozen=True)
class UrlModel:
    """Statistics per suffix type, and a SQL expression for the log-odds of blocking given the `features` array."""

    suffixes: dict[str, SizedCheckpoint]
    log_odds: str


def label_by_terms(pages: DataFrame, terms: Sequence[str] = BLOCKED_TERMS) -> DataFrame:
    """Generate weak labels: a `url` is `blocked` if any token of its host is in `terms`."""
    host_tokens = F.split(F.expr(HOST), "[^a-z]+")
    return pages.select(
        "url", F.arrays_overlap(host_tokens, F.lit(list(terms))).alias("blocked")
    )


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = 100_000,
    trees: int = 20,
    max_depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Fit the trees on up to `max_examples` (`url`, `blocked`) rows, and compute suffix statistics on all rows.

    Rows with a null URL or label are ignored. With fewer than two classes, the model returns a constant score.
    """
    valid = labelled.filter("url IS NOT NULL AND blocked IS NOT NULL").selectExpr(
        "url", "boolean(blocked) AS blocked"
    )
    parsed = store(_parse_urls(valid), blocked="count_if(blocked)")
    n_total = parsed.rows
    n_blocked = parsed.measures["blocked"]
    suffix_stats = {
        suffix: _suffix_statistics(parsed.frame, suffix, n_total, n_blocked)
        for suffix in SUFFIXES
    }
    if n_blocked in (0, n_total):
        return UrlModel(
            suffix_stats, f"ln({n_blocked + 1} / {n_total - n_blocked + 1})"
        )

    sample = store(
        bounded_sample(parsed.frame, F.struct("url", "blocked"), max_examples)
    )
    examples = _with_features(
        sample.frame.repartition(sample.rows // EXAMPLES_PER_TASK + 1), suffix_stats
    )
    vectors = examples.select(
        array_to_vector("features").alias("features"),
        F.expr("double(blocked) AS label"),
    )
    estimator = GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=2,
        seed=seed,
    )
    model = estimator.fit(store(vectors).frame)
    # Double the tree weights because MLlib's loss is defined on half the log-odds.
    tree_exprs = (
        f"{2 * weight!r}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(model.trees, model.treeWeights)
    )
    return UrlModel(suffix_stats, " + ".join(tree_exprs))


def classify_urls(
    pages: DataFrame, rules: DataFrame, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` (allow or block) and the model's `block_score` to each row.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased. The path
    follows it up to a `?` or `#`. Both are empty if the URL is null or has no `://`.

    Each of the `rules` (`host`, `path`, `verdict`) matches its host and all subdomains by path prefix; a null
    path matches any path. Precedence is longest rule, then longest host, then block over allow. If no rule
    matches, `rule` is null and the page is blocked when its score exceeds `threshold`. Pages are not shuffled
    unless the rules table is very large.
    """
    output_exprs = {
        "host": "host",
        "path": "path",
        "rule": "rule.name",
        "verdict": f"coalesce(rule.verdict, if(block_score > {threshold!r}D, 'block', 'allow'))",
        "block_score": "block_score",
    }
    passthrough = {
        name: f"_{index}"
        for index, name in enumerate(pages.columns)
        if name.lower() not in output_exprs
    }
    aliased = pages.selectExpr(
        *(
            f"{quote_identifier(name)} AS {alias}"
            for name, alias in passthrough.items()
        ),
        "coalesce(url, '') AS url",
    )
    # The lambda forces interpreted evaluation. Codegen would put the trees in one method too large to compile.
    score = F.expr(
        f"transform(array(features), features -> 1 / (1 + exp(-({model.log_odds}))))[0]"
    )
    scored = _with_features(_parse_urls(aliased), model.suffixes).withColumn(
        "block_score", score
    )
    return _with_rule(scored, rules).selectExpr(
        *(
            f"{sql} AS {quote_identifier(name)}"
            for name, sql in (passthrough | output_exprs).items()
        )
    )


def _parse_urls(urls: DataFrame) -> DataFrame:
    parsed = with_columns_evaluated_once(
        urls, host=HOST, path=PATH, query=r"regexp_extract(url, r'^[^?#]*\?([^#]*)')"
    )
    return parsed.withColumns({name: F.expr(sql) for name, sql in SUFFIXES.items()})


def _suffix_statistics(
    labelled: DataFrame, suffix: str, n_total: int, n_blocked: int
) -> SizedCheckpoint:
    """Compute each suffix's `share` of URLs and its `risk` (smoothed block rate minus the overall rate)."""
    excess_blocked = f"count_if(blocked) - count(1) * {n_blocked / max(n_total, 1)!r}D"
    metrics = {
        f"{suffix}_share": f"count(1) / {n_total}",
        f"{suffix}_risk": f"({excess_blocked}) / (count(1) + {PRIOR_URLS})",
    }
    return checkpoint_lookup(aggregate(labelled, [suffix], **metrics))


def _with_features(
    parsed: DataFrame, suffix_stats: dict[str, SizedCheckpoint]
) -> DataFrame:
    for suffix, statistics in suffix_stats.items():
        parsed = lookup_join(parsed, statistics, [suffix], "left")
    return with_columns_evaluated_once(
        parsed,
        features=f"array({', '.join(f'double({sql})' for sql in FEATURES.values())})",
    )


def _with_rule(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the highest-precedence matching `rule`, with one lookup join per distinct domain depth in `rules`."""
    normalized = rules.filter("host IS NOT NULL AND verdict IS NOT NULL").selectExpr(
        f"{_ascii_lower('host')} AS domain", "coalesce(path, '') AS path", "verdict"
    )
    rule_struct = "struct(length(domain || path) AS size, length(domain) AS reach, verdict, path, domain || path AS name)"
    rules_by_domain = checkpoint_lookup(
        aggregate(normalized, ["domain"], entries=f"collect_set({rule_struct})"),
        depths=f"collect_set({_char_count('domain', '.')} + 1)",
    )
    parsed = parsed.withColumn(
        "rule",
        F.lit(None).cast(rules_by_domain.frame.schema["entries"].dataType.elementType),
    )
    best_match = "greatest(rule, array_max(filter(entries, entry -> startswith(path, entry.path))))"
    for depth in sorted(rules_by_domain.measures["depths"]):
        keyed = parsed.withColumn("domain", F.substring_index("host", ".", -depth))
        parsed = (
            lookup_join(keyed, rules_by_domain, ["domain"], "left")
            .withColumn("rule", F.expr(best_match))
            .drop("entries")
        )
    return parsed


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Consume the next tree or subtree from the lines of MLlib's `toDebugString` and convert it to SQL."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{float(line.removeprefix('Predict: '))!r}D"
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if(features[{feature_index}] <= {float(threshold)!r}D, {left_sql}, {_tree_to_sql(lines)})"
