import math
import random
import re
from collections import Counter

import pytest

from crosstown.llm import queries, url_filter
from crosstown.llm.url_filter import fit_url_model, classify_urls
from tests.helpers import physical_plan, rows, table
from tests.llm.corpus import CONFLICTING_COLUMNS, random_words, with_conflicting_columns

RULES_SCHEMA = "host string, path string, verdict string"
CASES = {
    "http://A.Example.NET/en/x?q=/de/#f": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://a.net?/x": ("a.net", "", None, "allow"),
    "http://planet/": ("planet", "/", None, "allow"),
    "http://a.net:80/": ("a.net:80", "/", None, "allow"),
    "https://www.example.com/de/1": (
        "www.example.com",
        "/de/1",
        "example.com/de/",
        "block",
    ),
    "https://example.com/de": ("example.com", "/de", None, "allow"),
    "x://É.ORG/fr/\n://b.net/": ("É.org", "/fr/\n://b.net/", "org/fr/", "allow"),
    "example.net/en/": ("", "", None, "allow"),
    ":///p": ("", "/p", None, "allow"),
    "http://a.net/" + "x" * 200_000: ("a.net", "/" + "x" * 200_000, "net/", "block"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def made_up_url(seed):
    """Return a synthetic (url, blocked) pair. Blocked URLs follow one of four patterns."""
    rng, (domain, page) = random.Random(seed), random_words(seed, 2)
    blocked_urls = [
        f"http://{rng.getrandbits(60):x}.com/{page}",
        f"http://{domain}.zz/{page}",
        f"http://{domain}.org/{page}?"
        + "&".join(f"{key}=1" for key in "abcdef"[: rng.randint(4, 6)]),
        f"http://{domain}.com/{page}.exe",
    ]
    allowed_url = f"http://{domain}.{rng.choice(['com', 'org', 'de'])}/{page}{rng.choice(['', '.htm', '?a=1', '/2020'])}"
    return (rng.choice(blocked_urls), True) if seed % 3 == 0 else (allowed_url, False)


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(
        spark.createDataFrame(
            [(None, True), ("http://a.com/", None)], "url string, blocked boolean"
        )
    )


def test_parses_urls_and_matches_rules(spark, untrained):
    pages_df = spark.createDataFrame(
        [(url, "stale") for url in [*CASES, None]], "url string, Host string"
    )
    classified_df = classify_urls(
        with_conflicting_columns(pages_df), spark.sql(queries.URL_RULES), untrained
    )
    assert Counter(rows(classified_df)) == Counter(
        (url, *CONFLICTING_COLUMNS, *CASES[url], 0.5) for url in [*CASES, None]
    )
    assert (
        classify_urls(
            pages_df.limit(0), spark.createDataFrame([], RULES_SCHEMA), untrained
        ).count()
        == 0
    )


def test_rule_tie_breaking_with_skewed_host(spark, untrained, as_if_large):
    rules = [
        ("a.com", "/", "allow"),
        ("com", "/xy", "block"),
        ("B.com", None, "allow"),
        ("b.com", "", "block"),
    ]
    pages_df = spark.createDataFrame(
        [("http://a.com/xy",)] * 200 + [("http://b.com",)], "url string"
    )
    classified_df = classify_urls(
        pages_df,
        spark.createDataFrame([*rules, (None, "/", "block")], RULES_SCHEMA),
        untrained,
    )
    assert Counter(rows(classified_df.select("rule", "verdict"))) == {
        ("a.com/", "allow"): 200,
        ("b.com", "block"): 1,
    }


def test_entropy(spark):
    urls = ["", "a", "abab", "http://é.example/aa"]
    entropy_df = spark.createDataFrame(
        [(url,) for url in urls], "url string"
    ).selectExpr(url_filter.FEATURES["url_entropy"])
    expected = [
        sum(n / len(url) * math.log2(len(url) / n) for n in Counter(url).values())
        for url in urls
    ]
    assert [row[0] for row in entropy_df.collect()] == pytest.approx(expected)


def test_model_classifies_unseen_urls(spark):
    schema = "url string, blocked boolean"
    model = fit_url_model(
        spark.createDataFrame(map(made_up_url, range(900)), schema),
        max_examples=600,
        trees=8,
    )
    test_df = spark.createDataFrame(map(made_up_url, range(1000, 1300)), schema)
    classified_rows = classify_urls(
        test_df, spark.createDataFrame([], RULES_SCHEMA), model
    ).collect()
    assert (
        sum(row.blocked == (row.verdict == "block") for row in classified_rows) >= 294
    )


def test_url_verdicts_on_pages_table(spark, data_dir):
    result_df = queries.url_verdicts(spark, data_dir)
    classified_rows = result_df.collect()
    assert not re.search(r"Python|Arrow|UDF|\bExchange", physical_plan(result_df))
    assert len(classified_rows) == len(table(data_dir, "pages"))
    rules = spark.sql(queries.URL_RULES).collect()
    is_correct = []
    for row in classified_rows:
        matching_rules = [
            rule
            for rule in rules
            if f".{row.host}".endswith(f".{rule.host}")
            and row.path.startswith(rule.path)
        ]
        if longest_match := max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        ):
            assert (row.rule, row.verdict) == (
                longest_match.host + longest_match.path,
                longest_match.verdict,
            )
        else:
            assert row.rule is None
            has_blocked_term = not set(re.split("[.-]", row.host)).isdisjoint(
                url_filter.BLOCKED_TERMS
            )
            is_correct.append(has_blocked_term == (row.verdict == "block"))
    assert sum(is_correct) >= 0.96 * len(is_correct)
