"""Tests for URL rules on hand-written cases and boosted trees on held-out URLs. All URLs are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import col

from chartlake.llm.url_filter import Rule, entropy, fit_url_model, classify_urls
from chartlake.runtime import create_small_table
from tests.llm.made_up import generate_prose, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plans import get_physical_plan

RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("allow", "example.com", "/de/"),
    Rule("block", "example.com", "/de/"),
]


def make_labelled_urls(spark, seed: int, count: int):
    """Generate benign URLs and three blocked kinds: random hostnames, tracking links and the `.bad` TLD."""
    rng = Random(seed)

    def make_url(kind: int) -> str:
        name, *path = (
            word.strip(",.")
            for word in generate_prose(rng.getrandbits(30), rng.randint(2, 5)).split()
        )
        host = f"{rng.getrandbits(60):x}" if kind == 0 else name
        query = "&".join(
            f"p{n}={rng.randrange(99)}"
            for n in range(rng.randint(*(5, 9) if kind == 1 else (0, 2)))
        )
        tld = "bad" if kind == 2 else rng.choice(["com", "org", "net"])
        return f"https://{host}.example.{tld}/{'/'.join(path)}?{query}"

    kinds = [rng.randrange(8) for _ in range(count)]
    return create_small_table(
        spark,
        [(make_url(kind), kind < 3) for kind in kinds],
        "url string, blocked boolean",
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(make_labelled_urls(spark, 0, 0))


def test_longest_matching_rule_applies_and_unmatched_urls_fall_back_to_model(
    spark, untrained
):
    long_path = "/" + "a" * 200_000
    expected = [
        (
            "https://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("https://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("http://Écom.planet/", "Écom.planet", "/", None, "allow"),
        ("http://x.net?next=http://y.net/", "x.net", "", None, "allow"),
        (f"://net{long_path}", "net", long_path, "net/", "block"),
        *[
            (url, "", "", None, "allow")
            for url in (None, None, "", "example.net/en/", "://")
        ],
    ]
    urls = with_conflicting_columns(
        create_small_table(spark, [row[:1] for row in expected], "url string"),
        "host rule verdict label",
    )
    assert_same_rows(
        classify_urls(urls, untrained, RULES).select(
            "url", "host", "path", "rule", "verdict"
        ),
        expected,
    )
    assert collect_rows(
        classify_urls(urls, untrained).select("rule", "block_score").distinct()
    ) == [(None, 0.5)]
    assert classify_urls(urls.limit(0), untrained, RULES).isEmpty()


def test_model_accuracy_on_held_out_urls(spark):
    invalid_rows = create_small_table(
        spark,
        [(None, True), ("http://x.example/", None)],
        "url string, blocked boolean",
    )
    model = fit_url_model(
        with_conflicting_columns(
            make_labelled_urls(spark, 1, 3000).union(invalid_rows), "features label"
        ),
        max_rows=2000,
    )
    classified = classify_urls(make_labelled_urls(spark, 2, 1000), model)
    assert (
        classified.filter(col("blocked") == (col("verdict") == "block")).count() >= 990
    )
    assert "Exchange" not in get_physical_plan(classified)


def test_entropy(spark):
    expected = [("", 0.0), ("aaa", 0.0), ("abab", 1.0), ("a.🎻é", 2.0)]
    assert_same_rows(
        create_small_table(spark, expected, "text string, bits double").select(
            "text", entropy(col("text"))
        ),
        expected,
    )
