"""Compare column expressions with Python's string methods on synthetic, deliberately malformed strings."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from chartlake.functions.entries import (
    chart_of,
    has_peak,
    peak_of,
    extract_peaks,
    weeks_of,
    split_entries,
)
from chartlake.functions.naming import (
    PRECISE_TIMESTAMP_FORMAT,
    format_precise_timestamp,
)
from chartlake.functions.text import (
    SPACE_PATTERN,
    WHITESPACE,
    list_tokens,
    split_delimited,
    strip_whitespace,
)
from chartlake.runtime import create_small_table
from tests.support.compare import assert_same_rows
from tests.support.made_up import RUNS

TEXT_FRAGMENTS = [
    *"    ,,()",
    "Oru",
    "é",
    "🎻",
    "​",
    "\x00",
    " 7",
    " 40",
    " 123",
    "4",
    "７",
    " (3 weeks)",
    " 12 weeks)",
]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(5)
    return [
        "".join(
            rng.choices(
                [*TEXT_FRAGMENTS, *rng.sample(WHITESPACE, 4)], k=rng.randint(0, 7)
            )
        )
        for _ in range(20_000)
    ]


@pytest.fixture
def table(spark, texts):
    return create_small_table(
        spark, [(text,) for text in texts], "text string"
    ).repartition(4)


def read_token(token: str) -> tuple:
    chart, separator, peak = token.partition("(")[0].strip().rpartition(" ")
    if not (separator and peak.isascii() and peak.isdigit() and len(peak) <= 3):
        return False, None, None, None
    weeks_match = re.search(r"[( ]([0-9]{1,4}) weeks\)\Z", token.strip())
    return True, chart.strip(), int(peak), weeks_match and int(weeks_match[1])


def test_whitespace_pattern_matches_whitespace_characters():
    assert (
        "".join(re.findall(SPACE_PATTERN, "".join(map(chr, range(0x110000)))))
        == WHITESPACE
    )
    assert len(WHITESPACE) == 29


def test_split_treats_delimiter_as_literal(spark):
    assert spark.range(1).select(split_delimited(lit("a.|b .|"), ".|")).first()[0] == [
        "a",
        "b ",
        "",
    ]


def test_strip_and_split_match_python(table, texts):
    expected = [(text, text.strip(), text.strip().split(",")) for text in texts]
    assert_same_rows(
        table.select("text", strip_whitespace("text"), list_tokens("text")), expected
    )


def test_token_parsing_matches_python(table, texts):
    parsed_cols = [parse("text") for parse in (has_peak, chart_of, peak_of, weeks_of)]
    assert_same_rows(
        table.select("text", *parsed_cols),
        [(text, *read_token(text)) for text in texts],
    )


def test_extracts_peaks_from_entry_list(table, texts):
    parsed_lists = [map(read_token, text.strip().split(",")) for text in texts]
    expected = [
        [peak for is_ranked, _, peak, _ in parsed_tokens if is_ranked]
        for parsed_tokens in parsed_lists
    ]
    assert_same_rows(table.select("text", extract_peaks("text")), zip(texts, expected))


def test_split_entries_preserves_commas_only_inside_closed_parentheses(spark):
    cases = {
        "A 1 (May, 1953), ,B 2 (x, y) (z),": ["A 1 (May, 1953)", "B 2 (x, y) (z)"],
        "A 1 (May, B 2 (Jun, 1953)": ["A 1 (May", "B 2 (Jun, 1953)"],
        "(a,b)" * 50_000: ["(a,b)" * 50_000],
        "": [],
        None: None,
    }
    df = create_small_table(spark, [(text,) for text in cases], "text string")
    assert_same_rows(df.select("text", split_entries("text")), cases.items())


def test_timestamp_formatting_matches_python(spark):
    runs_df = create_small_table(
        spark, [(run_ts,) for run_ts in RUNS], "run_ts timestamp_ntz"
    )
    assert_same_rows(
        runs_df.select(format_precise_timestamp("run_ts")),
        [(run_ts.strftime(PRECISE_TIMESTAMP_FORMAT),) for run_ts in RUNS],
    )
