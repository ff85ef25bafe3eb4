"""Column expressions for cleaning and parsing scraped text."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    split,
    substring,
    trim,
    when,
)

# All 29 Unicode whitespace characters. By default, Spark's `trim` removes only U+0020.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
# The same set as a regex character class.
SPACE_PATTERN = (
    r"[\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
)


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including tabs, line breaks and non-breaking spaces."""
    # `btrim` decodes the entire string. Checking the first and last bytes avoids that cost for nearly all values.
    trimmed = trim(text)
    first_ok, last_ok = (
        substring(trimmed.cast("binary"), pos, 1).between(b"!", b"~") for pos in (1, -1)
    )
    return when(first_ok & last_ok, trimmed).otherwise(btrim(text, lit(WHITESPACE)))


def split_delimited(text: Column | str, separator: str = ",") -> Column:
    """Split on a literal separator, preserving empty tokens. Quoting is not supported."""
    return split(text, re.escape(separator))


def list_tokens(text: Column | str, separator: str = ",") -> Column:
    """Trim a delimited list and split it into tokens. Tokens are not trimmed: 'A, B' yields 'A' and ' B'."""
    return split_delimited(strip_whitespace(text), separator)


def stringify(value: Column | str) -> Column:
    """Cast a value to string, replacing null with ''."""
    return coalesce(as_column(value).cast("string"), lit(""))


def parse_ascii_int(
    text: Column | str, min_digits: int = 1, max_digits: int = 9
) -> Column:
    """Parse a string of only ASCII digits as an integer. Return null for any other input."""
    text = as_column(text)
    return when(
        text.rlike(rf"\A[0-9]{{{min_digits},{max_digits}}}\z"), text.try_cast("int")
    )


def extract_number(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a regex capture group as an integer, or return null if there is no match."""
    # A failed cast incurs an exception per row, even with `try_cast`.
    return nullif(regexp_extract(text, pattern, group), lit("")).cast("int")


def parse_four_digit_year(text: Column | str) -> Column:
    """Parse exactly four ASCII digits as a year. Values such as '196?' and '1974/75' return null."""
    return parse_ascii_int(text, 4, 4)


def decade_of(year: Column | str) -> Column:
    year = as_column(year)
    return year - year % 10
