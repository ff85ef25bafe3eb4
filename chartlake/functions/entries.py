"""Column expressions for parsing chart entries such as ' Velm Top 40 7 (Jun 1953; 2 weeks)'.

The text before any parenthesis is the chart name followed by the peak position. Awards, empty tokens and fragments
produced by splitting on commas inside parentheses contain neither and parse to null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    find_in_set,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    transform,
    when,
)

from chartlake.functions.text import (
    SPACE_PATTERN,
    WHITESPACE,
    as_column,
    extract_number,
    strip_whitespace,
)

_PADDING = f"{SPACE_PATTERN}*+"
_CHART_AND_PEAK = rf"\A{_PADDING}([^(]+) ([0-9]{{1,3}}){_PADDING}(?:\(|\z)"
_WEEKS = rf"[( ]([0-9]{{1,4}}) weeks\){_PADDING}\z"
# Equivalent patterns for matching tokens within an unsplit, comma-delimited list.
_LISTED_PEAK = rf"(?:\A|,){_PADDING}[^(,]+ ([0-9]{{1,3}}){_PADDING}(?=[(,]|\z)"
_LISTED_WEEKS = rf"[( ]([0-9]{{1,4}}) weeks\){_PADDING}(?=,|\z)"
# Matches up to the next comma that is not enclosed in a pair of parentheses.
_ENTRY_PATTERN = r"(?:[^,(]++|\([^()]*+\)|\()++"
_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
_DATE = rf"\(({'|'.join(_MONTHS)}),? ([0-9]{{4}})[;)]"


def has_peak(token: Column | str) -> Column:
    """Return whether the token contains a chart name and a peak position."""
    return as_column(token).rlike(_CHART_AND_PEAK)


def peak_of(token: Column | str) -> Column:
    """Extract the peak position (7 in the module example)."""
    return extract_number(token, _CHART_AND_PEAK, group=2)


def chart_of(token: Column | str) -> Column:
    """Extract the trimmed chart name ('Velm Top 40' in the module example)."""
    return nullif(
        btrim(regexp_extract(token, _CHART_AND_PEAK, 1), lit(WHITESPACE)), lit("")
    )


def weeks_of(token: Column | str) -> Column:
    """Extract the weeks on chart if the token ends with a week count (2 in the module example)."""
    return when(
        as_column(token).contains(" weeks)") & has_peak(token),
        extract_number(token, _WEEKS),
    )


def year_of(entry: Column | str) -> Column:
    """Extract the year from a parenthesized date such as '(May, 1953)' or '(Jun 1953; 2 weeks)'."""
    return extract_number(entry, _DATE, group=2)


def month_of(entry: Column | str) -> Column:
    """Extract the month (1 to 12) from the same date as `year_of`."""
    return nullif(
        find_in_set(regexp_extract(entry, _DATE, 1), lit(",".join(_MONTHS))), lit(0)
    )


def split_entries(entry_list: Column | str) -> Column:
    """Split a list into trimmed, non-empty entries. Unlike tokens, entries can contain commas inside parentheses."""
    raw_entries = regexp_extract_all(entry_list, lit(_ENTRY_PATTERN), 0)
    return array_remove(transform(raw_entries, strip_whitespace), "")


def extract_peaks(entry_list: Column | str) -> Column:
    """Extract all peak positions from a list's tokens in a single pass. A null list returns an empty array."""
    return _extract_numbers(entry_list, _LISTED_PEAK)


def extract_week_counts(entry_list: Column | str) -> Column:
    """Extract all trailing week counts from a list's tokens. A null list returns an empty array."""
    return _extract_numbers(entry_list, _LISTED_WEEKS)


def _extract_numbers(entry_list: Column | str, pattern: str) -> Column:
    return regexp_extract_all(coalesce(entry_list, lit("")), lit(pattern), 1).cast(
        "array<int>"
    )
