"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

Each candidate is first validated using check digits, calendar rules or value ranges. A keyed permutation then maps it
to a valid value of the same format, preserving length and separators. No lookup table is needed: equal values get
the same pseudonym across documents, tasks and runs, and distinct values never collide.
"""

import re
import string
from collections.abc import Callable, Iterable, Iterator
from datetime import date
from ipaddress import IPv6Address

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chartlake.llm.batches import temp_column_name, with_arrow_columns
from chartlake.llm.feistel import Feistel, ascii_class

# Candidate regex for each kind of PII, in priority order: the first kind that validates at a position is used.
PATTERNS = {
    "email": r"[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}+(?!\w)",
    "secret": r"(?i:[\w-]{0,32}?(?:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key))"
    r"""["']?[ ]?[:=][ ]?["']?(?P<value>[A-Za-z0-9_+/-]{8,}+)""",
    "access_key": r"(?:AKIA|ASIA|gh[opsu]_|sk_live_|xox[abp]-)(?P<value>[A-Za-z0-9-]{16,}+)",
    "iban": r"[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?!\w)",
    "card": r"(?<![0-9]\.)(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?!\w)",
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?!\w|-[0-9])",
    "date": r"(?:[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4})(?![^\WT]|[./-][0-9])",
    "ipv4": r"(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.[0-9])",
    "ipv6": r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
    "phone": r"(?:(?:\+1[ .-]?)?(?:\([0-9]{3}\)[ ]?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
    r"|\+[1-9](?:[ .-]?(?:\([0-9]{1,4}\)|[0-9])){7,14})(?!\w)",
}
# Country calling codes: 1 and 7 have one digit, those listed here two, and all others three.
_COUNTRY_CODE = re.compile(
    r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|..."
)
# Valid area, group and serial numbers for US Social Security numbers.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

_MATCHERS = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}
_CANDIDATE = re.compile(
    rf"(?<![A-Za-z0-9_])(?:{'|'.join(PATTERNS.values()).replace('?P<value>', '?:')})"
)
# Cheap prefilter: every candidate has a match within `_REACH` characters of its start, while most prose has none.
_CLUE = re.compile(r"[0-9@:=_]|A[KS]IA|xox")
_REACH = 64

SPANS_TYPE = "array<struct<kind: string, start: bigint, length: bigint>>"


def pseudonymize(
    docs: DataFrame,
    secret_key: bytes,
    text_col: str = "text",
    spans: str | None = "pii_spans",
) -> DataFrame:
    """Replace the PII in `text_col` with pseudonyms.

    Unless `spans` is None, a column of that name is added (or overwritten) with each replacement's kind, 0-based start
    and length in code points.

    Text length is always preserved. Null and empty texts are unchanged and have no spans. If matches overlap, the
    leftmost is used. Duplicate rows get the same pseudonyms, and empty input gives empty output. Does not shuffle.
    Anyone with `secret_key` can reverse the pseudonymization.
    """
    if not secret_key:
        raise ValueError("Pseudonyms need a secret key.")
    cipher = Feistel(secret_key)
    spans_col = spans or temp_column_name()

    def pseudonymize_batch(texts: pa.Array) -> dict[str, pa.Array | list]:
        candidate_mask = pc.match_substring_regex(texts, _CLUE.pattern).fill_null(False)
        new_texts, row_spans = [], [[]] * len(texts)
        for row_index in pc.indices_nonzero(candidate_mask).to_pylist():
            new_text, row_spans[row_index] = pseudonymize_text(
                texts[row_index].as_py(), cipher
            )
            new_texts.append(new_text)
        return {
            text_col: pc.replace_with_mask(
                texts, candidate_mask, pa.array(new_texts, texts.type)
            ),
            spans_col: row_spans,
        }

    result = with_arrow_columns(
        docs,
        text_col,
        pseudonymize_batch,
        f"`{text_col}` string, `{spans_col}` {SPANS_TYPE}",
    )
    return result if spans else result.drop(spans_col)


def pseudonymize_text(
    text: str, cipher: Feistel
) -> tuple[str, list[tuple[str, int, int]]]:
    """Replace the valid PII matches in one string and return the new text with the replaced spans."""
    parts = []
    spans = []
    copied_until = 0
    scanned_until = 0
    for prefilter_match in _CLUE.finditer(text):
        for position in range(
            max(scanned_until, prefilter_match.start() - _REACH),
            prefilter_match.start() + 1,
        ):
            is_candidate = position >= copied_until and _CANDIDATE.match(text, position)
            if is_candidate and (match := _find_valid_match(text, position, cipher)):
                kind, start, pseudonym = match
                parts += [text[copied_until:start], pseudonym]
                spans.append((kind, start, len(pseudonym)))
                copied_until = start + len(pseudonym)
        scanned_until = max(copied_until, prefilter_match.start() + 1)
    return "".join([*parts, text[copied_until:]]), spans


def _find_valid_match(
    text: str, position: int, cipher: Feistel
) -> tuple[str, int, str] | None:
    """Return (kind, start, pseudonym) for the longest valid match at `position` that doesn't overlap the next value."""
    for kind in PATTERNS:
        if matches := list(_iter_valid_matches(kind, text, position, cipher)):
            shorter_matches = [
                (start, pseudonym)
                for start, pseudonym in matches[1:]
                if _find_valid_match(text, start + len(pseudonym) + 1, cipher)
            ]
            return kind, *(shorter_matches or matches)[0]
    return None


def _iter_valid_matches(
    kind: str, text: str, position: int, cipher: Feistel
) -> Iterator[tuple[int, str]]:
    """Yield (start, pseudonym) for each valid match, longest first. A space-separated number may end at any space."""
    end = len(text)
    while match := _MATCHERS[kind].match(text, position, end):
        group = match.lastgroup or 0
        if pseudonym := _PSEUDONYMIZERS[kind](match[group], cipher):
            yield match.start(group), pseudonym
        end = text.rfind(" ", position, match.end())


def _pseudonymize_card(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize a card number, preserving the first (network) digit and recomputing the Luhn check digit."""
    digits = _extract_digits(value)
    if _luhn_check_digit(digits[:-1]) != digits[-1] or digits[0] == "0":
        return None
    payload = digits[0] + cipher.characters(digits[1:-1], f"card {digits[0]}")
    return _replace_alphanumerics(value, payload + _luhn_check_digit(payload))


def _pseudonymize_iban(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and recomputing the two check digits."""
    compact = value.replace(" ", "")
    country, account = compact[:2], compact[4:]
    if len(compact) < 15 or _iban_check_digits(country, account) != compact[2:4]:
        return None
    account = cipher.characters(account, f"iban {country}")
    return _replace_alphanumerics(
        value, country + _iban_check_digits(country, account) + account
    )


def _pseudonymize_ssn(value: str, cipher: Feistel) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if not all(part in allowed for part, allowed in zip(parts, _SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.choices(parts, _SSN_PARTS, "ssn"))


def _pseudonymize_date(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize a date from 1900 to 2099 consistently across formats. Ambiguous slash dates parse as MM/DD/YYYY."""
    numbers = [int(part) for part in re.split("[./-]", value)]
    if value[:4].isdigit():
        field_order = ("year", "month", "day")
    else:
        field_order = (
            ("month", "day", "year")
            if "/" in value and numbers[0] <= 12
            else ("day", "month", "year")
        )
    try:
        day_index = _DAYS.index(date(**dict(zip(field_order, numbers))).toordinal())
    except ValueError:
        return None
    new_date = date.fromordinal(_DAYS[cipher.number(day_index, len(_DAYS), "date")])
    return _replace_alphanumerics(
        value, "".join(f"{getattr(new_date, field):02}" for field in field_order)
    )


def _pseudonymize_ipv4(value: str, cipher: Feistel) -> str | None:
    octets = value.split(".")
    octet_ranges = [_OCTETS_BY_LENGTH[len(octet)] for octet in octets]
    if not all(int(octet) in allowed for octet, allowed in zip(octets, octet_ranges)):
        return None
    return ".".join(map(str, cipher.choices([*map(int, octets)], octet_ranges, "ipv4")))


def _pseudonymize_ipv6(value: str, cipher: Feistel) -> str | None:
    try:
        IPv6Address(value)
    except ValueError:
        return None
    encrypted = cipher.characters(
        value.lower(),
        "ipv6",
        lambda char: char if char == ":" else string.hexdigits[:16],
    )
    return encrypted.upper() if value.isupper() else encrypted


def _pseudonymize_phone(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize only the national number, so it maps to the same digits with or without a country code."""
    digits = _extract_digits(value)
    if len(digits) > 15:
        return None
    prefix_length = _COUNTRY_CODE.match(digits).end() if value.startswith("+") else 0
    return _replace_alphanumerics(
        value,
        digits[:prefix_length] + cipher.characters(digits[prefix_length:], "phone"),
    )


def _pseudonymize_email(value: str, cipher: Feistel) -> str:
    """Pseudonymize all but the top-level domain. Case variants of an address map to case variants of one pseudonym."""
    prefix, dot, tld = value.rpartition(".")
    lowercased = "".join(char.lower() if char.isascii() else char for char in prefix)
    encrypted = cipher.characters(lowercased, "email")
    case_restored = (
        new.upper() if old in string.ascii_uppercase else new
        for old, new in zip(prefix, encrypted)
    )
    return "".join(case_restored) + dot + tld


def _pseudonymize_secret(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize a value with a digit or mixed case after its first letter. Plain words are treated as prose."""
    is_word = (
        not _extract_digits(value)
        and len({ascii_class(char) for char in value[1:] if char.isalpha()}) < 2
    )
    return None if is_word else cipher.characters(value, "secret")


def _pseudonymize_access_key(value: str, cipher: Feistel) -> str:
    return cipher.characters(value, "secret")


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _replace_alphanumerics(value: str, replacements: Iterable[str]) -> str:
    """Replace the letters and digits in `value` with `replacements` in order, preserving separators."""
    replacement_iter = iter(replacements)
    return "".join(next(replacement_iter) if char.isalnum() else char for char in value)


def _luhn_check_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


# Handler for each kind of PII. Each returns the candidate's pseudonym, or None if validation fails.
_PSEUDONYMIZERS: dict[str, Callable[[str, Feistel], str | None]] = {
    "email": _pseudonymize_email,
    "secret": _pseudonymize_secret,
    "access_key": _pseudonymize_access_key,
    "iban": _pseudonymize_iban,
    "card": _pseudonymize_card,
    "ssn": _pseudonymize_ssn,
    "date": _pseudonymize_date,
    "ipv4": _pseudonymize_ipv4,
    "ipv6": _pseudonymize_ipv6,
    "phone": _pseudonymize_phone,
}
