"""Document-level text statistics used by the quality rules and the quality classifier."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from chartlake.llm.batches import sizes_to_offsets, get_utf8_buffers, with_arrow_columns
from chartlake.llm.words import Words, dense_codes, pair_codes

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".?。？"
SHORT_WORD_LETTERS = 3

STATISTICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a three-word window that the text has twice or more",
    "n_lines": "lines with a word",
    "n_letters": "letters of any script",
    "n_capitals": "upper-case letters",
    "n_digits": "digits",
    "n_sentence_ends": "characters out of SENTENCE_ENDS",
    "n_symbol_words": "words with a symbol",
    "n_letterless_words": "words without a letter",
    "n_short_words": "words of one to three letters, which in prose are mostly function words",
    "n_single_words": "words that the text has only once",
    "n_top_word": "uses of the text's most frequent word",
}

# Quality rule features as (numerator, denominator) pairs. Each ratio is in [0, 1] regardless of text length.
RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "letter_share": ("n_letters", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "words_per_char": ("n_words", "word_chars"),
    "symbol_word_share": ("n_symbol_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def with_text_stats(docs_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the `STATISTICS` columns for each full text, without a shuffle. All are 0 for null or empty text."""
    return with_arrow_columns(
        docs_df,
        text_col,
        count_texts,
        ", ".join(f"{name} bigint" for name in STATISTICS),
    )


def ratio(numerator: str, denominator: str) -> Column:
    """Divide one statistic column by another, treating a zero denominator as 1."""
    return col(numerator) / greatest(col(denominator), lit(1))


def shares() -> dict[str, Column]:
    return {name: ratio(num, denom) for name, (num, denom) in RATIOS.items()}


def ratio_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Compute the NumPy equivalent of `shares` from the output of `count_texts`, with one row per text."""
    return np.column_stack(
        [counts[num] / np.maximum(counts[denom], 1) for num, denom in RATIOS.values()]
    )


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    return {
        **_character_counts(words),
        **_repetition_counts(words),
        **_line_counts(texts),
    }


def _character_counts(words: Words) -> dict[str, np.ndarray]:
    """Compute character class statistics per text, classifying characters only once per distinct word."""
    code_points = np.frombuffer(
        get_utf8_buffers(words.vocabulary)[0].tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    chars = code_points.view("<U1")
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    word_offsets = sizes_to_offsets(lengths)

    def sum_by_word(mask: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(mask)[word_offsets])

    letters = sum_by_word(np.strings.isalpha(chars))
    symbols = sum_by_word(np.isin(code_points, [*map(ord, SYMBOLS)]))
    counts = {
        "word_chars": lengths,
        "n_symbols": symbols,
        "n_letters": letters,
        "n_capitals": sum_by_word(np.strings.isupper(chars)),
        "n_digits": sum_by_word(np.strings.isdigit(chars)),
        "n_sentence_ends": sum_by_word(
            np.isin(code_points, [*map(ord, SENTENCE_ENDS)])
        ),
        "n_symbol_words": symbols > 0,
        "n_letterless_words": letters == 0,
        "n_short_words": (letters > 0) & (letters <= SHORT_WORD_LETTERS),
    }
    return {name: words.total(values[words.codes]) for name, values in counts.items()}


def _repetition_counts(words: Words) -> dict[str, np.ndarray]:
    """Compute word and trigram repetition statistics, using per-text ids rather than hashes to avoid collisions."""
    word_ids = pair_codes(words.owners, words.codes)
    word_freqs = np.bincount(word_ids)[word_ids]
    max_word_freq = np.zeros(len(words.offsets) - 1, np.int64)
    np.maximum.at(max_word_freq, words.owners, word_freqs)

    starts = np.flatnonzero((words.remaining() >= 3) & (word_freqs > 1))
    ngram_ids = word_ids[starts]
    for offset in (1, 2):
        ngram_ids = pair_codes(ngram_ids, word_ids[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    in_repeated_trigram = np.zeros(len(word_ids), bool)
    in_repeated_trigram[starts[:, None] + np.arange(3)] = True
    return {
        "n_words": np.diff(words.offsets),
        "n_single_words": words.total(word_freqs == 1),
        "n_top_word": max_word_freq,
        "n_repeat_words": words.total(in_repeated_trigram),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    is_nonblank = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    text_indices = pc.list_parent_indices(lines).filter(is_nonblank).to_numpy()
    distinct_keys = np.unique(
        text_indices << 32 | dense_codes(lines.flatten().filter(is_nonblank))
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(distinct_keys >> 32, minlength=len(texts)),
    }
