"""Detect benchmark contamination in documents, allowing for word substitutions, insertions and deletions.

An item that allows k word edits is split into k + 1 segments. By the pigeonhole principle, every match contains at
least one unedited segment. Exact segment hits are found by hash lookup, and only the words around each hit are
verified against the item, using the bit-parallel edit distance algorithm of Myers (1999). Every match within the
edit distance threshold is found.

Thousands of items can share a segment, such as 'which of the following is'. A vectorized prefilter therefore counts
missing words to prune candidates that cannot be within their threshold.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from chartlake.llm.batches import (
    filter_by_computed_columns,
    sizes_to_offsets,
    temp_column_name,
    with_arrow_columns,
)
from chartlake.llm.words import Words
from chartlake.runtime import write_scratch

MATCHES_TYPE = "array<struct<item_id: bigint, distance: int, end_word: bigint>>"

_NON_WORD_CHARS = r"[^\p{L}\p{M}\p{N} ]+"
# Scripts written without spaces. Each character is tokenized as a separate word.
_UNSPACED_SCRIPT_CHAR = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
_PIECE_FILTER_BITS, _WORD_FILTER_BITS = 22, 16


def with_benchmark_matches(
    docs_df: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    edit_percent: int = 20,
    min_item_words: int = 8,
    block_bytes: int = 2**24,
) -> DataFrame:
    """Add a `matches` column listing the benchmark items found with at most `edit_percent` of their words edited.

    Each match holds the `item_id`, the minimum word-level edit `distance`, and the 1-based `end_word` of the first
    passage at that distance. Matching ignores case, punctuation and Unicode normalization form. Null and empty texts
    have no matches. `benchmark` must have `item_id` and `text` columns. Items with fewer than `min_item_words` words,
    including nulls, are skipped because they occur in clean text by chance. Duplicate items are reported once. Text
    is never truncated, duplicate documents are preserved, and an existing `matches` column is overwritten. An empty
    benchmark produces no matches, and empty input produces empty output.

    Documents are never shuffled. The benchmark's size is computed and it is hash-partitioned into blocks of about
    `block_bytes`. Documents are scanned once per block, so no task holds more than one block in memory.
    """
    if not 0 <= edit_percent < 100 or min_item_words < 1:
        raise ValueError("An item must have at least one word that may not be edited.")
    items_df = benchmark.select(col("item_id").cast("bigint"), "text")
    num_blocks = max(
        1,
        ceil((items_df.agg(F.sum(octet_length("text"))).first()[0] or 0) / block_bytes),
    )
    match_cols = [temp_column_name() for _ in range(num_blocks)]
    for block_id, name in enumerate(match_cols):
        block = (
            items_df.filter(
                pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
            )
            .distinct()
            .toArrow()
        )
        index = SegmentIndex(block, edit_percent, min_item_words)
        docs_df = index.search(
            write_scratch(docs_df) if block_id else docs_df, text, name
        )
    return docs_df.withColumn("matches", sort_array(concat(*match_cols))).drop(
        *match_cols
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, text: str = "text", **options: int
) -> DataFrame:
    """Drop documents that match a benchmark item, leaving all columns unchanged. See `with_benchmark_matches`."""
    return filter_by_computed_columns(
        docs_df,
        text,
        lambda texts: with_benchmark_matches(texts, benchmark, **options),
        size("matches") == 0,
    )


class _SegmentMatch(NamedTuple):
    """The starting word offsets of a matched segment, within a block's concatenated items and within one document."""

    in_items: np.ndarray
    in_text: list[int]


class SegmentIndex:
    """Index over one block of benchmark items, storing sorted hashes and starting word offsets per segment length."""

    def __init__(self, items: pa.Table, edit_percent: int, min_item_words: int):
        words = extract_normalized_words(items["text"])
        self._ids = items["item_id"].to_pylist()
        self._offsets = words.offsets
        self._hashes = words.hashes()
        lengths = np.diff(words.offsets)
        self._owners = words.owners
        self._budgets = lengths * edit_percent // 100
        starts_by_width = defaultdict(list)
        for item in np.flatnonzero(lengths >= min_item_words):
            num_segments = self._budgets[item] + 1
            boundaries = (
                words.offsets[item]
                + np.arange(num_segments + 1) * lengths[item] // num_segments
            ).tolist()
            for start, end in zip(boundaries, boundaries[1:]):
                starts_by_width[end - start].append(start)
        self._pieces = {}
        for width, segment_starts in starts_by_width.items():
            segment_hashes = words.windows(self._hashes, width)[segment_starts]
            self._pieces[width] = (
                np.sort(segment_hashes),
                np.array(segment_starts)[np.argsort(segment_hashes)],
            )

    def search(self, docs_df: DataFrame, text: str, name: str) -> DataFrame:
        return with_arrow_columns(
            docs_df,
            text,
            lambda texts: {name: self.matches(texts)},
            f"{name} {MATCHES_TYPE}",
        )

    def matches(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        words = extract_normalized_words(texts)
        matches_by_doc = [[] for _ in range(len(texts))]
        hashes = words.hashes()
        for doc_index, hits in self._hits(words, hashes).items():
            doc_hashes = hashes[words.offsets[doc_index] : words.offsets[doc_index + 1]]
            for item, candidate_starts in self._origins(doc_hashes, hits).items():
                distance, end_word = self._closest(doc_hashes, item, candidate_starts)
                if distance <= self._budgets[item]:
                    matches_by_doc[doc_index].append(
                        (self._ids[item], distance, end_word)
                    )
        return matches_by_doc

    def _hits(self, words: Words, hashes: np.ndarray) -> dict[int, list[_SegmentMatch]]:
        """Find the distinct indexed segments that occur in each document."""
        hits = defaultdict(list)
        for width, (segment_hashes, segment_starts) in self._pieces.items():
            window_hashes, positions_by_hit = words.windows(hashes, width), defaultdict(
                list
            )
            positions = np.flatnonzero(
                _matches_hash_prefix(window_hashes, segment_hashes, _PIECE_FILTER_BITS)
            )
            starts, ends = (
                np.searchsorted(segment_hashes, window_hashes[positions], side)
                for side in ("left", "right")
            )
            doc_indices = words.owners[positions]
            candidates = np.stack(
                [doc_indices, starts, ends, positions - words.offsets[doc_indices]],
                axis=1,
            )
            for doc_index, start, end, position in candidates[starts < ends].tolist():
                positions_by_hit[doc_index, start, end].append(position)
            for (doc_index, start, end), doc_positions in positions_by_hit.items():
                hits[doc_index].append(
                    _SegmentMatch(segment_starts[start:end], doc_positions)
                )
        return hits

    def _origins(
        self, doc_hashes: np.ndarray, hits: list[_SegmentMatch]
    ) -> dict[int, set[int]]:
        """Map each candidate item to the word offsets where it would start in the document, assuming no edits."""
        candidate_items = self._possible_items(doc_hashes, hits)
        starts_by_item = defaultdict(set)
        for hit in hits:
            segment_starts = hit.in_items[
                np.isin(self._owners[hit.in_items], candidate_items)
            ]
            items = self._owners[segment_starts]
            for item, offset_in_item in zip(
                items.tolist(), (segment_starts - self._offsets[items]).tolist()
            ):
                starts_by_item[item].update(
                    position - offset_in_item for position in hit.in_text
                )
        return starts_by_item

    def _possible_items(
        self, doc_hashes: np.ndarray, hits: list[_SegmentMatch]
    ) -> np.ndarray:
        """Return items with a hit, pruning those with too many words missing near the hits (each costs one edit)."""
        items = np.unique(self._owners[np.concatenate([hit.in_items for hit in hits])])
        lengths = self._offsets[items + 1] - self._offsets[items]
        max_edits = self._budgets[items]
        radius = int((lengths + max_edits).max())
        positions = {position for hit in hits for position in hit.in_text}
        nearby_hashes = np.concatenate(
            [
                doc_hashes[start:end]
                for start, end in _merge_candidate_windows(positions, radius, radius)
            ]
        )
        offsets = sizes_to_offsets(lengths)
        item_hashes = self._hashes[
            np.repeat(self._offsets[items] - offsets[:-1], lengths)
            + np.arange(offsets[-1])
        ]
        missing_counts = np.add.reduceat(
            ~_matches_hash_prefix(item_hashes, nearby_hashes, _WORD_FILTER_BITS),
            offsets[:-1],
            dtype=np.int64,
        )
        return items[missing_counts <= max_edits]

    def _closest(
        self, doc_hashes: np.ndarray, item: int, candidate_starts: set[int]
    ) -> tuple[int, int]:
        pattern = self._hashes[self._offsets[item] : self._offsets[item + 1]].tolist()
        max_edits = self._budgets[item]
        window_matches = []
        for start, end in _merge_candidate_windows(
            candidate_starts, max_edits, len(pattern) + max_edits
        ):
            distance, match_end = myers_search(pattern, doc_hashes[start:end].tolist())
            window_matches.append((distance, start + match_end))
        return min(window_matches)


def extract_normalized_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Tokenize texts into alphanumeric words after NFKC normalization and case folding."""
    normalized = [
        unicodedata.normalize("NFKC", text or "").casefold()
        for text in texts.to_pylist()
    ]
    cleaned = pc.replace_substring_regex(
        pa.array(normalized, pa.string()), _NON_WORD_CHARS, " "
    )
    return Words.of(pc.replace_substring_regex(cleaned, _UNSPACED_SCRIPT_CHAR, r" \1 "))


def myers_search(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any substring of `text`, and the end of the first best match.

    Bit i of `v_pos` or `v_neg` is set when the vertical delta from row i to row i + 1 of the edit distance matrix is
    positive or negative, respectively. `h_pos` and `h_neg` encode the horizontal deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_or_neg = symbol_masks.get(symbol, 0) | v_neg
        diag_zero = (((match_or_neg & v_pos) + v_pos) ^ v_pos) | match_or_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        distance += bool(h_pos & last_row_mask) - bool(h_neg & last_row_mask)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = diag_zero & h_pos << 1 & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _matches_hash_prefix(
    hashes: np.ndarray, known: np.ndarray, prefix_bits: int
) -> np.ndarray:
    """Return whether each hash shares its top `prefix_bits` bits with a known hash. There are no false negatives."""
    seen = np.zeros(2**prefix_bits, bool)
    seen[known >> (64 - prefix_bits)] = True
    return seen[hashes >> (64 - prefix_bits)]


def _merge_candidate_windows(
    positions: set[int], before: int, after: int
) -> Iterator[tuple[int, int]]:
    """Yield windows around the positions, merging overlaps so that no word is compared with an item twice."""
    first = last = min(positions)
    for position in sorted(positions):
        if position - before > last + after:
            yield max(first - before, 0), last + after
            first = position
        last = position
    yield max(first - before, 0), last + after
