"""Byte-pair encoding (BPE) using a table of each prefix's last token instead of iterative merging.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that their
concatenation encodes to those same two tokens. Each prefix therefore has a unique last token: the only piece that ends
there and is compatible with the last token of the preceding prefix (Berglund and van der Merwe, 2023).
"""

from collections.abc import Callable, Mapping, Sized
from math import inf
from typing import NamedTuple

import ahocorasick


class BoundedCache(dict):
    """Memoization cache for `compute` that is cleared when full. Long keys count as multiple entries."""

    def __init__(self, compute: Callable, capacity: int = 400_000):
        self._compute = compute
        self._capacity = capacity
        self._filled = 0

    def __missing__(self, key: Sized):
        if self._filled >= self._capacity:
            self.clear()
            self._filled = 0
        self._filled += 1 + len(key) // 32
        value = self[key] = self._compute(key)
        return value


class _MergeState(NamedTuple):
    """One step in a piece's merge history: its first and last symbols, and the score of the next merge."""

    first: str
    last: str
    next_score: float


class PrefixEncoder:
    """BPE tokenizer equivalent to repeatedly merging the highest-scoring pair, choosing the leftmost on ties."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._histories, self._compatible = BoundedCache(self._history), BoundedCache(
            self._test_pair
        )
        self._automaton = ahocorasick.Automaton()
        for piece in scores:
            if len(piece) > 1:
                self._automaton.add_word(piece, (piece, len(piece)))
        self._automaton.make_automaton()

    def tokens(self, text: str) -> list[str]:
        """Tokenize `text` by backtracking from the end of the prefix table."""
        table = self.last_tokens(text)
        tokens = []
        end = len(text) - 1
        while end >= 0:
            tokens.append(table[end])
            end -= len(table[end])
        return tokens[::-1]

    def last_tokens(self, text: str) -> list[str]:
        """Return the last token of each prefix, falling back to a single character if no longer piece is compatible."""
        table = list(text)
        resolved_end = -1
        compatible = self._compatible
        for end, (piece, length) in self._automaton.iter(text):
            if (
                end != resolved_end
                and compatible[table[end - length] if end >= length else "", piece]
            ):
                table[resolved_end := end] = piece
        return table

    def _test_pair(self, pair: tuple[str, str]) -> bool:
        """Check compatibility by replaying both pieces' merges in score order. No merge may cross their boundary."""
        previous_piece, piece = pair
        right = self._histories[piece]
        if right[-1].first != piece or not previous_piece:
            return right[-1].first == piece
        left_states = iter(self._histories[previous_piece])
        right_states = iter(right)
        left = next(left_states)
        right = next(right_states)
        while True:
            boundary_score = self._scores.get(left.last + right.first, -inf)
            if boundary_score > left.next_score and boundary_score >= right.next_score:
                return False
            if left.next_score == right.next_score == -inf:
                return True
            if left.next_score >= right.next_score:
                left = next(left_states)
            else:
                right = next(right_states)

    def _history(self, piece: str) -> list[_MergeState]:
        symbols, states = list(piece), []
        while True:
            scores = [
                self._scores.get(first + second, -inf)
                for first, second in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=-inf)
            states.append(_MergeState(symbols[0], symbols[-1], best_score))
            if best_score == -inf:
                return states
            merge_index = scores.index(best_score)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
