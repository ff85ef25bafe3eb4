"""Keyed permutations of any finite range, using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from math import isqrt, prod

_NUM_ROUNDS = 10
# Longer strings are permuted in blocks to keep the intermediate integers small.
_BLOCK_CHARS = 128


@dataclass(frozen=True)
class Feistel:
    """A family of permutations, one per secret, `tweak` and domain size. `inverse()` returns their inverses."""

    secret: bytes = field(repr=False)
    backwards: bool = False

    def inverse(self) -> "Feistel":
        return replace(self, backwards=not self.backwards)

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Map an integer in `range(domain_size)` to another integer in that range.

        The network defines a secret cyclic order of the range, and each value maps to its successor. Unlike a plain
        Feistel permutation, this has no fixed points, so no value is its own pseudonym.
        """
        key = (
            hashlib.sha256(self.secret).digest()
            + f"{len(tweak)}:{tweak}:{domain_size}:".encode()
        )
        position = _cycle_walk(value, domain_size, key, False)
        return _cycle_walk(
            (position + (-1 if self.backwards else 1)) % domain_size,
            domain_size,
            key,
            True,
        )

    def choices(
        self, values: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute several values jointly, keeping each within its corresponding domain."""
        rank = 0
        for value, domain in zip(values, domains):
            rank = rank * len(domain) + domain.index(value)
        rank = self.number(rank, prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]

    def characters(
        self, text: str, tweak: str, get_alphabet: Callable[[str], str] | None = None
    ) -> str:
        """Permute text, preserving its format. By default, ASCII digits stay digits and letters keep their case."""
        alphabets = [*map(get_alphabet or ascii_class, text)]
        blocks = [
            slice(start, start + _BLOCK_CHARS)
            for start in range(0, len(text), _BLOCK_CHARS)
        ]
        return "".join(
            "".join(
                self.choices(text[block], alphabets[block], f"{tweak}@{block.start}")
            )
            for block in blocks
        )


def ascii_class(character: str) -> str:
    """Return the substitution alphabet for a character: its ASCII class, or the character itself if it has none."""
    alphabets = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
    return next(
        (alphabet for alphabet in alphabets if character in alphabet), character
    )


def _cycle_walk(value: int, domain_size: int, key: bytes, inverse: bool) -> int:
    """Apply the Feistel network over the smallest enclosing square domain, repeating until the value is in range."""
    modulus = isqrt(domain_size - 1) + 1
    digest_size = modulus.bit_length() // 8 + 9

    def round_function(round_index: int, half: int) -> int:
        return int.from_bytes(
            hashlib.shake_256(b"%b%d:%d" % (key, round_index, half)).digest(digest_size)
        )

    while True:
        left, right = divmod(value, modulus)
        if inverse:
            for round_index in reversed(range(_NUM_ROUNDS)):
                left, right = (
                    right - round_function(round_index, left)
                ) % modulus, left
        else:
            for round_index in range(_NUM_ROUNDS):
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
        if (value := left * modulus + right) < domain_size:
            return value
