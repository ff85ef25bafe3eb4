"""Tokenize batches of texts into flat word arrays, splitting on ASCII whitespace (space, tab, LF, VT, FF and CR)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from chartlake.llm.batches import sizes_to_offsets

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Word `i` is `vocabulary[codes[i]]` and belongs to text `owners[i]`. Text `t` starts at word `offsets[t]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words, treating null texts as empty."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        is_nonempty = pc.greater(pc.binary_length(tokens.flatten()), 0)
        words = tokens.flatten().filter(is_nonempty).dictionary_encode()
        text_indices = pc.list_parent_indices(tokens).filter(is_nonempty).to_numpy()
        offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        return cls(words.dictionary, words.indices.to_numpy(), text_indices, offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        unique_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.codes]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return self.offsets[1:][self.owners] - np.arange(len(self.owners))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer `values` for each text."""
        return np.diff(sizes_to_offsets(values)[self.offsets])

    def windows(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Hash the n-gram of `width` words starting at each word, truncated at the end of its text."""
        positions = np.arange(len(hashes)) + self.owners * (width - 1)
        length = len(hashes) + len(self.offsets) * (width - 1)
        padded = np.zeros(length + width, np.uint64)
        combined = np.zeros(length, np.uint64)
        padded[positions] = hashes
        for offset in range(width):
            combined *= GOLDEN_GAMMA
            combined += padded[offset : offset + length]
        return mix64(combined[positions])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def dense_codes(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as consecutive integer codes starting at 0."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def pair_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode the element-wise pairs of two code arrays as consecutive integer codes starting at 0."""
    return dense_codes(left.astype(np.int64) << 32 | right)
