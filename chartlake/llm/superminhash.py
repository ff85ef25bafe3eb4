"""Batch shingling, SuperMinHash signatures (Ertl, 2017) and LSH banding for candidate pair generation."""

from dataclasses import dataclass
from itertools import count
from math import ceil, isqrt, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartlake.llm.batches import sizes_to_offsets
from chartlake.llm.words import GOLDEN_GAMMA, Words, mix64

_RANK_BITS = 16
EMPTY_SLOT = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate similarity threshold and LSH banding parameters.

    shingle_words: words per shingle. A shorter text yields a single shingle containing all its words.
    min_percent: minimum Jaccard similarity of two shingle sets, in percent.
    band_rows: signature values per band. More rows give fewer false positives but require more bands.
    miss_rate: probability that a pair at exactly `min_percent` shares no band. It drops steeply above that similarity.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_rows: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.min_percent <= 100
            and min(self.shingle_words, self.band_rows) > 0
            and 0 < self.miss_rate < 1
        ):
            raise ValueError(f"{self} is out of range.")
        if self.bands * self.band_rows > 2 ** (_RANK_BITS - 1):
            raise ValueError("So low a similarity needs fewer rows per band.")

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.min_percent / 100) ** self.band_rows
        return ceil(log(self.miss_rate) / log(band_miss_prob)) if band_miss_prob else 1

    def links(self, intersection_size, left_size, right_size):
        """Return whether two shingle sets meet the Jaccard threshold. Accepts scalars, arrays or columns."""
        return 100 * intersection_size >= self.min_percent * (
            left_size + right_size - intersection_size
        )


@dataclass(frozen=True)
class ShingleSets:
    """Batch of shingle sets. Set `i` is `hashes[offsets[i]:offsets[i + 1]]`: distinct 64-bit hashes, ascending."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build the shingle set of each full text after ASCII lowercasing."""
        words = Words.of(pc.ascii_lower(texts))
        is_start = (
            words.remaining()
            >= np.minimum(np.diff(words.offsets), shingle_words)[words.owners]
        )
        hashes = words.windows(words.hashes(), shingle_words)[is_start]
        offsets = sizes_to_offsets(words.total(is_start))
        for start, end in zip(offsets, offsets[1:]):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return cls(hashes[is_first[:-1]], sizes_to_offsets(is_first[:-1])[offsets])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def each(self) -> list[np.ndarray]:
        return np.split(self.hashes, self.offsets[1:-1])


def compute_signatures(shingle_sets: ShingleSets, n_slots: int) -> np.ndarray:
    """Compute a SuperMinHash signature of `n_slots` values for each set. `n_slots` must be prime.

    Two signatures match in a given slot with probability equal to the Jaccard similarity of their sets.

    Each shingle defines its own permutation of the slots, and its candidate value for the slot of rank j is j plus a
    fraction. Each slot keeps the minimum. A shingle ranks only one slot first, so slots are spread evenly across
    shingles, giving lower variance than independent hashes. The permutation is `start + j * stride` modulo `n_slots`:
    any two ranks are distributed as in a fully random permutation, and no permutation table has to be stored.

    Ranks are processed in ascending order across all sets. A set stops early once all its slots are filled, since
    later ranks only produce larger values.
    """
    signatures = np.full((len(shingle_sets.sizes), n_slots), EMPTY_SLOT)
    active = np.flatnonzero(shingle_sets.sizes)
    sizes = shingle_sets.sizes[active]
    row_starts = np.repeat(active * n_slots, sizes)
    slot, stride, fraction = compute_permutation_params(shingle_sets.hashes, n_slots)
    for rank in range(n_slots):
        np.minimum.at(
            signatures.reshape(-1), row_starts + slot, encode_slot_value(rank, fraction)
        )
        has_empty_slot = signatures[active].max(axis=1) == EMPTY_SLOT
        if not has_empty_slot.any():
            break
        if not has_empty_slot.all():
            mask, active, sizes = (
                np.repeat(has_empty_slot, sizes),
                active[has_empty_slot],
                sizes[has_empty_slot],
            )
            row_starts, slot, stride, fraction = (
                state[mask] for state in (row_starts, slot, stride, fraction)
            )
        slot += stride
        slot -= n_slots * (slot >= n_slots)
        fraction *= GOLDEN_GAMMA
    return signatures


def compute_permutation_params(
    hashes: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shingle's rank-0 slot, its stride between ranks and the odd seed for its fractions."""
    start = (hashes >> 32) * n_slots >> 32
    stride = ((hashes & 0xFFFFFFFF) * (n_slots - 1) >> 32) + 1
    return start.view(np.int64), stride.view(np.int64), mix64(hashes) | 1


def encode_slot_value(rank: int, fraction: np.ndarray) -> np.ndarray:
    """Encode rank plus fraction as a 64-bit fixed-point value."""
    return fraction >> _RANK_BITS | np.uint64(rank << (64 - _RANK_BITS))


def compute_band_keys(
    shingle_sets: ShingleSets, config: SimilarityConfig
) -> np.ndarray:
    """Compute one LSH bucket key per set and band. Sets share a key when they match in every row of that band."""
    n_values = config.bands * config.band_rows
    n_slots = next(
        n
        for n in count(max(n_values, 2))
        if all(n % divisor for divisor in range(2, isqrt(n) + 1))
    )
    # Evenly spaced slots have correlated ranks, so assign slots to bands pseudo-randomly.
    band_slots = np.argsort(mix64(np.arange(n_slots, dtype=np.uint64)))[
        :n_values
    ].reshape(config.band_rows, -1)
    signatures = compute_signatures(shingle_sets, n_slots)
    keys = mix64(np.arange(config.bands, dtype=np.uint64))
    for row_slots in band_slots:
        keys = mix64(keys + signatures[:, row_slots])
    return keys.astype(np.int64)
