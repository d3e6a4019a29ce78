"""An FM-index over one shard's word ids (Ferragina and Manzini, FOCS 2000).

All queries are vectorized over arrays of phrases or rows.
"""

from __future__ import annotations

import numpy as np

from vaultwright.llm.ragged import lengths_to_bounds, is_run_start

SAMPLE_STEP = 16


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The text must end in a unique smallest symbol.

    Each pass sorts only the suffixes that are still tied.
    """
    rank = text.astype(np.int64)
    base = max(len(text), int(rank.max()) + 1)
    suffix_array = np.arange(len(text))
    tied = np.arange(len(text))
    prefix_length = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = rank[suffixes] * base + rank.take(suffixes + prefix_length, mode="clip")
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[sort_order]
        is_group_start = is_run_start(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= 2
    return suffix_array


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_bounds(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level, storing left children before right children.

    This is the pointerless layout of Claude and Navarro (SPIRE 2012).
    """

    def __init__(self, symbols: np.ndarray) -> None:
        max_symbol = int(symbols.max())
        self._levels: list[tuple[int, BitVector]] = []
        for bit in (1 << shift for shift in reversed(range(max_symbol.bit_length()))):
            is_right = (symbols & bit) != 0
            self._levels.append((bit, BitVector(is_right)))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        run_starts = np.flatnonzero(is_run_start(symbols))
        self._leaf_starts = np.zeros(max_symbol + 1, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. The symbols must exist in the tree."""
        for bit, level in self._levels:
            positions = _descend(level, positions, (symbols & bit) != 0)
        return positions - self._leaf_starts[symbols]

    def access_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, level in self._levels:
            is_right = level.get(positions)
            symbols += bit * is_right
            positions = _descend(level, positions, is_right)
        return symbols, positions - self._leaf_starts[symbols]


def _descend(
    level: BitVector, positions: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    ones = level.rank(positions)
    return np.where(is_right, level.zeros + ones, positions - ones)


class FMIndex:
    """A text's Burrows-Wheeler transform stored in a wavelet tree, with a sampled suffix array."""

    def __init__(self, text: np.ndarray) -> None:
        """Build the index over a sequence of non-negative integers."""
        terminated_text = np.append(text + 1, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated_text)
        is_sampled = suffix_array % SAMPLE_STEP == 0
        self._transform = WaveletTree(terminated_text[suffix_array - 1])
        self._first_rows = lengths_to_bounds(np.bincount(terminated_text))
        self._sampled_rows = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each phrase `symbols[start:start + length]`; -1 never matches.

        Returns:
            For each phrase, the first matching suffix array row and the number of matches.
        """
        symbols = symbols + 1
        is_present = (
            np.append(np.diff(self._first_rows), 0).take(symbols, mode="clip") > 0
        )
        n_unknown_before = lengths_to_bounds(~is_present | (symbols == 0))
        can_match = n_unknown_before[starts + lengths] == n_unknown_before[starts]

        rows = np.stack(
            [np.zeros(len(starts), np.int64), can_match * self._first_rows[-1]]
        )
        for step in range(1, lengths.max(initial=0) + 1):
            active = np.flatnonzero((rows[0] < rows[1]) & (lengths >= step))
            symbol = symbols[starts[active] + lengths[active] - step]
            rows[:, active] = self._first_rows[symbol] + self._transform.rank(
                symbol, rows[:, active]
            )
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF-mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_STEP):
            is_sampled = self._sampled_rows.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled_rows.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._transform.access_and_rank(rows[~is_sampled])
            rows = self._first_rows[symbols] + ranks
            pending = pending[~is_sampled]
        return positions
