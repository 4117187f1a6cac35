"""An FM-index over a sequence of word ids (Ferragina and Manzini, FOCS 2000).

Every operation is vectorised: it takes arrays and advances all its queries in lockstep.
"""

import numpy as np

from doorstep.llm.arrays import lengths_to_offsets, is_run_start

SAMPLE_RATE = 8


class RankedBits:
    """A packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._blocks))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        block = positions >> 6
        return self._ones_before[block] + np.bitwise_count(self._blocks[block] & mask)

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions through a stable partition that puts all zeros before all ones."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """A balanced wavelet tree in matrix layout: all nodes of a level share one bit vector."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for level in range(max(alphabet_size - 1, 1).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankedBits(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        leaf_starts = np.flatnonzero(is_run_start(symbols))
        self._leaf_start = np.zeros(alphabet_size, np.int64)
        self._leaf_start[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for level, bits in enumerate(self._levels):
            positions = bits.descend(positions, symbols >> level & 1)
        return positions - self._leaf_start[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        symbols = np.zeros(len(positions), np.int64)
        for level, bits in enumerate(self._levels):
            bit = bits.at(positions)
            symbols |= bit.astype(np.int64) << level
            positions = bits.descend(positions, bit)
        return symbols, positions - self._leaf_start[symbols]


class FMIndex:
    """The Burrows-Wheeler transform of positive ``symbols``, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        self._counts = np.bincount(text)
        self._first_row = lengths_to_offsets(self._counts)
        self._transform = WaveletTree(text[suffix_array - 1], len(self._counts))
        is_sampled = suffix_array % sample_rate == 0
        self._sampled = RankedBits(is_sampled)
        self._samples = suffix_array.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each pattern ``symbols[end - length : end]``.

        Returns each pattern's first row and row count, with one row per occurrence. Symbols absent
        from the text, including negative ones, never match.
        """
        in_alphabet = np.isin(symbols, np.flatnonzero(self._counts)[1:])
        row_ranges = np.repeat([[0], [self._first_row[-1]]], len(ends), axis=1)
        active = np.arange(len(ends))
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[
                (lengths[active] >= step)
                & (row_ranges[0, active] < row_ranges[1, active])
            ]
            can_match = in_alphabet[ends[active] - step]
            row_ranges[:, active[~can_match]] = 0
            active = active[can_match]
            symbol = symbols[ends[active] - step]
            ranks = self._transform.rank(symbol, row_ranges[:, active])
            row_ranges[:, active] = self._first_row[symbol] + ranks
        return row_ranges[0], row_ranges[1] - row_ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._transform.symbol_and_rank(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``text`` must end with a unique 0 sentinel.

    Each pass sorts only the suffixes that are still tied. After a few passes, ties remain only in
    duplicated passages.
    """
    rank = text.astype(np.int64)
    last_index = len(text) - 1
    suffix_array = np.arange(len(text))
    tied = np.arange(len(text))
    prefix_len = 1
    while len(tied):
        starts = suffix_array[tied]
        keys = rank[starts] << 32 | rank[np.minimum(starts + prefix_len, last_index)]
        order = np.argsort(keys)
        starts = starts[order]
        is_group_start = is_run_start(keys[order])
        suffix_array[tied] = starts
        rank[starts] = np.maximum.accumulate(tied * is_group_start)
        tied = tied.compress(~(is_group_start & np.append(is_group_start[1:], True)))
        prefix_len = 2 * prefix_len
    return suffix_array
