"""An FM-index over the words of one shard, with vectorized search for batches of phrases.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The wavelet
tree is stored as a wavelet matrix, with one bit vector per level.
"""

import numpy as np

from filingferry.llm.arrays import differs_from_previous, lengths_to_offsets


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self._n_zeros = len(bits) - int(self._before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_index = positions >> 6
        mask = (1 << (positions & 63).view(np.uint64)) - 1
        return self._before[word_index] + np.bitwise_count(
            self._words[word_index] & mask
        )

    def follow(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions with the given bits to the next level, where zeros precede ones."""
        n_ones = self.rank(positions)
        return np.where(bits, self._n_zeros + n_ones, positions - n_ones)


class FmIndex:
    """An FM-index over a sequence of positive integers. A *row* is an index into its suffix array.

    The wavelet tree partitions the Burrows-Wheeler transform by the least significant bit first.
    This puts the leaves in symbol order, so rank queries along a symbol's path directly give the
    LF mapping: the row of the suffix with that symbol prepended.
    """

    def __init__(self, symbols: np.ndarray, sample_step: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        is_sampled = suffixes // sample_step * sample_step == suffixes
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)
        self._n_rows, self._levels = len(text), []
        bwt = text[suffixes - 1]
        for level in range(int(text.max()).bit_length()):
            bits = bwt & 1 << level != 0
            self._levels.append(RankBitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first matching row and match count, using backward search.

        Phrases are spans of ``symbols``, where 0 denotes an out-of-vocabulary word.
        """
        bounds = np.zeros((2, len(starts)), np.int64)
        bounds[1] = self._n_rows
        active = np.arange(len(starts))
        for n_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched) & (bounds[0, active] < bounds[1, active])
            ]
            query = symbols[starts[active] + lengths[active] - 1 - n_matched]
            rows = bounds.take(active, axis=1) * (
                (query > 0) & (query >> len(self._levels) == 0)
            )
            for level, bits in enumerate(self._levels):
                rows = bits.follow(rows, query >> level & 1 == 1)
            bounds[:, active] = rows
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by applying the LF mapping until a sampled row is hit."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        n_steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + n_steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            n_steps = n_steps + 1
            for bits in self._levels:
                rows = bits.follow(rows, bits.at(rows))
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``text`` must end in a unique 0 sentinel.

    The first pass sorts on as many symbols as fit in one integer. Later passes only re-sort ties.
    """
    size = len(text)
    n_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // n_bits, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= n_bits
        keys[: size - shift] |= text[shift:]

    suffixes = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = tied = np.arange(size)
    while len(rows):
        order = np.argsort(keys)
        tied = tied[order]
        is_first = differs_from_previous(keys[order])
        suffixes[rows] = tied
        first_rows = np.maximum.accumulate(rows * is_first)
        ranks[tied] = first_rows
        unresolved = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
        rows, tied = rows[unresolved], tied[unresolved]
        keys = first_rows[unresolved] * size + ranks[tied + prefix_length]
        prefix_length *= 2
    return suffixes
