"""Shingle sets and segment signatures for generating similarity join candidates.

Follows Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015).
Shingles are hash-partitioned into segments. Similar sets differ in at most H shingles, so
allocating H + 1 probe *units* across a set's segments finds all of its matches: one unit matches
sets with an identical segment, and a second also matches those whose segment differs by one
shingle.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from filingferry.llm.arrays import (
    differs_from_previous,
    list_sums,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    sorted_distinct,
)
from filingferry.llm.words import NOT_SPACE, Words, window_hashes

# Segments per probe unit needed by a band's largest set. The surplus lets sets skip some segments.
_SEGMENTS_PER_UNIT = 1.2


@dataclass(frozen=True)
class Segments:
    """Segmented sets, each assigned to the one or two size bands where it may have a match.

    ``sets``, ``bands``, ``n_units`` and ``n_segments`` have one entry per (set, band) assignment.
    ``signatures`` and ``sizes`` have one entry per segment, in assignment order, and ``tokens``
    holds the flattened segment contents.
    """

    sets: np.ndarray
    bands: np.ndarray
    n_units: np.ndarray
    n_segments: np.ndarray
    signatures: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray

    def deletions(self) -> np.ndarray:
        """Return, for each token, the signature of its segment with that token removed."""
        return np.repeat(self.signatures, self.sizes) - self.tokens


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if their sets of ``width``-word shingles reach a Jaccard ``threshold``."""

    width: int
    threshold: Fraction

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array and offsets."""
        words = Words.of(texts, NOT_SPACE)
        padded, starts, counts = self._windows(words, words.hashes())
        hashes = window_hashes(padded, self.width)[starts]
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first = differs_from_previous(hashes)
        is_first[offsets[:-1][counts > 0]] = True
        distinct_indices = np.flatnonzero(is_first)
        return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def exact_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (text index, shingle id) pairs, with ids encoded from the exact words."""
        words = Words.of(texts, NOT_SPACE)
        padded, starts, counts = self._windows(words, words.encode()[0] + 1)
        shingles = np.lib.stride_tricks.sliding_window_view(padded, self.width)[starts]
        buffers = [None, pa.py_buffer(np.ascontiguousarray(shingles))]
        packed_shingles = pa.Array.from_buffers(
            pa.binary(padded.itemsize * self.width), len(starts), buffers
        )
        pairs = (
            lengths_to_parent_indices(counts) << 32
            | packed_shingles.dictionary_encode().indices.to_numpy()
        )
        pairs = sorted_distinct(pairs)
        return pairs >> 32, pairs & 0xFFFFFFFF

    def _windows(self, words: Words, values: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the zero-padded word values, shingle start indices and shingle count per text.

        Padding follows each text, so one with fewer than ``width`` words still yields one shingle.
        """
        n_words = words.counts
        offsets = lengths_to_offsets(n_words + self.width - 1)
        padded = np.zeros(offsets[-1], values.dtype)
        padded[concat_ranges(offsets[:-1], n_words)] = values
        counts = np.maximum(n_words - self.width + 1, n_words > 0)
        return padded, concat_ranges(offsets[:-1], counts), counts

    def holds(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether the given intersection and union sizes meet the Jaccard threshold."""
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def segments(self, hashes: np.ndarray, offsets: np.ndarray) -> Segments:
        """Partition the output of :meth:`hashed_sets` into segments.

        Band b covers sizes up to 2**b, and a pair is compared in the band of its smaller set. Each
        set is therefore assigned to its own band and, if it may have a match there, the one below.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        all_sizes = np.diff(offsets)
        non_empty = np.flatnonzero(all_sizes)
        own_bands = _size_band(all_sizes[non_empty])
        needs_lower_band = (
            _size_band(-(-all_sizes[non_empty] * numerator // denominator)) < own_bands
        )
        sets = np.concatenate([non_empty, non_empty[needs_lower_band]])
        bands = np.concatenate([own_bands, own_bands[needs_lower_band] - 1])

        sizes, band_max = all_sizes[sets], 1 << bands
        max_match_size = np.where(
            sizes > band_max, band_max, sizes * denominator // numerator
        )
        n_units = (sizes + max_match_size) * (denominator - numerator) // (
            denominator + numerator
        ) + 1
        n_segments = (
            band_max * _SEGMENTS_PER_UNIT * (denominator - numerator) / numerator
        ).astype(np.int64) + 1

        # Each segment covers a hash range, so the sorted tokens are already grouped by segment.
        tokens = hashes[concat_ranges(offsets[sets], sizes)]
        segment_offsets = lengths_to_offsets(n_segments)
        segment_ids = (tokens >> 32).view(np.int64) * np.repeat(n_segments, sizes) >> 32
        counts = np.bincount(
            segment_ids + np.repeat(segment_offsets[:-1], sizes),
            minlength=segment_offsets[-1],
        )
        tokens = mix64(tokens)
        signatures = mix64(concat_ranges(bands << 32, n_segments)) + list_sums(
            tokens, lengths_to_offsets(counts)
        )
        return Segments(sets, bands, n_units, n_segments, signatures, counts, tokens)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes - 1)[1].astype(np.int64)
