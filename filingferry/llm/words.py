"""Vectorized tokenization and word and n-gram hashing for a batch of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filingferry.llm.arrays import (
    GOLDEN_GAMMA,
    list_sums,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

# Lookup tables that mark word bytes. All non-ASCII characters count as word characters.
NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words stored as byte spans of the UTF-8 buffer ``data``.

    Text i starts at byte ``text_starts[i]`` and contains the words ``offsets[i]:offsets[i + 1]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes, fold_case: bool = True) -> "Words":
        """Tokenize into maximal runs of ``word_bytes``. ``fold_case`` lowercases ASCII only."""
        empty, space = pa.array([b"", b" "], pa.large_binary())
        filled = texts.cast(pa.large_binary()).fill_null(empty)
        _, offset_buffer, data_buffer = pc.binary_join_element_wise(
            filled, empty, space
        ).buffers()
        text_starts = np.frombuffer(offset_buffer, np.int64, len(texts) + 1)
        # Pad the buffer so that an 8-byte read from any position in a word stays in bounds.
        data = data_buffer[: text_starts[-1]].to_pybytes() + b" " * 8
        word_mask = np.frombuffer(data.translate(word_bytes), bool)
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        data = np.frombuffer(data.lower() if fold_case else data, np.uint8)
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words; return their collision-free IDs and the vocabulary."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        encoded = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        lengths = self.ends - self.starts
        if prefix_bytes:
            lengths = np.minimum(lengths, prefix_bytes)
        hashes = self._piece_hashes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) >> 3
        word_idx = long_words[lengths_to_parent_indices(n_extra_blocks)]
        block_offsets = concat_ranges(1, n_extra_blocks) << 3
        block_hashes = self._piece_hashes(
            self.starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
        )
        hashes[long_words] += list_sums(
            block_hashes, lengths_to_offsets(n_extra_blocks)
        )
        return hashes

    def _piece_hashes(
        self, positions: np.ndarray, bytes_left: np.ndarray
    ) -> np.ndarray:
        """Hash up to eight bytes at each position, mixed with the word's remaining length."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        excess_bits = (np.maximum(8 - bytes_left, 0) << 3).view(np.uint64)
        return mix64(
            (blocks[positions] << excess_bits)
            + bytes_left.view(np.uint64) * GOLDEN_GAMMA
        )

    def code_points_before(
        self, text_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the given texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.text_starts[text_indices]
        n_continuations = continuations.searchsorted(
            positions
        ) - continuations.searchsorted(starts)
        return positions - starts - n_continuations


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``window_size`` hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(1, window_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + n_windows]
    return mix64(combined)
