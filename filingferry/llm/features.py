"""Hashed binary text features and size-limited training samples for classifiers."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingferry.functions.numbers import MIB
from filingferry.llm.arrays import (
    to_list_array,
    list_sums,
    lengths_to_offsets,
    lengths_to_parent_indices,
    sorted_distinct,
)
from filingferry.llm.frames import row_key, make_text_udf
from filingferry.llm.words import Words, window_hashes

_ROWS_PER_PART = 256


@dataclass(frozen=True)
class Indicators:
    """A sparse binary matrix in CSR layout, with one row per text and one column per feature."""

    offsets: np.ndarray
    columns: np.ndarray
    n_columns: int

    @classmethod
    def of_ngrams(
        cls,
        words: Words,
        ngram_specs: Iterable[tuple[np.ndarray, int]],
        n_bits: int = 20,
    ) -> "Indicators":
        """Build hashed n-gram features for each text. Each spec is a ``(word_hashes, n)`` pair."""
        text_indices = lengths_to_parent_indices(words.counts)
        cells = []
        for hashes, n in ngram_specs:
            features = (window_hashes(hashes, n) >> (64 - n_bits)).view(np.int64)
            start_rows = text_indices[: len(features)]
            end_rows = text_indices[n - 1 :]
            cells.append((start_rows << n_bits | features)[start_rows == end_rows])
        cells = sorted_distinct(np.concatenate(cells))
        offsets = np.searchsorted(cells, np.arange(len(words.offsets)) << n_bits)
        return cls(offsets, (cells & ((1 << n_bits) - 1)).astype(np.int32), 1 << n_bits)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row(self, index: int) -> np.ndarray:
        """Return the feature indices of one text."""
        return self.columns[self.offsets[index] : self.offsets[index + 1]]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of feature weights for each text."""
        sums = np.zeros(len(self), weights.dtype)
        for rows, batch in self._parts():
            sums[rows] = list_sums(weights.take(batch.columns), batch.offsets)
        return sums

    def counts(self, row_mask: np.ndarray) -> np.ndarray:
        """Return each feature's document frequency among the rows selected by ``row_mask``."""
        counts = np.zeros(self.n_columns, np.float32)
        for rows, batch in self._parts():
            selected = batch.columns[np.repeat(row_mask[rows], np.diff(batch.offsets))]
            np.add.at(counts, selected, np.float32(1))
        return counts

    def _parts(self) -> Iterator[tuple[slice, "Indicators"]]:
        """Yield batches of rows to avoid temporary arrays the size of the full sample."""
        for start in range(0, len(self), _ROWS_PER_PART):
            offsets = self.offsets[start : start + _ROWS_PER_PART + 1]
            columns = self.columns[offsets[0] : offsets[-1]]
            batch = Indicators(offsets - offsets[0], columns, self.n_columns)
            yield slice(start, start + len(batch)), batch

    def totals(self, values: np.ndarray) -> np.ndarray:
        """For each feature, sum ``values`` over the texts that contain it."""
        return np.bincount(
            self.columns, np.repeat(values, np.diff(self.offsets)), self.n_columns
        )

    def narrowed(self, features: np.ndarray) -> "Indicators":
        """Select the given feature columns, reindexed in the order given."""
        new_indices = pc.index_in(self.columns, pa.array(features, pa.int32()))
        valid_positions = np.flatnonzero(new_indices.is_valid())
        columns = new_indices.drop_null().to_numpy()
        return Indicators(
            valid_positions.searchsorted(self.offsets), columns, len(features)
        )


@dataclass(frozen=True)
class SampleLimit:
    """Limits on the row count and total text size of a classifier's training sample."""

    max_rows: int = 20_000
    max_bytes: int = 24 * MIB


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    featurize: Callable[[pa.Array], Indicators],
    limit: SampleLimit,
) -> tuple[Indicators, pa.Table]:
    """Sample documents whose ``doc_id`` is in ``labels`` and return their features and labels.

    Sampling is hash-based, so it is independent of row order. Duplicate rows count once, but a
    document with conflicting labels counts once per label. Null or empty texts, null labels, and
    texts larger than half of ``max_bytes`` are excluded. Texts are neither truncated nor shuffled:
    only their keys and features are sent over the network.
    """
    label_cols = [name for name in labels.columns if name != "doc_id"]
    labels = (
        labels.dropna()
        .select("doc_id", F.struct(*label_cols).alias("labels"))
        .distinct()
    )
    sizes = docs.select(
        "doc_id", row_key().alias("key"), F.octet_length("text").alias("n_bytes")
    )
    selected = (
        sizes.filter(F.col("n_bytes").between(1, limit.max_bytes // 2))
        .distinct()
        .join(labels, "doc_id")
        .orderBy(F.xxhash64("key"), "key", "labels")
        .limit(limit.max_rows)
        .toArrow()
    )
    cumulative_bytes = np.cumsum(selected["n_bytes"].to_numpy(), dtype=np.int64)
    positions = np.flatnonzero(cumulative_bytes <= limit.max_bytes)
    selected = selected.take(positions)
    sample_keys = pa.table(
        {"key": selected["key"].combine_chunks(), "place": positions}
    )

    def extract_feature_lists(texts: pa.Array) -> pa.Array:
        features = featurize(texts)
        return to_list_array(features.offsets, features.columns)

    sample = (
        docs.select(row_key().alias("key"), "text")
        .join(F.broadcast(docs.sparkSession.createDataFrame(sample_keys)), "key")
        .select(
            "place",
            make_text_udf(extract_feature_lists, "array<int>")("text").alias(
                "features"
            ),
        )
        .dropDuplicates(["place"])
        .toArrow()
    )
    feature_rows = [
        sample["features"][row].values.to_numpy() for row in np.argsort(sample["place"])
    ]
    empty = featurize(pa.array([""]))
    offsets = lengths_to_offsets(np.fromiter(map(len, feature_rows), np.int64))
    features = Indicators(
        offsets, np.concatenate([empty.columns, *feature_rows]), empty.n_columns
    )
    return features, pa.Table.from_struct_array(selected["labels"].combine_chunks())
