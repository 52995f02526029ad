"""A quality classifier: a linear support vector machine on naive Bayes features.

See Wang and Manning, "Baselines and Bigrams" (2012), and for the solver Hsieh et al., "A Dual
Coordinate Descent Method for Large-scale Linear SVM" (2008).
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from filingferry.llm.arrays import differs_from_previous, mix64
from filingferry.llm.features import Indicators, SampleLimit, sample_labelled_documents
from filingferry.llm.frames import make_text_udf
from filingferry.llm.linear import iter_fold_masks, log_loss, minimize, sigmoid
from filingferry.llm.words import NOT_SPACE, Words

# Character class of each byte: uppercase, digit, lowercase or non-ASCII, or else the byte itself.
_BYTE_CLASSES = np.minimum(np.arange(256, dtype=np.uint64), 128)
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_CLASSES[list(string.digits.encode())] = ord("0")
_BYTE_CLASSES[list(string.ascii_lowercase.encode())] = 128

_MAX_CHECKS = 50
_ROWS_PER_CHECK = 500
_SWEEPS_PER_CHECK = 8
_TOLERANCE = 0.1
# Constant feature for the bias term. A small value keeps the dual well conditioned.
_BIAS_FEATURE = 0.3


def extract_quality_features(texts: pa.Array) -> Indicators:
    """Extract word unigrams and bigrams, and word shape n-grams up to trigrams.

    A shape encodes the classes of a word's first byte and last two, and whether it repeats the
    previous word. This captures all caps, symbols, menus and repetition even in unseen words.
    """
    words = Words.of(texts, NOT_SPACE, fold_case=False)
    hashes = words.hashes()
    is_run_start = differs_from_previous(hashes)
    is_run_start[words.offsets[:-1][words.counts > 0]] = True
    shapes = is_run_start.astype(np.uint64)
    for position in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = shapes << 8 | _BYTE_CLASSES[words.data[position]]
    shapes = mix64(shapes)
    ngram_specs = [(hashes, 1), (hashes, 2), (shapes, 1), (shapes, 2), (shapes, 3)]
    return Indicators.of_ngrams(words, ngram_specs)


@dataclass(frozen=True)
class QualityModel:
    """A linear model over indicator features that are scaled by ``ratios`` and L2-normalized."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: Indicators) -> np.ndarray:
        """Return each text's signed margin, where positive means high quality."""
        weighted_sums = features.dot(self.ratios * self.weights)
        return weighted_sums / _feature_norms(features, self.ratios) + self.bias

    def score(self, text: Column | str) -> Column:
        """Return the probability of high quality. Null and empty texts use only the bias."""
        return make_text_udf(
            lambda texts: pa.array(
                sigmoid(self.margins(extract_quality_features(texts)))
            ),
            "double",
        )(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(),
    cost: float = 10.0,
) -> QualityModel:
    """Train on a bounded sample, with ``labels`` of ``(doc_id, quality)`` where 1 is high quality.

    ``cost`` trades off the hinge loss against L2 regularization. Margins are calibrated to
    probabilities by Platt scaling on out-of-fold margins. If the sample has no negative
    examples, every text scores 1; if it has only negative examples, every text scores 0.
    """
    labels = labels.select("doc_id", "quality")
    features, sample = sample_labelled_documents(
        docs, labels, extract_quality_features, limit
    )
    return fit_to_sample(features, sample["quality"].to_numpy() == 1, cost)


def fit_to_sample(
    features: Indicators, is_positive: np.ndarray, cost: float
) -> QualityModel:
    """Fit and calibrate the model on the features of a sample."""
    if is_positive.all() or not is_positive.any():
        zeros = np.zeros(features.n_columns, np.float32)
        return QualityModel(zeros, zeros, np.inf if is_positive.all() else -np.inf)
    margins = np.zeros(len(features))
    for held_out in iter_fold_masks(len(features)):
        margins[held_out] = _fit_svm(features, is_positive, ~held_out, cost).margins(
            features
        )[held_out]
    slope, intercept = _fit_platt_scaling(margins, is_positive)
    model = _fit_svm(features, is_positive, np.ones(len(features), bool), cost)
    return replace(
        model, weights=slope * model.weights, bias=slope * model.bias + intercept
    )


def _feature_norms(features: Indicators, ratios: np.ndarray) -> np.ndarray:
    return np.sqrt(features.dot(ratios * ratios).astype(np.float64) + 1)


def _log_count_ratios(
    features: Indicators, is_positive: np.ndarray, is_negative: np.ndarray
) -> np.ndarray:
    """Return the log ratio of each feature's rate in positive examples to that in negative ones.

    Both rates are smoothed by the same amount, so an unseen feature has a log ratio of 0.
    """
    smoothing = 1 / max(min(is_positive.sum(), is_negative.sum()), 1)
    rates = [
        features.counts(mask) / max(mask.sum(), 1) + smoothing
        for mask in (is_positive, is_negative)
    ]
    return np.log(rates[0] / rates[1]).astype(np.float32)


def _fit_svm(
    features: Indicators, is_positive: np.ndarray, train_mask: np.ndarray, cost: float
) -> QualityModel:
    """Minimize the hinge loss on the rows in ``train_mask`` by dual coordinate descent.

    Most rows lie well outside the margin, so each check of all rows is followed by several sweeps
    over just the support vectors and the worst violators.
    """
    ratios = _log_count_ratios(
        features, train_mask & is_positive, train_mask & ~is_positive
    )
    norms = _feature_norms(features, ratios)
    signs = np.where(is_positive, 1.0, -1.0)
    hessian_diag = 1 - 1 / norms**2 + _BIAS_FEATURE**2
    duals = np.zeros(len(features))
    weights = np.zeros_like(ratios)
    bias = 0.0
    rng = np.random.default_rng(0)
    for _ in range(_MAX_CHECKS):
        gradients = signs * (features.dot(ratios * weights) / norms + bias) - 1
        violations = train_mask * np.maximum(
            -gradients * (duals < cost), gradients * (duals > 0)
        )
        if violations.max() <= _TOLERANCE:
            break
        top_violators = np.argsort(-violations, kind="stable")[:_ROWS_PER_CHECK]
        rows = np.union1d(
            top_violators[violations[top_violators] > 0], np.flatnonzero(duals)
        )
        active_set = [(row, features.row(row).astype(np.intp)) for row in rows]
        active_set = [
            (row, columns, ratios[columns] / np.float32(norms[row]))
            for row, columns in active_set
        ]
        for _ in range(_SWEEPS_PER_CHECK):
            rng.shuffle(active_set)
            for row, columns, values in active_set:
                row_weights = weights[columns]
                gradient = signs[row] * (row_weights @ values + bias) - 1
                dual = min(max(duals[row] - gradient / hessian_diag[row], 0), cost)
                if step := float((dual - duals[row]) * signs[row]):
                    weights[columns] = row_weights + step * values
                    duals[row], bias = dual, bias + step * _BIAS_FEATURE**2
    return QualityModel(ratios, weights, bias)


def _fit_platt_scaling(margins: np.ndarray, is_positive: np.ndarray) -> list[float]:
    """Fit the slope and intercept for Platt scaling, with targets smoothed away from 0 and 1."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        return (
            log_loss(inputs @ params, targets),
            (sigmoid(inputs @ params) - targets) @ inputs,
        )

    return minimize(objective, 2).tolist()
