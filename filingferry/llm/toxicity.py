"""Score toxicity with a chain of logistic models, each using earlier predictions as features.

See Read et al., "Classifier Chains for Multi-label Classification" (2011).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from filingferry.llm.features import Indicators, SampleLimit, sample_labelled_documents
from filingferry.llm.frames import make_text_udf
from filingferry.llm.linear import iter_fold_masks, log_loss, minimize, sigmoid
from filingferry.llm.words import ALPHANUMERIC, Words

# English keywords used to assign toxic texts to subcategories.
SEED_WORDS = {
    "threat": "kill murder stab shoot strangle hurt destroy".split(),
    "insult": "idiot stupid moron dumb fool clown loser jerk imbecile".split(),
    "contempt": "worthless pathetic disgusting trash garbage scum vermin filth".split(),
}

_STEM_BYTES = range(4, 9)
# A single word can determine the prediction, so feature hash collisions must be very rare.
_FEATURE_BITS = 31
_FEATURES_PER_CATEGORY = 500


def extract_toxicity_features(texts: pa.Array) -> Indicators:
    """Extract hashed word and prefix features. Prefixes act as language-independent stems."""
    words = Words.of(texts, ALPHANUMERIC)
    lengths = words.ends - words.starts
    # Hash a stem differently from the identically spelled whole word, which may be harmless.
    stems = [
        (words.hashes(n_bytes) + (lengths > n_bytes), 1) for n_bytes in _STEM_BYTES
    ]
    return Indicators.of_ngrams(words, [(words.hashes(), 1), *stems], _FEATURE_BITS)


@dataclass(frozen=True)
class CategoryModel:
    """One category's model. ``chain_weights`` holds the bias, then earlier categories' weights."""

    features: np.ndarray
    weights: np.ndarray
    chain_weights: np.ndarray

    def predict(self, texts: Indicators, chain_inputs: np.ndarray) -> np.ndarray:
        """Predict the category's probability, given a column of ones and earlier probabilities."""
        word_scores = texts.narrowed(self.features).dot(self.weights)
        return sigmoid(word_scores + chain_inputs @ self.chain_weights)


@dataclass(frozen=True)
class ToxicityChain:
    """A classifier chain with one model per category, in prediction order."""

    links: dict[str, CategoryModel]

    def predict(self, texts: Indicators) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        vocabulary = np.unique(
            np.concatenate([model.features for model in self.links.values()])
        )
        texts, chain_inputs = texts.narrowed(vocabulary), np.ones((len(texts), 1))
        for model in self.links.values():
            model = replace(model, features=vocabulary.searchsorted(model.features))
            chain_inputs = np.column_stack(
                [chain_inputs, model.predict(texts, chain_inputs)]
            )
        return chain_inputs[:, 1:]

    def probabilities(self, text: Column | str) -> Column:
        """Return a struct column of category probabilities. Null text is scored as empty text."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            columns = self.predict(extract_toxicity_features(texts)).T
            return pa.StructArray.from_arrays(list(columns), list(self.links))

        fields = ", ".join(f"`{name}`: double" for name in self.links)
        return make_text_udf(predict_batch, f"struct<{fields}>")(text)


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
    limit: SampleLimit = SampleLimit(),
    penalty: float = 0.003,
) -> ToxicityChain:
    """Fit ``categories``, which are binary columns of ``labels``, in order on a bounded sample.

    Labels are often just "toxic", so the chain starts with the subcategories in ``seed_words``.
    Their positive examples are the last category's positives that contain one of their seed words.
    Each model is trained on out-of-fold predictions from the earlier models, which match the
    uncertainty it will see at inference time. A category with no positive examples predicts 0.
    """
    if not categories or set(categories) & set(seed_words):
        raise ValueError(
            "Give at least one labelled category, and no seed words for any of them"
        )
    labels = labels.select("doc_id", *categories)
    texts, sample = sample_labelled_documents(
        docs, labels, extract_toxicity_features, limit
    )
    labelled_targets = {name: sample[name].to_numpy() == 1 for name in categories}
    seed_targets = {
        name: labelled_targets[categories[-1]] & _has_seed_word(texts, words)
        for name, words in seed_words.items()
    }
    return fit_to_sample(texts, seed_targets | labelled_targets, penalty)


def fit_to_sample(
    texts: Indicators, targets: Mapping[str, np.ndarray], penalty: float
) -> ToxicityChain:
    """Fit the chain on the features of a sample, in the order of ``targets``."""
    vocabulary, doc_freq = np.unique(texts.columns, return_counts=True)
    vocabulary = vocabulary[doc_freq > 1]
    texts = texts.narrowed(vocabulary)
    models = {}
    chain_inputs = np.ones((len(texts), 1))
    for name, target in targets.items():
        model = _fit_category_model(
            texts, chain_inputs, target, np.ones(len(texts), bool), penalty
        )
        models[name] = replace(model, features=vocabulary[model.features])
        if len(models) < len(targets):
            oof_predictions = np.zeros(len(texts))
            for held_out in iter_fold_masks(len(texts)):
                model = _fit_category_model(
                    texts, chain_inputs, target, ~held_out, penalty
                )
                oof_predictions[held_out] = model.predict(texts, chain_inputs)[held_out]
            chain_inputs = np.column_stack([chain_inputs, oof_predictions])
    return ToxicityChain(models)


def _has_seed_word(texts: Indicators, seed_words: Sequence[str]) -> np.ndarray:
    words = Words.of(pa.array([" ".join(seed_words)]), ALPHANUMERIC)
    features = Indicators.of_ngrams(words, [(words.hashes(), 1)], _FEATURE_BITS)
    return np.diff(texts.narrowed(features.columns).offsets) > 0


def _fit_category_model(
    texts: Indicators,
    chain_inputs: np.ndarray,
    target: np.ndarray,
    train_mask: np.ndarray,
    penalty: float,
) -> CategoryModel:
    """Fit a logistic regression on the ``train_mask`` rows, using the most indicative features.

    Each feature is scaled by its correlation with the target. This weakens regularization for the
    few predictive words and stops the many harmless words in a long text from inflating its score.
    """
    n_rows = train_mask.sum()
    n_positive = (train_mask & target).sum()
    if n_positive in (0, n_rows):
        chain_weights = np.append(
            np.inf if n_positive else -np.inf, np.zeros(chain_inputs.shape[1] - 1)
        )
        return CategoryModel(np.zeros(0, np.int64), np.zeros(0), chain_weights)

    positive_counts = texts.counts(train_mask & target)
    candidates = np.flatnonzero(positive_counts)
    rates = texts.counts(train_mask)[candidates] / n_rows
    prior = n_positive / n_rows
    covariances = np.maximum(positive_counts[candidates] / n_rows - rates * prior, 0)
    correlations = covariances / np.sqrt(
        rates * (1 - rates) * prior * (1 - prior) + 1e-12
    )
    top_indices = np.argsort(-correlations, kind="stable")[:_FEATURES_PER_CATEGORY]
    texts, scales, n_features = (
        texts.narrowed(candidates[top_indices]),
        correlations[top_indices],
        len(top_indices),
    )
    is_penalized = np.arange(n_features + chain_inputs.shape[1]) != n_features

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = (
            texts.dot(params[:n_features] * scales) + chain_inputs @ params[n_features:]
        )
        errors = (sigmoid(margins) - target) * train_mask
        penalized_params = params * is_penalized
        gradient = np.concatenate(
            [texts.totals(errors) * scales, errors @ chain_inputs]
        )
        loss = (
            log_loss(margins[train_mask], target[train_mask])
            + penalty / 2 * penalized_params @ penalized_params
        )
        return loss, gradient + penalty * penalized_params

    params = minimize(objective, len(is_penalized))
    return CategoryModel(
        candidates[top_indices], params[:n_features] * scales, params[n_features:]
    )
