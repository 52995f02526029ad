"""A naive Bayes classifier that predicts domain probabilities for each text."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingferry.llm.arrays import to_list_array
from filingferry.llm.features import Indicators, SampleLimit, sample_labelled_documents
from filingferry.llm.frames import make_text_udf
from filingferry.llm.linear import iter_fold_masks
from filingferry.llm.words import NOT_SPACE, Words

_FEATURE_BITS = 18
_SMOOTHING_COUNT = 0.5
_CONFIDENCE_GRID = np.append(0, np.geomspace(0.01, 4, 24))


def _extract_features(words: Words) -> Indicators:
    return Indicators.of_ngrams(words, [(words.hashes(), 1)], _FEATURE_BITS)


@dataclass(frozen=True)
class DomainModel:
    """Per-domain log priors and log word frequencies, up to an additive constant.

    Naive Bayes is overconfident, so each text's log-likelihood is divided by the square root of its
    feature count and scaled by ``confidence``, an inverse temperature tuned on held-out texts.
    """

    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_rates: np.ndarray
    confidence: float = 1.0

    def evidence(self, features: Indicators) -> np.ndarray:
        """Return the length-normalized log-likelihood for each text and domain."""
        log_likelihoods = np.column_stack(
            [features.dot(rates) for rates in self.log_rates]
        )
        return (
            log_likelihoods / np.sqrt(np.maximum(np.diff(features.offsets), 1))[:, None]
        )

    def log_posteriors(self, log_likelihoods: np.ndarray) -> np.ndarray:
        """Return the log posterior probability for each text and domain."""
        logits = self.log_priors + self.confidence * log_likelihoods
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)

    def membership(self, text: Column | str) -> Column:
        """Return a struct of ``n_tokens`` (whitespace-delimited) and per-domain ``posteriors``.

        Null or empty text has zero tokens, and its posteriors equal the priors from the sample.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            words = Words.of(texts, NOT_SPACE)
            probabilities = np.zeros(0)
            if self.domains:
                probabilities = np.exp(
                    self.log_posteriors(self.evidence(_extract_features(words)))
                ).ravel()
            posteriors = to_list_array(
                np.arange(len(texts) + 1) * len(self.domains), probabilities
            )
            return pa.StructArray.from_arrays(
                [words.counts, posteriors], ["n_tokens", "posteriors"]
            )

        return make_text_udf(
            predict_batch, "struct<n_tokens: long, posteriors: array<double>>"
        )(text)


def fit_domain_model(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str] | None = None,
    limit: SampleLimit = SampleLimit(),
) -> DomainModel:
    """Fit a domain classifier on a bounded sample, using ``(doc_id, domain)`` rows as ``labels``.

    If ``domains`` is given, other labels are ignored. The model includes only the domains present
    in the sample.
    """
    labels = labels.select("doc_id", "domain")
    if domains is not None:
        labels = labels.filter(F.col("domain").isin(list(domains)))
    features, sample = sample_labelled_documents(
        docs, labels, lambda texts: _extract_features(Words.of(texts, NOT_SPACE)), limit
    )
    domain_names, class_ids = np.unique(
        sample["domain"].to_numpy(), return_inverse=True
    )
    if not len(domain_names):
        return DomainModel((), np.zeros(0), np.zeros((0, 0)))
    # Use the same smoothing term for all domains so that unseen words don't favour any of them.
    smoothing = _SMOOTHING_COUNT * len(domain_names) / max(len(features.columns), 1)

    def fit(train_mask: np.ndarray) -> DomainModel:
        class_masks = [
            train_mask & (class_ids == class_id)
            for class_id in range(len(domain_names))
        ]
        log_rates = np.zeros((len(domain_names), features.n_columns), np.float32)
        for class_id, counts in enumerate(map(features.counts, class_masks)):
            log_rates[class_id] = np.log1p(counts / max(counts.sum(), 1) / smoothing)
        return DomainModel(
            tuple(domain_names),
            np.log([mask.sum() + 1 for mask in class_masks]),
            log_rates,
        )

    holdout_mask = next(iter_fold_masks(len(features)))
    calibration_model = fit(~holdout_mask)
    log_likelihoods = calibration_model.evidence(features)

    def score_holdout(confidence: float) -> float:
        log_posteriors = replace(
            calibration_model, confidence=confidence
        ).log_posteriors(log_likelihoods)
        return log_posteriors[holdout_mask, class_ids[holdout_mask]].sum()

    return replace(
        fit(np.ones(len(features), bool)),
        confidence=max(_CONFIDENCE_GRID, key=score_holdout),
    )
