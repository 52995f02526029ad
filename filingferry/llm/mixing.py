"""Corpus resampling to target token shares per domain, with soft domain membership.

A document counts towards each domain by its posterior probability. Rates are fitted by least
squares on the domains' expected token totals, with accelerated projected gradient steps (Beck and
Teboulle, 2009). Sources are known exactly, and their totals can be included in the same fit. The
rates stay in a DataFrame; each step collects one total per source and domain.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingferry.llm.domains import DomainModel
from filingferry.llm.frames import (
    row_key,
    materialize_stage,
    unique_column_name,
    with_lookup_columns,
)
from filingferry.sources.scratch import new_scratch_folder, temporary_scratch
from filingferry.sources.tables import save_table

_log = logging.getLogger(__name__)

_STEPS_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class MixSettings:
    """Settings for fitting rates and sampling documents.

    The mix has ``size`` times the corpus's tokens, and each document's sampling rate is capped at
    ``max_rate``. Fitting stops when every domain is within ``tolerance`` of its share, when
    the loss plateaus, or after ``max_steps``.
    """

    size: float = 1.0
    max_rate: float = 8.0
    tolerance: float = 1e-4
    max_steps: int = 100
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """Fitted sampling rates, with the target and expected token counts per domain."""

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]

    def annotate(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``posteriors``, ``rate`` and ``n_copies`` to the fitted documents.

        ``n_copies`` is the rate, stochastically rounded using a hash of the document so that its
        expected value is the rate and task retries are deterministic.
        """
        columns = ("n_tokens", "posteriors", "rate", "n_copies")
        row_bytes = 64 + 32 * len(self.target_tokens)
        return with_lookup_columns(
            docs,
            row_key(),
            self.rates,
            row_bytes,
            lambda row: {c: row[c] for c in columns},
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return ``n_copies`` rows for each fitted document, numbered from 1 in ``copy``."""
        count_col = unique_column_name(docs, "_n_copies")
        count_overrides = self.rates.select("key", "n_copies").filter("n_copies != 1")
        docs_with_counts = with_lookup_columns(
            docs,
            row_key(),
            count_overrides,
            8,
            lambda row: {count_col: F.coalesce(row["n_copies"], F.lit(1))},
        )
        copy_number = F.explode(F.sequence(F.lit(1), F.col(count_col)))
        return (
            docs_with_counts.filter(F.col(count_col) > 0)
            .withColumn("copy", copy_number)
            .drop(count_col)
        )


def fit_mix(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    settings: MixSettings = MixSettings(),
    *,
    keep_unweighted: bool = False,
    source: str | None = None,
) -> Mix:
    """Fit a sampling rate for each document so that domain token shares match ``weights``.

    Weights are normalized to sum to 1 over the model's domains, and missing weights default to 0.
    Infeasible targets are approximated as closely as possible, with a warning. Texts without
    tokens get a rate of 0, and every duplicate row is counted. If none of the model's domains has
    a weight, the domains keep their shares.

    With ``keep_unweighted``, a domain without a weight keeps its share, and the weights divide the
    rest. ``source`` names a column whose values should also get equal token counts; a source
    that is too small is capped by ``max_rate``. Rows with a null source keep their
    share, and duplicate rows are attributed to their minimum source value.
    """
    if (
        min(weights.values(), default=0) < 0
        or not 0 < settings.size <= settings.max_rate
    ):
        raise ValueError(
            "Weights can't be negative, and size must be above 0 and up to max_rate"
        )
    spark = docs.sparkSession
    source_col = (
        (F.lit(None) if source is None else docs[source]).cast("string").alias("source")
    )
    with temporary_scratch(spark):
        memberships = materialize_stage(
            docs.select(
                row_key().alias("key"),
                source_col,
                model.membership("text").alias("member"),
            )
            .groupBy("key")
            .agg(
                F.first("member").alias("member"),
                F.min("source").alias("source"),
                F.count("*").alias("n_rows"),
            )
            .select("key", "member.*", "source", "n_rows"),
            "memberships",
        )
        memberships, n_sources = _with_source_indices(memberships)
        n_domains = len(model.domains)
        available_tokens = _totals(memberships, F.lit(1.0), n_domains, n_sources)
        domain_weights = np.array(
            [weights.get(d, np.nan if keep_unweighted else 0.0) for d in model.domains]
        )
        targets = _compute_token_targets(available_tokens, domain_weights, settings)
        rates, totals = _fit_rates(
            memberships, available_tokens, targets, n_domains, settings
        )
        domain_tokens = targets[:n_domains], totals[:n_domains]
        uniform_draw = F.shiftrightunsigned(
            F.xxhash64("key", F.lit(settings.seed)), 11
        ) / float(1 << 53)
        domains = F.lit(list(model.domains)).cast("array<string>")
        rates = rates.select(
            "key",
            "n_tokens",
            F.map_from_arrays(domains, "posteriors").alias("posteriors"),
            "rate",
            F.floor(F.col("rate") + uniform_draw).alias("n_copies"),
        )
        rates = save_table(rates, new_scratch_folder(spark, "mix-rates"))
    return Mix(
        rates,
        *(
            dict(zip(model.domains, counts.tolist(), strict=True))
            for counts in domain_tokens
        ),
    )


def _with_source_indices(memberships: DataFrame) -> tuple[DataFrame, int]:
    """Index sources from 1, with 0 for null. Also return the index count, or 0 if all are null."""
    names = sorted(
        name for (name,) in memberships.select("source").dropna().distinct().collect()
    )
    if not names:
        return memberships.withColumn("source", F.lit(0)), 0
    source_indices = pa.table(
        {"source": names, "number": np.arange(1, len(names) + 1, dtype=np.int32)}
    )
    lookup = F.broadcast(memberships.sparkSession.createDataFrame(source_indices))
    indexed = memberships.join(lookup, "source", "left").withColumn(
        "source", F.zeroifnull("number")
    )
    return materialize_stage(indexed.drop("number"), "memberships"), len(names) + 1


def _totals(
    memberships: DataFrame, rate: Column, n_domains: int, n_sources: int
) -> np.ndarray:
    """Return the expected token counts per domain, followed by those per source."""
    tokens = rate * F.col("n_tokens") * F.col("n_rows")
    domain_sums = [
        F.sum(tokens * F.col("posteriors")[domain]) for domain in range(n_domains)
    ]
    by_source = memberships.groupBy("source").agg(F.sum(tokens), F.array(*domain_sums))
    totals = np.zeros(n_domains + n_sources)
    for source, total, by_domain in sorted(by_source.coalesce(1).collect()):
        totals[:n_domains] += by_domain
        if n_sources:
            totals[n_domains + source] = total
    return totals


def _compute_token_targets(
    available_tokens: np.ndarray, weights: np.ndarray, settings: MixSettings
) -> np.ndarray:
    """Return the target token counts per domain, followed by those per source.

    A domain whose weight is NaN keeps its share.
    """
    targets = settings.size * available_tokens
    max_tokens = settings.max_rate * available_tokens
    domain_targets = targets[: len(weights)]
    source_targets = targets[len(weights) :]
    has_weight = ~np.isnan(weights)
    if weights[has_weight].sum():
        domain_targets[has_weight] = (
            weights[has_weight]
            / weights[has_weight].sum()
            * domain_targets[has_weight].sum()
        )
    if source_targets.sum():
        # Source targets must not compensate for the shortfall of an underrepresented domain.
        shortfall = np.maximum(domain_targets - max_tokens[: len(weights)], 0).sum()
        source_targets *= 1 - shortfall / source_targets.sum()
        source_targets[1:] = _allocate_evenly(
            source_targets[1:].sum(), max_tokens[len(weights) + 1 :]
        )
    return targets


def _allocate_evenly(total: float, limits: np.ndarray) -> np.ndarray:
    """Divide a total into parts that are as equal as their limits allow."""
    allocations = np.zeros(len(limits))
    for n_allocated, index in enumerate(np.argsort(limits)):
        allocations[index] = min(limits[index], total / (len(limits) - n_allocated))
        total -= allocations[index]
    return allocations


def _fit_rates(
    memberships: DataFrame,
    available_tokens: np.ndarray,
    targets: np.ndarray,
    n_domains: int,
    settings: MixSettings,
) -> tuple[DataFrame, np.ndarray]:
    """Return the memberships with a fitted ``rate``, and the expected tokens per domain and source.

    Each squared error is divided by at least its available tokens, and each document's step by its
    tokens. With sources every token counts twice, and the step is halved. The gradient's Lipschitz
    constant is then at most 1, so no line search is needed.
    """
    rate = F.col("rate")
    previous_rate = F.col("previous")
    initial_rate = F.when(F.col("n_tokens") > 0, float(settings.size)).otherwise(0.0)
    max_rate = F.when(F.col("n_tokens") > 0, float(settings.max_rate)).otherwise(0.0)
    memberships = memberships.withColumns(
        {"rate": initial_rate, "previous": initial_rate}
    )
    totals = previous_totals = settings.size * available_tokens
    if not available_tokens.sum():
        return memberships, totals
    n_sources = len(available_tokens) - n_domains
    n_groupings = bool(n_domains) + bool(n_sources)
    token_tolerance = settings.tolerance * totals.sum() / n_groupings
    # A domain with too few tokens to reach its target must not pull the others away from theirs.
    scales = np.maximum(available_tokens, np.maximum(targets / settings.max_rate, 1e-9))

    def loss(totals: np.ndarray) -> float:
        return np.sum((totals - targets) ** 2 / scales)

    n_improving_steps = 0
    for step in range(1, settings.max_steps + 1):
        if np.abs(totals - targets).max() <= token_tolerance:
            break
        momentum = n_improving_steps / (n_improving_steps + 3)
        errors = (
            (totals + momentum * (totals - previous_totals) - targets)
            / scales
            / n_groupings
        )
        gradient = sum(
            F.col("posteriors")[k] * float(errors[k]) for k in range(n_domains)
        )
        if n_sources:
            gradient += F.lit(errors[n_domains:])[F.col("source")]
        updated_rate = rate + momentum * (rate - previous_rate) - gradient
        projected_rate = F.least(F.greatest(updated_rate, F.lit(0.0)), max_rate)
        memberships = memberships.withColumns(
            {"rate": projected_rate, "previous": rate}
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            memberships = materialize_stage(memberships, "rates")
        previous_totals, totals = totals, _totals(
            memberships, rate, n_domains, n_sources
        )
        has_improved = loss(totals) < (1 - settings.tolerance) * loss(previous_totals)
        if not (has_improved or momentum):
            break
        n_improving_steps = n_improving_steps + 1 if has_improved else 0
    if np.abs(totals - targets).max() > token_tolerance:
        message = "The mix gets %s tokens by domain, then by any source, not %s"
        _log.warning(message, totals.round(), targets.round())
    return memberships, totals
