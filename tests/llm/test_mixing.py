"""Tests for data mixing, comparing expected and sampled token counts with their targets."""

import random

import numpy as np
import pytest

from filingferry.llm import queries
from filingferry.llm.domains import fit_domain_model
from filingferry.llm.mixing import MixSettings, fit_mix
from tests.llm import corpus
from tests.support import to_multiset, create_df, read_lake_rows

LABELS_SCHEMA = "doc_id long, domain string"
WEIGHTS = {"a": 4, "b": 3, "c": 3, "absent": 5}


@pytest.fixture(scope="module")
def blurred(spark):
    """Return documents and a model for three domains whose vocabulary overlap makes many posteriors uncertain."""
    rng = random.Random(0)
    rows = corpus.make_edge_case_documents()[:-2]
    labels = [(1, None), (2, "other")]
    for doc_id in range(900):
        domain_index = rng.choice([0, 0, 0, 1, 2])
        words = [
            f"w{rng.randrange(20) + 3 * domain_index}"
            for _ in range(rng.randrange(2, 12))
        ]
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, "abc"[domain_index]))
    docs = corpus.create_df_with_conflicting_columns(
        spark, corpus.DOCUMENTS_SCHEMA, rows
    )
    return docs, fit_domain_model(
        docs, create_df(spark, LABELS_SCHEMA, labels), list(WEIGHTS)
    )


def test_expected_tokens_match_targets(blurred, as_if_large):
    docs, model = blurred
    mix = fit_mix(docs, model, WEIGHTS, MixSettings(size=2))
    rows = corpus.check_passthrough_and_collect(mix.annotate(docs))
    assert np.mean([max(row.posteriors.values()) < 0.9 for row in rows]) > 0.3
    assert all(row.n_tokens == len((row.text or "").split()) for row in rows)
    assert all(row.rate >= 0 and abs(row.n_copies - row.rate) < 1 for row in rows)
    assert {row.rate for row in rows if not row.n_tokens} == {0}

    token_budget = 2 * sum(row.n_tokens for row in rows)
    for domain, share in {"a": 0.4, "b": 0.3, "c": 0.3}.items():
        expected = sum(row.rate * row.n_tokens * row.posteriors[domain] for row in rows)
        assert expected == pytest.approx(mix.expected_tokens[domain])
        assert expected / token_budget == pytest.approx(share, abs=1e-4)

    sampled_rows = [
        (row.doc_id, row.text, row.copy)
        for row in corpus.check_passthrough_and_collect(mix.sample(docs))
    ]
    assert to_multiset(sampled_rows) == to_multiset(
        (r.doc_id, r.text, n + 1) for r in rows for n in range(r.n_copies)
    )


def test_approximates_infeasible_targets_within_rate_bounds(blurred, caplog):
    docs, model = blurred
    mix = fit_mix(docs, model, {"c": 1}, MixSettings(max_rate=2, max_steps=12))
    rates = [row.rate for row in mix.rates.collect()]
    assert (min(rates), max(rates)) == (0, 2)
    assert mix.expected_tokens["c"] > 2 * mix.expected_tokens["a"]
    assert "tokens by domain" in caplog.text


def test_handles_empty_table_and_empty_labels(spark, blurred):
    docs, model = blurred
    assert fit_mix(docs.limit(0), model, WEIGHTS).sample(docs.limit(0)).collect() == []
    model_without_labels = fit_domain_model(
        docs, create_df(spark, LABELS_SCHEMA, []), list(WEIGHTS)
    )
    assert set(
        to_multiset(fit_mix(docs, model_without_labels, WEIGHTS).rates, "rate")
    ) == {(0,), (1,)}


def test_query_matches_true_language_shares_to_target_weights(spark, large_lake):
    languages = {
        row["doc_id"]: row["lang"] for row in read_lake_rows(large_lake, "documents")
    }
    rows = queries.source_mixing(spark, large_lake).collect()
    token_budget = sum(row.n_tokens for row in rows)
    for language, weight in queries.LANGUAGE_WEIGHTS.items():
        sampled_tokens = sum(
            r.n_copies * r.n_tokens for r in rows if languages[r.doc_id] == language
        )
        assert sampled_tokens / token_budget == pytest.approx(weight, abs=0.02)


def test_query_balances_sources_and_preserves_unweighted_language(spark, tmp_path):
    # Synthetic data: each word is a language code followed by a number.
    rng, rows = random.Random(0), []
    for doc_id, source in enumerate(
        ["hot"] * 250 + ["one", "other"] * 100 + [None] * 45 + ["tiny"] * 5
    ):
        language = ["en", "de", "es", "fr", "it"][doc_id % 5]
        text = " ".join(f"{language}{rng.randrange(40)}" for _ in range(20))
        rows.append((doc_id, text, language, source))
    docs = create_df(
        spark, f"{corpus.DOCUMENTS_SCHEMA}, lang string, source string", rows
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    results_by_id = {
        row.doc_id: row for row in queries.source_mixing(spark, tmp_path).collect()
    }

    def get_share(name):
        return sum(
            results_by_id[doc_id].rate for doc_id, _, *names in rows if name in names
        ) / len(rows)

    expected = {
        None: 0.09,
        "tiny": 0.08,
        **dict.fromkeys(["hot", "one", "other"], 0.83 / 3),
    }
    expected |= {"it": 0.2, "en": 0.32, "de": 0.16, "es": 0.16, "fr": 0.16}
    assert {name: get_share(name) for name in expected} == pytest.approx(
        expected, abs=1e-3
    )
    assert all(
        results_by_id[doc_id].p_it > 0.99
        for doc_id, _, language, _ in rows
        if language == "it"
    )
