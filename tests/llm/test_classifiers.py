"""Tests for the quality and toxicity classifiers: held-out accuracy, sample limits and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from filingferry.llm import queries, toxicity
from filingferry.llm.features import SampleLimit, sample_labelled_documents
from filingferry.llm.linear import minimize
from filingferry.llm.quality import fit_quality_model, extract_quality_features
from filingferry.llm.toxicity import fit_toxicity_chain, extract_toxicity_features
from tests.llm import corpus
from tests.support import to_multiset, create_df, read_lake_rows, write_table

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def labelled_documents(spark):
    """Return synthetic documents and labels covering all-caps text, insults, threats and edge cases."""
    rows = corpus.make_edge_case_documents()
    labels = [(None, 1, 0), (1, None, None), (9001, 0, 1), (77, 1, 0)]
    for n in range(120):
        text = corpus.generate_text(n, 30) + ["", "", " idiot", " grrr kill"][n % 4]
        rows.append((n, text if n % 3 else text.upper().replace(" ", "!! ")))
        labels.append((n, int(n % 3 > 0), int(n % 4 > 1)))
    return corpus.create_df_with_conflicting_columns(
        spark, corpus.DOCUMENTS_SCHEMA, rows
    ), create_df(spark, LABELS_SCHEMA, labels)


def test_quality_on_held_out_documents(spark, large_lake):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_lake_rows(large_lake, "labels")
    }
    rows = queries.quality_classifier(spark, large_lake).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.98 * len(predictions) > 0


def test_held_out_labels_do_not_affect_scores(spark, lake, tmp_path):
    labels = read_lake_rows(lake, "labels")
    for row in labels:
        row["quality"] ^= zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    write_table(tmp_path / "labels.parquet", LABELS_SCHEMA, labels)
    write_table(
        tmp_path / "documents.parquet",
        corpus.DOCUMENTS_SCHEMA,
        read_lake_rows(lake, "documents"),
    )
    assert to_multiset(queries.quality_classifier(spark, tmp_path)) == to_multiset(
        queries.quality_classifier(spark, lake)
    )


def test_toxicity_on_held_out_documents(spark, large_lake):
    docs, labels = (
        queries.read_table(spark, large_lake, name) for name in ("documents", "labels")
    )
    chain = fit_toxicity_chain(docs, labels.filter("doc_id % 4 != 0"))
    is_flagged = chain.probabilities("text")["toxic"] >= queries.MIN_TOXICITY
    held_out_df = docs.join(labels.filter("doc_id % 4 = 0"), "doc_id")
    rows = held_out_df.select("quality", "toxic", is_flagged).collect()
    # Low-quality text can be labelled toxic without any abusive words, so recall is highest on prose.
    confusion_matrix = to_multiset(
        [row[1:] for row in rows if row.quality == 1 or row.toxic == 0]
    )
    assert confusion_matrix[1, True] >= 19 * max(
        confusion_matrix[1, False], confusion_matrix[0, True], 1
    )
    assert np.mean([flagged for _, toxic, flagged in rows if toxic]) >= 0.85


def test_toxicity_query_scores_every_document(spark, lake):
    rows = queries.toxicity(spark, lake).collect()
    assert len(rows) == len(read_lake_rows(lake, "documents"))
    assert all(row.toxic == (row.score >= 0.5) for row in rows)
    assert 0.05 < np.mean([row.toxic for row in rows]) < 0.2


def test_classifiers_handle_edge_cases(spark):
    docs, labels = labelled_documents(spark)
    score_cols = {
        "score": fit_quality_model(docs, labels).score("text"),
        "p": fit_toxicity_chain(docs, labels).probabilities("text"),
    }
    rows = corpus.check_passthrough_and_collect(docs.withColumns(score_cols))
    assert all(0 <= value <= 1 for row in rows for value in (row.score, *row.p))
    assert len({(row.score, row.p) for row in rows if not row.text}) == 1
    for row in (row for row in rows if row.doc_id in range(120)):
        assert (row.score >= 0.7) == (row.doc_id % 3 > 0)
        flags = [value >= 0.5 for value in (row.p.insult, row.p.threat, row.p.toxic)]
        assert flags == [row.doc_id % 4 == 2, row.doc_id % 4 == 3, row.doc_id % 4 > 1]
        assert row.p.contempt == 0


@pytest.mark.parametrize(("given", "expected"), [([], (1, 0)), ([(1, 0, 1)], (0, 1))])
def test_handles_empty_or_single_class_labels(spark, given, expected):
    docs = create_df(spark, corpus.DOCUMENTS_SCHEMA, [(1, "text")])
    labels = create_df(spark, LABELS_SCHEMA, given)
    score_cols = [
        fit_quality_model(docs, labels).score("text"),
        fit_toxicity_chain(docs, labels).probabilities("text")["toxic"],
    ]
    assert to_multiset(docs.select(score_cols)) == to_multiset([expected])
    assert docs.limit(0).select(score_cols).collect() == []


def test_sample_respects_limits_and_ignores_row_order(spark):
    docs = create_df(
        spark, corpus.DOCUMENTS_SCHEMA, [(n, f"text {n:05d}") for n in range(200)] * 2
    )
    labels = docs.select("doc_id", F.col("doc_id").alias("label"))
    _, row_limited = sample_labelled_documents(
        docs, labels, extract_quality_features, SampleLimit(max_rows=30)
    )
    repartitioned_df = docs.repartition(3, "text")
    features, byte_limited = sample_labelled_documents(
        repartitioned_df, labels, extract_quality_features, SampleLimit(99, 305)
    )
    assert row_limited == byte_limited
    assert len(features) == len(row_limited["label"].unique()) == 30


def test_chained_models_train_on_out_of_fold_predictions():
    rng = np.random.default_rng(0)
    features = extract_toxicity_features(
        pa.array([corpus.generate_text(n, 200) for n in range(300)])
    )
    random_labels = rng.random(300) < 0.5
    chain = toxicity.fit_to_sample(
        features, {"first": random_labels, "second": random_labels}, penalty=0.01
    )
    # The first model overfits the random labels, but this must not leak into the second model.
    assert np.mean((chain.predict(features)[:, 0] > 0.5) == random_labels) > 0.9
    assert abs(chain.links["second"].chain_weights[1]) < 5


def test_minimize_solves_ill_conditioned_problem():
    curvatures = np.geomspace(1, 1000, 8)
    optimum = np.arange(8.0)

    def objective(x):
        return curvatures @ (x - optimum) ** 2, 2 * curvatures * (x - optimum)

    assert minimize(objective, 8) == pytest.approx(optimum, abs=1e-3)
