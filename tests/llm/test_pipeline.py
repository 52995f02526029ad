"""Tests for the corpus pipeline stages on the sample lake with injected test rows and edge cases."""

import corpus_pipeline
from filingferry.llm.frames import materialize_stage
from tests.llm import corpus
from tests.support import create_df, read_lake_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_handles_its_target_cases(spark, lake):
    high_quality_ids = {
        row["doc_id"] for row in read_lake_rows(lake, "labels") if row["quality"]
    }
    sample_rows = read_lake_rows(lake, "documents")
    words = [
        w
        for row in sample_rows
        if row["doc_id"] in high_quality_ids
        for w in row["text"].split()
    ][::-7]
    # Build new text for the injected documents by reordering words from the sample.
    passages = [" ".join(words[start : start + 60]) for start in range(0, 60 * 40, 60)]
    injected_texts = {
        5001: passages[0],
        5002: "!! ".join(passages[1].upper().split()),
        5003: "\n".join(passages[2:20]),
        5004: "\n".join(passages[2:20]),
        5005: "\n".join(passages[20:35] + passages[2:20]),
        5006: passages[35],
        5007: passages[35] + " the end",
        5008: f"{passages[36]} {read_lake_rows(lake, 'benchmark')[0]['text']} {passages[37]}",
    }
    extra_rows = [
        *injected_texts.items(),
        (5001, passages[0]),
        *corpus.make_edge_case_documents(),
    ]
    rows = sample_rows + [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in extra_rows
    ]
    docs = corpus.create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, rows)

    input_dtypes, rows_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_stage(stage(spark, docs, lake), name)
        rows_by_stage[name] = corpus.check_passthrough_and_collect(docs)
        assert all(row.n_chars == len(row.text or "") for row in rows_by_stage[name])

    def get_retained_ids(stage_name):
        return sorted(
            row.doc_id
            for row in rows_by_stage[stage_name]
            if row.doc_id in injected_texts
        )

    assert get_retained_ids("quality_classifier") == [
        5001,
        5001,
        5003,
        5004,
        5005,
        5006,
        5007,
        5008,
    ]
    assert get_retained_ids("line_dedup") == [5001, 5001, 5003, 5005, 5006, 5007, 5008]
    assert get_retained_ids("jaccard_join") == [5001, 5003, 5005, 5006, 5008]
    assert get_retained_ids("decontamination") == [5001, 5003, 5005, 5006]
    texts = {row.doc_id: row.text for row in rows_by_stage["decontamination"]}
    assert (
        texts[5003] == injected_texts[5003]
        and passages[34] in texts[5005]
        and passages[19] not in texts[5005]
    )

    def get_english_share(rows):
        token_counts = [(row.lang, len(row.text.split())) for row in rows if row.lang]
        return sum(n for lang, n in token_counts if lang == "en") / sum(
            n for _, n in token_counts
        )

    assert (
        get_english_share(rows_by_stage["decontamination"])
        > 0.55
        > get_english_share(rows_by_stage["source_mixing"])
    )


def test_handles_empty_lake(spark, tmp_path):
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": "doc_id long, quality int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        create_df(spark, schema, []).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, tmp_path).collect() == []
