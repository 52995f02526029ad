"""Build a training mix from raw documents: filter, deduplicate, decontaminate and resample.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data lake directory containing
the labelled documents and the benchmark. Every stage but the last preserves its input columns.
Null and empty texts are left to the quality classifier, pass through the next three stages and are
never sampled. Nulls in other columns and duplicate ids do not affect processing, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingferry.llm.contamination import drop_contaminated
from filingferry.llm.frames import materialize_stage, unique_column_name
from filingferry.llm.jaccard import drop_near_duplicates
from filingferry.llm.line_chunks import remove_repeated_chunks
from filingferry.llm.queries import (
    MIN_QUALITY,
    fit_language_mix,
    train_quality_model,
    read_table,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality classifier score of at least ``MIN_QUALITY``."""
    return docs.filter(train_quality_model(spark, sf_dir).score("text") >= MIN_QUALITY)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks, update ``n_chars`` and drop documents that become blank."""
    removed_count_col = unique_column_name(docs, "n_lines_removed")
    is_unchanged = F.col(removed_count_col) == 0
    return (
        remove_repeated_chunks(docs, count_column=removed_count_col)
        .filter(is_unchanged | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .drop(removed_count_col)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id."""
    return drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark passage, since nearby text may leak the answer."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def resample_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target source and language weights; ``copy`` indexes repeated samples."""
    return fit_language_mix(spark, sf_dir, docs).sample(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("source_mixing", resample_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_stage(stage(spark, docs, sf_dir), name)
    return docs
