"""Predefined queries that apply the corpus operators to the tables of a data lake.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingferry.llm import jaccard, warc
from filingferry.llm.contamination import find_contamination
from filingferry.llm.domains import fit_domain_model
from filingferry.llm.frames import materialize_stage
from filingferry.llm.line_chunks import remove_repeated_chunks
from filingferry.llm.main_text import extract_main_text
from filingferry.llm.mixing import Mix, fit_mix
from filingferry.llm.quality import QualityModel, fit_quality_model
from filingferry.llm.search import top_inner_products
from filingferry.llm.secrets import BASE_RULES, find_secrets
from filingferry.llm.toxicity import SEED_WORDS, fit_toxicity_chain
from filingferry.operators.skew import salted_join
from filingferry.sources.scratch import new_scratch_folder
from filingferry.sources.tables import table_path

MIN_QUALITY = 0.7
MIN_TOXICITY = 0.5
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def read_table(spark: SparkSession, lake: str, name: str) -> DataFrame:
    """Read a corpus table from the lake, with all of its columns."""
    return spark.read.parquet(table_path(lake, name))


def jaccard_join(spark: SparkSession, lake: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and count each document's matches."""
    joined = jaccard.jaccard_join(
        read_table(spark, lake, "documents"), count_links=True
    )
    return joined.select("doc_id", "n_shingles", "component_id", "n_links")


def secret_scan(spark: SparkSession, lake: str) -> DataFrame:
    """Report the kinds and positions of the credentials in each document."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, lake, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def html_extraction(spark: SparkSession, lake: str) -> DataFrame:
    """Extract the article text from each web page."""
    articles = extract_main_text(read_table(spark, lake, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def warc_archive(spark: SparkSession, lake: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and return each record's metadata."""
    folder = new_scratch_folder(spark, "web-archive")
    files = warc.write_archives(read_table(spark, lake, "pages"), folder)
    records = materialize_stage(
        warc.read_archives(files, folder).select(
            "page_id",
            "record_type",
            F.coalesce("refers_to", "record_id").alias("response"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
        ),
        "archived-records",
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = records.filter(F.col("record_type") == "response")
    revisits = salted_join(
        records.filter(F.col("record_type") == "revisit").drop(*payload_cols),
        responses.select(
            "response", *payload_cols, F.col("page_id").alias("refers_to")
        ).distinct(),
        ["response"],
        "left",
        spread_by=["page_id"],
    )
    all_records = responses.unionByName(revisits, allowMissingColumns=True)
    return all_records.select("page_id", *payload_cols, "record_type", "refers_to")


def top_k_search(spark: SparkSession, lake: str) -> DataFrame:
    """Find the top 10 vectors by inner product for each vector whose id is divisible by 100."""
    vectors = read_table(spark, lake, "embeddings")
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors)


def decontamination(spark: SparkSession, lake: str) -> DataFrame:
    """Report each document's benchmark contamination, summarizing the matched items and spans."""
    docs, benchmark = (
        read_table(spark, lake, name) for name in ("documents", "benchmark")
    )
    spans = F.transform(
        "spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.array_join(spans, ",").alias("spans"),
    )


def line_dedup(spark: SparkSession, lake: str) -> DataFrame:
    """Remove duplicate chunks of lines from the documents, keeping the first occurrence."""
    deduplicated = remove_repeated_chunks(read_table(spark, lake, "documents"))
    return deduplicated.select("doc_id", "text", "n_lines_removed")


def toxicity(spark: SparkSession, lake: str) -> DataFrame:
    """Predict each document's probability of being toxic, overall and by category."""
    docs = read_table(spark, lake, "documents")
    chain = fit_toxicity_chain(docs, read_table(spark, lake, "labels"))
    return docs.select("doc_id", chain.probabilities("text").alias("p")).select(
        "doc_id",
        F.col("p.toxic").alias("score"),
        (F.col("p.toxic") >= MIN_TOXICITY).alias("toxic"),
        *(F.col("p")[category].alias(f"p_{category}") for category in SEED_WORDS),
    )


def fit_language_mix(spark: SparkSession, lake: str, docs: DataFrame) -> Mix:
    """Fit sampling rates for ``docs`` that match the language weights and balance the sources.

    The language classifier is trained on the lake. A language without a weight keeps its share.
    """
    labelled = read_table(spark, lake, "documents")
    language = F.nullif(F.lower(F.trim("lang")), F.lit(""))
    model = fit_domain_model(
        labelled, labelled.select("doc_id", language.alias("domain"))
    )
    return fit_mix(docs, model, LANGUAGE_WEIGHTS, keep_unweighted=True, source="source")


def source_mixing(spark: SparkSession, lake: str) -> DataFrame:
    """Compute document sampling rates that give every source and language its target share."""
    docs = read_table(spark, lake, "documents")
    mix = fit_language_mix(spark, lake, docs)
    annotated = mix.annotate(docs)
    posteriors = [
        F.coalesce(F.try_element_at("posteriors", F.lit(lang)), F.lit(0.0)).alias(
            f"p_{lang}"
        )
        for lang in LANGUAGE_WEIGHTS | mix.target_tokens
    ]
    return annotated.select(
        "doc_id", "source", "n_tokens", "rate", "n_copies", *posteriors
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_quality_model(spark: SparkSession, lake: str) -> QualityModel:
    """Train the quality classifier on the lake's labels, holding out a quarter of them."""
    labels = read_table(spark, lake, "labels").filter(~_is_held_out())
    return fit_quality_model(read_table(spark, lake, "documents"), labels)


def quality_classifier(spark: SparkSession, lake: str) -> DataFrame:
    """Predict each document's probability of being high quality."""
    scored = read_table(spark, lake, "documents").select(
        "doc_id",
        _is_held_out().alias("held_out"),
        train_quality_model(spark, lake).score("text").alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))
