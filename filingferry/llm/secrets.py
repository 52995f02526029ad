"""Detect credentials in text with a trigram index, using only built-in DataFrame functions."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingferry.llm.frames import row_key, materialize_stage, with_lookup_columns
from filingferry.llm.trigrams import MATCH_ALL, build_postings, build_trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A secret type and the Java regex that detects it. The regex must not match an empty string.

    A match is valid if its capture ``group`` has at least ``min_length`` characters. Shorter
    matches are discarded, and the search resumes after them.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[^-]*(?:-[^-]+){0,8}-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s/:@]+:[^\s/@]+@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Add a ``secrets`` array of ``(start, end, kind)`` spans, sorted by start and then by rule.

    Positions are zero-based code point offsets, and the end is exclusive. Matches of one rule are
    leftmost and non-overlapping, but matches of different rules may overlap. Null or empty text
    yields an empty array. Each rule runs only on texts that contain its required trigrams, or on
    all texts if it requires none.
    """
    if not rules:
        raise ValueError("Give at least one rule")
    texts = docs.select(row_key().alias("key"), "text")
    kinds = F.lit([rule.kind for rule in rules])
    spans = F.transform(
        F.sort_array(F.collect_list(F.struct("start", "rule", "end"))),
        lambda span: span.withField("kind", kinds[span["rule"]]).dropFields("rule"),
    )
    spans_by_key = (
        _find_matches(_with_candidate_flags(texts, rules), rules)
        .groupBy("key")
        .agg(spans.alias("spans"))
    )
    return with_lookup_columns(
        docs,
        row_key(),
        materialize_stage(spans_by_key, "secrets"),
        64 * F.size("spans"),
        lambda lookup: {"secrets": F.coalesce(lookup["spans"], F.array())},
    )


def _with_candidate_flags(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Add ``may_match``, with one flag per rule for whether the text passes its trigram filter."""
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    vocabulary = sorted(set().union(*(query.vocabulary() for query in queries)))
    default_flags = F.lit([query == MATCH_ALL for query in queries])
    trigrams = F.collect_set(F.translate("trigram", ascii_uppercase, ascii_lowercase))
    hits = F.array(*(query.holds(F.col("trigrams")) for query in queries))
    candidates = (
        build_postings(texts)
        .filter(F.col("trigram").isin(vocabulary))
        .groupBy("key")
        .agg(trigrams.alias("trigrams"))
        .select("key", hits.alias("hits"))
        .filter(F.col("hits") != default_flags)
    )
    return with_lookup_columns(
        texts,
        F.col("key"),
        materialize_stage(candidates, "secret-candidates"),
        32 + len(rules),
        lambda lookup: {"may_match": F.coalesce(lookup["hits"], default_flags)},
    )


def _find_matches(candidates: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the verified matches as ``(key, rule, start, end)`` rows.

    Spark does not report match positions, so they are derived from a running sum of the match
    lengths and the gaps between them. Only these numbers are shuffled.
    """
    match_arrays = [
        F.when(F.col("may_match")[i], _measure_matches(rule))
        for i, rule in enumerate(rules)
    ]
    running_window = Window.partitionBy("key", "rule").orderBy("number")
    return (
        candidates.select(
            "key", F.posexplode(F.array(*match_arrays)).alias("rule", "matches")
        )
        .select("key", "rule", F.posexplode("matches").alias("number", "match"))
        .select("key", "rule", "number", "match.*")
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(running_window))
        .filter("counts")
        .select("key", "rule", (F.col("end") - F.col("length")).alias("start"), "end")
    )


def _measure_matches(rule: SecretRule) -> Column:
    """Return each match's preceding ``gap``, its ``length`` and a validity flag, ``counts``."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )
    measurements = F.transform(
        parts,
        lambda part: F.struct(
            F.length(part["gap"]).alias("gap"),
            F.length(part["match"]).alias("length"),
            (F.length(part["secret"]) >= rule.min_length).alias("counts"),
        ),
    )
    return F.when(text.rlike(rule.pattern), measurements)
