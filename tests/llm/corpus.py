"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
import string
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from tests.support import to_multiset, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "_FACTS",
    "_group",
    "_found",
    "_value",
    "_n_copies",
    "chunks",
    "a.b",
)


def generate_words(seed, n_words, vocabulary=5000):
    randrange = random.Random(seed).randrange
    return [f"w{randrange(vocabulary)}" for _ in range(n_words)]


def generate_text(seed, n_words):
    return " ".join(generate_words(seed, n_words))


def make_edge_case_documents():
    """Return rows with null, empty or very long text, null or duplicate IDs, and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r "),
        (None, None),
        (None, generate_text("no id", 30)),
        (9004, generate_text("same id", 30)),
        (9004, generate_text("other text", 30)),
        *[(9005, generate_text("same row", 30))] * 2,
        (9006, generate_text("long", 60_000)),
        (9007, "x" * 1_200_000),
    ]


def create_df_with_conflicting_columns(spark, schema, rows):
    """Create a DataFrame with ``CONFLICTING_COLUMNS`` added, each holding its own name."""
    return create_df(spark, schema, rows).select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def check_passthrough_and_collect(df):
    """Collect ``df``, asserting that column names are unique and the extra columns are unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def assert_matches_sql(df, lake, query):
    with duckdb.connect() as connection:
        for table_path in Path(lake).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        expected = connection.sql(query)
        assert df.columns == expected.columns
        assert to_multiset(df) == to_multiset(expected.fetchall())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
