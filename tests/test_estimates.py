"""Tests that approximate results stay within their documented error bounds."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from filingferry.operators.estimates import (
    balance_batches,
    key_filter,
    probe_bloom_filter,
)
from filingferry.plans import index, mirror
from filingferry.plans.common_sql import ACCESSIONS, SOURCE
from filingferry.sources.tables import save_table
from tests.support import (
    to_multiset,
    get_document_name,
    create_df,
    read_lake_rows,
    run_sql,
)


def test_distinct_counts_are_within_five_percent(spark, large_lake):
    _, exact = run_sql(
        large_lake,
        """SELECT year(filing_date) AS y, month(filing_date) AS m, count(*),
                  count(DISTINCT accession_number), count(DISTINCT cik)
           FROM filings WHERE filing_date IS NOT NULL GROUP BY ROLLUP (y, m)""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in index.approx_index_counts(spark, large_lake).collect()
    }
    assert len(estimates) == len(exact)
    for year, month, n_rows, *distinct_counts in exact:
        assert estimates[year, month][0] == n_rows
        assert estimates[year, month][1:] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, large_lake):
    _, groups = run_sql(
        large_lake,
        f"""WITH {ACCESSIONS}, {SOURCE} SELECT submission_type, list(source_bytes)
            FROM accessions JOIN source USING (accession_number) GROUP BY ALL""",
    )
    estimates = {
        row[0]: row[1:]
        for row in index.approx_size_quantiles(spark, large_lake).collect()
    }
    assert len(estimates) == len(groups)
    for form, sizes in groups:
        count, *quantiles, max_size = estimates[form]
        assert (count, max_size) == (len(sizes), max(sizes))
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in sizes
            assert sum(size <= value for size in sizes) >= (probability - 0.005) * count
            assert sum(size < value for size in sizes) <= (probability + 0.005) * count


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark, tmp_path):
    keys_df = spark.range(400_000).withColumn(
        "object_key", F.format_string("filings/%018d.sgml", "id")
    )
    bloom_filter_df = save_table(
        key_filter(keys_df.filter("id < 300000")), f"{tmp_path}/filter"
    )
    assert (
        sum(file.stat().st_size for file in Path(tmp_path).rglob("*.parquet"))
        <= 4 * 300_000
    )
    hits_df = probe_bloom_filter(keys_df, bloom_filter_df).filter("maybe_mirrored")
    assert hits_df.filter("id < 300000").count() == 300_000
    assert hits_df.filter("id >= 300000").count() <= 0.015 * 100_000


def test_empty_bloom_filter_matches_no_keys(spark):
    keys_df = create_df(spark, "object_key string", [("a",), ("",)])
    assert to_multiset(
        probe_bloom_filter(keys_df, key_filter(keys_df.limit(0)))
    ) == to_multiset([("a", False), ("", False)])


def test_approx_mirror_membership_is_within_error_bounds(spark, lake):
    mirrored_keys = {
        row["object_key"]
        for row in read_lake_rows(lake, "mirror_listing")
        if row["provider"] == "s3"
    }
    estimates = mirror.approx_mirror_membership(spark, lake).collect()
    confusion_matrix = Counter(
        (f"filings/{get_document_name(number)}" in mirrored_keys, maybe_mirrored)
        for number, maybe_mirrored in estimates
    )
    assert confusion_matrix[True, False] == 0 < confusion_matrix[True, True]
    assert (
        confusion_matrix[False, True]
        <= 0.02 * (confusion_matrix[False, True] + confusion_matrix[False, False]) + 5
    )


def assert_balanced(rows, n_batches):
    target_bytes = sum(size for _, size, _ in rows) / n_batches
    assert {batch for _, _, batch in rows} <= set(range(1, n_batches + 1))
    for batch_no in range(1, n_batches + 1):
        sizes = [size for _, size, batch in rows if batch == batch_no]
        assert sum(sizes) <= target_bytes + max(sizes, default=0)


@pytest.mark.parametrize("sizes", [[], [0, 0, 0], [10**12, *range(60), 0]])
def test_batches_are_balanced_regardless_of_row_order(spark, as_if_large, sizes):
    objects = list(enumerate(sizes))
    forward_result, reversed_result = (
        balance_batches(
            create_df(spark, "accession_number long, size_bytes long", rows), 4
        ).collect()
        for rows in (objects, objects[::-1])
    )
    assert to_multiset(forward_result) == to_multiset(reversed_result)
    assert to_multiset(row[:2] for row in forward_result) == to_multiset(objects)
    assert_balanced(forward_result, 4)


def test_backfill_batches_are_balanced(spark, lake):
    rows = index.balanced_batches(spark, lake).collect()
    _, expected = run_sql(
        lake,
        f"""WITH {SOURCE} SELECT accession_number, source_bytes
            FROM source SEMI JOIN filings USING (accession_number)""",
    )
    assert to_multiset(row[:2] for row in rows) == to_multiset(expected)
    assert_balanced(rows, 16)
