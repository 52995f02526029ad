"""Tests for keyword filters, date spines, pagination and their query plans."""

from datetime import date, timedelta

import pytest

from filingferry import query_table
from filingferry.jobs.index_tables import publish_index
from filingferry.operators import lookup_counts, lookups, skew
from filingferry.operators.lookups import (
    build_date_spine,
    filter_table,
    lookup_filings,
    get_page,
)
from filingferry.plans.registry import all_plans
from tests.support import at, to_multiset, make_filing, create_df, list_shuffle_files


@pytest.fixture(scope="module")
def filings(spark):
    rows = [
        make_filing(1, cik=10, form="10-K", day=date(2024, 1, 1), xbrl=0),
        make_filing(2, cik=10, form="10-k", day=date(2024, 1, 31)),
        make_filing(3, cik=20, form="", day=date(2023, 2, 1)),
        make_filing(4, cik=30, form="a,b", day=None, xbrl=None),
    ]
    return create_df(spark, "filings", rows)


def collect_accession_numbers(df):
    return sorted(row.accession_number for row in df.collect())


def capture_plan_text(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({}, [1, 2, 3, 4]),
        ({"cik": None, "page_size": 1, "quiet": True}, [1, 2, 3, 4]),
        ({"cik": "10", "submissionType": "10-K"}, [1]),
        ({"contains_xbrl": 0}, [1]),
        ({"contains_xbrl": False}, [1]),
        ({"submission_type": ""}, [3]),
        ({"submission_type": ["a,b"]}, [4]),
        ({"cik": [10, "10", 30]}, [1, 2, 4]),
        ({"cik": {20}}, [3]),
        ({"cik": []}, []),
        ({"cik": (10.5, 20)}, [3]),
        ({"filing_date": ("2024-1-1", date(2024, 1, 31))}, [1, 2]),
        ({"filing_date": (None, "2024-01-01")}, [1, 3]),
        ({"filing_date": (None, None)}, [1, 2, 3]),
        ({"filing_date": ("2024-12-31", "2020-01-01")}, []),
    ],
)
def test_keyword_filters(filings, filters, expected):
    assert collect_accession_numbers(filter_table(filings, **filters)) == expected


@pytest.mark.parametrize(
    ("table", "filters", "message"),
    [
        ("nowhere", {}, "Unknown table: nowhere"),
        ("/no/such/folder", {}, "Unknown table"),
        ("filings", {"CIK": 1}, "Unknown column: CIK"),
        ("filings", {"cik": (1, 2, 3)}, "exactly two ends"),
    ],
)
def test_rejects_invalid_queries(spark, lake, table, filters, message):
    with pytest.raises(ValueError, match=message):
        query_table(spark, table, lake, **filters)


def test_queries_temp_view_by_name(spark, filings):
    filings.createOrReplaceTempView("few_filings")
    assert collect_accession_numbers(query_table(spark, "few_filings", cik=20)) == [3]


def test_lookup_accepts_all_accession_formats(filings):
    assert collect_accession_numbers(
        lookup_filings(filings, accession_number="0000000000-00-000002")
    ) == [2]
    assert collect_accession_numbers(
        lookup_filings(filings, accession_number=[1, "001", "0-3"])
    ) == [1, 3]
    assert collect_accession_numbers(
        lookup_filings(filings, accession_number=("0-3", None))
    ) == [3, 4]


@pytest.mark.parametrize(
    "other", [{"cik": 0}, {"submission_type": []}, {"filing_date": "2024-01-01"}]
)
def test_accession_filter_cannot_be_combined_with_other_filters(filings, other):
    with pytest.raises(ValueError, match="can't be combined"):
        lookup_filings(filings, accession_number=[1], **other)


def test_builds_date_spine_from_range_list_or_single_date(spark):
    expected = [(date(2024, 2, 28), 1), (date(2024, 2, 29), 2), (date(2024, 3, 1), 3)]
    assert to_multiset(
        build_date_spine(spark, ("2024-02-28", "2024-3-1"))
    ) == to_multiset(expected)
    assert to_multiset(
        build_date_spine(spark, ["2024-02-28", date(2024, 2, 29), "2024-2-28"])
    ) == to_multiset(expected[:2])
    assert to_multiset(build_date_spine(spark, "2024-02-28")) == to_multiset(
        expected[:1]
    )
    assert build_date_spine(spark, ("2024-01-03", "2024-01-01")).isEmpty()
    with pytest.raises(ValueError, match="Expected a day"):
        build_date_spine(spark, 20240101)
    with pytest.raises(ValueError, match="both ends"):
        build_date_spine(spark, ("2024-01-01", None))


@pytest.mark.parametrize("max_top_rows", [1000, 0], ids=["shallow", "deep"])
def test_pagination_returns_each_row_once(
    spark, as_if_large, monkeypatch, max_top_rows
):
    monkeypatch.setattr(lookups, "_MAX_TOP_ROWS", max_top_rows)
    values = [None, None, 1, 2, 2, 2, 2, 3, 4, 5]
    df = create_df(spark, "value int", [(value,) for value in reversed(values)])
    paged_rows = [
        row for page in (1, 2, 3, 4) for row in get_page(df, [], page, 4).collect()
    ]
    expected = [
        (pos, value, pos <= 8, 4 if pos <= 8 else 2)
        for pos, value in enumerate(values, 1)
    ]
    assert to_multiset(paged_rows) == to_multiset(expected)


def test_query_uses_predicate_pushdown_and_column_pruning(spark, lake, capsys):
    result_df = query_table(
        spark, "filings", lake, cik="7", filing_date=("2024-01-01", None)
    )
    plan = capture_plan_text(result_df.select("accession_number"), capsys)
    assert "EqualTo(cik,7)" in plan
    assert "GreaterThanOrEqual(filing_date,2024-01-01)" in plan
    assert "submission_type" not in plan


def test_published_index_supports_partition_pruning_by_year(
    spark, filings, tmp_path, capsys
):
    publish_index(filings, str(tmp_path))
    result_df = query_table(spark, f"{tmp_path}/published", filing_year=2024)
    assert collect_accession_numbers(result_df) == [1, 2]
    assert "PartitionFilters: [isnotnull(filing_year" in capture_plan_text(
        result_df, capsys
    )


@pytest.mark.parametrize("name", ["accession_formats", "request_params", "date_spine"])
def test_row_wise_plans_avoid_shuffles_and_python_udfs(spark, lake, capsys, name):
    plan = capture_plan_text(all_plans()[name](spark, lake), capsys)
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


@pytest.mark.parametrize("name", ["chunk_plan"])
def test_response_body_is_parsed_once(spark, lake, capsys, name):
    assert (
        capture_plan_text(all_plans()[name](spark, lake), capsys).count("parseJson")
        == 1
    )


def create_lookups_df(spark, requests):
    """Build a lookup requests DataFrame from (id, filters) pairs, all timestamped ``at(5)``."""
    return create_df(
        spark,
        "lookup_requests",
        [(n, 1, at(5), None, filters) for n, filters in requests],
    )


def make_cik_filter(cik):
    return "cik", "scalar", [str(cik)]


def filed(filter_type, *dates):
    return "filingDate", filter_type, list(dates)


@pytest.fixture
def totals(monkeypatch):
    """Capture the DataFrames returned by ``_index_totals`` during a test."""
    captured_dfs = []
    original_index_totals = lookup_counts._index_totals

    def spy_index_totals(*args, **kwargs):
        captured_dfs.append(original_index_totals(*args, **kwargs))
        return captured_dfs[-1]

    monkeypatch.setattr(lookup_counts, "_index_totals", spy_index_totals)
    return captured_dfs


def test_as_of_lookups_aggregate_only_requested_dates(spark, totals):
    daily_filings = [
        make_filing(n, day=date(2023, 1, 1) + timedelta(n)) for n in range(400)
    ]
    requests_df = create_lookups_df(
        spark, [(1, [make_cik_filter(1), filed("range", "2023-02-01", "2023-02-10")])]
    )
    counts_df = lookup_counts.count_changes(
        requests_df, create_df(spark, "filings", daily_filings)
    )
    assert to_multiset(counts_df) == to_multiset([(1, True, 10, 0, 0)])
    assert totals[0].count() == 10 + 1


def test_as_of_lookups_without_id_filters_compute_totals_without_join(
    spark, filings, totals, capsys
):
    counts_df = lookup_counts.count_changes(
        create_lookups_df(spark, [(1, [])]), filings
    )
    assert to_multiset(counts_df) == to_multiset([(1, True, 4, 0, 0)])
    assert "Join" not in capture_plan_text(totals[0], capsys)


def test_edge_case_counts_match_for_rarely_and_frequently_queried_filers(spark):
    days = [
        date(2024, 1, 1),
        date(2024, 1, 1),
        date(2024, 1, 31),
        date(2020, 5, 5),
        None,
    ]
    rows = [
        make_filing(n, cik, day=day)
        for cik in (1, 2, None)
        for n, day in enumerate(days)
    ]
    for cik in (1, 2):
        rows += [
            make_filing(0, cik),
            make_filing(2, cik, day=None, indexed=at(9)),
            make_filing(None, cik, None),
        ]
    # Each case is (date filters, number of matching stored rows, counts as of second 5).
    cases = [
        ([], 8, (5, 0, 0)),
        ([filed("range", None, None)], 6, (4, 0, 1)),
        ([filed("range", "2024-01-02", "2024-01-31")], 3, (2, 0, 1)),
        ([filed("list", "2020-05-05", "2024-01-01")], 3, (2, 0, 0)),
        ([filed("range", "2024-01-31", "2024-01-01")], 0, (0, 0, 0)),
        ([filed("list")], 0, (0, 0, 0)),
    ]
    ciks = [1, 2, 2]
    lookup_cases = list(enumerate((cik, *case) for cik in ciks for case in cases))
    requests = [
        (n, [make_cik_filter(cik), *date_filters])
        for n, (cik, date_filters, *_) in lookup_cases
    ]
    # A duplicated lookup ID yields two rows, each with the sum of both lookups' counts.
    input_dfs = create_lookups_df(spark, [*requests, requests[-4]]), create_df(
        spark, "filings", rows
    )
    duplicate_id = requests[-4][0]
    expected_matches = [
        (n, True, n_rows, 1) for n, (*_, n_rows, _) in lookup_cases if n != duplicate_id
    ]
    expected_changes = [
        (n, True, *counts) for n, (*_, counts) in lookup_cases if n != duplicate_id
    ]
    assert to_multiset(lookup_counts.count_matches(*input_dfs)) == to_multiset(
        expected_matches + [(duplicate_id, True, 6, 1)] * 2
    )
    assert to_multiset(lookup_counts.count_changes(*input_dfs)) == to_multiset(
        expected_changes + [(duplicate_id, True, 4, 0, 2)] * 2
    )


@pytest.mark.parametrize(
    "asked", [[], [(1, [("ticker", "scalar", ["x"])])]], ids=["none", "bad"]
)
def test_count_matches_handles_no_valid_lookups(spark, filings, asked):
    counts_df = lookup_counts.count_matches(create_lookups_df(spark, asked), filings)
    assert to_multiset(counts_df) == to_multiset(
        (n, False, None, None) for n, _ in asked
    )


def test_unrequested_rows_are_not_shuffled(spark):
    filings_df = create_df(
        spark, "filings", [make_filing(n, cik=n) for n in range(40_000)]
    )
    requests = [
        (1, [make_cik_filter(7)]),
        (2, [("accessionNumber", "list", ["8", "9", "40000"])]),
    ]
    files_before = list_shuffle_files(spark)
    counts_df = lookup_counts.count_matches(
        create_lookups_df(spark, requests), filings_df
    )
    assert to_multiset(counts_df) == to_multiset([(1, True, 1, 1), (2, True, 2, 1)])
    assert (
        sum(path.stat().st_size for path in list_shuffle_files(spark) - files_before)
        < 40_000
    )


def test_counts_are_exact_when_bitmap_filter_is_saturated(spark, filings, monkeypatch):
    monkeypatch.setattr(skew, "_BITMAP_BITS", 1)
    requests = [
        (1, [make_cik_filter(10)]),
        (2, [("accessionNumber", "list", ["3", "20"])]),
    ]
    counts_df = lookup_counts.count_matches(create_lookups_df(spark, requests), filings)
    assert to_multiset(counts_df) == to_multiset([(1, True, 2, 1), (2, True, 1, 1)])
