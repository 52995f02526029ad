"""Tests for loading downloaded exports. All corrupt files and malformed lines are synthetic."""

import gzip
import json
import os
import random
from datetime import date
from decimal import Decimal

import pytest

from filingferry import DatasetTable, ExportBinding, StoredTable
from filingferry.jobs.dataset_tables import reconcile_links
from filingferry.session import settings
from filingferry.sources.exports import FILER_LINK_FIELDS, REPORTED_FACT_FIELDS
from filingferry.sources.lines import read_lines
from tests.support import to_multiset, make_filing, create_df

HEADER = "accession,cik,form,filed,filer_name"
GOOD_LINES = {
    '0-1,7,10-K,2024-01-02,"Kel, ""Nord"" Ltd."': (
        1,
        7,
        "10-K",
        date(2024, 1, 2),
        'Kel, "Nord" Ltd.',
    ),
    '" 2 ",007,"",, Société\\ ': (2, 7, None, None, " Société\\ "),
    "3,7,4,,": (3, 7, "4", None, None),
    '4,7,"4"/A,,The "Best" Co': (4, 7, "4/A", None, 'The "Best" Co'),
}
BAD_LINES = {
    '1,7,4,,"open': "malformed line",
    '1,7,4,,a 5" disk': "malformed line",
    "1,7,4": "malformed line",
    "1,7,4,,a,b": "malformed line",
    HEADER: "bad accession",
    "1,,4,,a": "bad cik",
    "1,7,4,2023-02-29,a": "bad filed",
}
FACT_KEY = ["accession_number", "concept", "period_end"]


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "my exports"
    export_dir.mkdir()
    return export_dir


def links(export_dir):
    return ExportBinding("links", str(export_dir), "csv", FILER_LINK_FIELDS)


@pytest.mark.parametrize("split_bytes", [1, 7, 10_000])
def test_reads_each_line_once_regardless_of_split_boundaries(
    spark, exports, split_bytes
):
    rng = random.Random(3)
    lines = ["first", *(f"{i}" + "é" * rng.randrange(9) for i in range(30))]
    text = (
        "\ufeff"
        + "".join(line + rng.choice(["\n", "\r\n", "\n\n"]) for line in lines)
        + "last"
    )
    contents = [
        text.encode(),
        gzip.compress(text[:9].encode()) + gzip.compress(text[9:].encode()),
    ]
    for i, content in enumerate(contents):
        (exports / str(i)).write_bytes(content)
    file_rows = [
        (i, f"{exports}/{i}", len(content)) for i, content in enumerate(contents)
    ]
    lines_df, corrupt_df = read_lines(
        create_df(spark, "file_id long, url string, size_bytes long", file_rows)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        line_rows = lines_df.collect()
    assert corrupt_df.isEmpty()
    expected = [(i, line) for i in (0, 1) for line in [*lines, "last"]]
    assert to_multiset(row[:2] for row in line_rows if row.line) == to_multiset(
        expected
    )
    for i in (0, 1):
        positioned_lines = [
            (row.place, row.line)
            for row in line_rows
            if row[0] == i and row.place is not None
        ]
        assert min(positioned_lines)[1] == "first"
    assert sum("my%20exports" in file for file in lines_df.inputFiles()) == 1


def test_merge_rewrites_only_affected_partitions(spark, exports, tmp_path):
    table = DatasetTable(spark, links(exports), str(tmp_path))
    (exports / "a [1]").write_text(f"{HEADER}\n1-23-000001,7,,,\n1-24-000001,7,,,")
    files_before = set(table.merge(["accession_number"]).inputFiles())
    (exports / "b").write_text(f"{HEADER}\n1-24-000002,7,,,")
    merged_df = table.merge(["accession_number"])
    assert merged_df.count() == 3
    assert [
        file.split("/")[-2] for file in files_before & set(merged_df.inputFiles())
    ] == ["key_group=23"]


def test_csv_load_detects_compression_and_is_idempotent(spark, exports, tmp_path):
    lines = [HEADER, *GOOD_LINES, "", *BAD_LINES]
    compressed = gzip.compress(("\ufeff" + "\r\n".join(lines) + "\r\n").encode())
    (exports / "plain.gz").write_text("\n".join(lines))
    (exports / "packed 100%.csv").write_bytes(compressed)
    (exports / "cut.csv").write_bytes(compressed[:-6])
    (exports / "empty.csv").touch()
    table = DatasetTable(spark, links(exports), str(tmp_path))

    assert to_multiset(table.load().drop("file_id")) == to_multiset(
        list(GOOD_LINES.values()) * 2
    )
    (exports / "later.csv").write_text(f"{HEADER}\n9,9,,,")
    assert table.load().count() == table.load().count() == 9
    quarantine_df = table.quarantine()
    assert to_multiset(quarantine_df.dropna(), "line", "reason") == to_multiset(
        list(BAD_LINES.items()) * 2
    )
    assert quarantine_df.filter("reason LIKE 'unreadable file%'").count() == 1


def test_interrupted_load_is_reprocessed(spark, exports, tmp_path, monkeypatch):
    (exports / "a").write_text(f"{HEADER}\n3,7,4,,\nbad")
    table = DatasetTable(spark, links(exports), str(tmp_path))

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "merge", raise_interrupted)
        table.merge(["cik"])
    assert to_multiset(table.merge(["cik"]), "cik", "n_files") == to_multiset([(7, 1)])
    assert table.quarantine().count() == 1


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_restated_facts_take_precedence_regardless_of_merge_order(
    spark, exports, tmp_path, order
):
    def make_fact(concept, amount, **overrides):
        fields = {
            "accession": "0-1",
            "concept": concept,
            "period_end": "2023-12-31",
            "amount": amount,
        }
        return json.dumps(fields | overrides)

    invalid_lines = [
        make_fact("d", "1"),
        make_fact("d", 1e18),
        make_fact(None, 1),
        make_fact("d", 1, accession=1),
        make_fact("d", 1) + "x",
        make_fact("a", None) + ',"amount":5',
    ]
    files = [
        [
            make_fact("a", 5),
            make_fact("b", 5),
            make_fact("c", -1.005),
            make_fact("c", None),
            *invalid_lines,
        ],
        [
            make_fact("a", None),
            make_fact("b", 1),
            make_fact("b", 2),
            make_fact("B", 1e3),
        ],
    ]
    table = DatasetTable(
        spark,
        ExportBinding("facts", str(exports), "jsonl", REPORTED_FACT_FIELDS),
        str(tmp_path),
    )
    for i in order:
        (exports / str(i)).write_text("\ufeff" + "\n".join(files[i]))
        os.utime(exports / str(i), (1000 * i, 1000 * i))
        merged_df = table.merge(FACT_KEY)
    assert to_multiset(merged_df, "concept", "amount", "n_files") == to_multiset(
        [("a", None, 2), ("b", 2, 2), ("c", Decimal("-1.01"), 1), ("B", 1000, 1)]
    )
    assert to_multiset(table.quarantine(), "line") == to_multiset(
        (line,) for line in invalid_lines
    )


def test_reconciles_links_against_filings_index(spark, exports, tmp_path):
    (exports / "a").write_text("\n".join([HEADER, *GOOD_LINES, "3,7,4,,"]))
    (exports / "b").write_text(HEADER)
    filings_df = create_df(
        spark,
        "filings",
        [make_filing(1, cik=7, form="10-k"), make_filing(3, 7, "4", day=None)],
    )
    binding = links(exports)
    counts_df = reconcile_links(
        binding, binding.list_files(spark), filings_df, str(tmp_path)
    )
    assert to_multiset(counts_df.drop("file_id")) == to_multiset(
        [(5, 2, 2, 1), (0, 0, 0, 0)]
    )
    mismatches_df = StoredTable(spark, f"{tmp_path}/mismatches").read()
    assert to_multiset(mismatches_df, "accession_number", "finding") == to_multiset(
        [(1, "different"), (2, "unindexed"), (4, "unindexed")]
    )
