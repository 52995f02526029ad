"""Tests for in-place table updates and the shared scratch directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from filingferry import StoredTable
from filingferry.jobs.index_tables import CurrentIndex, publish_index
from filingferry.operators.index import index_as_of, lookup_as_of, build_version_history
from filingferry.sources.scratch import (
    materialize,
    new_scratch_folder,
    temporary_scratch,
)
from tests.support import at, to_multiset, read_files, make_filing, create_df

SCHEMA = "key string, part int, value int"


@pytest.fixture
def table(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/my table", partition_by="part")
    table.append(
        create_df(spark, SCHEMA, [("a", 1, 1), (None, 2, 2), ("c", None, 3)]),
        {"step": 1},
    )
    return table


def test_replace_overwrites_only_specified_partitions(spark, table):
    table.replace(create_df(spark, SCHEMA, [("z", 1, 9)]), partitions=[1, None])
    assert to_multiset(table.read()) == to_multiset([("z", 1, 9), (None, 2, 2)])
    assert to_multiset(table.read([2, 7])) == to_multiset([(None, 2, 2)])
    assert table.read([7]).isEmpty()
    assert len(table.unused_folders()) == 2


def test_upserts_match_null_keys_and_remove_rows(spark, table):
    updates_df = create_df(spark, SCHEMA, [(None, 2, 20), ("d", 2, 4)])
    table.upsert(updates_df, ["key"], removed=table.read([1]), notes={"other": 2})
    table.compact()
    assert to_multiset(table.read()) == to_multiset(
        [(None, 2, 20), ("d", 2, 4), ("c", None, 3)]
    )
    assert table.notes() == {"step": 1, "other": 2}


def test_failed_write_leaves_table_unchanged(table):
    original_rows = to_multiset(table.read())
    failing_expr = F.when(F.col("value") < 3, 0).otherwise(
        F.raise_error(F.lit("stopped"))
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.replace(table.read().withColumn("value", failing_expr), notes={"step": 2})
    assert to_multiset(table.read()) == original_rows
    assert table.notes() == {"step": 1}


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_folder(spark, "x")


def test_temporary_scratch_deletes_only_its_own_tables_on_exit(spark):
    outer_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        files = [
            Path(urlsplit(file).path) for file in materialize(outer_df).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert materialize(outer_df).count() == 3


def test_readers_see_latest_commit(spark, tmp_path):
    writer, old_reader = (StoredTable(spark, str(tmp_path)) for _ in range(2))
    for version in range(1, 10):
        writer.replace(spark.range(0), notes={"version": version})
        assert StoredTable(spark, str(tmp_path)).notes() == {"version": version}
    assert old_reader.notes() == {"version": 9}


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "x")


def test_republishing_a_year_leaves_other_years_unchanged(spark, tmp_path):
    initial_rows = [
        make_filing(1, day=date(2023, 1, 2)),
        make_filing(2),
        make_filing(3, form=" "),
        make_filing(4, day=None),
    ]
    publish_index(create_df(spark, "filings", initial_rows), str(tmp_path))
    initial_files = read_files(tmp_path)
    new_df = create_df(
        spark, "filings", [make_filing(5), make_filing(6, day=date(2023, 1, 2))]
    )
    published, quarantine = publish_index(new_df, str(tmp_path), years=[2024])
    assert to_multiset(published.read(), "accession_number") == to_multiset(
        [(1,), (5,)]
    )
    assert to_multiset(quarantine.read(), "accession_number", "verdict") == to_multiset(
        [(4, "no_date")]
    )
    assert initial_files.items() <= read_files(tmp_path).items()


def test_publish_index_rejects_schema_mismatch(spark, tmp_path):
    invalid_df = (
        create_df(spark, "filings", [])
        .drop("cik")
        .withColumn("filing_date", F.lit("x"))
    )
    with pytest.raises(
        ValueError, match="cik should be bigint but is absent; filing_date"
    ):
        publish_index(invalid_df, str(tmp_path))


def test_current_index_updates_incrementally(spark, tmp_path):
    june = make_filing(1, indexed=at(-1))
    july = make_filing(2)
    august = make_filing(1, form=None, indexed=at(days=31))
    index = CurrentIndex(spark, str(tmp_path))
    start_date = date(2024, 7, 1)

    def catch_up(*rows):
        return index.catch_up(create_df(spark, "filings", rows), start_date)

    assert catch_up(june, august) == ["before 2024-07-01", "2024-08-01"]
    assert catch_up(june, july, august) == ["2024-07-01"]
    assert catch_up(june, june, july, august) == ["before 2024-07-01"]
    assert to_multiset(index.read()) == to_multiset([(*august, at(-1)), (*july, at())])


def test_index_as_of_returns_point_in_time_version(spark):
    rows = [
        make_filing(1, form=form, indexed=at(second))
        for second, form in enumerate("AABA")
    ]
    history_df = build_version_history(create_df(spark, "filings", rows))
    for second, expected in (
        (-1, []),
        (1, [("A", 1)]),
        (2, [("B", 2)]),
        (9, [("A", 3)]),
    ):
        snapshot_df = index_as_of(history_df, F.lit(at(second)))
        assert to_multiset(snapshot_df, "submission_type", "version_no") == to_multiset(
            expected
        )


def test_lookup_as_of_excludes_superseded_versions(spark):
    filings_df = create_df(
        spark, "filings", [make_filing(1, form="4"), make_filing(1, indexed=at(5))]
    )
    match_counts = [
        lookup_as_of(filings_df, at(s), submissionType="4").count()
        for s in (-1, 0, 4, 5)
    ]
    assert match_counts == [0, 1, 1, 0]
