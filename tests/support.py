"""Test helpers for building small tables and comparing results."""

import json
import os
import re
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filingferry.operators.copying import CopySettings
from filingferry.sources.tables import SCHEMAS

NO_BACKOFF_SETTINGS = CopySettings(first_wait_seconds=0, read_back=True)


def at(seconds=0.0, **timedelta_kwargs):
    """Return the timestamp at the given offset from 2024-07-01 00:00 UTC."""
    return datetime(2024, 7, 1, tzinfo=UTC) + timedelta(
        seconds=seconds, **timedelta_kwargs
    )


def make_filing(number, cik=1, form="10-K", day=date(2024, 1, 2), xbrl=1, indexed=None):
    """Build a row of the filings index."""
    return number, cik, form, day, xbrl, indexed or at()


def get_document_name(number):
    return f"{number:018d}.sgml"


def make_response_body(records=(), has_more=False, charge=None, balance=None):
    """Build the JSON body of a successful API response."""
    billing = {"total_charge": charge, "remaining_balance": balance}
    metadata = {"billing": billing, "pagination": {"hasMore": has_more}}
    return json.dumps({"success": True, "data": records, "metadata": metadata})


def create_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Dicts may omit null fields.

    ``schema`` is either a lake table name or a DDL string.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    names = arrow_schema.names
    records = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_table(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), path)


def read_lake_rows(lake, table_name):
    return pq.read_table(f"{lake}/{table_name}.parquet").to_pylist()


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value


def to_multiset(rows, *columns):
    """Return DataFrame or list rows as a multiset, ignoring order but counting duplicates."""
    if hasattr(rows, "collect"):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(_normalize_value, rows))


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function to each value and collect the results."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def capture_broadcast_join_keys(spark, action):
    """Run ``action`` and return the join key names of each broadcast join planned during it."""

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return (executions.apply(i) for i in reversed(range(executions.size())))

    latest_id = next((run.executionId() for run in iter_executions()), -1)
    action()
    new_runs = takewhile(lambda run: run.executionId() > latest_id, iter_executions())
    plans = "".join(run.physicalPlanDescription() for run in new_runs)
    join_keys = re.findall(r"BroadcastHashJoin.*\nLeft keys.*?: (.*)", plans)
    return [set(re.findall(r"(\w+)#", keys)) for keys in join_keys]


def list_shuffle_files(spark):
    """Return the paths of a local session's shuffle data files."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


def run_sql(lake, query):
    """Run a DuckDB query against the lake and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{lake}/{name}.parquet'")
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(df, lake, query):
    columns, expected = run_sql(lake, query)
    assert df.columns == columns
    assert to_multiset(df) == to_multiset(expected)


def read_files(directory):
    """Read all files under a directory, including hidden ones, keyed by relative path."""
    paths = (path for path in Path(directory).rglob("*") if path.is_file())
    return {str(path.relative_to(directory)): path.read_bytes() for path in paths}


def attributes_fit_inodes(directory):
    """Return whether each file's user xattrs fit in the 88 bytes available in an ext4 inode."""

    def xattr_size(path, name):
        parts = name.removeprefix("user."), os.getxattr(path, name)
        return 16 + sum(len(part) + -len(part) % 4 for part in parts)

    def user_xattrs_size(path):
        return sum(
            xattr_size(path, n) for n in os.listxattr(path) if n.startswith("user.")
        )

    return (
        max(user_xattrs_size(Path(directory, name)) for name in read_files(directory))
        <= 88
    )


def read_json_lines(directory):
    lines = (
        line
        for path in Path(directory).rglob("*.json")
        for line in path.read_text().splitlines()
    )
    return [json.loads(line) for line in lines]
