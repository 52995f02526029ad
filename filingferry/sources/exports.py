"""Parse downloaded dataset exports into typed rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingferry.functions.fields import Field
from filingferry.functions.json_values import is_missing, member, with_json_object
from filingferry.functions.keys import last_segment
from filingferry.functions.text import with_pushdown_barrier
from filingferry.operators.skew import broadcast_if_small
from filingferry.sources.lines import read_lines
from filingferry.sources.scratch import materialize
from filingferry.sources.transports import Transport

FILER_LINK_FIELDS = (
    Field("accession", "accession_number", "accession", required=True),
    Field("cik", "cik", "bigint", required=True),
    Field("form", "submission_type", "string"),
    Field("filed", "filing_date", "date"),
    Field("filer_name", "filer_name", "string"),
)

REPORTED_FACT_FIELDS = (
    Field("accession", "accession_number", "accession", required=True, quoted=True),
    Field("concept", "concept", "string", required=True),
    Field("period_end", "period_end", "date", required=True),
    Field("amount", "amount", "decimal(20,2)"),
)

# A field may start with a quoted section. Any other quotes are literal but must be balanced.
_QUOTED = r'"((?:[^"]++|"")*+)"'
_CSV_FIELD = rf'((?:{_QUOTED})?+(?:[^",]++|"[^",]*+")*+)'


@dataclass(frozen=True)
class ExportBinding:
    """The location, format (``csv`` or ``jsonl``) and fields of a dataset's exports."""

    dataset: str
    location: str
    format: str
    fields: Sequence[Field]
    transport: Transport | None = None

    def __post_init__(self) -> None:
        if self.format not in _PARSERS:
            raise ValueError(
                f"Unknown export format {self.format!r}; use one of {list(_PARSERS)}"
            )

    @property
    def columns(self) -> list[str]:
        """The names of the typed columns."""
        return [field.column for field in self.fields]

    def list_files(self, spark: SparkSession) -> DataFrame:
        """List the files at the export location as ``(file_id, url, size_bytes, published_at)``.

        ``file_id`` is a hash of the file name, and ``published_at`` is the modification time.
        """
        path = F.col("path")
        return (
            spark.read.format("binaryFile")
            .load(self.location)
            .select(
                F.xxhash64(last_segment(path)).alias("file_id"),
                path.alias("url"),
                F.col("length").alias("size_bytes"),
                F.col("modificationTime").alias("published_at"),
            )
        )

    def parse(self, files: DataFrame) -> DataFrame:
        """Parse each non-empty line of ``files`` into ``(file_id, line, reason, typed columns...)``.

        The files are read once, eagerly. An invalid line has a ``reason`` and keeps its raw text in
        ``line``. An unreadable file produces one row with only ``file_id`` and ``reason`` set.
        """
        lines, corrupt_files = read_lines(files, self.transport)
        invalid_line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
        file_error = F.concat(F.lit("unreadable file: "), "damage").alias("reason")
        parsed = materialize(
            _PARSERS[self.format](lines, self.fields)
            .select("file_id", "place", invalid_line, "reason", *self.columns)
            .unionByName(
                corrupt_files.select("file_id", file_error), allowMissingColumns=True
            ),
            "lines",
        )
        if self.format == "csv":
            headers = parsed.groupBy("file_id").agg(F.min("place").alias("place"))
            parsed = parsed.join(
                broadcast_if_small(headers, 32), headers.columns, "left_anti"
            )
        return parsed.filter(~F.col("line").eqNullSafe("")).drop("place")


def _first_validation_error(
    is_malformed: Column, fields: Sequence[Field], absent_flags: Sequence[Column]
) -> Column:
    reason = F.when(is_malformed, "malformed line")
    for field, is_absent in zip(fields, absent_flags, strict=True):
        is_invalid = F.col(field.column).isNull() & (F.lit(field.required) | ~is_absent)
        reason = reason.when(is_invalid, f"bad {field.name}")
    return reason


def _parse_csv(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse CSV strictly with a regex, because Spark's parser accepts unclosed quotes."""
    line, cells = F.col("line"), F.col("cells")
    is_well_formed = line.rlike(r"\A" + ",".join([_CSV_FIELD] * len(fields)) + r"\z")
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",{_CSV_FIELD}")
    )

    def unquote(cell: Column) -> Column:
        quoted_text = F.regexp_extract(cell, _QUOTED, 1)
        suffix = F.substr(cell, F.length(quoted_text) + 3)
        text = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
        return F.nullif(F.when(cell.startswith('"'), text).otherwise(cell), F.lit(""))

    values = [unquote(cells[i]) for i in range(len(fields))]
    return (
        lines.withColumn(
            "cells", with_pushdown_barrier(F.when(is_well_formed, raw_cells))
        )
        .withColumns(
            {f.column: f.from_text(v) for f, v in zip(fields, values, strict=True)}
        )
        .withColumn(
            "reason",
            _first_validation_error(
                cells.isNull(), fields, [v.isNull() for v in values]
            ),
        )
    )


def _parse_json_lines(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    record = F.col("record")
    values = [member(record, field.name) for field in fields]
    return (
        with_json_object(lines, F.col("line"), "record")
        .withColumns(
            {f.column: f.from_json(v) for f, v in zip(fields, values, strict=True)}
        )
        .withColumn(
            "reason",
            _first_validation_error(
                record.isNull(), fields, [is_missing(v) for v in values]
            ),
        )
    )


_PARSERS = {"csv": _parse_csv, "jsonl": _parse_json_lines}
