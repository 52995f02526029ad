"""Parse the JSON envelopes returned by the lookup API."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingferry.functions.fields import FILING_FIELDS, Field
from filingferry.functions.json_values import (
    has_json_type,
    is_missing,
    is_truthy,
    json_integer,
    json_number,
    json_string,
    json_type,
    member,
    with_json_object,
)
from filingferry.functions.numbers import AMOUNT_TYPE


def extract_charge(envelope: Column) -> Column:
    """Extract the charge for an API call, defaulting to 0 if it is missing or non-numeric."""
    charge = json_number(member(envelope, "metadata.billing.total_charge"), AMOUNT_TYPE)
    return F.coalesce(charge, F.lit(0).cast(AMOUNT_TYPE))


def balance(envelope: Column) -> Column:
    """Extract the account balance after an API call, or null if it is missing or non-numeric."""
    return json_number(
        member(envelope, "metadata.billing.remaining_balance"), AMOUNT_TYPE
    )


def extract_error_message(envelope: Column, prefix: str, default: str) -> Column:
    """Build the error message for a rejected API call."""
    return F.concat(
        F.lit(prefix),
        F.coalesce(json_string(member(envelope, "error")), F.lit(default)),
    )


def _extract_records(envelope: Column, element_type: str) -> Column:
    """Extract the records array from ``data``, or from ``data.data`` in a nested reply."""
    return F.coalesce(
        *(
            member(envelope, path, f"array<{element_type}>")
            for path in ("data", "data.data")
        )
    )


def _record_count(envelope: Column) -> Column:
    """Count a reply's records, returning null if the payload is present but not an array."""
    payload = F.coalesce(member(envelope, "data.data"), member(envelope, "data"))
    # Cast the elements to boolean to count them without copying their contents.
    return F.coalesce(
        F.array_size(_extract_records(envelope, "boolean")),
        F.when(is_missing(payload), 0),
    )


def _variant_struct_type(fields: Sequence[Field]) -> str:
    return f"struct<{', '.join(f'`{field.name}`: variant' for field in fields)}>"


def _cast_fields(record: Column, fields: Sequence[Field]) -> list[Column]:
    return [field.from_json(record[field.name]).alias(field.column) for field in fields]


def _extract_typed_records(envelope: Column, fields: Sequence[Field]) -> Column:
    records = _extract_records(envelope, _variant_struct_type(fields))
    return F.transform(records, lambda record: F.struct(*_cast_fields(record, fields)))


def parse_replies(
    pages: DataFrame, fields: Sequence[Field] | None = None, strict: bool = False
) -> DataFrame:
    """Parse each row's JSON ``body`` once and add the extracted values as columns.

    ``status`` is ``unreadable`` (not a JSON object), ``refused`` (see ``error_text``),
    ``bad_payload`` (the records aren't an array) or ``ok``. Only ``ok`` replies have
    ``n_records``, ``declared_records``, ``has_more``, ``total_charge``, ``remaining_balance`` and,
    if ``fields`` are given, typed ``records``. With ``strict``, any other reply fails the job.
    """
    envelope = F.col("envelope")
    n_records = F.col("n_records")
    status = F.col("status")
    classified = (
        with_json_object(pages, F.col("body"), "envelope")
        .withColumn("n_records", _record_count(envelope).cast("bigint"))
        .withColumn(
            "status",
            F.when(envelope.isNull(), "unreadable")
            .when(~is_truthy(member(envelope, "success")), "refused")
            .when(n_records.isNull(), "bad_payload")
            .otherwise("ok"),
        )
    )
    declared_count = json_integer(
        member(envelope, "metadata.pagination.currentPageRecords")
    )
    columns = {
        "n_records": n_records,
        "declared_records": F.coalesce(declared_count, n_records),
        "has_more": is_truthy(member(envelope, "metadata.pagination.hasMore")),
        "total_charge": extract_charge(envelope),
        "remaining_balance": balance(envelope),
    }
    if fields:
        columns["records"] = _extract_typed_records(envelope, fields)
    error = F.when(
        status == "refused",
        extract_error_message(envelope, "API request failed: ", "None"),
    )
    replies = classified.withColumns(
        {
            "error_text": error,
            **{name: F.when(is_successful(), expr) for name, expr in columns.items()},
        }
    )
    if strict:
        return replies.filter(F.assert_true(is_successful(), failure_reason()).isNull())
    return replies


def raw_records() -> Column:
    """Return a :func:`parse_replies` row's records as variants, for use without a declared schema."""
    return F.when(is_successful(), _extract_records(F.col("envelope"), "variant"))


def flatten_records(
    records: DataFrame, fields: Sequence[Field], keep_others: bool
) -> DataFrame:
    """Flatten the ``record`` variant into ``fields``, plus undeclared fields if ``keep_others``.

    Undeclared field types are inferred from all values. With no fields, ``record`` is returned as is.
    """
    record, columns = F.col("record"), []
    if fields:
        records = records.withColumn(
            "declared", record.try_cast(_variant_struct_type(fields))
        )
        columns = _cast_fields(F.col("declared"), fields)
    objects = F.when(has_json_type(record, "object"), record)
    inferred_schema = (
        records.agg(F.schema_of_variant_agg(objects)).first()[0] if keep_others else ""
    )
    if inferred_schema.startswith("OBJECT<"):
        struct_type = re.sub(
            r"\bVOID(?=[,>])", "STRING", inferred_schema.replace("OBJECT<", "STRUCT<")
        )
        records = records.withColumn("found", record.try_cast(struct_type))
        declared_names = {
            name for field in fields for name in (field.name, field.column)
        }
        names = [
            name
            for name in records.schema["found"].dataType.names
            if name not in declared_names
        ]
        columns += [F.col("found")[name].alias(name) for name in names]
    return records.select(columns or [record])


def is_successful() -> Column:
    """Return whether a :func:`parse_replies` row has status ``ok``."""
    return F.col("status") == "ok"


def failure_reason() -> Column:
    """Return the error message for an unsuccessful :func:`parse_replies` row."""
    return F.coalesce("error_text", F.concat(F.lit("API request failed: "), "status"))


def parse_distinct_replies(pages: DataFrame, *columns: str) -> DataFrame:
    """Return ``reply_id`` and the given :func:`parse_replies` columns, with duplicates removed.

    Deduplication runs after parsing so that reply bodies are never shuffled.
    """
    return parse_replies(pages).select("reply_id", *columns).distinct()


def explode_records(replies: DataFrame, *columns: str) -> DataFrame:
    """Explode replies into one row per typed record, with its 1-based position in ``pos``."""
    # With a non-outer explode, Spark adds a filter on the array that would cast every record again.
    exploded = replies.select(
        *columns, F.posexplode_outer("records").alias("pos", "record")
    )
    return exploded.dropna(subset="pos").select(
        *columns, (F.col("pos") + 1).alias("pos"), "record.*"
    )


def extract_reply_records(
    pages: DataFrame, fields: Sequence[Field] = FILING_FIELDS
) -> DataFrame:
    """Extract typed records from every successful reply, whether flat or nested."""
    return explode_records(parse_replies(pages, fields), "reply_id").distinct()


def profile_fields(pages: DataFrame) -> DataFrame:
    """Profile the top-level record fields and their JSON types across successful replies."""
    records = _extract_records(F.col("envelope"), "map<string, variant>")
    record_fields = (
        parse_replies(pages)
        .filter(is_successful())
        .select(
            "reply_id",
            "query_id",
            "received_at",
            F.posexplode(records).alias("pos", "record"),
        )
        .select("reply_id", "query_id", "received_at", "pos", F.explode("record"))
    )
    # Duplicate replies set the same bits in the position bitmap, so each record is counted once.
    group_keys = ["field_name", "json_type"]
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("pos") % 64)
    return (
        record_fields.withColumns(
            {"field_name": F.col("key"), "json_type": json_type(F.col("value"))}
        )
        .groupBy(
            *group_keys, "reply_id", "query_id", "received_at", F.shiftright("pos", 6)
        )
        .agg(F.bit_count(F.bit_or(bit_mask)).alias("n_records"))
        .groupBy(*group_keys)
        .agg(
            F.sum("n_records").alias("n_records"),
            F.count_distinct("query_id").alias("n_queries"),
            F.min("received_at").alias("first_seen"),
        )
    )
