"""Parse and validate SGML submissions, which have one tag per line.

Payloads may contain invalid UTF-8, so they are searched as bytes. Every step is linear in the
payload size, runs in the JVM and requires no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingferry.functions.accessions import parse_accession
from filingferry.functions.text import decode_latin1, text_bytes

_LINE_FEED = "\n"


def _normalize_newlines(payload: Column) -> Column:
    """Decode a payload and prepend a line feed so a literal search finds a tag on any line."""
    return F.concat(F.lit(_LINE_FEED), decode_latin1(payload))


def _extract_tag_value(lines: Column, tag: str) -> Column:
    """Return the rest of the first line that starts with the given tag, or null if there is none."""
    return F.substring_index(F.get(F.split(lines, rf"\n<{tag}>", 2), 1), _LINE_FEED, 1)


def _split_at_line(lines: Column, tag: str, limit: int = -1) -> Column:
    """Split text on lines that exactly match ``tag``."""
    return F.split(lines, rf"\n{tag}(?![^\n])", limit)


def check_integrity(objects: DataFrame) -> DataFrame:
    """Check that each payload is a complete submission whose header matches its accession number."""
    payload = F.col("payload")
    header_accession = F.col("header_accession")
    lines = _normalize_newlines(payload)
    status = (
        F.when(F.octet_length(payload) == 0, "empty")
        .when(~lines.startswith("\n<SUBMISSION>"), "not_sgml")
        .when(~lines.rlike(r"</SUBMISSION>[\r\n]*+\z"), "truncated")
        .when(header_accession == F.col("accession_number"), "ok")
        .otherwise("wrong_accession")
    )
    parsed_accession = parse_accession(_extract_tag_value(lines, "ACCESSION-NUMBER"))
    return objects.withColumn("header_accession", parsed_accession).select(
        "accession_number",
        status.alias("verdict"),
        header_accession,
        F.octet_length(payload).cast("bigint").alias("size_bytes"),
        F.is_valid_utf8(payload.cast("string")).alias("is_utf8"),
    )


def split_documents(objects: DataFrame) -> DataFrame:
    """Return one row per closed ``<DOCUMENT>`` block, with its type, file name and text.

    ``text`` holds the raw bytes of the lines inside ``<TEXT>``, joined by single line feeds.
    """
    lines = F.replace(
        _normalize_newlines(F.col("payload")), F.lit("\r\n"), F.lit(_LINE_FEED)
    )
    # Drop the unterminated content after the last </DOCUMENT> tag.
    closed_blocks = F.slice("pieces", 1, F.array_size("pieces") - 1)
    documents = F.array_compact(
        F.transform(
            closed_blocks,
            lambda block: F.get(_split_at_line(block, "<DOCUMENT>", 2), 1),
        )
    )

    parts, text = F.col("parts"), F.col("text")
    text_body = _split_at_line(F.get(parts, 1), "</TEXT>", 2)[0]
    size = F.octet_length(text).cast("bigint")
    size_without_line_feeds = F.octet_length(
        F.replace(text.cast("string"), F.lit(_LINE_FEED))
    )

    def extract_header_value(tag: str) -> Column:
        return F.make_valid_utf8(
            text_bytes(_extract_tag_value(parts[0], tag)).cast("string")
        )

    return (
        objects.withColumn("pieces", _split_at_line(lines, "</DOCUMENT>"))
        .select("accession_number", F.posexplode(documents).alias("pos", "document"))
        .withColumn("parts", _split_at_line(F.col("document"), "<TEXT>", 2))
        .withColumn("text", text_bytes(F.coalesce(text_body, F.lit(""))))
        .select(
            "accession_number",
            (F.col("pos") + 1).alias("document_no"),
            extract_header_value("TYPE").alias("document_type"),
            extract_header_value("FILENAME").alias("file_name"),
            (size - size_without_line_feeds).alias("text_lines"),
            size_without_line_feeds.cast("bigint").alias("text_bytes"),
            F.substr(text, F.lit(2)).alias("text"),
        )
    )
