"""Edge-case tests for column functions."""

import random
from datetime import date
from decimal import Decimal
from urllib.parse import quote

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from filingferry.functions import accessions, dates, keys, numbers
from tests.support import at, evaluate

ACCESSION_FORMAT_CASES = {
    "0000320193-24-000123": (
        32019324000123,
        "000032019324000123",
        "0000320193-24-000123",
        "dash",
    ),
    "000032019324000123": (
        32019324000123,
        "000032019324000123",
        "0000320193-24-000123",
        "no-dash",
    ),
    "32019324000123": (
        32019324000123,
        "000032019324000123",
        "0000320193-24-000123",
        "int",
    ),
    "0": (0, "000000000000000000", "0000000000-00-000000", "int"),
    "\t-5\r\n": (5, "000000000000000005", "0000000000-00-000005", "dash"),
    "1234567890123456789": (
        1234567890123456789,
        "1234567890123456789",
        "1234567890-12-3456789",
        "int",
    ),
    "9223372036854775808": (None, None, None, "int"),
    "12–34": (None, None, None, "int"),
    "1.0": (None, None, None, "int"),
    "+1": (None, None, None, "int"),
    "---": (None, None, None, "dash"),
    "": (None, None, None, "int"),
    None: (None, None, None, None),
}


def build_accession_formats(text):
    formatted_cols = (
        accessions.format_accession(text, fmt) for fmt in ("int", "no-dash", "dash")
    )
    return F.struct(*formatted_cols, accessions.accession_form(text))


def assert_maps(spark, column_fn, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, column_fn, cases, data_type), strict=True))
        == cases
    )


def test_converts_and_detects_accession_formats(spark):
    assert_maps(spark, build_accession_formats, ACCESSION_FORMAT_CASES)


@pytest.mark.parametrize(
    "text", [text for text in ACCESSION_FORMAT_CASES if text is not None]
)
def test_scalar_accession_parsing_matches_column_parsing(text):
    if ACCESSION_FORMAT_CASES[text][0] is None:
        with pytest.raises(ValueError, match="Invalid accession"):
            accessions.parse_accession_value(text)
    else:
        assert accessions.parse_accession_value(text) == ACCESSION_FORMAT_CASES[text][0]


@pytest.mark.parametrize("form", ["int", "no-dash", "dash"])
def test_accession_formats_round_trip(spark, form):
    values = [random.Random(bits).getrandbits(bits) for bits in range(64)]

    def round_trip(number):
        return accessions.parse_accession(accessions.format_accession(number, form))

    assert evaluate(spark, round_trip, values, "bigint") == values


def test_strict_parsing_fails_on_invalid_text_but_not_on_null(spark):
    def parse_strict(text):
        return accessions.format_accession(text, "int", strict=True)

    assert evaluate(spark, parse_strict, ["1-2", None]) == [12, None]
    with pytest.raises(SparkRuntimeException, match="Invalid accession number: abc"):
        evaluate(spark, parse_strict, ["abc"])


def test_rejects_unknown_accession_format(spark):
    with pytest.raises(ValueError, match="Unknown accession format"):
        accessions.format_accession(F.lit(1), "hex")


def test_parse_object_name_requires_exact_match(spark):
    padded = "000032019324000123"
    cases = {
        f"{padded}.sgml": 32019324000123,
        f"0{padded}.sgml": None,
        f"{padded}xsgml": None,
    }
    assert_maps(spark, accessions.parse_object_name, cases)


def test_url_key_extracts_last_path_segment(spark):
    cases = {
        "https://h.example/a/b%20c.sgml?x=1/2#f/g": "b%20c.sgml",
        "https://h.example:8443/v;2/b.sgml;v=1": "b.sgml",
        "https://h.example/copié 1.sgml": "copié 1.sgml",
        "https://h.example/a/": "",
        "https://h.example?id=a/b": "",
        "plain.sgml": "plain.sgml",
    }
    assert_maps(spark, keys.url_key, cases)


def test_prefixed_key_normalizes_prefix(spark):
    cases = {
        None: "k",
        "": "k",
        "raw": "raw/k",
        "raw///": "raw/k",
        "/": "/k",
        "a/\n": "a/\n/k",
    }
    assert_maps(spark, lambda prefix: keys.prefixed_key(prefix, F.lit("k")), cases)


def test_detects_unsafe_object_keys(spark):
    safe = ["a", "a/b.c", "...", "é" * 127 + "a", "a" * 255 + "/" + "b" * 255]
    unsafe = ["", "/a", "a/", "a//b", ".", "a/../b", "a\0", "é" * 128, "a/" + "b" * 256]
    assert_maps(
        spark,
        keys.is_safe_key,
        dict.fromkeys(safe, True) | dict.fromkeys(unsafe, False),
    )


def test_extracts_dataset_filename_from_url(spark):
    cases = {
        "?path=a%2Fb%2520c.bin": "b c.bin",
        "?path=a+b%2Bc.bin": "a b+c.bin",
        "?path=100%25.bin": "100%.bin",
        "?path=&path=z.bin&path=y.bin": "z.bin",
        "?subpath=x&path=%FF%C3%A9#top": "\ufffdé",
        "?path=..%252Fx": "../x",
        "?path=dir/": "facts.download",
        "?a=b?path=x": "facts.download",
        "#?path=x": "facts.download",
    }
    assert_maps(spark, lambda url: keys.dataset_filename(url, F.lit("facts")), cases)


def test_strips_credentials_from_urls(spark):
    # The password and tokens are dummy values.
    cases = {
        "https://me:pw@h/d?token=abc&path=a%2Fb&ttl=9#x": "https://h/d?path=a%2Fb",
        "https://h/a@b?token=abc": "https://h/a@b",
    }
    assert_maps(spark, keys.strip_url_credentials, cases)


def test_locators_are_percent_encoded_paths(spark):
    titles = ["".join(map(chr, range(1, 128))), "Émetteurs – 遅延 🙂", "%2F+%7E"]
    assert_maps(spark, keys.dataset_locator, {t: f"dataset/{quote(t)}" for t in titles})


def test_converts_between_gib_and_bytes(spark):
    assert_maps(
        spark, numbers.gib_to_bytes, {0.1: 107374182, 0.09765625: 100 << 20}, "double"
    )
    rounding_cases = {
        1 << 27: Decimal("0.12"),
        3 << 27: Decimal("0.38"),
        (1 << 27) + 1: Decimal("0.13"),
    }
    assert_maps(spark, numbers.bytes_to_gib, rounding_cases, "bigint")


def test_invalid_or_malformed_dates_parse_to_null(spark):
    invalid_cases = dict.fromkeys(
        ["2023-02-29", "2024", "2024-01-05 ", "0000-01-01", "24-01-05", "", None]
    )
    day = date(2024, 1, 5)
    assert_maps(
        spark, dates.parse_date, {"2024-01-05": day, "2024-1-5": None, **invalid_cases}
    )
    assert_maps(
        spark,
        dates.parse_date_lenient,
        {"2024-01-05": day, "2024-1-5": day, **invalid_cases},
    )


def test_utc_date_handles_pre_epoch_timestamps(spark):
    timestamps = [at(-1), at(), at(days=-30_000, seconds=1)]
    assert_maps(
        spark, dates.utc_date, {ts: ts.date() for ts in timestamps}, "timestamp"
    )
