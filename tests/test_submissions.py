"""Test submission validation and splitting against line-by-line reference parsers."""

import random
import re

import pytest

from filingferry.operators.submissions import check_integrity, split_documents
from filingferry.plans import mirror
from tests.support import to_multiset, create_df, read_lake_rows

# Lines used to generate deliberately malformed submissions.
LINES = [
    *[b"<DOCUMENT>", b"</DOCUMENT>", b"<TEXT>", b"</TEXT>"] * 3,
    *[
        b"<TYPE> 4 ",
        b"<TYPE>",
        b"<FILENAME>\xc3\xa9\xff\x85",
        b"</DOCUMENT> ",
        b"x<TEXT>",
        b"<TEXT>\r",
    ],
    *[
        b"<ACCESSION-NUMBER>0-1",
        b"<ACCESSION-NUMBER>x",
        b"",
        b"\xe2",
        b"\xf0\x9f",
        b"caf\xc3\xa9\r.\x00",
    ],
]


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(5)
    payloads = [b"", b"\n", b"<DOCUMENT>\n</DOCUMENT>", b"<DOCUMENT>\n</DOCUMENT>\r"]
    for _ in range(600):
        lines = [
            b"<SUBMISSION>",
            *rng.choices(LINES, k=rng.randrange(25)),
            b"</SUBMISSION>",
            b"",
        ]
        text = b"".join(line + rng.choice([b"\n", b"\r\n"]) for line in lines)
        payloads.append(
            rng.choice([text, text, text[1:], text[: rng.randrange(len(text))]])
        )
    return [
        {"accession_number": i % 2, "payload": payload}
        for i, payload in enumerate(payloads)
    ]


def get_tag_value(lines, tag):
    values = (line[len(tag) :] for line in lines if line.startswith(tag))
    return next((value.decode(errors="replace") for value in values), None)


def integrity(objects):
    for row in objects:
        accession = row["accession_number"]
        payload = row["payload"]
        tag_value = (
            get_tag_value(re.split(rb"\r?\n", payload), b"<ACCESSION-NUMBER>") or ""
        )
        digits = tag_value.replace("-", "").strip()
        header_accession = int(digits) if digits.isdigit() else None
        violations = {
            "empty": not payload,
            "not_sgml": not payload.startswith(b"<SUBMISSION>"),
            "truncated": not payload.rstrip(b"\r\n").endswith(b"</SUBMISSION>"),
            "wrong_accession": header_accession != accession,
        }
        status = next(
            (name for name, is_violated in violations.items() if is_violated), "ok"
        )
        is_utf8 = payload.decode(errors="ignore").encode() == payload
        yield accession, status, header_accession, len(payload), is_utf8


def until(lines, tag):
    return lines[: lines.index(tag)] if tag in lines else lines


def documents(objects):
    for row in objects:
        document_no, block = 0, None
        for line in re.split(rb"\r?\n", row["payload"]):
            if block is None:
                block = [] if line == b"<DOCUMENT>" else None
            elif line != b"</DOCUMENT>":
                block.append(line)
            else:
                header = until(block, b"<TEXT>")
                text_lines = until(block[len(header) + 1 :], b"</TEXT>")
                metadata = get_tag_value(header, b"<TYPE>"), get_tag_value(
                    header, b"<FILENAME>"
                )
                document_no, block = document_no + 1, None
                sizes = len(text_lines), sum(map(len, text_lines))
                yield row[
                    "accession_number"
                ], document_no, *metadata, *sizes, b"\n".join(text_lines)


def test_check_integrity_matches_reference_on_malformed_submissions(spark, made_up):
    assert to_multiset(
        check_integrity(create_df(spark, "filing_objects", made_up))
    ) == to_multiset(integrity(made_up))


def test_split_documents_matches_reference_on_malformed_submissions(spark, made_up):
    assert to_multiset(
        split_documents(create_df(spark, "filing_objects", made_up))
    ) == to_multiset(documents(made_up))


def test_submission_plans_match_reference_on_sample_lake(spark, lake):
    objects = read_lake_rows(lake, "filing_objects")
    assert to_multiset(mirror.object_integrity(spark, lake)) == to_multiset(
        integrity(objects)
    )
    assert to_multiset(mirror.submission_documents(spark, lake)) == to_multiset(
        row[:-1] for row in documents(objects)
    )


def test_large_submission_is_parsed_without_truncation(spark):
    payload = (
        b"<DOCUMENT>\n" * 200_000 + b"<TEXT>\n" + b"ab\n" * 500_000 + b"</DOCUMENT>\n"
    )
    objects_df = create_df(
        spark, "filing_objects", [{"payload": payload + b"<DOCUMENT>\n" * 200_000}]
    )
    assert to_multiset(
        split_documents(objects_df), "text_lines", "text_bytes"
    ) == to_multiset([(500_000, 1_000_000)])
