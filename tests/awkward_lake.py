"""A small synthetic data lake with many ties, nulls, duplicates and malformed values."""

import json
import random
from datetime import date, timedelta
from hashlib import md5

from tests.support import at, get_document_name, write_table

ACCESSIONS = [
    0,
    5,
    2**63 - 1,
    10**18,
    2**53 + 1,
    *range(32019324000100, 32019324000140),
]
FILERS = [9000001] * 6 + [0, -3, 15, 16, 17, 255, 256, 2**40, *range(100, 130)]
FORMS = ["10-K", "10-K", "10-Q", "8-K", "4", "10-k", " ", "", "a,b", "é", None]
DATES = [
    date(2019, 12, 31),
    date(2020, 1, 1),
    date(1969, 12, 31),
    date(2031, 5, 5),
    None,
    *(date(2023, 12, 25) + timedelta(days=offset) for offset in range(12)),
]
DATE_STRINGS = [str(day) for day in DATES if day] * 2 + [
    "2024-1-2",
    "2023-02-29",
    "soon",
    None,
]
PREFIXES = [None, "", "filings", "raw///", "/", "../up", "a/./b", "ü" * 128, "nul\0"]
URL_SUFFIXES = ["", "", "", "?from=a/b", "#x/y", ";v=1", "/"]


def build_lake(output_dir, seed=7):
    """Generate all tables and write them to ``output_dir``."""
    rng = random.Random(seed)
    for name, generate_rows in TABLE_GENERATORS.items():
        write_table(f"{output_dir}/{name}.parquet", name, generate_rows(rng))
    return str(output_dir)


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 5)
    return rng.sample(rows, len(rows))


def _sample_values(rng, values, max_count=3):
    return rng.choices(values, k=rng.randint(0, max_count))


def _random_accession_string(rng):
    padded = f"{rng.choice(ACCESSIONS):018d}"
    valid = [
        padded,
        str(int(padded)),
        f"{padded[:10]}-{padded[10:12]}-{padded[12:]}",
        f"\t-{padded} ",
    ]
    return rng.choice(
        valid * 6 + [None, "", "1.0", "1 2", "9223372036854775808", "١٢", "77"]
    )


def _make_payload(accession):
    return b"x" * (accession % 7)


def _random_url(rng, among=len(ACCESSIONS)):
    name = get_document_name(rng.choice(ACCESSIONS[:among]))
    return rng.choice(
        [f"https://archive.example/{name}{suffix}" for suffix in URL_SUFFIXES]
        + ["", "https://h"]
    )


def _generate_filings(rng):
    def make_row():
        indexed_at = at(
            days=rng.choice([-185, -1, 0, 1, 92, 123]), hours=rng.choice([0, 0, 23])
        )
        values = rng.choice(FORMS), rng.choice(DATES), rng.choice([0, 1, None])
        return rng.choice(ACCESSIONS), rng.choice(FILERS), *values, indexed_at

    revisions = [
        (5, 1, rng.choice(["4", None]), None, None, at(i // 2)) for i in range(40)
    ]
    cofiler_chain = [
        (1000 + i // 2, 500 + (i + 1) // 2, "4", DATES[0], 0, at()) for i in range(30)
    ]
    return _with_duplicates(
        rng, [make_row() for _ in range(160)] + revisions + cofiler_chain
    )


def _objects(rng):
    return [
        (
            n,
            _make_payload(n),
            rng.choice(["text/sgml", "", None]),
            at(),
            rng.choice([0, 0, 1, 3, 4, 9]),
        )
        for n in rng.sample([*ACCESSIONS, 77], 38)
    ]


def _generate_listing(rng):
    def make_row(key, provider, accession):
        digest = md5(_make_payload(accession)).hexdigest()
        etag = rng.choice(
            [digest, f'"{digest.upper()}"', f"{digest}-2", "0" * 32, None]
        )
        written_at = rng.choice(
            [
                None,
                "",
                "2024-07-01T00:00:00Z",
                "2024-07-01T00:59:59.999999+01:00",
                "2024-07-01",
            ]
            + [
                "2024-02-30T00:00:00Z",
                "2024-07-01T00:00:00.1234567Z",
                "2024-06-30T19:00:00-05:00",
            ]
        )
        url = rng.choice(
            [
                None,
                _random_url(rng),
                f"https://archive.example/{get_document_name(accession)}",
            ]
        )
        return (
            key,
            provider,
            rng.choice([accession % 7] * 4 + [1]),
            etag,
            None,
            url,
            written_at,
        )

    return [
        make_row(f"{prefix}{get_document_name(accession)}", provider, accession)
        for accession in [*ACCESSIONS, 77]
        for provider in ("s3", "gcs")
        for prefix, probability in (
            ("filings/", 0.6),
            ("filings/old/", 0.1),
            ("Filings/", 0.1),
            ("", 0.1),
        )
        if rng.random() < probability
    ]


def _generate_jobs(rng):
    def random_dates():
        return rng.choice([_sample_values(rng, DATE_STRINGS), None])

    def make_row(job_id):
        date_kind = rng.choice(
            [None, None, "day", "list", "range", "range", "range", "month"]
        )
        n_dates = {"day": 1, "range": 2}.get(date_kind) if rng.random() < 0.9 else None
        dates = rng.choices(DATE_STRINGS, k=n_dates) if n_dates else random_dates()
        by_filters = {
            "cik": rng.choice([None, rng.choice(FILERS)]),
            "submission_types": rng.choice([None, _sample_values(rng, FORMS, 5)]),
            "date_kind": date_kind,
            "filing_dates": dates,
        }
        by_accessions = {
            "accessions": [
                _random_accession_string(rng) for _ in range(rng.randint(0, 4))
            ]
        }
        return {
            "job_id": job_id,
            "submitted_at": at(days=rng.choice([-200, -185, 0])),
            "source_bucket": rng.choice(
                ["filings_sgml_r2", "sec_filings_sgml_r2"] * 6 + ["x", None]
            ),
            "provider": rng.choice(["s3", "gcs"]),
            "key_prefix": rng.choice(PREFIXES),
            "force_daily": rng.choice([True, False, None]),
            "max_workers": rng.choice([None, 0, 2, 50]),
            **rng.choice(
                [by_filters] * 6 + [by_accessions, by_filters | by_accessions]
            ),
        }

    return [make_row(job_id) for job_id in range(1, 200)]


def _generate_attempts(rng):
    def make_row(attempt_id):
        url = _random_url(rng, among=3)
        start = rng.randrange(40)
        error = rng.choice(
            [None, "", f"503 at {url} and {url}", 'line "1"\r\nline 2', "ü 12.50"]
        )
        return (
            attempt_id,
            rng.choice([1] * 8 + [999, *range(2, 12)]),
            rng.choice(DATES[4:8]),
            url,
            rng.randint(1, 3),
            at(start),
            at(start + rng.randint(-1, 5)),
            rng.random() < 0.3,
            rng.choice([None, 200, 404, 429]),
            rng.choice([None, 0, 10, 2**40]),
            error,
        )

    return _with_duplicates(rng, [make_row(attempt_id) for attempt_id in range(300)])


def _generate_lookups(rng):
    generators = {
        "accessionNumber": lambda: _random_accession_string(rng),
        "cik": lambda: rng.choice(["", "00"]) + str(rng.choice(FILERS)),
        "submissionType": lambda: rng.choice(FORMS),
        "filingDate": lambda: rng.choice(DATE_STRINGS),
        "containsXBRL": lambda: rng.choice(["0", "1", "01", "4294967297"]),
    }

    def make_filter():
        name = rng.choice(list(generators))
        kind = rng.choice(["scalar", "list", "range"])
        count = {"scalar": 1, "range": 2}.get(kind, rng.randint(0, 4))
        vals = [
            None if kind == "range" and rng.random() < 0.3 else generators[name]()
            for _ in range(count)
        ]
        base_filter = {"field_name": name, "kind": kind, "vals": vals}
        faults = [
            {"kind": "none"},
            {"kind": None},
            {"vals": None},
            {"field_name": "page"},
        ]
        return rng.choice(
            [base_filter] * 40 + [base_filter | fault for fault in faults] + [None]
        )

    requests = [[make_filter() for _ in range(rng.randint(0, 3))] for _ in range(200)]
    requests += [rng.sample(filters, len(filters)) for filters in requests[:40]]
    return [
        (
            i,
            rng.choice([1, 2]),
            at(hours=12 * rng.randrange(6)),
            rng.choice([None, 0, 7]),
            filters,
        )
        for i, filters in enumerate(requests)
    ]


def _random_envelope(rng, data, **pagination):
    billing = {
        "total_charge": rng.choice([0.5, 1e-8, 2, "3", None]),
        "remaining_balance": rng.choice([10, 9.5, 8, -1, "7", None]),
    }
    body = {
        "success": rng.choice([True] * 30 + [1, "0", [0], False, 0, 0.0, "", {}, None]),
        "error": rng.choice(["boom", "", 5, None]),
        "data": data,
        "metadata": rng.choice(
            [{"billing": billing, "pagination": pagination}] * 20 + [None, 3]
        ),
    }
    text = json.dumps(body, indent=rng.choice([None, 1]))
    return rng.choice(
        [text] * 40 + [f" {text}\n", text[:-1], f"{text}}}", f"[{text}]", "", None]
    )


def _generate_pages(rng):
    def make_record():
        fields = {
            "accessionNumber": rng.choice(
                [5, -5, "0-5", 2**63 - 1, 2**63, 5.0, True, None]
            ),
            "cik": rng.choice([1, 1, "001", -1, " 1", 1.0, [1]]),
            "submissionType": rng.choice(["4", 4, "", None, {"a": 1}]),
            "filingDate": rng.choice(DATE_STRINGS),
            rng.choice(["containsXBRL", "CIK"]): rng.choice([0, "1", True, 2**31]),
        }
        return rng.choice([fields] * 10 + [None, 3, [], {}])

    def make_row(reply_id):
        records = [make_record() for _ in range(rng.choice([0, 1, 3, 70]))]
        data = rng.choice(
            [records, {"data": records}] * 12 + [None, {"data": None}, {"a": 1}, "[]"]
        )
        page = rng.randint(1, 4)
        has_more = rng.choice([True, 1, "no"] * (5 - page) + [False, 0, "", None])
        body = _random_envelope(
            rng,
            data,
            hasMore=has_more,
            currentPageRecords=rng.choice([7, "7", 7.0, None]),
        )
        received_at = at(days=rng.choice([0, 0, 31]), seconds=rng.choice([-1, 0, 1]))
        query_id = rng.choice([0] * 10 + [500, *range(1, 20)])
        return (
            reply_id,
            query_id,
            rng.choice([1, 1, 2, 3]),
            page,
            at(-5),
            received_at,
            body,
        )

    return _with_duplicates(rng, [make_row(reply_id) for reply_id in range(160)])


def _tickets(rng):
    paths = [
        "a%2Fb%2520c.bin",
        "a+b%2Bc",
        "100%25",
        "%zz%",
        "&path=z",
        "dir/",
        "..%252Fx",
        "%FFa",
        "%00",
    ]

    def make_row(ticket_id):
        url = rng.choice(
            [f"https://h/d?subpath=x&path={path}#top" for path in paths] + ["", 5]
        )
        size_gb = rng.choice(
            [0, 0.1, 0.125, 0.375, 0.09765625, 1, -1, 5120.5, "1", None]
        )
        body = _random_envelope(rng, {"download_url": url, "size_gb": size_gb})
        statuses = [200] * 4 + [403, None]
        failure_offsets = [None] * 9 + [0, 10**9]
        link = rng.randrange(7), rng.choice(statuses), rng.choice(failure_offsets)
        return (
            ticket_id,
            rng.randrange(45),
            rng.choice([1, 2]),
            at(rng.choice([0, 1])),
            body,
            *link,
        )

    return _with_duplicates(rng, [make_row(ticket_id) for ticket_id in range(120)])


def _generate_dataset_requests(rng):
    datasets = ["a", "b"] * 4 + ["A", " a", None]
    names = [None] * 4 + ["", "x/y.bin", "../z"]
    return [
        (
            i,
            at(),
            *map(
                rng.choice, (datasets, names, PREFIXES[:6], [None, -1, 0, 1, 2**31 - 2])
            ),
        )
        for i in range(40)
    ]


TABLE_GENERATORS = {
    "filings": _generate_filings,
    "filing_objects": _objects,
    "wanted_accessions": lambda rng: [
        (i, _random_accession_string(rng)) for i in range(60)
    ],
    "mirror_listing": _generate_listing,
    "transfer_jobs": _generate_jobs,
    "transfer_attempts": _generate_attempts,
    "lookup_requests": _generate_lookups,
    "api_pages": _generate_pages,
    "dataset_catalog": lambda rng: [("a", "a b/c~d*e"), ("b", "5% + Ü?")],
    "dataset_files": lambda rng: [
        (i, "abc"[i % 3], at(i // 6), None, b"z" * i**6) for i in range(9)
    ],
    "dataset_requests": _generate_dataset_requests,
    "dataset_tickets": _tickets,
}
