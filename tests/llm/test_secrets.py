"""Tests for secret scanning against a Python regex reference. All credentials are fake."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filingferry.llm import queries
from filingferry.llm.secrets import BASE_RULES, DEFAULT_RULES, SecretRule, find_secrets
from filingferry.llm.trigrams import MATCH_ALL, build_trigram_query
from tests.llm import corpus
from tests.support import to_multiset, create_df, read_lake_rows

# Synthetic test data; none of these are real credentials.
TEXTS = [
    "😀é PassWord = 'hunter22' and API_KEY:abc+/.=- apikey=short",
    "token=token: abcdefg, then token=token=abcdefg",
    'secret": "' + "0a" * 12 + '" ' + "f" * 23,
    "AKIA" + "A1" * 8 + " AKIA" + "B" * 15 + " akia" + "C" * 16,
    "\N{LATIN SMALL LETTER LONG S}ecret=abcdefg to\N{KELVIN SIGN}en=abcdefg passwd\t=abcdefg",
    "ghp_"
    + "x" * 36
    + " xoxb-"
    + "x" * 10
    + " sk_live_"
    + "x" * 16
    + " AIza"
    + "x" * 35,
    "-----BEGIN RSA PRIVATE KEY----- ftp://me:madeup@host eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "tok oke ken =",
    "ab",
    "é passwd=123456 " * 20_000,
]


def spans(text, rules):
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        (start, end, rules[rule_index].kind)
        for start, rule_index, end in sorted(matches)
    ]


def matches_query(text, query):
    part_matches = (
        p in text.lower() if isinstance(p, str) else matches_query(text, p)
        for p in query.parts
    )
    return all(part_matches) if query.needs_all else any(part_matches)


def test_spans_match_reference_on_edge_cases(spark, as_if_large):
    rows = [*enumerate(TEXTS), (0, TEXTS[0]), (0, TEXTS[3]), (None, TEXTS[2])]
    rows += corpus.make_edge_case_documents()
    result_df = find_secrets(
        corpus.create_df_with_conflicting_columns(spark, corpus.DOCUMENTS_SCHEMA, rows)
    )
    expected = [(*row, spans(row[1], DEFAULT_RULES)) for row in rows]
    actual = [
        (row.doc_id, row.text, row.secrets)
        for row in corpus.check_passthrough_and_collect(result_df)
    ]
    assert to_multiset(actual) == to_multiset(expected)
    assert {span[2] for row in expected for span in row[2]} == {
        r.kind for r in DEFAULT_RULES
    }


def test_private_key_span_includes_key_body(spark):
    # Synthetic test data; these are not real keys.
    begin_marker = "-----BEGIN EC PRIVATE KEY-----"
    end_marker = "-----END EC PRIVATE KEY-----"
    headers = "\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,XX\n"
    keys = [
        f"{begin_marker}{body}{end_marker}"
        for body in ("\nxxxx+/==\n", headers + "x" * 100_000)
    ]
    texts = [f"a {key} b" for key in keys] + [f"a {begin_marker} cut" + " x-" * 100_000]
    result_df = find_secrets(
        create_df(spark, corpus.DOCUMENTS_SCHEMA, [*enumerate(texts)])
    )
    expected = [
        [(2, 2 + len(secret), "private_key")] for secret in (*keys, begin_marker)
    ]
    assert to_multiset(result_df, "doc_id", "secrets") == to_multiset(
        [*enumerate(expected)]
    )


def test_rules_without_trigrams_scan_all_documents(spark):
    docs = create_df(spark, corpus.DOCUMENTS_SCHEMA, [(1, "7"), (2, "none")])
    result_df = find_secrets(docs, [SecretRule("digit", r"\p{Digit}")])
    assert to_multiset(result_df, "doc_id", "secrets") == to_multiset(
        [(1, [(0, 1, "digit")]), (2, [])]
    )


def test_handles_empty_table(spark):
    assert find_secrets(create_df(spark, corpus.DOCUMENTS_SCHEMA, [])).collect() == []


def test_trigram_filter_rejects_plain_text_for_all_rules_except_hex():
    candidate_kinds = [
        r.kind
        for r in DEFAULT_RULES
        if matches_query("plain words", build_trigram_query(r.pattern))
    ]
    assert candidate_kinds == ["hex"]


@pytest.mark.parametrize(
    "pattern", [r"ab|cde", r"(abc)*", r"[a[b]]cde", r"(?iu)abc", r"\Qabc\E"]
)
def test_falls_back_to_match_all_when_no_trigram_is_provably_required(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[^a]", "[a-c]", ".", r"\d", "é"]),
    lambda inner: st.one_of(
        st.builds("{}{}{}".format, inner, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{1,4}"])
        ),
    ),
    max_leaves=8,
)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.data(), PATTERNS)
def test_every_regex_match_satisfies_trigram_query(data, pattern):
    match = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert matches_query(match, build_trigram_query(pattern))


def test_query_matches_reference_on_sample_lake(spark, lake):
    def build_expected_row(doc):
        base_spans, all_spans = (
            spans(doc["text"], rules) for rules in (BASE_RULES, DEFAULT_RULES)
        )
        serialized = [
            ",".join(f"{kind}:{start}:{end}" for start, end, kind in span_list)
            for span_list in (base_spans, all_spans)
        ]
        counts = [
            sum(span[2] == kind for span in base_spans)
            for kind in ("assign", "access", "hex")
        ]
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialized[0].encode()).hexdigest(),
            serialized[1],
        )

    expected = map(build_expected_row, read_lake_rows(lake, "documents"))
    assert to_multiset(queries.secret_scan(spark, lake)) == to_multiset(expected)
