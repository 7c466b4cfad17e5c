"""Test the trigram-indexed secret scan against a full regex scan.

All credentials in this file are fake.
"""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwatch.llm import queries, secret_scan
from lotwatch.llm.secret_scan import BASE_RULES, DEFAULT_RULES, FORMAT_RULES, SecretRule
from lotwatch.llm.tables import DOCUMENTS
from lotwatch.llm.trigram_query import MATCH_ALL, trigram_query
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    make_document_rows,
)
from tests.rows import load

REFERENCE_RULES = (
    BASE_RULES[0],
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", "[0-9a-f]+", min_length=16),
    *FORMAT_RULES,
)

TEXT_FRAGMENTS = (
    *(
        "PassWord",
        "passwd",
        "secret",
        "TOKEN",
        "to\N{KELVIN SIGN}en",
        "api_key",
        "apikey",
        "AKIA",
    ),
    *("=", "=", ": ", " = '", '"', " ", "\n", "\U0001f697", "İ", "é"),
    *("0123abcd", "EXAMPLE9", "x/y"),
)
TEXTS = [
    "token=secret: abcdefghijklmnop",
    "\U0001f697 api_key = '0123456789abcdef0' AKIAEXAMPLEEXAMPLE AKIAEXAMPLEEXAMPL",
    "-----BEGIN FAKE PRIVATE KEY----- ghp_" + "X" * 36 + " xoxb-made-up-token",
    "Bearer eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    "é secret=0123456789abcdef " * 3000,
    *(
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=60))
        for seed in range(150)
    ),
]


def reference_secrets(text, rules=REFERENCE_RULES):
    matches = sorted(
        (match.start(rule.group), rule_index, match.end(rule.group), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.length_group or rule.group]) >= rule.min_length
    )
    return [(kind, start, end) for start, _, end, kind in matches]


def matches_term(term, text):
    if isinstance(term, str):
        return term in text.lower()
    return (all if term.needs_all else any)(
        matches_term(subterm, text) for subterm in term.terms
    )


PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "b", "C", "abc", "cab", "[ab]", "[^a]", ".", r"\d", "(?i:ab)", r"\b"]
    ),
    lambda children: st.one_of(
        st.lists(children, min_size=2, max_size=4).map("".join),
        st.tuples(children, children).map(lambda pair: "(%s|%s)" % pair),
        st.tuples(children, st.sampled_from("? * + {2} {1,2} {4}".split())).map(
            "(?:%s)%s".__mod__
        ),
    ),
    max_leaves=6,
)


@settings(max_examples=300, deadline=None)
@given(PATTERNS, st.randoms(use_true_random=False))
def test_trigram_query_has_no_false_negatives(pattern, rng):
    for _ in range(10):
        text = "".join(rng.choices(["a", "b", "C", "abc", "cab", "AB", "1"], k=4))
        if match := re.search(pattern, text):
            assert matches_term(trigram_query(pattern), match[0])


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{16,}", "ab|cde", r"\p{L}abc", "[a-c&&[b]]xyz", "é€ü"]
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert trigram_query(pattern) == MATCH_ALL


def test_index_returns_only_documents_with_all_keyword_trigrams(spark):
    docs = documents(
        spark,
        make_document_rows(["a ToKen", "tok ken", "ken oke tok", "AKIA", "nothing"]),
    )
    trigram_queries = [trigram_query(rule.pattern) for rule in BASE_RULES[:2]]
    candidates = secret_scan.find_candidate_docs(
        secret_scan.trigram_postings(docs), trigram_queries
    )
    assert_rows(
        candidates, [(0, [True, False]), (2, [True, False]), (3, [False, True])]
    )


def test_spans_match_full_scan(spark, at_scale):
    rows = [
        *EDGE_CASE_ROWS,
        *make_document_rows(TEXTS),
        dict(text=TEXTS[1]),
        dict(doc_id=1, text="same id"),
    ]
    result = secret_scan.find_secrets(documents(spark, rows))
    expected = [(row.get("doc_id"), reference_secrets(row.get("text"))) for row in rows]
    assert {span[0] for _, spans in expected for span in spans} == {
        r.kind for r in DEFAULT_RULES
    }
    assert_rows(
        [(row.doc_id, list(map(tuple, row.secrets))) for row in result.collect()],
        expected,
    )
    assert_colliding_columns_preserved(result)


def test_assignment_span_includes_keyword_but_min_length_applies_to_value(spark):
    texts = [
        "\U0001f697 Token = '0123456789abcdef'",
        "password=elevenchars",
        "APIKEY:twelve_chars",
    ]
    result = secret_scan.find_secrets(
        documents(spark, make_document_rows(texts))
    ).orderBy("doc_id")
    assert [list(map(tuple, row.secrets)) for row in result.collect()] == [
        [("assign", 2, 27), ("hex", 11, 27)],
        [],
        [("assign", 0, 19)],
    ]


def test_rule_can_report_capture_group_span(spark):
    rules = [SecretRule("pin", "pin=([0-9]+)", group=1, min_length=4)]
    result = secret_scan.find_secrets(
        documents(spark, make_document_rows(["pin=123 pin=1234"])), rules
    )
    assert list(map(tuple, result.first().secrets)) == [("pin", 12, 16)]


def test_prebuilt_index_supports_many_custom_rules(spark):
    rules = [SecretRule(f"key {n}", f"k{n}-{n}y[0-9]+") for n in range(10, 30)]
    docs = documents(spark, make_document_rows(["k10-10y1 k29-29y22", "k29-28y1"]))
    result = secret_scan.find_secrets(docs, rules, secret_scan.trigram_postings(docs))
    assert_rows(
        result.select("doc_id", "secrets.kind"), [(0, ["key 10", "key 29"]), (1, [])]
    )


def test_secret_spans_query_matches_full_scan(spark, sample_dir):
    def format_spans(spans):
        return ",".join("%s:%d:%d" % span for span in spans)

    def build_expected_row(row):
        base_spans = reference_secrets(row["text"], REFERENCE_RULES[:3])
        counts = (
            sum(span[0] == rule.kind for span in base_spans) for rule in BASE_RULES
        )
        digest = hashlib.sha256(format_spans(base_spans).encode()).hexdigest()
        return (
            row["doc_id"],
            *counts,
            digest,
            format_spans(reference_secrets(row["text"])),
        )

    assert_rows(
        queries.secret_spans(spark, sample_dir),
        map(build_expected_row, load(sample_dir, DOCUMENTS)),
    )


def test_empty_corpus_or_rules(spark):
    assert secret_scan.find_secrets(DOCUMENTS.empty(spark)).collect() == []
    assert (
        secret_scan.find_secrets(documents(spark, make_document_rows(TEXTS[:2])), [])
        .first()
        .secrets
        == []
    )
