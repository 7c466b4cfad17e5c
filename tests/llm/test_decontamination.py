"""Test suffix automaton decontamination against a brute-force n-gram search."""

import hashlib
import math
import re
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwatch.llm import decontamination, queries, suffix_automaton
from lotwatch.llm.tables import BENCHMARK, DOCUMENTS
from lotwatch.scaling.workspace import written_table
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    make_document_rows,
)
from tests.rows import make_df, load

# The benchmark items are synthetic.
LONG_TEXT = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    *(
        dict(item_id=2, text=LONG_TEXT),
        dict(item_id=10, text=LONG_TEXT),
        dict(item_id=10, text=LONG_TEXT),
    ),
    *(dict(item_id=3, text="Émile's cat"), dict(item_id=None, text="no name")),
    *(dict(item_id=4, text=None), dict(item_id=5, text=""), dict(item_id=6, text="?!")),
]
TEXTS = [
    f"\U0001f697 Start: {LONG_TEXT.upper().replace(' ', ', ')}. " + "End here. " * 10,
    LONG_TEXT.replace("ten", "10"),
    "émile's cat, Émile_S\nCAT and no name",
    f"no {LONG_TEXT} name " + "padding " * 30,
]


def words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def build_reference_matcher(items, window_size):
    item_ids_by_ngram = {}
    for item_id, item in items:
        for start in range(len(item) - window_size(len(item)) + 1 if item else 0):
            item_ids_by_ngram.setdefault(
                item[start : start + window_size(len(item))], set()
            ).add(item_id)

    def search(tokens):
        positions, item_ids = set(), set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(tokens) - size + 1):
                if matched_ids := item_ids_by_ngram.get(tokens[start : start + size]):
                    positions.update(range(start, start + size))
                    item_ids |= matched_ids
        return positions, item_ids

    return search


def reference_overlap(rows, items):
    search = build_reference_matcher(
        [(i["item_id"], words(i["text"])) for i in items], lambda n: min(n, 10)
    )
    for row in rows:
        positions, item_ids = search(tokens := words(row.get("text")))
        yield row.get("doc_id"), len(tokens), len(positions), sorted(
            map(str, item_ids - {None})
        )


SEQUENCES = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12).map(tuple)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(SEQUENCES, max_size=5),
    SEQUENCES,
    st.integers(1, 5),
    st.sampled_from([0.4, 1]),
)
def test_automaton_matches_brute_force(items, segment, limit, coverage):
    def window_size(length):
        return min(limit, math.ceil(coverage * length))

    tokens = (*segment, b"unknown", *segment[::-1], *segment)
    result = suffix_automaton.build(items, window_size).match(tokens, limit)
    positions = [pos for start, end in result.spans for pos in range(start, end)]
    assert (set(positions), result.items) == build_reference_matcher(
        enumerate(items), window_size
    )(tokens)
    assert positions == sorted(set(positions))
    per_item_matches = (
        suffix_automaton.build([item], window_size).match(tokens, limit)
        for item in items
    )
    assert result.longest == max(
        (match.longest for match in per_item_matches), default=0
    )


def test_overlap_is_independent_of_automaton_and_scan_batching(spark, monkeypatch):
    write_spy = Mock(wraps=written_table)
    monkeypatch.setattr(decontamination, "written_table", write_spy)
    items = make_df(
        spark, BENCHMARK, BENCHMARK_ITEMS[0], dict(item_id=7, text="five six seven")
    )
    docs = documents(
        spark, make_document_rows(["one two three four five six seven", LONG_TEXT])
    )
    single_automaton, single_scan, multi_scan = (
        decontamination.find_overlap(
            docs, items, max_item_bytes=size, automata_per_scan=count
        )
        for size, count in ((1000, 1), (1, 2), (1, 1))
    )
    assert write_spy.call_count == 1
    assert_rows(single_automaton.select("overlap.longest_match"), [(3,), (12,)])
    assert_rows(single_scan, single_automaton)
    assert_rows(multi_scan, single_automaton)


@pytest.mark.parametrize(
    "max_item_bytes", [1000, 100], ids=["one automaton", "several"]
)
def test_overlap_handles_edge_case_rows_and_items(spark, max_item_bytes):
    rows = EDGE_CASE_ROWS + make_document_rows(TEXTS)
    items = make_df(spark, BENCHMARK, *BENCHMARK_ITEMS)
    result = decontamination.find_overlap(
        documents(spark, rows), items, 10, 1, max_item_bytes
    )
    overlaps = result.selectExpr("doc_id", "overlap.*").collect()
    assert_rows(
        [(*row[:3], row.item_ids) for row in overlaps],
        reference_overlap(rows, BENCHMARK_ITEMS),
    )
    assert {row.longest_match for row in overlaps} == {0, 3, 12}
    assert_colliding_columns_preserved(result)


def test_multi_scan_writes_each_match_once_without_text(spark, at_scale, monkeypatch):
    written_dfs = []

    def record_write(df):
        written_dfs.append(written_table(df))
        return written_dfs[-1]

    monkeypatch.setattr(decontamination, "written_table", record_write)
    rows = EDGE_CASE_ROWS + make_document_rows(TEXTS * 20)
    items = make_df(spark, BENCHMARK, *BENCHMARK_ITEMS)
    docs = documents(spark, rows)
    result = decontamination.find_overlap(
        docs, items, max_item_bytes=70, automata_per_scan=1
    )
    overlaps = result.selectExpr("doc_id", "overlap.*").collect()
    assert_rows(
        [(*row[:3], row.item_ids) for row in overlaps],
        reference_overlap(rows, BENCHMARK_ITEMS),
    )
    assert written_dfs and all(
        "text" not in df.columns and df.count() < 4 for df in written_dfs
    )


@pytest.mark.parametrize(
    "max_item_bytes", [1000, 100], ids=["one automaton", "several"]
)
def test_removes_spans_and_drops_documents_above_threshold(spark, max_item_bytes):
    docs = documents(spark, EDGE_CASE_ROWS + make_document_rows(TEXTS))
    items = make_df(spark, BENCHMARK, *BENCHMARK_ITEMS)
    decontaminated_row = dict(doc_id=0, text="\U0001f697 Start: . " + "End here. " * 10)
    clean_rows = [*EDGE_CASE_ROWS, dict(doc_id=1, text=TEXTS[1])]
    for threshold, expected in (
        (0.5, [*clean_rows, decontaminated_row]),
        (0, clean_rows),
    ):
        result = decontamination.decontaminate(
            docs, items, threshold, max_item_bytes=max_item_bytes
        )
        assert_rows(result, documents(spark, expected))


def test_benchmark_overlap_query_matches_brute_force(spark, sample_dir):
    reference = reference_overlap(
        load(sample_dir, DOCUMENTS), load(sample_dir, BENCHMARK)
    )
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            num_matched > 0,
        )
        for doc_id, num_words, num_matched, ids in reference
    ]
    assert any(row[-1] for row in expected)
    assert_rows(
        queries.benchmark_overlap(spark, sample_dir).drop("longest_match"), expected
    )


def test_empty_corpus_or_benchmark(spark):
    docs = documents(spark, make_document_rows(TEXTS))
    items = make_df(spark, BENCHMARK, *BENCHMARK_ITEMS)
    assert decontamination.decontaminate(DOCUMENTS.empty(spark), items).collect() == []
    assert_rows(decontamination.decontaminate(docs, BENCHMARK.empty(spark)), docs)
