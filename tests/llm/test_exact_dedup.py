"""Test that exact deduplication is correct despite Bloom filter false positives."""

import hashlib

import pytest
from pyspark.sql import functions as F

from lotwatch.llm import exact_dedup
from lotwatch.llm.tables import DOCUMENTS
from lotwatch.scaling import bloom
from tests.compare import assert_rows
from tests.conftest import configured
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    make_document_rows,
)

ROWS = EDGE_CASE_ROWS + make_document_rows(
    ["copy"] * 30 + ["Copy", "copy ", *map(str, [*range(60), *range(30)])]
)


def group_ids_by_text():
    groups = {}
    for row in ROWS:
        groups.setdefault(row.get("text") or "", []).append(row.get("doc_id"))
    return {
        text: (ids, max(set(ids) - {None}, default=None))
        for text, ids in groups.items()
    }


@pytest.mark.parametrize(
    "settings", [{}, {bloom.MAX_BYTES_CONF: "8"}], ids=["roomy", "one word"]
)
def test_duplicate_groups_match_reference(spark, at_scale, settings):
    expected = [
        (
            doc_id,
            keep_id,
            len(ids),
            doc_id == keep_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, (ids, keep_id) in group_ids_by_text().items()
        for doc_id in ids
    ]
    with configured(spark, settings):
        assert_rows(
            exact_dedup.exact_duplicate_groups(documents(spark, ROWS)), expected
        )


def test_keeps_one_row_per_distinct_text(spark):
    deduplicated = exact_dedup.drop_exact_duplicates(documents(spark, ROWS))
    expected = [(keep_id, text) for text, (_, keep_id) in group_ids_by_text().items()]
    assert_rows(deduplicated.selectExpr("doc_id", "nvl(text, '')"), expected)
    assert_colliding_columns_preserved(deduplicated)


def test_duplicate_candidates_have_low_false_positive_rate(spark):
    df = spark.range(50_000).union(spark.range(1000))
    unique, candidates = exact_dedup.split_duplicate_candidates(df, F.col("id"))
    assert unique.filter("id < 1000").isEmpty()
    assert 2000 <= candidates.count() < 2000 + 0.02 * 49_000


def test_empty_corpus(spark):
    for transform in (
        exact_dedup.exact_duplicate_groups,
        exact_dedup.drop_exact_duplicates,
    ):
        assert transform(DOCUMENTS.empty(spark)).collect() == []
