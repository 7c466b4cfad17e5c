"""Test that source mixing meets target sizes without exceeding the maximum sampling rate."""

import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from lotwatch.llm import mixing
from lotwatch.llm.tables import DOCUMENTS
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
)


def make_sized_documents(spark, word_counts):
    rows = (
        dict(source=source, text="w " * num_words)
        for source, num_words in word_counts.items()
    )
    return documents(spark, rows)


def test_excess_from_capped_sources_is_redistributed_iteratively(spark):
    docs = make_sized_documents(spark, {None: 850, "Z": 10, "a": 40, "b": 0, "é": 100})
    assert_rows(
        mixing.source_rates(docs, mixing.round_robin_weights([5, 2, 1])),
        [
            *(("Z", 10, 30.0, 3.0), ("a", 40, 120.0, 3.0), ("b", 0, 0.0, 0.0)),
            *(("é", 100, 300.0, 3.0), (None, 850, 550.0, 550 / 850)),
        ],
    )


def test_max_rate_takes_precedence_over_budget(spark):
    weights = mixing.named_weights({"a": 1, None: 3})
    rates = mixing.source_rates(
        make_sized_documents(spark, {"a": 10, "b": 80, None: 10}), weights, 1, 2.5
    )
    assert_rows(
        rates.select("source", "target"), [("a", 25.0), ("b", 0.0), (None, 25.0)]
    )


def test_sampling_matches_rate_and_is_independent_of_partitioning(spark):
    docs = spark.range(8000).selectExpr(
        "id doc_id", "if(id < 2000, 'a', 'b') source", "'w' text"
    )
    rates = mixing.source_rates(docs, mixing.named_weights({"a": 3, "b": 2}))
    sample_counts = Counter(mixing.mix_sources(docs, rates).collect())
    assert sample_counts == Counter(
        mixing.mix_sources(docs.repartition(3), rates).collect()
    )
    assert sample_counts != Counter(mixing.mix_sources(docs, rates, seed=1).collect())
    for source, target, expected_copies in (("a", 4800, {2, 3}), ("b", 3200, {1})):
        counts = [count for row, count in sample_counts.items() if row.source == source]
        assert set(counts) == expected_copies and sum(counts) == pytest.approx(
            target, rel=0.03
        )


def test_copy_counts_match_reference_hash_sampling(spark):
    rows = [dict(doc_id=n - 50, source="ab"[n % 4 > 0], text="w w") for n in range(400)]
    docs, expected = documents(spark, rows), []
    for row in rows:
        row_hash = 42
        for value in (b"mix", struct.pack("<i", 7), struct.pack("<q", row["doc_id"])):
            row_hash = xxhash.xxh64_intdigest(value, row_hash)
        base_copies, fraction = divmod(
            {"a": 480 / 200, "b": 320 / 600}[row["source"]], 1
        )
        expected += [(row["doc_id"],)] * (
            int(base_copies) + ((row_hash >> 11) / 2**53 < fraction)
        )
    rates = mixing.source_rates(docs, mixing.named_weights({"a": 3, "b": 2}))
    assert_rows(mixing.mix_sources(docs, rates, seed=7).select("doc_id"), expected)


def test_upsampling_preserves_edge_case_rows(spark, at_scale):
    docs = documents(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(["size", "copies"], F.lit("own"))
    )
    rates = mixing.source_rates(
        docs, mixing.round_robin_weights([1]), budget=2, max_rate=2
    )
    assert_rows(mixing.mix_sources(docs, rates), docs.collect() * 2)
    mix_plan = mixing.plan_mix(docs, rates)
    assert_rows(
        mix_plan.filter("doc_id IN (-10, -9, -8)").select("size", "copies"),
        [(0, 2)] * 3,
    )
    assert_colliding_columns_preserved(mix_plan)


def test_empty_corpus(spark):
    docs = DOCUMENTS.empty(spark)
    rates = mixing.source_rates(docs, mixing.round_robin_weights([1]))
    assert mixing.mix_sources(docs, rates).collect() == []
