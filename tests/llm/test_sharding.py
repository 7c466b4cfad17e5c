"""Tests that sharding produces exact shard sizes and a uniformly random permutation."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotwatch.llm import queries, sharding
from lotwatch.llm.tables import DOCUMENTS
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.rows import load


def expected_shard_positions(num_rows, num_shards):
    return [(i % num_shards, i // num_shards) for i in range(num_rows)]


@given(st.lists(st.integers(0, 500), max_size=6), st.integers(1, 9), st.integers())
def test_communication_matrix_has_exact_row_and_column_sums(sizes, shards, seed):
    matrix = np.array(list(sharding.communication_matrix(sizes, shards, seed))).reshape(
        -1, shards
    )
    expected_sizes = Counter(
        shard for shard, _ in expected_shard_positions(sum(sizes), shards)
    )
    assert (matrix >= 0).all() and matrix.sum(1).tolist() == sizes
    assert matrix.sum(0).tolist() == [expected_sizes[shard] for shard in range(shards)]


def test_hypergeometric_samples_match_pmf():
    rng = np.random.default_rng(1)
    counts = Counter(sharding.hypergeometric(rng, 7, 5, 8) for _ in range(8000))
    for k in range(9):
        probability = math.comb(7, k) * math.comb(5, 8 - k) / math.comb(12, 8)
        assert counts[k] / 8000 == pytest.approx(probability, abs=0.02)


def test_hypergeometric_mean_and_variance_for_large_population():
    rng = np.random.default_rng(2)
    samples = [
        sharding.hypergeometric(rng, 10**10, 3 * 10**10, 40_000) for _ in range(2000)
    ]
    assert np.mean(samples) == pytest.approx(10_000, abs=8)
    assert np.var(samples) == pytest.approx(40_000 * 3 / 16, rel=0.1)


def test_shard_and_slot_are_independent_of_input_position(spark):
    df = spark.range(0, 3000, 1, 2).union(spark.range(3000, 4000, 1, 5))
    runs = (sharding.shuffle_into_shards(df, 4, seed).collect() for seed in (1, 1, 2))
    baseline, same_seed, other_seed = (np.array(sorted(run)) for run in runs)
    assert (baseline == same_seed).all() and (baseline != other_seed).any()
    for output_buckets in (baseline[:, 1], baseline[:, 2] // 250):
        contingency_counts = np.bincount(baseline[:, 0] // 500 * 4 + output_buckets)
        assert 5 < ((contingency_counts - 125) ** 2 / 125).sum() < 50


def test_preserves_edge_case_rows_and_distributes_duplicates(spark, at_scale):
    docs_df = documents(spark, EDGE_CASE_ROWS + [dict(doc_id=1, text="copy")] * 90)
    sharded_df = sharding.shuffle_into_shards(
        docs_df.withColumn("SLOT", F.lit("old")), 3
    )
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    rows = sharded_df.collect()
    assert_rows([row[:-2] for row in rows], docs_df)
    assert_rows([row[-2:] for row in rows], expected_shard_positions(len(rows), 3))


@pytest.mark.parametrize("rows", [0, 3])
def test_fewer_rows_than_shards(spark, rows):
    assert_rows(
        sharding.shuffle_into_shards(spark.range(rows), 5).drop("id"),
        expected_shard_positions(rows, 5),
    )


@pytest.mark.parametrize("shards", [1, 1000])
def test_shards_are_balanced_for_any_shard_count(spark, shards):
    sharded_df = sharding.shuffle_into_shards(spark.range(0, 2500, 1, 3), shards)
    assert_rows(sharded_df.drop("id"), expected_shard_positions(2500, shards))


def test_matrix_is_broadcast_unless_it_exceeds_max_matrix_bytes(spark, at_scale):
    def uses_shuffle_join(sharded_df):
        plan = sharded_df._jdf.queryExecution().executedPlan().toString()
        return "hashpartitioning(_sender" in plan

    df = spark.range(0, 200, 1, 7)
    broadcast_join_df = sharding.shuffle_into_shards(df, 5)
    shuffle_join_df = sharding.shuffle_into_shards(df, 5, max_matrix_bytes=0)
    assert uses_shuffle_join(shuffle_join_df) and not uses_shuffle_join(
        broadcast_join_df
    )
    assert_rows(shuffle_join_df, broadcast_join_df)


def test_write_shards_partitions_output_by_shard(spark, tmp_path):
    sharded_df = sharding.shuffle_into_shards(spark.range(50), 3)
    sharding.write_shards(sharded_df, str(tmp_path / "out"))
    assert len(list(tmp_path.glob("out/shard=*"))) == 3
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")).select(sharded_df.columns), sharded_df
    )


def test_shard_assignment_query_assigns_every_document_unchanged(spark, sample_dir):
    rows = queries.shard_assignment(spark, sample_dir).collect()
    texts = {row["doc_id"]: row["text"].encode() for row in load(sample_dir, DOCUMENTS)}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert_rows([row[:4] for row in rows], expected)
    assert_rows(
        [(row.shard, row.slot) for row in rows],
        expected_shard_positions(len(texts), 16),
    )
