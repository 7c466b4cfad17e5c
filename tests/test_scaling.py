"""Skew-resistant operators match their standard equivalents and spread rows across partitions."""

import random
import statistics
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lotwatch.scaling import bloom, workspace
from lotwatch.scaling.components import connected_components, find_reachable_nodes
from lotwatch.scaling.joins import lookup_join, salted_join
from lotwatch.scaling.ordering import SortedBlocks, exact_medians, add_row_numbers
from lotwatch.scaling.sizes import measure
from tests.compare import assert_rows
from tests.conftest import configured

BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where most rows have key 0 and some have a null key or value."""
    return spark.range(2000).selectExpr(
        "id",
        "CASE WHEN id % 10 < 7 THEN 0 WHEN id % 10 < 9 THEN id % 53 END AS key",
        "nullif(id * 7919 % 400, 3) AS value",
    )


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, at_scale, skewed, how):
    lookup = spark.range(0, 60, 2).selectExpr("nullif(id, 2) AS key", "-id AS label")
    assert_rows(
        salted_join(skewed, lookup, ["key"], how, ["id"]),
        skewed.join(lookup, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, at_scale, skewed):
    lookup = spark.range(60).selectExpr("id AS key")
    assert largest_partition_fraction(skewed.join(lookup, "key")) > 0.7
    assert (
        largest_partition_fraction(
            salted_join(skewed, lookup, ["key"], "inner", ["id"])
        )
        < 0.35
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize(
    "settings", [{}, {bloom.MAX_BYTES_CONF: "8"}], ids=["roomy", "overfull"]
)
def test_sparse_join_matches_standard_join(spark, at_scale, skewed, how, settings):
    lookup = spark.range(0, 60, 2).selectExpr("nullif(id, 2) AS key", "-id AS label")
    with configured(spark, settings):
        joined = bloom.sparse_join(skewed, lookup, F.col("key"), how)
    assert_rows(joined, skewed.join(lookup, "key", how).select(joined.columns))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, at_scale):
    keys = spark.range(0, 50_000, 50)
    candidates = {
        row.id
        for row in bloom.prefilter_by_keys(spark.range(50_000), keys, ["id"]).collect()
    }
    assert (
        set(range(0, 50_000, 50)) <= candidates
        and len(candidates) < 1000 + 0.02 * 49_000
    )


def test_salted_join_rejects_outer_joins_that_would_duplicate_rows(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed, ["key"], "full", ["id"])


def test_aggregate_is_broadcast_based_on_measured_size(spark, skewed):
    with configured(spark, {BROADCAST_THRESHOLD_CONF: "5000"}):
        small = measure(skewed.groupBy("key").count())
        wide = measure(skewed.groupBy("key").agg(F.collect_list("id").alias("ids")))
        assert (small.fits_broadcast, wide.fits_broadcast) == (True, False)
        assert lookup_join(skewed, wide, ["key"], "inner", ["id"]).count() == 1800


@pytest.mark.parametrize("keys", [["key"], []])
def test_add_row_numbers_matches_window_functions(at_scale, skewed, keys):
    window = Window.partitionBy(*keys).orderBy("value", "id")
    expected = skewed.select(
        "*", F.row_number().over(window), F.lag("value").over(window)
    )
    assert_rows(
        add_row_numbers(skewed, keys, ["value", "id"], "n", previous=["value"]),
        expected,
    )


def test_skewed_group_is_split_into_blocks(at_scale, skewed):
    blocks = SortedBlocks(["key"], ["id"])
    scanned = blocks.scan(
        skewed,
        {"place": F.row_number().over(blocks.inside)},
        {"rows": F.count("*")},
        {},
    )
    assert scanned.agg(F.max("place")).first()[0] < 700


def test_medians_are_exact(at_scale, skewed):
    rows_by_key = {}
    for row in skewed.collect():
        rows_by_key.setdefault(row.key, []).append(row)
    expected = [
        (
            key,
            float(
                statistics.median(row.value for row in rows if row.value is not None)
            ),
            float(statistics.median(row.id for row in rows)),
        )
        for key, rows in rows_by_key.items()
    ]
    assert_rows(exact_medians(skewed, ["key"], value="value", id="id"), expected)


@pytest.mark.parametrize("length", [3, 40], ids=["short chain", "long chain"])
def test_find_reachable_nodes_returns_only_seed_components(spark, length):
    edges = [(n + 1, n) for start in (0, 100) for n in range(start, start + length)] + [
        (1, None)
    ]
    seeds = spark.createDataFrame([(0,), (0,), (500,), (None,)], "node long")
    reachable = find_reachable_nodes(
        spark.createDataFrame(edges, "a long, b long"), seeds
    )
    assert_rows(reachable, [(node,) for node in (*range(length + 1), 500)])


def test_connected_components_of_long_chain_star_and_pairs(spark):
    chain = [f"chain {n}" for n in random.Random(1).sample(range(1000), 1000)]
    star = [f"star {n}" for n in range(500)]
    pairs = [[f"left {n}", f"right {n}"] for n in range(50)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[9], node) for node in star),
        *map(tuple, pairs * 2),
    ]
    labels = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    ).collect()
    members = {}
    for node, component in labels:
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )


def test_scratch_dirs_are_unique_and_under_configured_checkpoint_dir(spark):
    first, second = (workspace.new_scratch_dir(spark, "test") for _ in range(2))
    assert first != second
    assert first.startswith(spark.conf.get(workspace.CHECKPOINT_DIR_CONF, None) or "")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_dir_does_not_fall_back_to_temp_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_CONF):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_exploded_rows_are_not_broadcast_based_on_input_size(spark, capsys):
    exploded = spark.range(10).selectExpr(
        "explode(sequence(id * 1000, id * 1000 + 999)) AS key"
    )
    df = spark.range(50_000).selectExpr("id", "id AS key")
    with configured(spark, {BROADCAST_THRESHOLD_CONF: "64k"}):
        assert not measure(exploded).fits_broadcast
        assert measure(exploded.filter("key < 100")).fits_broadcast
        joined = lookup_join(df, exploded, ["key"], "inner", ["id"])
        joined.explain()
        assert "Broadcast" not in capsys.readouterr().out
        assert joined.count() == 10_000
