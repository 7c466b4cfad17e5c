"""Tests that SimHash groups match a brute-force pairwise fingerprint comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from lotwatch.llm import queries, simhash
from lotwatch.llm.tables import DOCUMENTS
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    make_document_rows,
    generate_text,
)
from tests.rows import load


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return components


def reference_groups(fingerprints, radius):
    pairs = combinations(set(fingerprints), 2)
    return find_components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius),
    )


def reference_components(rows):
    doc_fingerprints = [
        (row.get("doc_id"), reference_fingerprint(row.get("text"))) for row in rows
    ]
    groups = reference_groups([fp for _, fp in doc_fingerprints], 2)
    ids_by_group = {}
    for doc_id, fp in doc_fingerprints:
        ids_by_group.setdefault(groups[fp], set()).add(doc_id)
    return [
        (i, fp, min(ids_by_group[groups[fp]] - {None}, default=None))
        for i, fp in doc_fingerprints
    ]


@given(st.text(st.sampled_from("aAéÉ \t\n\x0b\x1c\x85\xa0\U0001f697"), max_size=40))
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("radius, tile_size", [(2, 4096), (2, 3), (3, 40)])
def test_spanning_edges_preserve_components_for_any_tile_size(spark, radius, tile_size):
    rng = random.Random(radius)
    fingerprints = {0, 1, -1, -2, -(2**63), 2**63 - 1}
    for _ in range(25):
        fp = rng.getrandbits(64)
        for _ in range(30):
            for bit in rng.sample(range(64), rng.randint(1, radius + 1)):
                fp ^= 1 << bit
            fingerprints.add(fp - 2**63)
    df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    ).coalesce(2)
    edges = simhash.find_spanning_edges(df, radius, tile_size).collect()
    assert find_components(fingerprints, edges) == reference_groups(
        fingerprints, radius
    )


def test_lane_count_grows_with_fingerprint_count():
    lane_layouts = [simhash.lane_widths(10**power, 2, 2048) for power in (2, 5, 8, 11)]
    assert [len(widths) for widths in lane_layouts] == [1, 2, 7, 14]
    assert {sum(widths) for widths in lane_layouts} == {64}


def test_simhash_groups_query_matches_brute_force(spark, sample_dir):
    expected = reference_components(load(sample_dir, DOCUMENTS))
    expected_hex = [
        (doc_id, f"{fp:016x}", group_id) for doc_id, fp, group_id in expected
    ]
    assert_rows(queries.simhash_groups(spark, sample_dir), expected_hex)


def test_edge_case_rows_with_large_exact_and_near_duplicate_groups(spark, at_scale):
    duplicates = [
        generate_text(1, 50),
        generate_text(1, 50).title().replace("É", "é"),
    ] * 20
    rows = EDGE_CASE_ROWS + make_document_rows(
        duplicates + [generate_text(2, 500 + extra) for extra in range(40)]
    )
    expected = reference_components(rows)
    assert (
        len({fp for _, fp, _ in expected})
        > len({group_id for *_, group_id in expected}) + 5
    )
    actual = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    assert_rows(
        [(doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in actual], expected
    )


def test_drop_near_duplicates_keeps_one_document_per_group(spark, at_scale):
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, EDGE_CASE_ROWS))
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(i,) for i in (-10, -7, -6, -5, -21, None, None)],
    )
    assert_colliding_columns_preserved(deduplicated_df)


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(DOCUMENTS.empty(spark)).collect() == []
