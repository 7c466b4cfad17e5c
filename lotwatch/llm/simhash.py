"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and tiled exact comparison.

Distinct fingerprints are bucketed into tiles by popcount. Two tiles are compared exhaustively by
Hamming distance (XOR and bit count) unless their popcounts differ by more than the radius.

A single popcount per fingerprint prunes only two thirds of all pairs, so the 64 bits are split
into lanes, each with its own popcount. Each differing bit changes one lane's popcount by one, so
the per-lane differences of a matching pair also sum to at most the radius. The number of lanes
grows with the number of fingerprints, which keeps tile sizes roughly constant, while the number of
neighbouring tiles grows only quadratically with the lane count. The lane count does not affect
which matches are found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.llm.batches import iter_utf8_texts
from lotwatch.scaling.bloom import sparse_join
from lotwatch.scaling.components import connected_components
from lotwatch.scaling.joins import lookup_join
from lotwatch.scaling.workspace import written_table

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_COMPARISON_BATCH_SIZE = 1 << 16

# Extra lanes cost more than they save once a tile is replicated to this many neighbouring cells.
_MAX_NEIGHBOUR_CELLS = 300
_MAX_LANES = 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A bit is set if it is
    set in the XXH64 hash of more than half the shingles, counting duplicates. A text with fewer
    than ``shingle_words`` words is a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8)).reshape(-1, _BITS).sum(0, np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 2048
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints are connected if their Hamming distance is at most ``radius``, and ``component_id``
    is the smallest doc_id in the connected component. Fingerprints are deduplicated before
    comparison, so any number of exact duplicates costs no more than one document. ``tile_size``
    affects only the execution plan.

    Null, empty and blank texts have fingerprint zero and are matched normally. Long texts are not
    truncated. Duplicate rows are preserved. A row with a null doc_id is matched but never supplies
    the component id, so a component with only null doc_ids has a null id. Other columns are
    ignored. Empty input produces empty output.
    """
    if shingle_words < 1 or tile_size < 1 or not 0 <= radius <= _BITS:
        raise ValueError(
            "shingle_words and tile_size must be positive, and radius 0 to 64"
        )

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(t, shingle_words) for t in iter_utf8_texts(texts)], pa.int64()
        )

    hashed = written_table(docs.select("doc_id", simhash("text").alias("fingerprint")))
    deduped = written_table(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = find_spanning_edges(deduped.select("fingerprint"), radius, tile_size)
    components = connected_components(edges).toDF("fingerprint", "component")
    nodes = written_table(deduped.join(components, "fingerprint", "left"))
    min_ids = (
        nodes.dropna(subset="component").groupBy("component").agg(F.min("first_id"))
    )

    def to_labels(df: DataFrame, id_col: str) -> DataFrame:
        return df.select("fingerprint", F.col(id_col).alias("component_id"))

    matched = nodes.filter("component IS NOT NULL")
    matched = lookup_join(
        matched,
        min_ids.toDF("component", "name"),
        ["component"],
        "inner",
        ["fingerprint"],
    )
    labels = to_labels(matched, "name").union(
        to_labels(nodes.filter("component IS NULL"), "first_id")
    )
    labelled = lookup_join(hashed, labels, ["fingerprint"], "inner", ["doc_id"])
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest doc_id in each of the ``near_duplicate_groups``.

    Rows that share a doc_id are treated as one document, which is kept if that id is the smallest
    in any of its groups. Rows with a null doc_id are kept. Only a few retained texts are shuffled.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius)
    flags = groups.groupBy("doc_id").agg(F.expr("every(component_id < doc_id) AS goes"))
    return sparse_join(
        docs, flags.filter("goes").select("doc_id"), F.col("doc_id"), "left_anti"
    )


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all pairs within ``radius``.

    The nodes are distinct ``fingerprint`` values. A cell contains the fingerprints with the same
    popcount in every lane. A cell larger than ``tile_size`` is split into multiple tiles, and the
    tile pairs are distributed across tasks.
    """
    widths = lane_widths(fingerprints.count(), radius, tile_size)
    with_cell = fingerprints.withColumn("cell", _cell_id(widths, radius))
    tile_counts = with_cell.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_size).alias("parts")
    )
    tiles = written_table(
        lookup_join(
            with_cell,
            tile_counts.filter("parts > 1"),
            ["cell"],
            "left",
            ["fingerprint"],
        )
        .groupBy("cell", F.expr("pmod(xxhash64(fingerprint), nvl(parts, 1)) AS part"))
        .agg(F.collect_list("fingerprint").alias("tile"))
    )
    neighbours = tiles.toDF("partner_cell", "partner_part", "partner")
    offsets = F.array(
        *(F.lit(step).cast("long") for step in _neighbour_offsets(widths, radius))
    )
    tile_pairs = (
        tiles.select("cell", "part", F.explode(offsets).alias("step"))
        .withColumn("partner_cell", F.expr("cell + step"))
        .join(neighbours.drop("partner"), "partner_cell")
        .filter("step > 0 OR part <= partner_part")
        .join(tiles, ["cell", "part"])
        .join(neighbours, ["partner_cell", "partner_part"])
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["tile"], batch["partner"]):
                a, b = _find_close_pairs(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                if len(a):
                    yield pa.record_batch(list(_spanning_forest(a, b)), ["a", "b"])

    return tile_pairs.select("tile", "partner").mapInArrow(
        compare_tiles, "a long, b long"
    )


def lane_widths(num_fingerprints: int, radius: int, tile_size: int) -> list[int]:
    """Return the finest lane split whose expected cell size is at least ``tile_size / 8``."""
    best_widths = [_BITS]
    for num_lanes in range(2, _MAX_LANES + 1):
        widths = [(_BITS + lane) // num_lanes for lane in range(num_lanes)]
        collision_prob = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        too_sparse = 8 * num_fingerprints * collision_prob < tile_size
        if too_sparse or len(_neighbour_offsets(widths, radius)) > _MAX_NEIGHBOUR_CELLS:
            break
        best_widths = widths
    return best_widths


def _lane_strides(widths: list[int], radius: int) -> list[int]:
    # Lane popcounts are the digits of the cell id, in a base large enough that offsets never carry.
    return [(max(widths) + radius + 1) ** lane for lane in range(len(widths))]


def _cell_id(widths: list[int], radius: int) -> Column:
    cell, bit_offset = F.lit(0), 0
    for width, stride in zip(widths, _lane_strides(widths, radius)):
        lane = F.shiftrightunsigned(
            F.shiftleft("fingerprint", bit_offset), _BITS - width
        )
        cell += F.bit_count(lane).cast("long") * stride
        bit_offset += width
    return cell


def _neighbour_offsets(widths: list[int], radius: int) -> list[int]:
    """Return the id offsets from a cell to itself and to each higher cell within ``radius``."""
    deltas = [
        sign * stride for stride in _lane_strides(widths, radius) for sign in (1, -1)
    ]
    offsets = {0}
    for _ in range(radius):
        offsets |= {offset + delta for offset in offsets for delta in deltas}
    return sorted(offset for offset in offsets if offset >= 0)


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, ...]:
    """Find pairs of unequal fingerprints within ``radius``, comparing in cache-sized blocks."""
    block_size = max(1, _COMPARISON_BATCH_SIZE // len(right))
    matches = []
    for start in range(0, len(left), block_size):
        diff_bits = (left[start : start + block_size, None] ^ right).view(np.uint64)
        matches.append(
            np.flatnonzero(np.bitwise_count(diff_bits) <= radius) + start * len(right)
        )
    left_indices, right_indices = np.divmod(np.concatenate(matches), len(right))
    a, b = left[left_indices], right[right_indices]
    return a[a != b], b[a != b]


def _spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to at most one per node while preserving the connected components."""
    nodes, edges = np.unique(np.concatenate([a, b]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges[0] != edges[1]).any():
        np.minimum.at(roots, edges.max(0), edges.min(0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    is_child = nodes[roots] != nodes
    return nodes[is_child], nodes[roots[is_child]]
