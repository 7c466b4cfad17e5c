"""Key lookups against a table of any size, prefiltered by a blocked Bloom filter.

Each key maps to one 512-bit block, the size of a cache line, and sets one bit in each of its eight
words (Putze, Sanders and Singler, WEA 2007). The filter has a bounded size and is broadcast. Keys
that pass are joined with the lookup table, so false positives cost time but do not affect results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.columns import unique_column_name
from lotwatch.scaling.joins import lookup_join
from lotwatch.scaling.sizes import measure
from lotwatch.scaling.workspace import written_table

_WORD_COLUMNS = [f"word{i}" for i in range(8)]
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFTS = np.arange(16, 64, 6, dtype=np.uint64)


class BloomFilterSize(NamedTuple):
    """Filter sizing. The defaults give a false positive rate of about 0.1% for up to 33M keys."""

    bits_per_key: float = 16
    max_bytes: int = 64 << 20

    def blocks(self, num_keys: int) -> int:
        required_blocks = math.ceil(num_keys * self.bits_per_key / 8 / _BLOCK_BYTES)
        return max(1, min(required_blocks, self.max_bytes // _BLOCK_BYTES))


def _locate_bits(hashes: np.ndarray, num_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and per-word bit masks for each 64-bit hash."""
    unsigned = hashes.view(np.uint64)
    block_ids = (unsigned >> 32) * np.uint64(num_blocks) >> 32
    return block_ids.view(np.int64), np.uint64(1) << (
        (unsigned * _HASH_MULTIPLIER)[:, None] >> _SHIFTS & 63
    )


def build_filter(hashes_df: DataFrame, num_blocks: int) -> np.ndarray:
    """Build a filter from a hash column, with one row of words per block. Bits are ORed in Spark."""

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids, masks = _locate_bits(batch.column(0).to_numpy(), num_blocks)
            yield pa.record_batch(
                [block_ids, *masks.view(np.int64).T], ["block", *_WORD_COLUMNS]
            )

    masks_df = hashes_df.mapInArrow(
        compute_masks, ", ".join(f"{name} long" for name in ("block", *_WORD_COLUMNS))
    )
    merged = (
        masks_df.groupBy("block")
        .agg(*(F.bit_or(word).alias(word) for word in _WORD_COLUMNS))
        .toArrow()
    )
    words = np.zeros((num_blocks, len(_WORD_COLUMNS)), np.int64)
    for i, word in enumerate(_WORD_COLUMNS):
        words[merged["block"].to_numpy(), i] = merged[word].to_numpy()
    return words.view(np.uint64)


def might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    block_ids, masks = _locate_bits(hashes, len(words))
    return (words[block_ids] & masks).all(axis=1)


class BlockedBloomFilter(NamedTuple):
    """A broadcast Bloom filter over a set of strings."""

    words: Broadcast

    @classmethod
    def of(
        cls, keys_df: DataFrame, size: BloomFilterSize = BloomFilterSize()
    ) -> BlockedBloomFilter:
        """Build a filter from a DataFrame of distinct ``key`` strings. The input is scanned twice."""
        words = build_filter(
            keys_df.select(F.xxhash64("key")), size.blocks(keys_df.count())
        )
        return cls(keys_df.sparkSession.sparkContext.broadcast(words))

    def possible_hits(self, keys: Column) -> Column:
        """Return the elements of ``keys`` that pass the filter. Only hashes are sent to Python."""
        words = self.words

        @F.arrow_udf("array<boolean>")
        def probe(hashes: pa.Array) -> pa.Array:
            hit_mask = might_contain(words.value, hashes.values.to_numpy())
            return pa.ListArray.from_arrays(hashes.offsets, hit_mask)

        hit_mask = probe(F.transform(keys, lambda key: F.xxhash64(key)))
        return F.array_compact(
            F.zip_with(hit_mask, keys, lambda is_hit, key: F.when(is_hit, key))
        )


class BloomFilteredTable(NamedTuple):
    """A materialized lookup table from unique ``key`` strings to ``entry``, with its Bloom filter."""

    entries: DataFrame
    keys: BlockedBloomFilter

    @classmethod
    def of(
        cls, entries_df: DataFrame, size: BloomFilterSize = BloomFilterSize()
    ) -> BloomFilteredTable:
        """Build the table, dropping null keys and keeping the maximum entry for each key."""
        non_null_df = entries_df.filter("key IS NOT NULL")
        lookup_df = written_table(
            non_null_df.groupBy("key").agg(F.max("entry").alias("entry"))
        )
        return cls(lookup_df, BlockedBloomFilter.of(lookup_df, size))

    def greatest_entry(
        self, df: DataFrame, keys: Column, output_col: str, salt_cols: Sequence[str]
    ) -> DataFrame:
        """Add ``output_col`` with the maximum entry matching a row's ``keys`` array, or null.

        Rows with the same candidate keys share a result, so only distinct candidate arrays are joined
        with the lookup table. If the results can be broadcast, no input rows are shuffled. Otherwise
        only rows with candidates are shuffled, and hot keys are salted using ``salt_cols``.
        """
        hits_col = unique_column_name(df, "_hits")
        probed_df = df.withColumn(hits_col, self.keys.possible_hits(keys))
        has_hits = F.size(hits_col) > 0
        candidates_df = written_table(
            probed_df.select(hits_col).distinct().toDF("hits")
        )
        exploded_df = candidates_df.selectExpr("hits", "explode(hits) AS key")
        keys_df = exploded_df.select("key").distinct().hint("shuffle_hash")
        matched_df = lookup_join(
            exploded_df, self.entries.join(keys_df, "key"), ["key"], "inner", ["hits"]
        )
        max_entries = measure(
            matched_df.groupBy("hits").agg(F.max("entry")).toDF(hits_col, output_col)
        )
        if max_entries.fits_broadcast:
            return lookup_join(probed_df, max_entries, [hits_col]).drop(hits_col)
        joined_df = lookup_join(
            probed_df.filter(has_hits), max_entries, [hits_col], "left", salt_cols
        )
        return joined_df.unionByName(
            probed_df.filter(~has_hits), allowMissingColumns=True
        ).drop(hits_col)
