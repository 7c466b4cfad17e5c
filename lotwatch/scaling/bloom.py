"""Bloom filters stored as small DataFrames, used to filter wide rows before a shuffle.

Each hash sets a few bits in a single 64-bit word, so building a filter is an aggregation by word
and probing it is one broadcast join. Both use plain Spark SQL.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.columns import unique_column_name
from lotwatch.scaling.sizes import measure
from lotwatch.scaling.workspace import checkpoint

# Caps the filter size, and therefore its broadcast. The false positive rate is about 1% at two
# bytes per key and about 15% at half a byte. False positives cost time but never change results.
MAX_BYTES_CONF = "spark.lotwatch.bloomFilterBytes"
_DEFAULT_MAX_BYTES = 512 << 20

# Packing this many words into each row keeps the broadcast's memory overhead negligible.
_WORDS_PER_ROW = 64
_KEYS_PER_WORD = 4
_PROBE_SHIFTS = (46, 52, 58)


def word_index(key_hash: Column, num_words: int) -> Column:
    """Return the word index from a 64-bit hash's low bits. ``num_words`` must be a power of two."""
    return key_hash.bitwiseAND(num_words - 1)


def bit_mask(key_hash: Column) -> Column:
    """Return the bit mask within a word, derived from a 64-bit hash's high bits."""
    one, mask = F.lit(1).cast("long"), F.lit(0)
    for shift in _PROBE_SHIFTS:
        position = F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, position))
    return mask


def next_power_of_two(number: int) -> int:
    return 1 << number.bit_length()


class BloomFilter(NamedTuple):
    """A Bloom filter of ``size`` words, stored as rows with a ``line`` index and a ``words`` array.

    Rows with no bits set are omitted.
    """

    lines: DataFrame
    size: int

    @classmethod
    def folded(cls, words: DataFrame, num_keys: int) -> BloomFilter:
        """Fold ``word``/``bits`` rows into a broadcastable filter for about ``num_keys`` keys."""
        max_words = max(
            1,
            int(words.sparkSession.conf.get(MAX_BYTES_CONF, str(_DEFAULT_MAX_BYTES)))
            // 8,
        )
        size = min(
            next_power_of_two(max_words) // 2,
            next_power_of_two(num_keys // _KEYS_PER_WORD),
        )
        line, offset = _line_and_offset(F.col("word"), size)
        by_word = words.groupBy(line.alias("line"), offset.alias("place"))
        words_expr = f"transform(sequence(0, {_WORDS_PER_ROW - 1}), place -> nvl(held[place], 0L))"
        lines = (
            by_word.agg(F.bit_or("bits").alias("bits"))
            .groupBy("line")
            .agg(F.expr("map_from_entries(collect_list(struct(place, bits))) AS held"))
            .selectExpr("line", f"{words_expr} AS words")
        )
        return cls(checkpoint(lines), size)

    @classmethod
    def of(cls, df: DataFrame, key_hash: Column) -> BloomFilter:
        """Build a filter containing the key hash of every row. Scans ``df`` twice."""
        words = df.select(key_hash.alias("word"), bit_mask(key_hash).alias("bits"))
        return cls.folded(words, df.count())

    def split(self, df: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Probe the filter and split ``df`` into (definite non-matches, possible matches)."""
        temp_cols = hash_col, line_col, words_col = [
            unique_column_name(df, n) for n in ("_hash", "_line", "_words")
        ]
        line, offset = _line_and_offset(F.col(hash_col), self.size)
        lines = F.broadcast(self.lines.toDF(line_col, words_col))
        probed = df.withColumn(hash_col, key_hash).join(
            lines, line == F.col(line_col), "left"
        )
        unset = bit_mask(F.col(hash_col)).bitwiseAND(
            F.bitwise_not(F.nvl(F.get(words_col, offset), F.lit(0)))
        )
        return probed.filter(unset != 0).drop(*temp_cols), probed.filter(
            unset == 0
        ).drop(*temp_cols)


def _line_and_offset(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    word = word_index(key_hash, num_words)
    return F.floor(word / _WORDS_PER_ROW), (word % _WORDS_PER_ROW).cast("int")


def prefilter_by_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return all rows whose ``on`` columns occur in ``keys``, plus possibly a few false positives.

    ``df`` is filtered during its scan, without a shuffle: by a semi join if the keys are small
    enough to broadcast, otherwise by a Bloom filter. Join key types must match on both sides.
    """
    sized_keys = measure(keys.select(*on).distinct())
    if sized_keys.fits_broadcast:
        return df.join(F.broadcast(sized_keys.rows), list(on), "left_semi").select(
            *df.columns
        )
    return BloomFilter.of(sized_keys.rows, F.xxhash64(*on)).split(df, F.xxhash64(*on))[
        1
    ]


def sparse_join(df: DataFrame, lookup: DataFrame, key: Column, how: str) -> DataFrame:
    """Run a ``left`` or ``left_anti`` join of wide rows to a lookup table that few of them match.

    ``key`` is evaluated on ``df`` and compared with the first column of ``lookup``, which must
    have the same type and is dropped from the result. A small enough lookup table is broadcast.
    Otherwise only the rows that pass a Bloom filter of its keys are shuffled; both sides then come
    directly from an exchange, so adaptive query execution (AQE) can split a hot key.
    """
    if how not in ("left", "left_anti"):
        raise ValueError(f"a {how} join keeps no unmatched rows")
    key_col = unique_column_name(df, "_match")
    right, fits_broadcast = measure(lookup.toDF(key_col, *lookup.columns[1:]))
    if fits_broadcast:
        return df.join(F.broadcast(right), key == F.col(key_col), how).drop(key_col)
    unmatched, candidates = BloomFilter.of(right, F.xxhash64(key_col)).split(
        df, F.xxhash64(key)
    )
    joined = candidates.join(right, key == F.col(key_col), how).drop(key_col)
    return joined.unionByName(unmatched, allowMissingColumns=True)
