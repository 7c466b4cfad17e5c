"""Exact deduplication using two-pass Bloom filtering.

The first pass adds each text's hash to a large, sparse Bloom filter. Tasks pre-aggregate their
filter words, and only non-zero words are shuffled. If more bits were inserted into a word than its
final popcount, some bit was set twice, which always happens for a duplicate hash. Only these words
form the duplicate candidate filter. In the second pass, rows that miss this filter are unique and
skip the shuffle. Only the candidates are shuffled and compared by SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.columns import column
from lotwatch.scaling.bloom import BloomFilter, bit_mask, next_power_of_two, word_index
from lotwatch.scaling.joins import lookup_join
from lotwatch.scaling.workspace import checkpoint, written_table

# Empty words are not stored. At this size, under 2% of unique texts are false positives.
_WORDS_PER_ROW = 16


def split_duplicate_candidates(
    df: DataFrame, key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is definitely unique and duplicate candidates."""
    num_words = next_power_of_two(_WORDS_PER_ROW * df.count())
    hashes = df.select(F.xxhash64(key).alias("hash"))
    collision_words = checkpoint(
        hashes.select(
            word_index(hashes.hash, num_words).alias("word"),
            bit_mask(hashes.hash).alias("own"),
        )
        .groupBy("word")
        .agg(F.bit_or("own").alias("bits"), F.sum(F.bit_count("own")).alias("given"))
        .filter("given > bit_count(bits)")
    )
    return BloomFilter.folded(collision_words, collision_words.count()).split(
        df, F.xxhash64(key)
    )


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return one row per input row, identifying its duplicate group and the document to keep.

    The columns are ``doc_id``; ``keep_id``, the largest doc_id with that text; ``group_size``;
    ``kept``; and ``text_sha256``. Texts are read once and compared in full, without normalisation.

    A null text equals the empty string. A null doc_id ranks lowest. Duplicate rows are each
    counted and returned, and all are marked kept if their doc_id is kept. Other columns are
    ignored. Empty input returns no rows.
    """
    digests = written_table(
        docs.select("doc_id", F.unhex(_text_sha256()).alias("digest"))
    )
    unique, candidates = split_duplicate_candidates(digests, F.col("digest"))
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    grouped = lookup_join(candidates, groups, ["digest"], "inner", ["doc_id"])
    singletons = unique.selectExpr("*", "doc_id AS keep_id", "1L AS group_size")
    return singletons.unionByName(grouped).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the full row with the largest doc_id.

    Texts and ids are compared as in ``exact_duplicate_groups``. Ties on both are broken
    arbitrarily. Map-side aggregation keeps a large duplicate group from overloading one task.
    """
    unique, candidates = split_duplicate_candidates(docs, _text_or_empty())
    row = F.max_by(F.struct(*map(column, docs.columns)), F.struct("doc_id"))
    return unique.union(
        candidates.groupBy(_text_sha256()).agg(row.alias("row")).select("row.*")
    )


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def _text_sha256() -> Column:
    return F.sha2(_text_or_empty(), 256)
