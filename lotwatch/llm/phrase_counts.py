"""Count frequent phrases in a corpus exactly, without shuffling the text of rare phrases.

1. Normalise the texts and checkpoint them as single-language chunks.
2. Fingerprint every n-gram in each chunk, then shuffle each distinct fingerprint, its count and
   a pointer to its occurrences to the bucket given by the fingerprint's high bits.
3. Sum the counts in each bucket and return the pointers of the frequent fingerprints.
4. Verify those occurrences against each chunk's text and materialise only their phrases.
5. Aggregate each bucket by phrase text, which resolves any hash collisions.

A collision can only increase a fingerprint's count, so no frequent phrase is missed. A pointer is a
chunk ID and a slot (the fingerprint's rank within the chunk). Each (chunk, bucket) pair is shuffled
as one packed row, so a fingerprint costs about five bytes, and even the most common phrase produces
only one fingerprint per chunk.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lotwatch.llm import rabin_karp
from lotwatch.llm.batches import iter_batches, iter_rows
from lotwatch.llm.rabin_karp import Ngrams
from lotwatch.scaling.workspace import checkpoint, written_table

_LONG, _BYTES = pa.int64(), pa.binary()
_CHUNKS = pa.schema(dict(lang=pa.string(), words=_LONG, text=_BYTES))
_FINGERPRINTS = pa.schema(
    dict(bucket=_LONG, chunk=_LONG, slot=_LONG, prints=_BYTES, counts=_BYTES)
)
_POINTERS = pa.schema(dict(chunk=_LONG, slot=_LONG, mask=_BYTES))
_SPELT = pa.schema(dict(bucket=_LONG, lang=pa.string(), phrases=_BYTES, counts=_BYTES))
_PHRASES = pa.schema(dict(lang=pa.string(), phrase=_BYTES, count=_LONG))

_CHUNKS_HELD = 4
_ROWS_HELD = 100_000
_PHRASES_HELD = 500_000
_BUCKETS_PER_TASK = 2


class PartitionSizes(NamedTuple):
    """Partitioning settings. They affect memory use and shuffle size, but never the counts.

    A task needs about 50 times ``chunk_bytes`` of memory, or 50 bytes per n-gram in
    ``bucket_ngrams``. Increasing both packs more data into each shuffled row. ``fingerprint_bits``
    (at most 32) is the number of hash bits that distinguish phrases within a bucket.
    """

    chunk_bytes: int = 2 << 20
    bucket_ngrams: int = 4 << 20
    fingerprint_bits: int = 32


class PhraseCounts(NamedTuple):
    """Phrase counts (``lang``, ``phrase``, ``count``) and word totals (``lang``, ``words``)."""

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    sizes: PartitionSizes = PartitionSizes(),
) -> PhraseCounts:
    """Count phrases of up to ``max_words`` words occurring at least ``min_count`` times per ``lang``.

    ASCII letters are lower-cased. Texts are split into segments on .,;:!? and line breaks, and
    segments into words on spaces and tabs. Phrases never cross a segment boundary, and overlapping
    occurrences are all counted.

    A null ``lang`` is treated as ``und``. Null and empty texts have no words. Long texts are
    counted in full, across multiple tasks if needed. Duplicate rows are each counted, and other
    columns are ignored.
    """
    if min(max_words, min_count, *sizes) < 1 or sizes.fingerprint_bits > 32:
        raise ValueError(
            "all settings must be positive, and fingerprint_bits at most 32"
        )
    steps = _PhraseCountSteps(max_words, min_count, sizes)
    texts = docs.selectExpr("nvl(lang, 'und') AS lang", "binary(text) AS text").dropna()
    chunks = texts.mapInArrow(steps.chunks, from_arrow_schema(_CHUNKS))
    chunks = checkpoint(chunks.withColumn("chunk", F.monotonically_increasing_id()))
    totals = written_table(chunks.groupBy("lang").agg(F.sum("words").alias("words")))

    num_buckets = (
        (totals.agg(F.sum("words")).first()[0] or 0) * max_words // sizes.bucket_ngrams
    )
    steps = replace(steps, bucket_bits=num_buckets.bit_length())
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    # Spark would size these partitions by their packed bytes, which greatly understate the work.
    num_partitions = max(parallelism, num_buckets // _BUCKETS_PER_TASK)

    def find_frequent_pointers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return iter_batches(
            steps.pointers(iter_rows(batches)), _POINTERS, lambda row: len(row["mask"])
        )

    def find_frequent_phrases(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from steps.frequent_phrases(iter_rows(batches)).to_batches()

    pointers = (
        chunks.mapInArrow(steps.fingerprints, from_arrow_schema(_FINGERPRINTS))
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(find_frequent_pointers, from_arrow_schema(_POINTERS))
        .repartition(num_partitions, "chunk")
        .groupBy("chunk")
        .agg(F.collect_list(F.struct("slot", "mask")).alias("pointers"))
    )
    phrases = (
        chunks.repartition(num_partitions, "chunk")
        .join(pointers.hint("merge"), "chunk")
        .mapInArrow(steps.verified_phrases, from_arrow_schema(_SPELT))
        .repartition(num_partitions, "bucket")
        .groupBy("bucket", "lang")
        .applyInArrow(find_frequent_phrases, from_arrow_schema(_PHRASES))
        .withColumn("phrase", F.col("phrase").cast("string"))
    )
    return PhraseCounts(written_table(phrases), totals)


@dataclass(frozen=True)
class _PhraseCountSteps:
    """Executor-side logic for the five phrase-counting steps."""

    max_words: int
    min_count: int
    sizes: PartitionSizes
    bucket_bits: int = 0

    def chunks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = self.sizes.chunk_bytes
        rows = (
            dict(lang=lang, words=num_words, text=_compress(chunk))
            for lang, text in _concat_texts_by_lang(iter_rows(batches), size)
            for chunk, num_words in rabin_karp.cut(
                rabin_karp.normalise_text(text), size, self.max_words
            )
        )
        return iter_batches(rows, _CHUNKS, lambda row: len(row["text"]))

    def fingerprints(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for chunk in iter_rows(batches) for row in self._by_bucket(chunk))
        return iter_batches(rows, _FINGERPRINTS, lambda row: len(row["prints"]))

    def pointers(self, rows: Iterable[dict]) -> Iterator[dict]:
        """Yield pointers to a bucket's frequent fingerprints.

        Rows whose fingerprints are all known to be frequent are flushed early to save memory.
        """
        pending = []
        known_frequent = np.zeros(0, np.uint32)
        flush_threshold = _ROWS_HELD
        for row in rows:
            pending.append(row)
            if len(pending) >= flush_threshold:
                masks, known_frequent = self._frequent(pending, known_frequent)
                is_resolved = np.array([mask.all() for mask in masks])
                yield from compress(map(_encode_pointer, pending, masks), is_resolved)
                pending = list(compress(pending, ~is_resolved))
                flush_threshold = 2 * len(pending) + _ROWS_HELD
        masks, _ = self._frequent(pending, known_frequent)
        yield from compress(map(_encode_pointer, pending, masks), map(np.any, masks))

    def verified_phrases(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunk_counts = (
            (chunk["lang"], self._verified(chunk)) for chunk in iter_rows(batches)
        )
        return iter_batches(
            _pack_counts_by_bucket(chunk_counts),
            _SPELT,
            lambda row: len(row["phrases"]),
        )

    def frequent_phrases(self, rows: Iterable[dict]) -> pa.Table:
        """Incrementally sum the counts for one bucket and language, then filter by ``min_count``."""
        tables, num_unmerged = [], 0
        for row in rows:
            lines = rabin_karp.split_lines(_decompress(row["phrases"]))
            counts = np.frombuffer(_decompress(row["counts"]), np.int64)
            tables.append(pa.table(dict(phrase=lines, count=counts)))
            if (num_unmerged := num_unmerged + len(counts)) > _PHRASES_HELD:
                tables = [_sum_counts(tables, "phrase")]
                num_unmerged = 0
        frequent = _sum_counts(tables, "phrase").filter(
            pc.field("count") >= self.min_count
        )
        phrases = pc.binary_slice(frequent["phrase"], 0, -1)
        columns = [pa.repeat(row["lang"], len(frequent)), phrases, frequent["count"]]
        return pa.table(columns, schema=_PHRASES)

    def _keyed(self, chunk: dict) -> tuple[Ngrams, np.ndarray]:
        """Return a chunk's n-grams and their keys: a bucket ID above a 32-bit fingerprint."""
        ngrams = Ngrams(_decompress(chunk["text"]), chunk["words"], self.max_words)
        keys = ngrams.fingerprints(zlib.crc32(chunk["lang"].encode()))
        keys >>= 64 - self.bucket_bits - self.sizes.fingerprint_bits
        keys <<= 32 - self.sizes.fingerprint_bits
        return ngrams, keys

    def _by_bucket(self, chunk: dict) -> Iterator[dict]:
        keys = np.sort(self._keyed(chunk)[1])
        bounds = _run_bounds(keys)
        keys = keys[bounds[:-1]]
        counts = self._capped(np.diff(bounds))
        for start, end in pairwise(_run_bounds(keys >> 32).tolist()):
            yield dict(
                bucket=int(keys[start] >> 32),
                chunk=chunk["chunk"],
                slot=start,
                prints=keys[start:end].astype(np.uint32).tobytes(),
                counts=counts[start:end].tobytes(),
            )

    def _capped(self, counts: np.ndarray) -> np.ndarray:
        """Cap counts at ``min_count`` and downcast them to the smallest dtype that fits."""
        return np.minimum(counts, self.min_count).astype(
            np.min_scalar_type(self.min_count)
        )

    def _frequent(
        self, rows: list[dict], settled: np.ndarray
    ) -> tuple[list, np.ndarray]:
        """Return each row's mask of frequent slots, and all frequent fingerprints.

        ``settled`` holds fingerprints already known to be frequent, which are always included.
        """
        known_counts = self._capped(np.full(len(settled), self.min_count))
        hashes = np.frombuffer(
            b"".join([settled, *(row["prints"] for row in rows)]), np.uint32
        )
        counts = np.frombuffer(
            b"".join([known_counts, *(row["counts"] for row in rows)]),
            known_counts.dtype,
        )
        # Packing the index into the low bits and sorting is several times faster than argsort.
        packed = np.sort(
            hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
        )
        order = packed.astype(np.uint32)
        bounds = _run_bounds(packed >> 32)
        is_frequent = (
            np.add.reduceat(counts[order], bounds[:-1], dtype=np.int64)
            >= self.min_count
        )
        mask = np.zeros(len(hashes), bool)
        mask[order[np.repeat(is_frequent, np.diff(bounds))]] = True
        row_offsets = np.cumsum(
            [len(settled), *(len(row["prints"]) // 4 for row in rows)]
        )
        return (
            np.split(mask, row_offsets)[1:-1],
            hashes[order[bounds[:-1][is_frequent]]],
        )

    def _verified(self, chunk: dict) -> pa.Table:
        ngrams, keys = self._keyed(chunk)
        sorted_keys = np.sort(keys)
        slots = np.concatenate(list(map(_decode_pointer_slots, chunk["pointers"])))
        frequent_keys = sorted_keys[_run_bounds(sorted_keys)[slots]]
        group_ids = pc.index_in(keys, pa.array(frequent_keys)).fill_null(-1).to_numpy()
        candidate_ids = np.flatnonzero(group_ids >= 0)
        ngram_ids, counts = ngrams.verified_counts(
            candidate_ids, group_ids[candidate_ids]
        )
        return pa.table(
            dict(
                bucket=keys[ngram_ids] >> 32,
                phrase=ngrams.spelt(ngram_ids),
                count=counts,
            )
        )


def _concat_texts_by_lang(
    docs: Iterable[dict], size: int
) -> Iterator[tuple[str, bytes]]:
    """Concatenate texts by language, yielding buffers of about ``size`` bytes."""
    buffers = defaultdict(bytearray)
    buffered_bytes = 0
    for doc in docs:
        lang, text = doc["lang"], doc["text"] + b"\n"
        if lang in buffers and len(buffers[lang]) + len(text) > size:
            buffered_bytes -= len(buffers[lang])
            yield lang, buffers.pop(lang)
        buffers[lang] += text
        if (buffered_bytes := buffered_bytes + len(text)) > _CHUNKS_HELD * size:
            yield from buffers.items()
            buffers = defaultdict(bytearray)
            buffered_bytes = 0
    yield from buffers.items()


def _pack_counts_by_bucket(
    chunk_counts: Iterable[tuple[str, pa.Table]],
) -> Iterator[dict]:
    """Pre-aggregate phrase counts across chunks and pack them by language and bucket."""

    def pack_rows(tables: dict[str, list[pa.Table]]) -> Iterator[dict]:
        for lang, partial_counts in tables.items():
            merged = _sum_counts(partial_counts, "bucket", "phrase").sort_by("bucket")
            buckets = merged["bucket"].to_numpy()
            counts = merged["count"].to_numpy()
            _, offsets, text = merged["phrase"].combine_chunks().buffers()
            offsets = np.frombuffer(offsets, np.int64)
            for start, end in pairwise(_run_bounds(buckets).tolist()):
                yield dict(
                    bucket=int(buckets[start]),
                    lang=lang,
                    phrases=_compress(text[offsets[start] : offsets[end]]),
                    counts=_compress(counts[start:end].tobytes()),
                )

    tables, buffered_rows = defaultdict(list), 0
    for lang, table in chunk_counts:
        tables[lang].append(table)
        if (buffered_rows := buffered_rows + len(table)) > _PHRASES_HELD:
            yield from pack_rows(tables)
            tables, buffered_rows = defaultdict(list), 0
    yield from pack_rows(tables)


def _sum_counts(tables: list[pa.Table], *keys: str) -> pa.Table:
    groups = pa.concat_tables(tables).group_by(keys, use_threads=False)
    return groups.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})


def _encode_pointer(row: dict, mask: np.ndarray) -> dict:
    return dict(chunk=row["chunk"], slot=row["slot"], mask=np.packbits(mask).tobytes())


def _decode_pointer_slots(pointer: dict) -> np.ndarray:
    return pointer["slot"] + np.flatnonzero(
        np.unpackbits(np.frombuffer(pointer["mask"], np.uint8))
    )


def _run_bounds(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    return np.flatnonzero(np.r_[True, sorted_values[1:] != sorted_values[:-1], True])


def _compress(data: bytes | pa.Buffer) -> bytes:
    return len(data).to_bytes(4) + pa.compress(data, "zstd", asbytes=True)


def _decompress(data: bytes) -> bytes:
    return pa.decompress(data[4:], int.from_bytes(data[:4]), "zstd", asbytes=True)
