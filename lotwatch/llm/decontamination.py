"""Detect and remove test set contamination in training text.

Test items are indexed in a generalised suffix automaton, which is broadcast. Each text is matched
against it during the scan, so no text is shuffled. Words are runs of digits, letters and non-ASCII
characters, with A to Z lower-cased.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lotwatch.functions.columns import unique_column_name
from lotwatch.llm import suffix_automaton
from lotwatch.llm.batches import iter_utf8_texts
from lotwatch.llm.suffix_automaton import SuffixAutomaton, add_span
from lotwatch.scaling.bloom import sparse_join
from lotwatch.scaling.workspace import written_table

# Limits the size of each broadcast: this much item text produces an automaton of about 40 MB.
MAX_ITEM_BYTES = 4 << 20

# Number of automata matched in one scan of the texts. Limits task memory to about 320 MB.
AUTOMATA_PER_SCAN = 8

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALISED = bytes(
    code if _WORD.match(chr(code)) else 32 for code in range(256)
).lower()

_SPAN = pa.struct(dict.fromkeys(["first_word", "end_word", "start", "end"], pa.int64()))
_OVERLAP = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN),
    }
)
_CLEAN = dict(n_hit=0, longest_match=0, item_ids=[], spans=[])


def find_overlap(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    item_coverage: float = 1.0,
    max_item_bytes: int = MAX_ITEM_BYTES,
    result: str = "overlap",
    text: Column | str = "text",
    automata_per_scan: int = AUTOMATA_PER_SCAN,
) -> DataFrame:
    """Add a struct column describing the overlap between each full ``text`` and the ``items``.

    A match must be at least ``window_words`` long or cover ``item_coverage`` of an item's words.
    The fields are ``n_words``; ``n_hit``, the number of matched words; ``longest_match``, which is
    0 if nothing matches (a match shorter than ``window_words`` counts only as its required
    length); the matched ``item_ids``, distinct and sorted as strings; and ``spans``, the matched
    ranges as zero-based, end-exclusive word and code point offsets.

    Items exceeding ``max_item_bytes`` in total are split across automata without affecting the
    result. Each batch of ``automata_per_scan`` automata requires one scan of the texts. Only the
    matches are materialised, keyed by the SHA-256 of the text.

    Null and empty texts have no words, and null and empty items match nothing. An item with a null
    id can match but is not listed; duplicate items count once. Each row of ``docs`` is evaluated
    independently of its id. An existing ``result`` column is replaced. Empty input returns no rows.
    """
    if window_words < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "window_words must be positive, and item_coverage above 0 and at most 1"
        )

    def min_match_length(word_count: int) -> int:
        return min(window_words, math.ceil(item_coverage * word_count))

    def broadcast_automaton(batch: list[Row]) -> Broadcast:
        automaton = suffix_automaton.build(
            (_words(item.text) for item in batch), min_match_length
        )
        return docs.sparkSession.sparkContext.broadcast(
            (tuple(automaton), [i.id for i in batch])
        )

    scans = batched(
        map(broadcast_automaton, _batch_items(items, max_item_bytes)), automata_per_scan
    )
    null_overlaps = F.lit(None).cast(from_arrow_type(pa.list_(_OVERLAP)))
    automata, match_tables = next(scans), []
    for next_automata in scans:
        overlap = _build_scanner(automata, window_words)(text, null_overlaps)
        matches = (
            docs.select(text, overlap).toDF("text", "found").where("found.n_hit > 0")
        )
        by_digest = matches.selectExpr("sha2(text, 256) AS digest", "found")
        match_tables.append(written_table(by_digest.distinct()))
        for broadcast in automata:
            broadcast.unpersist()
        automata = next_automata
    last_scan = _build_scanner(automata, window_words)
    if not match_tables:
        return docs.withColumn(result, last_scan(text, null_overlaps))

    prior_col = unique_column_name(docs, "_earlier")
    by_text = (
        reduce(DataFrame.union, match_tables)
        .groupBy("digest")
        .agg(F.collect_list("found"))
    )
    joined = sparse_join(
        docs, by_text.toDF("digest", prior_col), F.sha2(text, 256), "left"
    )
    return joined.withColumn(result, last_scan(text, prior_col)).drop(prior_col)


def decontaminate(
    docs: DataFrame, items: DataFrame, max_hit_share: float = 0.5, **match_options
) -> DataFrame:
    """Remove the spans found by ``find_overlap`` and drop heavily contaminated documents.

    A document is dropped if more than ``max_hit_share`` of its words match, so 0 drops every
    contaminated document. It is also dropped if removing a span creates a new match. Clean rows,
    including null and empty texts, are unchanged. Only ``text`` is rewritten.
    ``match_options`` are forwarded to ``find_overlap``.
    """
    overlap_col = unique_column_name(docs, "_overlap")
    overlap = F.col(overlap_col)
    retained = find_overlap(docs, items, result=overlap_col, **match_options)
    retained = retained.where(overlap["n_hit"] <= overlap["n_words"] * max_hit_share)
    if max_hit_share > 0:
        cleaned = retained.withColumn(
            "text", _remove_spans(F.col("text"), overlap["spans"])
        )
        changed_text = F.when(overlap["n_hit"] > 0, F.col("text"))
        rechecked = find_overlap(
            cleaned, items, result=overlap_col, text=changed_text, **match_options
        )
        retained = rechecked.where(overlap["n_hit"] == 0)
    return retained.drop(overlap_col)


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISED).split()


def _batch_items(items: DataFrame, max_bytes: int) -> Iterator[list[Row]]:
    """Yield one or more batches of up to ``max_bytes``. An oversized item gets its own batch."""
    non_empty = items.where("text <> ''").selectExpr(
        "string(item_id) AS id", "binary(text) AS text"
    )
    total_bytes = non_empty.agg(F.sum(F.length("text"))).first()[0] or 0
    batch, batch_bytes = [], 0
    for item in non_empty.repartition(
        total_bytes // MAX_ITEM_BYTES + 1
    ).toLocalIterator():
        if batch and batch_bytes + len(item.text) > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(item)
        batch_bytes += len(item.text)
    yield batch


def _build_scanner(
    automata: Sequence[Broadcast], window_words: int
) -> Callable[..., Column]:
    """Build a UDF that matches text against ``automata`` and merges in prior scan results."""

    def scan(texts: pa.Array, prior_results: pa.Array) -> pa.Array:
        loaded = [(SuffixAutomaton(*bc.value[0]), bc.value[1]) for bc in automata]
        overlaps = []
        for text, prior_overlaps in zip(
            iter_utf8_texts(texts), prior_results.to_pylist()
        ):
            words = _words(text)
            matches = [
                (automaton.match(words, window_words), ids) for automaton, ids in loaded
            ]
            overlap = dict(_CLEAN, n_words=len(words))
            if (
                ranges := [span for match, _ in matches for span in match.spans]
            ) or prior_overlaps:
                longest = max(match.longest for match, _ in matches)
                item_ids = {
                    ids[item] for match, ids in matches for item in match.items
                } - {None}
                for prior in prior_overlaps or ():
                    ranges += [
                        (span["first_word"], span["end_word"])
                        for span in prior["spans"]
                    ]
                    longest = max(longest, prior["longest_match"])
                    item_ids.update(prior["item_ids"])
                spans = _to_char_spans(text, ranges)
                overlap.update(
                    n_hit=sum(span["end_word"] - span["first_word"] for span in spans),
                    longest_match=longest,
                    item_ids=sorted(item_ids),
                    spans=spans,
                )
            overlaps.append(overlap)
        return pa.array(overlaps, _OVERLAP)

    # Marked nondeterministic so the optimiser does not re-evaluate it for a filter on its result.
    return F.arrow_udf(scan, from_arrow_type(_OVERLAP)).asNondeterministic()


def _to_char_spans(text: bytes, ranges: list[tuple[int, int]]) -> list[dict]:
    """Merge overlapping or adjacent word ranges and add their code point offsets."""
    merged = []
    for first, end in sorted(ranges, key=lambda word_range: word_range[1]):
        add_span(merged, first, end)
    offsets = [word.span() for word in _WORD.finditer(text.decode(errors="replace"))]
    return [
        dict(
            first_word=first,
            end_word=end,
            start=offsets[first][0],
            end=offsets[end - 1][1],
        )
        for first, end in merged
    ]


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    stops = F.array_append(spans["start"], F.length(text).cast("long"))
    segments = F.zip_with(
        starts, stops, lambda start, stop: F.substr(text, start + 1, stop - start)
    )
    return F.when(F.size(spans) > 0, F.array_join(segments, "")).otherwise(text)
