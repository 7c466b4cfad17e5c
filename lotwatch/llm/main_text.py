"""Extract the main text of web pages using wrappers inferred from each host's pages.

The first scan reduces each page to a *skeleton*: its structure plus the lengths and digests of its
texts. Skeletons with the same shape are aggregated. The shapes for each host and layout are then
aligned into a wrapper in digest order, so the result is independent of input partitioning. The
wrapper determines, once per shape, which slots contain the article. The second scan extracts those
slots from each page.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from lotwatch.functions.columns import unique_column_name
from lotwatch.llm import wrappers
from lotwatch.llm.articles import select_article_slots
from lotwatch.llm.batches import iter_batches, iter_rows, iter_utf8_texts
from lotwatch.llm.wrappers import Term
from lotwatch.scaling.workspace import written_table

_TEXT = pa.string()
_BYTES = pa.binary()
_INT = pa.int32()
_WRAPPERS = pa.schema(
    dict(host=_TEXT, layout=_BYTES, share=_INT, shape=_BYTES, wrapper=_BYTES)
)
_CHOICES = pa.schema(dict(host=_TEXT, shape=_BYTES, chosen=pa.list_(pa.bool_())))
_BLOCKS = pa.struct(dict(shape=_BYTES, slots=pa.list_(_INT), texts=pa.list_(_TEXT)))

_SHARE = ["host", "layout", "share"]

# Number of hash buckets for a layout's shapes, so that no single task processes a whole large host.
_SHARES = 64

# A task flushes its skeleton buffer at this size. Flushing does not affect the final aggregates.
_OPEN_SHAPES = 512


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per ``host`` and ``layout``, with a ``wrapper`` inferred from all its pages."""
    return _build_layout_wrappers(_infer_shape_wrappers(pages))


def extract_main_text(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Add a ``text`` column with each page's article, one block per line, in document order.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles, markup and
    reader comments are removed. Character references are decoded, and whitespace within a block
    is collapsed. ``host_wrappers`` may be a previous result of ``infer_wrappers``; anything it
    does not cover is inferred from pages with the same shape.

    Pages are not shuffled as long as the slot selections for all shapes can be broadcast.
    Otherwise their visible text is shuffled, plus their html if the caller keeps that column.

    Null, empty or article-free html produces an empty string. Pages are parsed in full regardless
    of length or depth. Pages without a usable url are treated as one host. Ties in article weight
    go to the first candidate. Duplicate pages are all returned and do not cause their article to be
    treated as template text. An existing ``text`` column is replaced. Empty input returns no rows.
    """
    skeletons = _infer_shape_wrappers(pages)
    if host_wrappers is None:
        host_wrappers = _build_layout_wrappers(skeletons)
    slot_masks = _select_slots_by_shape(skeletons, host_wrappers)

    @F.arrow_udf(from_arrow_type(_BLOCKS))
    def extract_blocks(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_blocks(*_parse_page(html)) for html in iter_utf8_texts(htmls)], _BLOCKS
        )

    temp_cols = [
        unique_column_name(pages, f"_{name}") for name in ("page", *slot_masks.columns)
    ]
    page_col, host_col, shape_col, mask_col = temp_cols
    join_condition = (_host() == F.col(host_col)) & (
        F.col(page_col)["shape"] == F.col(shape_col)
    )
    # Both sides come directly from a scan, so adaptive query execution can split a skewed shape.
    parsed = pages.withColumn(page_col, extract_blocks("html"))
    joined = parsed.join(
        slot_masks.toDF(host_col, shape_col, mask_col), join_condition, "left"
    )
    article = F.expr(
        f"filter({page_col}.texts, (text, at) -> {mask_col}[{page_col}.slots[at]])"
    )
    return joined.withColumn("text", F.array_join(article, "\n")).drop(*temp_cols)


def main_text(html: bytes, wrapper: Term | None) -> str:
    """Extract the article from one UTF-8 page using the wrapper for its host and layout."""
    page, texts = _parse_page(html)
    slot_mask = select_article_slots(page, wrapper or page)
    blocks = _blocks(page, texts)
    return "\n".join(
        text for slot, text in zip(blocks["slots"], blocks["texts"]) if slot_mask[slot]
    )


def _host() -> Column:
    host = F.regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return F.coalesce(F.lower(host), F.lit(""))


def _parse_page(html: bytes | None) -> tuple[Term, list[str]]:
    return wrappers.page_expression((html or b"").decode("utf-8-sig", "replace"))


def _blocks(page: Term, texts: list[str]) -> dict:
    """Return a page's shape digest, and its text blocks and their slot indices in document order."""
    indexed_slots = enumerate(wrappers.slots(page))
    ordered = sorted(
        (block, index) for index, slot in indexed_slots for block in slot.blocks
    )
    slots, texts = [index for _, index in ordered], [
        texts[block] for block, _ in ordered
    ]
    return dict(shape=wrappers.shape_digest(page), slots=slots, texts=texts)


def _infer_shape_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per host and shape, with a ``wrapper`` inferred from only those pages."""

    def pre_aggregate(rows: Iterable[dict]) -> Iterator[tuple[tuple[str, bytes], Term]]:
        buffer = {}
        for row in rows:
            page, _ = _parse_page(row["html"])
            key = row["host"], wrappers.shape_digest(page)
            buffer[key] = (
                wrappers.generalise(buffer[key], page) if key in buffer else page
            )
            if len(buffer) >= _OPEN_SHAPES:
                yield from buffer.items()
                buffer = {}
        yield from buffer.items()

    def build_wrapper_rows(rows: Iterable[dict]) -> Iterator[dict]:
        for (host, shape), page in pre_aggregate(rows):
            bucket_key = dict(
                host=host, layout=wrappers.layout_digest(page), share=shape[0] % _SHARES
            )
            yield dict(bucket_key, shape=shape, wrapper=wrappers.dumps(page))

    host_pages = pages.select(_host().alias("host"), F.col("html").cast("binary"))
    return written_table(
        _merge_wrappers_by_key(
            _map_in_arrow(host_pages, build_wrapper_rows, _WRAPPERS), [*_SHARE, "shape"]
        )
    )


def _build_layout_wrappers(skeletons: DataFrame) -> DataFrame:
    merged = _merge_wrappers_by_key(
        _merge_wrappers_by_key(skeletons, _SHARE), ["host", "layout"]
    )
    return written_table(merged.select("host", "layout", "wrapper"))


def _merge_wrappers_by_key(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Merge the wrappers for each key into one, streaming them in a deterministic order."""

    def merge(rows: Iterable[dict]) -> Iterator[dict]:
        for key, group in groupby(rows, itemgetter(*keys)):
            wrapper = reduce(
                wrappers.generalise, (wrappers.loads(row["wrapper"]) for row in group)
            )
            yield dict(zip(keys, key), wrapper=wrappers.dumps(wrapper))

    sorted_parts = parts.repartition(*keys).sortWithinPartitions(*_SHARE, "shape")
    return _map_in_arrow(sorted_parts, merge, _WRAPPERS)


def _select_slots_by_shape(skeletons: DataFrame, host_wrappers: DataFrame) -> DataFrame:
    """Compute the ``chosen`` slot mask per host and shape. A bucket's one wrapper row sorts first."""

    def select_slots(rows: Iterable[dict]) -> Iterator[dict]:
        for _, bucket in groupby(rows, itemgetter(*_SHARE)):
            wrapper = None
            for row in bucket:
                term = wrappers.loads(row["wrapper"])
                if row["shape"] is None:
                    wrapper = term
                else:
                    yield dict(row, chosen=select_article_slots(term, wrapper or term))

    bucket_wrappers = (
        skeletons.select(_SHARE).distinct().join(host_wrappers, ["host", "layout"])
    )
    combined = skeletons.unionByName(
        bucket_wrappers, allowMissingColumns=True
    ).repartition(*_SHARE)
    return written_table(
        _map_in_arrow(
            combined.sortWithinPartitions(*_SHARE, "shape"), select_slots, _CHOICES
        )
    )


def _map_in_arrow(
    rows: DataFrame, step: Callable[..., Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_batches(
            step(iter_rows(batches)), schema, lambda row: len(row["wrapper"])
        )

    return rows.mapInArrow(map_batches, from_arrow_schema(schema))
