"""Read and write WARC archives through a chunked record table.

The table has one row per ``record_id`` and ``chunk_no``. Records of any size are streamed through
Spark, Python and the compressor one chunk at a time, and the reader maintains a running digest
across chunks. Executors open the archives with PyArrow, so the directory must be on a shared
mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from itertools import count
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lotwatch.llm.batches import iter_batches, iter_rows
from lotwatch.llm.warc_format import CHUNKS, READ_CHUNKS, read_records, write_record
from lotwatch.scaling.bloom import sparse_join
from lotwatch.scaling.joins import lookup_join, salted_join
from lotwatch.scaling.workspace import written_table
from lotwatch.sources import files

CHUNK_BYTES = 64 << 10
ARCHIVE_BYTES = 1 << 30

_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def page_chunks(
    pages: DataFrame,
    captured_at: str = "1970-01-01T00:00:00Z",
    revisit_from_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build the chunked record table: one record per page, with its UTF-8 HTML as the payload.

    Payloads of at least ``revisit_from_bytes`` are deduplicated by digest alone. In each group,
    the page with the largest page_id becomes a response record and the others become revisit
    records that refer to it and have no payload. ``captured_at`` sets every record's WARC-Date.

    Null HTML is treated as empty, and a null URL becomes ``about:blank``. Line breaks, tabs and
    spaces in URLs are percent-encoded. A null page_id ranks lowest, and ties are broken by URL.
    Duplicate rows produce identical records with the same record ID. Other columns are ignored.
    Empty input produces empty output.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.struct("page_id", _target_uri(F.col("url")).alias("uri")).alias("page"),
        payload.alias("payload"),
        F.length(payload).cast("long").alias("size"),
        F.sha1(payload).alias("sha1"),
    )
    duplicate_groups = (
        hashed_pages.where(F.col("size") >= revisit_from_bytes)
        .groupBy("sha1")
        .agg(F.max("page").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    records = sparse_join(
        hashed_pages, duplicate_groups.drop("pages"), F.col("sha1"), "left"
    )

    page, original = F.col("page"), F.col("original")
    is_revisit = original.isNotNull() & (page != original)
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": page["uri"],
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original["uri"]),
        "Page-ID": page["page_id"].cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    records_with_headers = records.select(
        _record_id(page).alias("record_id"),
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.format_string(_HTTP_HEAD, "size").cast("binary").alias("http_head"),
        F.when(is_revisit, 0).otherwise(F.col("size")).alias("payload_bytes"),
        "payload",
    )
    return records_with_headers.selectExpr(
        "*",
        f"explode(sequence(0L, greatest(payload_bytes - 1, 0) div {chunk_bytes})) AS chunk_no",
    ).selectExpr(
        "record_id",
        "chunk_no",
        "if(chunk_no = 0, headers, NULL) AS headers",
        "if(chunk_no = 0, http_head, NULL) AS http_head",
        "payload_bytes",
        f"substr(payload, chunk_no * {chunk_bytes} + 1, least({chunk_bytes}, payload_bytes)) data",
    )


def restore_record_order(chunks: DataFrame) -> DataFrame:
    """Deduplicate, repartition and sort chunks by record after a shuffle or split Parquet scan."""
    deduplicated = chunks.dropDuplicates(["record_id", "chunk_no"])
    return deduplicated.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )


def write_archives(
    chunks: DataFrame, output_dir: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Eagerly write ``.warc.gz`` files and return a manifest of ``path``, ``records`` and ``bytes``.

    A record's chunks must be contiguous and ordered within a partition, as they are after
    ``page_chunks``, ``read_archives`` and ``restore_record_order``; otherwise the job fails. Each
    task rolls over to a new archive after ``archive_bytes``. Archives are written to hidden
    temporary files and renamed deterministically per partition when complete, so a retried task
    overwrites its own output. The manifest lists only archives from successful tasks.
    ``output_dir`` must not already exist.
    """
    spark = chunks.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    output_dir = files.qualify_path(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, base_path), rows = _resolve_filesystem(output_dir), iter_rows(batches)
        fs.create_dir(base_path)
        for archive_no, first_chunk in zip(count(), rows):
            name = (
                f"part-{TaskContext.get().partitionId():06d}-{archive_no:04d}.warc.gz"
            )
            temp_path = f"{base_path}/.{name}.{uuid.uuid4().hex}"
            record_count = 0
            with fs.open_output_stream(temp_path, None, buffer_size=CHUNK_BYTES) as out:
                while first_chunk:
                    write_record(out, first_chunk, rows)
                    record_count, size = record_count + 1, out.tell()
                    first_chunk = next(rows, None) if size < archive_bytes else None
            fs.move(temp_path, f"{base_path}/{name}")
            yield pa.record_batch(
                dict(
                    path=[f"{output_dir}/{name}"], records=[record_count], bytes=[size]
                )
            )

    manifest = chunks.select(CHUNKS.names).mapInArrow(
        write_partition, "path string, records long, bytes long"
    )
    return written_table(manifest)


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of each ``.warc`` and ``.warc.gz`` file in a directory."""
    options = dict(pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True)
    return spark.read.load(input_dir, "binaryFile", **options).select("path")


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the archives listed in ``path`` into a chunked record table, about one per task.

    Header names are lowercased. ``running_digest`` covers the payload read so far, so the chunk
    marked ``is_last`` has the full payload digest. A truncated archive or a payload that does not
    match its declared SHA-1 fails the job rather than silently dropping records.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for archive in iter_rows(batches):
            fs, path = _resolve_filesystem(archive["path"])
            with fs.open_input_stream(path, None, buffer_size=CHUNK_BYTES) as raw:
                stream = (
                    gzip.open(raw) if path.endswith(".gz") else io.BufferedReader(raw)
                )
                yield from read_records(stream, chunk_bytes)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_batches(
            iter_chunks(batches), READ_CHUNKS, lambda chunk: len(chunk["data"])
        )

    paths = archives.select("path")
    partitioned_paths = paths.repartitionByRange(max(1, paths.count()), "path")
    return partitioned_paths.mapInArrow(read_partition, from_arrow_schema(READ_CHUNKS))


def record_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record read, with its ``record_id``, ``headers`` and payload metadata.

    ``payload_bytes`` and ``payload_digest`` reflect the bytes actually read. For a revisit they
    come from the referenced record, whose headers are in ``original_headers``; all three are null
    if that record is missing from ``chunks``.
    """
    boundary_chunks = written_table(
        chunks.where("chunk_no = 0 OR is_last").drop("data", "http_head")
    )
    payload_metadata = boundary_chunks.groupBy(F.col("record_id").alias("holder")).agg(
        F.max("payload_bytes").alias("payload_bytes"),
        F.max(F.when(F.col("is_last"), F.col("running_digest"))).alias(
            "payload_digest"
        ),
        F.first("headers", ignorenulls=True).alias("holder_headers"),
    )
    records = boundary_chunks.where("chunk_no = 0").select(
        "record_id", "headers", _payload_record_id()
    )
    return lookup_join(
        records, payload_metadata, ["holder"], "left", ["record_id"]
    ).select(
        "record_id",
        "headers",
        "payload_bytes",
        "payload_digest",
        F.when(_is_revisit(), F.col("holder_headers")).alias("original_headers"),
    )


def archived_pages(chunks: DataFrame) -> DataFrame:
    """Reconstruct ``page_id``, ``url`` and ``html`` for each response and revisit record.

    This is the inverse of ``page_chunks`` and the only step that holds a full payload in memory.
    Payloads are decoded as UTF-8, with invalid bytes replaced by U+FFFD; HTTP content and transfer
    encodings are not decoded. A revisit gets the HTML of the referenced record, or null if that
    record is missing from ``chunks``. Duplicate records are preserved, and ``page_id`` is null for
    archives written by other tools. Empty input produces empty output.
    """
    materialised = written_table(
        chunks.select("record_id", "chunk_no", "headers", "data")
    )
    payload_chunks = materialised.selectExpr(
        "record_id AS holder", "struct(chunk_no, data) AS piece"
    )
    # A chunk boundary may split a multibyte character, so validate UTF-8 only after concatenating.
    concat_sql = (
        "array_join(CAST(sort_array(collect_list(piece)).data AS ARRAY<STRING>), '')"
    )
    payloads = (
        payload_chunks.distinct()
        .groupBy("holder")
        .agg(F.expr(f"make_valid_utf8({concat_sql}) AS html"))
    )
    records = materialised.where(
        "headers['warc-type'] IN ('response', 'revisit')"
    ).select(
        F.expr("try_cast(headers['page-id'] AS BIGINT) AS page_id"),
        F.expr("headers['warc-target-uri'] AS url"),
        "record_id",
        _payload_record_id(),
    )
    pages = salted_join(records, payloads, ["holder"], "left", ["record_id"])
    return pages.select("page_id", "url", "html")


def _is_revisit() -> Column:
    return F.col("headers")["warc-type"].eqNullSafe("revisit")


def _payload_record_id() -> Column:
    """Return the ID of the record that stores this record's payload."""
    referenced_id = F.when(_is_revisit(), F.col("headers")["warc-refers-to"])
    return referenced_id.otherwise(F.col("record_id")).alias("holder")


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def _target_uri(url: Column) -> Column:
    for char in "\r\n\t ":
        url = F.replace(url, F.lit(char), F.lit(quote(char)))
    return F.coalesce(url, F.lit("about:blank"))


def _record_id(page: Column) -> Column:
    """Derive a UUID from the page and its payload digest so that IDs are stable across runs."""
    hex_digest = F.md5(F.concat_ws(" ", F.col("sha1"), page["page_id"], page["uri"]))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _base32(sha1: Column) -> Column:
    groups = (
        F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
        for pos in (1, 11, 21, 31)
    )
    return F.translate(F.concat(*groups), _BASE32HEX_ALPHABET, _BASE32_ALPHABET)
