"""Read and write Zstandard-compressed web archives (`.warc.zst`)."""

import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordersieve.llm import arrays
from ordersieve.llm.tables import materialize_table
from ordersieve.llm.warc_frames import (
    EMPTY_SKIPPABLE_FRAME,
    FrameReader,
    WarcError,
    start_archive,
)
from ordersieve.llm.warc_records import build_page_record, parse_record
from ordersieve.operators.lookup import salted_join
from ordersieve.sources import files
from ordersieve.sources.scratch import temporary_folder

RECORDS_SCHEMA = """
    archive string, offset long, stored_bytes long, record_type string, record_id string,
    date timestamp, url string, refers_to string, http_status int, http_headers map<string, string>,
    payload binary, payload_bytes long, payload_digest string, error string
"""
_BATCH_BYTES, _HEADER_BYTES = 8 << 20, 1000
_DICTIONARY_SAMPLE_BYTES = 2 << 20
_PAGE_URN_PREFIX = "urn:x-page:"


def _take_until_size(items: Iterator, limit: int, size_fn=len) -> Iterator:
    """Yield items until their cumulative size reaches `limit`."""
    for item in items:
        yield item
        limit -= size_fn(item)
        if limit <= 0:
            return


def _open_archive(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    filesystem, fs_path = FileSystem.from_uri(quote(path, safe=":/@"))
    return io.BufferedReader(filesystem.open_input_file(fs_path), _BATCH_BYTES)


def _iter_archive_rows(
    path: str, content: bytes | None, max_record_bytes: int
) -> Iterator[dict]:
    with _open_archive(path, content) as stream:
        for frame in FrameReader(stream, max_record_bytes):
            location = {
                "archive": path,
                "offset": frame.offset,
                "stored_bytes": frame.size,
            }
            try:
                columns = (
                    {"error": frame.error}
                    if frame.error
                    else parse_record(frame.content)
                )
            except WarcError as error:
                columns = {"error": str(error)}
            yield location | columns


def _row_bytes(row: dict) -> int:
    return _HEADER_BYTES + len(row.get("payload") or b"")


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    max_record_bytes: int = 256 << 20,
    stream_above_bytes: int = 64 << 20,
) -> DataFrame:
    """Read the archives at `path` into a DataFrame with `RECORDS_SCHEMA`, one row per record.

    `payload` is the raw HTTP body, or the whole block for non-HTTP records. Revisit records have a
    null payload but still report `payload_bytes` and `payload_digest` (as `algorithm:hex`).

    Bad records are never dropped silently. A frame that is corrupt, truncated or larger than
    `max_record_bytes`, or a record with invalid headers, length or digest, yields a row with only
    its location and an `error`. Reading resumes at the next frame. An empty file or directory
    yields no rows.

    Spark loads each archive fully into memory. Those over `stream_above_bytes` are streamed
    instead, which requires a file system that Arrow supports (local, HDFS, S3, GCS or Azure).
    """
    schema = StructType.fromDDL(RECORDS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path, content in zip(
                batch["path"], batch["content"], strict=True
            ):
                rows = _iter_archive_rows(
                    archive_path.as_py(), content.as_py(), max_record_bytes
                )
                while chunk := list(_take_until_size(rows, _BATCH_BYTES, _row_bytes)):
                    yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    archives = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    is_small = F.col("length") <= stream_above_bytes
    streamed = archives.where(~is_small).select("path", F.lit(None).cast("binary"))
    in_memory = archives.where(is_small).select("path", "content")
    return in_memory.union(streamed).mapInArrow(decode, schema)


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the `page_id` from a `record_id` or `refers_to` generated by `write_archives`."""
    return F.regexp_extract(record_id, f"^{_PAGE_URN_PREFIX}(-?[0-9]+):", 1).try_cast(
        "long"
    )


def _format_record_id(page_id_col: str) -> Column:
    return F.format_string(
        f"{_PAGE_URN_PREFIX}%d:%.16s", F.col(page_id_col), F.col("digest")
    )


def _build_archives(
    records: Iterator[bytes], archive_bytes: int, level: int
) -> Iterable[bytes]:
    while samples := list(
        _take_until_size(records, min(_DICTIONARY_SAMPLE_BYTES, archive_bytes))
    ):
        dictionary_frame, compressor = start_archive(samples, level)
        head = [dictionary_frame, *map(compressor.compress, samples)]
        tail = _take_until_size(
            map(compressor.compress, records), archive_bytes - sum(map(len, head))
        )
        yield b"".join(chain(head, tail))


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 16 << 20,
    level: int = 3,
) -> None:
    """Write `pages` (page_id, url, html) to the new directory `path`, one WARC record per row.

    Identical html of at least `min_revisit_bytes` is deduplicated: the page with the largest ID is
    written as a response and the others as revisits that refer to it. Each archive has a
    compression dictionary trained on its first records, and rolls over at `archive_bytes`.

    Null html becomes an empty payload, and a null or empty url becomes `about:blank`. A null ID
    sorts lowest. Duplicate rows produce duplicate records. Other columns are ignored, and an empty
    DataFrame produces a directory with no records.
    """
    spark = pages.sparkSession
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        records = (build_page_record(date=date, **row) for row in rows)
        for archive in _build_archives(records, archive_bytes, level):
            archive_array = arrays.to_binary_array(
                np.frombuffer(archive, np.uint8), np.array([0, len(archive)])
            )
            yield pa.record_batch({"archive": archive_array})

    payload = F.ifnull("html", F.lit("")).cast("binary").alias("payload")
    hashed_pages = pages.select("page_id", "url", payload).withColumn(
        "digest", F.sha2("payload", 256)
    )
    with temporary_folder(spark, "revisits") as scratch_dir:
        digests = materialize_table(
            hashed_pages.selectExpr("page_id", "digest", "length(payload) AS size"),
            scratch_dir,
        )
        by_digest = digests.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
        originals = by_digest.agg(
            F.max("page_id").alias("original"), F.count("*").alias("copies")
        )
        duplicate_digests = materialize_table(
            originals.where("copies > 1"), scratch_dir
        )
        is_revisit = F.expr("original IS NOT NULL AND NOT page_id <=> original")
        records = salted_join(
            hashed_pages, duplicate_digests, ["digest"], sample_from=digests
        ).select(
            _format_record_id("page_id").alias("record_id"),
            F.expr("ifnull(nullif(make_valid_utf8(url), ''), 'about:blank')").alias(
                "uri"
            ),
            "payload",
            F.when(is_revisit, _format_record_id("original")).alias("refers_to"),
        )
        # The text sink writes string bytes unchanged and commits files safely on any file system.
        # It always appends a line separator, so use a skippable frame that readers will ignore.
        archives = records.mapInArrow(compress, "archive binary").selectExpr(
            "string(archive)"
        )
        archives.write.option("maxRecordsPerFile", 1).text(
            path, compression="none", lineSep=EMPTY_SKIPPABLE_FRAME.decode()
        )
    for part_path in files.glob_paths(spark, f"{path}/part-*.txt"):
        files.commit_path(
            spark, part_path, part_path.removesuffix(".txt") + ".warc.zst"
        )
