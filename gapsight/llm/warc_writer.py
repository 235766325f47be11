"""Write web pages as WARC archives, deduplicating large payloads."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapsight.llm.tasks import iter_chunks, long_id, map_partitions
from gapsight.llm.warc_format import resolve_path, build_message, serialize_record
from gapsight.operators.lookup import join_lookup
from gapsight.storage.files import OwnedFolder, qualify_path, touch
from gapsight.storage.scratch import materialize

MIN_REVISIT_BYTES = 1000

_ID_PREFIX = "urn:gapsight:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compress: bool = True,
) -> DataFrame:
    """Write one record per row to a new ``output_dir``. Returns ``file`` and its ``records`` count.

    The payload is ``html`` in UTF-8, or empty if null. Among identical payloads of at least
    ``min_revisit_bytes``, the one with the largest ``page_id`` is written as the response and the
    others as revisits that refer to it. Null ids sort lowest. Record ids are derived from page ids,
    so duplicate rows produce identical records. A null ``url`` is omitted from the header, and
    spaces and control characters in URLs are percent-encoded. Other columns are ignored.

    Each task writes one hidden temporary file and renames it on completion, so a failed or rerun
    task leaves no partial or duplicate archive. A ``_SUCCESS`` marker indicates that the output is
    complete.
    """
    spark = pages.sparkSession
    output_dir = OwnedFolder(spark, qualify_path(spark, output_dir)).path
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    pages = pages.select(
        long_id("page_id"), F.col("url").cast("string"), payload
    ).withColumn(
        "content",
        F.when(F.length("payload") >= min_revisit_bytes, F.sha2("payload", 256)),
    )
    originals = (
        pages.groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("content").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    records = join_lookup(pages, originals, ["content"]).select(
        "page_id", "url", "payload", "original"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():05}.warc" + (
            ".gz" if compress else ""
        )
        file_system, base_path = resolve_path(output_dir)
        temp_path = f"{base_path}/.{uuid.uuid4().hex}"
        record_count = 0
        with file_system.open_output_stream(temp_path, compression=None) as archive:
            for chunk in iter_chunks(chain([first_batch], batches), "payload"):
                rows = zip(*(column.to_pylist() for column in chunk.columns))
                archive.write(
                    b"".join(
                        _serialize_page_record(*row, date, compress) for row in rows
                    )
                )
                record_count += len(chunk)
        file_system.move(temp_path, f"{base_path}/{file_name}")
        yield [[f"{output_dir}/{file_name}"], [record_count]]

    written_files = materialize(
        map_partitions(records, write_partition, "file string, records long")
    )
    touch(spark, f"{output_dir}/_SUCCESS")
    return written_files


def extract_page_id(record_id: str) -> Column:
    """Extract the page id from a record id generated by :func:`write_warc`; null for other ids."""
    return F.regexp_extract(record_id, f"^<{_ID_PREFIX}(.*)>$", 1).try_cast("long")


def _serialize_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
    compress: bool,
) -> bytes:
    is_revisit = original_id not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{_ID_PREFIX}{'unknown' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{_ID_PREFIX}{original_id}>" if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = build_message(
        "HTTP/1.1 200 OK", http_headers, b"" if is_revisit else payload
    )
    return serialize_record(fields, block, compress)
