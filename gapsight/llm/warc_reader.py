"""Read WARC archives in parallel byte ranges by verifying the chain of record boundaries.

A task that starts mid-file cannot distinguish a record from the same bytes inside a payload, so
each task lists the *candidates* in its range, along with the offset of each one's successor. The
actual records are those reachable from offset 0. Pointer jumping finds them in two passes: first
within each range, to compute the exit offset of each candidate's chain, and then across the file,
over the few candidates at which a chain enters a range.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.llm.arrays import find_roots
from gapsight.llm.tasks import CHUNK_BYTES, map_partitions, task_count
from gapsight.llm.warc_format import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    Record,
    open_archive,
    read_record,
)
from gapsight.storage.scratch import materialize

RANGE_BYTES = 32 << 20

_CANDIDATES_SCHEMA = (
    "file string, size long, part long, "
    "offsets array<long>, successors array<long>, exits array<long>"
)
_RECORDS_SCHEMA = (
    "file string, offset long, record_type string, record_id string, url string, date string, "
    "refers_to string, declared_digest string, declared_bytes long, payload binary"
)
_HEADER_FIELDS = (
    "type",
    "record-id",
    "target-uri",
    "date",
    "refers-to",
    "payload-digest",
)


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path`` into one row per record.

    Returns ``file`` and ``offset``, the header's ``record_type``, ``record_id``, ``url``, ``date``,
    ``refers_to`` and ``declared_digest``, the HTTP header's ``declared_bytes``, and the raw
    ``payload``, which is empty for a revisit. Missing fields are null. Empty files and directories
    produce no rows. A broken record chain in any file fails the job to prevent silent data loss.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    parts = F.sequence(F.lit(0), F.expr(f"(length - 1) div {range_bytes}"))
    ranges = files.filter("length > 0").select(
        F.col("path").alias("file"),
        F.col("length").alias("size"),
        F.explode(parts).alias("part"),
    )
    num_tasks = task_count(ranges, max(ranges.count(), 1))

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for file, size, part in _rows(batches):
            offsets, successors = _find_candidate_offsets(
                file, part * range_bytes, range_bytes
            )
            exits = successors[find_roots(_links(offsets, successors))]
            yield [[value] for value in (file, size, part, offsets, successors, exits)]

    candidates = materialize(
        map_partitions(ranges.repartition(num_tasks), scan_ranges, _CANDIDATES_SCHEMA)
    )
    entries = _find_entry_offsets(candidates).withColumn(
        "part", F.expr(f"entry div {range_bytes}")
    )
    ranges_to_read = candidates.join(entries, ["file", "part"])
    ranges_to_read = ranges_to_read.select("file", "entry", "offsets", "successors")
    return map_partitions(
        ranges_to_read.repartition(num_tasks), _read_chains, _RECORDS_SCHEMA
    )


def find_reachable_nodes(links: np.ndarray, start_mask: np.ndarray) -> np.ndarray:
    """Return a mask of the nodes reachable from ``start_mask``, using pointer jumping."""
    reachable = start_mask.copy()
    for _ in range(len(links).bit_length()):
        reachable[links[reachable]] = True
        links = links[links]
    return reachable


def _links(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return each successor's index in sorted ``offsets``, or the node's own index if absent."""
    indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    return np.where(offsets[indices] == successors, indices, np.arange(len(offsets)))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _find_candidate_offsets(
    file: str, start: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of well-formed records starting in a range."""
    compressed = file.endswith(".gz")
    magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
    spans = []
    with open_archive(file) as archive:
        archive.seek(start)
        for match in re.finditer(
            re.escape(magic), archive.read(length + len(magic) - 1)
        ):
            offset = start + match.start()
            if record := read_record(archive, offset, compressed):
                spans.append((offset, offset + record.size))
    return tuple(np.array(spans, np.int64).reshape(-1, 2).T.copy())


def _find_entry_offsets(candidates: DataFrame) -> DataFrame:
    """Find the ``entry`` offsets where the chain from the start of each ``file`` enters a range."""
    entry_offsets = F.explode(
        F.array_union("exits", F.array(F.lit(0).cast("long")))
    ).alias("offsets")
    edges = candidates.select("file", F.inline(F.arrays_zip("offsets", "exits")))
    entry_candidates = candidates.select("file", "size", entry_offsets).distinct()
    entry_candidates = entry_candidates.join(edges, ["file", "offsets"], "left")

    def traverse_chain(table: pa.Table) -> pa.Table:
        table = table.sort_by("offsets")
        file = table["file"][0].as_py()
        size = table["size"][0].as_py()
        offsets = table["offsets"].to_numpy()
        exits = table["exits"].fill_null(-1).to_numpy()
        *entries, end = offsets[
            find_reachable_nodes(_links(offsets, exits), offsets == 0)
        ]
        if end != size:
            raise ValueError(f"{file} has no well-formed record at offset {end}")
        return pa.table({"file": [file] * len(entries), "entry": entries})

    return entry_candidates.groupBy("file").applyInArrow(
        traverse_chain, "file string, entry long"
    )


def _read_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for file, entry, offsets, successors in _rows(batches):
        offsets = np.array(offsets)
        record_offsets = offsets[
            find_reachable_nodes(
                _links(offsets, np.array(successors)), offsets == entry
            )
        ]
        rows, buffered_bytes = [], 0
        with open_archive(file) as archive:
            for offset in record_offsets.tolist():
                record = read_record(archive, offset, file.endswith(".gz"))
                rows.append((file, offset, *_record_to_row(record)))
                buffered_bytes += len(record.block)
                if buffered_bytes >= CHUNK_BYTES or offset == record_offsets[-1]:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0


def _record_to_row(record: Record) -> tuple:
    http_headers, payload = record.payload()
    content_length = http_headers.get("content-length", "").strip()
    declared_bytes = (
        int(content_length) if re.fullmatch(r"[0-9]{1,18}", content_length) else None
    )
    return (
        *(record.fields.get(f"warc-{name}") for name in _HEADER_FIELDS),
        declared_bytes,
        payload,
    )
