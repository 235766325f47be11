"""Run vectorized code in Spark tasks on batches of bounded size."""

from __future__ import annotations

import io
import math
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import gapsight
from gapsight.llm.arrays import run_offsets
from gapsight.operators.skew import get_shuffle_partitions
from gapsight.storage.files import write_bytes
from gapsight.storage.scratch import create_scratch_dir

# Limit the chunk size, since vectorized code needs tens of bytes of memory per byte of text.
CHUNK_BYTES = 4 << 20

# Above this limit, buckets share tasks, unless the session configures more shuffle partitions.
MAX_TASKS = 20_000

_SHIPPED_CONTEXTS = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    context = spark.sparkContext
    if context in _SHIPPED_CONTEXTS:
        return
    package_dir = Path(gapsight.__file__).parent
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        scratch_dir = create_scratch_dir(spark, "code")
        path = f"{scratch_dir}/{Path(scratch_dir).name}.zip"
        write_bytes(spark, path, zip_buffer.getvalue())
        context.addPyFile(path)
    _SHIPPED_CONTEXTS.add(context)


def bucket_count(df: DataFrame, total_size: float | None, bucket_size: int) -> int:
    """Return the bucket count for ``total_size``, at least the number of shuffle partitions."""
    return max(get_shuffle_partitions(df), math.ceil((total_size or 0) / bucket_size))


def task_count(df: DataFrame, num_buckets: int) -> int:
    """Return the number of tasks used to process ``num_buckets`` buckets."""
    return min(num_buckets, max(get_shuffle_partitions(df), MAX_TASKS))


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in ``column`` with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column)), F.lit("")).alias(column)


def long_id(column: str = "doc_id") -> Column:
    """Cast the integer id in ``column`` to ``long``."""
    return F.col(column).cast("long").alias(column)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``CHUNK_BYTES`` in ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        offsets = run_offsets(np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES)
        for start, end in zip(offsets, offsets[1:]):
            yield batch.slice(start, end - start)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func``, which yields lists of output columns, to the batches of each partition."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    chunk_by: str = "text",
) -> DataFrame:
    """Apply ``func``, which returns output columns, to each chunk from :func:`iter_chunks`."""
    return map_partitions(
        df, lambda batches: map(func, iter_chunks(batches, chunk_by)), schema
    )


def map_buckets(
    df: DataFrame,
    key: Column,
    num_buckets: int,
    func: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Bucket rows by the non-null ``key`` modulo ``num_buckets`` and apply ``func`` to each bucket.

    ``func`` yields lists of output columns. The caller must choose enough buckets to keep each one
    small, and salt hot keys beforehand. A large corpus has millions of buckets, too many for one
    shuffle partition each. Each task then receives several, sorted, and loads one at a time.
    """

    def process_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for _, runs in groupby(_iter_key_runs(batches, "_bucket"), itemgetter(0)):
            yield from func(pa.concat_batches([run for _, run in runs]))

    bucket = F.pmod(key, num_buckets)
    num_tasks = task_count(df, num_buckets)
    partitioned = df.repartitionById(
        num_tasks, (bucket % num_tasks).cast("int")
    ).withColumn("_bucket", bucket)
    if num_tasks < num_buckets:
        partitioned = partitioned.sortWithinPartitions("_bucket")
    return map_partitions(partitioned, process_buckets, schema)


def _iter_key_runs(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the key and remaining columns for each run of rows with the same ``column`` value."""
    for batch in batches:
        keys = batch[column].to_numpy()
        payload = batch.drop_columns(column)
        offsets = run_offsets(keys)
        for start, end in zip(offsets, offsets[1:]):
            yield keys[start], payload.slice(start, end - start)
