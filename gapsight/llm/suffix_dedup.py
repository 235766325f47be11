"""Byte-exact substring deduplication: remove passages that occur in an earlier document."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapsight.llm.anchors import MIN_WIDTH, find_candidate_pieces
from gapsight.llm.repeated_windows import find_repeated_spans
from gapsight.operators.lookup import join_lookup
from gapsight.storage.scratch import materialize

MIN_BYTES = 50

_TEXT_KEY = ("doc_id", "version")


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur under a smaller ``doc_id``.

    For each row, returns ``doc_id``, the UTF-8 length of the full ``text`` as ``n_bytes``, the
    maximal removed ``spans`` as ``start`` and exclusive ``end``, and the ``kept`` bytes. Matches
    are computed on the original input, never cross document boundaries, and may overlap.
    Duplicates within a single document are retained.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, so
    duplicate rows get the same result. Rows with a null id are left intact and do not affect other
    rows. Other columns are ignored.
    """
    return _with_duplicate_spans(docs.select("doc_id", "text"), min_bytes).select(
        F.when(F.col("has_id"), F.col("doc_id")).alias("doc_id"),
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        _join_retained_segments(b"".join).alias("kept"),
    )


def drop_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Deduplicate ``text`` as in :func:`remove_repeats`, preserving all rows and columns.

    Characters partially covered by a span are removed entirely. Null texts stay null, and
    ``n_chars``, if present, is recomputed where the text has changed.
    """

    def join_valid_utf8(segments: Iterable[bytes]) -> bytes:
        return "".join(segment.decode(errors="ignore") for segment in segments).encode()

    source_row = F.col("rest")
    text = F.when(
        source_row["text"].isNotNull(),
        _join_retained_segments(join_valid_utf8).cast("string"),
    )
    updated_columns = {"text": text}
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        updated_columns["n_chars"] = F.when(F.size("spans") > 0, length).otherwise(
            source_row["n_chars"]
        )
    columns = (
        updated_columns.get(name, source_row[name]).alias(name) for name in docs.columns
    )
    return _with_duplicate_spans(docs, min_bytes).select(*columns)


def _with_duplicate_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return each row's binary ``text``, duplicate ``spans`` and other columns (struct ``rest``).

    Exact duplicates of an earlier text are removed in full and skip the substring search. Distinct
    texts with the same id are searched as consecutive parts of one document.
    """
    if min_bytes < MIN_WIDTH:
        raise ValueError(f"min_bytes must be at least {MIN_WIDTH}")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    keyed_docs = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text)).alias("doc_id"),
        F.col("doc_id").isNotNull().alias("has_id"),
        F.xxhash64(text).alias("version"),
        text.alias("text"),
        F.struct("*").withField("text", F.left("text", F.lit(0))).alias("rest"),
    )
    is_eligible = F.col("has_id") & (F.length("text") >= min_bytes)
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    size = F.length("text").alias("size")
    base_offset = F.sum("size").over(
        Window.partitionBy("doc_id").orderBy("version")
    ) - F.col("size")
    text_index = materialize(
        keyed_docs.filter(is_eligible)
        .select(*_TEXT_KEY, digest, size)
        .repartition("doc_id")
        .distinct()
        .withColumn("base", base_offset)
    )
    digest_stats = text_index.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("rows")
    )
    duplicates = join_lookup(
        text_index, digest_stats.filter("rows > 1"), ["digest"], "inner"
    ).filter("doc_id > first")

    part_offsets = text_index.filter("base > 0").select(*_TEXT_KEY, "base")
    texts = join_lookup(keyed_docs, part_offsets, _TEXT_KEY).fillna({"base": 0})
    texts_to_search = join_lookup(
        texts.filter(is_eligible), duplicates.select(*_TEXT_KEY), _TEXT_KEY, "left_anti"
    )
    total_bytes = text_index.agg(F.sum("size")).first()[0]
    duplicate_spans = find_repeated_spans(
        texts.drop("version", "rest"),
        find_candidate_pieces(
            texts_to_search.select("doc_id", "text", "base"), total_bytes, min_bytes
        ),
        duplicates.selectExpr(
            "doc_id", "base AS start", f"size - {min_bytes - 1} AS windows"
        ),
        min_bytes,
    )
    local_spans = F.expr(
        "filter(transform(spans, s -> struct(s.start - base AS start, s.end - base AS end)),"
        " s -> s.end > 0 AND s.start < size)"
    )
    clipped_spans = F.transform(
        local_spans,
        lambda span: _span(F.greatest(span.start, F.lit(0)), F.least(span.end, "size")),
    )
    # Emit the size from a generator so it is evaluated once per row rather than once per span.
    joined = texts.join(duplicate_spans, "doc_id", "left").select(
        "*", F.explode(F.array(size)).alias("size")
    )
    return joined.withColumn(
        "spans", F.coalesce(F.when(is_eligible, clipped_spans), F.array())
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def _join_retained_segments(join_fn: Callable[[Iterable[bytes]], bytes]) -> Column:
    """Concatenate the segments of ``text`` outside its ``spans`` using ``join_fn``."""

    def iter_segments(text: bytes, spans: list[dict]) -> Iterator[bytes]:
        position = 0
        for span in spans:
            yield text[position : span["start"]]
            position = span["end"]
        yield text[position:]

    @F.arrow_udf("binary")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip((text.as_py() for text in texts), spans.to_pylist())
        return pa.array(
            (
                text and join_fn(iter_segments(text, row_spans))
                for text, row_spans in rows
            ),
            pa.binary(),
        )

    return F.coalesce(
        remove_spans(F.when(F.size("spans") > 0, F.col("text")), "spans"), "text"
    )
