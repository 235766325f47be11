"""Train a toxicity classifier on a bounded sample of labeled texts and score entire corpora."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.llm.subword_bags import SubwordClassifier
from gapsight.llm.tasks import (
    iter_chunks,
    long_id,
    map_buckets,
    ship_package,
    sanitize_text,
)
from gapsight.storage.scratch import staged

THRESHOLD = 0.5

# Per-class limits on the size of the training sample.
MAX_TRAINING_ROWS = 5_000
MAX_TRAINING_BYTES = 16 << 20


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> SubwordClassifier:
    """Fit a classifier on the texts in ``docs`` that have a ``toxic`` label of 0 or 1.

    Only full texts are used as input. For each class, distinct texts are sampled in hash order, up
    to ``max_rows`` and ``max_bytes``, and reweighted to the original class size. The model is fit
    on that sample in a single task.

    Null ids, null labels and labels without a document are ignored; duplicate rows count once.
    """
    texts = docs.select(long_id(), sanitize_text()).withColumn(
        "digest", F.xxhash64("text")
    )
    valid_labels = labels.select(long_id(), F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    sizes = texts.select("doc_id", "digest", F.octet_length("text").alias("size"))

    sampled_rows: list[tuple[int, int, float]] = []
    with staged(
        sizes.join(valid_labels, "doc_id").drop("doc_id").distinct()
    ) as candidates:
        for label, class_size in candidates.groupBy("toxic").count().collect():
            sample, remaining_bytes = [], max_bytes
            for row in (
                candidates.filter(F.col("toxic") == label)
                .orderBy("digest")
                .take(max_rows)
            ):
                if row.size <= remaining_bytes:
                    sample.append(row.digest)
                    remaining_bytes -= row.size
            sampled_rows += [
                (digest, label, class_size / len(sample)) for digest in sample
            ]

    columns = list(zip(*sampled_rows)) or [[], [], []]
    sample_df = docs.sparkSession.createDataFrame(
        pa.table(columns, names=["digest", "toxic", "importance"]),
        "digest long, toxic long, importance double",
    )
    examples = texts.drop("doc_id").join(F.broadcast(sample_df), "digest").distinct()
    model_rows = map_buckets(
        examples, F.col("digest"), 1, _fit, "model binary"
    ).collect()
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else SubwordClassifier.untrained([])
    )


def _fit(examples: pa.RecordBatch) -> Iterator[list]:
    examples = examples.sort_by([("digest", "ascending"), ("toxic", "ascending")])
    labels = examples["toxic"].to_numpy()
    sample_weights = examples["importance"].to_numpy()
    yield [
        [pickle.dumps(SubwordClassifier.fit(examples["text"], labels, sample_weights))]
    ]


def toxicity_score(
    spark: SparkSession, model: SubwordClassifier, column: str = "text"
) -> Column:
    """Return the probability that the full text in ``column`` is toxic, treating null as empty."""
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})], "text")
        return pa.array(
            np.concatenate(
                [[], *(broadcast_model.value.score(chunk["text"]) for chunk in chunks)]
            )
        )

    return score(sanitize_text(column))


def score_toxicity(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Return ``doc_id``, toxicity ``score`` and ``predicted`` (1 if >= ``THRESHOLD``, else 0).

    Produces one row per input row, regardless of its id. Null and empty texts score the same as a
    text with no informative words. Other columns are ignored. No shuffle is required.
    """
    scored = docs.select(
        "doc_id", toxicity_score(docs.sparkSession, model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Filter ``docs`` to rows whose text scores below the threshold, keeping all columns."""
    return docs.filter(toxicity_score(docs.sparkSession, model) < THRESHOLD)
