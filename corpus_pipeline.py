"""Pipeline that turns raw documents into packed training sequences.

Toxicity filtering runs first so that deduplication never keeps a toxic copy. The pipeline then
drops near-duplicate documents, removes passages that appear in an earlier document, and tokenizes
and packs the remaining text. Each stage's output is materialized before the next stage reads it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from gapsight.llm.jaccard_join import drop_near_duplicates
from gapsight.llm.packing import pack_documents
from gapsight.llm.queries import packing_tokenizer, read_table, train_toxicity_model
from gapsight.llm.suffix_dedup import drop_repeated_passages
from gapsight.llm.toxicity import drop_toxic
from gapsight.storage.scratch import materialize


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``.

    Null and empty texts are scored like any text with no informative words. If there are no labels,
    all documents are kept.
    """
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest id per near-duplicate cluster.

    Documents with a null id or no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that also appear in a document with a smaller id.

    No rows are dropped, but a text may end up empty. Rows with a null text or id are unchanged.
    """
    return drop_repeated_passages(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them as sequence segments, preserving the corpus's source mix.

    Every row is packed. A null or empty text becomes a single end token.
    """
    return pack_documents(docs, packing_tokenizer(spark))


STAGES = [
    ("toxicity", filter_toxic),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline with the input and output directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
