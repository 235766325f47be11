"""Named queries that apply each operator to a full table in a data directory.

Large outputs such as token ids and texts are reported as counts and digests. Vocabularies are read
from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsight.llm.byte_bpe import BytePairEncoding, decode_documents, encode_documents
from gapsight.llm.embedding_dedup import find_near_duplicate_vectors
from gapsight.llm.html_extraction import extract_main_text
from gapsight.llm.jaccard_join import cluster_by_jaccard
from gapsight.llm.licenses import scan_licenses
from gapsight.llm.packing import pack_documents
from gapsight.llm.subword_bags import SubwordClassifier
from gapsight.llm.suffix_dedup import remove_repeats
from gapsight.llm.top_k import quantize, top_k_search
from gapsight.llm.toxicity import score_toxicity, train_toxicity
from gapsight.llm.warc_reader import read_warc
from gapsight.llm.warc_writer import extract_page_id, write_warc
from gapsight.llm.word_tokens import WordTokenizer
from gapsight.sources.tables import table_path
from gapsight.storage.scratch import create_scratch_dir

END_OF_DOCUMENT = 2
FOLDS = 5
NEIGHBOURS = 20
QUERY_ID_STEP = 20
QUANTIZATION = 64


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the data directory."""
    return spark.read.parquet(table_path(sf_dir, name))


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the URI of the vocabulary file ``name``. A directory without a scheme is local."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return (
        f"{vocab_dir}/{name}"
        if ":/" in vocab_dir
        else f"file://{os.path.abspath(vocab_dir)}/{name}"
    )


def packing_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> WordTokenizer:
    """Load the tokenizer used for sequence packing."""
    path = vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    return WordTokenizer.load(spark, path, END_OF_DOCUMENT)


def is_held_out() -> Column:
    """Return whether ``doc_id`` hashes to the held-out fold (one of five), excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> SubwordClassifier:
    """Train a classifier on ``docs`` with the labels in ``sf_dir``, excluding the held-out fold."""
    return train_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )


def embedding_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find near-duplicate vectors within each label and flag which ones to keep."""
    return find_near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def mixture_packing(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences with the corpus's source mixture and return piece positions."""
    docs = read_table(spark, sf_dir, "documents")
    pieces = pack_documents(docs, packing_tokenizer(spark, tokenizer_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def byte_bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoding = BytePairEncoding.load(
        spark, vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    encoded = encode_documents(read_table(spark, sf_dir, "documents"), encoding)
    return decode_documents(encoded, encoding).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def ngram_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles."""
    return cluster_by_jaccard(read_table(spark, sf_dir, "documents"))


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a digest of the remainder."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th vector by integer inner product."""
    vector = quantize("embedding", QUANTIZATION).alias("vector")
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", vector)
    return top_k_search(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), NEIGHBOURS
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the held-out labels."""
    docs = read_table(spark, sf_dir, "documents")
    scored = score_toxicity(docs, train_toxicity_model(spark, docs, sf_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def html_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licence notices in each document."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write web pages to WARC archives and read each page's record back.

    Payload size and digest are computed for response records; revisit records use declared values.
    """
    archive_dir = f"{create_scratch_dir(spark, 'warc')}/archives"
    write_warc(read_table(spark, sf_dir, "pages"), archive_dir)
    is_revisit = F.col("record_type") == "revisit"
    payload_size = F.when(is_revisit, F.col("declared_bytes")).otherwise(
        F.length("payload")
    )
    declared_digest = F.substring_index("declared_digest", ":", -1)
    return read_warc(spark, archive_dir).select(
        extract_page_id("record_id").alias("page_id"),
        payload_size.alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.sha1("payload"))
        .alias("payload_digest"),
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


BEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT page_id, payload,
           CASE WHEN strlen(payload) >= 1000
                THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM originals
"""
