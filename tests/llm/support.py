"""Helpers for building small test corpora, and a reference connected-components implementation."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    "base bucket cell content count digest host ids key node part paths payload queue rank rest "
    "row score size spans start tokens version"
).split()


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("unrelated") for name in CLASHING_NAMES})


def make_documents_df(spark, rows, num_partitions=3):
    """Build a DataFrame from (doc_id, text[, source]) rows and add columns with clashing names."""
    df = make_df(spark, "doc_id long, text string, source string", rows)
    return with_clashing_columns(df).repartition(num_partitions)


def make_pages_df(spark, rows, num_partitions=3):
    df = make_df(spark, "page_id long, url string, html string", rows)
    return with_clashing_columns(df).repartition(num_partitions)


def words(rng: random.Random, num_words):
    """Generate a list of synthetic words from random syllables."""
    syllables = "an be che do ér fi gu ha in jo kü la mo ne or pa qui re st tu".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def prose(rng: random.Random, num_words):
    return " ".join(words(rng, num_words))


def compute_degrees_and_components(ids, edges):
    """Return (degree, minimum ID in its component) per row; ``edges`` are pairs of row indices."""
    degrees = Counter(node for edge in edges for node in edge)
    components = list(ids)
    while pending_edges := [
        (src, dst) for src, dst in edges if components[src] != components[dst]
    ]:
        for src, dst in pending_edges:
            components[src] = components[dst] = min(components[src], components[dst])
    return [(degrees[node], components[node]) for node in range(len(ids))]
