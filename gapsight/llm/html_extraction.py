"""Extract the main text of web pages using a per-host consensus on container paths.

Per-page scoring fails when the article is shorter than another part of the page. Sites use only a
few templates, though, so each page votes for the path of its top-scoring container. Spark counts
the votes per host, and a second pass extracts every page using its host's top-ranked paths.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapsight.llm.html_blocks import Page
from gapsight.llm.tasks import long_id, map_chunks, sanitize_text
from gapsight.operators.lookup import join_lookup
from gapsight.storage.scratch import materialize

MIN_VOTE_SHARE = 0.2

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def extract_main_text(
    pages: DataFrame, min_vote_share: float = MIN_VOTE_SHARE
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of each row's full ``html``, and ``n_chars``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and user comments are removed.
    Character references are decoded, and words and blocks are separated by single spaces.

    Each page is extracted using the first matching path from :func:`select_content_paths` for its
    host, in which case ``by_consensus`` is true. If no path matches, or the URL is null or has no
    host, the page falls back to its own top-scoring container. Null, empty or textless HTML yields
    an empty string. Every input row produces one output row and one vote, regardless of its id.
    Other columns are ignored.
    """
    host = F.lower(F.regexp_extract("url", _HOST_PATTERN, 1))
    pages = pages.select(
        long_id("page_id"),
        F.col("url").cast("string"),
        sanitize_text("html"),
        F.when(host != "", F.xxhash64(host)).alias("host"),
    )
    pages_with_paths = join_lookup(
        pages, select_content_paths(pages, min_vote_share), ["host"]
    )

    def extract_chunk(chunk: pa.RecordBatch) -> list:
        results = map(
            _extract_page_text, chunk["html"].to_pylist(), chunk["paths"].to_pylist()
        )
        texts, by_consensus = zip(*results)
        return [
            chunk["page_id"],
            chunk["url"],
            texts,
            list(map(len, texts)),
            by_consensus,
        ]

    schema = "page_id long, url string, text string, n_chars long, by_consensus boolean"
    return map_chunks(pages_with_paths, extract_chunk, schema, "html")


def select_content_paths(pages: DataFrame, min_vote_share: float) -> DataFrame:
    """Return the ``paths`` with at least ``min_vote_share`` of the votes for each ``host``.

    The threshold bounds the number of paths. They are sorted by votes, then total score, descending.
    """

    def compute_votes(chunk: pa.RecordBatch) -> list:
        containers = [Page.of(html).best() for html in chunk["html"].to_pylist()]
        paths, scores = zip(
            *((c.path, round(c.score)) if c else (None, None) for c in containers)
        )
        return [chunk["host"], paths, scores]

    host_pages = pages.filter(F.col("host").isNotNull()).select("host", "html")
    votes = map_chunks(
        host_pages, compute_votes, "host long, path long, score long", "html"
    ).dropna()
    vote_counts = materialize(
        votes.groupBy("host", "path").agg(
            F.count("*").alias("votes"), F.sum("score").alias("score")
        )
    )
    host_totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("turnout"))
    ranked = F.sort_array(F.collect_list(F.struct("votes", "score", "path")), asc=False)
    return (
        join_lookup(vote_counts, host_totals, ["host"])
        .filter(F.col("votes") >= min_vote_share * F.col("turnout"))
        .groupBy("host")
        .agg(ranked["path"].alias("paths"))
    )


def _extract_page_text(html: str, paths: Sequence[int] | None) -> tuple[str, bool]:
    page = Page.of(html)
    for path in paths or ():
        if (text := page.text_at(path)) is not None:
            return text, True
    best = page.best()
    return page.text_at(best.path) if best else "", False
