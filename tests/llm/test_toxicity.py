"""Tests for the toxicity classifier on held-out documents and out-of-vocabulary words."""

import os
import random

import pytest
from pyspark.sql import functions as F

from gapsight.llm import queries
from gapsight.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.support import make_documents_df, prose
from tests.support import make_df, collect_sorted

# Synthetic insults and their misspellings.
INSULTS = ("blockwit", "muddlesnipe", "wormwaffle")
MISSPELLINGS = ("blockwitt", "mudlesnipe", "WORMWAFLE!")


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    texts = [
        (n, f"{prose(rng, 40)} {rng.choice(INSULTS) * (n % 4 == 0)}")
        for n in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    docs_df = make_documents_df(
        spark, [*texts, texts[0], (400, None), (401, ""), (None, "no id")]
    )
    edge_case_labels = [(0, 1), (400, 0), (401, None), (None, 1), (999, 1)]
    return train_toxicity(
        docs_df, make_labels_df(spark, labels + edge_case_labels), max_rows=200
    )


def test_flags_unseen_misspellings_but_not_clean_text(spark, model):
    rng = random.Random(8)
    toxic = [
        f"{prose(rng, 10)} {word} {prose(rng, 10)}" for word in INSULTS + MISSPELLINGS
    ]
    clean = [prose(rng, size) for size in (1, 5, 40, 40, 200_000)]
    scored_df = score_toxicity(
        make_documents_df(spark, list(enumerate(toxic + clean))), model
    )
    assert [row[2] for row in collect_sorted(scored_df)] == [1] * len(toxic) + [
        0
    ] * len(clean)


def test_learns_rare_insult_from_few_training_examples(spark):
    rng = random.Random(10)
    # A synthetic insult that is rare in the training set.
    rare_insult = "gravypyx"
    suffixes = [rare_insult] * 5 + rng.choices(INSULTS, k=95) + [""] * 300
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, f"{prose(rng, 40)} {suffix}")
            for doc_id, suffix in enumerate(suffixes)
        ],
    )
    labels_df = make_labels_df(
        spark, [(doc_id, int(bool(suffix))) for doc_id, suffix in enumerate(suffixes)]
    )
    unseen = [
        (doc_id, f"{prose(rng, 30)} {rare_insult * (doc_id % 2)}")
        for doc_id in range(20)
    ]
    scored_df = score_toxicity(
        make_documents_df(spark, unseen), train_toxicity(docs_df, labels_df)
    )
    assert collect_sorted(scored_df, "doc_id", "predicted") == [
        (doc_id, doc_id % 2) for doc_id in range(20)
    ]


def test_scores_full_text_without_truncation(spark, model):
    clean = prose(random.Random(9), 20_000)
    scored_df = score_toxicity(
        make_documents_df(spark, [(1, clean), (2, clean + " blockwit" * 2_000)]), model
    )
    assert collect_sorted(scored_df, "doc_id", "predicted") == [(1, 0), (2, 1)]


def test_edge_case_rows_are_scored_and_retained_with_all_columns(spark, model):
    docs_df = make_documents_df(
        spark, [(1, None), (2, ""), (2, ""), (None, " . "), (3, "blockwit")]
    )
    scores = [score for _, score, _ in collect_sorted(score_toxicity(docs_df, model))]
    assert len(scores) == 5
    assert all(0 <= score <= 1 for score in scores)
    assert collect_sorted(drop_toxic(docs_df, model)) == collect_sorted(
        docs_df.filter("doc_id IS DISTINCT FROM 3")
    )


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = train_toxicity(make_documents_df(spark, []), make_labels_df(spark, []))
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()
    scored_df = score_toxicity(make_documents_df(spark, [(1, "blockwit")]), model)
    assert collect_sorted(scored_df, "predicted") == [(0,)]


def test_query_flags_held_out_toxic_documents(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_df = scored_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    positive_rate_by_label = dict(
        labeled_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.9
    assert positive_rate_by_label[0] <= 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = queries.read_table(spark, small_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    scores = collect_sorted(queries.toxicity_scores(spark, str(tmp_path)))
    assert scores == collect_sorted(queries.toxicity_scores(spark, small_dir))
