"""Test the pipeline end to end on a corpus with a test case for each stage."""

import random

import corpus_pipeline
from gapsight.storage.scratch import materialize
from tests.llm.support import make_documents_df, prose
from tests.support import make_df, collect_sorted


def write_folder(spark, output_dir, rows, labels):
    make_documents_df(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(11)
    clean = {doc_id: prose(rng, 60) for doc_id in range(60)}
    # "muddlesnipe" is a synthetic toxic term.
    toxic = {doc_id: f"{prose(rng, 30)} muddlesnipe" for doc_id in range(60, 90)}
    unique_text = prose(rng, 200)
    long_text = prose(rng, 50_000)
    cases = [
        (100, clean[0]),
        (101, clean[1] + " more"),
        (102, f"{unique_text}|{clean[2]}"),
        (103, long_text),
    ]
    edge_cases = [(3, clean[3]), (104, None), (105, ""), (None, clean[4])]
    rows = [*clean.items(), *toxic.items(), *cases, *edge_cases]
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in range(85)]
    data_dir = write_folder(spark, tmp_path, rows, labels)

    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    input_df, non_toxic_df, deduped_df, trimmed_df, pieces_df = results

    assert (
        input_df.dtypes == non_toxic_df.dtypes == deduped_df.dtypes == trimmed_df.dtypes
    )
    assert collect_sorted(non_toxic_df) == [
        row for row in collect_sorted(input_df) if row[0] not in toxic
    ]
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        *clean.items(),
        *cases[2:],
        *edge_cases[1:],
    ]
    assert collect_sorted(trimmed_df, "doc_id", "text") == [
        *clean.items(),
        (102, f"{unique_text}|"),
        cases[3],
        *edge_cases[1:],
    ]
    assert collect_sorted(pieces_df.filter("start = 0"), "doc_id") == collect_sorted(
        trimmed_df, "doc_id"
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, [], [])).isEmpty()
