"""End-to-end tests that each pipeline stage takes effect and clean documents are kept. Added rows are synthetic."""

import shutil

import numpy as np
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    random_text,
    with_conflicting_columns,
)
from tests.support import read_table_rows, collect_sorted_tuples
from weirhouse.llm.tokens import ID_TYPE
from weirhouse.sources.scratch import stage
from weirhouse.sources.tables import TableFolder, union_by_name


def test_each_stage_filters_or_redacts_expected_documents(spark, corpus_dir, corpus):
    toxic_ids = [
        row["doc_id"] for row in read_table_rows(corpus_dir, "labels") if row["toxic"]
    ]
    benchmark_item = read_table_rows(corpus_dir, "benchmark")[0]["text"]
    original = random_text(20, 300)
    cases = {
        "original": original,
        "toxic": " ".join(corpus[doc_id] for doc_id in toxic_ids[:5]),
        "near copy": f"{original} and more",
        "leak": f"{random_text(21, 100)} {benchmark_item} {random_text(22, 100)}",
        "secret": f"{random_text(23, 50)} password=made-up-for-the-test",
    }
    case_ids = {name: 10_000 + i for i, name in enumerate(cases)}
    edge_case_rows = [(doc_id and -doc_id, text) for doc_id, text in EDGE_CASE_ROWS]
    extra_df = documents(
        spark, [*zip(case_ids.values(), cases.values()), *edge_case_rows]
    ).select("doc_id", "text")
    docs = input_df = with_conflicting_columns(
        union_by_name([TableFolder(spark, corpus_dir)["documents"], extra_df])
    )

    retained_by_stage = []
    for _, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stage(transform(spark, docs, corpus_dir)).table
        retained_ids = {doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")}
        retained_by_stage.append(
            [name for name in cases if case_ids[name] in retained_ids]
        )
    assert retained_by_stage == [
        ["original", "near copy", "leak", "secret"],
        ["original", "leak", "secret"],
        *[["original", "secret"]] * 3,
    ]
    assert {-3, -4, -5, -6, -7, None} <= retained_ids and 0.75 * len(corpus) < len(
        retained_ids
    ) < 0.9 * len(corpus)
    redacted_token_ids = np.array(
        reference_token_ids(f"{random_text(23, 50)} [REDACTED]", 1), ID_TYPE
    )
    assert collect_sorted_tuples(
        docs.where(col("doc_id") == case_ids["secret"]), "ids"
    ) == [(redacted_token_ids.tobytes(),)]


def test_empty_input_produces_no_pieces(spark, corpus_dir, tmp_path):
    TableFolder(spark, corpus_dir)["documents"].limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for name in ("labels", "benchmark"):
        shutil.copy(f"{corpus_dir}/{name}.parquet", tmp_path)
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces_df.isEmpty() and "sequence_id" in pieces_df.columns
