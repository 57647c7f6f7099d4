"""Tests for the LLM queries and corpus pipeline against the sample tables."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pitchframe.crosscheck import SqlStatements
from pitchframe.llm import queries
from pitchframe.llm.encoders import resolve_tokenizer_path
from pitchframe.llm.steps import save_step
from tests.llm.corpus import row_multiset, documents, edge_case_rows, text


@pytest.fixture(scope="module")
def sample_docs(sample_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.url_verdicts,
        queries.repeated_passages,
        queries.similar_documents,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(SqlStatements().compose(query.__name__))
    actual = connection.from_arrow(query(spark, sample_dir).toArrow())
    assert (actual.columns, actual.types) == (expected.columns, expected.types)
    assert sorted(actual.fetchall()) == sorted(expected.fetchall())


def test_language_accuracy_on_held_out_documents(spark, sample_dir, sample_docs):
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == sample_docs[row.doc_id]["lang"]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )


def test_quality_and_toxicity_agree_with_held_out_labels(spark, data_root, tmp_path):
    labels_df = queries.read_table(spark, data_root / "sf0.1", "labels")
    labels_df.filter("doc_id % 4 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    rows = (
        queries.document_quality(spark, tmp_path)
        .join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
        .collect()
    )
    for pred_col, label_col in (("is_quality", "quality"), ("is_toxic", "toxic")):
        assert all(
            np.mean([row[pred_col] == value for row in rows if row[label_col] == value])
            >= 0.75
            for value in (0, 1)
        )
        assert np.mean([row[pred_col] == row[label_col] for row in rows]) >= 0.93


def test_token_counts_and_stored_ids_match_reference_tokenizer(
    spark, sample_dir, sample_docs
):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(queries.TOKENIZER)))
    expected_counts = []
    expected_stored = []
    offset = 0
    for doc_id, row in sorted(sample_docs.items()):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        expected_counts.append(
            (doc_id, len(row["text"].encode()), len(ids), len(ids) > 2048)
        )
        expected_stored.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        offset += len(ids) + 1
    assert (
        sorted(
            queries.document_token_counts(spark, sample_dir).drop("n_chunks").collect()
        )
        == expected_counts
    )
    assert (
        sorted(queries.stored_token_ids(spark, sample_dir).collect()) == expected_stored
    )


def write_data_folder(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [text("item", 30)]}),
        f"{data_dir}/benchmark.parquet",
    )
    return str(data_dir)


def test_each_pipeline_stage_outputs_expected_documents(spark, tmp_path):
    clean_rows = [
        (doc_id, text(doc_id, 100), "north", f"source {doc_id % 3}")
        for doc_id in range(30)
    ]
    dirty_rows = [
        (40, text(0, 100)),
        (41, text(1, 99)),
        (42, f"{text(42, 300)} {text('item', 30)}"),
        (43, "12 34"),
    ]
    edge_cases = [
        row
        for row in edge_case_rows()
        if row[0] not in (9004, 9006, -(2**63), 2**63 - 1)
    ]
    data_dir = write_data_folder(
        spark, tmp_path, [*clean_rows, *dirty_rows, *edge_cases]
    )

    docs_df = queries.read_table(spark, data_dir, "documents")
    ids_by_stage = {}
    input_ids = row_multiset(docs_df, "doc_id")
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = save_step(stage(spark, docs_df, data_dir), name)
        ids_by_stage[name] = row_multiset(docs_df, "doc_id")

    assert input_ids - ids_by_stage["language_id"] == Counter(
        [(43,), (9001,), (9002,), (9003,), (None,)]
    )
    assert ids_by_stage["language_id"] - ids_by_stage["near_duplicates"] == Counter(
        [(40,), (41,), (9007,)]
    )
    assert ids_by_stage["near_duplicates"] - ids_by_stage["decontamination"] == Counter(
        [(42,)]
    )
    assert (
        set(ids_by_stage["source_mixing"]) <= set(ids_by_stage["decontamination"])
        and ids_by_stage["source_mixing"][(0,)] == 3
    )
    assert ids_by_stage["token_ids"] == ids_by_stage["source_mixing"]


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).collect()
        == []
    )
