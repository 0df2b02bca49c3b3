"""Test the pipeline end to end and the predefined queries on the sample dataset."""

import re
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import documents, edge_case_rows, generate_text, sorted_rows
from tests.support import records, collect_tuples
from trackflow.llm import queries
from trackflow.session import create_local_dataframe, materialize_table

BENCHMARK_ITEM = generate_text(500, 25)


def write_corpus(spark, output_dir, rows, label_rows) -> str:
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": create_local_dataframe(spark, label_rows, "doc_id long, toxic int"),
        "benchmark": create_local_dataframe(
            spark, [(0, BENCHMARK_ITEM)] * bool(rows), "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        pq.write_table(table.toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [(n, generate_text(n, 400) + " idiot" * (n % 4 == 0)) for n in range(60)]
    rows += [
        (60, generate_text(0, 400)),
        (61, rows[1][1].upper()),
        (62, f"{generate_text(62, 50)} {BENCHMARK_ITEM}"),
    ]
    # The email address is fake.
    rows += [
        (63, "mail ann@example.com now"),
        *edge_case_rows(generate_text(64, 5_000)),
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, rows, [(n, int(n % 4 == 0)) for n in range(60)]
    )
    expected_ids = [doc_id for doc_id, _ in rows]
    removed_ids_by_stage = [range(0, 60, 4), [61, 9002, 9003, 9004, None], [62], []]

    docs = raw_docs = queries.read_table(spark, corpus_dir, "documents")
    for (_, stage), removed_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, removed_ids_by_stage
    ):
        docs = materialize_table(stage(spark, docs, corpus_dir))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert docs.dtypes == raw_docs.dtypes
        assert sorted_rows(collect_tuples(docs, "doc_id")) == sorted_rows(
            zip(expected_ids)
        )
    assert collect_tuples(docs.where("doc_id = 63"), "text", "n_chars") == [
        ("mail [EMAIL] now", 16)
    ]
    packed = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs, corpus_dir)
    assert sorted_rows(
        collect_tuples(packed.where("piece = 0"), "doc_id")
    ) == sorted_rows(zip(expected_ids))


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_toxicity_accuracy_on_held_out_labels(spark, data_dir):
    labels = queries.read_table(spark, data_dir, "labels")
    rows = records(queries.document_toxicity(spark, data_dir).join(labels, "doc_id"))
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 3 == 1) for row in rows
    )
    is_correct = [row["predicted"] == row["toxic"] for row in rows if row["held_out"]]
    assert sum(is_correct) / len(is_correct) > 0.94
    training_ids = collect_tuples(queries.training_labels(spark, data_dir), "doc_id")
    assert set(training_ids) == {
        (row["doc_id"],) for row in rows if not row["held_out"]
    }


@pytest.mark.parametrize(
    "query", [queries.document_personal_data, queries.document_licenses]
)
def test_scans_avoid_python_udfs_and_shuffles(spark, data_dir, capsys, query):
    query(spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
