import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderloom.cli import main
from orderloom.llm.__main__ import JOBS
from orderloom.sources.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_rows, make_text

# Fake card number for testing.
CARD = "4111111111111111"


@pytest.fixture(scope="module")
def taught_dir(tmp_path_factory):
    """Write 90 documents and their quality labels. Every third document is low quality, with repeated words."""
    folder = tmp_path_factory.mktemp("corpus")
    doc_ids = range(1000, 1090)
    texts = [
        (
            make_text(doc_id, doc_id % 7 * 100 + 20)
            if doc_id % 3
            else " ".join(sorted(make_text(doc_id, 9).split() * 9))
        )
        for doc_id in doc_ids
    ]
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts}), folder / "documents.parquet"
    )
    pq.write_table(
        pa.table(
            {"doc_id": doc_ids, "quality": [int(doc_id % 3 > 0) for doc_id in doc_ids]}
        ),
        folder / "labels.parquet",
    )
    return str(folder)


def run_stages(spark, docs_df, folder):
    return [
        docs_df := materialize(stage(spark, docs_df, folder), name)
        for name, stage in corpus_pipeline.STAGES
    ]


def test_each_stage_processes_previous_stage_output(spark, taught_dir):
    texts = [
        "ba " * 90,
        None,
        make_text(1),
        make_text(1),
        make_text(2, 600),
        make_text(2, 600) + "\n",
        f"{make_text(3)} {CARD}",
    ]
    docs_df = documents(spark, list(enumerate(texts))).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    *filtered_dfs, packed_df = run_stages(spark, docs_df, taught_dir)
    ids_by_stage = [
        [doc_id for doc_id, in collect_sorted_rows(df, "doc_id")] for df in filtered_dfs
    ]
    assert ids_by_stage == [[2, 3, 4, 5, 6], [3, 4, 5, 6], [3, 4, 6], [3, 4, 6]]
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    final_rows = collect_sorted_rows(filtered_dfs[-1], "doc_id", "text", "n_chars")
    assert [text == texts[doc_id] for doc_id, text, _ in final_rows] == [
        True,
        True,
        False,
    ]
    assert all(
        CARD not in text and len(text) == n_chars for _, text, n_chars in final_rows
    )
    assert set(collect_sorted_rows(packed_df, "doc_id")) == {(3,), (4,), (6,)}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, taught_dir, odd_docs, no_docs, name, stage
):
    output_ids = {row.doc_id for row in stage(spark, odd_docs, taught_dir).collect()}
    assert {None, 20} <= output_ids <= {doc_id for doc_id, _ in make_edge_case_rows()}
    assert stage(spark, no_docs, taught_dir).collect() == []


def test_pipeline_packs_only_high_quality_documents(spark, taught_dir):
    packed_df = corpus_pipeline.run(spark, taught_dir)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert set(collect_sorted_rows(packed_df, "doc_id")) == {
        (doc_id,) for doc_id in range(1000, 1090) if doc_id % 3
    }


def test_training_sequences_contain_only_high_quality_documents(spark, taught_dir):
    sequences = collect_sorted_rows(
        corpus_pipeline.training_sequences(spark, taught_dir), "doc_ids", "ids"
    )
    assert {doc_id for doc_ids, _ in sequences for doc_id in doc_ids} == {
        doc_id for doc_id in range(1000, 1090) if doc_id % 3
    }
    assert max(len(token_bytes) for _, token_bytes in sequences) == 4 * 1024


def test_corpus_job_runs_from_cli(spark, taught_dir, tmp_path):
    argv = [
        "exact_duplicate_groups",
        "--data-dir",
        taught_dir,
        "--save",
        str(tmp_path / "groups"),
    ]
    assert main(argv, {job.__name__: job for job in JOBS}) == 0
    assert spark.read.parquet(str(tmp_path / "groups")).filter("kept").count() == 90
