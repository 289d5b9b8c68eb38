from collections import Counter

import pytest

import corpus_pipeline
from logsieve.llm.jaccard import cluster_near_duplicates
from logsieve.llm.workspace import Workspace
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    read_rows,
    with_conflicting_columns,
    write_tables,
)
from tests.support import data_dir, rows


def test_each_stage_processes_full_output_of_previous_stage(spark, tmp_path):
    sf_dir = data_dir("sf0.01")
    stage_dfs = [spark.read.parquet(f"{sf_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], sf_dir).write.parquet(str(tmp_path / name))
        stage_dfs.append(spark.read.parquet(str(tmp_path / name)))
    *filtered_dfs, packed_df = stage_dfs
    for input_df, output_df in zip(filtered_dfs, filtered_dfs[1:]):
        assert output_df.dtypes == input_df.dtypes
        assert set(rows(output_df)) < set(rows(input_df))

    _, high_quality, exact_deduped, near_deduped, decontaminated = (
        rows(df, "doc_id", "text") for df in filtered_dfs
    )
    quality = dict(read_rows(sf_dir, "labels", "doc_id", "quality"))
    label_counts = Counter(quality.values())
    retained_counts = Counter(quality.get(doc_id) for doc_id, _ in high_quality)
    assert (
        retained_counts[1] > 0.97 * label_counts[1]
        and retained_counts[0] < 0.3 * label_counts[0]
    )
    assert exact_deduped == sorted(
        (n, text) for text, n in {text: n for n, text in high_quality}.items()
    )
    component_ids = sorted(
        set(rows(cluster_near_duplicates(filtered_dfs[2]), "component_id"))
    )
    assert [row[:1] for row in near_deduped] == component_ids
    benchmark_items = [item for (item,) in read_rows(sf_dir, "benchmark", "text")]
    assert decontaminated == [
        row
        for row in near_deduped
        if not any(item in row[1] for item in benchmark_items)
    ]
    assert rows(packed_df.filter("piece = 0"), "doc_id") == [
        row[:1] for row in decontaminated
    ]

    columns = "doc_id", "piece", "token_ids"
    assert rows(corpus_pipeline.run(spark, sf_dir), *columns) == rows(
        packed_df, *columns
    )


def test_stages_handle_edge_case_rows_and_conflicting_columns(spark, odd_dir):
    df = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = stage(spark, df, odd_dir)
        assert filtered_df.dtypes == df.dtypes
        assert Counter(rows(filtered_df)) <= Counter(rows(df))
    assert rows(pack(spark, df, odd_dir).filter("piece = 0"), "doc_id") == rows(
        df, "doc_id"
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    sf_dir = write_tables(tmp_path, documents=[(1, "a"), (2, "a"), (3, "b")])
    work_dir, calls = str(tmp_path / "work"), []

    def dedup(spark, docs, sf_dir):
        calls.append("dedup")
        return corpus_pipeline.drop_exact_copies(spark, docs, sf_dir)

    def fails_once(spark, docs, sf_dir):
        calls.append("fails_once")
        if calls.count("fails_once") == 1:
            raise OSError("the store is away")
        return docs.filter("text = 'a'")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("dedup", dedup), ("filter", fails_once)]
    )
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, sf_dir, work_dir)
    for _ in range(2):
        assert rows(corpus_pipeline.run(spark, sf_dir, work_dir), "doc_id") == [(2,)]
    assert calls == ["dedup", "fails_once", "fails_once"]
    assert Workspace(spark, work_dir).read_manifest()["rows"] == {
        "dedup": 2,
        "filter": 1,
    }
    with pytest.raises(ValueError, match="holds a run on"):
        corpus_pipeline.run(spark, data_dir("sf0.001"), work_dir)


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_tables(tmp_path))) == []
