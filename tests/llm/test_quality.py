import math
import zlib

import pytest
from pyspark.sql.functions import avg, col

from logsieve.llm import queries
from logsieve.llm.quality import Rule, RuleEnsemble, fit_rules, with_statistics
from tests.llm.corpora import (
    SCHEMAS,
    documents,
    make_edge_case_documents,
    read_rows,
    with_conflicting_columns,
    write_tables,
)
from tests.support import data_dir, get_executed_plan, frame, rows


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(spark) -> RuleEnsemble:
    return queries.fit_quality_model(spark, data_dir("sf0.01"))


def test_query_scores_every_row_and_applies_threshold(spark, corpus_dir):
    scored_rows = rows(queries.quality_scores(spark, corpus_dir))
    assert [row[:1] for row in scored_rows] == read_rows(
        corpus_dir, "documents", "doc_id"
    )
    for doc_id, held_out, score, predicted in scored_rows:
        assert 0 <= score <= 1
        assert (held_out, predicted) == (is_held_out(doc_id), score >= 0.7)


def test_model_is_sparse_and_generalizes_to_another_corpus(spark, model):
    docs_df = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    labels_df = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    is_correct = (col("score") >= 0.7) == (col("quality") == 1)
    scored_df = model.score(docs_df.filter(queries.is_held_out())).join(
        labels_df, "doc_id"
    )
    assert scored_df.agg(avg(is_correct.cast("int"))).first()[0] > 0.95
    assert 0 < len(model.rules) < 40


def test_filter_keeps_very_long_high_quality_document(spark, model):
    high_quality_df = model.keep(
        spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    )
    long_text = "\n".join(text for (text,) in rows(high_quality_df, "text"))
    assert model.keep(documents(spark, [(1, long_text)])).count() == 1


def test_training_ignores_held_out_labels_and_row_order(spark, model, tmp_path):
    labels = read_rows(data_dir("sf0.01"), "labels", "doc_id", "quality")
    sf_dir = write_tables(
        tmp_path,
        documents=read_rows(data_dir("sf0.01"), "documents", "doc_id", "text")[::-1],
        labels=[
            (doc_id, 1 - label if is_held_out(doc_id) else label)
            for doc_id, label in labels
        ],
    )
    assert queries.fit_quality_model(spark, sf_dir) == model


def test_rules_compile_to_projection_without_shuffle_or_udf(spark):
    short_uppercase_rule = Rule(
        (("capitals", ">", 0.5), ("characters", "<=", 4.0)), -3.0
    )
    ensemble = RuleEnsemble(1.0, (short_uppercase_rule,))
    scored_df = ensemble.score(
        documents(spark, [(1, "LOUD"), (2, "LOUDER"), (3, None)])
    )
    expected = [1 / (1 + math.exp(-logit)) for logit in (-2, 1, 1)]
    assert [score for _, score in rows(scored_df)] == pytest.approx(expected)
    assert not any(
        node in get_executed_plan(scored_df) for node in ("Exchange", "Python")
    )


def test_statistics_cover_full_text(spark):
    (row,) = with_statistics(
        documents(spark, [(1, "Él él él, 42$.\nlast last")])
    ).collect()
    assert row.statistics.asDict() == {
        "characters": 24,
        "word_length": 4,
        "line_words": 3,
        "capitals": 1 / 24,
        "digits": 2 / 24,
        "symbols": 1 / 24,
        "punctuation": 2 / 6,
        "short_words": 3 / 6,
        "distinct_words": 5 / 6,
        "echoed_words": 1 / 6,
        "distinct_lines": 1,
        "finished_lines": 1 / 2,
    }


def test_filter_preserves_full_rows_with_conflicting_columns(spark):
    df = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    min_length_model = RuleEnsemble(-5.0, (Rule((("characters", ">", 100.0),), 10.0),))
    assert rows(min_length_model.keep(df)) == [
        r for r in rows(df) if len(r[1] or "") > 100
    ]


@pytest.mark.parametrize(
    "labels, score", [([], 1.0), ([(1, 1)], 1.0), ([(1, 0), (1, 7)], 0.0)]
)
def test_fits_constant_model_with_fewer_than_two_classes(spark, labels, score):
    df = documents(spark, [(1, "some text")])
    constant_model = fit_rules(df, frame(spark, SCHEMAS["labels"], labels))
    assert rows(constant_model.score(df)) == [(1, score)]
