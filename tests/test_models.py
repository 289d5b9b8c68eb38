from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.linalg import DenseVector, SparseVector
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from logsieve.execution import materialize
from logsieve.functions.scores import HEURISTIC_MODE
from logsieve.models.bundle import Bundle
from logsieve.models.encoding import INDEX_COLUMNS, INPUTS, NUMERIC_INPUTS, Encoder
from logsieve.models.isolation import IsolationForest, outlier_threshold
from logsieve.models.registry import ModelRegistry
from logsieve.operators import features
from logsieve.plans.scoring import backfill
from logsieve.queries import learning
from logsieve.schemas import RAW_EVENT_SCHEMA
from logsieve.sources.inputs import input_path, read_input
from tests.support import at, data_dir, frame, rows

SCORE_COLUMNS = (
    "event_id",
    "bot_score",
    "predicted_latency",
    "anomaly_score",
    "is_outlier",
)


def make_unlabelled_events(spark, count: int):
    """Build featurized events with no labels for the supervised models, so training is fast."""
    events = (
        {"event_id": n, "timestamp": at(n).isoformat(), "ip": "a"} for n in range(count)
    )
    return materialize(features.featurize(frame(spark, RAW_EVENT_SCHEMA, events)))


def make_model_inputs(spark, count: int, **columns):
    defaults = dict.fromkeys((*NUMERIC_INPUTS, *INDEX_COLUMNS.values()), lit(0))
    return spark.range(count).toDF("event_id").withColumns(defaults | columns)


@pytest.mark.parametrize("sample_size", [256, 4096])
def test_leaf_lookup_scores_match_tree_traversal(spark, sample_size):
    random_cols = {name: pmod(xxhash64("event_id", lit(name)), 1000) for name in INPUTS}
    indexed_df = make_model_inputs(
        spark,
        5000,
        **random_cols
        | {name: random_cols[name] % 3 for name in INDEX_COLUMNS.values()},
    )
    forest = IsolationForest.fit(indexed_df, trees=5, sample_size=sample_size)
    for *values, score in indexed_df.select(*INPUTS, forest.score()).collect():
        total_depth = 0.0
        for column, low, high, depth in zip(
            forest.column, forest.low, forest.high, forest.depth
        ):
            node = 1
            while node < len(depth):
                node += node + int(low[node] <= values[column[node]] < high[node])
            total_depth += depth[node - len(depth)]
        assert score == pytest.approx(2 ** (-total_depth / 5), abs=1e-15)


def test_low_cardinality_uses_dense_vectors_matching_sparse_encoding(
    spark, monkeypatch
):
    indexed_df = make_model_inputs(
        spark, 11, endpoint_index=col("event_id").cast("int"), hour_of_day=lit(7)
    )
    encoder = Encoder(None, {"endpoint": 10, "http_method": 9}, 0)
    dense_rows = encoder.with_vector(indexed_df).collect()
    monkeypatch.setattr("logsieve.models.encoding._DENSE_CATEGORIES", 0)
    for dense, sparse in zip(
        dense_rows, encoder.with_vector(indexed_df).collect(), strict=True
    ):
        assert (type(dense.features), type(sparse.features)) == (
            DenseVector,
            SparseVector,
        )
        assert dense.features.toArray().tolist() == sparse.features.toArray().tolist()


def test_high_cardinality_encodes_all_endpoints_in_sparse_vectors(spark):
    events = (
        {
            "event_id": n,
            "timestamp": at(n).isoformat(),
            "endpoint": f"/{n}",
            "is_bot": n % 2,
        }
        for n in range(3_000)
    )
    features_df = materialize(
        features.featurize(frame(spark, RAW_EVENT_SCHEMA, events))
    )
    bundle = Bundle.train(features_df, 1, HEURISTIC_MODE)
    assert (bundle.bot.numFeatures, bundle.manifest.training_partitions) == (
        6 + 3_001 + 2,
        1,
    )
    assert bundle.score(features_df).where("bot_score BETWEEN 0 AND 1").count() == 3_000

    encoded_df = bundle.encoder.with_vector(bundle.encoder.with_indexes(features_df))
    for sparse, dense in encoded_df.select(
        "features", bundle.encoder.dense_inputs()
    ).take(20):
        assert isinstance(sparse, SparseVector) and sparse.toArray().tolist() == dense


def test_regressor_beats_mean_baseline_on_held_out_events(spark):
    scored = learning.latency_regressor(spark, data_dir("sf0.01")).toPandas()
    assert np.isfinite(scored.predicted_latency).all()
    holdout = scored[scored.held_out]
    train_mean = scored.response_time_ms[~scored.held_out].mean()
    mae = (holdout.response_time_ms - holdout.predicted_latency).abs().mean()
    assert mae <= 0.7 * (holdout.response_time_ms - train_mean).abs().mean()


def test_isolation_forest_flags_five_percent_and_scores_slow_clients_higher(spark):
    scored = learning.isolation_forest_scores(spark, data_dir("sf0.01")).toPandas()
    score = scored.anomaly_score
    is_slow = scored.avg_latency_15min > 3000
    assert score.between(0, 1, inclusive="right").all()
    assert 0.04 <= scored.is_outlier.mean() <= 0.06
    assert score[scored.is_outlier].min() > score[~scored.is_outlier].max()
    assert score[is_slow].mean() >= score[~is_slow].mean() + 0.03


def test_injected_outliers_score_highest_regardless_of_partitioning(spark):
    event_id = col("event_id")
    indexed_df = make_model_inputs(
        spark,
        2000,
        avg_latency_15min=when(event_id < 10, 9000).otherwise(100 + event_id % 7),
        endpoint_index=when(event_id.between(10, 19), 5).otherwise(0),
    )
    forest = IsolationForest.fit(indexed_df)
    top_scoring_df = indexed_df.orderBy(forest.score().desc()).limit(20)
    assert rows(top_scoring_df, "event_id") == list(zip(range(20)))
    assert np.array_equal(
        IsolationForest.fit(indexed_df.repartition(5)).depth, forest.depth
    )


@pytest.mark.parametrize("count", [1, 2, 300, 60_000])
def test_identical_events_score_one_half(spark, count):
    indexed_df = make_model_inputs(spark, count)
    score = IsolationForest.fit(indexed_df).score()
    assert rows(indexed_df.limit(3).select(score).distinct()) == [(0.5,)]


@pytest.mark.parametrize(("tied", "marked"), [(54, 55), (400, 1), (999, 1)])
def test_threshold_ties_resolve_to_outlier_rate_closest_to_five_percent(
    spark, tied, marked
):
    scores = [0.9] + [0.7] * tied + [0.4] * (999 - tied)
    threshold = outlier_threshold(
        frame(spark, {"anomaly_score": "double"}, zip(scores))
    )
    assert sum(score > threshold for score in scores) == marked


def test_bundle_scores_are_unchanged_after_save_and_load(spark, awkward_dir, tmp_path):
    features_df = materialize(
        features.featurize(read_input(spark, awkward_dir, "raw_events"))
    )
    trained = ModelRegistry(spark, str(tmp_path)).train_next(
        features_df.where("endpoint != '/login'")
    )
    loaded = ModelRegistry(spark, str(tmp_path)).load_current()
    assert loaded.manifest == trained.manifest
    assert rows(loaded.score(features_df), *SCORE_COLUMNS) == rows(
        trained.score(features_df), *SCORE_COLUMNS
    )


def test_backfill_scores_with_provided_bundle(spark, awkward_dir, store):
    bundle = Bundle.train(make_unlabelled_events(spark, 50), 7)
    backfill(
        spark,
        input_path(awkward_dir, "raw_events"),
        store,
        bundle=bundle,
        alert_threshold=0.4,
    )
    expected_df = bundle.score(
        features.featurize(read_input(spark, awkward_dir, "raw_events"))
    )
    assert rows(store.scored.read(spark), *SCORE_COLUMNS) == rows(
        expected_df, *SCORE_COLUMNS
    )
    assert (
        store.alerts.read(spark).count()
        == expected_df.where("anomaly_score > 0.4").count()
        > 0
    )
    assert rows(store.audit.read(spark), "model_version") == [(7,)]


def test_initial_bundle_reports_training_metadata(spark):
    input_dir = data_dir("sf0.001")
    events_df = features.normalize(read_input(spark, input_dir, "raw_events"))
    labels_df = events_df.select("event_id", "is_bot")
    scored = (
        learning.train_model_bundle(spark, input_dir)
        .join(labels_df, "event_id", "full")
        .toPandas()
    )
    manifest_columns = [
        "model_version",
        "anomaly_mode",
        "rows_since_retrain",
        "batch_training_rows",
    ]
    assert scored.notna().all(axis=None)
    assert (scored[manifest_columns] == [1, "isolation_forest", 0, len(scored)]).all(
        axis=None
    )
    assert (
        scored.bot_score[scored.is_bot == 1].mean()
        > scored.bot_score[scored.is_bot == 0].mean()
    )


@pytest.mark.parametrize("label", [0.0, 1.0])
def test_single_class_and_missing_latencies_predict_zero(spark, label):
    features_df = make_unlabelled_events(spark, 5).withColumn("is_bot", lit(label))
    scored_df = Bundle.train(features_df, 1, HEURISTIC_MODE).score(features_df)
    output_columns = ("bot_score", "predicted_latency", "anomaly_score", "anomaly_mode")
    assert set(rows(scored_df, *output_columns)) == {
        (0.0, 0.0, 1 / 50 / 3.5, HEURISTIC_MODE)
    }


def test_registry_loads_latest_version_with_valid_manifest(spark, tmp_path: Path):
    registry = ModelRegistry(spark, str(tmp_path))
    assert registry.load_current() is None
    bundle = Bundle.train(make_unlabelled_events(spark, 5), 9, HEURISTIC_MODE)
    for version in (9, 10, 11):
        registry.save(
            replace(bundle, manifest=replace(bundle.manifest, version=version))
        )
    # Simulate a truncated manifest (v12) and a missing manifest (v11).
    (tmp_path / "v12").mkdir()
    (tmp_path / "v12" / "manifest.json").write_text('{"version": 12, "anomaly_')
    (tmp_path / "v11" / "manifest.json").unlink()
    assert registry.load_current().manifest.version == 10
    assert (
        registry.train_next(
            make_unlabelled_events(spark, 5), HEURISTIC_MODE
        ).manifest.version
        == 11
    )


def test_batches_are_counted_once_across_replays_and_restarts(spark, tmp_path):
    history = []
    for batch_id, batch_size in enumerate([100, 300, 199, 1, 499]):
        features_df = make_unlabelled_events(spark, batch_size)
        first, replayed = (
            ModelRegistry(spark, str(tmp_path))
            .bundle_for(features_df, str(batch_id))
            .manifest
            for _ in range(2)
        )
        assert replayed == first
        history.append(
            (first.version, first.rows_since_retrain, first.batch_training_rows)
        )
    assert history == [
        (1, 0, 100),
        (1, 300, 100),
        (1, 499, 100),
        (2, 0, 1),
        (2, 499, 1),
    ]
