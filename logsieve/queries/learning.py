"""Queries for feature encoding, model training and scoring on raw events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from logsieve.execution import materialize
from logsieve.functions.clock import DAY, window_start
from logsieve.models import supervised
from logsieve.models.encoding import (
    INDEX_COLUMNS,
    NUMERIC_INPUTS,
    Encoder,
    build_category_index,
)
from logsieve.models.isolation import IsolationForest, outlier_threshold
from logsieve.models.registry import ModelRegistry
from logsieve.operators import features, retraining
from logsieve.sources.inputs import read_input
from logsieve.sources.store import Store


def _read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_events")


def _build_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize features and labels once for both training and scoring."""
    featurized = features.featurize(_read_raw_events(spark, data_dir))
    held_out = supervised.is_held_out().alias("held_out")
    event_columns = ("event_id", "endpoint", "method", "is_bot", "response_time_ms")
    return materialize(featurized.select(*event_columns, *NUMERIC_INPUTS, held_out))


def _encode_for_evaluation(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Encoder]:
    examples = _build_examples(spark, data_dir)
    encoder = Encoder.fit(examples.filter(~col("held_out")))
    return encoder.with_indexes(examples), encoder


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the endpoint and method categories by frequency."""
    return build_category_index(features.normalize(_read_raw_events(spark, data_dir)))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each event's feature vector, with the encoder fitted on data before the last day."""
    raw = _read_raw_events(spark, data_dir)
    last_day = raw.agg(window_start(F.max("landed_at"), DAY)).scalar()
    encoder = Encoder.fit(features.normalize(raw.filter(col("landed_at") < last_day)))
    indexed = encoder.with_indexes(features.featurize(raw))
    return indexed.select(
        "event_id", *INDEX_COLUMNS.values(), encoder.dense_inputs().alias("features")
    )


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each event's bot score with a forest trained without the 15-minute holdout windows."""
    indexed, encoder = _encode_for_evaluation(spark, data_dir)
    model = supervised.fit_bot_model(indexed.filter(~col("held_out")), encoder)
    label = supervised.bot_label().alias("label")
    scored = supervised.with_bot_score(encoder.with_vector(indexed), model)
    return scored.select(
        "event_id", "held_out", label, "bot_score", "is_bot_prediction"
    )


def latency_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each event's latency with trees trained without the 15-minute holdout windows."""
    indexed, encoder = _encode_for_evaluation(spark, data_dir)
    model = supervised.fit_latency_model(indexed.filter(~col("held_out")), encoder)
    scored = supervised.with_predicted_latency(encoder.with_vector(indexed), model)
    return scored.select(
        "event_id", "held_out", "response_time_ms", "predicted_latency"
    )


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each event with an isolation forest and flag the top 5% as outliers."""
    examples = _build_examples(spark, data_dir)
    indexed = Encoder.fit(examples).with_indexes(examples)
    score = IsolationForest.fit(indexed).score().alias("anomaly_score")
    scored = materialize(indexed.select("event_id", "avg_latency_15min", score))
    return scored.withColumn(
        "is_outlier", col("anomaly_score") > outlier_threshold(scored)
    )


def train_model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an initial model version, then reload it and score every event."""
    examples = _build_examples(spark, data_dir)
    registry = ModelRegistry(spark, Store.scratch(spark).location("models"))
    registry.train_next(examples)
    bundle = registry.load_current()
    return bundle.score(examples).select(
        "event_id",
        "model_version",
        "anomaly_mode",
        lit(bundle.manifest.rows_since_retrain)
        .cast("bigint")
        .alias("rows_since_retrain"),
        lit(bundle.manifest.batch_training_rows)
        .cast("bigint")
        .alias("batch_training_rows"),
        "bot_score",
        "is_bot_prediction",
        "predicted_latency",
        "anomaly_score",
    )


def retrain_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 30-second batch's size and model version under volume-based retraining."""
    return retraining.build_retrain_schedule(
        retraining.compute_batch_sizes(
            features.normalize(_read_raw_events(spark, data_dir))
        )
    )
