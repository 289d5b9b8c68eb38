"""A model bundle: an encoder and three models that are trained, applied and saved together."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from logsieve.execution import cached, run_in_parallel
from logsieve.functions.scores import FOREST_MODE, HEURISTIC_MODE, heuristic_score
from logsieve.models import supervised
from logsieve.models.encoding import INDEX_COLUMNS, INPUTS, Encoder
from logsieve.models.isolation import IsolationForest, outlier_threshold


@dataclass(frozen=True)
class Manifest:
    """Training metadata for a model version, and the number of rows scored since training.

    ``last_batch`` identifies the last batch counted, so a replay is not counted twice.
    ``training_partitions`` is based on the raw row count; aggregated examples need fewer partitions.
    """

    version: int
    anomaly_mode: str
    rows_since_retrain: int = 0
    batch_training_rows: int = 0
    outlier_threshold: float | None = None
    last_batch: str | None = None
    training_partitions: int | None = None
    environment: str | None = None


@dataclass(frozen=True)
class Bundle:
    """A single model version. Falls back to the heuristic anomaly score if ``forest`` is None."""

    manifest: Manifest
    encoder: Encoder
    bot: RandomForestClassificationModel | None = None
    latency: GBTRegressionModel | None = None
    forest: IsolationForest | None = None

    @classmethod
    def train(
        cls, features_df: DataFrame, version: int, anomaly_mode: str = FOREST_MODE
    ) -> "Bundle":
        """Train on all of ``features_df``, scanning it twice. The three models are fit in parallel."""
        if anomaly_mode not in (FOREST_MODE, HEURISTIC_MODE):
            raise ValueError(f"anomaly_mode must be {FOREST_MODE} or {HEURISTIC_MODE}")
        encoder = Encoder.fit(features_df)
        training_cols = ("event_id", "is_bot", "response_time_ms", *INPUTS)
        with cached(
            encoder.with_indexes(features_df).select(*training_cols)
        ) as indexed_df:
            row_count = indexed_df.count()
            should_fit_forest = anomaly_mode == FOREST_MODE and row_count > 0
            bot_model, latency_model, (forest, threshold) = run_in_parallel(
                features_df.sparkSession,
                partial(supervised.fit_bot_model, indexed_df, encoder),
                partial(supervised.fit_latency_model, indexed_df, encoder),
                lambda: _fit_forest(indexed_df) if should_fit_forest else (None, None),
            )
        num_partitions = supervised.training_partitions(row_count, encoder)
        manifest = Manifest(
            version,
            anomaly_mode,
            0,
            row_count,
            threshold,
            training_partitions=num_partitions,
        )
        return cls(manifest, encoder, bot_model, latency_model, forest)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add all score and prediction columns, plus ``model_version`` and ``anomaly_mode``."""
        scored_df = self.encoder.with_vector(self.encoder.with_indexes(features_df))
        scored_df = supervised.with_bot_score(scored_df, self.bot)
        scored_df = supervised.with_predicted_latency(scored_df, self.latency)
        anomaly_score = (
            heuristic_score() if self.forest is None else self.forest.score()
        )
        output_cols = {
            "is_outlier": col("anomaly_score") > lit(self.manifest.outlier_threshold),
            "model_version": lit(self.manifest.version),
            "anomaly_mode": lit(self.manifest.anomaly_mode),
        }
        scored_df = scored_df.withColumn("anomaly_score", anomaly_score)
        return scored_df.withColumns(output_cols).drop(
            "features", *INDEX_COLUMNS.values()
        )


def _fit_forest(indexed_df: DataFrame) -> tuple[IsolationForest, float]:
    forest = IsolationForest.fit(indexed_df)
    with cached(indexed_df.select(forest.score().alias("anomaly_score"))) as scores_df:
        return forest, outlier_threshold(scores_df)
