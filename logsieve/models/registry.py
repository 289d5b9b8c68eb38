"""A file-based registry of model versions, with retraining triggered by row count."""

import json
import re
from dataclasses import asdict, replace
from functools import partial

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from logsieve.execution import run_in_parallel
from logsieve.functions.scores import FOREST_MODE
from logsieve.models.bundle import Bundle, Manifest
from logsieve.models.encoding import Encoder
from logsieve.models.isolation import IsolationForest
from logsieve.operators.retraining import RETRAIN_AFTER_ROWS, advance_counter
from logsieve.operators.versions import MANIFEST
from logsieve.sources.filesystem import FileSystem


class ModelRegistry:
    """Stores version N under ``v<N>``, committed by writing its manifest. Assumes a single writer."""

    def __init__(
        self, spark: SparkSession, path: str, environment: str | None = None
    ) -> None:
        self._spark = spark
        self._path = path
        self._environment = environment
        self._files = FileSystem(spark, path)
        self._in_use: Bundle | None = None

    def train_next(
        self,
        features_df: DataFrame,
        anomaly_mode: str = FOREST_MODE,
        batch_id: str | None = None,
    ) -> Bundle:
        """Train and save the next model version."""
        current = self._current_document()
        bundle = Bundle.train(
            features_df, current["version"] + 1 if current else 1, anomaly_mode
        )
        manifest = replace(
            bundle.manifest, last_batch=batch_id, environment=self._environment
        )
        bundle = replace(bundle, manifest=manifest)
        self.save(bundle)
        return bundle

    def save(self, bundle: Bundle) -> None:
        """Write the artifacts, overwriting any from an incomplete save, then write the manifest."""
        savers = {
            "encoder": bundle.encoder.save,
            "bot": lambda path: bundle.bot.write().overwrite().save(path),
            "latency": lambda path: bundle.latency.write().overwrite().save(path),
            "forest": lambda path: bundle.forest.save(self._spark, path),
        }
        version_dir = self._folder(bundle.manifest.version)
        run_in_parallel(
            self._spark,
            *(
                partial(savers[name], f"{version_dir}/{name}")
                for name in _list_artifacts(bundle)
            ),
        )
        self._write_manifest(bundle)

    def load_current(self) -> Bundle | None:
        """Load the latest version with a valid manifest, or return None if there is none."""
        if (manifest_dict := self._current_document()) is None:
            return None
        loaders = {
            "encoder": partial(Encoder.load, self._spark),
            "bot": RandomForestClassificationModel.load,
            "latency": GBTRegressionModel.load,
            "forest": partial(IsolationForest.load, self._spark),
        }
        artifact_names = manifest_dict.pop("parts")
        version_dir = self._folder(manifest_dict["version"])
        artifacts = run_in_parallel(
            self._spark,
            *(
                partial(loaders[name], f"{version_dir}/{name}")
                for name in artifact_names
            ),
        )
        return Bundle(Manifest(**manifest_dict), **dict(zip(artifact_names, artifacts)))

    def bundle_for(
        self,
        features_df: DataFrame,
        batch_id: str,
        retrain_after: int = RETRAIN_AFTER_ROWS,
        anomaly_mode: str = FOREST_MODE,
    ) -> Bundle:
        """Return the bundle for scoring a batch, retraining on it if the row threshold is reached.

        The batch must not be empty. Repeating the call with the same ``batch_id`` is idempotent.
        """
        bundle = self._in_use or self.load_current()
        if bundle is None or bundle.manifest.last_batch != batch_id:
            rows_since_retrain = (
                bundle.manifest.rows_since_retrain if bundle else retrain_after
            )
            if counter := advance_counter(
                rows_since_retrain, features_df.count(), retrain_after
            ):
                manifest = replace(
                    bundle.manifest, rows_since_retrain=counter, last_batch=batch_id
                )
                bundle = replace(bundle, manifest=manifest)
                self._write_manifest(bundle)
            else:
                bundle = self.train_next(features_df, anomaly_mode, batch_id)
        self._in_use = bundle
        return bundle

    def _folder(self, version: int) -> str:
        return f"{self._path}/v{version}"

    def _write_manifest(self, bundle: Bundle) -> None:
        manifest_dict = asdict(bundle.manifest) | {"parts": _list_artifacts(bundle)}
        self._files.write_json(
            f"{self._folder(bundle.manifest.version)}/{MANIFEST}", manifest_dict
        )

    def _current_document(self) -> dict | None:
        dir_names = (
            path.split("/")[-2]
            for path in self._files.glob(f"{self._path}/v*/{MANIFEST}")
        )
        versions = [
            int(name[1:]) for name in dir_names if re.fullmatch(r"v[1-9][0-9]*", name)
        ]
        for version in sorted(versions, reverse=True):
            try:
                return self._files.read_json(f"{self._folder(version)}/{MANIFEST}")
            except json.JSONDecodeError:
                continue
        return None


def _list_artifacts(bundle: Bundle) -> list[str]:
    names = ("encoder", "bot", "latency", "forest")
    return [name for name in names if getattr(bundle, name) is not None]
