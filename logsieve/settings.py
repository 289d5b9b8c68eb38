"""Storage locations and job settings per environment, such as development or production."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from pathlib import Path
from pkgutil import resolve_name

from logsieve.functions.scores import ALERT_THRESHOLD, FOREST_MODE
from logsieve.operators.contract import EVENT_CONTRACT, Contract
from logsieve.operators.drift import Baseline, schema_to_baseline
from logsieve.operators.features import BATCH_INTERVAL
from logsieve.operators.quality import SCORED_SUITE, Suite, suite_from_definition
from logsieve.operators.retraining import RETRAIN_AFTER_ROWS
from logsieve.operators.slo import DEFAULT_TARGETS
from logsieve.operators.syslog import PROGRAM
from logsieve.schemas import RAW_EVENT_SCHEMA
from logsieve.sources.definitions import read_definition
from logsieve.sources.key_value import ConnectionFactory
from logsieve.sources.store import Store


@dataclass(frozen=True)
class Environment:
    """Settings shared by the ingestion, scoring and monitoring jobs."""

    name: str
    store: Store
    sample_rate: float = 1.0
    notify: bool = True
    program: str | None = PROGRAM
    anomaly_mode: str = FOREST_MODE
    alert_threshold: float = ALERT_THRESHOLD
    alert_sink: ConnectionFactory | None = None
    retrain_after_rows: int = RETRAIN_AFTER_ROWS
    batch_interval: timedelta = BATCH_INTERVAL
    monitor_interval: timedelta = timedelta(minutes=1)
    contract: Contract = EVENT_CONTRACT
    suite: Suite = SCORED_SUITE
    baseline: Baseline = field(
        default_factory=lambda: schema_to_baseline(RAW_EVENT_SCHEMA)
    )
    slo_targets: Mapping[str, float] = field(default_factory=DEFAULT_TARGETS.copy)
    spark: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str | Path, name: str) -> "Environment":
        """Load section ``name`` of a settings file. Rule file paths are relative to that file."""
        sections = read_definition(path)
        if name not in sections:
            raise ValueError(
                f"{path} has no environment {name!r}; it has {sorted(sections)}"
            )

        def read_rule_file(file_name: str) -> dict:
            return read_definition(Path(path).parent / file_name)

        parsers = {
            "store": lambda kwargs: Store(**kwargs),
            "batch_interval": lambda kwargs: timedelta(**kwargs),
            "monitor_interval": lambda kwargs: timedelta(**kwargs),
            "contract": lambda file_name: Contract.from_definition(
                read_rule_file(file_name)
            ),
            "suite": lambda file_name: suite_from_definition(read_rule_file(file_name)),
            "baseline": read_rule_file,
            "alert_sink": resolve_name,
        }
        values = {
            key: parsers[key](value) if key in parsers else value
            for key, value in sections[name].items()
        }
        return cls(name, **values)
