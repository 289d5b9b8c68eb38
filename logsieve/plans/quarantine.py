"""Quarantine records that violate the data contract, and replay them when it changes."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct, to_json

from logsieve.execution import cached, run_in_parallel, materialize
from logsieve.operators import lineage
from logsieve.operators.contract import (
    EVENT_CONTRACT,
    VALID,
    Contract,
    count_violations,
    is_rejected,
    with_violations,
)
from logsieve.operators.lineage import LineageDataset
from logsieve.operators.syslog import with_fields
from logsieve.schemas import RECORD_SCHEMA
from logsieve.sources.store import Store

JOB_NAME = "contract_validation"


def split_by_contract(
    records: DataFrame, store: Store, load: str, contract: Contract = EVENT_CONTRACT
) -> None:
    """Write valid records to the accepted table and quarantine the rest, keeping their raw text."""
    validated = with_violations(records, contract)
    valid = validated.filter(~is_rejected()).withColumn("first_reason", lit(VALID))
    raw_payload = to_json(struct(*records.columns), {"ignoreNullFields": "false"})
    rejects = validated.filter(is_rejected()).withColumn("payload", raw_payload)
    run_in_parallel(
        records.sparkSession,
        partial(store.accepted.append_missing, valid, ["record_id"]),
        partial(write_quarantine, rejects, store, load),
    )


def write_quarantine(rejects: DataFrame, store: Store, load: str) -> None:
    """Write a load's contract rejects, their violation counts and a lineage entry."""
    datasets = [
        LineageDataset("records", "input", RECORD_SCHEMA),
        LineageDataset(
            "quarantine", "output", store.quarantine.schema, row_count="rows"
        ),
    ]
    with cached(
        rejects.withColumn("first_reason", col("rejection_reason"))
    ) as quarantined:
        run = quarantined.agg(count("*").alias("rows"), lit(None).alias("batch_id"))
        run_in_parallel(
            rejects.sparkSession,
            partial(store.quarantine.replace_load, quarantined, load),
            partial(store.violations.replace_load, count_violations(quarantined), load),
        )
        store.lineage.replace(
            lineage.build_lineage_records(
                run, JOB_NAME, load, lineage.COMPLETE, datasets
            )
        )


def replay_quarantine(
    spark: SparkSession,
    store: Store,
    contract: Contract,
    on_change: Callable[[DataFrame], None] | None = None,
) -> None:
    """Revalidate quarantined records against a revised contract and release those that now pass.

    Valid records are appended to the accepted table, and all records whose result changed are
    passed to ``on_change``. The quarantine is updated last, so a partial failure loses no records
    and the next replay completes the move. Only changed partitions are rewritten.
    """
    table = store.quarantine
    quarantined = table.read(spark).withColumnRenamed(
        "rejection_reason", "stored_reason"
    )
    if missing_fields := [
        name for name in contract.fields if name not in quarantined.columns
    ]:
        quarantined = with_fields(quarantined, missing_fields)
    validated = materialize(with_violations(quarantined, contract))
    changed = validated.filter(col("rejection_reason") != col("stored_reason"))
    if changed.isEmpty():
        return
    store.accepted.append_missing(validated.filter(~is_rejected()), ["record_id"])
    if on_change:
        on_change(changed)
    changed_partitions = changed.select(*table.partitions).distinct()
    table.replace_keeping(
        validated.join(changed_partitions, list(table.partitions), "left_semi"),
        is_rejected(),
    )
