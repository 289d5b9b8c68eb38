"""Persistent deduplication keys shared across batch loads and streaming micro-batches."""

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    explode,
    get,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    unix_micros,
    zeroifnull,
)

from logsieve.execution import ROW_BYTES, with_join_hint, materialize
from logsieve.functions.clock import floor_divide, to_micros
from logsieve.operators.dedup import EVENT_KEY, DEDUP_TTL
from logsieve.sources.filesystem import FileSystem
from logsieve.sources.table import get_base_load

_DEDUP_KEY_SCHEMA = "key array<string>, kept_id bigint, at bigint"


class DedupKeyStore:
    """Stores deduplication keys per load, with an index of each load's arrival time range.

    A load reads keys only from loads within ``ttl`` of its own time range. Keys written with
    ``expiring`` are evicted from the index once a later expiring load is ``ttl`` ahead of them, and
    their directory is deleted if this instance created it. Other keys are retained so that any
    batch load can be rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        expiring: bool = False,
        ttl: timedelta = DEDUP_TTL,
    ) -> None:
        self._files = FileSystem(spark, folder)
        self._folder = folder
        self._expiring = expiring
        self._ttl = to_micros(ttl)
        self._made: set[str] = set()

    def recall(
        self, records: DataFrame, load: str, source: DataFrame | None = None
    ) -> DataFrame:
        """Add ``kept_id``, the ID of the record in another load that each row duplicates, or null.

        A row counts as a duplicate even if a slower collector delivers it with a slightly earlier
        timestamp. Pass ``source`` to compute the ``received_at`` range from a DataFrame that is
        cheaper to scan than ``records``.
        """
        received_micros = unix_micros("received_at")
        ttl = self._ttl
        other_loads = self._others(load)
        time_range = (records if source is None else source).agg(
            F.min(received_micros), F.max(received_micros)
        )
        min_ts, max_ts = time_range.first() if other_loads else (None, None)
        overlapping_paths = [
            f"{self._folder}/{entry['table']}"
            for entry in other_loads.values()
            if min_ts is not None
            and min_ts - ttl < entry["last"]
            and entry["first"] < max_ts + ttl
        ]
        if not overlapping_paths:
            return records.withColumn("kept_id", lit(None).cast("bigint"))

        # Entries for a key are at least one TTL apart, so each TTL-wide bucket gets at most three.
        stored_keys = records.sparkSession.read.schema(_DEDUP_KEY_SCHEMA).parquet(
            *overlapping_paths
        )
        bucket = floor_divide(col("at"), ttl)
        candidates = materialize(
            stored_keys.filter(col("at").between(min_ts - ttl, max_ts + ttl))
            .withColumn("_slot", explode(sequence(bucket - 1, bucket + 1)))
            .filter(col("_slot").between(min_ts // ttl, max_ts // ttl))
            .groupBy(col("key").alias("_key"), "_slot")
            .agg(sort_array(collect_list(struct("at", "kept_id"))).alias("_claims"))
        )
        # Spark estimates size from the unfiltered keys, so without a hint it would shuffle every
        # record to join against a few candidates.
        size_bytes = F.sum(2 * ROW_BYTES + octet_length(array_join("_key", "")))
        candidates = with_join_hint(
            candidates, candidates.agg(zeroifnull(size_bytes)).first()[0]
        )
        join_condition = (array(*EVENT_KEY) == col("_key")) & (
            floor_divide(received_micros, ttl) == col("_slot")
        )
        first_match = get(
            F.filter("_claims", lambda x: F.abs(x["at"] - received_micros) < ttl), 0
        )
        joined = records.join(candidates, join_condition, "left").withColumn(
            "kept_id", first_match["kept_id"]
        )
        return joined.drop("_key", "_slot", "_claims")

    def remember(self, records: DataFrame, id_column: str, load: str) -> None:
        """Register the keys of ``records`` for ``load``, replacing its previous keys."""
        table_name = uuid.uuid4().hex
        keys = records.select(array(*EVENT_KEY), id_column, unix_micros("received_at"))
        keys.toDF("key", "kept_id", "at").write.parquet(f"{self._folder}/{table_name}")
        self._made.add(table_name)

        stored_keys = records.sparkSession.read.schema(_DEDUP_KEY_SCHEMA).parquet(
            f"{self._folder}/{table_name}"
        )
        min_ts, max_ts = stored_keys.agg(F.min("at"), F.max("at")).first()
        index = self._others(load)
        if min_ts is not None:
            index[load] = {
                "table": table_name,
                "first": min_ts,
                "last": max_ts,
                "expiring": self._expiring,
            }
        self._files.write_json(f"{self._folder}/index.json", index)
        for orphaned_table in self._made - {entry["table"] for entry in index.values()}:
            self._files.remove_own_folder(f"{self._folder}/{orphaned_table}")
            self._made.remove(orphaned_table)

    def _others(self, load: str) -> dict[str, dict]:
        """Return unexpired index entries, excluding ``load`` and its supplements.

        Excluding them means a rerun of ``load`` sees the same entries.
        """
        index = self._files.read_json(f"{self._folder}/index.json") or {}
        other_loads = {
            name: index[name]
            for name in index
            if load not in (name, get_base_load(name))
        }
        end_times = [
            entry["last"] for entry in other_loads.values() if entry["expiring"]
        ]
        return {
            name: entry
            for name, entry in other_loads.items()
            if not entry["expiring"] or entry["last"] > end_times[-1] - self._ttl
        }
