"""Spark execution helpers for checkpointing, caching, join hints and parallelism."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    inline,
    lit,
    octet_length,
    struct,
    zeroifnull,
)

from logsieve.schemas import quoted

BROADCAST_BYTE_LIMIT = 64 * 2**20

# Estimated size of a lookup row, excluding strings: a few numeric fields and a hash table entry.
ROW_BYTES = 80

_SHARED_DIR_LOCK = Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, accessible to all executors.

    ``spark.checkpoint.dir`` is required on a cluster. If it is unset in local mode, fall back to a
    temporary directory that is removed when the process exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SHARED_DIR_LOCK:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or _get_temp_dir())
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the context. Lost blocks are recomputed.

    The cache is populated eagerly so concurrent actions don't each compute the DataFrame.
    """
    frame.persist()
    try:
        frame.count()
        yield frame
    finally:
        frame.unpersist()


def with_join_hint(frame: DataFrame, most_bytes: int) -> DataFrame:
    """Hint a broadcast join, or sort-merge if the size bound ``most_bytes`` exceeds the limit."""
    return (
        broadcast(frame) if most_bytes <= BROADCAST_BYTE_LIMIT else frame.hint("merge")
    )


def estimate_total_bytes(frame: DataFrame) -> Column:
    """Return an aggregate that estimates a lookup table's size for :func:`with_join_hint`."""
    string_cols = (quoted(name) for name, dtype in frame.dtypes if dtype == "string")
    row_bytes = sum(
        (zeroifnull(octet_length(col)) for col in string_cols), lit(ROW_BYTES)
    )
    return zeroifnull(F.sum(row_bytes))


def measured(lookup_df: DataFrame) -> DataFrame:
    """Apply :func:`with_join_hint` by estimated size. ``lookup_df`` should be cheap to scan."""
    return with_join_hint(
        lookup_df, lookup_df.agg(estimate_total_bytes(lookup_df)).first()[0]
    )


def materialize_lookup(frame: DataFrame) -> DataFrame:
    """Checkpoint a lookup table for reuse across joins and add a size-based join hint."""
    return measured(materialize(frame))


def ensure_parallelism(frame: DataFrame, id_column: str) -> DataFrame:
    """Repartition for expensive per-row work if the input would use at most half the cores."""
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    if 2 * frame.rdd.getNumPartitions() > parallelism:
        return frame
    return frame.repartition(parallelism, id_column)


def compute_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns without letting downstream filters re-evaluate them.

    Catalyst inlines projected expressions during predicate pushdown. It cannot inline through a
    generator, so the columns are wrapped in a single-row generator.
    """
    other_cols = (quoted(name) for name in frame.columns if name not in columns)
    return frame.withColumns(columns).select(
        *other_cols, inline(array(struct(*columns)))
    )


def add_optimizer_barrier(frame: DataFrame) -> DataFrame:
    """Block column pruning and predicate pushdown into ``frame`` without changing its rows.

    Consumers of an aggregate behind the barrier reuse one shuffle, since they cannot prune or
    filter it differently. Joining to it shuffles both sides, which AQE skew handling requires.
    """
    return frame.select(inline(array(struct("*"))))


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results once all finish."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _get_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="logsieve-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name
