"""Sink for key-value stores that have no Spark connector."""

from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import DataFrame, Row

PutItem = Callable[[dict[str, Any]], Any]
ConnectionFactory = Callable[[], AbstractContextManager[PutItem]]


def put_items(df: DataFrame, connection_factory: ConnectionFactory) -> None:
    """Write each row as a dictionary from the executors, using one connection per partition.

    A retried task writes its rows again, so they need a deterministic key, such as ``alert_id``.
    """

    def put_partition(partition: Iterable[Row]) -> None:
        with connection_factory() as put_item:
            for row in partition:
                put_item(row.asDict(recursive=True))

    df.foreachPartition(put_partition)
