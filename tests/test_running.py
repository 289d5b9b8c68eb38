import random

import numpy as np
import pytest
from pyspark.sql.functions import array, col, desc, exp, floor, get, lit, pmod, xxhash64

from logsieve.operators import running, ticks
from logsieve.operators.percentiles import summarize_with_percentiles
from logsieve.queries import monitoring
from tests.statements import REFERENCE_SQL
from tests.support import assert_matches_sql, frame, rows


@pytest.mark.parametrize("exclusive", [False, True])
def test_blockwise_running_aggregates_match_plain_window(spark, exclusive):
    rng = random.Random(2)
    values = [
        (rng.choice(["a", "b", None]), step, rng.choice([None, rng.randint(-99, 99)]))
        for step in range(400)
    ]
    df = frame(spark, {"group": "string", "step": "int", "value": "int"}, values)

    def compute_aggregates(block):
        aggregates = {"sums": {"sum": "value"}, "maxima": {"peak": "value"}}
        return running.with_running_aggregates(
            df,
            by=["group"],
            order=["step"],
            block=block,
            exclusive=exclusive,
            **aggregates,
        )

    assert rows(compute_aggregates(floor(col("step") / 7))) == rows(
        compute_aggregates(None)
    )


def test_row_numbers_are_contiguous_across_range_partitions(spark, monkeypatch):
    monkeypatch.setattr(running, "SINGLE_TASK_ROWS", 10)
    df = spark.range(60_000).withColumn("parity", col("id") % 2)
    numbered_df = running.with_range_partitioned_sums(
        df, by=["parity"], order=[desc("id")], preceding={"position": lit(1)}
    )
    assert numbered_df.where("position = (59999 - id) div 2").count() == 60_000


def test_percentiles_are_exact_for_large_groups_across_partitions(spark):
    hashed_id = pmod(xxhash64("id"), 10**9)
    distributions = array(
        1 + hashed_id / 1e15, exp(hashed_id / 1e8), hashed_id % 3 - 1.0, col("id") * 1.0
    )
    distribution_index = (col("id") % 4).cast("int")
    df = spark.range(1_000_003, numPartitions=37).select(
        distribution_index.alias("shape"),
        get(distributions, distribution_index).alias("value"),
    )
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    expected = []
    for group_key, values in df.toArrow().to_pandas().groupby("shape").value:
        ranks = [
            -(-len(values) * percentile // 100) - 1
            for percentile in percentiles.values()
        ]
        expected.append((group_key, *np.sort(values)[ranks]))
    assert (
        rows(summarize_with_percentiles(df, ["shape"], "value", percentiles))
        == expected
    )


@pytest.mark.parametrize("query", [monitoring.recent_files, monitoring.batch_latency])
def test_query_matches_sql_when_ticks_exceed_task_and_broadcast_limits(
    spark, monkeypatch, awkward_dir, query
):
    monkeypatch.setattr(ticks, "SINGLE_TASK_ROWS", 0)
    monkeypatch.setattr("logsieve.execution.BROADCAST_BYTE_LIMIT", 0)
    assert_matches_sql(query(spark, awkward_dir), REFERENCE_SQL[query], awkward_dir)
