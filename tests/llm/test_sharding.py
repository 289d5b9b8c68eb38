import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from logsieve.llm import queries
from logsieve.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shard,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    read_rows,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, sort_rows, rows


def assert_balanced_and_contiguous(assignments: list[tuple], num_shards: int) -> None:
    sizes = [
        len(assignments) // num_shards + (i < len(assignments) % num_shards)
        for i in range(num_shards)
    ]
    assert assignments == [
        (i, slot) for i in range(num_shards) for slot in range(sizes[i])
    ]


def chi_square(observed: Counter, expected: dict) -> float:
    return sum(
        (observed[outcome] - mean) ** 2 / mean for outcome, mean in expected.items()
    )


def test_query_assigns_each_document_exactly_once(spark, corpus_dir):
    result = queries.shuffled_shards(spark, corpus_dir).toArrow()
    records = read_rows(corpus_dir, "documents", "doc_id", "text")
    texts = [(doc_id, (text or "").encode()) for doc_id, text in records]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert rows(
        result, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == sort_rows(expected)
    assert_balanced_and_contiguous(rows(result, "shard", "slot"), 24)


@pytest.mark.parametrize(
    "total, good, draws", [(20, 7, 12), (10, 8, 9), (4_000, 1_500, 2_000)]
)
def test_samples_follow_hypergeometric_distribution(spark, total, good, draws):
    params = (lit(value).cast("long") for value in (total, good, draws))
    observed = Counter(
        k
        for (k,) in rows(
            spark.range(4_000).select(sample_hypergeometric(*params, col("id")))
        )
    )
    weights = {
        k: math.comb(good, k) * math.comb(total - good, draws - k)
        for k in range(good + 1)
    }
    expected = {
        k: 4_000 * weight / math.comb(total, draws) for k, weight in weights.items()
    }
    valid_bins = {k: mean for k, mean in expected.items() if mean > 5}
    assert all(weights[k] for k in observed)
    assert chi_square(observed, valid_bins) < len(valid_bins) + 4 * math.sqrt(
        2 * len(valid_bins)
    )


def test_communication_matrix_preserves_marginal_totals(spark):
    source_sizes = [10**10, 0, 1, *range(100, 120)]
    target_sizes = [5, 0, 10**10 // 3, sum(source_sizes) - 5 - 10**10 // 3, 0]
    sent, received = Counter(), Counter()
    for source, target, first, last in rows(
        sample_communication_matrix(spark, source_sizes, target_sizes, seed=1)
    ):
        assert first == sent[source]
        sent[source] += last - first + 1
        received[target] += last - first + 1
    assert [sent[i] for i in range(len(source_sizes))] == source_sizes
    assert [received[i] for i in range(len(target_sizes))] == target_sizes


def test_output_position_is_independent_of_input_position(spark):
    sharded_rows = rows(
        shard(spark.range(12_000, numPartitions=7), 3), "id", "shard", "slot"
    )
    assert_balanced_and_contiguous(sorted(row[1:] for row in sharded_rows), 3)
    observed = Counter(
        (row_id // 600, (shard_id * 4_000 + slot) // 600)
        for row_id, shard_id, slot in sharded_rows
    )
    expected = {(source, target): 30 for source in range(20) for target in range(20)}
    assert abs(chi_square(observed, expected) - 361) < 4 * math.sqrt(2 * 361)


def test_sharding_is_deterministic_per_seed_and_shuffles_once(spark):
    df = spark.range(300, numPartitions=3)
    sharded_df = shard(df, 4, seed=1)
    assert rows(sharded_df) == rows(shard(df, 4, seed=1)) != rows(shard(df, 4, seed=2))
    assert get_executed_plan(sharded_df).count("+- Exchange ") == 1


def test_sharding_handles_conflicting_column_names(spark):
    df = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    sharded_df = shard(df.withColumn("slot", lit("old")), 5)
    assert rows(sharded_df.drop("shard", "slot")) == rows(df)
    assert_balanced_and_contiguous(rows(sharded_df, "shard", "slot"), 5)
