import random
from bisect import bisect_left, bisect_right
from itertools import pairwise

from logsieve.operators.components import find_connected_components
from logsieve.queries import traffic, traffic_sql
from tests.support import data_dir, frame, rows, run_sql


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    edges = [*pairwise(range(300)), *pairwise(rng.sample(range(1000, 1500), 500))]
    edges += [(2999, leaf) for leaf in range(2000, 2400)] + [
        (5, 5),
        (9999, 9999),
        (1, 0),
    ]
    edges += [
        (rng.randrange(3000, 4000), rng.randrange(3000, 4000)) for _ in range(600)
    ]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(ids)) for node, ids in components.items() if node != min(ids)
    )
    assert (
        rows(find_connected_components(frame(spark, {"a": "int", "b": "int"}, edges)))
        == expected
    )


def test_approx_distinct_counts_are_within_five_percent(spark, awkward_dir):
    statement = traffic_sql.EXACT_DISTINCT_CLIENTS
    for input_dir in (data_dir("sf0.1"), awkward_dir):
        estimates = rows(traffic.approx_distinct_clients(spark, input_dir))
        for estimated, exact in zip(
            estimates, rows(run_sql(statement, input_dir)), strict=True
        ):
            assert estimated[:3] == exact[:3]
            assert all(abs(a - b) <= 0.05 * b for a, b in zip(estimated[3:], exact[3:]))


def test_approx_latency_percentiles_are_observed_values_within_rank_tolerance(
    spark, awkward_dir
):
    statement = traffic_sql.SORTED_LATENCIES
    for input_dir in (data_dir("sf0.1"), awkward_dir):
        estimates = rows(traffic.approx_latency_percentiles(spark, input_dir))
        for estimated, (*key, values) in zip(
            estimates, rows(run_sql(statement, input_dir)), strict=True
        ):
            size = len(values)
            tolerance = 1 + 0.002 * len(values)
            assert estimated[:3] == (*key, size)
            for quantile, value in zip((0.5, 0.95, 0.99), estimated[3:]):
                min_rank = bisect_left(values, value) + 1
                max_rank = bisect_right(values, value)
                assert min_rank <= max_rank
                assert min_rank - tolerance <= quantile * size <= max_rank + tolerance
