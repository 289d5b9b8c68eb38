"""Uniformly shuffle rows into shards of exact sizes, using a single exchange of the rows.

See Gustedt, "Randomized Permutations in a Coarse Grained Parallel Environment" (SPAA 2003). In a
uniform permutation, the row counts sent from each source partition to each target partition follow
a hypergeometric distribution. This communication matrix is sampled first. Each source then permutes
its rows and routes them according to its row of the matrix, and each target permutes the rows it
receives. Everything, including the sampling, uses built-in expressions.

Shards are split into partitions about as large as the input's, so no task sorts an entire shard.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from logsieve.execution import materialize_lookup, materialize
from logsieve.llm.texts import ROW_BITS, long_array, integer_divide

# Range join bin size: a row is only compared to matrix entries overlapping its 2**10-rank stripe.
STRIPE_BITS = 10


def shard(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous ``slot``; shard sizes differ by at most one row.

    Assignment ignores column values, so nulls and duplicate rows are treated like any others. Empty
    input yields no rows. Input columns named ``shard`` or ``slot`` are replaced. The result is
    deterministic for the same seed and input partitions.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    permuted = materialize(_permute_within_partitions(df, seed))
    counts = dict(permuted.groupBy("source").count().collect())
    source_sizes = [
        counts.get(source, 0) for source in range(max(counts, default=0) + 1)
    ]
    partitions_per_shard = max(-(-len(counts) // n_shards), 1)
    sizes_by_shard = [
        _split_evenly(size, partitions_per_shard)
        for size in _split_evenly(sum(source_sizes), n_shards)
    ]
    target_sizes = [size for sizes in sizes_by_shard for size in sizes]
    slot_offsets = [
        slot for sizes in sizes_by_shard for slot in accumulate(sizes[:-1], initial=0)
    ]

    stripes = sequence(*(shiftright(bound, STRIPE_BITS) for bound in ("first", "last")))
    matrix = sample_communication_matrix(
        df.sparkSession, source_sizes, target_sizes, seed
    )
    routed = (
        permuted.withColumn("stripe", shiftright("rank", STRIPE_BITS))
        .join(
            materialize_lookup(matrix.withColumn("stripe", explode(stripes))),
            ["source", "stripe"],
        )
        .filter(col("rank").between(col("first"), col("last")))
        .select(
            "row",
            "target",
            xxhash64(lit(f"{seed}/again"), "source", "rank").alias("lot"),
        )
    )
    local_index = row_number().over(Window.partitionBy("target").orderBy("lot")) - 1
    passthrough_cols = (
        name for name in df.columns if name.lower() not in ("shard", "slot")
    )
    return routed.repartitionById(len(target_sizes), "target").select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        integer_divide(col("target"), partitions_per_shard).cast("int").alias("shard"),
        (get(long_array(slot_offsets), "target") + local_index).alias("slot"),
    )


def sample_communication_matrix(
    spark: SparkSession, source_sizes: list[int], target_sizes: list[int], seed: int
) -> DataFrame:
    """Sample the row routing: each ``source`` sends ranks ``first`` through ``last`` to ``target``.

    Sizes are row counts per partition. All sources start in one group, and each step bisects every
    group and samples how much of its target quotas goes to the first half. There is at most one
    entry per block of the subsequent shuffle, and the entries are not collected to the driver.
    """
    source_steps, target_steps = (
        (len(sizes) - 1).bit_length() for sizes in (source_sizes, target_sizes)
    )
    source_offsets = long_array(_padded_offsets(source_sizes, source_steps))
    groups = spark.range(1, numPartitions=1).select(
        lit(0).alias("source"),
        long_array(_padded_offsets(target_sizes, target_steps)).alias("quotas"),
    )
    source = col("source")
    left_quotas = _sample_multivariate_hypergeometric(
        col("quotas"), col("draws"), target_steps, col("salt")
    )
    right_quotas = zip_with("quotas", "taken", lambda total, left: total - left)
    for step in range(1, source_steps + 1):
        half = 2 ** (source_steps - step)
        halves = array(
            struct(source, col("taken").alias("quotas")),
            struct((source + half).alias("source"), right_quotas.alias("quotas")),
        )
        sampling_cols = {
            "draws": get(source_offsets, source + half) - get(source_offsets, source),
            "salt": xxhash64(lit(f"{seed}/{step}"), source),
        }
        groups = (
            groups.withColumns(sampling_cols)
            .withColumn("taken", left_quotas)
            .select(inline(halves))
        )
        groups = groups.filter(source < len(source_sizes))
        if step % 2 == 0:
            groups = groups.repartition(2**step, "source")
    rank_ranges = transform(
        F.slice("quotas", 2, len(target_sizes)),
        lambda end, index: struct(
            index.alias("target"),
            get("quotas", index).alias("first"),
            (end - 1).alias("last"),
        ),
    )
    return groups.select(source, inline(rank_ranges)).filter(
        col("first") <= col("last")
    )


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, salt: Column
) -> Column:
    """Sample the success count in ``draws`` without replacement, deterministically for ``salt``.

    Uses single-pass weighted reservoir sampling over the possible outcomes. Outcomes beyond ten
    standard deviations are skipped because their total probability is below double precision.
    """

    def sample(params: Column) -> Column:
        population, successes, draws, salt = (params[index] for index in range(4))
        mean = draws * (successes / greatest(population, lit(1)))
        max_deviation = 10 * sqrt(mean) + 30
        min_outcome = greatest(
            lit(0), draws + successes - population, floor(mean - max_deviation)
        )
        max_outcome = least(successes, draws, ceil(mean + max_deviation))

        def update_reservoir(state: Column, outcome: Column) -> Column:
            uniform = shiftrightunsigned(xxhash64(salt, outcome), 11) / 2**53
            selected = when(uniform < state["share"], outcome).otherwise(state["pick"])
            ratio = (successes - outcome) / (outcome + 1) * (draws - outcome)
            next_odds = (
                state["share"] * ratio / (population - successes - draws + outcome + 1)
            )
            return struct(
                (1 - 1 / (1 + next_odds)).alias("share"), selected.alias("pick")
            )

        initial = struct(lit(1.0).alias("share"), min_outcome.alias("pick"))
        return aggregate(sequence(min_outcome, max_outcome), initial, update_reservoir)[
            "pick"
        ]

    # Bind the parameters through a lambda so they are evaluated once, not once per outcome.
    sampled = transform(array(array(population, successes, draws, salt)), sample)[0]
    return when(draws > 0, sampled).otherwise(0)


def _sample_multivariate_hypergeometric(
    quotas: Column, draws: Column, steps: int, salt: Column
) -> Column:
    """Draw a multivariate hypergeometric sample. Quotas and result are cumulative over the targets.

    The result's endpoints are known, and each step samples the midpoints between known values.
    """

    def refine(totals: Column, stride: Column) -> Column:
        def sample_point(index: Column) -> Column:
            low, middle, high = (
                get(quotas, (index + shift) * stride) for shift in (-1, 0, 1)
            )
            left, right = (
                get(totals, shiftright(index, 1) + shift) for shift in (0, 1)
            )
            point_salt = xxhash64(salt, index * stride)
            increment = sample_hypergeometric(
                high - low, middle - low, right - left, point_salt
            )
            return when(index % 2 == 0, left).otherwise(left + increment)

        return transform(sequence(lit(0), 2 * F.size(totals) - 2), sample_point)

    strides = long_array(2**step for step in reversed(range(steps))).cast("array<int>")
    return aggregate(strides, array(lit(0), draws).cast("array<bigint>"), refine)


def _permute_within_partitions(df: DataFrame, seed: int) -> DataFrame:
    row_id = monotonically_increasing_id()
    with_sort_key = df.select(
        struct("*").alias("row"), xxhash64(lit(seed), row_id).alias("lot")
    )
    return with_sort_key.sortWithinPartitions("lot").select(
        "row",
        spark_partition_id().alias("source"),
        (row_id % 2**ROW_BITS).alias("rank"),
    )


def _split_evenly(total: int, n_parts: int) -> list[int]:
    return [total // n_parts + (part < total % n_parts) for part in range(n_parts)]


def _padded_offsets(sizes: list[int], steps: int) -> list[int]:
    """Zero-pad ``sizes`` to length ``2**steps`` and return its prefix sums, starting at 0."""
    return list(accumulate(sizes + [0] * (2**steps - len(sizes)), initial=0))
