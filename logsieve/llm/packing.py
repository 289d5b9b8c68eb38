"""Pack items into as few sequences as possible with a grouping genetic algorithm.

See Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (1996). Each gene is a whole
bin. Crossover copies well-filled bins from one parent and removes the other parent's bins that
contain the same items. Displaced items are then reinserted using best fit.

Items are hash-partitioned into shards of bounded size (the ``district`` column). Each shard is
optimized with an island model: several populations evolve in separate tasks, and between epochs a
shuffle migrates each island's best packing to the next island. Every island is seeded with best-fit
decreasing, so the result is never worse than that baseline.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from logsieve.execution import materialize, new_work_dir
from logsieve.llm.workspace import Workspace

_UNPLACED = -1
_BIN_BITS = 32
_INDIVIDUAL_SCHEMA = (
    "district long, island int, rank int, sizes array<int>, bins array<int>, n_bins long, "
    "fill long"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Search parameters for the genetic algorithm. Sharding may waste up to one bin per shard."""

    district_pieces: int = 16_384
    islands: int = 3
    epochs: int = 3
    population: int = 6
    children_per_epoch: int = 60
    seed: int = 0


class Island:
    """A population of packings of the same ``sizes``, best first. Each maps items to bin ids."""

    def __init__(
        self, sizes: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self.sizes = sizes.astype(np.int64)
        self.capacity = capacity
        self.chance = rng
        self.packings: list[np.ndarray] = []

    def found(self, population_size: int) -> None:
        """Initialize with best-fit decreasing, then best fit on increasingly noisy orderings."""
        empty_packing = np.full(len(self.sizes), _UNPLACED)
        self.packings = [
            self.best_fit(empty_packing, blur=index / population_size)
            for index in range(population_size)
        ]

    def evolve(self, n_children: int, population_size: int) -> None:
        """Run steady-state evolution, stopping early if the bin count reaches its lower bound."""
        min_bins = max(
            -(-self.sizes.sum() // self.capacity),
            (2 * self.sizes > self.capacity).sum(),
        )
        by_cost = {self.cost(packing): packing for packing in self.packings}
        for _ in range(n_children):
            ranking = sorted(by_cost)[:population_size]
            if ranking[0][0] <= min_bins:
                break
            by_cost = {cost: by_cost[cost] for cost in ranking}
            sampled_ranks = self.chance.integers(len(ranking), size=3)
            receiver = by_cost[ranking[sampled_ranks[:2].min()]]
            donor = by_cost[ranking[sampled_ranks[2]]]
            child = self.best_fit(
                self.mutate(self.cross(receiver, donor)), self.chance.random()
            )
            by_cost[self.cost(child)] = child
        self.packings = [by_cost[cost] for cost in sorted(by_cost)[:population_size]]

    def loads(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item size in each bin."""
        return np.bincount(packing - _UNPLACED, self.sizes)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Rank by fewest bins, then most uneven loads, as nearly empty bins are easier to drop."""
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins and empty the receiver's bins that held the same items."""
        loads = self.loads(donor)
        well_filled = np.flatnonzero(loads >= np.median(loads))
        injected = np.isin(donor, self._some(well_filled))
        child = np.where(np.isin(receiver, receiver[injected]), _UNPLACED, receiver)
        child[injected] = donor[injected] + receiver.max() + 1
        return child

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty a random subset of the bins whose load is at or below average."""
        loads = self.loads(packing)
        underfilled = np.flatnonzero(
            (loads > 0) & (loads <= loads.sum() / max((loads > 0).sum(), 1))
        )
        return np.where(np.isin(packing, self._some(underfilled)), _UNPLACED, packing)

    def best_fit(self, packing: np.ndarray, blur: float) -> np.ndarray:
        """Assign each unplaced item, roughly largest first, to the fullest bin that has room."""
        packing, loads = packing.copy(), self.loads(packing)
        unplaced = np.flatnonzero(packing == _UNPLACED)
        noisy_sizes = self.sizes[unplaced] * (
            1 + blur * self.chance.random(len(unplaced))
        )
        unplaced = unplaced[np.argsort(-noisy_sizes, kind="stable")]

        # Encode each bin's free capacity and id in one integer so that keys sort by free capacity.
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        bin_keys = np.sort(
            (self.capacity - loads[open_bins]) << _BIN_BITS | open_bins
        ).tolist()
        new_bin_key = self.capacity << _BIN_BITS | len(loads)
        assigned_keys = []
        for shifted_size in (self.sizes[unplaced] << _BIN_BITS).tolist():
            if (best_index := bisect_left(bin_keys, shifted_size)) < len(bin_keys):
                bin_key = bin_keys.pop(best_index) - shifted_size
            else:
                bin_key = new_bin_key - shifted_size
                new_bin_key = new_bin_key + 1
            assigned_keys.append(bin_key)
            if bin_key >> _BIN_BITS:
                insort(bin_keys, bin_key)
        packing[unplaced] = np.array(assigned_keys, np.int64) % 2**_BIN_BITS
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _some(self, bins: np.ndarray) -> np.ndarray:
        return self.chance.permutation(bins)[: 2 ** self.chance.integers(7)]


def pack(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Existing columns with those two names are replaced, and all others are preserved. Duplicate rows
    are placed separately, a null length counts as 0, and empty input returns no rows. Raises
    ``ValueError`` if a length is negative or exceeds ``capacity``.
    """
    spark = pieces.sparkSession
    indexed = pieces.select(
        monotonically_increasing_id().alias("item"),
        zeroifnull("length").cast("long").alias("size"),
        struct("*").alias("row"),
    )
    items = Workspace(spark, new_work_dir(spark, "packing")).table(indexed, "pieces")
    is_invalid = ~col("size").between(0, capacity)
    n_items, n_invalid = items.agg(count("*"), count_if(is_invalid)).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} lengths are not between 0 and {capacity}")

    placements = _compute_placements(
        items.select("item", "size"), n_items, capacity, config
    )
    passthrough_cols = (
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    )
    return items.join(placements, "item").select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``token_ids`` of each sequence and list each document's start offset."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
            "token_ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _compute_placements(
    items: DataFrame, n_items: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    n_shards = n_items // config.district_pieces + 1
    shard_id = pmod(xxhash64("item", lit(config.seed)), lit(n_shards))
    member = struct(col("size").cast("int").alias("size"), "item")
    members = sort_array(collect_list(member))
    shards = materialize(
        items.groupBy(shard_id.alias("district")).agg(members.alias("members"))
    )

    individuals = shards.select(
        "district",
        explode(sequence(lit(0), lit(config.islands - 1))).alias("island"),
        col("members.size").alias("sizes"),
    )
    for epoch in range(config.epochs):
        migrated = _migrate(individuals, config.islands) if epoch else individuals
        repartitioned = migrated.repartition(
            n_shards * config.islands, "district", "island"
        )
        individuals = _run_epoch(repartitioned, epoch, capacity, config)

    fittest = min_by("bins", struct("n_bins", -col("fill"), "island")).alias("bins")
    best_packings = (
        individuals.filter(col("rank") == 0).groupBy("district").agg(fittest)
    )
    placements = shards.join(best_packings, "district").select(
        "district", inline(arrays_zip("members", "bins"))
    )
    size = col("members.size")
    sequence_window = Window.partitionBy("district", "bins").orderBy(
        size.desc(), "members.item"
    )
    return placements.select(
        "members.item",
        (shiftleft("district", _BIN_BITS) + col("bins")).alias("sequence_id"),
        (F.sum(size).over(sequence_window) - size).alias("offset"),
    )


def _migrate(individuals: DataFrame, islands: int) -> DataFrame:
    """Copy each island's best packing to the next island in a ring topology."""
    source_island = col("island")
    target_islands = when(
        col("rank") == 0, array(source_island, (source_island + 1) % islands)
    )
    return individuals.withColumn(
        "island", explode(target_islands.otherwise(array(source_island)))
    )


def _run_epoch(
    individuals: DataFrame, epoch: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Evolve every island for one epoch. Results are deterministic across task retries."""

    def evolve_island(key: tuple[pa.Scalar, ...], population: pa.Table) -> pa.Table:
        shard_id, island_id = (part.as_py() for part in key)
        rng = np.random.default_rng([config.seed, shard_id, island_id, epoch])
        sizes = population["sizes"].drop_null()[0].values.to_numpy()
        island = Island(sizes, capacity, rng)
        if epoch:
            packings = (
                bins.values.to_numpy().astype(np.int64) for bins in population["bins"]
            )
            island.packings = sorted(packings, key=np.ndarray.tobytes)
        else:
            island.found(config.population)
        island.evolve(config.children_per_epoch, config.population)

        n_packings = len(island.packings)
        list_type = pa.list_(pa.int32())
        costs = np.array([island.cost(packing) for packing in island.packings])
        return pa.table(
            {
                "district": np.full(n_packings, shard_id, np.int64),
                "island": np.full(n_packings, island_id, np.int32),
                "rank": np.arange(n_packings, dtype=np.int32),
                "sizes": pa.array([sizes] + [None] * (n_packings - 1), list_type),
                "bins": pa.array(
                    [bins.astype(np.int32) for bins in island.packings], list_type
                ),
                "n_bins": costs[:, 0],
                "fill": -costs[:, 1],
            }
        )

    return individuals.groupBy("district", "island").applyInArrow(
        evolve_island, _INDIVIDUAL_SCHEMA
    )
