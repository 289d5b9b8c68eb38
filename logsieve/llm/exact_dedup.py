"""Exact deduplication using an extendible hash index on shared storage.

See Fagin et al., "Extendible Hashing" (TODS 1979). The leading bits of a text's hash key select a
directory slot, which points to a bucket. Each bucket covers one key range, is stored in one folder
and is processed by one task. A bucket that overflows is split in two, and the directory doubles if
the split needs another key bit. Texts that share a key are compared byte for byte and chained if
they differ, so a hash collision never merges distinct texts. Only built-in Spark expressions are
used.

A bucket id is a 1 bit followed by the bucket's key prefix: bucket 1 covers all keys and splits into
buckets 2 and 3.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from logsieve.execution import add_optimizer_barrier, materialize, new_work_dir
from logsieve.llm.texts import long_array, text_or_empty
from logsieve.llm.workspace import Workspace
from logsieve.schemas import quoted

KEY_BITS = 62
BUCKET_BYTES = 32 * 2**20

# Caps the directory size. Beyond 128 TiB of distinct text, buckets grow instead of splitting.
MAX_DEPTH = 22

# Per-entry overhead in bytes, excluding the text.
ENTRY_BYTES = 100


@dataclass(frozen=True)
class Directory:
    """Mapping from each ``depth``-bit key prefix to its bucket."""

    slots: tuple[int, ...] = (1,)

    @property
    def depth(self) -> int:
        """The global depth: the number of leading key bits used to select a slot."""
        return len(self.slots).bit_length() - 1

    def split(self, oversized_buckets: Collection[int]) -> "Directory":
        """Return a new directory with each oversized bucket split in two."""
        if max(oversized_buckets) >= len(self.slots):
            doubled_slots = tuple(bucket for bucket in self.slots for _ in range(2))
            return Directory(doubled_slots).split(oversized_buckets)
        return Directory(
            tuple(
                (
                    prefix >> (self.depth - bucket.bit_length())
                    if bucket in oversized_buckets
                    else bucket
                )
                for prefix, bucket in enumerate(self.slots, start=len(self.slots))
            )
        )

    def look_up(self, bucket_values: Mapping[int, int] | None = None) -> Column:
        """Return the bucket id for the ``key`` column.

        If ``bucket_values`` is given, return the bucket's mapped value instead, or null if missing.
        """
        values = (
            self.slots if bucket_values is None else map(bucket_values.get, self.slots)
        )
        return get(
            long_array(values), shiftright("key", KEY_BITS - self.depth).cast("int")
        )


class HashIndex:
    """Index of distinct texts across all inserted batches, with the row retained for each.

    All batches must have the same columns, and concurrent writers are not supported. Lowering
    ``key_bits`` only lengthens collision chains; an existing index keeps its stored ``key_bits``.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = KEY_BITS,
    ) -> None:
        self._space = Workspace(spark, index_dir)
        self._bucket_bytes = bucket_bytes
        defaults = {
            "key_bits": key_bits,
            "slots": [1],
            "tables": {},
            "schema": None,
            "batches": [],
        }
        self._manifest = defaults | (self._space.read_manifest() or {})

    @property
    def directory(self) -> Directory:
        """The most recently committed directory."""
        return Directory(tuple(self._manifest["slots"]))

    def insert(self, documents: DataFrame, batch_id: str | None = None) -> "HashIndex":
        """Insert a batch, rewriting only the buckets that receive rows or are split.

        Passing a ``batch_id`` makes the insert idempotent, so a rerun does not double-count rows.
        """
        committed_batches = self._manifest["batches"]
        if batch_id in committed_batches:
            return self
        pending_entries = self._as_entries(documents)
        directory, bucket_stats = self._grow(pending_entries)
        existing_buckets = set(self.directory.slots)
        unchanged_buckets = {
            stats.bucket for stats in bucket_stats if not stats.arriving
        } & existing_buckets
        changed_buckets = sorted(
            {stats.bucket for stats in bucket_stats} - unchanged_buckets
        )

        skewed_buckets = {
            stats.bucket: 1
            for stats in bucket_stats
            if stats.arriving > 2 * self._bucket_bytes
        }
        if skewed_buckets:
            is_skewed = directory.look_up(skewed_buckets).isNotNull()
            pending_entries = pending_entries.filter(~is_skewed).unionByName(
                _merge_duplicate_entries(pending_entries.filter(is_skewed))
            )
        if self._manifest["tables"]:
            pending_entries = pending_entries.unionByName(
                self.entries(unchanged_buckets).select(pending_entries.columns)
            )

        entries = _build_bucket_chains(pending_entries, directory, changed_buckets)
        tables = {
            name: sorted(unchanged_buckets.intersection(buckets))
            for name, buckets in self._manifest["tables"].items()
        }
        tables[self._space.save(entries, "buckets", "bucket")] = changed_buckets
        manifest = self._manifest | {
            "slots": directory.slots,
            "tables": {name: buckets for name, buckets in tables.items() if buckets},
            "schema": entries.schema.jsonValue(),
            "batches": (
                committed_batches
                if batch_id is None
                else [*committed_batches, batch_id]
            ),
        }
        self._space.commit(manifest)
        self._space.discard(*tables.keys() - manifest["tables"].keys())
        self._manifest = manifest
        return self

    def entries(self, skipped_buckets: Collection[int] = ()) -> DataFrame:
        """Return one row per distinct text.

        Columns include ``bucket``, ``key``, ``link`` (position in the collision chain) and
        ``copies`` (number of occurrences).
        """
        if self._manifest["schema"] is None:
            raise ValueError("the index has no columns until a first batch is inserted")
        schema = StructType.fromJson(self._manifest["schema"])
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        dfs = [self._space.spark.range(0).select(*null_columns)]
        for name, buckets in self._manifest["tables"].items():
            if bucket_ids_sql := ",".join(
                str(bucket) for bucket in buckets if bucket not in skipped_buckets
            ):
                dfs.append(
                    self._space.load(name, schema=schema).filter(
                        f"bucket IN ({bucket_ids_sql})"
                    )
                )
        return reduce(DataFrame.unionByName, dfs)

    def survivors(self) -> DataFrame:
        """Return the row with the largest ``doc_id`` for each text, preserving all columns."""
        row = col("keeper").withField("text", concat("keeper.text", "text"))
        return self.entries().select(row.alias("row")).select("row.*")

    def _as_entries(self, documents: DataFrame) -> DataFrame:
        key_bits = self._manifest["key_bits"]
        key = shiftrightunsigned(xxhash64(text_or_empty()), 64 - key_bits)
        # The nested row records only whether its text is null, to avoid storing the text twice.
        text_placeholder = when(col("text").isNotNull(), "").alias("text")
        row_columns = (
            text_placeholder if name == "text" else quoted(name)
            for name in documents.columns
        )
        return documents.select(
            shiftleft(key, KEY_BITS - key_bits).alias("key"),
            text_or_empty().alias("text"),
            struct(*row_columns).alias("keeper"),
            lit(1).cast("long").alias("copies"),
        )

    def _grow(self, new_entries: DataFrame) -> tuple[Directory, list[Row]]:
        """Split buckets until they fit, using sizes only. Return the directory and bucket stats."""
        sizes = new_entries.select(
            "key", octet_length("text").alias("n_bytes"), "copies"
        )
        if self._manifest["tables"]:
            sizes = sizes.union(self.entries().select("key", "n_bytes", lit(0)))
        entry_size = col("n_bytes").cast("long") + ENTRY_BYTES
        # Splitting cannot shrink a single large text, so count each as at most a quarter bucket.
        key_sizes = materialize(
            sizes.groupBy("key").agg(
                least(F.max(entry_size), lit(self._bucket_bytes // 4)).alias("stored"),
                F.sum(entry_size * col("copies")).alias("arriving"),
            )
        )
        directory = self.directory
        min_unsplittable_id = 2 ** min(MAX_DEPTH, self._manifest["key_bits"])
        while True:
            totals = (F.sum(name).alias(name) for name in ("stored", "arriving"))
            bucket_stats = (
                key_sizes.groupBy(directory.look_up().alias("bucket"))
                .agg(*totals)
                .collect()
            )
            oversized_buckets = {
                stats.bucket
                for stats in bucket_stats
                if stats.stored > self._bucket_bytes
            }
            if not (
                oversized_buckets := {
                    bucket
                    for bucket in oversized_buckets
                    if bucket < min_unsplittable_id
                }
            ):
                return directory, bucket_stats
            directory = directory.split(oversized_buckets)


def drop_exact_duplicates(documents: DataFrame, **index_options: int) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest ``doc_id`` and all its columns.

    Null text is treated as an empty string. Null ids rank lowest, and exactly one row is kept on a
    tie. An empty input produces an empty result.
    """
    return _build_index(documents, **index_options).survivors()


def mark_exact_duplicates(documents: DataFrame, **index_options: int) -> DataFrame:
    """Flag whether :func:`drop_exact_duplicates` keeps each row, including repeated rows.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``; other columns
    are ignored. The index has already compared texts byte for byte, so the digest serves only as
    the join key between a row and its entry.
    """
    entries = _build_index(
        documents.select("doc_id", "text"), **index_options
    ).entries()
    rank = struct("doc_id", monotonically_increasing_id().alias("row"))
    ranked_rows = materialize(
        documents.select(
            sha2(text_or_empty(), 256).alias("text_sha256"), rank.alias("rank")
        )
    )
    max_ranks = ranked_rows.groupBy("text_sha256").agg(F.max("rank").alias("winner"))
    groups = entries.select(
        "text_sha256",
        col("keeper.doc_id").alias("keep_id"),
        col("copies").alias("group_size"),
    ).join(max_ranks, "text_sha256")
    return ranked_rows.join(add_optimizer_barrier(groups), "text_sha256").select(
        "rank.doc_id",
        "keep_id",
        "group_size",
        (col("rank.row") == col("winner.row")).alias("kept"),
        "text_sha256",
    )


def _build_index(documents: DataFrame, **options: int) -> HashIndex:
    spark = documents.sparkSession
    return HashIndex(spark, new_work_dir(spark, "hash-index"), **options).insert(
        documents
    )


def _merge_duplicate_entries(entries: DataFrame, *group_columns: str) -> DataFrame:
    """Merge entries with identical text, using map-side partial aggregation before any shuffle."""
    return entries.groupBy(*group_columns, "key", "text").agg(
        max_by("keeper", struct("keeper.doc_id")).alias("keeper"),
        F.sum("copies").alias("copies"),
    )


def _build_bucket_chains(
    entries: DataFrame, directory: Directory, buckets: list[int]
) -> DataFrame:
    """Repartition to one task per bucket, then merge duplicates and chain hash collisions."""
    partition_id = directory.look_up({bucket: i for i, bucket in enumerate(buckets)})
    bucketed = entries.withColumns(
        {"bucket": directory.look_up(), "owner": partition_id.cast("int")}
    )
    merged = _merge_duplicate_entries(
        bucketed.repartitionById(max(len(buckets), 1), "owner"), "owner", "bucket"
    )
    chain_window = Window.partitionBy("owner", "bucket", "key").orderBy("text")
    return merged.select(
        "key",
        (row_number().over(chain_window) - 1).alias("link"),
        "text",
        sha2("text", 256).alias("text_sha256"),
        octet_length("text").alias("n_bytes"),
        "keeper",
        "copies",
        "bucket",
    )
