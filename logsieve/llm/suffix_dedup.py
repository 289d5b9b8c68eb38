"""Remove long duplicate substrings using a logarithmic number of suffix arrays.

See Bentley and Saxe, "Decomposable Searching Problems" (1980). Each new batch gets a sparse suffix
array (see :mod:`logsieve.llm.suffixes`): a table sorted by each suffix's leading bytes, its head.
It is merge-joined with the existing levels to find suffixes with the same head, then compacted with
levels of similar size. This keeps O(log n) levels and rewrites each suffix O(log n) times. Finally,
the matches are extended byte by byte to find the exact duplicate spans.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from logsieve.execution import add_optimizer_barrier, materialize
from logsieve.llm import arrays, suffixes
from logsieve.llm.texts import digest, distinct_texts, text_bytes
from logsieve.llm.workspace import Workspace, scratch

REPEAT_BYTES = 400

# Suffixes are stored and sorted by this many leading bytes.
HEAD_BYTES = 48

# Two levels are merged unless the older one is more than this many times larger.
LEVEL_RATIO = 1.5

# Target number of suffixes per task. A head with over twice as many is salted across several tasks.
TASK_SUFFIXES = 2**14

_CONTEXT_SCHEMA = (
    "text_id long, lot long, is_crowded boolean, anchor long, start long, around binary"
)


class SuffixIndex:
    """An incremental index of texts and their suffixes that tracks which suffixes share a head.

    Concurrent writers are not supported. An existing index keeps its ``length`` and ``head``.
    """

    def __init__(
        self, workspace: Workspace, length: int = REPEAT_BYTES, head: int = HEAD_BYTES
    ) -> None:
        if not 8 <= head < length:
            raise ValueError("head must be at least 8 and less than length")
        self._space = workspace
        defaults = {
            "texts": [],
            "matches": [],
            "levels": [],
            "batches": [],
            "next_text_id": 0,
        }
        self._manifest = (
            defaults
            | {"length": length, "head": head}
            | (workspace.read_manifest() or {})
        )

    @property
    def level_sizes(self) -> list[int]:
        """The number of suffixes in each level, oldest and largest first."""
        return [size for _, size in self._manifest["levels"]]

    def add(self, documents: DataFrame, batch_id: str | None = None) -> "SuffixIndex":
        """Index a batch and record matches within it and against all earlier batches.

        Idempotent when ``batch_id`` is given. Without it, rerunning a job would mark all of its
        texts as duplicates.
        """
        workspace, manifest = self._space, self._manifest
        length = manifest["length"]
        head = manifest["head"]
        batch_ids = manifest["batches"]
        if batch_id in batch_ids:
            return self

        def sample_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.slice_batches(batches):
                if suffix_batches := list(
                    suffixes.sample_suffixes(batch, length, head)
                ):
                    yield pa.concat_batches(suffix_batches)

        new_texts = distinct_texts(documents, manifest["next_text_id"]).drop("first_id")
        texts_table = workspace.save(new_texts, "texts")
        texts = workspace.load(texts_table, schema=new_texts.schema)
        sampled = texts.select("text_id", "text").mapInArrow(
            sample_partition, suffixes.SUFFIX_SCHEMA
        )
        staging_table = workspace.save(sampled, "new")
        levels = list(manifest["levels"])
        matches = self._merge_scan(staging_table, [name for name, _ in levels])

        tables_to_merge = [staging_table]
        size = self._suffixes(staging_table).count()
        while levels and levels[-1][1] <= LEVEL_RATIO * size:
            name, level_size = levels.pop()
            tables_to_merge = [*tables_to_merge, name]
            size = size + level_size
        merged_level = self._suffixes(*tables_to_merge).orderBy(
            "head", "text_id", "anchor"
        )

        max_text_id = texts.agg(F.max("text_id")).first()[0]
        manifest = manifest | {
            "texts": [*manifest["texts"], texts_table],
            "matches": [*manifest["matches"], workspace.save(matches, "matches")],
            "levels": [*levels, [workspace.save(merged_level, "level"), size]],
            "batches": batch_ids if batch_id is None else [*batch_ids, batch_id],
            "next_text_id": (
                manifest["next_text_id"] if max_text_id is None else max_text_id + 1
            ),
        }
        workspace.commit(manifest)
        workspace.discard(*tables_to_merge)
        self._manifest = manifest
        return self

    def repeats(self, task_suffixes: int = TASK_SUFFIXES) -> DataFrame:
        """Return the ``digest`` and sorted, maximal duplicate ``spans`` of each text with any."""
        if not self._manifest["texts"]:
            raise ValueError("no batch has been added")
        texts = self._space.load(*self._manifest["texts"])
        suffix_array = self._suffixes(*(name for name, _ in self._manifest["levels"]))
        is_duplicate = (col("copies") > 1) & (
            col("n_bytes") >= self._manifest["length"]
        )
        with scratch(self._space.spark, "repeats") as workspace:
            matches = self._extend(suffix_array, texts, task_suffixes, workspace)
            spans = (
                matches.filter(col("unsettled").isNull())
                .select("text_id", "start", "end")
                .union(_resolve_pending_windows(matches, self._manifest["length"]))
                .union(
                    suffix_array.filter(col("head").isNull()).select(
                        "text_id", "start", "end"
                    )
                )
                .union(texts.filter(is_duplicate).select("text_id", lit(0), "n_bytes"))
            )
            return materialize(
                _merge_spans(spans.join(texts.select("text_id", "digest"), "text_id"))
            )

    def _suffixes(self, *table_names: str) -> DataFrame:
        return self._space.load(
            *table_names, schema=StructType.fromDDL(suffixes.SUFFIX_SCHEMA)
        )

    def _merge_scan(self, staging_table: str, levels: list[str]) -> DataFrame:
        """Return the new batch's heads shared by several suffixes, with the total as ``crowd``."""

        def count_by_head(*table_names: str) -> DataFrame:
            return (
                self._suffixes(*table_names)
                .filter(col("head").isNotNull())
                .groupBy("head")
                .count()
            )

        head_counts = count_by_head(staging_table).withColumnRenamed("count", "crowd")
        if levels:
            joined = head_counts.join(
                count_by_head(*levels).hint("merge"), "head", "left"
            )
            head_counts = joined.select(
                "head", (col("crowd") + zeroifnull("count")).alias("crowd")
            )
        return head_counts.filter(col("crowd") > 1)

    def _extend(
        self,
        suffix_array: DataFrame,
        texts: DataFrame,
        task_suffixes: int,
        workspace: Workspace,
    ) -> DataFrame:
        """Fetch the context bytes of each matched suffix and compare those with the same head."""
        length = self._manifest["length"]
        head = self._manifest["head"]
        by_head = self._space.load(*self._manifest["matches"]).groupBy("head")
        matched = suffix_array.join(
            add_optimizer_barrier(by_head.agg(F.max("crowd").alias("crowd"))), "head"
        )
        num_salts = ceil(col("crowd") / (2 * task_suffixes))
        salted_key = xxhash64("head", pmod(xxhash64("text_id", "start"), num_salts))
        is_skewed = (num_salts > 1).alias("is_crowded")
        location = struct(salted_key.alias("lot"), is_skewed, "anchor", "start", "end")
        locations = matched.groupBy("text_id").agg(
            collect_list(location).alias("places")
        )
        locations = workspace.table(locations, "wanted")
        num_partitions = (
            locations.agg(zeroifnull(F.sum(F.size("places")))).first()[0]
            // task_suffixes
            + 1
        )

        def extend_group(group: pa.Table) -> pa.Table:
            return suffixes.extend_matches(group, length, head)

        matched_texts = texts.select("text_id", "text").join(locations, "text_id")
        contexts = matched_texts.mapInArrow(_fetch_anchor_context, _CONTEXT_SCHEMA)
        bucketed = contexts.withColumn(
            "lot", pmod("lot", lit(num_partitions)).cast("int")
        )
        groups = bucketed.repartitionById(num_partitions, "lot").groupBy("lot")
        return workspace.table(
            groups.applyInArrow(extend_group, suffixes.MATCH_SCHEMA), "findings"
        )


def remove_repeats(
    documents: DataFrame,
    length: int = REPEAT_BYTES,
    head: int = HEAD_BYTES,
    batches: int = 3,
    task_suffixes: int = TASK_SUFFIXES,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first, whether in the same text or another. They may
    overlap, but never cross text boundaries. The corpus is indexed in ``batches`` batches. Only
    ``length`` affects the result; see :func:`remove_spans` for the output schema.

    Null text is treated as empty. Duplicate rows count as occurrences regardless of their ids, and
    each produces an output row. Other columns are ignored, and empty input returns no rows.
    """
    bucket = pmod(xxhash64(text_bytes()), lit(batches))
    with scratch(documents.sparkSession, "suffix-index") as workspace:
        index = SuffixIndex(workspace, length, head)
        for batch_index in range(batches):
            index.add(documents.filter(bucket == batch_index))
        return remove_spans(documents, index.repeats(task_suffixes))


def remove_spans(documents: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove each row's duplicate spans; return ``doc_id``, ``n_bytes``, ``spans`` and ``kept``.

    A span boundary may split a character, so the remaining bytes in ``kept`` may be invalid UTF-8.
    """

    def strip_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "kept"):
            cleaned_texts = []
            for text, spans in zip(
                batch["kept"].to_pylist(), batch["spans"].to_pylist()
            ):
                starts = [0, *(span["end"] for span in spans)]
                ends = [*(span["start"] for span in spans), len(text)]
                cleaned_texts.append(
                    b"".join(text[start:end] for start, end in zip(starts, ends))
                )
            yield batch.drop_columns("kept").append_column(
                "kept", pa.array(cleaned_texts, pa.binary())
            )

    texts = documents.select("doc_id", text_bytes().alias("kept"))
    joined = texts.withColumn("digest", digest(col("kept"))).join(
        repeats, "digest", "left"
    )
    with_spans = joined.select(
        "doc_id",
        octet_length("kept").cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        "kept",
    )
    return with_spans.mapInArrow(strip_spans, with_spans.schema)


def _fetch_anchor_context(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Explode each text's ``places`` into one row per anchor, with its context bytes."""
    for batch in arrays.slice_batches(batches):
        data, offsets = arrays.unpack(batch["text"])
        text_indices = batch["places"].value_parent_indices().to_numpy()
        locations = pa.RecordBatch.from_struct_array(batch["places"].flatten())
        raw = data.tobytes()
        bounds = (
            (locations[name].to_numpy() + offsets[text_indices]).tolist()
            for name in ("start", "end")
        )
        contexts = pa.array(
            [raw[start:end] for start, end in zip(*bounds)], pa.binary()
        )
        rows = locations.drop_columns("end").add_column(
            0, "text_id", batch["text_id"].take(text_indices)
        )
        yield rows.append_column("around", contexts)


def _resolve_pending_windows(matches: DataFrame, length: int) -> DataFrame:
    """Return pending windows emitted by multiple tasks. A task emits each distinct window once."""
    offsets = sequence(lit(0), octet_length("unsettled") - length)
    windows = matches.filter(col("unsettled").isNotNull()).withColumn(
        "shift", explode(offsets)
    )
    windows = windows.select(
        "text_id",
        (col("start") + col("shift")).alias("start"),
        digest(substring("unsettled", col("shift") + 1, length)).alias("window"),
    )
    with_counts = windows.withColumn(
        "tasks", count("*").over(Window.partitionBy("window"))
    )
    return with_counts.filter(col("tasks") > 1).select(
        "text_id", "start", col("start") + length
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    window_spec = Window.partitionBy("digest").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = coalesce(col("start") > prev_max_end, lit(True))
    runs = spans.withColumn("opens", is_run_start).withColumn(
        "run", count_if("opens").over(window_spec)
    )
    span = struct(F.min("start").alias("start"), F.max("end").alias("end"))
    merged = runs.groupBy("digest", "run").agg(span.alias("span"))
    return merged.groupBy("digest").agg(sort_array(collect_list("span")).alias("spans"))
