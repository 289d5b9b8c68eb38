"""Detect benchmark contamination in documents using approximate word-level matching.

An item may differ from a passage by up to ``k`` word insertions, deletions or substitutions. If it
is split into ``k + 1`` segments, at least one segment must match exactly. Exact segment lookups
therefore find every match, and only the windows around those hits need to be verified.
Verification uses the bit-parallel edit distance of Myers, "A Fast Bit-Vector Algorithm for
Approximate String Matching" (JACM 1999).

Words are lowercased runs of letters and digits; each Chinese or Japanese character is one word.
"""

import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    greatest,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    size,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logsieve.execution import ROW_BYTES, with_join_hint, materialize
from logsieve.llm import arrays
from logsieve.llm.texts import (
    document_key,
    with_document_key,
    integer_divide,
    text_or_empty,
)
from logsieve.llm.workspace import scratch

ERROR_PERCENT = 20

# Broadcast threshold for the hashed benchmark. Larger benchmarks use a shuffle join.
BLOCK_BYTES = 16 * 2**20

_WORD_BYTES = frozenset(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
)
_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pN\pM]"
_SINGLE_CHAR_WORD = r"[\p{Han}\p{Hiragana}\p{Katakana}]"

_MATCH_SCHEMA = "distance int, item_words int, end_word long"
_SEGMENTED_ITEM_SCHEMA = "words binary, hashes binary, starts binary, widths binary"


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    error_percent: int = ERROR_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row for each benchmark item (``item_id``, ``text``) found in each document.

    The output has the ``document`` key, ``item_id``, the minimum edit ``distance``, ``item_words``
    and ``end_word``, the exclusive end offset in words of the first match at that distance. An item
    of ``n`` words is allowed up to ``n * error_percent // 100`` edits.

    Null texts and texts without words never match. Null ids are preserved, duplicate rows in either
    input are reported separately, other columns are ignored, and an empty input produces no rows.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    text = make_valid_utf8(text_or_empty()).alias("text")
    corpus = documents.select(document_key().alias("document"), text)
    key_fields = corpus.schema["document"], items.schema["item_id"]
    schema = StructType([*key_fields, *StructType.fromDDL(_MATCH_SCHEMA)])
    segmented_items = materialize(
        _segment_items(items.select("item_id", text), error_percent)
    )
    column_sizes = (
        octet_length(name).cast("long")
        for name in StructType.fromDDL(_SEGMENTED_ITEM_SCHEMA).names
    )
    row_bytes = sum(column_sizes, octet_length(to_json(struct("item_id"))) + ROW_BYTES)
    can_broadcast = (
        segmented_items.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= block_bytes
    )
    return (_search_by_broadcast if can_broadcast else _search_by_join)(
        corpus, segmented_items, error_percent, schema
    )


def mark_contaminated(
    documents: DataFrame, items: DataFrame, **options: int
) -> DataFrame:
    """Flag whether each document contains a benchmark item.

    Returns ``doc_id``, ``contaminated``, ``n_items``, ``closest_item`` and its ``distance``. Ties
    on distance are broken by the smallest ``item_id``. See :func:`find_leaks` for edge cases.
    """
    summary = _aggregate_leaks_by_document(find_leaks(documents, items, **options))
    document_keys = documents.select(document_key().alias("document"))
    return document_keys.join(summary, "document", "left").select(
        "document.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        col("closest.item_id").alias("closest_item"),
        "closest.distance",
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, **options: int
) -> DataFrame:
    """Drop documents matched by :func:`find_leaks`, preserving all columns."""
    summary = _aggregate_leaks_by_document(find_leaks(documents, items, **options))
    return (
        with_document_key(documents)
        .join(summary, "document", "left_anti")
        .select("row.*")
    )


def find_best_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the best match for ``pattern`` in ``text``.

    Bit ``i`` of ``vert_pos`` or ``vert_neg`` is set when row ``i`` in the current column of the
    edit distance matrix differs from the row above by +1 or -1, respectively.
    """
    match_masks: dict[int, int] = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    last_row = len(pattern) - 1
    vert_pos = full_mask = (1 << len(pattern)) - 1
    vert_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, word in enumerate(text, start=1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | (full_mask & ~(diag_zero | vert_pos))
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row) - (horiz_neg >> last_row)
        vert_neg = full_mask & (horiz_pos << 1) & diag_zero
        vert_pos = full_mask & ((horiz_neg << 1) | ~((horiz_pos << 1) | diag_zero))
        if distance < best[0]:
            best = distance, end
    return best


class SegmentIndex:
    """Index of item segments sorted by hash, with a bitmap prefilter that avoids most lookups."""

    def __init__(self, cut: pa.Table, error_percent: int) -> None:
        self.item_ids = cut["item_id"].combine_chunks()
        self.words, self.offsets = arrays.unpack(cut["words"], np.uint64)
        self.lengths = np.diff(self.offsets)
        self.budgets = self.lengths * error_percent // 100
        item_indices, hashes, starts, widths = _pieces(cut)
        self.widths = np.unique(widths).tolist()

        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.owners = item_indices[order]
        self.starts = starts[order]
        self.shift = 64 - max(18, len(hashes).bit_length() + 4)
        self.bitmap = np.zeros(2 ** (64 - self.shift), bool)
        self.bitmap[hashes >> self.shift] = True

    def matches(self, texts: pa.Array) -> dict[tuple[int, int], tuple[int, int]]:
        """Return each best match's (distance, end offset), keyed by (text index, item index)."""
        words, offsets = _words(texts)
        best_matches: dict[tuple[int, int], tuple[int, int]] = {}
        for item_idx, hits in self._hits(words).items():
            pattern = self.words[
                self.offsets[item_idx] : self.offsets[item_idx + 1]
            ].tolist()
            for text_idx, window_start, window_end in self._surroundings(
                item_idx, hits, offsets
            ):
                distance, end = find_best_match(
                    pattern, words[window_start:window_end].tolist()
                )
                if distance <= self.budgets[item_idx]:
                    match = distance, window_start + end - offsets[text_idx]
                    best_matches[text_idx, item_idx] = min(
                        match, best_matches.get((text_idx, item_idx), match)
                    )
        return best_matches

    def _hits(self, words: np.ndarray) -> dict[int, list[tuple[int, np.ndarray]]]:
        """Return exact segment hits by item, as (offset in the item, positions in ``words``)."""
        hits = defaultdict(list)
        for width in self.widths:
            ngrams = arrays.hash_ngrams(words, width)
            positions = np.flatnonzero(
                self.bitmap[(ngrams >> self.shift).view(np.int64)]
            )
            lower_bounds = np.searchsorted(self.hashes, ngrams[positions])
            is_hit = self.hashes.take(lower_bounds, mode="clip") == ngrams[positions]
            order = np.argsort(lower_bounds[is_hit])
            positions = positions[is_hit][order]
            lower_bounds = lower_bounds[is_hit][order]
            for start, end in pairwise(arrays.run_offsets(lower_bounds)):
                upper_bound = np.searchsorted(
                    self.hashes, ngrams[positions[start]], "right"
                )
                for segment_idx in range(lower_bounds[start], upper_bound):
                    hits[self.owners[segment_idx]].append(
                        (self.starts[segment_idx], positions[start:end])
                    )
        return hits

    def _surroundings(
        self, item_idx: int, hits: list[tuple[int, np.ndarray]], offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return candidate windows as (text index, start, end), merged to avoid rescanning."""
        text_indices = (
            np.searchsorted(
                offsets, np.concatenate([positions for _, positions in hits]), "right"
            )
            - 1
        )
        candidate_starts = np.concatenate(
            [positions - start for start, positions in hits]
        )
        window_starts = np.maximum(
            candidate_starts - self.budgets[item_idx], offsets[text_indices]
        )
        window_ends = np.minimum(
            candidate_starts + self.lengths[item_idx] + self.budgets[item_idx],
            offsets[text_indices + 1],
        )
        first_indices, window_starts, window_ends = _merge_intervals(
            window_starts, window_ends
        )
        return zip(text_indices[first_indices], window_starts, window_ends)


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping intervals, returning each group's first interval index, start and end."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_group_start = np.concatenate(([True], starts[1:] >= ends[:-1]))
    return (
        order[is_group_start],
        starts[is_group_start],
        ends[np.roll(is_group_start, -1)],
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " ")
    texts = pc.replace_substring_regex(texts, _SINGLE_CHAR_WORD, r" \0 ")
    return arrays.hash_words(texts, _NORMALIZATION_TABLE)


def _segment_items(items: DataFrame, error_percent: int) -> DataFrame:
    """Return each item's word hashes, segment hashes, starts and widths, and unique ``item`` id."""
    schema = StructType(
        [items.schema["item_id"], *StructType.fromDDL(_SEGMENTED_ITEM_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            words, offsets = _words(batch["text"])
            lengths = np.diff(offsets)
            segment_counts = np.where(
                lengths > 0, lengths * error_percent // 100 + 1, 0
            )
            item_indices = np.repeat(np.arange(len(batch)), segment_counts)
            segment_indices = arrays.ranges(
                np.zeros_like(segment_counts), segment_counts
            )
            starts, ends = (
                (segment_indices + i)
                * lengths[item_indices]
                // segment_counts[item_indices]
                for i in (0, 1)
            )
            hashes, widths = np.zeros(len(item_indices), np.uint64), ends - starts
            for width in np.unique(widths).tolist():
                positions = (offsets[item_indices] + starts)[widths == width]
                hashes[widths == width] = arrays.hash_ngrams(words, width)[positions]
            segment_offsets = arrays.lengths_to_offsets(segment_counts)
            segment_columns = (
                arrays.pack(values, segment_offsets)
                for values in (hashes, starts, widths)
            )
            columns = [batch["item_id"], arrays.pack(words, offsets), *segment_columns]
            yield pa.record_batch(columns, schema=arrow_schema)

    return items.mapInArrow(segment_batches, schema).withColumn(
        "item", monotonically_increasing_id()
    )


def _pieces(cut: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Unpack segmented items into per-segment arrays of item index, hash, start and width."""
    hashes, offsets = arrays.unpack(cut["hashes"], np.uint64)
    starts, widths = (
        arrays.unpack(cut[name], np.int64)[0] for name in ("starts", "widths")
    )
    return np.repeat(np.arange(len(cut)), np.diff(offsets)), hashes, starts, widths


def _search_by_broadcast(
    corpus: DataFrame, cut: DataFrame, error_percent: int, schema: StructType
) -> DataFrame:
    """Broadcast the segmented items to search the corpus in one pass without a shuffle."""
    arrow_schema = to_arrow_schema(schema)
    broadcast_items = corpus.sparkSession.sparkContext.broadcast(cut.toArrow())

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = SegmentIndex(broadcast_items.value, error_percent)
        for batch in arrays.slice_batches(batches):
            if matches := index.matches(batch["text"]):
                (text_indices, item_indices), (distances, ends) = map(
                    list, zip(*matches)
                ), zip(*matches.values())
                columns = (
                    index.item_ids.take(item_indices),
                    distances,
                    index.lengths[item_indices],
                    ends,
                )
                yield pa.record_batch(
                    [batch["document"].take(text_indices), *columns],
                    schema=arrow_schema,
                )

    return materialize(corpus.mapInArrow(search_batches, schema))


def _search_by_join(
    corpus: DataFrame, cut: DataFrame, error_percent: int, schema: StructType
) -> DataFrame:
    """Join on segment hashes, then verify each item only in the document span around its hits."""
    arrow_schema = to_arrow_schema(schema)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "stretch"):
            matches = []
            for row_idx, candidate in enumerate(
                batch.drop_columns(["document", "item_id"]).to_pylist()
            ):
                pattern = np.frombuffer(candidate["words"], np.uint64).tolist()
                words = np.frombuffer(candidate["stretch"], np.uint64)
                max_edits = len(pattern) * error_percent // 100
                candidate_starts = np.array(candidate["begins"]) - candidate["skipped"]
                _, window_starts, window_ends = _merge_intervals(
                    (candidate_starts - max_edits).clip(0),
                    candidate_starts + len(pattern) + max_edits,
                )
                best = len(pattern), 0
                for window_start, window_end in zip(
                    window_starts.tolist(), window_ends.tolist()
                ):
                    distance, end = find_best_match(
                        pattern, words[window_start:window_end].tolist()
                    )
                    best = min(
                        best, (distance, candidate["skipped"] + window_start + end)
                    )
                if best[0] <= max_edits:
                    matches.append((row_idx, best[0], len(pattern), best[1]))
            if matches:
                row_indices, *columns = map(list, zip(*matches))
                key_columns = (
                    batch.select(["document", "item_id"]).take(row_indices).columns
                )
                yield pa.record_batch([*key_columns, *columns], schema=arrow_schema)

    item_length = shiftright(octet_length("words"), 3).cast("long")
    max_edits_col = integer_divide(item_length * error_percent, 100)
    span_start = greatest(array_min("begins") - max_edits_col, lit(0))
    span_length = (
        least(array_max("begins") + item_length + max_edits_col, col("n_words"))
        - span_start
    )
    span = col("text_words").substr(
        (8 * span_start + 1).cast("int"), (8 * span_length).cast("int")
    )
    with scratch(corpus.sparkSession, "leaks") as workspace:
        hashed_texts = workspace.table(_hash_texts(corpus), "texts")
        candidates = _join_segment_matches(hashed_texts, cut).join(
            cut.select("item", "item_id", "words"), "item"
        )
        candidates = candidates.join(hashed_texts.hint("merge"), "row")
        candidates = candidates.withColumns({"skipped": span_start, "stretch": span})
        candidates = candidates.select(
            "document", "item_id", "words", "begins", "skipped", "stretch"
        )
        return materialize(candidates.mapInArrow(verify_candidates, schema))


def _hash_texts(corpus: DataFrame) -> DataFrame:
    """Hash each document's words into ``text_words`` and add a ``row`` id, stable once stored."""
    word_fields = StructType.fromDDL("text_words binary, n_words long")
    schema = StructType([corpus.schema["document"], *word_fields])
    arrow_schema = to_arrow_schema(schema)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            words, offsets = _words(batch["text"])
            columns = [batch["document"], arrays.pack(words, offsets), np.diff(offsets)]
            yield pa.record_batch(columns, schema=arrow_schema)

    return corpus.mapInArrow(hash_batches, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _join_segment_matches(hashed_texts: DataFrame, cut: DataFrame) -> DataFrame:
    """Join n-grams to segments to collect candidate start offsets per ``row`` and ``item``."""

    def explode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_indices, hashes, starts, widths = _pieces(batch)
            columns = [
                batch["item"].take(item_indices),
                hashes.view(np.int64),
                starts,
                widths,
            ]
            yield pa.record_batch(columns, ["item", "hash", "start", "width"])

    segments = cut.mapInArrow(
        explode_segments, "item long, hash long, start long, width long"
    )
    ngram_widths = [width for (width,) in segments.select("width").distinct().collect()]

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "text_words"):
            words, offsets = arrays.unpack(batch["text_words"], np.uint64)
            for width in ngram_widths:
                ngram_counts = np.maximum(np.diff(offsets) - width + 1, 0)
                hashes = arrays.hash_ngrams(words, width)[
                    arrays.ranges(offsets[:-1], ngram_counts)
                ]
                positions = arrays.ranges(np.zeros_like(ngram_counts), ngram_counts)
                columns = [
                    np.repeat(batch["row"].to_numpy(), ngram_counts),
                    hashes.view(np.int64),
                    positions,
                ]
                yield pa.record_batch(columns, ["row", "hash", "place"])

    text_words = hashed_texts.select("row", "text_words")
    ngrams = text_words.mapInArrow(explode_ngrams, "row long, hash long, place long")
    candidate_starts = collect_set(col("place") - col("start")).alias("begins")
    return (
        ngrams.join(segments.hint("merge"), "hash")
        .groupBy("row", "item")
        .agg(candidate_starts)
    )


def _aggregate_leaks_by_document(leaks: DataFrame) -> DataFrame:
    """Aggregate leaks per document, broadcasting a small result to avoid shuffling the corpus."""
    summary = materialize(
        leaks.groupBy("document").agg(
            size(collect_set(struct("item_id"))).cast("long").alias("n_items"),
            F.min(struct("distance", "item_id")).alias("closest"),
        )
    )
    row_bytes = octet_length(to_json(struct("*"))) + ROW_BYTES
    return with_join_hint(summary, summary.agg(zeroifnull(F.sum(row_bytes))).first()[0])
