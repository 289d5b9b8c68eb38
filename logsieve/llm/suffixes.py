"""Sample suffixes for a sparse suffix array and extend their matches to exact duplicate spans.

A window is a substring of the minimum duplicate length. Each window selects one position inside it,
its anchor, based only on its own bytes (a minimizer: see Roberts et al., Bioinformatics 2004).
Equal windows select the same position, so the suffixes at their anchors share the same ``head``.
Adjacent windows usually share an anchor too, so only about one suffix in 180 is sampled at the
default lengths.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from logsieve.llm import arrays

SUFFIX_SCHEMA = "head binary, text_id long, anchor long, start long, end long"
MATCH_SCHEMA = "text_id long, start long, end long, unsettled binary"

# Anchors are selected for 2**17 windows at a time, regardless of text length.
_CHUNK_BYTES = 2**17
_POSITION_MASK = np.uint64(2**32 - 1)


def sample_suffixes(
    texts: pa.RecordBatch, length: int, head: int
) -> Iterator[pa.RecordBatch]:
    """Yield every anchor with the byte range, ``start`` to ``end``, covered by its windows.

    Periodic text has an anchor in every period. Those with identical context are deduplicated, and
    rows with a null ``head`` mark their entire range as a duplicate span.
    """
    data, offsets = arrays.unpack(texts["text"])
    text_ids = texts["text_id"].to_numpy()
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_BYTES):
        chunk = data[chunk_start : chunk_start + _CHUNK_BYTES + length - 1]
        anchors, starts, ends, hashes = _select_anchors(chunk, length, head)
        boundaries = offsets - chunk_start
        text_indices = np.searchsorted(boundaries, anchors, "right") - 1
        starts, ends = np.maximum(starts, boundaries[text_indices]), np.minimum(
            ends, boundaries[text_indices + 1]
        )
        is_valid = ends - starts >= length
        anchors, starts, ends, text_indices = (
            anchors[is_valid],
            starts[is_valid],
            ends[is_valid],
            text_indices[is_valid],
        )

        def build_batch(
            heads: pa.Array, first: np.ndarray, last: np.ndarray
        ) -> pa.RecordBatch:
            positions = (
                np.array([anchors[first], starts[first], ends[last]])
                - boundaries[text_indices[first]]
            )
            names = ["head", "text_id", "anchor", "start", "end"]
            return pa.record_batch(
                [heads, text_ids[text_indices[first]], *positions], names
            )

        first_indices = _find_first_equal_anchors(chunk, starts, ends, hashes[is_valid])
        is_duplicate = first_indices != np.arange(len(first_indices))
        unique_indices = np.flatnonzero(~is_duplicate)
        heads = sliding_window_view(chunk, head)[anchors[unique_indices]]
        yield build_batch(
            arrays.pack(heads.ravel(), np.arange(len(unique_indices) + 1) * head),
            unique_indices,
            unique_indices,
        )

        is_duplicate[first_indices[is_duplicate]] = True
        runs = arrays.run_offsets(2 * text_indices + is_duplicate)
        is_duplicate_run = is_duplicate[runs[:-1]]
        yield build_batch(
            pa.nulls(is_duplicate_run.sum(), pa.binary()),
            runs[:-1][is_duplicate_run],
            runs[1:][is_duplicate_run] - 1,
        )


def extend_matches(suffixes: pa.Table, length: int, head: int) -> pa.Table:
    """Find duplicate windows among the suffixes, using each anchor's context bytes in ``around``.

    Sorts the suffixes and, separately, the reversed bytes preceding them. Two windows that start
    the same distance before their anchors are equal if the longest common prefix (LCP) in both
    sort orders is long enough. Returns the spans covered by these windows.

    A suffix flagged ``is_crowded`` has a skewed head that is salted across tasks. One occurrence of
    each distinct window is then also returned in ``unsettled``, for comparison across tasks.
    """
    data, offsets = arrays.unpack(suffixes["around"])
    anchors = suffixes["anchor"].to_numpy()
    text_ids = suffixes["text_id"].to_numpy()
    max_left_len = anchors - suffixes["start"].to_numpy()
    min_left_len = max_left_len - (np.diff(offsets) - length)
    positions = offsets[:-1] + max_left_len
    lookback = length - head
    # Bytes outside a suffix's own context affect the sort order, but are in none of its windows.
    padded = np.pad(data, (lookback, length))
    right_ranks, right_lcp = _rank_with_lcp(
        sliding_window_view(padded, length)[positions + lookback]
    )
    left_ranks, left_lcp = _rank_with_lcp(
        sliding_window_view(padded, lookback)[positions, ::-1]
    )

    is_duplicate, is_first = np.zeros((2, len(positions), lookback + 1), bool)
    for column, left_len in enumerate(range(lookback, -1, -1)):
        rows = np.flatnonzero((min_left_len <= left_len) & (left_len <= max_left_len))
        group_keys = np.cumsum(left_lcp < left_len)[left_ranks[rows]] << 32
        group_keys |= np.cumsum(right_lcp < length - left_len)[right_ranks[rows]]
        order = np.argsort(group_keys)
        rows, runs = rows[order], arrays.run_offsets(group_keys[order])
        is_duplicate[rows, column] = np.repeat(np.diff(runs) > 1, np.diff(runs))
        is_first[rows[runs[:-1]], column] = True

    def build_spans(mask: np.ndarray, include_bytes: bool) -> pa.Table:
        rows, edges = np.nonzero(np.diff(mask, prepend=False, append=False))
        rows = rows[::2]
        starts = edges[::2] - lookback
        ends = edges[1::2] - lookback - 1 + length
        pending = pa.nulls(len(rows), pa.binary())
        if include_bytes:
            bounds = zip(positions[rows] + starts, positions[rows] + ends)
            pending = pa.array(
                [data[start:end].tobytes() for start, end in bounds], pa.binary()
            )
        columns = text_ids[rows], anchors[rows] + starts, anchors[rows] + ends, pending
        return pa.table(list(columns), ["text_id", "start", "end", "unsettled"])

    is_first &= suffixes["is_crowded"].to_numpy()[:, None]
    return pa.concat_tables(
        [build_spans(is_duplicate, False), build_spans(is_first, True)]
    )


def _select_anchors(data: np.ndarray, length: int, head: int) -> tuple[np.ndarray, ...]:
    """Return each anchor's position, first window start, last window end and minimizer hash."""
    keys = (
        arrays.sliding_uint64(data)[: len(data) - head + 1] ^ arrays.GOLDEN_RATIO_64
    ) * arrays.GOLDEN_RATIO_64
    keys &= ~_POSITION_MASK
    keys |= np.arange(len(keys), dtype=np.uint64)
    width, num_candidates = 1, length - head + 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    runs = arrays.run_offsets(keys)
    minimizers = keys[runs[:-1]]
    return (
        (minimizers & _POSITION_MASK).view(np.int64),
        runs[:-1],
        runs[1:] - 1 + length,
        minimizers >> 32,
    )


def _find_first_equal_anchors(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Map anchors that repeat the previous hash to the first such anchor with identical context."""
    first_indices = np.arange(len(starts))
    tied_indices = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    raw, seen = data.tobytes(), {}
    candidates = zip(
        tied_indices.tolist(),
        starts[tied_indices].tolist(),
        ends[tied_indices].tolist(),
    )
    first_indices[tied_indices] = [
        seen.setdefault(raw[start:end], index) for index, start, end in candidates
    ]
    return first_indices


def _rank_with_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sort rank and the longest common prefix (LCP) array, indexed by rank."""
    strings = np.ascontiguousarray(strings)
    order = np.argsort(strings.view(f"S{strings.shape[1]}").ravel())
    strings = strings[order]
    mismatches = strings[1:] != strings[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), strings.shape[1])
    return np.argsort(order), np.concatenate(([0], lcp)).astype(np.int32)
