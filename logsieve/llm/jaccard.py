"""Near-duplicate similarity join and clustering using exact Jaccard similarity of word shingles.

Similar sets have similar sizes, so candidates are blocked by size band and must share one of their
rarest shingles (prefix filtering, see :mod:`logsieve.llm.shingles`). Each candidate block is split
into tiles of bounded size. Within a tile, each set is hashed into a bitmap sized for its band.
Every bit that differs between two bitmaps implies a shingle found in only one set, so the Hamming
distance gives an upper bound on their overlap: see Sandes et al., "Bitmap Filter" (2017). Exact
intersections are computed only for pairs that pass this filter.

Clustering avoids all-pairs comparison within a cluster. The first pass compares each text with its
most likely match, which connects most clusters in linear time. The second checks all candidates
still in different clusters, so the result matches an all-pairs comparison. For the links
themselves, :func:`similar_pairs` lists those between distinct texts and :func:`count_links` counts
all of them. :func:`cluster_with_link_counts` counts within tiles to avoid emitting a row per link.
"""

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from logsieve.execution import add_optimizer_barrier, materialize
from logsieve.llm import arrays
from logsieve.llm.shingles import BLOCK_BYTES, profile_texts
from logsieve.llm.texts import (
    digest,
    distinct_texts,
    document_key,
    with_document_key,
    integer_divide,
    text_bytes,
    text_or_empty,
)
from logsieve.llm.workspace import Workspace, scratch
from logsieve.operators.components import find_connected_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

# Ratio of the largest to the smallest set size in a band.
BAND_RATIO = 1.5

# Target number of shingles per tile side. Each set counts as at least _SET_WEIGHT shingles.
TILE_SHINGLES = 2**19
_SET_WEIGHT = 256

_TILE_KEYS = ("centre", "band", "row", "column")
_PAIR_SCHEMA = "one long, other long, overlap long, both_sizes long"


def cluster_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the cluster's minimum id) per row.

    Texts that are null or have no words match nothing, not even exact duplicates. Duplicate rows
    and rows sharing an id are each clustered by their own text. Null ids are ignored when taking
    the minimum. Other columns are ignored, and empty input returns no rows. See
    :func:`cluster_texts` for the options.
    """
    return _join_clusters_to_rows(documents, cluster_texts(documents, **options))


def cluster_with_link_counts(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    block_bytes: int = BLOCK_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return the :func:`cluster_near_duplicates` rows with ``n_links`` as in :func:`count_links`.

    Counting compares only texts in the same cluster, and each tile emits one partial sum per text.
    Tiles are bounded, but the compute cost of a large cluster still grows with the number of pairs
    that share a rare shingle.
    """

    def count_tile_links(members: pa.Table) -> pa.Table:
        return _count_tile_links(members, percent)

    with scratch(documents.sparkSession, "link-counts") as workspace:
        texts, nodes, sets = _prepare_shingle_sets(
            documents, workspace, width, percent, block_bytes
        )
        members = _members(texts, nodes, sets, workspace, percent, tile_shingles)
        clustered = nodes.drop("group").join(
            members.select("text_id", "group", "copies"), "text_id"
        )
        candidates = workspace.table(
            _select_intra_cluster_candidates(
                _build_prefix_postings(clustered, percent, "copies")
            ),
            "meetings",
        )
        tiles = _build_tiles(
            candidates, sets, tile_shingles, "copies", "earlier", "is_at_home"
        )
        partial_counts = tiles.groupBy(*_TILE_KEYS).applyInArrow(
            count_tile_links, "text_id long, links long"
        )
        duplicate_links = when(col("size") > 0, col("copies") - 1).otherwise(0)
        links = partial_counts.union(
            members.select("text_id", duplicate_links)
        ).groupBy("text_id")
        link_counts = _with_representative(members).join(
            links.agg(F.sum("links").alias("n_links")), "text_id"
        )
        link_counts = materialize(
            link_counts.select("digest", "size", "component_id", "n_links")
        )
    return _join_clusters_to_rows(documents, link_counts, "n_links")


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Keep the row with the smallest id in each :func:`cluster_near_duplicates` cluster.

    All columns are preserved. Rows with the same id and text are kept at most once.
    """
    texts = cluster_texts(documents, **options)
    keys = documents.select(document_key().alias("document")).distinct()
    is_representative = col("is_first") & col("document.doc_id").eqNullSafe(
        col("component_id")
    )
    retained_keys = keys.join(texts, col("document.digest") == col("digest"))
    retained_keys = retained_keys.filter(is_representative | (col("size") == 0)).select(
        "document"
    )
    rows = with_document_key(documents).dropDuplicates(["document"])
    return rows.join(retained_keys, "document", "left_semi").select("row.*")


def cluster_texts(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    block_bytes: int = BLOCK_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster texts whose ``width``-word shingles have at least ``percent`` Jaccard similarity.

    Returns one row per distinct text with its ``digest``, shingle set ``size``, ``component_id``
    and ``is_first``, which flags the cluster representative. ``block_bytes`` and ``tile_shingles``
    control task size and do not affect the result.
    """
    with scratch(documents.sparkSession, "near-copies") as workspace:
        texts, nodes, sets = _prepare_shingle_sets(
            documents, workspace, width, percent, block_bytes
        )
        members = _with_representative(
            _members(texts, nodes, sets, workspace, percent, tile_shingles)
        )
        return materialize(members.select("digest", "size", "component_id", "is_first"))


def similar_pairs(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    block_bytes: int = BLOCK_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return one row per pair of distinct texts that meets the :func:`cluster_texts` threshold.

    Each row has the shingle ``overlap``, the Jaccard ``similarity`` and the endpoints ``one`` and
    ``other``. An endpoint represents all rows with its text and holds their smallest ``doc_id``,
    the text's ``digest`` and the number of ``copies``. ``one`` is the smaller endpoint, with null
    ids sorting first.

    Texts that are null or have no words match nothing, other columns are ignored, and empty input
    returns no rows. Task size is bounded, but n distinct, mutually similar texts produce
    n * (n - 1) / 2 pairs; :func:`cluster_near_duplicates` clusters them without listing the pairs.
    """

    def find_tile_pairs(members: pa.Table) -> pa.Table:
        return _find_tile_pairs(members, percent)

    with scratch(documents.sparkSession, "similar-pairs") as workspace:
        texts, nodes, sets = _prepare_shingle_sets(
            documents, workspace, width, percent, block_bytes
        )
        candidates = _select_cross_cluster_candidates(
            _build_prefix_postings(nodes, percent)
        ).withColumn("is_probe", lit(True))
        tiles = _build_tiles(
            workspace.table(candidates, "meetings"), sets, tile_shingles
        )
        pairs = (
            tiles.groupBy(*_TILE_KEYS)
            .applyInArrow(find_tile_pairs, _PAIR_SCHEMA)
            .distinct()
        )
        endpoint = struct(col("first_id").alias("doc_id"), "digest", "copies")
        for side in ("one", "other"):
            endpoints = texts.select(
                col("text_id").alias(side), endpoint.alias(f"{side}_end")
            )
            pairs = pairs.join(endpoints, side)
        return materialize(
            pairs.select(
                least("one_end", "other_end").alias("one"),
                greatest("one_end", "other_end").alias("other"),
                "overlap",
                (col("overlap") / (col("both_sizes") - col("overlap"))).alias(
                    "similarity"
                ),
            )
        )


def count_links(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows it directly matches.

    ``pairs`` is the output of :func:`similar_pairs` for ``documents``. Duplicate texts and rows are
    each counted without being expanded into pairs. Texts that are null or have no words have 0
    links.
    """
    rows = documents.select("doc_id", digest(text_bytes()).alias("digest"))
    return rows.join(
        add_optimizer_barrier(_count_links_per_text(documents, pairs)), "digest"
    ).select("doc_id", "n_links")


def build_bitmap_signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, as a row of 64-bit words with at least four bits per shingle."""
    n_bits = max(64, 2 ** int(4 * sizes.max()).bit_length())
    bit_matrix = np.zeros((len(sizes), n_bits), bool)
    bit_matrix[np.repeat(np.arange(len(sizes)), sizes), shingles & (n_bits - 1)] = True
    return np.packbits(bit_matrix, axis=1).view(np.uint64)


def overlap_upper_bounds(
    probe_bitmap: np.ndarray, candidate_bitmaps: np.ndarray, size_sums: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the shingle overlap between the probe and each candidate."""
    return (
        size_sums
        - np.bitwise_count(candidate_bitmaps ^ probe_bitmap).sum(axis=1, dtype=np.int64)
    ) // 2


def _join_clusters_to_rows(
    documents: DataFrame, texts: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join each document row to its text's cluster and any ``extra_cols``."""
    rows = documents.select(document_key().alias("document")).select("document.*")
    component = when(col("size") > 0, col("component_id")).otherwise(col("doc_id"))
    return rows.join(texts, "digest").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        *extra_cols,
    )


def _count_links_per_text(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each distinct text's ``digest`` and its per-row link count, ``n_links``."""
    directed_edges = (
        struct(f"{src}.digest", f"{dst}.copies")
        for src, dst in permutations(("one", "other"))
    )
    has_words = text_or_empty().rlike(r"[^\x20\x09-\x0D]").cast("long")
    exact_matches = documents.select(
        digest(text_bytes()).alias("digest"), has_words.alias("copies")
    )
    all_matches = exact_matches.union(pairs.select(inline(array(*directed_edges))))
    n_links = greatest(F.sum("copies") - 1, lit(0)).alias("n_links")
    return all_matches.groupBy("digest").agg(n_links)


def _prepare_shingle_sets(
    documents: DataFrame,
    workspace: Workspace,
    width: int,
    percent: int,
    block_bytes: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the distinct texts, their singleton clusters and the shingle sets that may match."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    texts = workspace.table(distinct_texts(documents), "texts")
    profiles = workspace.table(
        profile_texts(texts, width, percent, block_bytes), "profiles"
    )
    nodes = profiles.drop("shingles").withColumn("group", col("text_id"))
    return (
        texts,
        nodes,
        profiles.filter(col("commonness") > 0).select("text_id", "shingles"),
    )


def _members(
    texts: DataFrame,
    nodes: DataFrame,
    sets: DataFrame,
    workspace: Workspace,
    percent: int,
    tile_shingles: int,
) -> DataFrame:
    """Assign each distinct text to its connected component (``group``) in the similarity graph."""
    for select_candidates in (
        _select_likely_candidates,
        _select_cross_cluster_candidates,
    ):
        candidates = workspace.table(
            select_candidates(_build_prefix_postings(nodes, percent)), "meetings"
        )
        links = workspace.table(
            _compare(candidates, sets, percent, tile_shingles), "links"
        )
        roots = find_connected_components(links).withColumnRenamed("node", "group")
        merged = nodes.join(roots, "group", "left")
        nodes = merged.withColumn("group", coalesce("root", "group")).drop("root")

    output_cols = ("text_id", "digest", "first_id", "copies", "size", "group")
    return workspace.table(nodes.join(texts, "text_id").select(*output_cols), "members")


def _with_representative(members: DataFrame) -> DataFrame:
    """Add the cluster's ``component_id`` and flag its representative text with ``is_first``."""
    sort_key = struct(col("first_id").isNull().alias("has_no_id"), "first_id", "digest")
    representatives = members.groupBy("group").agg(F.min(sort_key).alias("first"))
    return members.join(add_optimizer_barrier(representatives), "group").withColumns(
        {
            "component_id": col("first.first_id"),
            "is_first": col("first.digest") == col("digest"),
        }
    )


def _band(size: Column) -> Column:
    return floor(log(BAND_RATIO, size)).cast("int")


def _build_prefix_postings(
    nodes: DataFrame, percent: int, *extra_cols: str
) -> DataFrame:
    """Index each set under every ``token`` and ``band`` where it may first match a set no larger.

    If a token is the first that two sets share, only shingles from that position onward can
    overlap, which bounds the other set's size. ``is_host`` flags postings in the set's own band
    where a match of equal or greater size is possible. Every similar pair therefore shares a
    posting list in which the smaller set has ``is_host`` set.
    """
    size = col("size")
    tokens = nodes.filter(col("commonness") > 0).select(
        "*", posexplode("prefix").alias("position", "token")
    )
    max_match_size = (
        integer_divide((col("shared") - col("position")) * (100 + percent), percent)
        - size
    )
    min_match_size = integer_divide(size * percent + 99, 100)
    bands = sequence(_band(min_match_size), _band(least(max_match_size, size)))
    is_host = ((max_match_size >= size) & (col("band") == _band(size))).alias("is_host")
    return tokens.withColumn("band", explode(bands)).select(
        "token", "band", "text_id", "size", "group", "commonness", is_host, *extra_cols
    )


def _select_likely_candidates(seats: DataFrame) -> DataFrame:
    """Assign each set to the pivot that occurs most often across its posting lists.

    A list's pivot (``centre``) is its ``is_host`` set with the highest ``commonness``.
    """
    posting_keys = ["token", "band"]
    member_cols = ["text_id", "size", "group"]
    host_postings = seats.filter("is_host").groupBy(*posting_keys)
    pivots = host_postings.agg(max_by("text_id", "commonness").alias("centre"))
    pivot_counts = (
        seats.join(add_optimizer_barrier(pivots), posting_keys)
        .groupBy(*member_cols, "centre", "band")
        .count()
    )
    # A pivot also stays in its own candidate block, where it is the probe.
    is_probe = (col("centre") == col("text_id")).alias("is_probe")
    best_pivot = F.max(struct("count", "centre", "band")).alias("choice")
    assignments = pivot_counts.groupBy(*member_cols, is_probe).agg(best_pivot)
    return assignments.select("choice.centre", "choice.band", *member_cols, "is_probe")


def _select_cross_cluster_candidates(seats: DataFrame) -> DataFrame:
    """Build candidate blocks from posting lists that span multiple clusters.

    Each list is keyed by its largest cluster, and only members of the other clusters are probes.
    """
    posting_keys = ["token", "band"]
    cluster_stats = seats.groupBy(*posting_keys, "group").agg(
        count("*").alias("members"), F.max("is_host").alias("has_host")
    )
    largest_cluster = F.min(struct((-col("members")).alias("order"), "group"))["group"]
    has_candidates = (count("*") > 1) & F.max("has_host")
    posting_stats = cluster_stats.groupBy(*posting_keys).agg(
        largest_cluster.alias("centre"), has_candidates.alias("is_open")
    )
    is_probe = (col("group") != col("centre")).alias("is_probe")
    candidates = seats.join(
        add_optimizer_barrier(posting_stats.filter("is_open")), posting_keys
    )
    return candidates.select(
        "centre", "band", "text_id", "size", "group", is_probe
    ).distinct()


def _select_intra_cluster_candidates(seats: DataFrame) -> DataFrame:
    """Build candidate blocks from texts that share both a cluster and a posting list.

    Each text is a probe with its own ``group``. A pair can appear in several blocks, so two columns
    prevent double counting: ``is_at_home`` flags the text's own size band, and ``earlier`` lists
    the pivots of its preceding blocks in the current band.
    """
    posting_keys = ["token", "band", "group"]
    has_candidates = (count("*") > 1) & F.max("is_host")
    posting_stats = seats.groupBy(*posting_keys).agg(
        F.min("text_id").alias("centre"), has_candidates.alias("is_open")
    )
    candidates = seats.join(
        add_optimizer_barrier(posting_stats.filter("is_open")), posting_keys
    )
    member_cols = ["band", "text_id", "size", "copies"]
    pivots_per_text = candidates.groupBy(*member_cols).agg(
        sort_array(collect_set("centre")).alias("centres")
    )
    return pivots_per_text.select(
        "*", posexplode("centres").alias("place", "centre")
    ).select(
        "centre",
        *member_cols,
        col("text_id").alias("group"),
        lit(True).alias("is_probe"),
        (col("band") == _band(col("size"))).alias("is_at_home"),
        F.slice("centres", 1, col("place")).alias("earlier"),
    )


def _compare(
    meetings: DataFrame, sets: DataFrame, percent: int, tile_shingles: int
) -> DataFrame:
    """Compare each block's probes with all its members by tile, and return the linked clusters."""

    def cluster_tile(members: pa.Table) -> pa.Table:
        return _cluster_tile(members, percent)

    tiles = _build_tiles(meetings, sets, tile_shingles)
    return tiles.groupBy(*_TILE_KEYS).applyInArrow(
        cluster_tile, "group long, joins long"
    )


def _build_tiles(
    meetings: DataFrame, sets: DataFrame, tile_shingles: int, *extra_cols: str
) -> DataFrame:
    """Partition each candidate block into tiles that cover every probe-member pair exactly once."""
    block_keys = ["centre", "band"]
    is_probe = col("is_probe")
    weight = least(greatest("size", lit(_SET_WEIGHT)) / tile_shingles, lit(1))
    grids = meetings.groupBy(*block_keys).agg(
        ceil(F.sum(when(is_probe, weight))).alias("rows"),
        ceil(F.sum(weight)).alias("columns"),
        count("*").alias("members"),
    )
    grids = materialize(grids.filter((col("members") > 1) & (col("rows") > 0)))

    def make_tile_key(row: Column, column: Column) -> Column:
        return struct(row.alias("row"), column.alias("column"))

    row, column = (pmod(xxhash64("text_id"), col(axis)) for axis in ("rows", "columns"))
    rows, columns = (sequence(lit(0), col(axis) - 1) for axis in ("rows", "columns"))
    column_tiles = transform(rows, lambda index: make_tile_key(index, column))
    row_tiles = transform(columns, lambda index: make_tile_key(row, index))
    tiles = when(is_probe, array_union(column_tiles, row_tiles)).otherwise(column_tiles)
    tiled = (
        meetings.join(grids, block_keys)
        .join(sets, "text_id")
        .select("*", inline(tiles))
    )
    return tiled.select(
        *block_keys,
        "row",
        "column",
        "group",
        "shingles",
        (is_probe & (col("row") == row)).alias("is_probe"),
        (col("column") == column).alias("is_partner"),
        *extra_cols,
    )


def _cluster_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Merge the clusters of similar sets, skipping pairs that are already in the same cluster."""
    shingles, offsets = arrays.unpack(tile["shingles"], np.uint64)
    sizes = np.diff(offsets)
    sets = np.split(shingles, offsets[1:-1])
    bitmaps = build_bitmap_signatures(shingles, sizes)
    initial_labels = tile["group"].to_numpy()
    labels = initial_labels.copy()
    targets = np.flatnonzero(tile["is_partner"].to_numpy())
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        candidates = targets[labels[targets] != labels[probe]]
        size_sums = sizes[candidates] + sizes[probe]
        min_overlaps = _min_required_overlap(size_sums, percent)
        passes_filter = (
            overlap_upper_bounds(bitmaps[probe], bitmaps[candidates], size_sums)
            >= min_overlaps
        )
        for candidate, min_overlap in zip(
            candidates[passes_filter], min_overlaps[passes_filter]
        ):
            low, high = sorted((labels[probe], labels[candidate]))
            if (
                low != high
                and _intersection_size(sets[probe], sets[candidate]) >= min_overlap
            ):
                labels[labels == high] = low
    changed = initial_labels != labels
    return pa.table({"group": initial_labels[changed], "joins": labels[changed]})


def _find_tile_pairs(tile: pa.Table, percent: int) -> pa.Table:
    """Find the similar pairs in a tile of singleton clusters where the probe has the smaller id."""
    shingles, offsets = arrays.unpack(tile["shingles"], np.uint64)
    sizes = np.diff(offsets)
    ids = tile["group"].to_numpy()
    bitmaps = build_bitmap_signatures(shingles, sizes)
    targets = np.flatnonzero(tile["is_partner"].to_numpy())
    matches = [np.empty((4, 0), np.int64)]
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        candidates = targets[ids[targets] > ids[probe]]
        size_sums = sizes[candidates] + sizes[probe]
        bounds = overlap_upper_bounds(bitmaps[probe], bitmaps[candidates], size_sums)
        passes_filter = bounds >= _min_required_overlap(size_sums, percent)
        candidates = candidates[passes_filter]
        size_sums = size_sums[passes_filter]

        overlaps = _count_overlaps(shingles, offsets, probe, candidates)
        candidate_pairs = np.stack(
            (np.full(len(candidates), ids[probe]), ids[candidates], overlaps, size_sums)
        )
        matches.append(
            candidate_pairs[:, overlaps >= _min_required_overlap(size_sums, percent)]
        )
    return pa.table(list(np.hstack(matches)), ["one", "other", "overlap", "both_sizes"])


def _count_tile_links(tile: pa.Table, percent: int) -> pa.Table:
    """Count the matching rows for each text, over the pairs assigned to this tile.

    A pair is counted in its first shared block in the smaller set's band. Sets are compared by
    their differences from the tile's majority set, which are small for near duplicates.
    """
    shingles, offsets = arrays.unpack(tile["shingles"], np.uint64)
    sizes = np.diff(offsets)
    bitmaps = build_bitmap_signatures(shingles, np.diff(offsets))
    ids, copies, in_own_band = (
        tile[name].to_numpy() for name in ("group", "copies", "is_at_home")
    )
    diffs = list(_diffs_from_majority(shingles, offsets))
    diff_sizes = np.array([len(diff) for diff in diffs])
    flat_diffs = np.concatenate(diffs), arrays.lengths_to_offsets(diff_sizes)
    pivot_lists = tile["earlier"].combine_chunks()
    earlier_pivots = pivot_lists.values.to_numpy(), pivot_lists.offsets.to_numpy()
    targets = np.flatnonzero(tile["is_partner"].to_numpy())
    link_counts = np.zeros(len(ids), np.int64)
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        candidates = targets[
            (ids[targets] > ids[probe]) & (in_own_band[targets] | in_own_band[probe])
        ]
        candidates = candidates[
            _count_overlaps(*earlier_pivots, probe, candidates) == 0
        ]
        size_sums = sizes[candidates] + sizes[probe]
        bounds = overlap_upper_bounds(bitmaps[probe], bitmaps[candidates], size_sums)
        passes_filter = bounds >= _min_required_overlap(size_sums, percent)
        candidates = candidates[passes_filter]
        size_sums = size_sums[passes_filter]

        distances = (
            diff_sizes[candidates]
            + diff_sizes[probe]
            - 2 * _count_overlaps(*flat_diffs, probe, candidates)
        )
        matches = candidates[
            (size_sums - distances) // 2 >= _min_required_overlap(size_sums, percent)
        ]
        link_counts[matches] += copies[probe]
        link_counts[probe] += copies[matches].sum()
    return pa.table({"text_id": ids, "links": link_counts}).filter(link_counts > 0)


def _diffs_from_majority(
    shingles: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each set's symmetric difference with the shingles found in over half of the sets."""
    unique_shingles, counts = np.unique(shingles, return_counts=True)
    majority = unique_shingles[2 * counts > len(offsets) - 1]
    for shingle_set in np.split(shingles, offsets[1:-1]):
        yield np.setxor1d(shingle_set, majority, assume_unique=True)


def _count_overlaps(
    values: np.ndarray, offsets: np.ndarray, probe: int, candidates: np.ndarray
) -> np.ndarray:
    """Count the values that the sorted list at index ``probe`` shares with each candidate list."""
    probe_values = values[offsets[probe] : offsets[probe + 1]]
    lengths = offsets[candidates + 1] - offsets[candidates]
    if not probe_values.size or not candidates.size:
        return np.zeros(len(candidates), np.int64)
    is_shared = _isin_sorted(
        probe_values, values[arrays.ranges(offsets[candidates], lengths)]
    )
    return np.diff(
        arrays.lengths_to_offsets(is_shared)[arrays.lengths_to_offsets(lengths)]
    )


def _min_required_overlap(size_sums: np.ndarray, percent: int) -> np.ndarray:
    return -(-size_sums * percent // (100 + percent))


def _isin_sorted(sorted_values: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, shingles), mode="clip")
        == shingles
    )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(_isin_sorted(left, right))
