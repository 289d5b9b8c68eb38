import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from logsieve.llm import jaccard, queries, queries_sql
from logsieve.llm.jaccard import (
    drop_near_duplicates,
    cluster_near_duplicates,
    overlap_upper_bounds,
    build_bitmap_signatures,
)
from logsieve.llm.shingles import build_shingle_sets
from tests.llm.corpora import (
    assert_matches_sql,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import rows


def shingles(text: str, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_clusters(texts: list[str], width: int, percent: int) -> list[tuple]:
    shingle_sets, labels = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def generate_similar_texts(rng: random.Random) -> list[str]:
    texts = [generate_text(seed, rng.randint(20, 120)) for seed in range(12)]
    for seed in range(200):
        words = apply_random_edits(
            rng.choice(texts), seed % 30, rng.randint(0, 4)
        ).split()
        texts.append(" ".join(words[: max(8, int(len(words) * rng.uniform(0.6, 1.3)))]))
    letters = (rng.sample("abcdefghijklmn", rng.randint(1, 9)) for _ in range(150))
    return [*texts, *map(" ".join, letters)]


def test_query_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.near_copies(spark, corpus_dir), queries_sql.NEAR_DUPLICATES, corpus_dir
    )


def test_query_counts_only_direct_links(spark, tmp_path):
    words = [f"w{i}" for i in range(104)]
    long, medium, short = (" ".join(words[:count]) for count in (104, 84, 68))
    sf_dir = write_tables(
        tmp_path, documents=[(1, long), (2, medium), *[(3, short)] * 2, (3, "")]
    )
    expected = [(1, 100, 1, 1), (2, 80, 1, 3), (3, 0, 3, 0), *[(3, 64, 1, 2)] * 2]
    assert rows(queries.near_copies(spark, sf_dir)) == expected


@given(
    st.lists(st.text("aAbÉé\0\x1c\x85 \v\n", max_size=60), max_size=5),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_overlap_counts(texts, width):
    hashes, offsets = build_shingle_sets(pa.array(["skipped", *texts])[1:], width)
    hashed = [hashes[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    shingle_sets = [shingles(text, width) for text in texts]
    assert [sorted(set(doc_hashes)) for doc_hashes in hashed] == hashed
    overlaps = [len(left & right) for left in shingle_sets for right in shingle_sets]
    assert [len({*left} & {*right}) for left in hashed for right in hashed] == overlaps


@given(
    st.sets(st.integers(0, 500), min_size=1), st.sets(st.integers(0, 500), min_size=1)
)
def test_bitmap_bound_never_underestimates_overlap(left, right):
    sizes = np.array([len(left), len(right)])
    bitmaps = build_bitmap_signatures(np.array([*left, *right], np.uint64), sizes)
    assert overlap_upper_bounds(bitmaps[0], bitmaps[1:], sizes.sum())[0] >= len(
        left & right
    )


@pytest.mark.parametrize("width, percent", [(5, 75), (1, 75), (2, 50)])
def test_clusters_match_brute_force_across_blocks_bands_and_tiles(
    spark, width, percent
):
    texts = generate_similar_texts(random.Random(width))
    df = documents(spark, list(enumerate(texts)))
    size_options = {"block_bytes": 8_000, "tile_shingles": 2_000}
    clusters_df = cluster_near_duplicates(
        df, width=width, percent=percent, **size_options
    )
    assert rows(clusters_df) == brute_force_clusters(texts, width, percent)


@pytest.mark.parametrize("width, percent", [(5, 75), (1, 60)])
def test_pairs_and_link_counts_match_brute_force(spark, width, percent):
    records = [
        *make_edge_case_documents(),
        *enumerate(generate_similar_texts(random.Random(width)), start=100),
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in records:
        ids_by_text[text or ""].append(doc_id)
    shingle_sets = {text: shingles(text, width) for text in ids_by_text}
    link_counts = {
        text: len(ids) - 1 if shingle_sets[text] else 0
        for text, ids in ids_by_text.items()
    }
    min_ids = {
        text: min(set(ids) - {None}, default=None) for text, ids in ids_by_text.items()
    }
    expected = []
    for left, right in combinations(filter(shingle_sets.get, ids_by_text), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        union = len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        if 100 * overlap >= percent * union:
            nodes = ((min_ids[text], len(ids_by_text[text])) for text in (left, right))
            low, high = sorted(nodes, key=lambda node: (node[0] is not None, node))
            expected.append((*low, *high, overlap, overlap / union))
            link_counts[left] += len(ids_by_text[right])
            link_counts[right] += len(ids_by_text[left])

    df = with_conflicting_columns(documents(spark, records))
    pairs_df = jaccard.similar_pairs(
        df, width, percent, block_bytes=200_000, tile_shingles=2_000
    )
    columns = (
        "one.doc_id",
        "one.copies",
        "other.doc_id AS other_id",
        "other.copies AS other_copies",
    )
    assert len(expected) > 100
    assert Counter(
        rows(pairs_df.selectExpr(*columns, "overlap", "similarity"))
    ) == Counter(expected)
    expected_counts = Counter(
        (doc_id, link_counts[text])
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )
    assert Counter(rows(jaccard.count_links(df, pairs_df))) == expected_counts
    clusters_df = jaccard.cluster_with_link_counts(
        df, width, percent, tile_shingles=2_000
    )
    assert Counter(rows(clusters_df, "doc_id", "n_links")) == expected_counts


def test_counts_links_in_large_cluster_without_materializing_pairs(spark, monkeypatch):
    grouped_data_cls = type(spark.range(0).groupBy())
    row_counts = []
    original_apply = grouped_data_cls.applyInArrow

    def apply_spy(*args):
        result_df = original_apply(*args)
        row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(grouped_data_cls, "applyInArrow", apply_spy)
    texts = [f"{generate_text(1, 100)} end{i}" for i in range(300)]
    clusters_df = jaccard.cluster_with_link_counts(
        documents(spark, list(enumerate(texts)))
    )
    assert set(rows(clusters_df, "component_id", "n_links")) == {(0, 299)}
    assert max(row_counts) <= 2 * len(texts)


def test_empty_input_produces_no_pairs(spark):
    df = documents(spark, [])
    pairs_df = jaccard.similar_pairs(df)
    assert pairs_df.isEmpty() and jaccard.count_links(df, pairs_df).isEmpty()


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [words[:104], words[:79], words[150:254], words[150:228]]
    clusters_df = cluster_near_duplicates(
        documents(spark, list(enumerate(map(" ".join, texts))))
    )
    assert rows(clusters_df) == [(0, 100, 0), (1, 75, 0), (2, 100, 2), (3, 74, 3)]


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    probe_counts = []
    original_compare = jaccard._compare

    def compare_spy(candidates_df, *args):
        probe_counts.append(candidates_df.filter("is_probe").count())
        return original_compare(candidates_df, *args)

    monkeypatch.setattr(jaccard, "_compare", compare_spy)
    texts = [generate_text(1, 150)] + [
        apply_random_edits(generate_text(1, 150), seed, 1) for seed in range(2_000)
    ]
    clusters_df = cluster_near_duplicates(documents(spark, list(enumerate(texts))))
    assert set(rows(clusters_df, "component_id")) == {(0,)}
    assert probe_counts[1] < 20


def test_dedup_keeps_one_full_row_per_cluster(spark):
    df = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert set(rows(deduped_df)) <= set(rows(df))
    ids = [doc_id for (doc_id,) in rows(deduped_df, "doc_id")]
    assert ids == [None, None, -5, 1, 2, 3, 7, 7, 8, 9, 10, 11]
