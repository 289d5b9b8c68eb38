from collections import Counter

from logsieve.llm import queries, queries_sql
from logsieve.llm.exact_dedup import (
    KEY_BITS,
    Directory,
    HashIndex,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tests.llm.corpora import (
    assert_matches_sql,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows


def test_query_matches_sql(spark, corpus_dir):
    result_df = queries.exact_duplicates(spark, corpus_dir)
    assert_matches_sql(result_df, queries_sql.EXACT_DUPLICATES, corpus_dir)


def test_directory_doubles_only_when_splitting_bucket_at_global_depth():
    directory = Directory().split({1}).split({3})
    assert directory.slots == (2, 2, 6, 7)
    assert directory.split({2}).slots == (4, 5, 6, 7)
    assert directory.split({6}).slots == (2, 2, 2, 2, 12, 13, 7, 7)


def test_oversized_buckets_are_split_by_key_range(spark, tmp_path):
    batch_df = documents(
        spark, [(doc_id, generate_text(doc_id, 10)) for doc_id in range(200)]
    )
    index = HashIndex(spark, str(tmp_path), bucket_bytes=5_000).insert(batch_df)
    entries = rows(index.entries(), "bucket", "key", "n_bytes")
    bucket_sizes = Counter()
    for bucket, key, size in entries:
        assert (key | 1 << KEY_BITS) >> (KEY_BITS + 1 - bucket.bit_length()) == bucket
        bucket_sizes[bucket] += size
    assert len(entries) == 200
    assert index.directory.depth >= 3
    assert max(bucket_sizes.values()) <= 5_000


def test_hash_collisions_are_chained_not_merged(spark, tmp_path):
    batch_df = documents(
        spark, [(doc_id, generate_text(doc_id % 40, 5)) for doc_id in range(100)]
    )
    entries_df = HashIndex(spark, str(tmp_path), key_bits=2).insert(batch_df).entries()
    chain_lengths = Counter(key for key, _ in rows(entries_df, "key", "link"))
    assert len(chain_lengths) == 4
    assert rows(entries_df, "key", "link") == [
        (k, n) for k in chain_lengths for n in range(chain_lengths[k])
    ]
    assert rows(mark_exact_duplicates(batch_df, key_bits=2, bucket_bytes=500)) == rows(
        mark_exact_duplicates(batch_df)
    )


def test_reopened_index_accepts_new_batches_and_rewrites_only_affected_buckets(
    spark, tmp_path
):
    initial_batch = [(doc_id, generate_text(doc_id, 10)) for doc_id in range(100)]
    new_batches = [(500, generate_text(3, 10))], [
        (600 + n, generate_text(n + 50, 10)) for n in range(100)
    ]
    HashIndex(spark, str(tmp_path), bucket_bytes=5_000).insert(
        documents(spark, initial_batch)
    )
    initial_bucket_dirs = set(tmp_path.glob("*/bucket=*"))

    HashIndex(spark, str(tmp_path), bucket_bytes=5_000).insert(
        documents(spark, new_batches[0])
    )
    assert len(set(tmp_path.glob("*/bucket=*")) - initial_bucket_dirs) == 1

    index = HashIndex(spark, str(tmp_path), bucket_bytes=5_000).insert(
        documents(spark, new_batches[1])
    )
    expected_df = drop_exact_duplicates(
        documents(spark, initial_batch + new_batches[0] + new_batches[1])
    )
    assert rows(index.survivors()) == rows(expected_df)
    assert sum(copies for (copies,) in rows(index.entries(), "copies")) == 201


def test_skewed_duplicate_group_is_not_split(spark):
    records = [
        (doc_id, generate_text(doc_id if doc_id < 50 else 0, 10))
        for doc_id in range(3_000)
    ]
    marked_df = mark_exact_duplicates(documents(spark, records), bucket_bytes=4_000)
    group_counts = Counter(rows(marked_df, "keep_id", "group_size"))
    assert group_counts == {(2_999, 2_951): 2_951} | {(n, 1): 1 for n in range(1, 50)}


def test_deduplication_preserves_schema_and_row_values(spark):
    documents_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_documents(), (20, None, "xx")])
    )
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert set(rows(deduplicated_df)) <= set(rows(documents_df))
    doc_ids = [doc_id for (doc_id,) in rows(deduplicated_df, "doc_id")]
    assert doc_ids == [None, -5, 3, 4, 6, 7, 7, 8, 9, 10, 11, 20, 2**63 - 1]


def test_named_batch_insert_is_idempotent(spark, tmp_path):
    batch_df = documents(spark, [(1, "a"), (2, "a"), (3, "b")])
    for batch_name in ("monday", "tuesday", "monday"):
        index = HashIndex(spark, str(tmp_path)).insert(batch_df, batch_name)
    assert rows(index.entries(), "text", "copies") == [("a", 4), ("b", 2)]
