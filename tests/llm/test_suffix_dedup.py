import hashlib
import random
import re
from collections import Counter

import pytest

from logsieve.llm import queries
from logsieve.llm.suffix_dedup import SuffixIndex, remove_spans, remove_repeats
from logsieve.llm.workspace import Workspace
from tests.llm.corpora import (
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows


def reference_substring_dedup(records: list[tuple], length: int) -> list[tuple]:
    """Return each row's ID, size, duplicate spans and remaining bytes by counting all windows."""
    texts = [(text or "").encode() for _, text in records]
    window_hashes = [
        [hash(t[i : i + length]) for i in range(len(t) - length + 1)] for t in texts
    ]
    counts = Counter(h for doc_hashes in window_hashes for h in doc_hashes)
    results = []
    for (doc_id, _), text, doc_hashes in zip(records, texts, window_hashes):
        mask = bytearray(len(text))
        for start in (start for start, h in enumerate(doc_hashes) if counts[h] > 1):
            mask[start : start + length] = b"x" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        remaining = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        results.append((doc_id, len(text), spans, remaining))
    return sort_rows(results)


def test_query_matches_brute_force(spark, corpus_dir):
    records = read_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_substring_dedup(records, 400)
    ]
    assert rows(queries.repeated_passages(spark, corpus_dir)) == sort_rows(expected)


@pytest.mark.parametrize("task_suffixes", [10**4, 40])
def test_overlapping_periodic_and_frequent_repeats_match_reference(
    spark, task_suffixes
):
    rng = random.Random(task_suffixes)
    passages = [generate_text(seed, 5) for seed in range(4)] + [
        "a" * 23,
        "ab" * 20,
        "\0" * 9,
        "é" * 7,
    ]
    texts = [
        "".join(
            rng.choice(passages)[rng.randint(0, 6) :] + rng.choice(["", "a", "b", "\0"])
            for _ in range(rng.randint(0, 4))
        )
        for _ in range(300)
    ]
    texts += ["".join(rng.choices("ab", k=400)) for _ in range(20)]
    records = list(enumerate(texts))
    df = with_conflicting_columns(documents(spark, records))
    deduped_df = remove_repeats(
        df, length=24, head=8, batches=2, task_suffixes=task_suffixes
    )
    assert rows(deduped_df) == reference_substring_dedup(records, 24)


def test_repeats_require_minimum_length_and_respect_document_boundaries(spark):
    first, second, third = (
        generate_text(seed, 200).encode("ascii", "ignore").decode() for seed in range(3)
    )
    texts = [
        f"<{first[:400]}>",
        f"[{first[:400]}]",
        f"<{second[:399]}>",
        f"[{second[:399]}]",
    ]
    texts += [third[:300], third[300:600], third[:600], "z" * 400, "y" * 401]
    deduped_df = remove_repeats(documents(spark, list(enumerate(texts))), batches=1)
    sizes = [len(remaining) for _, remaining in rows(deduped_df, "doc_id", "kept")]
    assert sizes == [2, 2, 401, 401, 300, 300, 600, 400, 0]


def test_reopened_index_compacts_levels_and_finds_cross_batch_repeats(spark, tmp_path):
    records, level_counts = [], []
    for batch in range(5):
        batch_records = [
            (10 * batch + n, generate_text(10 * batch + n, 1_000)) for n in range(5)
        ]
        batch_records.append(
            (100 + batch, f"{batch} {generate_text(batch % 3 + 100, 100)} {batch}")
        )
        index = SuffixIndex(Workspace(spark, str(tmp_path))).add(
            documents(spark, batch_records)
        )
        records += batch_records
        level_counts.append(len(index.level_sizes))
    assert level_counts == [1, 1, 2, 1, 2]
    actual = rows(remove_spans(documents(spark, records), index.repeats()))
    assert actual == reference_substring_dedup(records, 400)
    assert [doc_id for doc_id, _, spans, _ in actual if spans] == [100, 101, 103, 104]


def test_adding_named_batch_is_idempotent(spark, tmp_path):
    batch_df = documents(
        spark, [(1, generate_text(1, 200)), (2, generate_text(2, 200))]
    )
    for _ in range(2):
        index = SuffixIndex(Workspace(spark, str(tmp_path))).add(batch_df, "monday")
    assert index.repeats().isEmpty()
    assert index.add(batch_df, "tuesday").repeats().count() == 2
