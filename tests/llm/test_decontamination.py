import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from logsieve.llm import queries
from logsieve.llm.decontamination import find_best_match, drop_contaminated, find_leaks
from tests.llm.corpora import (
    SCHEMAS,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import data_dir, frame, rows


def reference_best_match(pattern: list, text: list) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, word in enumerate(text, start=1):
        prev_column, column = column, [0]
        for row, pattern_word in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (word != pattern_word),
                    prev_column[row + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def leaks(spark, texts: list[str], items: list[str], **options) -> list[tuple]:
    benchmark_df = frame(spark, SCHEMAS["benchmark"], enumerate(items))
    leaks_df = find_leaks(
        documents(spark, list(enumerate(texts))), benchmark_df, **options
    )
    return rows(leaks_df, "document.doc_id", "item_id", "distance", "end_word")


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_dp_reference(pattern, text):
    assert find_best_match(pattern, text) == reference_best_match(pattern, text)


@pytest.mark.parametrize("percent, block_bytes", [(0, 10**6), (20, 900), (45, 10**6)])
def test_finds_exactly_the_matches_within_max_edit_distance(
    spark, percent, block_bytes
):
    rng = random.Random(percent)
    items, texts = (
        [rng.choices("abcd", k=rng.randint(1, max_words)) for _ in range(count)]
        for max_words, count in ((22, 25), (70, 60))
    )
    expected = [
        (doc_id, item_id, *match)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (match := reference_best_match(item, text))[0] <= len(item) * percent // 100
    ]
    string_inputs = (list(map(" ".join, word_lists)) for word_lists in (texts, items))
    assert (
        leaks(spark, *string_inputs, error_percent=percent, block_bytes=block_bytes)
        == expected
    )


def test_large_benchmark_is_joined_without_collecting_to_driver(spark, monkeypatch):
    item = generate_text(1, 40)
    texts = [
        f"{generate_text(2, 300)} {apply_random_edits(item, 1, 5)} {generate_text(3, 50)}",
        item,
        item,
        None,
        generate_text(4, 60),
    ]
    documents_df = documents(spark, list(zip((1, None, None, 2, 3), texts)))
    benchmark_df = frame(
        spark, SCHEMAS["benchmark"], [(1, item), (1, item), (None, item), (2, ""), (3,)]
    )
    expected = rows(find_leaks(documents_df, benchmark_df))
    with monkeypatch.context() as patch:
        for method in ("toLocalIterator", "toArrow"):
            patch.setattr(
                type(benchmark_df),
                method,
                lambda _: pytest.fail("the items were collected"),
            )
        joined_df = find_leaks(documents_df, benchmark_df, block_bytes=100)
    assert len(expected) == 9
    assert rows(joined_df) == expected


def test_matching_tolerates_case_punctuation_and_small_edits(spark):
    item = generate_text(1, 40)
    chinese_item = "这是一个为测试而编造的句子"
    words = item.split()
    texts = [
        "«" + "»,\n«".join(words).upper() + "»",
        f"{generate_text(2, 200_000)} {apply_random_edits(item, 1, 8)}",
        " ".join(words[:20]),
        " ".join(words[20:]),
        f"前言。{chinese_item[:5]}，{chinese_item[5:]}后记",
    ]
    matches = leaks(spark, texts, [item, chinese_item])
    assert [match[:2] for match in matches] == [(0, 0), (1, 0), (4, 1)]


def test_query_flags_only_documents_containing_a_benchmark_item(spark):
    input_dir = data_dir("sf0.01")

    def normalize(text: str) -> str:
        return re.sub(r"\W+", "", text.casefold())

    items = [normalize(text) for (text,) in read_rows(input_dir, "benchmark", "text")]
    texts = [
        (doc_id, normalize(text))
        for doc_id, text in read_rows(input_dir, "documents", "doc_id", "text")
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        rows(queries.contaminated_documents(spark, input_dir), "doc_id", "contaminated")
        == expected
    )


def test_query_returns_one_result_per_input_row(spark, corpus_dir):
    result_df = queries.contaminated_documents(spark, corpus_dir)
    assert rows(result_df, "doc_id") == read_rows(corpus_dir, "documents", "doc_id")


def test_drops_contaminated_rows_by_text_not_doc_id(spark):
    documents_df = with_conflicting_columns(
        documents(spark, make_edge_case_documents())
    )
    leaked_texts = generate_text(3, 70), generate_text(4, 80)
    benchmark_df = frame(
        spark,
        SCHEMAS["benchmark"],
        [(1, leaked_texts[0]), (None, leaked_texts[1]), (2, ""), (3,)],
    )
    assert rows(drop_contaminated(documents_df, benchmark_df)) == [
        r for r in rows(documents_df) if r[1] not in leaked_texts
    ]
    assert rows(drop_contaminated(documents_df, benchmark_df.limit(0))) == rows(
        documents_df
    )
