"""All messages here are made up for the tests."""

import random
import textwrap

from logsieve.llm.quotations import format_chats, link_replies
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import frame, rows

MESSAGE_SCHEMA = {
    "message_id": "bigint",
    "sent_at": "bigint",
    "role": "string",
    "text": "string",
}
QUESTION = (
    "How do I rotate the keys of a running cluster? Nothing in the manual covers it."
)
ANSWER = "Restart one node after another with both keys listed."


def quote(text: str) -> str:
    return textwrap.indent(text, "> ", lambda line: True)


def run_link_replies(spark, records: list[tuple]):
    return link_replies(with_conflicting_columns(frame(spark, MESSAGE_SCHEMA, records)))


def test_reconstructs_interleaved_threads_in_reply_order(spark):
    rng, parents, messages = random.Random(1), [], []
    for i in range(150):
        # Build a deep reply chain, then mix a high fan-out parent with random parents.
        random_parent = rng.choice([None, 3, rng.randrange(i + 1) - 1])
        parent = i - 1 if i < 35 else random_parent
        parents.append(None if parent == -1 else parent)
        quoted = (
            ""
            if parents[-1] is None
            else f"Someone wrote:\n{quote(messages[parent])}\n"
        )
        messages.append(f"{quoted}{generate_text(i, 12)}.")

    def visit(node: int, depth: int) -> list[tuple]:
        replies = (child for child, parent in enumerate(parents) if parent == node)
        return [
            (node, depth),
            *(step for child in replies for step in visit(child, depth + 1)),
        ]

    expected = [
        (root, position, depth, node, parents[node], f"{generate_text(node, 12)}.")
        for root, parent in enumerate(parents)
        if parent is None
        for position, (node, depth) in enumerate(visit(root, 0))
    ]
    linked_df = run_link_replies(
        spark, [(i, i, "user", text) for i, text in enumerate(messages)]
    )
    assert rows(linked_df.drop("thread", "role")) == expected


def test_handles_rewrapped_quotes_trimmed_quotes_and_missing_parents(spark):
    missing_text = (
        "This answer never reached the archive, although it was a good one. Thanks."
    )
    records = [
        (1, 10, "user", QUESTION),
        (2, 20, "user", "Thanks."),
        (3, 30, "user", f"{quote(textwrap.fill(QUESTION.upper(), 20))}\r\n{ANSWER}"),
        (4, 40, "user", "Same here.\n\n>Nothing in the manual covers it"),
        (5, 50, "user", f">> {QUESTION}\n> {missing_text}\nAgreed."),
        (6, 60, "user", f"> {missing_text}\nWho asked?"),
        (7, 70, "user", f" > > {QUESTION}\n> {ANSWER}\nThat worked."),
        (8, 5, "user", f"> {QUESTION}\nQuoted before it was written."),
        (9, 80, "user", QUESTION),
        (10, 90, "user", f"> {QUESTION}\n{QUESTION}"),
    ]
    parents = dict(rows(run_link_replies(spark, records), "message_id", "parent_id"))
    assert parents == {
        1: None,
        2: None,
        3: 1,
        4: 1,
        5: 1,
        6: None,
        7: 3,
        8: None,
        9: None,
        10: 9,
    }


def test_later_message_with_same_footer_does_not_outrank_true_parent(spark):
    footer = f"{generate_text(1, 50)}."
    records = [
        (1, 1, "user", f"Hello. Is the build broken? {footer}"),
        (2, 2, "user", f"Lunch is at noon. {footer}"),
        (3, 3, "user", quote(f"Hello. Is the build broken? {footer}") + "\nYes."),
        (4, 4, "user", quote(f"Is the build broken? {footer}") + "\nNo."),
        (5, 5, "user", quote(footer)),
    ]
    parents = dict(rows(run_link_replies(spark, records), "message_id", "parent_id"))
    assert parents == {1: None, 2: None, 3: 1, 4: 1, 5: 2}


def test_nested_quotes_disambiguate_identical_answers(spark):
    first = f"> {QUESTION}\n{ANSWER}"
    second = f"> How do I renew a certificate?\n{ANSWER}"
    messages = [
        QUESTION,
        "How do I renew a certificate?",
        first,
        second,
        quote(first),
        quote(second),
    ]
    linked_df = run_link_replies(
        spark, [(i, i, "user", text) for i, text in enumerate(messages)]
    )
    assert rows(linked_df, "message_id", "parent_id")[2:] == [
        (2, 0),
        (3, 1),
        (4, 2),
        (5, 3),
    ]


def test_parents_match_brute_force_scoring(spark):
    rng = random.Random(2)
    sentences = [
        letter * rng.choice([5, 10, 20, 30]) for letter in "abcdefghijklmnopqrstuvwx"
    ]
    authored, quoted = (
        [
            set(rng.choices(sentences, range(1, 25), k=rng.randint(1, 6)))
            for _ in range(300)
        ]
        for _ in range(2)
    )

    def find_parent(node: int) -> int | None:
        quotes = quoted[node]
        scores = (
            (len("".join(quotes & authored[n])), quotes == authored[n], n)
            for n in range(node)
        )
        matched_chars, _, best_id = max(scores, default=(0, False, None))
        return best_id if matched_chars >= min(40, len("".join(quotes)) / 2) else None

    messages = [
        f"> {'. '.join(quotes)}\n{'. '.join(body)}"
        for quotes, body in zip(quoted, authored)
    ]
    linked_df = run_link_replies(
        spark, [(i, i, "user", text) for i, text in enumerate(messages)]
    )
    assert rows(linked_df, "message_id", "parent_id") == [
        (node, find_parent(node)) for node in range(300)
    ]


def test_sentences_split_on_punctuation_and_blank_lines_and_match_case_insensitively(
    spark,
):
    records = [
        (1, 1, "user", "Die Straße ist gesperrt! Ο δρόμος μας κλείνει."),
        (2, 2, "user", "> DIE STRASSE IST GESPERRT"),
        (3, 3, "user", "> Ο ΔΡΌΜΟΣ ΜΑΣ ΚΛΕΊΝΕΙ"),
        (4, 4, "user", "A heading\n \t\nVersion 3.14 is out.你好。再见"),
        (5, 5, "user", "\t> a heading"),
        (6, 6, "user", "> 再见"),
        (7, 7, "user", "> Version 3"),
        (8, 8, "user", "a.b\n" * 50_000),
        (9, 9, "user", quote("A B " * 50_000)),
    ]
    parents = dict(rows(run_link_replies(spark, records), "message_id", "parent_id"))
    assert parents == {1: None, 2: 1, 3: 1, 4: None, 5: 4, 6: 4, 7: None, 8: None, 9: 8}


def test_orders_edge_case_rows_and_splits_long_chats(spark):
    long_text = generate_text(1, 100_000)
    records = [
        (None, None, None, QUESTION),
        *[(2, 1, "assistant", f"Sam wrote:\n\n> {QUESTION}\n\n{ANSWER}")] * 2,
        (2, 1, "user", f"> {QUESTION}"),
        (3, 1, "user", None),
        (4, 1, "user", ">" * 20_000),
        (5, 2, "user", long_text),
        (6, 2, "user", f"> {long_text}\n  indented"),
    ]
    first_part = f"<|unknown|>\n{QUESTION}<|end|>\n<|assistant|>\n{ANSWER}<|end|>\n"
    assert rows(format_chats(run_link_replies(spark, records), turns_per_part=2)) == [
        (None, 0, 2, [None, 2], first_part),
        (None, 1, 1, [2], "<|user|>\n<|end|>\n"),
        (3, 0, 1, [3], "<|user|>\n<|end|>\n"),
        (4, 0, 1, [4], "<|user|>\n<|end|>\n"),
        (
            5,
            0,
            2,
            [5, 6],
            f"<|user|>\n{long_text}<|end|>\n<|user|>\n  indented<|end|>\n",
        ),
    ]


def test_empty_input_produces_no_chats(spark):
    assert rows(format_chats(run_link_replies(spark, []))) == []
