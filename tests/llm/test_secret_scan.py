import hashlib
import random
import re

from pyspark.sql.functions import col

from logsieve.llm import queries
from logsieve.llm.secret_scan import scan_secrets
from tests.llm.corpora import (
    documents,
    read_rows,
    with_conflicting_columns,
    write_tables,
)
from tests.support import sort_rows, rows

BASE_COLUMNS = "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]

# All credentials in this file are synthetic test data.
RANDOM = "q7Lm2Xv9Rt4Bn8Zc1Kd5"
OTHER_RANDOM = "Hw3Jp6Fs0Gy8Ua2Ne7Vi"


def reference_base_findings(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, regex, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = (sum(span[2] == kind for span in spans) for kind, *_ in SECRET_RULES)
    return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()


def assert_base_spans_match_reference(spark, sf_dir: str) -> None:
    expected = (
        reference_base_findings(*row)
        for row in read_rows(sf_dir, "documents", "doc_id", "text")
    )
    assert rows(queries.secret_spans(spark, sf_dir), *BASE_COLUMNS) == sort_rows(
        expected
    )


def findings(spark, records: list[tuple], *fields: str) -> dict[int, list[tuple]]:
    df = with_conflicting_columns(documents(spark, records))
    results = scan_secrets(df, repository=col("lang"), owner=col("source")).collect()
    return {
        doc_id: [tuple(match[name] for name in fields) for match in matches]
        for doc_id, matches in results
    }


def test_query_matches_regex_reference(spark, corpus_dir):
    assert_base_spans_match_reference(spark, corpus_dir)


def test_spans_match_reference_for_adjacent_overlapping_and_invalid_candidates(
    spark, tmp_path
):
    rng = random.Random(1)
    parts = [
        *"token PassWD api_key toKen paſswd AKIA : = = ' \" 🙂 é".split(),
        " ",
        "\n",
    ]
    parts += ["ABCDEF", "012345", "abcdef01", "0123456789abcdef", "0123456789abcde"]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(400)]
    texts += [
        "token:token:abcdefgh",
        "token=" + "a" * 100_000,
        "secret=12345678 " * 5_000,
    ]
    records = [*enumerate(texts), (None, texts[-1]), (0, texts[0]), (0, texts[1])]
    assert_base_spans_match_reference(spark, write_tables(tmp_path, documents=records))


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    expected_spans = {
        "password=12345678": "assign:0:17",
        "password=1234567": "",
        f'🙂 "API_Key" : "{"0a" * 16}"': "assign:3:47,hex:15:47",
        f"token=1 secret=AKIA{'Z' * 12} {RANDOM}": "assign:8:31,access:15:31,owned:32:52",
        f"token={OTHER_RANDOM}": "assign:0:26",
    }
    sf_dir = write_tables(tmp_path, documents=list(enumerate(expected_spans)))
    actual = rows(queries.secret_spans(spark, sf_dir), "doc_id", "spans")
    assert actual == list(enumerate(expected_spans.values()))


def test_classifies_examples_by_distinct_owners_not_occurrences(spark):
    records = [
        *((n, f"token={RANDOM}", f"repository {n % 5}", "ann") for n in range(50)),
        *((100 + n, f"secret: {OTHER_RANDOM}", "docs", f"owner {n}") for n in range(3)),
        (200, "api_key=Zr5Tq8Wm1Xk4", "app", "ann"),
        (201, "api_key=Zr5Tq8Wm1Xk4", None, None),
        (300, "password=aaaabbbb token=YOUR_TOKEN_GOES_HERE_42", "app", "bo"),
    ]
    actual = findings(spark, records, "repositories", "owners", "verdict")
    assert actual[0] == [(5, 1, "live")]
    assert actual[100] == [(3, 3, "example")]
    assert actual[200] == [(2, 2, "shared")]
    assert actual[300] == [(1, 1, "weak"), (1, 1, "example")]


def test_reports_standalone_random_string_unless_shared_by_many_owners(spark):
    records = [
        (
            1,
            f"🙂 {RANDOM} {OTHER_RANDOM} Donaudampfschifffahrtsgesellschaft",
            "app",
            "ann",
        ),
        (2, f"{OTHER_RANDOM} token={RANDOM[::-1]}", "app", "bo"),
    ]
    records += [(3 + n, OTHER_RANDOM[::-1], "docs", f"owner {n}") for n in range(3)]
    assert findings(spark, records, "kind", "start", "end", "verdict") == {
        1: [("owned", 2, 22, "live"), ("owned", 23, 43, "shared")],
        2: [("owned", 0, 20, "shared"), ("assign", 27, 47, "live")],
        **dict.fromkeys((3, 4, 5), []),
    }


def test_spans_include_slashes_in_keys_but_not_in_paths(spark):
    expected_spans = {
        "key Zr5Tq8Wm1Xk4/b7Nc2Vd9/Lp3Gf6Hs0Jy end": [(4, 37)],
        f"{RANDOM}/x8Q": [(0, 24)],
        f"https://host.org/v1/{OTHER_RANDOM}": [(20, 40)],
        f"/srv/keys/{OTHER_RANDOM}": [(10, 30)],
        "src/main/java/Http2Client 2024/01/15/Report_final-v2": [],
        f"token={RANDOM[::-1]}/x8Q": [(6, 30)],
    }
    records = [
        (doc_id, text, "app", "ann") for doc_id, text in enumerate(expected_spans)
    ]
    assert findings(spark, records, "start", "end") == dict(
        enumerate(expected_spans.values())
    )
