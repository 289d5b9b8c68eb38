"""Small corpora, all made up for the tests."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_arrow_table, assert_same_rows, frame, rows

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}
SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": {"doc_id": "bigint", "quality": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row key bucket owner copies document digest size group score statistics kept words lines node "
    "payload content item rank target hex a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ne su tra vé zü on ir bel dos".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, deletions or insertions to ``text``."""
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        position = rng.randrange(len(words))
        new_word = f"new{seed}x{i}"
        words[position : position + 1] = rng.choice(
            [[new_word], [], [new_word, words[position]]]
        )
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return documents with nulls, empty and very long texts, ties, and duplicate rows and IDs."""
    base_text = generate_text(1, 120)
    other_text = generate_text(2, 90)
    return [
        (1, None, "en", "a"),
        (2, "", None, None),
        (3, " \t\n ", "en", "a"),
        (4, base_text, "en", "a"),
        (4, base_text, "en", "a"),
        (None, base_text, "de", "b"),
        (-5, base_text.upper().replace("É", "é").replace("Ü", "ü"), "en", "c"),
        (6, apply_random_edits(base_text, 1, 1), "en", None),
        (7, other_text, "fr", "b"),
        (7, generate_text(3, 70), "fr", "b"),
        (None, generate_text(4, 80), None, "c"),
        (None, None, None, None),
        (8, generate_text(5, 150_000), "en", "a"),
        (9, "x" * 30_000, "en", "a"),
        (10, "na " * 4_000, "en", "b"),
        (11, "nul\0byte 🙂 你好 e\u0301 \u00a0 <|endoftext|>", "zh", "c"),
        (2**63 - 1, other_text + " end", "fr", "c"),
    ]


def documents(spark: SparkSession, records: list[tuple]) -> DataFrame:
    return frame(spark, DOCUMENT_SCHEMA, records)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every table as Parquet. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_rows(input_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return rows(pq.read_table(f"{input_dir}/{table_name}.parquet"), *columns)


def assert_matches_sql(result_df: DataFrame, sql: str, input_dir: str) -> None:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert_same_rows(rows(result_df), rows(expected))
