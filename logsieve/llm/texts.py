"""Column expressions and DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
)

# Number of low bits ``monotonically_increasing_id`` uses for the row number within a partition.
ROW_BITS = 33


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit(""))


def text_bytes(col_name: str = "text") -> Column:
    """Return the text column as UTF-8 bytes."""
    return text_or_empty(col_name).cast("binary")


def digest(value: Column) -> Column:
    """Return the 32-byte SHA-256 digest."""
    return unhex(sha2(value, 256))


def document_key() -> Column:
    """Build a null-safe join key from the id and text digest, avoiding skew on duplicate texts."""
    return struct("doc_id", digest(text_bytes()).alias("digest"))


def with_document_key(documents: DataFrame) -> DataFrame:
    """Add the ``document`` key and nest all columns under ``row`` to avoid name collisions."""
    return documents.select(document_key().alias("document"), struct("*").alias("row"))


def distinct_texts(documents: DataFrame, first_text_id: int = 0) -> DataFrame:
    """Return each distinct ``text`` as bytes, its count (``copies``) and minimum id (``first_id``).

    Duplicates are combined map-side. ``text_id`` is unique, but nondeterministic until persisted.
    """
    texts = documents.groupBy(text_bytes().alias("text")).agg(
        count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )
    return texts.withColumns(
        {
            "text_id": monotonically_increasing_id() + first_text_id,
            "digest": digest(col("text")),
            "n_bytes": octet_length("text").cast("long"),
        }
    )


def long_array(values: Iterable[int]) -> Column:
    """Build a bigint array literal that stays a single query plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero, without losing precision on large values."""
    return call_function("div", dividend, lit(divisor))
