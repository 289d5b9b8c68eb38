"""Queries that apply each corpus operator to a full table and project comparable output columns.

Every query takes a SparkSession and a directory with the Parquet tables ``documents`` (doc_id,
text, lang, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and ``pages``
(page_id, url, html). See each operator's docstring for how it handles nulls and duplicate rows.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    struct,
    transform,
    when,
)

from logsieve.execution import add_optimizer_barrier, materialize, new_work_dir
from logsieve.llm import (
    decontamination,
    exact_dedup,
    jaccard,
    packing,
    quality,
    secret_scan,
    sharding,
    suffix_dedup,
    tokens,
    warc,
)
from logsieve.llm.texts import text_bytes
from logsieve.sources.inputs import read_input_with_inferred_schema as read_table

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1

SHARDS = 24

# Storage overhead per document, in addition to its text.
ID_BYTES = 8


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks of token ids, each with an ``ids_crc32`` checksum."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    chunks = tokens.tokenize_and_chunk(
        documents, path, SEQUENCE_TOKENS, EOS_TOKEN_ID, by_words=True
    )
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def fit_quality_model(spark: SparkSession, data_dir: str) -> quality.RuleEnsemble:
    """Fit a rule ensemble on the labels in the training split."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return quality.fit_rules(read_table(spark, data_dir, "documents"), labels)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in packed training sequences of up to 4,096 tokens."""
    chunks = tokenize_documents(read_table(spark, data_dir, "documents"))
    return packing.pack(chunks.drop("token_ids"), SEQUENCE_TOKENS)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return exact_dedup.mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts of live and example findings.

    A span covers the full match, so for an assignment it includes both the name and the value.
    ``source`` is treated as the owner and ``lang`` as a repository of that owner.
    """
    documents = read_table(spark, data_dir, "documents")
    scanned = secret_scan.scan_secrets(
        documents, repository=col("lang"), owner=col("source")
    )
    kinds = [pattern.kind for pattern in secret_scan.BASE_PATTERNS]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_span(finding: Column) -> Column:
        return concat_ws(":", finding["kind"], finding["match_start"], finding["end"])

    def format_spans(findings: Column) -> Column:
        return array_join(transform(findings, format_span), ",")

    def count_findings(field: str, values: list[str]) -> list[Column]:
        return [
            size(filter_findings(field, value)).cast("long").alias(f"n_{value}")
            for value in values
        ]

    return scanned.select(
        "doc_id",
        *count_findings("kind", kinds),
        sha2(format_spans(filter_findings("kind", *kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        *count_findings("verdict", ["live", "example"]),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with at most 20% of the item changed."""
    documents, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.mark_contaminated(documents, items)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 24 uniformly shuffled shards, balanced by row count."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.shard(documents, SHARDS).select(
        "doc_id",
        (octet_length(text_bytes()).cast("long") + ID_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, at Jaccard >= 0.75 on 5-word shingles."""
    return jaccard.cluster_with_link_counts(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is dropped by removing all repeated 400-byte substrings."""
    return suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, make them seekable, and summarize each record read back."""
    work_dir = new_work_dir(spark, "archives")
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), f"{work_dir}/whole"
    )
    if (
        failure := warc.normalize_archives(archives, f"{work_dir}/seekable")
        .dropna()
        .first()
    ):
        raise OSError(f"{failure.source}: {failure.error}")
    records = materialize(
        warc.read_records(warc.read_index(spark, f"{work_dir}/seekable")).select(
            "page_id",
            "record_type",
            coalesce("refers_to_record", "record_id").alias("response_id"),
            struct(
                "page_id",
                octet_length("payload").cast("long").alias("payload_bytes"),
                sha1("payload").alias("payload_digest"),
            ).alias("content"),
        )
    )
    is_response = col("record_type") == "response"
    responses = records.filter(is_response).select("response_id", "content").distinct()
    resolved = records.drop("content").join(
        add_optimizer_barrier(responses), "response_id", "left"
    )
    return resolved.select(
        "page_id",
        "content.payload_bytes",
        "content.payload_digest",
        "record_type",
        when(~is_response, col("content.page_id")).alias("refers_to"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be good prose, using rules fit on 75% of the labels."""
    scored = fit_quality_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
