"""Five-stage pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py FOLDER_WITH_TABLES OUTPUT_FOLDER [--work SHARED_FOLDER]

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. All stages except the last filter rows and preserve the input columns,
regardless of their names. Null text is treated as empty, IDs may be null or duplicated, text is
never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logsieve.execution import new_work_dir
from logsieve.llm import decontamination, exact_dedup, jaccard, packing, queries
from logsieve.llm.workspace import Workspace
from logsieve.session import build_session
from logsieve.sources.inputs import read_input_with_inferred_schema


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and drop rows scoring below 0.7."""
    return queries.fit_quality_model(spark, sf_dir).keep(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest ID."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (5-word shingle Jaccard >= 0.75), keeping each cluster's smallest ID."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item with at most 20% of its words changed."""
    return decontamination.drop_contaminated(
        docs, read_input_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and position in a 4,096-token sequence."""
    return packing.pack(queries.tokenize_documents(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_prose),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, passing intermediate results through shared storage.

    Completed stages and their row counts are recorded in ``work`` (a new directory by default).
    Pass the directory of a failed run to resume after its last completed stage. The input tables
    must not change between runs.
    """
    workspace = Workspace(spark, work or new_work_dir(spark, "corpus"))
    manifest = workspace.read_manifest() or {"input": sf_dir, "rows": {}, "table": None}
    if manifest["input"] != sf_dir:
        raise ValueError(
            f"{workspace.folder} holds a run on {manifest['input']}, not on {sf_dir}"
        )

    def load_latest_table() -> DataFrame:
        if manifest["table"] is None:
            return read_input_with_inferred_schema(spark, sf_dir, "documents")
        return workspace.load(
            manifest["table"], schema=StructType.fromJson(manifest["schema"])
        )

    for name, stage in STAGES[len(manifest["rows"]) :]:
        result_df = stage(spark, load_latest_table(), sf_dir)
        previous_table = manifest["table"]
        manifest.update(
            table=workspace.save(result_df, name), schema=result_df.schema.jsonValue()
        )
        manifest["rows"][name] = load_latest_table().count()
        workspace.commit(manifest)
        workspace.discard(previous_table)
    return load_latest_table()


def main() -> None:
    """Run the pipeline, write the assembled sequences and print each stage's row count."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--work", help="shared folder for the stages; name it again to resume"
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    work_dir = args.work or new_work_dir(spark, "corpus")
    packing.assemble_sequences(run(spark, args.tables, work_dir)).write.parquet(
        args.output
    )
    for name, count in Workspace(spark, work_dir).read_manifest()["rows"].items():
        print(f"{name}: {count} rows")


if __name__ == "__main__":
    main()
