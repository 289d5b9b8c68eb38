"""Derive model version metadata from the model store's object listing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    lead,
    least,
    lit,
    regexp_extract,
    row_number,
    when,
    zeroifnull,
)

from logsieve.execution import compute_once
from logsieve.functions.strict_json import (
    mark_strings,
    extract_marked_integer,
    extract_marked_string,
    parse_object,
)

MANIFEST = "manifest.json"


def parse_version_from_path() -> Column:
    """Extract N from the ``v<N>/`` prefix of ``object_path``, or null if it does not match."""
    return regexp_extract("object_path", r"\Av(\d{1,9})/", 1).try_cast("int")


def with_version(objects: DataFrame) -> DataFrame:
    """Add ``model_version`` and drop objects that do not belong to a version."""
    return objects.withColumn("model_version", parse_version_from_path()).dropna(
        subset="model_version"
    )


def parse_manifests(objects: DataFrame) -> DataFrame:
    """Return one row of parsed fields for each version with a valid manifest ``body``."""
    manifest_path = concat(lit("v"), "model_version", lit(f"/{MANIFEST}"))
    manifests = with_version(objects).filter(col("object_path") == manifest_path)
    keys = ("anomaly_mode", "rows_since_retrain", "batch_training_rows")
    parsed = compute_once(
        manifests, members=parse_object(col("body"), keys, mark_strings)
    )
    members = col("members")
    return parsed.filter(members.isNotNull()).select(
        "model_version",
        extract_marked_string(members["anomaly_mode"], col("body")).alias(
            "anomaly_mode"
        ),
        zeroifnull(extract_marked_integer(members["rows_since_retrain"])).alias(
            "rows_since_retrain"
        ),
        extract_marked_integer(members["batch_training_rows"]).alias(
            "batch_training_rows"
        ),
    )


def build_model_catalog(objects: DataFrame) -> DataFrame:
    """Return one row per version, flagging the latest with a valid manifest as ``is_current``."""
    sizes = with_version(objects).groupBy("model_version")
    sizes = sizes.agg(
        count("*").alias("files"), F.sum("size_bytes").alias("size_bytes")
    )
    has_manifest = col("rows_since_retrain").isNotNull()
    recency_window = Window.orderBy(desc("model_version"))
    return sizes.join(parse_manifests(objects), "model_version", "left").select(
        "model_version",
        "files",
        "size_bytes",
        row_number().over(recency_window).alias("recency_rank"),
        has_manifest.alias("has_manifest"),
        "anomaly_mode",
        "rows_since_retrain",
        (has_manifest & (count_if(has_manifest).over(recency_window) == 1)).alias(
            "is_current"
        ),
    )


def compute_role_intervals(objects: DataFrame) -> DataFrame:
    """Compute each version's ``since``/``until`` interval per ``role`` (latest or previous).

    A version is created with its earliest object. Versions may arrive out of order, but the highest
    and second-highest numbers never decrease, so a version has at most one interval per role.
    """
    creation_times = (
        with_version(objects)
        .groupBy("model_version")
        .agg(F.min("modified_at").alias("born"))
    )
    creation_window = Window.orderBy("born", "model_version")
    prior_max_version = F.max("model_version").over(
        creation_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    superseded_version = when(
        prior_max_version.isNotNull(), least("model_version", prior_max_version)
    )
    role_versions = creation_times.withColumn("overtaken", superseded_version).select(
        "born",
        F.max("model_version").over(creation_window).alias("latest"),
        F.max("overtaken").over(creation_window).alias("previous"),
    )
    intervals = (
        role_versions.unpivot("born", ["latest", "previous"], "role", "model_version")
        .dropna()
        .groupBy("role", "model_version")
        .agg(F.min("born").alias("since"))
    )
    role_window = Window.partitionBy("role").orderBy("model_version")
    return intervals.withColumn("until", lead("since").over(role_window))
