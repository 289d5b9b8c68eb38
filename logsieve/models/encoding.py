"""Feature encoding: six numeric features, followed by the one-hot encoded endpoint and method.

Endpoints are client-supplied and have unbounded cardinality, so the vocabulary is kept as a
DataFrame and joined. ``StringIndexer`` would collect it to the driver.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    count,
    count_if,
    desc,
    lit,
)

from logsieve.execution import with_join_hint, materialize, estimate_total_bytes
from logsieve.operators.features import categorical_features
from logsieve.operators.running import with_range_partitioned_sums
from logsieve.schemas import FEATURE_SCHEMA
from logsieve.sources.table import Table

NUMERIC_INPUTS = tuple(FEATURE_SCHEMA)
INDEX_COLUMNS = {"endpoint": "endpoint_index", "http_method": "method_index"}
INPUTS = (*NUMERIC_INPUTS, *INDEX_COLUMNS.values())

# Use dense vectors up to this many categories to avoid a sparse index search at every tree split.
_DENSE_CATEGORIES = 56

_VOCABULARY_FIELDS = {
    "feature": "string",
    "category": "string",
    "category_index": "int",
    "row_count": "bigint",
}


def build_category_index(events_df: DataFrame) -> DataFrame:
    """Index each feature's categories from 0 by descending frequency, breaking ties by value."""
    values_df = events_df.withColumns(categorical_features()).unpivot(
        [], list(INDEX_COLUMNS), "feature", "category"
    )
    counts_df = values_df.groupBy("feature", "category").agg(
        count("*").alias("row_count")
    )
    sort_cols = [desc("row_count"), "category"]
    ranked_df = with_range_partitioned_sums(
        counts_df, by=["feature"], order=sort_cols, preceding={"position": lit(1)}
    )
    return ranked_df.withColumn("category_index", col("position").cast("int")).select(
        *_VOCABULARY_FIELDS
    )


@dataclass(frozen=True)
class Encoder:
    """Encodes features using a :func:`build_category_index` vocabulary and its cardinalities."""

    vocabulary: DataFrame
    sizes: Mapping[str, int]
    vocabulary_bytes: int

    @classmethod
    def fit(cls, events_df: DataFrame) -> "Encoder":
        """Build the category vocabulary from ``events_df``."""
        return cls._of(materialize(build_category_index(events_df)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        """Load an encoder written by :meth:`save`."""
        return cls._of(Table(path, _VOCABULARY_FIELDS).read(spark))

    @classmethod
    def _of(cls, vocabulary_df: DataFrame) -> "Encoder":
        count_exprs = (count_if(col("feature") == feature) for feature in INDEX_COLUMNS)
        *sizes, size_in_bytes = vocabulary_df.agg(
            *count_exprs, estimate_total_bytes(vocabulary_df)
        ).first()
        return cls(vocabulary_df, dict(zip(INDEX_COLUMNS, sizes)), size_in_bytes)

    def save(self, path: str) -> None:
        """Write the vocabulary to ``path``."""
        Table(path, _VOCABULARY_FIELDS).overwrite(self.vocabulary)

    def with_indexes(self, events_df: DataFrame) -> DataFrame:
        """Add the category index columns. With n known categories, unseen values get index n."""
        for feature, value in categorical_features().items():
            index_col = INDEX_COLUMNS[feature]
            cardinality = self.sizes[feature]
            lookup_df = self.vocabulary.filter(col("feature") == feature)
            lookup_df = lookup_df.select("category", "category_index").toDF(
                "_category", index_col
            )
            joined_df = events_df.join(
                with_join_hint(lookup_df, self.vocabulary_bytes),
                value == col("_category"),
                "left",
            )
            events_df = joined_df.drop("_category").fillna({index_col: cardinality})
        return events_df

    def with_vector(self, indexed_df: DataFrame) -> DataFrame:
        """Add the ``features`` vector. At high cardinality it is sparse, with up to eight entries."""
        if sum(self.sizes.values()) <= _DENSE_CATEGORIES:
            return indexed_df.withColumn(
                "features", array_to_vector(self.dense_inputs())
            )
        index_cols = list(INDEX_COLUMNS.values())
        one_hot_cols = [f"_{index_col}_hot" for index_col in index_cols]
        annotated_df = indexed_df
        for feature, index_col in INDEX_COLUMNS.items():
            # Set the cardinality in the column metadata so OneHotEncoder can skip scanning the data.
            nominal_attr = {"type": "nominal", "num_vals": self.sizes[feature] + 1}
            annotated_df = annotated_df.withMetadata(
                index_col, {"ml_attr": nominal_attr}
            )
        one_hot = OneHotEncoder(
            inputCols=index_cols, outputCols=one_hot_cols, dropLast=False
        ).fit(annotated_df)
        assembler = VectorAssembler(
            inputCols=[*NUMERIC_INPUTS, *one_hot_cols], outputCol="features"
        )
        assembled_df = assembler.transform(one_hot.transform(annotated_df))
        return assembled_df.drop(*one_hot_cols).withMetadata("features", {})

    def dense_inputs(self) -> Column:
        """Return the :meth:`with_vector` features as a dense array column. No scaling is applied."""
        blocks = [array(*NUMERIC_INPUTS).cast("array<double>")]
        for feature, index_col in INDEX_COLUMNS.items():
            blocks += [
                array_repeat(lit(0.0), col(index_col)),
                lit([1.0]),
                array_repeat(lit(0.0), self.sizes[feature] - col(index_col)),
            ]
        return concat(*blocks)
