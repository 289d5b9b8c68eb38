"""Connected components by alternating large-star and small-star contraction.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the path length, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from logsieve.execution import add_optimizer_barrier, materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node in its component.

    Root nodes, including nodes with only self-loops, are omitted from the result.
    """
    pairs_df = edges_df.toDF("one", "other").filter(col("one") != col("other"))
    directed_df = pairs_df.select(greatest("one", "other"), least("one", "other")).toDF(
        "node", "root"
    )
    stars_df = materialize(directed_df.distinct())
    while not _is_forest_of_stars(stars_df):
        stars_df = materialize(
            _small_star(add_optimizer_barrier(_large_star(stars_df)))
        )
    return stars_df


def _with_smallest_neighbour(df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``smallest`` by aggregate and join; a window would put a high-degree node in one task."""
    min_neighbours_df = add_optimizer_barrier(
        edges_df.groupBy("node").agg(F.min("root").alias("smallest"))
    )
    joined_df = df.join(min_neighbours_df, "node", "left")
    return joined_df.withColumn("smallest", coalesce("smallest", "node"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_df = edges_df.select(
        col("root").alias("node"), col("node").alias("larger")
    )
    relinked_df = _with_smallest_neighbour(reversed_df, edges_df).select(
        "larger", "smallest"
    )
    return relinked_df.toDF("node", "root").distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    relinked_df = _with_smallest_neighbour(edges_df, edges_df).select(
        source_node, "smallest"
    )
    return relinked_df.toDF("node", "root").distinct()


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    """Return whether every non-root node has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("has_root", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n")
    )
    return degrees_df.filter((col("has_root") == 1) & (col("n") > 1)).isEmpty()
