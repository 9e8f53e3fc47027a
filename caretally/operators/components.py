"""Connected components by alternating star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a path of n nodes converges in about log n iterations rather than n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from caretally.cluster import write_scratch_table
from caretally.operators.joins import LookupTable


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    Root nodes are omitted. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    edges = edges.select(
        greatest(left, right).alias("high"), least(left, right).alias("low")
    )
    while True:
        # A checkpoint would keep Spark's size estimate, which each join in each iteration squares.
        edges = write_scratch_table(edges.filter(col("high") != col("low")).distinct())
        neighbourhoods = _stored(_aggregate_neighbours(edges), "node")
        # All components are stars once every node with a smaller neighbour has degree 1.
        not_converged = (col("least") < col("node")) & (col("degree") > 1)
        if neighbourhoods.table.filter(not_converged).isEmpty():
            return edges.select(col("high").alias("node"), col("low").alias("root"))
        edges = _small_star(_large_star(edges, neighbourhoods))


def _stored(nodes: DataFrame, key: str) -> LookupTable:
    """Materialize a lookup as Parquet. Unlike a checkpoint, its read task count fits its size."""
    return LookupTable(
        write_scratch_table(nodes), [key], row_count="degree", stored=True
    )


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Compute each node's degree and the minimum of the node and its neighbours."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("least"), count("*").alias("degree")
    )


def _large_star(edges: DataFrame, neighbourhoods: LookupTable) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = neighbourhoods.join(edges.withColumnRenamed("low", "node"), "inner")
    return joined.select("high", col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(
        F.min("low").alias("least"), count("*").alias("degree")
    )
    lookup = _stored(min_neighbours, "high")
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return lookup.join(edges, "inner").select(
        new_high.alias("high"), col("least").alias("low")
    )
