"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The steps never
increase the edge count, and the number of iterations grows logarithmically with path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    stack,
    when,
)

from wattweave.sources.workspace import stage_as_table

_N_SALTS = 1024


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each ``node`` to its ``root``, the smallest node in its component.

    Root nodes have no row of their own in the output.
    """
    oriented_edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("root"),
    )
    edges = stage_as_table(oriented_edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = stage_as_table(_small_star(_large_star(edges)))
    return edges


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "node", "root", "root", "node").alias("centre", "neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    is_unconverged = (F.min("neighbour") < col("centre")) & (count("*") > 1)
    return (
        _symmetrise_edges(edges)
        .groupBy("centre")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _with_group_min(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Add the minimum value per key as ``smallest``. The join is salted to spread high-degree nodes across tasks."""
    salted = df.withColumn("salt", pmod(F.hash(value_col), lit(_N_SALTS)))
    group_mins = salted.groupBy(key_col).agg(
        F.min(value_col).alias("smallest"), collect_set("salt").alias("salt")
    )
    return salted.join(
        group_mins.withColumn("salt", explode("salt")), [key_col, "salt"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    larger_neighbours = _with_group_min(
        _symmetrise_edges(edges), "centre", "neighbour"
    ).filter(col("neighbour") > col("centre"))
    return larger_neighbours.select(
        col("neighbour").alias("node"), least("smallest", "centre").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    relinked_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return (
        _with_group_min(edges, "node", "root")
        .select(relinked_node.alias("node"), col("smallest").alias("root"))
        .distinct()
    )
