"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.scratch import materialize_as_parquet
from candleworks.session import get_parallelism


def _with_min_neighbour(directed_edges: DataFrame) -> DataFrame:
    """Add ``hub`` to each (node, neighbour) row: the minimum of the node and all its neighbours.

    The join is salted so that a high-degree node can be spread across all tasks. Each node's hub
    is replicated only to the salts that occur in its rows.
    """
    salt = F.pmod(
        F.hash("neighbour"), F.lit(get_parallelism(directed_edges.sparkSession))
    )
    salted_edges = directed_edges.withColumn("salt", salt)
    min_neighbours = (
        salted_edges.groupBy("node")
        .agg(
            F.expr("least(node, min(neighbour)) AS hub"),
            F.collect_set("salt").alias("salts"),
        )
        .select("node", "hub", F.explode("salts").alias("salt"))
    )
    return salted_edges.join(min_neighbours.hint("merge"), ["node", "salt"]).drop(
        "salt"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    directed_edges = edges.selectExpr(
        "stack(2, child, parent, parent, child) AS (node, neighbour)"
    )
    larger_neighbours = _with_min_neighbour(directed_edges).filter("neighbour > node")
    return larger_neighbours.selectExpr(
        "neighbour AS child", "hub AS parent"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    directed_edges = _with_min_neighbour(
        edges.selectExpr("child AS node", "parent AS neighbour")
    )
    reparented_edges = directed_edges.selectExpr(
        "if(neighbour = hub, node, neighbour) AS child", "hub AS parent"
    )
    return reparented_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and no children of its own."""
    node_status = (
        edges.selectExpr("stack(2, child, true, parent, false) AS (node, is_child)")
        .groupBy("node")
        .agg(F.expr("any(is_child) AND count(*) > 1 AS unsettled"))
    )
    return node_status.filter("unsettled").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the minimum node of its ``component``.

    The minimum node itself is omitted from the output. Implements the alternating
    large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014): even long chains converge in a few iterations, and the edge count never grows.
    """
    edges = materialize_as_parquet(
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS child", "least(a, b) AS parent")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize_as_parquet(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")
