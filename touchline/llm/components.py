"""Connected components of a graph stored as a DataFrame of edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.frames import materialize_and_measure
from touchline.sources.folders import materialize


def _orient_edge(src: Column | str, dst: Column | str) -> list[Column]:
    return [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest id in its component.

    In each iteration a node takes its smallest neighbour as parent, moves its other edges to that parent and relinks
    to its grandparent (pointer jumping), halving paths until only star graphs remain. The edge count never grows and
    no adjacency list is collected, so a high-degree node costs a partial aggregate and a skewed join that adaptive
    query execution can split. Self-loops and edges with a null endpoint are ignored.
    """
    not_self_loop = F.col("node") != F.col("root")
    edges = materialize(
        edges.select(*_orient_edge(*edges.columns)).where(not_self_loop).distinct()
    )
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        next_root = F.coalesce("grandparent", "root")
        is_parent_edge = F.col("root") == F.col("parent")
        updated_edges = (
            edges.join(parents, "node")
            .join(parents.toDF("root", "grandparent"), "root", "left")
            .select(
                *_orient_edge(
                    F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")),
                    next_root,
                ),
                (~is_parent_edge | F.col("grandparent").isNotNull())
                .cast("int")
                .alias("moved"),
            )
            .where(not_self_loop)
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        updated_edges, num_changed = materialize_and_measure(
            updated_edges, F.col("moved")
        )
        edges = updated_edges.drop("moved")
        if not num_changed:
            return edges
