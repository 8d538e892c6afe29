"""Selected inversion of a large sparse matrix, using Gaussian elimination on DataFrames.

Each pass eliminates, in parallel, the states with a lower degree than all of their neighbours. This removes a Markov
chain's many rare states in a few passes with little fill-in. Once the remaining matrix fits in a single task it is
inverted there, and Takahashi's equations then recover the eliminated entries in reverse order.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.folders import materialize, materialize_with_aggregates

STATES_PER_TASK = 2_000


def compute_selected_inverse(
    matrix: DataFrame, states_per_task: int = STATES_PER_TASK
) -> DataFrame:
    """Compute the inverse's ``value`` at each ``row`` and ``column`` stored in the matrix or its transpose.

    Explicit zeros count as stored, and duplicate entries are summed. The matrix must not require pivoting, which holds
    if it is diagonally dominant.
    """
    mirror_expr = "stack(2, row, column, value, 0D, column, row, 0D, value) AS (row, column, value, mirrored)"
    entries = matrix.selectExpr(mirror_expr)
    passes = []
    while True:
        summed = entries.groupBy("row", "column").agg(
            *(F.sum(name).alias(name) for name in ("value", "mirrored"))
        )
        entries, (num_states,) = materialize_with_aggregates(
            summed, "count_if(row = column)"
        )
        if num_states <= states_per_task:
            break
        passes.append(materialize(_elimination_pairs(entries, seed=len(passes))))
        pivots = passes[-1].select("pivot").distinct()
        remaining = entries.join(pivots.toDF("row"), "row", "left_anti").join(
            pivots.toDF("column"), "column", "left_anti"
        )
        schur_update = (
            "-from_row * to_column / centre AS value",
            "-from_column * to_row / centre AS mirrored",
        )
        entries = remaining.unionByName(
            passes[-1].selectExpr("row", "column", *schur_update)
        )

    inverse = materialize(_invert_in_one_task(entries))
    for neighbour_pairs in reversed(passes):
        takahashi_expr = """stack(3,
            pivot, column, -to_row * value,
            row, pivot, -value * from_column,
            pivot, pivot, to_row * value * from_column / centre + 1 / pairs) AS (row, column, value)"""
        terms = neighbour_pairs.join(inverse, ["row", "column"]).selectExpr(
            "centre", takahashi_expr
        )
        inverse = materialize(
            inverse.union(
                terms.groupBy("row", "column").agg(F.expr("sum(value / centre)"))
            )
        )
    return inverse


def _elimination_pairs(entries: DataFrame, seed: int) -> DataFrame:
    """Return every pair of neighbours of each ``pivot`` (a state to eliminate), with its entries to and from both."""
    degree = F.expr("count(*) - 1 AS degree")
    diagonal = F.expr("max(if(row = column, value, NULL)) AS centre")
    rank = F.struct("degree", F.xxhash64("row", F.lit(seed)), "row")
    states = materialize(
        entries.groupBy("row").agg(degree, diagonal).withColumn("rank", rank)
    )
    edges = entries.where("row != column")
    neighbours = edges.join(states.selectExpr("row AS column", "rank"), "column")
    pivots = states.join(
        neighbours.groupBy("row").agg(F.min("rank").alias("rival")), "row"
    ).where("rank < rival")
    edges = edges.join(pivots, "row").withColumnRenamed("row", "pivot")
    left = edges.selectExpr(
        "pivot",
        "column AS row",
        "value AS to_row",
        "mirrored AS from_row",
        "centre",
        "degree",
    )
    right = edges.selectExpr(
        "pivot", "column", "value AS to_column", "mirrored AS from_column"
    )
    return left.join(right, "pivot").withColumn("pairs", F.expr("degree * degree"))


def _invert_in_one_task(matrix: DataFrame) -> DataFrame:
    def invert(entries: pa.Table) -> pa.Table:
        states = entries["row"].unique()
        indices = tuple(
            pc.index_in(entries[name], states).to_numpy() for name in ("row", "column")
        )
        dense = np.zeros((len(states), len(states)))
        dense[indices] = entries["value"].to_numpy()
        return pa.table(
            {
                "row": entries["row"],
                "column": entries["column"],
                "value": np.linalg.inv(dense)[indices],
            }
        )

    return matrix.groupBy().applyInArrow(
        invert, "row string, column string, value double"
    )
