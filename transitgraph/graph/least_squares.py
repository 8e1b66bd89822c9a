"""L2-regularized least squares on a graph: fit node values to target differences along the links.

The matrix of the normal equations is the weighted graph Laplacian plus the identity. The system is solved by conjugate
gradients (Hestenes and Stiefel, 1952), with matrix-vector products implemented as joins. A block Jacobi preconditioner
solves blocks of consecutive nodes exactly. If every component fits in one block, the solver converges in one step
regardless of the weights; further steps are only needed for links between blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitgraph.sources.scratch import materialize, materialize_and_measure

BLOCK_NODES = 512
_MAX_STEPS = 1000


def fit_differences(
    links: DataFrame, keys: Sequence[str] = (), tolerance: float = 1e-10
) -> DataFrame:
    """Fit a ``value`` per ``node`` that minimises ``sum(value^2) + sum(weight * (value[dst] - value[src] - difference)^2)``.

    ``keys`` partition the links into independent graphs. Nodes in each are numbered from 0, ideally so that linked
    nodes have nearby IDs. Every value is within ``tolerance`` of the exact solution, up to rounding error.
    """
    node_keys = [*keys, "node"]
    bidirectional_sql = "stack(2, dst, src, weight * difference, src, dst, -weight * difference) AS (node, other, pull)"
    arcs = links.filter("src != dst").selectExpr(*keys, "weight", bidirectional_sql)
    arcs = materialize(
        arcs.groupBy(*node_keys, "other").agg(
            F.sum("weight").alias("weight"), F.sum("pull").alias("pull")
        )
    )
    in_block_arc = F.expr(
        f"if(node DIV {BLOCK_NODES} = other DIV {BLOCK_NODES}, (other, weight), NULL)"
    )
    state = arcs.groupBy(*node_keys, F.expr(f"node DIV {BLOCK_NODES} AS block")).agg(
        (1 + F.sum("weight")).alias("diagonal"),
        F.collect_list(in_block_arc).alias("in_block"),
        F.sum("pull").alias("residual"),
    )
    state = state.withColumns({"value": F.lit(0.0), "direction": F.lit(0.0)})
    previous_rho = math.inf

    for _ in range(_MAX_STEPS):
        state, residual_norm_sq, rho = materialize_and_measure(
            _with_block_solutions(state, keys),
            "coalesce(sum(residual * residual), 0)",
            "sum(residual * solved)",
        )
        # All eigenvalues of the matrix are at least 1, so the residual norm bounds the error norm.
        if residual_norm_sq <= tolerance**2:
            return state.select(*node_keys, "value")
        if not math.isfinite(residual_norm_sq):
            break
        state = state.withColumn(
            "direction", F.col("solved") + rho / previous_rho * F.col("direction")
        ).drop("solved")
        state, curvature = materialize_and_measure(
            _with_matrix_vector_product(state, arcs, keys), "sum(direction * product)"
        )
        step_size = rho / curvature
        updates = {
            "value": F.expr(f"value + {step_size}D * direction"),
            "residual": F.expr(f"residual - {step_size}D * product"),
        }
        state = state.withColumns(updates).drop("product")
        previous_rho = rho
    raise ArithmeticError(
        "the least-squares fit does not converge; some weight or difference must be extreme"
    )


def _with_matrix_vector_product(
    state: DataFrame, arcs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``product``, the system matrix multiplied by the ``direction`` vector."""
    neighbour_directions = arcs.join(
        state.selectExpr(*keys, "node AS other", "direction"), [*keys, "other"]
    )
    weighted_sums = neighbour_directions.groupBy(*keys, "node").agg(
        F.expr("sum(weight * direction) AS product")
    )
    return state.join(weighted_sums, [*keys, "node"]).withColumn(
        "product", F.expr("diagonal * direction - product")
    )


def _with_block_solutions(state: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``solved``, the preconditioned residual, by solving each diagonal block against its ``residual``."""

    def solve_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        arcs = block["in_block"].combine_chunks()
        neighbours, weights = (column.to_numpy() for column in arcs.flatten().flatten())
        matrix = np.diag(block["diagonal"].to_numpy())
        matrix[
            arcs.value_parent_indices().to_numpy(),
            block["node"].to_numpy().searchsorted(neighbours),
        ] = -weights
        return block.append_column(
            "solved", pa.array(np.linalg.solve(matrix, block["residual"].to_numpy()))
        )

    return state.groupBy(*keys, "block").applyInArrow(
        solve_block, state.withColumn("solved", F.col("residual")).schema
    )
