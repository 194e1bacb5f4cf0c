"""PageRank implemented with joins and aggregations.

One random walk starts at every node. At each step it follows an edge with probability ``damping`` and
otherwise terminates, and a node's score is its fraction of all visits. This equals the stationary distribution
of a single walk that teleports to a random node instead of terminating.

Each iteration's visits form a residual, stored in a ``wave`` column. Every few iterations, the remaining residuals
are extrapolated as a weighted sum of the latest ones (restarted GMRES; Saad and Schultz, 1986), which saves about
two thirds of the iterations.
"""

from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, pmod, struct

from tillroll.operators.lookup import LookupTable
from tillroll.session import materialize

# A node's outgoing edges are salted into parts of about this size, so a hub does not overload one task.
EDGES_PER_PART = 1_000_000

# Iterations to run in one Spark plan before materializing the state and checking convergence.
ITERATIONS_PER_PLAN = 8

_RESIDUAL_COLUMNS = [f"wave{step}" for step in range(ITERATIONS_PER_PLAN + 1)]
_NODE_COLUMNS = ["node", "parts", "weight"]


class _PageRankState(NamedTuple):
    """Per-node accumulated visits and residuals, with total ``visits`` and the residual L1 norm (``under_way``)."""

    nodes: DataFrame
    visits: float
    under_way: float


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the ``score`` and incoming ``weight`` per ``node`` from distinct (``src``, ``dst``, ``weight``) edges.

    The walk teleports to a random node with probability 1 - ``damping``, and always from a dangling node.
    Iteration stops when the scores, which sum to 1, are within ``tolerance`` of the limit in L1 distance.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    edges = materialize(edges)
    nodes = LookupTable(_build_nodes(edges))
    transitions = materialize(_build_transitions(edges, nodes, damping))
    current_nodes = nodes.table.select(
        *_NODE_COLUMNS, lit(0.0).alias("visits"), lit(1.0).alias(_RESIDUAL_COLUMNS[0])
    )
    while True:
        residuals = materialize(
            reduce(
                lambda acc, column: _with_next_residual(acc, transitions, column),
                _RESIDUAL_COLUMNS[1:],
                current_nodes,
            )
        )
        # Falling back to plain power iteration (all weights 0) guarantees progress when the extrapolation is poor.
        state = _apply_best_extrapolation(
            residuals,
            [_fit_extrapolation_weights(residuals), [0.0] * ITERATIONS_PER_PLAN],
        )
        if 2 * state.under_way / (1 - damping) <= tolerance * state.visits:
            return state.nodes.select(
                "node", (col("visits") / state.visits).alias("score"), "weight"
            )
        current_nodes = state.nodes


def _build_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its outgoing weight (``sent``), incoming ``weight`` and number of edge ``parts``."""
    outgoing = struct(
        col("src").alias("node"), col("weight").alias("sent"), lit(0).alias("weight")
    )
    incoming = struct(col("dst").alias("node"), lit(None).alias("sent"), "weight")
    num_parts = (count("sent") / EDGES_PER_PART + 1).cast("int")
    return (
        edges.select(inline(array(outgoing, incoming)))
        .groupBy("node")
        .agg(
            F.sum("sent").alias("sent"),
            F.sum("weight").alias("weight"),
            num_parts.alias("parts"),
        )
    )


def _build_transitions(
    edges: DataFrame, nodes: LookupTable, damping: float
) -> DataFrame:
    """Return each edge's damped transition probability (``share``), plus a null-``share`` self-loop per node."""
    probability = col("edge_weight") / col("sent") * damping
    transitions = nodes.join(
        edges.withColumnsRenamed({"src": "node", "weight": "edge_weight"}), ["node"]
    )
    transitions = transitions.select(
        "node",
        pmod(F.hash("dst"), "parts").alias("part"),
        "dst",
        probability.alias("share"),
    )
    self_loops = nodes.table.select(
        "node", lit(0).alias("part"), col("node").alias("dst")
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _with_next_residual(
    nodes: DataFrame, transitions: DataFrame, residual_column: str
) -> DataFrame:
    """Add the next residual by propagating the last column. Null-``share`` self-loops preserve existing columns."""
    passthrough_aggs = [
        expr(f"max(if(share is null, {name}, null)) as {name}")
        for name in nodes.columns[1:]
    ]
    return (
        nodes.selectExpr("*", "explode(sequence(0, parts - 1)) as part")
        .join(transitions, ["node", "part"])
        .groupBy(col("dst").alias("node"))
        .agg(
            *passthrough_aggs,
            expr(f"coalesce(sum({nodes.columns[-1]} * share), 0) as {residual_column}"),
        )
    )


def _fit_extrapolation_weights(residuals: DataFrame) -> list[float]:
    """Fit the extrapolation weights that minimize the remaining residual by least squares."""
    deltas = [
        f"({earlier} - {later})" for earlier, later in pairwise(_RESIDUAL_COLUMNS)
    ]
    dot_products = [
        f"coalesce(sum({delta} * {other}), 0)"
        for delta in deltas
        for other in [*deltas, _RESIDUAL_COLUMNS[-1]]
    ]
    normal_equations = np.reshape(
        residuals.selectExpr(*dot_products).first(), (len(deltas), -1)
    )
    return np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=None
    )[0].tolist()


def _apply_best_extrapolation(
    residuals: DataFrame, candidate_weights: list[list[float]]
) -> _PageRankState:
    """Add the residuals to the visits using the candidate weights that leave the smallest residual L1 norm."""
    candidates = []
    for weights in candidate_weights:
        steps = list(zip(weights, _RESIDUAL_COLUMNS, _RESIDUAL_COLUMNS[1:]))
        visits_expr = " + ".join(
            ["visits", *[f"{1 + weight}d * {column}" for weight, column, _ in steps]]
        )
        residual_expr = " + ".join(
            [
                _RESIDUAL_COLUMNS[-1],
                *[
                    f"{weight}d * ({next_column} - {column})"
                    for weight, column, next_column in steps
                ],
            ]
        )
        candidates.append((visits_expr, residual_expr))
    total_exprs = [
        f"array(coalesce(sum(abs({residual_expr})), 0), coalesce(sum({visits_expr}), 0))"
        for visits_expr, residual_expr in candidates
    ]
    (residual_norm, total_visits), (visits_expr, residual_expr) = min(
        zip(residuals.selectExpr(*total_exprs).first(), candidates)
    )
    nodes = residuals.selectExpr(
        *_NODE_COLUMNS,
        f"{visits_expr} as visits",
        f"{residual_expr} as {_RESIDUAL_COLUMNS[0]}",
    )
    return _PageRankState(nodes, total_visits, residual_norm)
