"""Join-based PageRank that needs fewer iterations than plain power iteration.

The scores are the solution of ``visits = 1 + damping * P' visits``, normalized to sum to 1; normalizing
accounts for dangling nodes. The state of each node is its current ``visits`` estimate and its
``residual``. Each cycle propagates the residuals along the edges for a few steps, then applies the
linear combination of those steps that minimizes the residual (restarted GMRES: Saad and Schultz, 1986).
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide, when, zeroifnull

from airledger.operators.graph import resident_links
from airledger.runtime import discard, write_with_metrics, scratch_table

# Number of propagation steps in each GMRES restart cycle.
_STEPS_PER_CYCLE = 12


def page_rank(
    nodes: DataFrame,
    transitions: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Compute the ``score`` of each ``node`` from ``transitions`` of ``(node, target, probability)``.

    The total (L1) error of the scores is below ``tolerance``.
    """
    with resident_links(
        transitions.select("node", "target", col("probability") * damping)
    ) as send_messages:
        return _compute_scores(nodes, send_messages, damping, tolerance)


def _compute_scores(
    nodes: DataFrame,
    send_messages: Callable[[DataFrame], DataFrame],
    damping: float,
    tolerance: float,
) -> DataFrame:
    norm_exprs = {
        name: zeroifnull(F.sum(F.abs(name))) for name in ("visits", "residual")
    }
    initial_state = nodes.select(
        "node", lit(0.0).alias("visits"), lit(1.0).alias("residual")
    )
    state, norms = write_with_metrics(scratch_table, initial_state, **norm_exprs)
    # A residual r bounds the error in visits by r / (1 - damping), and normalizing can double that error.
    while 2 * norms["residual"] / (1 - damping) > tolerance * norms["visits"]:
        steps = _propagate_residuals(state, send_messages)
        residual_bound = norms["residual"] * damping**_STEPS_PER_CYCLE
        # Unit weights always meet the bound, so fall back to them if the fitted weights do not.
        for weights in (_fit_step_weights(steps), np.ones(_STEPS_PER_CYCLE)):
            discard(state)
            state, norms = write_with_metrics(
                scratch_table, _apply_step_weights(steps, weights), **norm_exprs
            )
            if norms["residual"] <= residual_bound:
                break
        discard(steps)
    return state.select(
        "node", try_divide("visits", lit(norms["visits"])).alias("score")
    )


def _propagate_residuals(
    state: DataFrame, send_messages: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each node's ``visits`` and the residual it receives after 0, 1, ... propagation steps."""
    masses = [state.select("node", col("residual").alias("mass"))]
    for _ in range(_STEPS_PER_CYCLE):
        incoming_mass = (
            send_messages(masses[-1])
            .groupBy("node")
            .agg(expr("sum(mass * weight) AS mass"))
        )
        masses.append(scratch_table(incoming_mass.sortWithinPartitions("node")))
    labeled_masses = [
        mass.withColumn("step", lit(step)) for step, mass in enumerate(masses)
    ]
    pivot_exprs = [
        F.sum(when(col("step") == step, col("mass")).otherwise(0.0)).alias(
            f"after_{step}"
        )
        for step in range(_STEPS_PER_CYCLE + 1)
    ]
    # Each partition holds a single step, so map-side aggregation would only widen the shuffled rows.
    by_node = (
        reduce(DataFrame.union, labeled_masses).repartition("node").groupBy("node")
    )
    steps = scratch_table(by_node.agg(*pivot_exprs).join(state, "node"))
    discard(*masses[1:])
    return steps


def _residual_delta_exprs() -> list[str]:
    return [f"(after_{step} - after_{step + 1})" for step in range(_STEPS_PER_CYCLE)]


def _fit_step_weights(steps: DataFrame) -> np.ndarray:
    """Fit the step weights by least squares, using inner products aggregated in Spark."""
    terms = [*_residual_delta_exprs(), "after_0"]
    exploded = steps.selectExpr(
        "*", f"posexplode(array({', '.join(terms[:-1])})) AS (at, term)"
    )
    sums = (
        exploded.groupBy("at")
        .agg(*[expr(f"sum(term * {other})") for other in terms])
        .collect()
    )
    inner_products = np.array(sorted(sums))[:, 1:]
    gram = inner_products[:, :-1]
    rhs = inner_products[:, -1]
    scale = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1.0))
    return (
        np.linalg.lstsq(gram / np.outer(scale, scale), rhs / scale, rcond=1e-14)[0]
        / scale
    )


def _apply_step_weights(steps: DataFrame, weights: np.ndarray) -> DataFrame:
    def weighted_sum(terms: list[str]) -> Column:
        return sum(
            expr(term) * float(weight)
            for term, weight in zip(terms, weights, strict=True)
        )

    visits_delta = weighted_sum([f"after_{step}" for step in range(_STEPS_PER_CYCLE)])
    return steps.select(
        "node",
        (col("visits") + visits_delta).alias("visits"),
        (col("after_0") - weighted_sum(_residual_delta_exprs())).alias("residual"),
    )
