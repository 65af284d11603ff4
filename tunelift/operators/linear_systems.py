"""Solver for sparse symmetric positive definite systems that keeps both the matrix and the solution distributed."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tunelift.operators.joins import lookup
from tunelift.storage.workspace import IntermediateTables, materialized

_VECTORS = ("diagonal", "solution", "residual", "direction", "direction_image", "image")


def solve_symmetric(
    equations: DataFrame,
    off_diagonal: DataFrame,
    tolerance: float = 1e-9,
    max_iter: int = 1000,
) -> DataFrame:
    """Solve ``A x = b`` and return ``node`` and ``solution``.

    ``equations`` has ``node``, ``diagonal`` and ``target`` (its entry of b). ``off_diagonal`` has the
    other entries of A as ``node``, ``neighbour`` and ``weight``, in both directions. The solver
    converges once the relative residual norm is at most ``tolerance``.
    """
    with IntermediateTables() as inputs, IntermediateTables(keep=1) as checkpoints:
        # Node keys may be long strings, so iterate on numeric surrogate keys.
        indexed = inputs.write(
            equations.withColumn("number", F.monotonically_increasing_id())
        )
        entries = off_diagonal.select("node", "neighbour", "weight")
        for endpoint in ("node", "neighbour"):
            node_ids = indexed.selectExpr(f"node AS {endpoint}", "number")
            entries = (
                lookup(entries, node_ids, [endpoint])
                .drop(endpoint)
                .withColumnRenamed("number", endpoint)
            )
        unknowns = indexed.selectExpr("number AS node", "diagonal", "target")
        solution = _conjugate_gradients(
            unknowns, inputs.write(entries), tolerance, max_iter, checkpoints
        )
        return materialized(
            indexed.join(solution.toDF("number", "solution"), "number").select(
                "node", "solution"
            )
        )


def _conjugate_gradients(
    equations: DataFrame,
    off_diagonal: DataFrame,
    tolerance: float,
    max_iter: int,
    checkpoints: IntermediateTables,
) -> DataFrame:
    """Run the Jacobi-preconditioned conjugate gradient method, as formulated by Chronopoulos and Gear (1989).

    Each iteration is one join and one aggregation. Inner products are collected as observed metrics during the write.
    """
    state = equations.selectExpr(
        "node",
        "double(diagonal) AS diagonal",
        "0D AS solution",
        "double(target) AS residual",
        "0D AS direction",
        "0D AS direction_image",
    )
    state, norm_sq, curvature = _multiply(state, off_diagonal, checkpoints)
    threshold = norm_sq * tolerance**2
    beta, alpha = 0.0, 1.0
    for _ in range(max_iter):
        if norm_sq <= threshold:
            return state.select("node", "solution")
        alpha = norm_sq / (curvature - beta * norm_sq / alpha)
        state, next_norm_sq, curvature = _multiply(
            _update_solution(state, beta, alpha), off_diagonal, checkpoints
        )
        beta = next_norm_sq / norm_sq
        norm_sq = next_norm_sq
    raise ArithmeticError(f"no solution within {max_iter} steps")


def _update_solution(state: DataFrame, beta: float, alpha: float) -> DataFrame:
    """Update the search direction using ``beta``, then the solution and residual using step size ``alpha``."""
    direction = f"(residual / diagonal + {beta!r}D * direction)"
    direction_image = f"(image + {beta!r}D * direction_image)"
    return state.selectExpr(
        "node",
        "diagonal",
        f"solution + {alpha!r}D * {direction} AS solution",
        f"residual - {alpha!r}D * {direction_image} AS residual",
        f"{direction} AS direction",
        f"{direction_image} AS direction_image",
    )


def _multiply(
    state: DataFrame, off_diagonal: DataFrame, checkpoints: IntermediateTables
) -> tuple[DataFrame, float, float]:
    """Write the state with ``image`` = A u, where u = residual / diagonal; return it with u.residual and u.image."""
    preconditioned = state.selectExpr(
        "node AS neighbour", "residual / diagonal AS scaled"
    )
    neighbour_terms = lookup(off_diagonal, preconditioned, ["neighbour"]).selectExpr(
        "node", "weight * scaled AS image"
    )
    terms = state.selectExpr("*", "residual AS image").unionByName(
        neighbour_terms, allowMissingColumns=True
    )
    summed = terms.groupBy("node").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in _VECTORS)
    )
    observation = Observation()
    next_state = checkpoints.write(
        summed.observe(
            observation,
            F.expr("coalesce(sum(residual * residual / diagonal), 0D) AS size"),
            F.expr("coalesce(sum(residual * image / diagonal), 0D) AS curvature"),
        )
    )
    inner_products = observation.get
    return next_state, inner_products["size"], inner_products["curvature"]
