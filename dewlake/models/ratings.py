"""Product ratings adjusted for reviewer bias and regularized for products with few reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewlake.functions.reviews import valid_rating
from dewlake.layer import Layer
from dewlake.operators.joins import skew_join
from dewlake.plans.gold import denormalize_reviews
from dewlake.reports.history import has_reviewer
from dewlake.schemas import DOUBLE, LONG, columns
from dewlake.sources.scratch import RollingCheckpoint, materialize
from dewlake.sources.tables import create_empty_df

ADJUSTED_RATINGS_SCHEMA = columns(
    product_id=LONG, reviewer_count=LONG, adjusted_rating=DOUBLE
)


def reviewer_adjusted_rating(
    silver: Layer, penalty: float = 5.0, tolerance: float = 1e-7
) -> DataFrame:
    """Estimate each product's rating under the model `rating = overall mean + reviewer effect + product effect`.

    A reviewer's ratings of one product are averaged into one observation. The effects minimise the squared error with
    an L2 `penalty`, which shrinks those with few observations towards 0. Results are within `tolerance` of the optimum.

    Each reviewer's optimal effect follows from the effects of their products. Substituting it leaves one linear system
    over the products, which is solved by joins and aggregations without collecting any effect vector to the driver.
    """
    observations = materialize(
        denormalize_reviews(silver)
        .filter(has_reviewer() & valid_rating(F.col("rating")).isNotNull())
        .groupBy("reviewer_name", "product_id")
        .agg(F.avg("rating").alias("rating"))
    )
    global_mean = observations.agg(F.avg("rating")).collect()[0][0]
    if global_mean is None:
        return create_empty_df(observations.sparkSession, ADJUSTED_RATINGS_SCHEMA)

    deviation = F.col("rating") - global_mean
    reviewer_stats = observations.groupBy("reviewer_name").agg(
        (1 / (F.count("*") + penalty)).alias("weight"),
        F.sum(deviation).alias("leniency"),
    )
    equations = (
        skew_join(observations, reviewer_stats, "reviewer_name")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("reviewer_count"),
            (penalty + F.sum(1 - F.col("weight"))).alias("diagonal"),
            (penalty + penalty * F.sum("weight")).alias("row_sum"),
            F.sum(deviation - F.col("weight") * F.col("leniency")).alias("residual"),
        )
    )
    solution = _solve_conjugate_gradient(
        equations,
        observations.select("reviewer_name", "product_id"),
        penalty,
        tolerance,
    )
    return solution.select(
        "product_id", "reviewer_count", F.col("effect") + global_mean
    ).toDF(*ADJUSTED_RATINGS_SCHEMA.names)


def _with_matvec_product(
    state: DataFrame, pairs: DataFrame, penalty: float
) -> DataFrame:
    """Add `image`, the system matrix times the vector `scaled`, by aggregating per reviewer and then per product."""
    by_reviewer = (
        skew_join(pairs, state.select("product_id", "scaled"), "product_id")
        .groupBy("reviewer_name")
        .agg((F.sum("scaled") / (F.count("*") + penalty)).alias("echo"))
    )
    by_product = (
        skew_join(pairs, by_reviewer, "reviewer_name")
        .groupBy("product_id")
        .agg(F.sum("echo").alias("echo"))
    )
    matvec = (F.col("reviewer_count") + penalty) * F.col("scaled") - F.col("echo")
    return state.join(by_product, "product_id").withColumn("image", matvec).drop("echo")


def _solve_conjugate_gradient(
    equations: DataFrame,
    pairs: DataFrame,
    penalty: float,
    tolerance: float,
    max_iterations: int = 500,
) -> DataFrame:
    """Solve for `effect` with diagonally preconditioned conjugate gradients.

    The Chronopoulos and Gear (1989) variant computes both dot products together, so each iteration writes its vectors
    only once. The matrix is diagonally dominant, so the error in any effect is bounded by the largest ratio of an
    absolute residual to its row sum.
    """
    state = materialize(equations).withColumns(
        dict.fromkeys(("effect", "direction", "direction_image"), F.lit(0.0))
    )
    checkpoint = RollingCheckpoint()
    prev_rho = None
    prev_alpha = None
    for _ in range(max_iterations):
        state = checkpoint.advance(
            _with_matvec_product(
                state.withColumn("scaled", F.expr("residual / diagonal")),
                pairs,
                penalty,
            )
        )
        rho, curvature, error_bound = state.selectExpr(
            "sum(residual * scaled)",
            "sum(image * scaled)",
            "max(abs(residual) / row_sum)",
        ).collect()[0]
        if error_bound <= tolerance:
            return state
        beta = rho / prev_rho if prev_rho else 0.0
        alpha = (
            rho / (curvature - beta * rho / prev_alpha)
            if prev_alpha
            else rho / curvature
        )
        direction = F.col("scaled") + beta * F.col("direction")
        direction_matvec = F.col("image") + beta * F.col("direction_image")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": direction_matvec,
                "effect": F.col("effect") + alpha * direction,
                "residual": F.col("residual") - alpha * direction_matvec,
            }
        )
        prev_rho, prev_alpha = rho, alpha
    raise ArithmeticError(f"the ratings did not settle within {max_iterations} steps")
