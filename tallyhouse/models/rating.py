"""Estimate how much each of a review's three scores contributes to its overall rating.

Fits ordinary least squares using the normal equations, whose sums Spark aggregates in one pass.
The scores are integers, so the sums are exact and a singular system can be detected without a
numerical tolerance.
"""

from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lit,
    sqrt,
    struct,
)

from tallyhouse.schemas import REVIEW_SCORES

TERMS = ("intercept", *REVIEW_SCORES)


def fit_rating_weights(reviews: DataFrame) -> DataFrame:
    """Return each term's ``weight``, the number of rated ``reviews`` and the ``rmse`` of the fit.

    The weights and RMSE are null if there is no unique solution.
    """
    rated = reviews.filter("rating IS NOT NULL").withColumn("intercept", lit(1))
    # Scores have low cardinality, so compute the expensive decimal products once per combination.
    grouped = rated.groupBy(*TERMS).agg(
        expr("count(*) AS n"), expr("sum(rating) AS ratings")
    )
    sums = grouped.selectExpr(
        *(f"sum(ratings * {term}) AS {term}" for term in TERMS),
        *(
            f"sum(CAST(n AS decimal(38, 0)) * {a} * {b}) AS {a}_{b}"
            for a, b in combinations_with_replacement(sorted(TERMS), 2)
        ),
    ).first()
    equations = [
        [
            Fraction(sums[name] or 0)
            for name in (*("_".join(sorted((a, b))) for b in TERMS), a)
        ]
        for a in TERMS
    ]
    weights = [
        lit(weight).cast("double")
        for weight in _solve_normal_equations(equations) or [None] * len(TERMS)
    ]
    residual = col("rating") - sum(
        weight * col(term) for weight, term in zip(weights, TERMS)
    )
    metrics = rated.agg(
        count("*").alias("reviews"), sqrt(avg(residual * residual)).alias("rmse")
    )
    term_structs = (
        struct(lit(t).alias("term"), w.alias("weight")) for t, w in zip(TERMS, weights)
    )
    return metrics.select(inline(array(*term_structs)), "reviews", "rmse")


def _solve_normal_equations(equations: list[list[Fraction]]) -> list[float] | None:
    """Solve by Gauss-Jordan elimination, returning ``None`` if there is no unique solution.

    For normal equations, a zero pivot implies that the system is singular.
    """
    for index in range(len(equations)):
        pivot = equations[index][index]
        if pivot == 0:
            return None
        pivot_row = [value / pivot for value in equations[index]]
        equations = [
            [v - row[index] * p for v, p in zip(row, pivot_row)] for row in equations
        ]
        equations[index] = pivot_row
    return [float(row[-1]) for row in equations]
