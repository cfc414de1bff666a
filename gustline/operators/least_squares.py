"""Per-group least-squares regression using partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NEGLIGIBLE_VARIANCE = 1e-14


def fit_least_squares(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[Column],
    target: Column,
    *extra_aggs: Column,
) -> DataFrame:
    """Regress `target` on `features` with an intercept, computing `extra_aggs` in the same pass.

    Returns one row per group with the model (`fit`, for use with `predict`) and its `rmse`.
    A feature that is constant or collinear with earlier features gets a zero coefficient.
    """
    n = len(features)
    variables = df.withColumns(
        {f"_v{i}": value for i, value in enumerate([*features, target])}
    )
    index_pairs = [(i, j) for i in range(n + 1) for j in range(i, n + 1)]
    equations = variables.groupBy(*keys).agg(
        F.array(*(F.avg(f"_v{i}") for i in range(n + 1))).alias("_means"),
        *(F.covar_pop(f"_v{i}", f"_v{j}").alias(f"_c{i}_{j}") for i, j in index_pairs),
        *extra_aggs,
    )

    def divide_by_pivot(value: str, p: int) -> str:
        return f"if(_c{p}_{p} > {_NEGLIGIBLE_VARIANCE}, ({value}) / _c{p}_{p}, 0d)"

    # Gaussian elimination on the covariance matrix leaves the residual variance in its last entry.
    for p in range(n):
        equations = equations.withColumns(
            {
                f"_c{i}_{j}": F.expr(
                    f"_c{i}_{j} - " + divide_by_pivot(f"_c{p}_{i} * _c{p}_{j}", p)
                )
                for i, j in index_pairs
                if i > p
            }
        )
    for p in reversed(range(n)):
        remainder = " - ".join(
            [f"_c{p}_{n}", *(f"_c{p}_{j} * _b{j}" for j in range(p + 1, n))]
        )
        equations = equations.withColumn(
            f"_b{p}", F.expr(divide_by_pivot(remainder, p))
        )

    coefficients = F.array(*(f"_b{i}" for i in range(n)))
    return equations.select(
        *(name for name in equations.columns if not name.startswith("_")),
        F.struct(
            F.col("_means").alias("means"), coefficients.alias("coefficients")
        ).alias("fit"),
        F.sqrt(F.greatest(f"_c{n}_{n}", F.lit(0.0))).alias("rmse"),
    )


def predict(model: Column, features: Sequence[Column]) -> Column:
    """Evaluate a fitted model at the given feature values."""
    means = model["means"]
    coefficients = model["coefficients"]
    contributions = (
        coefficients[i] * (feature - means[i]) for i, feature in enumerate(features)
    )
    return sum(contributions, means[len(features)])
