"""Distributed ordinary least squares (OLS) regression per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.functions.columns import sql

# A feature is collinear if earlier features leave at most this share of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-12


def fit_least_squares(
    df: DataFrame, group_cols: Sequence[str], features: Mapping[str, str], target: str
) -> DataFrame:
    """Regress ``target`` on an intercept and ``features``, which maps slope names to columns.

    Returns ``observations``, ``intercept``, the slopes and ``r_squared`` for each group. If
    features are constant or collinear, the redundant ones get a slope of 0 and ``unique`` is false.
    A single aggregation computes the covariances, and the normal equations are then solved with
    column expressions, so groups can be of any size.
    """
    columns = [*features.values(), target]
    y = len(features)
    indices = range(len(columns))
    covariances = {
        f"c{i}_{j}": f"IF(min({a}) < max({a}) AND min({b}) < max({b}), covar_pop({a}, {b}), 0)"
        for (i, a), (j, b) in combinations_with_replacement(enumerate(columns), 2)
    }
    means = {f"mean{i}": f"avg({column})" for i, column in enumerate(columns)}
    system = df.groupBy(*group_cols).agg(
        *sql(observations="count(*)", **means, **covariances)
    )
    system = system.select(
        "*",
        *sql(
            **{
                f"a{i}_{j}": f"c{min(i, j)}_{max(i, j)}"
                for i in indices
                for j in indices
            }
        ),
    )

    # Gauss-Jordan elimination leaves the slopes and the residual variance in the last column.
    for k in range(y):
        inverse = F.expr(
            f"IF(a{k}_{k} > {COLLINEARITY_TOLERANCE} * c{k}_{k}, 1 / a{k}_{k}, 0)"
        )
        eliminated = {
            f"a{i}_{j}": F.expr(
                f"a{k}_{j} * pivot{k}"
                if i == k
                else f"a{i}_{j} - a{i}_{k} * a{k}_{j} * pivot{k}"
            )
            for i in indices
            for j in range(k + 1, y + 1)
        }
        system = system.withColumn(f"pivot{k}", inverse).withColumns(eliminated)

    return system.select(
        *group_cols,
        "observations",
        *sql(
            intercept=" - ".join(
                [f"mean{y}", *(f"a{i}_{y} * mean{i}" for i in range(y))]
            ),
            **{slope: f"a{i}_{y}" for i, slope in enumerate(features)},
            r_squared=f"1 - try_divide(greatest(a{y}_{y}, 0), c{y}_{y})",
            unique=" AND ".join(f"pivot{i} > 0" for i in range(y)),
        ),
    )
