"""Per-group linear regression from sufficient statistics aggregated in Spark."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_least_squares(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[Column],
    target: Column,
    weight: Column | float = 1.0,
    ridge: float = 0.0,
) -> DataFrame:
    """Fit a least-squares model per group, returning one row each with a ``coefficients`` array.

    Only the normal equations are sent to Python, so a group may have any number of rows.
    """
    n_features = len(features)

    @F.pandas_udf("array<double>")
    def solve(sums: pd.Series) -> pd.Series:
        equations = np.stack(sums).reshape(-1, n_features, n_features + 1)
        inverse = np.linalg.pinv(
            equations[..., :n_features] + ridge * np.eye(n_features), hermitian=True
        )
        return pd.Series(list((inverse @ equations[..., n_features:])[..., 0]))

    sums = [F.sum(a * b * weight) for a in features for b in (*features, target)]
    equations = df.groupBy(*keys).agg(F.array(*sums).alias("sums"))
    return equations.select(*keys, solve("sums").alias("coefficients"))


def predict(features: Sequence[Column]) -> Column:
    """Return the fitted value for rows that have been joined with their ``coefficients``."""
    return sum(feature * F.col("coefficients")[i] for i, feature in enumerate(features))
