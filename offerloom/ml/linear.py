"""Linear models on standardized features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.literals import double_array, double_literal, quoted
from offerloom.ml.learners import Learner
from offerloom.operators.correlation import pearson
from offerloom.operators.moments import compute_moments

INTERCEPT = "(intercept)"

# L2 regularization strength. Adds 0.5 * RIDGE_PENALTY * sum(coefficient ** 2) to the loss.
RIDGE_PENALTY = 0.01

# Eigenvalues below this fraction of the largest are treated as exact collinearity.
COLLINEARITY_THRESHOLD = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """Predicts ``mean + sum(slope * (value - center))``, or null if ``mean`` is None."""

    mean: float | None
    centers: dict[str, float]
    slopes: dict[str, float]

    def prediction(self) -> Column:
        """Return the prediction as a column expression."""
        terms = [
            f"{double_literal(slope)} * ({quoted(name)} - {double_literal(self.centers[name])})"
            for name, slope in self.slopes.items()
        ]
        return F.expr(" + ".join([double_literal(self.mean), *terms]))


def fit_least_squares(
    train_df: DataFrame, features: Sequence[str], target: str
) -> LinearModel:
    """Fit ordinary least squares, choosing the minimum-norm solution on standardized features.

    One-hot columns, and totals alongside their components, make the features perfectly collinear,
    so MLlib's solvers return an arbitrary optimal solution. Instead, this computes the small
    correlation matrix on the cluster and takes its pseudoinverse on the driver.
    """
    columns = [*features, target]
    moments = compute_moments(train_df, columns)
    if moments is None:
        return LinearModel(None, {}, {})
    corr_matrix = np.zeros((len(columns), len(columns)))
    corr_df = pearson(train_df.withColumn("_all", F.lit("")), columns, "_all").dropna()
    for _, i, j, corr in corr_df.collect():
        corr_matrix[i, j] = corr_matrix[j, i] = corr
    weights = (
        np.linalg.pinv(corr_matrix[:-1, :-1], COLLINEARITY_THRESHOLD, hermitian=True)
        @ corr_matrix[:-1, -1]
    )
    slopes = np.where(
        moments.constant[:-1], 0.0, weights * moments.scale[-1] / moments.scale[:-1]
    )
    return LinearModel(
        float(moments.center[-1]),
        dict(zip(features, moments.center.tolist())),
        dict(zip(features, slopes.tolist())),
    )


def compute_odds_ratios(
    train_df: DataFrame, features: Sequence[str], label: str
) -> dict[str, float]:
    """Fit ridge logistic regression and return each feature's odds ratio per standard deviation."""
    estimator = LogisticRegression(
        regParam=RIDGE_PENALTY, standardization=False, tol=1e-12, maxIter=1000
    )
    fitted = Learner(estimator, features, label, standardize=True).fit(train_df)
    weights = np.append(fitted.model.coefficients.toArray(), fitted.model.intercept)
    weights -= _newton_step(fitted.scaler.transform(train_df), features, label, weights)
    return dict(zip([*features, INTERCEPT], np.exp(weights).tolist()))


def _newton_step(
    scaled_df: DataFrame, features: Sequence[str], label: str, weights: np.ndarray
) -> np.ndarray:
    """Return the Newton step to subtract from ``weights``, whose last element is the intercept.

    MLlib's solver stops at a fixed gradient norm regardless of its tolerance, giving about six
    digits of accuracy. One more pass to compute the gradient and Hessian doubles that.
    """
    margin_expr = " + ".join(
        f"{double_literal(w)} * x[{i}]" for i, w in enumerate(weights.tolist())
    )
    hessian_exprs = ", ".join(
        f"avg(p * (1 - p) * value * x[{i}])" for i in range(len(weights))
    )
    inputs = F.array_append(double_array(features), 1.0)
    derivatives_df = (
        scaled_df.select(inputs.alias("x"), F.col(label).alias("y"))
        .selectExpr("*", f"1 / (1 + exp(-({margin_expr}))) AS p")
        .selectExpr("*", "posexplode(x) AS (position, value)")
        .groupBy("position")
        .agg(F.expr("avg((p - y) * value)"), F.expr(f"array({hessian_exprs})"))
    )
    _, gradient, hessian = map(np.array, zip(*sorted(derivatives_df.collect())))
    penalty = np.diag([RIDGE_PENALTY] * len(features) + [0.0])
    return np.linalg.solve(hessian + penalty, gradient + penalty @ weights)
