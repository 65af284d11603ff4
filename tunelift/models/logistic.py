"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def linear_predictor(
    feature_cols: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    """Build a column expression for a fitted linear model, so that scoring needs no feature vectors."""
    terms = (
        f"{float(weight)!r}D * {name}" for name, weight in zip(feature_cols, weights)
    )
    return F.expr(" + ".join(terms)) + float(intercept)


def fit_probability(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression on numeric features and return the probability that ``label_col`` is true.

    Falls back to the Laplace-smoothed positive rate if the examples do not contain both classes.
    """
    n_examples, n_positive = examples.agg(F.count("*"), F.count_if(label_col)).first()
    if n_positive in (0, n_examples):
        return F.lit((n_positive + 1) / (n_examples + 2))
    labelled = examples.withColumn("label", F.col(label_col).cast("double"))
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(labelled)
    model = LogisticRegression(regParam=1 / n_examples, tol=1e-4).fit(assembled)
    odds_against = F.exp(
        -linear_predictor(feature_cols, model.coefficients, model.intercept)
    )
    return 1 / (1 + odds_against)
