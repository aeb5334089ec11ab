"""Logistic regression that is trained on the cluster and applied as a plain column expression."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit

from tallyhouse.scratch import cached

MAX_ITERATIONS = 50
TOLERANCE = 1e-4


def fit_logistic_regression(
    train_df: DataFrame,
    label: Column,
    features: Mapping[str, Column],
    ridge: float = 0.001,
) -> Column:
    """Fit ``label`` on non-null ``features`` and return the predicted probability as a column.

    If the training set is empty or contains only one class, skip fitting and return the
    Laplace-smoothed positive rate as a constant.
    """
    feature_cols = [feature.cast("double") for feature in features.values()]
    examples = train_df.select(
        label.cast("double").alias("label"),
        array_to_vector(array(*feature_cols)).alias("features"),
    )
    with cached(examples):
        num_rows, num_positives = examples.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        if num_positives in (0, num_rows):
            return lit((num_positives + 1) / (num_rows + 2))
        estimator = LogisticRegression(
            regParam=ridge, maxIter=MAX_ITERATIONS, tol=TOLERANCE
        )
        model = estimator.fit(examples)
    weights = model.coefficients.toArray().tolist()
    terms = (
        feature * weight for feature, weight in zip(feature_cols, weights, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
