"""Regularized linear models on token features, shared by the supervised models.

`penalty` is the L2 regularization strength relative to the summed loss, so its effect decreases as the data grows.
"""

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, exp, lit, unwrap_udt

from hirelens.models.features import fit_vectorizer, deduplicate_with_weights
from hirelens.sources.scratch import materialize_with_metrics

_SOLVER_PARAMS = {
    "weightCol": "weight",
    "standardization": False,
    "maxIter": 25,
    "tol": 1e-5,
}


def with_probability(
    df: DataFrame, train_df: DataFrame, tokens: Column, label: Column, penalty: float
) -> DataFrame:
    """Fit a logistic regression on `train_df` and add the predicted `probability` of a true `label` to `df`.

    Falls back to Laplace's rule of succession if the training data does not contain both classes.
    """
    examples, summary = _prepare_examples(train_df, tokens, label)
    if summary["low"] == summary["high"]:
        n = summary["n"] or 0
        return df.withColumn(
            "probability", lit((n * (summary["low"] or 0.0) + 1) / (n + 2))
        )
    estimator = LogisticRegression(
        family="binomial", regParam=penalty / summary["n"], **_SOLVER_PARAMS
    )
    probability = 1 / (1 + exp(-col("margin")))
    return (
        _with_margin(df, tokens, estimator, examples)
        .withColumn("probability", probability)
        .drop("margin")
    )


def with_estimate(
    df: DataFrame, train_df: DataFrame, tokens: Column, label: Column, penalty: float
) -> DataFrame:
    """Fit a ridge regression on `train_df` and add the predicted `label` to `df` as `estimate`.

    The estimate is null if `train_df` is empty.
    """
    examples, summary = _prepare_examples(train_df, tokens, label)
    if summary["low"] == summary["high"]:
        return df.withColumn("estimate", lit(summary["low"]).cast("double"))
    estimator = LinearRegression(
        solver="l-bfgs", regParam=penalty / summary["n"], **_SOLVER_PARAMS
    )
    return _with_margin(df, tokens, estimator, examples).withColumnRenamed(
        "margin", "estimate"
    )


def _prepare_examples(
    train_df: DataFrame, tokens: Column, label: Column
) -> tuple[DataFrame, dict]:
    """Return deduplicated, weighted examples, along with the input row count `n` and the label range."""
    examples = deduplicate_with_weights(
        train_df, tokens.alias("tokens"), label.cast("double").alias("label")
    )
    return materialize_with_metrics(
        examples, n=F.sum("weight"), low=F.min("label"), high=F.max("label")
    )


def _with_margin(
    df: DataFrame, tokens: Column, estimator: Estimator, examples: DataFrame
) -> DataFrame:
    vectorizer = fit_vectorizer(examples)
    model = estimator.fit(vectorizer.transform(examples))
    # Send only the coefficients to the executors. A fitted classifier also references its session, which Spark cannot
    # serialize once any query has used `observe`.
    scaler = ElementwiseProduct(
        scalingVec=model.coefficients.toArray(), inputCol="features", outputCol="terms"
    )
    terms = scaler.transform(vectorizer.transform(df.withColumn("tokens", tokens)))
    margin = aggregate(
        unwrap_udt("terms")["values"],
        lit(model.intercept),
        lambda acc, term: acc + term,
    )
    return terms.select(*df.columns, margin.alias("margin"))
