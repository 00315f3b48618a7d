"""Training, persistence, scoring and evaluation of logistic regression models."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecall.operators.ranking import with_running_sums
from duecall.session import materialize, create_small_dataframe
from duecall.sources.stored import StoredTable

_L2_REG_PARAM = 0.003


class LogisticModel(NamedTuple):
    """Logistic regression parameters: an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def chance(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        terms = (F.col(name) * weight for name, weight in sorted(self.weights.items()))
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def fit(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LogisticModel:
    """Fit a logistic regression predicting boolean ``label_col`` from non-null ``feature_cols``.

    If either class is missing, return an intercept-only model of the smoothed positive rate.
    """
    total, positives = examples.agg(F.count("*"), F.count_if(label_col)).first()
    if positives in (0, total):
        return LogisticModel(math.log((positives + 1) / (total - positives + 1)), {})
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(examples)
    estimator = LogisticRegression(regParam=_L2_REG_PARAM, tol=1e-5)
    model = estimator.fit(
        vectors.select("features", F.col(label_col).cast("double").alias("label"))
    )
    weights = model.coefficients.toArray().tolist()
    return LogisticModel(model.intercept, dict(zip(feature_cols, weights)))


def save_models(
    models: Sequence[LogisticModel], table: StoredTable
) -> list[LogisticModel]:
    """Overwrite ``table`` with ``models`` and return the reloaded models."""
    rows = [(model_no, *model) for model_no, model in enumerate(models)]
    schema = "model_no int, intercept double, weights map<string,double>"
    table.replace(create_small_dataframe(table.spark, rows, schema))
    return load(table)


def load(table: StoredTable) -> list[LogisticModel]:
    """Load the models from ``table`` in the order they were saved."""
    rows = sorted(table.read().collect(), key=lambda row: row.model_no)
    return [LogisticModel(row.intercept, row.weights) for row in rows]


def evaluate_predictions(
    predictions: DataFrame, label_col: str, score_col: str
) -> DataFrame:
    """Return one row of evaluation metrics for the labelled predictions.

    The metrics are row count, positive rate, mean score, Brier score and ROC AUC. The AUC is
    exact, gives ties half credit, and is null unless both classes are present.
    """
    score_counts = materialize(
        predictions.dropna(subset=label_col)
        .groupBy(F.col(score_col).alias("score"))
        .agg(
            F.count_if(label_col).alias("yes"),
            F.count_if(~F.col(label_col)).alias("no"),
        )
    )
    n_pos = F.col("yes")
    n_neg = F.col("no")
    score = F.col("score")
    row_count = F.sum(n_pos + n_neg)
    concordant_pairs = F.sum(n_pos * (F.col("no_so_far") - n_neg / 2))
    return with_running_sums(score_counts, [], ["score"], {"no_so_far": n_neg}).agg(
        F.coalesce(row_count, F.lit(0)).alias("row_count"),
        (F.sum(n_pos) / row_count).alias("positive_share"),
        (F.sum(score * (n_pos + n_neg)) / row_count).alias("mean_score"),
        (F.sum(n_pos * (1 - score) ** 2 + n_neg * score**2) / row_count).alias(
            "brier_score"
        ),
        F.try_divide(
            concordant_pairs, F.sum(n_pos).cast("double") * F.sum(n_neg)
        ).alias("roc_auc"),
    )
