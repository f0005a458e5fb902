"""Predict article importance using ridge regression on L2-normalized, hashed term features.

Rare terms are not filtered out. Feature hashing fixes the model size, and the solver is iterative.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from newsloom.learning.examples import TERMS, Evaluation, DatasetSplit, evaluate
from newsloom.settings import MAX_IMPORTANCE, MIN_IMPORTANCE

NUM_FEATURES = 1 << 17
RIDGE_PENALTY = 0.5
MAX_ITERATIONS = 60


def train(dataset: DatasetSplit, path: str, num_features: int = NUM_FEATURES) -> None:
    """Fit the model to the importance in ``actual`` and save it to ``path``, which must not exist."""
    stages = [
        HashingTF(
            numFeatures=num_features, binary=True, inputCol="terms", outputCol="present"
        ),
        Normalizer(inputCol="present", outputCol="features"),
        LinearRegression(
            labelCol="actual",
            solver="l-bfgs",
            maxIter=MAX_ITERATIONS,
            tol=1e-4,
            standardization=False,
            regParam=RIDGE_PENALTY / dataset.training_size,
        ),
    ]
    training = dataset.training.selectExpr("actual", f"{TERMS} AS terms")
    Pipeline(stages=stages).fit(training).save(path)


def predict_importance(articles: DataFrame, path: str) -> DataFrame:
    """Add a ``predicted`` importance column using the model saved at ``path``."""
    scored = PipelineModel.load(path).transform(
        articles.selectExpr("*", f"{TERMS} AS terms")
    )
    # Round off floating-point noise, which depends on task completion order and would reorder ties.
    prediction_expr = (
        f"greatest({MIN_IMPORTANCE}D, least({MAX_IMPORTANCE}D, round(prediction, 6)))"
    )
    return scored.selectExpr(*articles.columns, f"{prediction_expr} AS predicted")


def learn_importance(dataset: DatasetSplit, path: str) -> Evaluation:
    """Train and save the model, then reload it to score the test and backlog articles."""
    train(dataset, path)
    predictions = predict_importance(dataset.others, path)
    return evaluate(predictions, "mean absolute error", "avg(abs(predicted - actual))")
