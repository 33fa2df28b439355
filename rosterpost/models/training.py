"""Shared training utilities: the train/test split and logistic regression on categorical features."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from rosterpost.operators.columns import union_all
from rosterpost.operators.grouping import aggregate
from rosterpost.workspace import materialize

HOLDOUT_MODULUS = 5

_HASHED_FEATURES = 2**11
_L2_PENALTY = 0.002


def assign_split(row_id: str, label: str) -> str:
    """Return SQL for the ``split`` column: ``unlabelled`` if the label is null, else ``test`` or ``train``."""
    return f"""CASE WHEN ({label}) IS NULL THEN 'unlabelled'
        WHEN {row_id} % {HOLDOUT_MODULUS} = 0 THEN 'test'
        ELSE 'train' END AS split"""


def add_score(
    df: DataFrame, label: str, categorical_columns: Sequence[str]
) -> DataFrame:
    """Fit on the train split and add ``score``, the predicted probability that the boolean label is true.

    Each categorical column must have bounded cardinality. Training rows are counted per combination
    of values, so the optimizer iterates over a small weighted table instead of the full dataset.
    Sorting that table makes the scores exactly reproducible.
    """
    df = materialize(df)
    train_df = df.filter("split = 'train'").selectExpr(
        *categorical_columns, f"double({label}) AS label"
    )
    # A pseudo-count of 0.5 per class keeps the fit defined when one or both classes are missing.
    prior = df.sparkSession.sql("VALUES (0D, 0.5D), (1D, 0.5D) AS prior(label, weight)")
    weighted_df = union_all(
        [aggregate(train_df, train_df.columns, weight="double(count(*))"), prior]
    )
    sorted_df = weighted_df.repartition(1).sortWithinPartitions(*weighted_df.columns)

    hasher = FeatureHasher(
        inputCols=list(categorical_columns),
        outputCol="features",
        numFeatures=_HASHED_FEATURES,
    )
    estimator = LogisticRegression(weightCol="weight", regParam=_L2_PENALTY, tol=1e-4)
    scored_df = estimator.fit(hasher.transform(sorted_df)).transform(
        hasher.transform(df)
    )
    return scored_df.withColumn("score", vector_to_array("probability")[1]).selectExpr(
        *df.columns, "score"
    )
