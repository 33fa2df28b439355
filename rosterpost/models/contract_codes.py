"""Predict the contract code of jobs whose bargaining unit does not determine it."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from rosterpost.functions.sql import literals
from rosterpost.models.training import assign_split
from rosterpost.operators.grouping import aggregate, distinct_keys
from rosterpost.operators.lookup import CodeMaps

CATEGORIES = ("agency_code", "job_class_code", "local_code")

_HASHED_FEATURES = 2**14
_SMOOTHING = 0.001


def predict_codes(jobs: DataFrame, codes: CodeMaps) -> DataFrame:
    """Return ``predicted_code`` and ``confidence`` for each job row, using naive Bayes on the categorical features."""
    dataset = codes.lookup(jobs, "unit", "unit_code", into="contract_code").selectExpr(
        "row_no",
        assign_split("row_no", "contract_code"),
        "contract_code",
        *(f"string({column}) AS {column}" for column in CATEGORIES),
    )
    passthrough_columns = ("row_no", "split", "contract_code")
    train = dataset.filter("split = 'train'")
    # Safe to collect: the lookup table bounds the number of distinct codes.
    known_codes = sorted(
        row.contract_code for row in distinct_keys(train, "contract_code").collect()
    )
    if not known_codes:
        return dataset.selectExpr(
            *passthrough_columns,
            "string(NULL) AS predicted_code",
            "double(NULL) AS confidence",
        )

    labels = f"array({literals(known_codes)})"
    examples = aggregate(
        train, [*CATEGORIES, "contract_code"], weight="double(count(*))"
    ).selectExpr("*", f"double(array_position({labels}, contract_code) - 1) AS label")
    hasher = FeatureHasher(
        inputCols=list(CATEGORIES), outputCol="features", numFeatures=_HASHED_FEATURES
    )
    model = NaiveBayes(weightCol="weight", smoothing=_SMOOTHING).fit(
        hasher.transform(examples)
    )
    scored = model.transform(hasher.transform(dataset)).withColumn(
        "chances", vector_to_array("probability")
    )
    return scored.selectExpr(
        *passthrough_columns,
        f"{labels}[int(prediction)] AS predicted_code",
        "array_max(chances) AS confidence",
    )
