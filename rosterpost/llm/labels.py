"""Training labels and the holdout split."""

from pyspark.sql import DataFrame

from rosterpost.functions.sql import quote
from rosterpost.operators.grouping import aggregate

# Deterministically hold out one third of the documents for model evaluation.
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def training_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for rows outside the holdout set."""
    return labels_df.filter(f"NOT {IS_HELD_OUT}").selectExpr(
        "doc_id", f"{quote(label_col)} AS label"
    )


def majority_vote_labels(labels_df: DataFrame) -> DataFrame:
    """Return the majority ``label`` (0 or 1) per non-null ``doc_id``, ignoring other values and dropping ties."""
    valid_df = labels_df.filter("doc_id IS NOT NULL AND int(label) IN (0, 1)")
    votes_df = aggregate(valid_df, ["doc_id"], share="avg(int(label))")
    return votes_df.filter("share <> 0.5").selectExpr(
        "doc_id", "int(share > 0.5) AS label"
    )
