"""Scores and predictions from models trained on the exports."""

from pyspark.sql import DataFrame, SparkSession

from rosterpost.models.contract_codes import predict_codes
from rosterpost.models.duplicate_members import score_pairs
from rosterpost.models.enrolment import score_members
from rosterpost.sources.exports import Tables


def duplicate_member_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score each candidate pair's match probability with a model trained on clerical review labels."""
    tables = Tables(spark, folder)
    return score_pairs(tables.reviews, tables.contacts, tables.jobs, tables.addresses)


def contract_code_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a contract code for every job with a model trained on jobs whose unit is mapped."""
    tables = Tables(spark, folder)
    return predict_codes(tables.jobs, tables.codes)


def enrolment_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each member's propensity to be enrolled in the giving program, for targeting invitations."""
    return score_members(Tables(spark, folder))
