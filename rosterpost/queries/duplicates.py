"""Entity resolution: find and merge member ids that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession

from rosterpost.plans import duplicates
from rosterpost.sources.exports import Tables


def duplicate_member_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of member ids that are likely duplicates."""
    tables = Tables(spark, folder)
    return duplicates.find_candidate_pairs(tables.contacts, tables.jobs)


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster members linked, directly or transitively, by a shared personal email or cell phone."""
    return duplicates.cluster_members(Tables(spark, folder).contacts)


def merged_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return one surviving record per duplicate group, with the group's emails and opt-outs."""
    tables = Tables(spark, folder)
    return duplicates.build_merge_proposals(tables.contacts, tables.jobs)
