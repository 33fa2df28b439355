"""Audits of the emails on the lists."""

from pyspark.sql import DataFrame, SparkSession

from rosterpost.plans import email_audits
from rosterpost.sources.exports import Tables


def email_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Report why each email in the contacts export is included in or excluded from a list."""
    return email_audits.build_email_lineage(Tables(spark, folder).contacts)


def shared_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Find emails shared by multiple members. Each list keeps only one member per email."""
    return email_audits.find_shared_emails(Tables(spark, folder).contacts)


def cross_list_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find emails that appear on both lists and would be mailed twice."""
    return email_audits.find_list_overlap(Tables(spark, folder).contacts)


def consent_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find listed emails that also appear in a contact row that has opted out of email."""
    return email_audits.find_consent_conflicts(Tables(spark, folder).contacts)


def job_owner_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find list entries joined to another member's job because email is the only join key."""
    tables = Tables(spark, folder)
    return email_audits.find_job_owner_mismatches(tables.contacts, tables.jobs)


def list_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Find members with more list rows than emails, due to join fan-out on work sites or alternate emails."""
    tables = Tables(spark, folder)
    return email_audits.compute_list_fanout(tables.contacts, tables.sites)


def malformed_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Find listed emails that are undeliverable as written."""
    return email_audits.find_undeliverable_emails(Tables(spark, folder).contacts)


def email_domain_typos(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest corrections for rare personal email domains that closely resemble a common one."""
    return email_audits.find_domain_typos(Tables(spark, folder).contacts)


def safe_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct listed emails, excluding opted-out, malformed and placeholder ones. Typos are not filtered."""
    return email_audits.get_safe_emails(Tables(spark, folder).contacts)
