"""Outreach lists and reports: member reachability by channel, and steward assignments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterpost.plans import addresses, call_lists, channels, directory, estimates
from rosterpost.plans.publishing import publish_table
from rosterpost.sources.exports import Tables
from rosterpost.sources.releases import open_releases


def member_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return one record per member, with all mailable emails, current job, contracts and address."""
    tables = Tables(spark, folder)
    return directory.build_member_directory(tables, tables.codes)


def suppression_list(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the do-not-contact file of all opted-out emails and phone numbers."""
    opted_out = channels.find_opted_out_contacts(Tables(spark, folder).contacts)
    return publish_table(opted_out, open_releases(spark, output, "suppression-list"))


def text_message_list(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the deduplicated cell phone numbers that may be texted."""
    phone_numbers = channels.get_textable_numbers(Tables(spark, folder).contacts)
    return publish_table(
        phone_numbers, open_releases(spark, output, "text-message-list")
    )


def household_mail_list(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the postal mailing list, with one row per household."""
    households = channels.build_households(Tables(spark, folder).addresses)
    return publish_table(
        households, open_releases(spark, output, "household-mail-list")
    )


def imputed_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return mailable home addresses, imputing a missing city, state or ZIP code from other addresses."""
    return addresses.impute_addresses(Tables(spark, folder).addresses)


def leadership_roster(spark: SparkSession, folder: str) -> DataFrame:
    """List each local's presidents, board members, delegates, stewards and officers, with their preferred email."""
    return directory.build_leadership_roster(Tables(spark, folder))


def unreachable_members(spark: SparkSession, folder: str) -> DataFrame:
    """Find members who cannot be reached by email, text message or postal mail, with the reasons."""
    tables = Tables(spark, folder)
    return directory.find_unreachable_members(tables.contacts, tables.addresses)


def reach_by_local(spark: SparkSession, folder: str) -> DataFrame:
    """Count reachable members per channel, by local and employer, with subtotals."""
    return directory.compute_channel_reach(Tables(spark, folder))


def steward_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the member-to-steward ratio at each work site, and identify sites with no steward."""
    tables = Tables(spark, folder)
    return call_lists.count_stewards_by_site(
        tables.contacts, tables.sites, tables.positions
    )


def steward_call_lists(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish call lists that distribute members who may be phoned evenly across their site's stewards."""
    tables = Tables(spark, folder)
    calls = call_lists.assign_calls(tables.contacts, tables.sites, tables.positions)
    # Unassigned members are on no call list and need not share a file, so partition them by member_id.
    by_steward = calls.repartition(F.expr("coalesce(steward_id, member_id)"))
    sorted_calls = by_steward.sortWithinPartitions("steward_id", "member_id")
    return publish_table(
        sorted_calls, open_releases(spark, output, "steward-call-lists")
    )


def approx_audience_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate member and email counts per local and employer, to size mailings without building lists."""
    return estimates.estimate_audience_sizes(Tables(spark, folder).jobs)
