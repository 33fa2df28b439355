"""Approximate statistics from mergeable sketches, for when shuffling every value is too expensive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from rosterpost.functions.sql import literals
from rosterpost.functions.text import email_key, strip
from rosterpost.operators.clean import normalize_emails, normalize_phones
from rosterpost.operators.columns import union_all
from rosterpost.operators.grouping import aggregate
from rosterpost.operators.rules import drop_null_keys
from rosterpost.plans.addresses import latest_addresses
from rosterpost.plans.audiences import EMAIL_COLUMNS
from rosterpost.plans.jobs import filter_active_jobs
from rosterpost.plans.quality import AS_OF

PERCENTILES = (50, 90, 99)
PLACEHOLDER_ONE_IN = 500
PLACEHOLDER_MIN_ROWS = 5

# 2**14 HyperLogLog buckets give a standard error of 0.8%.
_HLL_LOG_BUCKETS = 14
# Per-task frequent-item sketches are merged in two stages: first into this many groups, then into one.
_MERGE_GROUPS = 64


def estimate_audience_sizes(jobs: DataFrame) -> DataFrame:
    """Count active job rows and estimate distinct members and emails per local, per employer and overall.

    Sketches are built once per (local, employer) pair, then merged to roll up to the three levels.
    """
    hashed = filter_active_jobs(jobs).selectExpr(
        "local_code",
        "agency_code",
        "row_no",
        "member_id",
        *(
            f"IF({column} IS NULL, NULL, xxhash64({email_key(column)})) AS {column}"
            for column in EMAIL_COLUMNS
        ),
    )
    home_hll, external_hll, work_hll = (
        f"hll_sketch_agg({column}, {_HLL_LOG_BUCKETS})" for column in EMAIL_COLUMNS
    )
    sketches = aggregate(
        hashed,
        ["local_code", "agency_code"],
        n_rows="count(*)",
        members=f"hll_sketch_agg(member_id, {_HLL_LOG_BUCKETS})",
        emails=f"hll_union(hll_union({home_hll}, {external_hll}), {work_hll})",
    )
    sketches_by_level = sketches.selectExpr(
        "*",
        "stack(3, 'local', local_code, 'employer', agency_code, 'total', NULL) AS (level, code)",
    )
    default_total = jobs.sparkSession.sql("SELECT 'total' AS level, 0L AS n_rows")
    return aggregate(
        union_all([sketches_by_level, default_total]),
        ["level", "code"],
        n_rows="sum(n_rows)",
        approx_members="hll_sketch_estimate(hll_union_agg(members, true))",
        approx_emails="hll_sketch_estimate(hll_union_agg(emails, true))",
    )


def find_frequent_values(
    contacts: DataFrame,
    inverse_support: int = PLACEHOLDER_ONE_IN,
    min_rows: int = PLACEHOLDER_MIN_ROWS,
) -> DataFrame:
    """Return emails and phone numbers that make up at least ``1 / inverse_support`` of their column's non-null values.

    Counts come from a Misra-Gries sketch. They never underestimate, so there are no false negatives, and
    they overestimate by less than a quarter of the threshold.
    """
    normalized = normalize_phones(
        normalize_emails(contacts, EMAIL_COLUMNS), ["cell_phone"]
    )
    values = normalized.unpivot(
        [], [*EMAIL_COLUMNS, "cell_phone"], "column_name", "value"
    )
    grouped = drop_null_keys(values, ["value"]).selectExpr(
        "*", f"pmod(spark_partition_id(), {_MERGE_GROUPS}) AS merge_group"
    )
    n_tracked = 12 * inverse_support
    sketches = aggregate(
        grouped,
        ["column_name", "merge_group"],
        n_values="count(*)",
        sketch=f"approx_top_k_accumulate(value, {n_tracked})",
    )
    merged = aggregate(
        sketches,
        ["column_name"],
        n_values="sum(n_values)",
        sketch=f"approx_top_k_combine(sketch, {n_tracked})",
    )
    return (
        merged.selectExpr(
            "*",
            f"inline(approx_top_k_estimate(sketch, {2 * inverse_support})) AS (frequent_value, approx_rows)",
        )
        .filter(
            f"approx_rows * {inverse_support} >= n_values AND approx_rows >= {min_rows}"
        )
        .selectExpr("column_name", "frequent_value", "n_values", "approx_rows")
    )


def compute_address_age_percentiles(
    addresses: DataFrame, as_of: date = AS_OF, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate per-state percentiles of the days since mailable home addresses were last updated."""
    valid_addresses = drop_null_keys(
        latest_addresses(addresses, ["street", "state", "updated_time"]),
        ["street", "updated_time"],
    )
    ages = valid_addresses.selectExpr(
        f"upper({strip('state')}) AS state",
        f"datediff(DATE '{as_of}', date(updated_time)) AS age",
    )
    fractions = literals(percentile / 100 for percentile in percentiles)
    return (
        aggregate(
            ages,
            ["state"],
            n_addresses="count(*)",
            ages=f"percentile_approx(age, array({fractions}))",
        )
        .selectExpr(
            "*",
            f"inline(arrays_zip(array({literals(percentiles)}), ages)) AS (percentile, age_days)",
        )
        .selectExpr("state", "percentile", "n_addresses", "age_days")
    )
