"""Audit reports on email lineage and on data quality issues in the mailing lists."""

from pyspark.sql import DataFrame

from rosterpost.functions.sql import literal, literals
from rosterpost.functions.text import (
    email_domain,
    email_problem,
    has_one_at_sign,
    strip,
)
from rosterpost.operators.columns import union_all
from rosterpost.operators.grouping import aggregate, distinct_keys, keep_first
from rosterpost.operators.joins import enrich, join_many_to_many
from rosterpost.operators.rules import drop_null_keys
from rosterpost.operators.similarity import explode_signatures
from rosterpost.plans.addresses import get_work_sites
from rosterpost.plans.audiences import AUDIENCES, EMAIL_COLUMNS, PERSONAL, WORK
from rosterpost.plans.contacts import resolve_email_owners
from rosterpost.plans.duplicates import MAX_MEMBERS_PER_IDENTIFIER
from rosterpost.plans.jobs import filter_active_jobs, select_job_per_email
from rosterpost.plans.register import (
    explode_email_occurrences,
    build_email_registry,
    get_listed_emails,
    explode_by_list,
)
from rosterpost.workspace import materialize

MAX_TYPO_DISTANCE = 2
MIN_TYPO_RATIO = 20

_OWNER_ALIASES = (
    "personal_member_id AS personal_owner",
    "work_member_id AS work_owner",
)


def build_email_lineage(contacts: DataFrame) -> DataFrame:
    """Classify each email occurrence as opted out, kept, a duplicate, or assigned to another member."""
    occurrences = explode_email_occurrences(contacts).selectExpr(
        "*", f"slot IN ({literals(WORK.slots)}) AS for_work"
    )
    keys = ["email", "for_work"]
    owners = aggregate(
        occurrences.filter("NOT refuses"),
        keys,
        winner="min(struct(slot, row_no, member_id))",
    )
    slot_names = literals(column.removesuffix("_email") for column in EMAIL_COLUMNS)
    return enrich(occurrences, owners, keys).selectExpr(
        "row_no",
        f"array({slot_names})[slot] AS slot",
        "member_id",
        "email",
        """CASE WHEN refuses THEN 'opted_out'
                WHEN winner.row_no = row_no AND winner.slot = slot THEN 'kept'
                WHEN winner.row_no = row_no OR winner.member_id = member_id THEN 'repeat'
                ELSE 'taken' END AS fate""",
        "winner.row_no AS winner_row_no",
    )


def find_shared_emails(contacts: DataFrame) -> DataFrame:
    """Return emails shared by two or more members, with their owner on each list."""
    registry = build_email_registry(
        contacts,
        n_members="count(DISTINCT member_id)",
        n_rows="count_if(is_first_in_row)",
    )
    return registry.filter("n_members > 1").selectExpr(
        "email", "n_members", "n_rows", *_OWNER_ALIASES
    )


def find_list_overlap(contacts: DataFrame) -> DataFrame:
    """Return emails that appear on both lists, with their owner on each."""
    return (
        build_email_registry(contacts)
        .filter("on_personal AND on_work")
        .selectExpr(
            "email",
            *_OWNER_ALIASES,
            "coalesce(personal_member_id = work_member_id, false) AS same_member",
        )
    )


def find_consent_conflicts(contacts: DataFrame) -> DataFrame:
    """Return listed emails that have an opt-out in any row, and flag whether the owner opted out."""
    opt_outs = explode_email_occurrences(contacts).filter("refuses AND is_first_in_row")
    opt_out_stats = aggregate(
        opt_outs,
        ["email"],
        n_refusing_rows="count(*)",
        first_refusing_row="min(row_no)",
    )
    opted_out_members = opt_outs.selectExpr(
        "email", "member_id", "true AS has_refused"
    ).distinct()
    return (
        explode_by_list(build_email_registry(contacts).join(opt_out_stats, "email"))
        .join(opted_out_members, ["email", "member_id"], "left")
        .selectExpr(
            "list_name",
            "email",
            "member_id",
            "n_refusing_rows",
            "first_refusing_row",
            "has_refused IS NOT NULL AS owner_refused",
        )
    )


def find_job_owner_mismatches(contacts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return list entries whose job, matched by email, belongs to a different member."""
    matched = union_all(
        resolve_email_owners(contacts, audience, ["member_id"])
        .selectExpr(f"{literal(audience.name)} AS list_name", "email", "member_id")
        .join(
            select_job_per_email(jobs, audience, ["member_id"]).toDF(
                "email", "job_row_no", "job_member_id"
            ),
            "email",
        )
        for audience in AUDIENCES
    )
    employed = distinct_keys(filter_active_jobs(jobs), "member_id").selectExpr(
        "*", "true AS is_employed"
    )
    return enrich(
        matched.filter("member_id <> job_member_id"), employed, ["member_id"]
    ).selectExpr(
        "list_name",
        "email",
        "member_id",
        "job_member_id",
        "job_row_no",
        "is_employed IS NOT NULL AS has_own_job",
    )


def compute_list_fanout(contacts: DataFrame, sites: DataFrame) -> DataFrame:
    """Return members with more list rows than emails, computing the fan-out from counts instead of the full join."""
    site_counts = aggregate(
        get_work_sites(sites), ["job_id"], n_sites="count(*)"
    ).filter("n_sites > 1")
    owners = drop_null_keys(
        get_listed_emails(contacts, ["member_id", "job_id"]), ["member_id"]
    )
    member_counts = aggregate(
        enrich(owners, site_counts, ["job_id"]),
        ["member_id"],
        n_personal_emails="count_if(list_name = 'personal')",
        n_work_emails="count_if(list_name = 'work')",
        personal="sum(IF(list_name = 'personal', coalesce(n_sites, 1), 0))",
        work="sum(IF(list_name = 'work', coalesce(n_sites, 1), 0))",
    )
    return member_counts.selectExpr(
        "* EXCEPT (personal, work)",
        "personal * greatest(work, 1) AS n_personal_rows",
        "work * greatest(personal, 1) AS n_work_rows",
    ).filter("n_personal_rows > n_personal_emails OR n_work_rows > n_work_emails")


def find_undeliverable_emails(contacts: DataFrame) -> DataFrame:
    """Return listed emails that are malformed, each with its first validation error."""
    # The filter references only the grouping key, so Spark pushes it down below the shuffle.
    validated = build_email_registry(contacts).selectExpr(
        "*", f"{email_problem('email')} AS problem"
    )
    return explode_by_list(validated.filter("problem IS NOT NULL")).selectExpr(
        "list_name", "email", "member_id", "problem"
    )


def get_safe_emails(
    contacts: DataFrame, max_members: int = MAX_MEMBERS_PER_IDENTIFIER
) -> DataFrame:
    """Return well-formed emails that have no opt-outs and are shared by at most ``max_members`` members.

    Each email is assigned to a single list, with the personal list taking precedence.
    """
    registry = build_email_registry(
        contacts, is_refused="bool_or(refuses)", n_holders="count(DISTINCT member_id)"
    )
    safe_emails = registry.filter(
        f"{email_problem('email')} IS NULL AND NOT is_refused AND n_holders <= {max_members}"
    )
    return safe_emails.selectExpr(
        "email",
        "IF(on_personal, 'personal', 'work') AS list_name",
        "IF(on_personal, personal_member_id, work_member_id) AS member_id",
    )


def find_domain_typos(
    contacts: DataFrame,
    max_distance: int = MAX_TYPO_DISTANCE,
    min_ratio: int = MIN_TYPO_RATIO,
) -> DataFrame:
    """Suggest corrections for likely typos in personal email domains.

    The suggestion is the closest domain within ``max_distance`` edits that is at least ``min_ratio`` times as common.
    """
    emails = resolve_email_owners(contacts, PERSONAL, []).filter(
        has_one_at_sign("email")
    )
    domains = emails.selectExpr(f"{strip(email_domain('email'))} AS domain").filter(
        "domain <> ''"
    )
    domain_counts = materialize(aggregate(domains, ["domain"], n_emails="count(*)"))
    signatures = materialize(
        explode_signatures(domain_counts, [], "domain", max_distance)
    ).withColumnRenamed("_signature", "signature")
    common_domains = signatures.filter(f"n_emails >= {min_ratio}").toDF(
        "suggestion", "n_suggestion_emails", "signature"
    )
    candidates = (
        join_many_to_many(signatures, common_domains, ["signature"])
        .filter(
            f"n_suggestion_emails >= {min_ratio} * n_emails AND suggestion <> domain"
        )
        .selectExpr(
            "* EXCEPT (signature)",
            "levenshtein(domain, suggestion) AS distance",
            "-n_suggestion_emails AS rarity",
        )
        .filter(f"distance <= {max_distance}")
    )
    best_matches = keep_first(
        candidates, ["domain"], ["distance", "rarity", "suggestion"]
    )
    return best_matches.selectExpr(
        "domain", "n_emails", "suggestion", "distance", "n_suggestion_emails"
    )
