"""Small extracts for manual review of the lists."""

from pyspark.sql import DataFrame

from rosterpost.operators.columns import union_all
from rosterpost.operators.grouping import aggregate
from rosterpost.operators.joins import enrich, key_filters
from rosterpost.operators.sampling import sample_per_group
from rosterpost.plans.addresses import get_work_sites
from rosterpost.plans.audiences import NAME_COLUMNS, PERSONAL
from rosterpost.plans.contacts import explode_email_candidates, resolve_email_owners
from rosterpost.plans.jobs import select_job_per_email
from rosterpost.plans.lists import SAMPLE_SEED

EMAILS_PER_LOCAL = 5


def get_rows_for_job(contacts: DataFrame, sites: DataFrame, job_id: int) -> DataFrame:
    """Return a job's work sites and the personal emails owned by its contact rows.

    Ownership is resolved across all contact rows, but only for emails that appear in this job's rows.
    """
    job_filter = f"job_id = {int(job_id)}"
    filters = key_filters(
        explode_email_candidates(
            contacts.filter(job_filter), PERSONAL.email_columns, []
        ),
        ["email"],
    )
    owners = resolve_email_owners(contacts, PERSONAL).filter(filters["email"])
    return union_all(
        [
            owners.selectExpr(
                "'contact' AS source",
                "job_id",
                "email",
                "member_id",
                *NAME_COLUMNS,
                "cell_phone",
            ),
            get_work_sites(sites).selectExpr("'site' AS source", "*"),
        ]
    ).filter(job_filter)


def sample_by_local(
    contacts: DataFrame,
    jobs: DataFrame,
    n: int = EMAILS_PER_LOCAL,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Sample up to ``n`` personal emails per local, and include each local's total email count."""
    locals_by_email = select_job_per_email(jobs, PERSONAL, ["local_code"]).drop(
        "row_no"
    )
    emails = resolve_email_owners(contacts, PERSONAL, ["member_id"]).join(
        locals_by_email, "email", "left"
    )
    sampled = sample_per_group(emails, "local_code", n, ["email"], seed)
    email_counts = aggregate(emails, ["local_code"], n_emails="count(*)")
    return enrich(sampled, email_counts, ["local_code"], null_safe=True).selectExpr(
        "local_code", "draw", "n_emails", "email", "member_id"
    )
