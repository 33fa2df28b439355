"""Detect skewed member and job keys that produce too many list rows for a single task.

The counts are approximate and come from scans of a few columns. They only affect how joins are
partitioned, never the join results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterpost.functions.sql import is_in
from rosterpost.operators.grouping import aggregate
from rosterpost.operators.joins import (
    MAX_HOT_KEYS,
    ROWS_PER_LANE,
    HotKey,
    find_hot_keys,
)
from rosterpost.operators.rules import drop_null_keys
from rosterpost.plans.addresses import get_work_sites
from rosterpost.plans.audiences import AUDIENCES, PERSONAL, Audience
from rosterpost.workspace import run_concurrently

# Accurate enough to tell ten emails from ten thousand, with a sketch of only a few bytes per member.
_APPROX_COUNT_ERROR = 0.3


@dataclass(frozen=True)
class ListSkew:
    """The hot keys of the join with the work sites, and of the personal list's join with the work list."""

    jobs: Sequence[HotKey] = ()
    members: Sequence[HotKey] = ()

    def members_for(self, audience: Audience) -> list[HotKey]:
        return [
            member if audience == PERSONAL else member.mirrored()
            for member in self.members
        ]


def _find_hot_members(
    contacts: DataFrame, rows_per_email: str, rows_per_lane: int
) -> list[HotKey]:
    """Find hot member ids by distinct email count, since a catch-all id has many rows but often few emails."""
    size_exprs = {}
    for audience in AUDIENCES:
        email_columns = (
            column for column in audience.email_columns if column in contacts.columns
        )
        n_emails = " + ".join(
            f"approx_count_distinct({column}, {_APPROX_COUNT_ERROR}D)"
            for column in email_columns
        )
        size_exprs[audience.name] = f"({n_emails}) * double({rows_per_email})"
    return find_hot_keys(
        aggregate(contacts, ["member_id"], **size_exprs), rows_per_lane
    )


def _find_hot_jobs(sites: DataFrame, threshold: int) -> list[int]:
    counts = aggregate(drop_null_keys(sites, ["job_id"]), ["job_id"], n_rows="count(*)")
    return [
        row.job_id
        for row in counts.filter(f"n_rows > {threshold}")
        .orderBy(F.desc("n_rows"))
        .take(MAX_HOT_KEYS)
    ]


def measure_skew(
    contacts: DataFrame, sites: DataFrame, rows_per_lane: int = ROWS_PER_LANE
) -> ListSkew:
    """Detect hot keys in ``contacts`` and ``sites``. ``contacts`` only needs the id and email columns."""
    # A job's sites multiply its member's rows on both lists, so fan-out is quadratic in the site count.
    tasks = (
        partial(_find_hot_jobs, sites, math.isqrt(rows_per_lane)),
        partial(_find_hot_members, contacts, "1", rows_per_lane),
    )
    candidate_job_ids, hot_members = run_concurrently(contacts.sparkSession, tasks)
    if not candidate_job_ids:
        return ListSkew(members=hot_members)

    # One row per candidate job, so at most MAX_HOT_KEYS rows are broadcast.
    site_counts = aggregate(
        get_work_sites(sites.filter(is_in("job_id", candidate_job_ids))),
        ["job_id"],
        n_sites="count(*)",
    )
    weighted = contacts.join(F.broadcast(site_counts), "job_id", "left")
    job_sizes = aggregate(
        drop_null_keys(weighted, ["n_sites"]),
        ["job_id"],
        n_rows="count(*)",
        n_sites="max(n_sites)",
    )
    return ListSkew(
        jobs=find_hot_keys(job_sizes, rows_per_lane),
        members=_find_hot_members(weighted, "coalesce(max(n_sites), 1)", rows_per_lane),
    )
