"""The personal and the work list.

The joins run key by key, so that a list's rows are moved three times in all: by email, where the
contact and the job are chosen and meet; by job id, for the work sites; and by member id, for
everything else. Prepared parts make each move once for both lists and the sample, into a bucketed table.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame

from rosterpost.functions.dates import standard_date
from rosterpost.functions.text import phone_digits, proper_name
from rosterpost.operators.buckets import split_hot_keys
from rosterpost.operators.clean import apply_rules
from rosterpost.operators.columns import enforce_types, keep_columns, union_all
from rosterpost.operators.grouping import aggregate
from rosterpost.operators.joins import SaltedJoin, key_filters
from rosterpost.operators.lookup import CodeMaps
from rosterpost.operators.ordering import first_rows
from rosterpost.operators.profile import profile_fill
from rosterpost.operators.sampling import sample_left_join
from rosterpost.plans.addresses import (
    latest_addresses,
    get_latest_versions,
    get_work_sites,
)
from rosterpost.plans.audiences import (
    AUDIENCES,
    DATE_COLUMNS,
    JOB_COLUMNS,
    MEMBER_FLAGS,
    NAME_COLUMNS,
    SITE_COLUMNS,
    Audience,
)
from rosterpost.plans.contacts import OWNER_COLUMNS, resolve_email_owners
from rosterpost.plans.jobs import with_job_codes, get_jobs_by_email
from rosterpost.plans.list_skew import ListSkew
from rosterpost.plans.list_tables import (
    UNCODED_JOB_COLUMNS,
    select_list_entries,
    materialize_list_tables,
)
from rosterpost.plans.members import (
    ROLE_TITLES,
    RoleTitles,
    get_enrolled_members,
    join_by_member,
    build_role_flags,
)
from rosterpost.sources.exports import Exports
from rosterpost.workspace import materialize

SAMPLE_SIZE = 100
SAMPLE_SEED = 1
PREVIEW_SIZE = 5

OUTPUT_FORMATTERS = {
    **dict.fromkeys(NAME_COLUMNS, proper_name),
    "cell_phone": lambda phone: f"bigint({phone_digits(phone)})",
    **dict.fromkeys(MEMBER_FLAGS, lambda flag: f"coalesce({flag}, 'N')"),
    **dict.fromkeys(DATE_COLUMNS, standard_date),
}


def finalize(rows: DataFrame, audience: Audience) -> DataFrame:
    """Give names, phones, flags and dates the form and type that the mailing service expects."""
    return enforce_types(apply_rules(rows, OUTPUT_FORMATTERS), audience.types)


def _member_tables(exports: Exports, titles: RoleTitles) -> list[DataFrame]:
    return [
        get_enrolled_members(exports.enrolments),
        build_role_flags(exports.positions, titles),
        latest_addresses(exports.addresses),
    ]


@dataclass(frozen=True)
class ListParts:
    """The prepared tables that lists are joined from. An audience's ``entries`` are its owners with their jobs.

    Stored parts also hold both of these ``placed``, that is, once per work site, and have ``shares``: the
    parts of the ordinary members, which are joined in their buckets, and those of any crowded ones.
    """

    owners: Mapping[Audience, DataFrame]
    jobs: Mapping[Audience, DataFrame]
    entries: Mapping[Audience, DataFrame]
    sites: DataFrame
    member_tables: Sequence[DataFrame]
    skew: ListSkew = ListSkew()
    placed_owners: Mapping[Audience, DataFrame] = field(default_factory=dict)
    placed_entries: Mapping[Audience, DataFrame] = field(default_factory=dict)
    shares: Sequence["ListParts"] = ()

    @classmethod
    def unmeasured(
        cls,
        exports: Exports,
        codes: CodeMaps,
        audiences: Sequence[Audience],
        titles: RoleTitles = ROLE_TITLES,
    ) -> Self:
        """Lazy parts for these audiences' lists that know of no hot keys. This runs no job."""
        owners, jobs, entries = {}, {}, {}
        for audience in AUDIENCES:
            columns = (
                OWNER_COLUMNS if audience in audiences else ("member_id", "job_id")
            )
            owners[audience] = resolve_email_owners(exports.contacts, audience, columns)
        for audience in audiences:
            jobs[audience] = get_jobs_by_email(
                exports.jobs, codes, audience, JOB_COLUMNS
            ).drop("row_no")
            entries[audience] = owners[audience].join(jobs[audience], "email", "left")
        return cls(
            owners,
            jobs,
            entries,
            get_work_sites(exports.sites),
            _member_tables(exports, titles),
        )

    @classmethod
    def prepare(
        cls,
        exports: Exports,
        codes: CodeMaps,
        audiences: Sequence[Audience],
        titles: RoleTitles = ROLE_TITLES,
    ) -> Self:
        """Parts for these audiences' lists, from one pass over each export.

        They are stored in the shared folder, and the skew is measured on the stored tables.
        """
        stored = materialize_list_tables(exports, audiences, titles)

        def owners_in(rows: DataFrame, *columns: str) -> dict[Audience, DataFrame]:
            return {
                each: select_list_entries(rows, each, *columns) for each in AUDIENCES
            }

        def entries_in(rows: DataFrame, *columns: str) -> dict[Audience, DataFrame]:
            return {
                each: with_job_codes(
                    select_list_entries(rows, each, *UNCODED_JOB_COLUMNS, *columns),
                    codes,
                )
                for each in audiences
            }

        owners = owners_in(stored.entries.rows)
        entries = entries_in(stored.entries.rows)
        jobs = {
            audience: rows.selectExpr("email", *JOB_COLUMNS)
            for audience, rows in entries.items()
        }
        sites = get_work_sites(stored.sites.rows)

        def assemble(skew: ListSkew, placed: DataFrame, *members: DataFrame) -> Self:
            per_member = (
                [*members[:-1], get_latest_versions(members[-1])] if members else []
            )
            with_sites = owners_in(placed, *SITE_COLUMNS), entries_in(
                placed, *SITE_COLUMNS
            )
            return cls(owners, jobs, entries, sites, per_member, skew, *with_sites)

        by_member = [stored.placed, *stored.members]
        shares = split_hot_keys(
            by_member, also=(member.value for member in stored.skew.members)
        )
        return replace(
            assemble(stored.skew, *(table.rows for table in by_member)),
            shares=[
                assemble(stored.skew if share.is_crowded else ListSkew(), *share.tables)
                for share in shares
            ],
        )

    def base_rows(self, audience: Audience) -> DataFrame:
        """One row per email and work site with everything attached, before any value is cleaned."""
        return self._from_all_shares(ListParts._base_rows, audience)

    def finished_list(self, audience: Audience) -> DataFrame:
        """The list: each cleaned base row, once per base row that its member has on the other list."""
        return self._from_all_shares(ListParts._finished_list, audience)

    def email_pairs(self, audience: Audience) -> DataFrame:
        """The list's rows with just their contact, their site and the email from the other list."""
        return self._from_all_shares(ListParts._email_pairs, audience)

    def sample(
        self, audience: Audience, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
    ) -> DataFrame:
        """``n`` rows of the list, each equally likely. Only the drawn rows are paired up and filled in."""
        sides = self._owners_with_sites(audience), self._other_emails(audience)
        identities = ["email", *SITE_COLUMNS], ["other_email", "other_site"]
        drawn = materialize(sample_left_join(*sides, "member_id", n, identities, seed))
        return keep_columns(
            self._narrowed_to(drawn)._filled_in(drawn, audience), audience.columns
        )

    def preview(self, audience: Audience, n: int = PREVIEW_SIZE) -> DataFrame:
        """The first ``n`` cleaned base rows in the contacts' order, which the first ``n`` emails supply."""
        emails = materialize(first_rows(self.owners[audience], ["row_no", "email"], n))
        parts = self._narrowed_to(emails)
        rows = first_rows(
            parts._with_sites(emails), ["row_no", "email", *SITE_COLUMNS], n
        )
        in_order = first_rows(parts._filled_in(rows, audience), ["position"], n)
        return keep_columns(in_order, ["position", *audience.base_columns])

    def profile(self, audience: Audience) -> DataFrame:
        """How full each column of the list is. Base rows are weighted instead of multiplied out."""
        return profile_fill(
            self._from_all_shares(ListParts._weighted_rows, audience), weight="weight"
        )

    def _from_all_shares(
        self, build: Callable[["ListParts", Audience], DataFrame], audience: Audience
    ) -> DataFrame:
        return union_all(build(share, audience) for share in self.shares or [self])

    def _base_rows(self, audience: Audience) -> DataFrame:
        by_member = self._member_join(audience)
        return by_member.finish(self._joined(audience, by_member))

    def _finished_list(self, audience: Audience) -> DataFrame:
        by_member = self._member_join(audience, self._other_emails(audience))
        cleaned = finalize(self._joined(audience, by_member), audience)
        return keep_columns(by_member.finish(cleaned), audience.columns)

    def _email_pairs(self, audience: Audience) -> DataFrame:
        by_member = self._member_join(audience, self._other_emails(audience))
        return by_member.finish(by_member.spread(self._owners_with_sites(audience)))

    def _weighted_rows(self, audience: Audience) -> DataFrame:
        others = aggregate(
            self._other_emails(audience),
            ["member_id"],
            other_email="min(other_email)",
            n_copies="count(*)",
        )
        by_member = self._member_join(audience)
        rows = by_member.attach(
            finalize(self._joined(audience, by_member), audience), others
        )
        return rows.selectExpr(*audience.columns, "coalesce(n_copies, 1L) AS weight")

    def _owners_with_sites(self, audience: Audience) -> DataFrame:
        return (
            self.placed_owners[audience]
            if self.placed_owners
            else self._with_sites(self.owners[audience])
        )

    def _entries_with_sites(self, audience: Audience) -> DataFrame:
        return (
            self.placed_entries[audience]
            if self.placed_entries
            else self._with_sites(self.entries[audience])
        )

    def _with_sites(self, rows: DataFrame) -> DataFrame:
        # A job id that merely many rows share needs no salt: adaptive execution splits it.
        by_job = SaltedJoin("job_id", self.skew.jobs, self.sites)
        return by_job.finish(by_job.spread(rows))

    def _other_emails(self, audience: Audience) -> DataFrame:
        """The other list's base rows. ``other_site`` tells apart those of one email."""
        return self._owners_with_sites(audience.other).selectExpr(
            "member_id",
            "email AS other_email",
            f"xxhash64({', '.join(SITE_COLUMNS)}) AS other_site",
        )

    def _member_join(
        self, audience: Audience, other_emails: DataFrame | None = None
    ) -> SaltedJoin:
        return SaltedJoin("member_id", self.skew.members_for(audience), other_emails)

    def _joined(self, audience: Audience, by_member: SaltedJoin) -> DataFrame:
        """The base rows, still in the lanes of the member join."""
        return reduce(
            by_member.attach,
            self.member_tables,
            by_member.spread(self._entries_with_sites(audience)),
        )

    def _filled_in(self, few_rows: DataFrame, audience: Audience) -> DataFrame:
        """Rows that have their contact and site, with the rest attached and all values cleaned."""
        with_jobs = few_rows.join(self.jobs[audience], "email", "left")
        return finalize(join_by_member(with_jobs, *self.member_tables), audience)

    def _narrowed_to(self, rows: DataFrame) -> Self:
        """The parts without what these few rows cannot match."""
        wanted = key_filters(rows, ["email", "job_id", "member_id"])
        return replace(
            self,
            jobs={
                audience: jobs.filter(wanted["email"])
                for audience, jobs in self.jobs.items()
            },
            sites=self.sites.filter(wanted["job_id"]),
            member_tables=[
                table.filter(wanted["member_id"]) for table in self.member_tables
            ],
        )
