"""Schema definitions for the seven exports and the other inputs."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple


class Field(NamedTuple):
    """An export column's name, CSV header and data type."""

    name: str
    header: str
    kind: str = "string"


@dataclass(frozen=True)
class Layout:
    """An export's schema. If ``ordered`` is set, ``row_no`` is the tiebreaker for deduplication."""

    name: str
    fields: tuple[Field, ...]
    ordered: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def field_schema(self) -> str:
        return ", ".join(f"{field.name} {field.kind}" for field in self.fields)

    @property
    def schema(self) -> str:
        return (
            f"row_no bigint, {self.field_schema}" if self.ordered else self.field_schema
        )

    def with_headers(self, overrides: Mapping[str, str]) -> "Layout":
        """Return a copy of the layout with the given header overrides, keyed by column name."""
        fields = (
            field._replace(header=overrides.get(field.name, field.header))
            for field in self.fields
        )
        return replace(self, fields=tuple(fields))


_MEMBER_ID = Field("member_id", "Short #", "bigint")
_JOB_ID = Field("job_id", "Job ID", "bigint")
_EMPLOYEE_NO = Field("employee_no", "Employee No.")
_STREET = Field("street", "Address Line 1")
_EMAILS = (
    Field("home_email", "Home Email"),
    Field("external_email", "External Email"),
    Field("work_email", "Work Email"),
)

CONTACTS = Layout(
    "member_contacts",
    (
        _MEMBER_ID,
        _JOB_ID,
        Field("first_name", "First Name"),
        Field("last_name", "Last Name"),
        *_EMAILS,
        Field("cell_phone", "Cell Phone"),
        Field("email_allowed", "Email Allowed"),
        Field("phone_allowed", "Phone Allowed"),
    ),
    ordered=True,
)
JOBS = Layout(
    "member_jobs",
    (
        _MEMBER_ID,
        Field("local_code", "Local Code", "bigint"),
        Field("agency_code", "Agency Code", "bigint"),
        _EMPLOYEE_NO,
        Field("affiliate_id", "Affiliate ID"),
        Field("birth_date", "Birth Date"),
        Field("type_date", "Type Date"),
        *_EMAILS,
        Field("member_type", "Member Type"),
        Field("unit_code", "Bargaining Unit Code"),
        Field("job_class_code", "Job Class Code"),
        Field("mod_card", "MoD Card"),
        Field("agency_name", "Agency Name"),
        Field("building_name", "Building Code Name"),
        Field("job_active", "Job Active"),
    ),
    ordered=True,
)
POSITIONS = Layout(
    "member_positions",
    (
        _MEMBER_ID,
        Field("position_name", "Position Name"),
        Field("position_active", "Position Active"),
    ),
)
ENROLMENTS = Layout(
    "member_enrolments", (_MEMBER_ID, Field("program_active", "Program Active"))
)
ADDRESSES = Layout(
    "member_addresses",
    (
        _MEMBER_ID,
        _STREET,
        Field("city", "City"),
        Field("state", "State Abbr."),
        Field("zip", "Zip Code"),
        Field("mail_allowed", "Mail Allowed"),
        Field("bad_address", "Bad Address"),
        Field("updated_on", "Last Updated On"),
    ),
    ordered=True,
)
SITES = Layout(
    "job_sites",
    (
        _JOB_ID,
        Field("policy_group", "Policy Group Code", "bigint"),
        _EMPLOYEE_NO,
        _STREET,
        Field("work_city", "Job Work City Name"),
        Field("work_county", "Work County Name"),
        Field("work_site_code", "Work Site Work Site Code"),
        Field("field_office", "Field Office Name"),
    ),
)
CONTRACTS = Layout(
    "member_contracts",
    (
        _MEMBER_ID,
        Field("contract_ref", "Contract"),
        Field("contract_name", "Contract.1"),
    ),
)

EXPORTS = (CONTACTS, JOBS, POSITIONS, ENROLMENTS, ADDRESSES, SITES, CONTRACTS)
LIST_EXPORTS = (CONTACTS, JOBS, POSITIONS, ENROLMENTS, ADDRESSES, SITES)
PRIOR_CONTACTS = replace(CONTACTS, name="prior_contacts")

FILES_SCHEMA = (
    "file_id bigint, export_name string, delivered_at timestamp_ntz, content string"
)
REVIEWS_SCHEMA = (
    "review_id bigint, member_a bigint, member_b bigint, same_person boolean"
)
CODE_MAP_COLUMNS = ("map_name", "from_value", "to_value")
HEADER_MAP_COLUMNS = ("from_work", "to_work", "from_personal", "to_personal")
