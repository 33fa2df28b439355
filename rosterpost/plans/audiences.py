"""Configuration for the personal and work mailing lists, and their shared columns."""

from dataclasses import dataclass

EMAIL_COLUMNS = ("home_email", "external_email", "work_email")
NAME_COLUMNS = ("first_name", "last_name")
ROLE_FLAGS = (
    "is_president",
    "is_board_member",
    "is_delegate",
    "is_steward",
    "is_officer",
)
MEMBER_FLAGS = ("in_program", *ROLE_FLAGS)
JOB_COLUMNS = (
    "birth_date",
    "local_code",
    "member_type",
    "type_date",
    "agency_code",
    "job_class_code",
    "mod_card",
    "agency_name",
    "unit_code",
    "building_name",
    "contract_code",
    "job_active",
)
DATE_COLUMNS = ("birth_date", "type_date")
ADDRESS_COLUMNS = ("street", "city", "state", "zip")
SITE_COLUMNS = (
    "policy_group",
    "work_address",
    "work_city",
    "work_county",
    "work_site_code",
    "field_office",
)
INTEGER_COLUMNS = (
    "member_id",
    "cell_phone",
    "local_code",
    "agency_code",
    "policy_group",
)


@dataclass(frozen=True)
class Audience:
    """Configuration for one of the two mailing lists.

    ``email_columns`` lists the source email columns, highest priority first. Each email uses its
    latest job if ``takes_latest_job`` is set, and its first job otherwise.
    """

    name: str
    email_columns: tuple[str, ...]
    takes_latest_job: bool
    contact_columns: tuple[str, ...]

    @property
    def other(self) -> "Audience":
        return WORK if self == PERSONAL else PERSONAL

    @property
    def slots(self) -> list[int]:
        """The indices of this audience's email columns in ``EMAIL_COLUMNS``."""
        return [EMAIL_COLUMNS.index(column) for column in self.email_columns]

    @property
    def base_columns(self) -> tuple[str, ...]:
        return (
            *self.contact_columns,
            *MEMBER_FLAGS,
            *JOB_COLUMNS,
            *ADDRESS_COLUMNS,
            *SITE_COLUMNS,
        )

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.base_columns, "other_email")

    @property
    def types(self) -> dict[str, str]:
        return {
            name: "bigint" if name in INTEGER_COLUMNS else "string"
            for name in self.columns
        }


PERSONAL = Audience(
    name="personal",
    email_columns=("home_email", "external_email"),
    takes_latest_job=False,
    contact_columns=("member_id", *NAME_COLUMNS, "cell_phone", "email"),
)
WORK = Audience(
    name="work",
    email_columns=("work_email",),
    takes_latest_job=True,
    contact_columns=("member_id", *NAME_COLUMNS, "email", "cell_phone"),
)
AUDIENCES = (PERSONAL, WORK)
