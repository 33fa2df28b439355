"""Transformations for member home addresses and job work sites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rosterpost.functions.dates import parse_time
from rosterpost.functions.sql import names_where
from rosterpost.functions.text import (
    normalize_text,
    is_false,
    is_true,
    street_key,
    zip_key,
)
from rosterpost.operators.columns import set_columns, union_all
from rosterpost.operators.grouping import aggregate, keep_latest
from rosterpost.operators.joins import enrich
from rosterpost.operators.rules import drop_null_keys, suppress
from rosterpost.plans.audiences import ADDRESS_COLUMNS, SITE_COLUMNS
from rosterpost.workspace import materialize

# The latest address has the most recent parseable update time; ties go to the later row.
ADDRESS_RECENCY = ("updated_time", "row_no")

# Maps each imputable column to its join keys and its source column in the reference data.
_IMPUTATION_RULES = {
    "city": (["zip_key"], "city"),
    "state": (["zip_key"], "state"),
    "zip": (["street_key", "city_key"], "zip_key"),
}


def get_address_versions(addresses: DataFrame) -> DataFrame:
    """Return all member address rows with ``updated_time``, nulling opted-out and bad addresses."""
    versions = drop_null_keys(addresses, ["member_id"]).selectExpr(
        "member_id",
        "row_no",
        *ADDRESS_COLUMNS,
        f"{parse_time('updated_on')} AS updated_time",
        f"{is_false('mail_allowed')} OR {is_true('bad_address')} AS is_suppressed",
    )
    return suppress(versions, "is_suppressed", ADDRESS_COLUMNS)


def get_latest_versions(
    versions: DataFrame, columns: Sequence[str] = ADDRESS_COLUMNS
) -> DataFrame:
    """Select ``columns`` from each member's latest row in the output of :func:`get_address_versions`."""
    projected = versions.selectExpr(
        "member_id", *dict.fromkeys([*ADDRESS_RECENCY, *columns])
    )
    return keep_latest(projected, ["member_id"], ADDRESS_RECENCY).selectExpr(
        "member_id", *columns
    )


def latest_addresses(
    addresses: DataFrame, columns: Sequence[str] = ADDRESS_COLUMNS
) -> DataFrame:
    """Select ``columns`` from each member's latest address, with no fallback to an older one if it is null."""
    return get_latest_versions(get_address_versions(addresses), columns)


def _with_postal_keys(df: DataFrame) -> DataFrame:
    return set_columns(
        df,
        street_key=f"nullif({street_key('street')}, '')",
        city_key=normalize_text("city"),
        zip_key=zip_key("zip"),
    )


def _mode_by_key(
    df: DataFrame, keys: Sequence[str], column: str, alias: str
) -> DataFrame:
    """Return the most frequent value of ``column`` per key as ``alias``; ties go to the lowest value."""
    counts = aggregate(
        drop_null_keys(df, [*keys, column]), [*keys, column], n_rows="count(*)"
    )
    return aggregate(counts, keys, **{alias: f"min_by({column}, (-n_rows, {column}))"})


def impute_addresses(addresses: DataFrame) -> DataFrame:
    """Return the latest addresses that are mailable, imputing missing values from all rows not marked bad.

    City and state use the mode for the ZIP code, and ZIP code uses the mode for the street and city.
    Imputed values are not used to impute others. ``filled_columns`` lists the imputed columns.
    """
    mailable = materialize(drop_null_keys(latest_addresses(addresses), ["street"]))
    reference = _with_postal_keys(addresses.filter(f"NOT {is_true('bad_address')}"))
    has_nulls = " OR ".join(f"{column} IS NULL" for column in _IMPUTATION_RULES)

    incomplete = _with_postal_keys(mailable.filter(has_nulls))
    for column, (keys, source_column) in _IMPUTATION_RULES.items():
        incomplete = enrich(
            incomplete,
            _mode_by_key(reference, keys, source_column, f"usual_{column}"),
            keys,
        )
    is_imputed = {
        column: f"{column} IS NULL AND usual_{column} IS NOT NULL"
        for column in _IMPUTATION_RULES
    }
    imputed = incomplete.selectExpr(
        "member_id",
        "street",
        *(
            f"coalesce({column}, usual_{column}) AS {column}"
            for column in _IMPUTATION_RULES
        ),
        f"{names_where(is_imputed)} AS filled_columns",
    )
    return union_all(
        [
            imputed,
            mailable.filter(f"NOT ({has_nulls})").selectExpr(
                "*", "array() AS filled_columns"
            ),
        ]
    )


def select_site_columns(sites: DataFrame) -> DataFrame:
    """Select the job ID and address of every site row, using the mailing lists' column names."""
    return sites.withColumnRenamed("street", "work_address").selectExpr(
        "job_id", *SITE_COLUMNS
    )


def get_work_sites(sites: DataFrame) -> DataFrame:
    """Return the distinct addresses of each job. A job with two sites, or two spellings of one, keeps both."""
    return select_site_columns(sites).distinct()
