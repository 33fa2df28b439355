"""Tests comparing sketch-based estimates with exact counts."""

import math
from collections import Counter, defaultdict

from rosterpost.plans.audiences import EMAIL_COLUMNS
from rosterpost.plans.estimates import (
    PERCENTILES,
    estimate_audience_sizes,
    find_frequent_values,
)
from rosterpost.plans.quality import AS_OF
from rosterpost.queries.outreach import approx_audience_sizes
from rosterpost.queries.quality import address_age_quantiles, placeholder_values
from tests.support import run_named_sql


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_audience_size_estimates_are_within_tolerance(spark, folder):
    groups = defaultdict(list)
    for job in run_named_sql(folder, "jobs"):
        if job["is_active"]:
            for key in (
                ("local", job["local_code"]),
                ("employer", job["agency_code"]),
                ("total", None),
            ):
                groups[key].append(job)
    rows = approx_audience_sizes(spark, folder).collect()
    assert Counter((row.level, row.code) for row in rows) == Counter(groups.keys())
    for row in rows:
        jobs = groups[row.level, row.code]
        assert row.n_rows == len(jobs)
        assert is_close(
            row.approx_members, len({job["member_id"] for job in jobs} - {None})
        )
        assert is_close(
            row.approx_emails,
            len({job[c].lower() for job in jobs for c in EMAIL_COLUMNS if job[c]}),
        )


def test_audience_size_estimates_are_within_tolerance_at_high_cardinality(spark):
    jobs_df = spark.range(200_000).selectExpr(
        "id AS row_no",
        "id DIV 2 AS member_id",
        "id % 2 AS local_code",
        "id % 5 AS agency_code",
        "concat('a', id) AS home_email",
        "concat('A', id + 100000) AS external_email",
        "string(NULL) AS work_email",
        "'TRUE' AS job_active",
    )
    total = estimate_audience_sizes(jobs_df).filter("level = 'total'").first()
    assert is_close(total.approx_members, 100_000) and is_close(
        total.approx_emails, 300_000
    )


def assert_frequent_values(rows, column: str, exact_counts: Counter) -> None:
    n = exact_counts.total()
    reported = {row.frequent_value: row for row in rows if row.column_name == column}
    assert {
        value for value, count in exact_counts.items() if count >= max(5, 0.002 * n)
    } <= reported.keys()
    for value, row in reported.items():
        assert row.n_values == n and exact_counts[value] >= max(2, 0.001 * n)
        assert abs(row.approx_rows - exact_counts[value]) <= math.ceil(0.001 * n)


def test_detects_placeholder_values(spark, folder):
    rows = placeholder_values(spark, folder).collect()
    contacts = run_named_sql(folder, "contacts")
    for column, source in [
        *zip(EMAIL_COLUMNS, EMAIL_COLUMNS),
        ("cell_phone", "phone_digits"),
    ]:
        assert_frequent_values(
            rows,
            column,
            Counter(row[source].lower() for row in contacts if row[source]),
        )


def test_detects_placeholders_at_threshold_in_high_cardinality_data(spark):
    email_expr = """CASE WHEN id % 500 < 100 THEN concat('at', id % 500)
        WHEN id % 2000 = 200 THEN 'below' ELSE string(id) END AS home_email"""
    null_exprs = (
        f"string(NULL) AS {column}"
        for column in ("external_email", "work_email", "cell_phone")
    )
    contacts_df = spark.range(0, 200_000, numPartitions=5).selectExpr(
        email_expr, *null_exprs
    )
    exact_counts = Counter(contacts_df.toArrow()["home_email"].to_pylist())
    assert_frequent_values(
        find_frequent_values(contacts_df).collect(), "home_email", exact_counts
    )


def test_address_age_quantiles_are_within_one_percent_rank_error(spark, folder):
    ages_by_state = defaultdict(list)
    for address in run_named_sql(folder, "latest_addresses"):
        if address["street"] and address["updated_time"]:
            ages_by_state[address["state"] and address["state"].strip().upper()].append(
                (AS_OF - address["updated_time"].date()).days
            )
    rows = address_age_quantiles(spark, folder).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (state, p) for state in ages_by_state for p in PERCENTILES
    )
    for row in rows:
        ages = ages_by_state[row.state]
        assert row.n_addresses == len(ages) and row.age_days in ages
        assert 100 * sum(age <= row.age_days for age in ages) >= (
            row.percentile - 1
        ) * len(ages)
        assert 100 * sum(age < row.age_days for age in ages) <= (
            row.percentile + 1
        ) * len(ages)
