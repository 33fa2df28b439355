"""Tests for model accuracy on held-out rows and for label leakage from the test split."""

from statistics import mean

import pytest

from rosterpost.models.duplicate_members import compare_pairs
from rosterpost.queries.predictions import (
    contract_code_model,
    duplicate_member_model,
    enrolment_propensity,
)
from rosterpost.sources.exports import Tables
from tests.support import bag, read_tables, write_tables


def roc_auc(rows, label_column: str) -> float:
    positives, negatives = (
        [row.score for row in rows if row[label_column] is label]
        for label in (True, False)
    )
    return mean((p > n) + (p == n) / 2 for p in positives for n in negatives)


def held_out(rows) -> list:
    return [row for row in rows if row.split == "test"]


def test_duplicate_model_is_accurate_and_ignores_pair_order_and_test_labels(
    spark, medium, tmp_path
):
    rows = duplicate_member_model(spark, medium).collect()
    assert roc_auc(held_out(rows), "same_person") >= 0.85

    tables = read_tables(medium)
    for review in tables["match_reviews"]:
        review["member_a"], review["member_b"] = review["member_b"], review["member_a"]
        if review["review_id"] % 5 == 0 and review["same_person"] is not None:
            review["same_person"] = not review["same_person"]
    rerun_rows = duplicate_member_model(
        spark, write_tables(tmp_path, **tables)
    ).collect()
    assert {row.review_id: row.score for row in rerun_rows} == {
        row.review_id: row.score for row in rows
    }


def test_compare_pairs_finds_shared_email_for_member_with_many_emails(spark, tmp_path):
    contacts = [
        {
            "member_id": 1,
            "home_email": f"{n}@example.org",
            "cell_phone": f"200100{n:04d}",
        }
        for n in range(1000)
    ]
    contacts += [
        {
            "member_id": 2,
            "work_email": "stranger@example.org",
            "cell_phone": "2002000000",
        }
    ]
    folder = write_tables(
        tmp_path,
        member_contacts=contacts,
        member_jobs=[{"member_id": 3, "external_email": " 777@Example.org"}],
        match_reviews=[
            (1, 1, 2, None),
            (2, 1, 3, None),
            (3, 3, 1, None),
            (4, 1, 4, None),
        ],
    )
    tables = Tables(spark, folder)
    features_df = compare_pairs(
        tables.reviews, tables.contacts, tables.jobs, tables.addresses
    )
    assert bag(features_df.select("review_id", "emails", "phones")) == bag(
        [
            (1, "different", "different"),
            (2, "shared", "unknown"),
            (3, "shared", "unknown"),
            (4, "unknown", "unknown"),
        ]
    )


def test_enrolment_model_is_accurate_without_label_leakage(spark, medium, tmp_path):
    rows = enrolment_propensity(spark, medium).collect()
    test_rows = held_out(rows)
    assert roc_auc(test_rows, "enrolled") >= 0.68
    assert mean(row.score for row in test_rows) == pytest.approx(
        mean(row.enrolled for row in test_rows), abs=0.05
    )

    tables = read_tables(medium)
    tables["member_enrolments"] = [
        row for row in tables["member_enrolments"] if (row["member_id"] or 0) % 5
    ]
    rerun_rows = enrolment_propensity(spark, write_tables(tmp_path, **tables)).collect()
    assert {row.member_id: row.score for row in rerun_rows} == {
        row.member_id: row.score for row in rows
    }


def test_contract_model_is_accurate_without_label_leakage(spark, medium, tmp_path):
    rows = contract_code_model(spark, medium).collect()
    accuracy = mean(row.predicted_code == row.contract_code for row in held_out(rows))
    assert accuracy >= 0.75
    assert mean(row.confidence for row in held_out(rows)) == pytest.approx(
        accuracy, abs=0.1
    )

    tables = read_tables(medium)
    for job in tables["member_jobs"]:
        if job["row_no"] % 5 == 0:
            job["unit_code"] = None
    rerun_rows = contract_code_model(spark, write_tables(tmp_path, **tables)).collect()
    assert {row.row_no: row[3:] for row in rerun_rows} == {
        row.row_no: row[3:] for row in rows
    }


def test_models_handle_single_class_training_data(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        match_reviews=[(1, 1, 2, True), (2, 1, 3, None)],
        member_jobs=[{"unit_code": "7"}, {"agency_code": 1}],
        code_maps=[("unit", "7", "K1")],
    )
    assert all(
        row.score > 0.5 for row in duplicate_member_model(spark, folder).collect()
    )
    assert bag(
        contract_code_model(spark, folder).select("predicted_code", "confidence")
    ) == bag([("K1", 1.0)] * 2)
