"""Tests for the physical plan properties that affect scalability: shuffles, broadcasts, scans and pushdown."""

import re

import pytest

from rosterpost.plans import list_tables, publishing
from rosterpost.plans.audiences import AUDIENCES
from rosterpost.plans.lists import ListParts
from rosterpost.queries.catalog import QUERIES
from rosterpost.sources.exports import Tables
from tests.support import physical_plan, settings

EXPECTED_SHUFFLE_COUNTS = {
    "coded_jobs": 0,
    "standardize_dates": 0,
    "export_headers": 0,
    "date_repair": 0,
    "personal_contacts": 1,
    "work_jobs": 1,
    "home_addresses": 1,
    "cross_list_overlap": 1,
    "consent_changes": 1,
    "contract_mismatches": 1,
    "contact_changes": 2,
    "orphan_keys": 2,
}


@pytest.fixture(autouse=True)
def tables_too_large_to_broadcast(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_number_of_shuffles(spark, small, name):
    assert (
        len(re.findall(r"\bExchange ", physical_plan(QUERIES[name](spark, small))))
        == EXPECTED_SHUFFLE_COUNTS[name]
    )


@pytest.mark.parametrize("audience", AUDIENCES, ids=lambda audience: audience.name)
def test_list_plan_stays_in_jvm_and_broadcasts_only_lookup_tables(
    spark, small, audience
):
    tables = Tables(spark, small)
    plan = physical_plan(
        ListParts.prepare(tables, tables.codes, [audience]).finished_list(audience)
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition|Window", plan
    )
    assert plan.count("BroadcastExchange") == 2


@pytest.mark.parametrize(
    ("audiences", "n_stored"), [(AUDIENCES[:1], 2), (AUDIENCES, 2)], ids=["one", "both"]
)
def test_lists_scan_each_export_once_and_aggregate_in_one_shuffle(
    spark, small, monkeypatch, audiences, n_stored
):
    plans = []
    original_store_by = list_tables.store_by
    monkeypatch.setattr(
        list_tables,
        "store_by",
        lambda df, key, **kwargs: plans.append(physical_plan(df))
        or original_store_by(df, key, **kwargs),
    )
    tables = Tables(spark, small)
    final_plan = physical_plan(
        ListParts.prepare(tables, tables.codes, audiences).finished_list(audiences[0])
    )
    assert len(re.findall(r"\bExchange ", "".join(plans))) == n_stored
    assert len(re.findall(r"\bExchange ", final_plan)) == 0
    for name in ("member_contacts", "member_jobs", "job_sites", "member_addresses"):
        assert "".join([*plans, final_plan]).count(f"/{name}.parquet") == 1


def test_lists_by_local_shuffles_only_to_repartition_by_local(
    spark, awkward, monkeypatch
):
    plans = []
    original_write_csv = publishing.write_csv
    monkeypatch.setattr(
        publishing,
        "write_csv",
        lambda df, path, **kwargs: plans.append(physical_plan(df))
        or original_write_csv(df, path, **kwargs),
    )
    QUERIES["lists_by_local"](spark, awkward)
    assert [re.findall(r"\bExchange \w+\(?(\w*)", plan) for plan in plans] == [
        ["for_local"]
    ] * 2


@pytest.mark.parametrize("name", ["contacts_with_work_email", "work_contacts"])
def test_null_filters_on_cleaned_text_are_pushed_down(spark, small, name):
    assert "PushedFilters: [IsNotNull(work_email)]" in physical_plan(
        QUERIES[name](spark, small)
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, small):
    _, pre_shuffle_plan = physical_plan(
        QUERIES["personal_contacts"](spark, small)
    ).split("Exchange")
    assert "partial_min" in pre_shuffle_plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small):
    assert "ReadSchema: struct<member_id:bigint>" in physical_plan(
        QUERIES["program_members"](spark, small)
    )
    assert "home_email" not in physical_plan(QUERIES["work_contacts"](spark, small))
    assert "EqualTo(job_id,78674)" in physical_plan(
        QUERIES["job_spot_check"](spark, small)
    )


def test_emails_are_filtered_before_shuffle(spark, small):
    _, pre_shuffle_plan = physical_plan(
        QUERIES["malformed_emails"](spark, small)
    ).split("Exchange")
    assert "RLIKE" in pre_shuffle_plan
    _, pre_shuffle_plan, _ = physical_plan(
        QUERIES["job_spot_check"](spark, small)
    ).split("Exchange")
    assert re.search(r"Filter .*email#\d+ (IN|=) ", pre_shuffle_plan)
