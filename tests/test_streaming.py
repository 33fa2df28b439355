"""Test that streaming results match batch results across restarts and replayed micro-batches."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rosterpost.cli import STREAMS
from rosterpost.plans.audiences import ROLE_FLAGS
from rosterpost.sources.exports import Tables
from rosterpost.sources.layouts import CONTACTS, EXPORTS
from rosterpost.streaming.intake import FileIntake
from rosterpost.streaming.jobs import Feeds
from tests.support import (
    SCHEMAS,
    make_arrow_table,
    bag,
    run_named_sql,
    make_df,
    read_tables,
    settings,
    write_tables,
)

STATIC_TABLES = ("code_maps", "header_map", "prior_contacts", "match_reviews")


def get_sql_rows_by_key(folder: str, query_name: str, key: str) -> dict:
    return {row[key]: row for row in run_named_sql(folder, query_name)}


def personal_contacts(folder):
    personal_mentions = [
        row
        for row in run_named_sql(folder, "mentions")
        if row["list_name"] == "personal"
    ]
    n_candidates = Counter(
        row["email"] for row in personal_mentions if row["allows_email"] is not False
    )
    return [
        (*row.values(), n_candidates[row["email"]])
        for row in run_named_sql(folder, "personal_contacts")
    ]


def home_addresses(folder):
    latest_by_member = get_sql_rows_by_key(folder, "latest_addresses", "member_id")
    return [
        (*row.values(), latest_by_member[row["member_id"]]["updated_time"])
        for row in run_named_sql(folder, "home_addresses")
    ]


def member_flags(folder):
    roles = get_sql_rows_by_key(folder, "member_roles", "member_id")
    enrolments = get_sql_rows_by_key(folder, "program_members", "member_id")
    members = (
        roles.get(member_id, {}) | enrolments.get(member_id, {})
        for member_id in roles | enrolments
    )
    return [
        (
            row["member_id"],
            *(row.get(flag) or "N" for flag in ("in_program", *ROLE_FLAGS)),
        )
        for row in members
    ]


def work_matches(folder):
    jobs_by_email = get_sql_rows_by_key(folder, "work_jobs", "email")
    job_columns = (
        "row_no",
        "local_code",
        "agency_code",
        "member_type",
        "contract_code",
    )
    return [
        (
            row["email"],
            row["member_id"],
            row["row_no"],
            *map(jobs_by_email.get(row["email"], {}).get, job_columns),
        )
        for row in run_named_sql(folder, "work_contacts")
    ]


def opt_outs(folder):
    prior_subscriptions = {
        (row["list_name"], row["email"])
        for row in run_named_sql(folder, "owners_of_both_runs")
        if row["run"] == 1
    }
    suppressed_emails = (
        row["contact"]
        for row in run_named_sql(folder, "suppression_list")
        if row["channel"] == "email"
    )
    return [
        (
            email,
            ("personal", email) in prior_subscriptions,
            ("work", email) in prior_subscriptions,
        )
        for email in suppressed_emails
    ]


def daily_deliveries(folder):
    files = read_tables(folder)["export_files"]
    for day in {file["delivered_at"].date() for file in files}:
        day_files = [file for file in files if file["delivered_at"].date() == day]
        missing_exports = {export.name for export in EXPORTS} - {
            file["export_name"] for file in day_files if file["content"]
        }
        n_bytes = sum(len(file["content"].encode()) for file in day_files)
        yield day, len(day_files), n_bytes, sorted(missing_exports), max(
            file["delivered_at"] for file in day_files
        )


def export_intake(folder):
    files = run_named_sql(folder, "export_file_check")
    n_quarantined_by_file = Counter(
        record["file_id"] for record in run_named_sql(folder, "export_quarantine")
    )
    for name, n_files in Counter(file["export_name"] for file in files).items():
        original_files = [
            file
            for file in files
            if file["export_name"] == name and file["resent_of"] is None
        ]
        accepted_files = [file for file in original_files if file["status"] == "ok"]
        n_quarantined = sum(
            n_quarantined_by_file[file["file_id"]] for file in accepted_files
        )
        n_loaded = sum(file["n_records"] for file in accepted_files) - n_quarantined
        yield name, n_files, n_files - len(original_files), len(original_files) - len(
            accepted_files
        ), n_loaded, n_quarantined


BATCH_QUERIES = (
    personal_contacts,
    home_addresses,
    member_flags,
    work_matches,
    opt_outs,
    daily_deliveries,
    export_intake,
)


def write_to_inbox(inbox, part_number: int, **tables) -> None:
    for name, rows in tables.items():
        (inbox / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]),
            inbox / f"{name}.parquet" / f"{part_number}.parquet",
        )


def stop_during_next_batch(job, fail_after_store: bool) -> None:
    original_store = job._store

    def store_with_failure(batch_df, batch_id):
        if fail_after_store:
            original_store(batch_df, batch_id)
        raise RuntimeError("stopped")

    job._store = store_with_failure
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.catch_up()


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def test_opt_out_is_emitted_only_in_first_batch_containing_it(spark, empty, tmp_path):
    emitted = []
    for part_number, emails in enumerate([["a", "A"], ["a", "b"], ["b"]]):
        write_to_inbox(
            tmp_path,
            part_number,
            member_contacts=[
                {"work_email": email, "email_allowed": "FALSE"} for email in emails
            ],
        )
        stream = STREAMS["opt_outs"](
            Feeds(spark, str(tmp_path)), Tables(spark, empty), str(tmp_path / "state")
        )
        emitted.append(sorted(row.email for row in stream.catch_up().collect()))
    assert emitted == [["a"], ["a", "b"], ["a", "b"]]


def test_intake_populates_typed_tables_and_quarantine(spark, awkward, tmp_path):
    write_to_inbox(
        tmp_path / "inbox", 0, export_files=read_tables(awkward)["export_files"]
    )
    static_tables = Tables(spark, write_tables(tmp_path / "static"))
    intake = STREAMS["export_intake"](
        Feeds(spark, str(tmp_path / "inbox")), static_tables, str(tmp_path / "state")
    )
    intake.catch_up()

    def get_rows_from_original_files(query_name):
        files = get_sql_rows_by_key(awkward, "export_file_check", "file_id")
        return bag(
            row
            for row in run_named_sql(awkward, query_name)
            if files[row["file_id"]]["resent_of"] is None
        )

    assert bag(intake.records().table(CONTACTS)) == get_rows_from_original_files(
        "load_contact_files"
    )
    assert bag(
        intake.records().quarantine().drop("record")
    ) == get_rows_from_original_files("export_quarantine")


def count_shuffled_rows(spark, job_group: str) -> int:
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stage_attempts = (
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )
    return sum(attempt.shuffleWriteRecords() for attempt in stage_attempts)


def test_shuffled_rows_per_batch_do_not_grow_with_ledger_size(spark, tmp_path):
    def make_files_df(file_ids):
        rows = [
            {"file_id": n, "export_name": "job_sites", "content": str(n % 10_000)}
            for n in file_ids
        ]
        return make_df(spark, rows, SCHEMAS["export_files"]).coalesce(1)

    def measure_batch_shuffle(file_ids, batch_id: int) -> int:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"batch {batch_id}")
        intake._store(make_files_df(file_ids), batch_id)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return count_shuffled_rows(spark, f"batch {batch_id}")

    intake = FileIntake(make_files_df([]), str(tmp_path))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        n_shuffled = [
            measure_batch_shuffle(file_ids, batch_id)
            for batch_id, file_ids in enumerate(
                [[0], [1, 10_000], range(2, 3000), [3000, 20_000]]
            )
        ]
    assert 0 < n_shuffled[3] <= n_shuffled[1] < 20
    assert bag(intake.ledger().filter("status = 'copy'").select("file_id")) == bag(
        [(10_000,), (20_000,)]
    )
