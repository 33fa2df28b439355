"""Tests for the shared folder, releases and stored tables. All personal data is synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from rosterpost.plans.stores import AddressStore, AudienceStore
from rosterpost.queries.changes import audience_upsert, merge_address_batch
from rosterpost.sources.layouts import ADDRESSES, CONTACTS
from rosterpost.sources.releases import Releases
from rosterpost.sources.stored_table import StoredTable
from rosterpost.workspace import materialize, get_shared_folder
from tests.support import bag, make_df, write_tables


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_requires_configured_shared_folder():
    assert (
        get_shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_uncommitted_releases_are_ignored(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        releases.current()
    with releases.publish() as first_path:
        spark.range(1).write.parquet(first_path)
    with pytest.raises(RuntimeError), releases.publish() as failed_path:
        spark.range(2).write.parquet(failed_path)
        raise RuntimeError("stopped")
    orphaned_path = tmp_path / "00000002-release-0123456789ab"
    orphaned_path.mkdir()
    assert releases.current() == first_path and not Path(failed_path).exists()

    with releases.publish() as second_path:
        spark.range(3).write.parquet(second_path)
    assert [(release.number, release.path) for release in releases.committed()] == [
        (1, first_path),
        (2, second_path),
    ]
    assert orphaned_path.exists()
    assert (
        tmp_path / (tmp_path / "CURRENT").read_text().strip()
        == Path(second_path)
        == Path(releases.current())
    )
    assert releases.superseded() == [first_path]


def test_stored_table_keeps_latest_rows_across_snapshots(spark, tmp_path):
    schema = "value string, key bigint"
    table = StoredTable(spark, str(tmp_path), schema, ["key"], max_folders=2)
    assert table.read().collect() == [] and table.superseded() == []
    expected = {}
    for batch_id, changes in enumerate(
        [{1: "a", 2: "b"}, {2: None}, {3: "c"}, {}, {1: "z"}]
    ):
        table.upsert(
            make_df(spark, [(value, key) for key, value in changes.items()], schema),
            batch_id,
        )
        expected |= changes
        assert {key: value for value, key in table.read().collect()} == expected
    assert sorted(path.name[:10] for path in tmp_path.iterdir()) == [
        "00000002-s",
        "00000003-c",
        "00000004-s",
    ]
    assert len(table.superseded()) == 2
    with pytest.raises(ValueError, match="does not follow"):
        table.upsert(make_df(spark, [], schema), 4)


def test_stored_table_preserves_folders_from_previous_runs(spark, tmp_path):
    for batch_id in range(3):
        table = StoredTable(spark, str(tmp_path), "id bigint", keys=(), max_folders=1)
        table.upsert(spark.range(1), batch_id)
    assert bag(table.read()) == bag([(0,)] * 3)
    assert len(list(tmp_path.iterdir())) == 3


def test_audience_merge_is_idempotent_and_atomic(spark, tmp_path):
    def make_contacts_df(**names_by_email):
        rows = [
            {"work_email": email, "first_name": name}
            for email, name in names_by_email.items()
        ]
        return make_df(spark, rows, CONTACTS.schema)

    def read_audience():
        rows = AudienceStore(spark, str(tmp_path)).read().collect()
        return {
            row.email: (row.first_name, row.subscribed, row.first_run, row.changed_run)
            for row in rows
        }

    store = AudienceStore(spark, str(tmp_path))
    store.merge(make_contacts_df(same="Al", renamed="Bo", gone="Cy", back="Di"), 1)
    initial_audience = read_audience()
    with pytest.raises(PySparkException, match="stopped"):
        store.merge(
            make_contacts_df(new="Ed").filter("raise_error('stopped') IS NULL"), 2
        )
    assert read_audience() == initial_audience

    for _ in range(2):
        store.merge(make_contacts_df(same="AL", renamed=None, new="Ed"), 2)
    store.merge(make_contacts_df(same="Al", renamed=None, new="Ed", back="Di"), 3)
    assert read_audience() == {
        "same": ("Al", True, 1, 1),
        "renamed": ("", True, 1, 2),
        "gone": ("Cy", False, 1, 2),
        "new": ("Ed", True, 2, 2),
        "back": ("Di", True, 1, 3),
    }


def test_older_address_does_not_overwrite_newer_address(spark, tmp_path):
    store = AddressStore(spark, str(tmp_path))
    updates = [
        (0, 9, "junk"),
        (1, 2, "10/1/2024"),
        (1, 2, "10/1/2024"),
        (2, 7, "9/1/2020"),
        (3, 2, "10/1/2024"),
    ]
    for batch_id, row_no, updated_on in updates:
        row = {
            "row_no": row_no,
            "member_id": 1,
            "street": updated_on,
            "updated_on": updated_on,
        }
        store.merge(make_df(spark, [row], ADDRESSES.schema), batch_id)
    assert bag(store.read()) == bag([(1, 2, "10/1/2024", None, None, None, 2)])


def test_skipped_batch_is_not_reported_as_merged_after_snapshot(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint", keys=(), max_folders=1)
    for batch_id in (0, 2, 3, 6):
        table.upsert(spark.range(1), batch_id)
    assert [batch_id for batch_id in range(8) if table.has_merged(batch_id)] == [
        0,
        2,
        3,
        6,
    ]


@pytest.mark.parametrize("query", [audience_upsert, merge_address_batch])
def test_merge_into_persistent_table_requires_run_or_batch_id(
    spark, empty, tmp_path, query
):
    with pytest.raises(ValueError, match="needs the number"):
        query(spark, empty, str(tmp_path))


def test_new_address_batch_is_merged_or_rejected_but_never_ignored(spark, tmp_path):
    def merge_batch(member_id: int, batch_id: int) -> set[int]:
        folder = write_tables(
            tmp_path / f"member{member_id}", member_addresses=[{"member_id": member_id}]
        )
        return {
            row.member_id
            for row in merge_address_batch(
                spark, folder, str(tmp_path / "out"), batch_id
            ).collect()
        }

    assert (
        merge_batch(10, batch_id=0),
        merge_batch(12, batch_id=2),
        merge_batch(10, batch_id=0),
    ) == ({10}, {10, 12}, {10, 12})
    with pytest.raises(ValueError, match="batch 1 does not follow batch 2"):
        merge_batch(11, batch_id=1)


def test_next_run_unsubscribes_new_opt_out(spark, tmp_path):
    opted_in, opted_out = (
        [{"work_email": "a", "email_allowed": flag}] for flag in ("TRUE", "FALSE")
    )
    for run, contacts in ((2, opted_in), (3, opted_out)):
        folder = write_tables(
            tmp_path / f"run{run}", prior_contacts=opted_in, member_contacts=contacts
        )
        audience_df = audience_upsert(spark, folder, str(tmp_path / "out"), run)
    assert bag(audience_df.select("subscribed", "first_run", "changed_run")) == bag(
        [(False, 1, 3)]
    )
