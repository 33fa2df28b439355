"""Persistent tables that are upserted on each run or batch.

Each merge commits atomically under its run or batch number. Replaying a merge is a no-op, a new number
below the latest is an error, and an interrupted merge leaves the table at its last committed state.
"""

from pyspark.sql import DataFrame, SparkSession

from rosterpost.functions.sql import struct
from rosterpost.operators.columns import union_all
from rosterpost.plans.addresses import ADDRESS_RECENCY, latest_addresses
from rosterpost.plans.audiences import ADDRESS_COLUMNS, AUDIENCES
from rosterpost.plans.changes import SUBSCRIBER_COLUMNS, get_subscribers
from rosterpost.sources.stored_table import StoredTable


class AudienceStore:
    """Table of every email ever listed. Emails removed from a list are soft-deleted by marking them unsubscribed."""

    KEYS = ("list_name", "email")
    SCHEMA = (
        "list_name string, email string, member_id bigint, first_name string, last_name string, "
        "cell_phone bigint, subscribed boolean, first_run int, changed_run int"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(spark, folder, self.SCHEMA, self.KEYS)

    def merge(self, contacts: DataFrame, run: int) -> None:
        """Insert, update and unsubscribe rows so that the subscribed rows match this export's audience."""
        if self._table.has_merged(run):
            return
        attributes = struct(SUBSCRIBER_COLUMNS)
        stored = self.read().selectExpr(
            *self.KEYS, f"{attributes} AS old", "subscribed", "first_run"
        )
        subscribers = union_all(
            get_subscribers(contacts, audience) for audience in AUDIENCES
        )
        changes = (
            stored.join(
                subscribers.selectExpr(*self.KEYS, f"{attributes} AS new"),
                list(self.KEYS),
                "full",
            )
            .filter("NOT (IF(subscribed, old, NULL) <=> new)")
            .selectExpr(
                *self.KEYS,
                "inline(array(coalesce(new, old)))",
                "new IS NOT NULL AS subscribed",
                f"coalesce(first_run, {run}) AS first_run",
                f"{run} AS changed_run",
            )
        )
        self._table.upsert(changes, run)

    def read(self) -> DataFrame:
        return self._table.read()


class AddressStore:
    """Table of each member's current home address. Handles late-arriving and out-of-order updates."""

    SCHEMA = (
        "member_id bigint, updated_time timestamp_ntz, row_no bigint, "
        "street string, city string, state string, zip string, n_writes bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(spark, folder, self.SCHEMA, ["member_id"])

    def merge(self, addresses: DataFrame, batch: int) -> None:
        """Upsert each member's latest address in the batch, replacing a stored row only with a newer one."""
        if self._table.has_merged(batch):
            return
        columns = [*ADDRESS_RECENCY, *ADDRESS_COLUMNS]
        recency = struct(ADDRESS_RECENCY)
        stored = self._table.read(among=addresses).selectExpr(
            "member_id", f"{recency} AS stored", "n_writes"
        )
        changes = (
            latest_addresses(addresses, columns)
            .join(stored, "member_id", "left")
            .filter(f"stored IS NULL OR {recency} > stored")
            .selectExpr("member_id", *columns, "coalesce(n_writes, 0) + 1 AS n_writes")
        )
        self._table.upsert(changes, batch)

    def read(self) -> DataFrame:
        return self._table.read().drop("updated_time")
