"""Streaming feed of email opt-outs."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rosterpost.functions.text import is_false
from rosterpost.operators.grouping import aggregate
from rosterpost.plans.audiences import EMAIL_COLUMNS
from rosterpost.plans.contacts import explode_email_candidates
from rosterpost.plans.register import build_email_registry
from rosterpost.sources.releases import Releases, read_parquet_folders
from rosterpost.streaming.jobs import StreamJob

_SCHEMA = "email string, was_personal boolean, was_work boolean"


def _get_new_opt_outs(contacts_df: DataFrame) -> DataFrame:
    """Emit each opted-out email once, in the first batch that contains it.

    This uses an aggregation because ``dropDuplicates`` would shuffle every row of a hot key to one task.
    In a stream, ``current_timestamp()`` is the batch timestamp, even on replay, so an email is new
    exactly when its first-seen and last-seen timestamps are equal.
    """
    opt_outs_df = explode_email_candidates(
        contacts_df.filter(is_false("email_allowed")), EMAIL_COLUMNS, []
    )
    timestamped_df = opt_outs_df.selectExpr(
        "email", "current_timestamp() AS batch_time"
    )
    return aggregate(
        timestamped_df, ["email"], is_new="min(batch_time) = max(batch_time)"
    ).filter("is_new")


class OptOutFeed(StreamJob):
    """Appends each opted-out email once, flagged with the lists it was on in the previous run.

    While the stream runs, the previous run's emails stay cached, partitioned and sorted by email,
    to avoid reshuffling them in every batch.
    """

    def __init__(self, contacts_df: DataFrame, prior_contacts: DataFrame, folder: str):
        prior_emails_df = build_email_registry(prior_contacts, ids=()).filter(
            "on_personal OR on_work"
        )
        self._listed = prior_emails_df.sortWithinPartitions("email")
        joined_df = _get_new_opt_outs(contacts_df).join(self._listed, "email", "left")
        feed_df = joined_df.selectExpr(
            "email",
            "on_personal <=> true AS was_personal",
            "on_work <=> true AS was_work",
        )
        super().__init__(feed_df, folder)
        self._spark = contacts_df.sparkSession
        self._batches = Releases(self._spark, f"{folder}/feed")

    def start(self, interval: str | None = None) -> StreamingQuery:
        self._listed.persist()
        return super().start(interval)

    def catch_up(self) -> DataFrame:
        try:
            return super().catch_up()
        finally:
            self._listed.unpersist()

    def read(self) -> DataFrame:
        return read_parquet_folders(
            self._spark, [batch.path for batch in self._batches.committed()], _SCHEMA
        )

    def _is_stored(self, batch_id: int) -> bool:
        return self._batches.has(batch_id)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._batches.publish(batch_id, "batch") as folder:
            batch_df.write.parquet(folder)
