"""Recurring incremental load of new files through every layer into a persisted star schema."""

import json
import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from visitlake.operators import cleaning
from visitlake.operators.constraints import record_too_long, split_by_validity
from visitlake.operators.frames import repartition_for_write
from visitlake.operators.ingest import FeedFormat
from visitlake.plans.incremental import StarStore
from visitlake.plans.publish import checked_and_marked, save_set_aside
from visitlake.schema import SILVER, STRING, Star, extend_schema
from visitlake.session import run_concurrently
from visitlake.sources import storage
from visitlake.sources.tables import BatchTable
from visitlake.streaming.layers import BronzeStream

log = logging.getLogger(__name__)


class RecurringLoad(BronzeStream):
    """Loads unprocessed files into every layer, with one run per `catch_up` call.

    The layers are stored under `<store>/loads`, with one batch per run that found files. Records
    that exceed the warehouse's length limits are quarantined to preserve the store's constraints.
    After an interruption, the next call first retries the unfinished run on the same files. The
    store stays readable throughout.
    """

    def __init__(
        self, store: StarStore, feed_format: FeedFormat = FeedFormat()
    ) -> None:
        spark, root = store.spark, f"{store.root}/loads"
        super().__init__(spark, root, feed_format)
        self.store = store
        self.silver = BatchTable(spark, f"{root}/silver", SILVER)
        self.rejected = BatchTable(spark, f"{root}/rejected", SILVER)
        self.set_aside = BatchTable(
            spark, f"{root}/set_aside", extend_schema(SILVER, problem=STRING)
        )

    def start_from(self, star: Star, rejected_df: DataFrame | None = None) -> None:
        """Seed an empty store from `star`, quarantining rows that violate the constraints."""
        if not self.store.is_seeded():
            valid, quarantined = split_by_validity(checked_and_marked(star))
            save_set_aside(quarantined, f"{self.store.root}/set_aside_at_start")
            self.store.seed(*valid, rejected_df)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.report(batch_id):
            return
        super().apply_batch(batch_df, batch_id)
        if not self.silver.has(batch_id):
            bronze_df = self.records.batch(batch_id).read()
            self.silver.write(
                cleaning.build_silver(bronze_df, self.feed_format.grammar), batch_id
            )
        silver_df = self.silver.batch(batch_id).read()
        rejected_df = repartition_for_write(cleaning.rejected_records(silver_df))
        is_too_long = record_too_long()
        quarantined_df = repartition_for_write(
            silver_df.filter(is_too_long).withColumn("problem", lit("too_long"))
        )
        tasks = {
            "bronze": self.records.batch(batch_id).read().count,
            "malformed_lines": self.malformed_lines.batch(batch_id).read().count,
            "silver": silver_df.count,
            "rejected": partial(self.rejected.write, rejected_df, batch_id),
            "set_aside": partial(self.set_aside.write, quarantined_df, batch_id),
        }
        report = run_concurrently(self.spark, tasks) | self.store.load(
            silver_df.filter(~is_too_long)
        )
        storage.write_marker(self.spark, self._report(batch_id), json.dumps(report))
        log.info("Completed run %d: %s", batch_id, report)

    def read(self) -> DataFrame:
        """Read the stored appointments."""
        return self.store.appointments.read()

    def report(self, batch_id: int) -> dict[str, int] | None:
        """Return a run's row counts per stage, or None if it is incomplete. IDs start at 0."""
        return json.loads(
            storage.read_marker(self.spark, self._report(batch_id)) or "null"
        )

    def _report(self, batch_id: int) -> str:
        return f"{self.root}/reports/{batch_id}.json"
