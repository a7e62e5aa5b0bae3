"""The resumable full load, from a feed through every layer into the warehouse."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from visitlake.operators.frames import union_all
from visitlake.operators.ingest import FeedFormat
from visitlake.plans import stages
from visitlake.plans.publish import refresh_warehouse
from visitlake.sources import storage
from visitlake.sources.database import Database
from visitlake.sources.lake import Lake
from visitlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class StageResult(NamedTuple):
    """The result for one layer: whether it was reused from an earlier attempt, and its report."""

    layer: str
    reused: bool
    report: dict


def run_load(
    feed: str,
    lake: Lake,
    warehouse: Warehouse,
    *,
    database: Database | None = None,
    ingested_at: datetime | None = None,
    feed_format: FeedFormat = FeedFormat(),
    resume: bool = False,
) -> list[StageResult]:
    """Build bronze, silver, rejected and gold, then refresh the warehouse and any `database`.

    If the feed has no records, the load stops after bronze and leaves downstream layers unchanged.

    With `resume`, completed layers are reused and the others are fully rebuilt, each from its saved
    upstream layer. A layer is reused only if it was built from the current state of its upstream
    layers, so a restart cannot mix data from two loads.
    """
    warehouse.create_tables()
    if database:
        database.create_tables()
    layers = ["bronze", "silver", "rejected", "gold", "warehouse"]
    if resume:
        bronze_report = lake.report("bronze")
        if bronze_report and bronze_report["feed"] != storage.qualify_path(
            lake.spark, feed
        ):
            raise ValueError(
                f"The load under {lake.root} was started from {bronze_report['feed']}"
            )
        if bronze_report and stages.load_feed_format(lake) != feed_format:
            raise ValueError(
                f"The load under {lake.root} began with {stages.load_feed_format(lake)}"
            )
        if not bronze_report and lake.current_report("silver"):
            # Bronze has since been archived, and no remaining stage needs it.
            layers.remove("bronze")

    results = []
    feed_options = {
        "feed": feed,
        "ingested_at": ingested_at,
        "feed_format": feed_format,
    }
    for layer in layers:
        saved_report = lake.current_report(layer) if resume else None
        report = saved_report or run_stage(layer, lake, warehouse, **feed_options)
        results.append(StageResult(layer, saved_report is not None, report))
        if layer == "bronze" and not report["rows"]["records"]:
            log.error(
                "The feed at %s has no records, so the load stops after bronze", feed
            )
            return results
    if database:
        log.info("Loaded the database: %s", database.replace(warehouse.star()))
    return results


def run_stage(
    layer: str,
    lake: Lake,
    warehouse: Warehouse,
    *,
    feed: str | None = None,
    ingested_at: datetime | None = None,
    feed_format: FeedFormat = FeedFormat(),
) -> dict | None:
    """Rebuild one layer from its saved upstream layer, or bronze from `feed`."""
    if layer == "bronze":
        return stages.write_bronze(feed, lake, ingested_at, feed_format)
    if layer == "silver":
        return stages.write_silver(lake.table("bronze"), lake)
    if layer == "rejected":
        return stages.write_rejected(lake.table("silver"), lake)
    if layer == "gold":
        return stages.write_gold(lake.table("silver"), lake)
    if layer != "warehouse":
        raise ValueError(f"There is no layer called {layer!r}")
    star = lake.star()
    with lake.rebuilding(layer) as report:
        report.update(refresh_warehouse(star, warehouse))
    return report


def saved_row_counts(
    results: list[StageResult], lake: Lake, warehouse: Warehouse
) -> DataFrame:
    """Read back each output table of a load and count its rows."""

    def read_layer_tables(layer: str) -> dict[str, DataFrame]:
        if layer == "warehouse":
            return warehouse.star()._asdict()
        if layer == "gold":
            summary = lake.table(layer, "summary_stats").read()
            return {**lake.star()._asdict(), "summary_stats": summary}
        return {"records": lake.table(layer).read()}

    return union_all(
        df.agg(
            lit(result.layer).alias("layer"),
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(result.reused).alias("reused"),
        )
        for result in results
        for name, df in read_layer_tables(result.layer).items()
    )
