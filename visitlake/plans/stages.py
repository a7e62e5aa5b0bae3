"""The load stages. Each overwrites one layer of the lake and returns that layer's report.

Row counts and other metrics are observed during the write, so they need no extra scan.
"""

import logging
from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from visitlake.operators import cleaning, ingest
from visitlake.operators.frames import repartition_for_write
from visitlake.operators.ingest import FeedFormat
from visitlake.operators.profiling import is_present
from visitlake.operators.star import attach_visit_month, build_star, summary_stats
from visitlake.schema import DATE_FIELDS, RECORD_FIELDS, VISIT_MONTH, Star
from visitlake.session import run_concurrently
from visitlake.sources import storage
from visitlake.sources.feed import read_feed
from visitlake.sources.lake import Lake
from visitlake.sources.tables import Table

log = logging.getLogger(__name__)


def write_bronze(
    feed: str,
    lake: Lake,
    ingested_at: datetime | None = None,
    feed_format: FeedFormat = FeedFormat(),
) -> dict:
    """Ingest a feed, quarantine invalid lines, and report the missing values per column."""
    lines = read_feed(lake.spark, feed, feed_format.line_ending)
    routed = ingest.add_audit_columns(
        ingest.route_lines(lines, feed_format), ingested_at
    )
    routed = ingest.add_row_order(routed, lines)
    is_record = col("outcome") == "records"
    null_counts = {
        name: count_if(is_record & col(name).isNull()) for name in RECORD_FIELDS
    }
    with lake.rebuilding("bronze") as report:
        metrics = lake.bronze.replace(routed, **null_counts)
        report["feed"] = storage.qualify_path(lake.spark, feed)
        report["feed_format"] = asdict(feed_format)
        report["rows"] = {name: metrics[name] for name in lake.bronze.schemas}
        report["missing_values"] = {name: metrics[name] for name in null_counts}
    warn_unexpected_headers(
        metrics["changed_headers"], lake.bronze.table("changed_headers"), feed_format
    )
    return report


def load_feed_format(lake: Lake) -> FeedFormat:
    """Load the feed format saved at ingestion, so later stages and repairs parse consistently."""
    report = lake.report("bronze") or lake.report("silver") or {}
    return FeedFormat(**report.get("feed_format", {}))


def warn_unexpected_headers(
    file_count: int, headers: Table, feed_format: FeedFormat
) -> None:
    """Log a warning about any files with unexpected headers and how they were handled."""
    if file_count:
        outcome = (
            "were refused"
            if feed_format.by_header
            else "were read by position all the same"
        )
        log.warning(
            "%d files have a changed header and %s: see %s",
            file_count,
            outcome,
            headers.path,
        )


def write_silver(bronze: Table | DataFrame, lake: Lake) -> dict:
    """Clean the bronze records, and report counts of unparseable dates and removed duplicates."""
    records = bronze.read() if isinstance(bronze, Table) else bronze
    feed_format = load_feed_format(lake)
    # All duplicates of a visit have the same parsed dates, so parse failures can be counted
    # without parsing any text twice.
    raw_date_count = sum(is_present(name).cast("int") for name in DATE_FIELDS)
    parsed_date_count = sum(col(name).isNotNull().cast("int") for name in DATE_FIELDS)
    silver = cleaning.build_silver(
        records.withColumn("given", raw_date_count),
        feed_format.grammar,
        copies=count("*"),
        dates_given=F.sum("given"),
    )
    with lake.rebuilding("silver") as report:
        metrics = lake.table("silver").replace(
            silver,
            duplicates_removed=F.sum(col("copies") - 1),
            unreadable_dates=F.sum(
                col("dates_given") - parsed_date_count * col("copies")
            ),
        )
        report.update(
            metrics, rows={"records": metrics["rows"]}, feed_format=asdict(feed_format)
        )
    return report


def write_rejected(silver: Table, lake: Lake) -> dict | None:
    """Copy records with no patient name for review. If silver is missing, warn and return None.

    The layer is written even when empty, so stale rejects are never mistaken for current ones.
    """
    if not silver.exists():
        log.warning(
            "There is no silver layer at %s, so no records are rejected", silver.path
        )
        return None
    rejected = repartition_for_write(cleaning.rejected_records(silver.read()))
    with lake.rebuilding("rejected") as report:
        report["rows"] = {"records": lake.table("rejected").replace(rejected)["rows"]}
    return report


def write_gold(silver: Table, lake: Lake, *, drop_rejects: bool = False) -> dict:
    """Write the star schema and summary. `drop_rejects` excludes records with no patient name."""
    records = silver.read()
    star = build_star(
        records.dropna(subset=["patient_name"]) if drop_rejects else records
    )
    # Partition by month and sort by date so that date filters can skip files and pages.
    facts = star.appointments.withColumn(
        "visit_date", col("appointment_datetime").cast("date")
    )
    monthly_facts = repartition_for_write(attach_visit_month(facts), VISIT_MONTH)
    star = star._replace(
        appointments=monthly_facts.sortWithinPartitions(VISIT_MONTH, "visit_date")
    )
    targets = {name: lake.table("gold", name) for name in Star._fields}
    write_tasks = {
        name: partial(targets[name].replace, df) for name, df in star._asdict().items()
    }
    with lake.rebuilding("gold") as report:
        metrics = run_concurrently(lake.spark, write_tasks)
        saved_star = Star(*(target.scan() for target in targets.values()))
        metrics["summary_stats"] = lake.table("gold", "summary_stats").replace(
            summary_stats(saved_star)
        )
        report["rows"] = {name: counts["rows"] for name, counts in metrics.items()}
    return report
