"""Load medical appointment feeds into a lake and a warehouse, and report on them."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from visitlake.operators.cleaning import rejected_records
from visitlake.operators.ingest import FeedFormat
from visitlake.operators.lineage import line_lineage
from visitlake.plans import exports, load, publish, repairs, reporting
from visitlake.plans.incremental import MonthlyReport, StarStore
from visitlake.queries import catalog
from visitlake.schema import DOCTORS, SILVER, Star
from visitlake.session import build_session
from visitlake.sources.database import Database
from visitlake.sources.dataset import Dataset
from visitlake.sources.feed import read_feed
from visitlake.sources.lake import UPSTREAM_LAYERS, FORMATS, Lake
from visitlake.sources.tables import Table, create_empty_df, save
from visitlake.sources.warehouse import Warehouse
from visitlake.streaming import layers, monitors
from visitlake.streaming.recurring import RecurringLoad

log = logging.getLogger("visitlake")

# Secrets come from the environment, since a command line is visible to everyone on the machine.
CREDENTIAL_ENV_VARS = {"user": "VISITLAKE_DB_USER", "password": "VISITLAKE_DB_PASSWORD"}
EXPORT_SECRET_ENV_VAR = "VISITLAKE_EXPORT_SECRET"

STREAMS = {
    "bronze": layers.BronzeStream,
    "silver": layers.SilverStream,
    "star": layers.StarStream,
    "follow-up": monitors.FollowUpStream,
    "hourly-load": monitors.HourlyLoadStream,
    "rejects": monitors.RejectMonitorStream,
}

_FEED_FLAGS = {
    "--by-header": "find the columns by each file's header, and refuse files that lack one",
    "--multiline": "let quoted fields hold line breaks",
    "--machine-times": "also read ISO and other machine-written times",
}
_STAR_HELP = "output of load, update, merge or stream star; folder of Parquet tables; or JDBC URL"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(options)
    except (OSError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def _run_load(options: argparse.Namespace) -> None:
    """Run a full load from CSV files to the warehouse."""
    spark = _get_spark_session(options)
    load.run_load(
        options.feed,
        Lake(spark, options.output, options.format),
        _build_warehouse(spark, options.output, options.catalog),
        database=_build_database(spark, options.jdbc_url) if options.jdbc_url else None,
        feed_format=_build_feed_format(options),
        resume=options.resume,
    )


def _run_update(options: argparse.Namespace) -> None:
    """Incrementally load new CSV files through every layer into a stored star schema."""
    spark = _get_spark_session(options)
    job = RecurringLoad(StarStore(spark, options.store), _build_feed_format(options))
    if source := options.start_from:
        job.start_from(_read_star(spark, source), _read_rejected(spark, source))
    job.catch_up(options.feed)


def _run_lineage(options: argparse.Namespace) -> None:
    """Save the lineage of each feed line under the default load options."""
    lineage_df = line_lineage(read_feed(_get_spark_session(options), options.feed))
    save(lineage_df, f"{options.output}/lineage", options.format)


def _run_month_first(options: argparse.Namespace) -> None:
    """Reparse files with month-first dates and rebuild silver and its downstream layers."""
    spark = _get_spark_session(options)
    lake = Lake.find(spark, options.output) or Lake(spark, options.output)
    repairs.reparse_month_first_dates(lake.table("bronze"), lake)
    for layer in ("gold", "warehouse"):
        load.run_stage(
            layer, lake, _build_warehouse(spark, options.output, options.catalog)
        )


def _run_consolidate(options: argparse.Namespace) -> None:
    """Save a copy of a star schema with duplicate patients merged."""
    repairs.consolidate_patients(
        _read_star(_get_spark_session(options), options.star), options.output
    )


def _run_stage(options: argparse.Namespace) -> None:
    """Rebuild one layer from its saved upstream layer."""
    spark = _get_spark_session(options)
    lake = Lake.find(spark, options.output) or Lake(spark, options.output)
    load.run_stage(
        options.layer, lake, _build_warehouse(spark, options.output, options.catalog)
    )


def _run_publish(options: argparse.Namespace) -> None:
    """Publish an existing star schema to a warehouse."""
    spark = _get_spark_session(options)
    star = _read_star(spark, options.star)
    warehouse = _build_warehouse(spark, options.output, options.catalog)
    if not options.strict:
        log.info("Published: %s", publish.refresh_warehouse(star, warehouse))
    elif not publish.publish_strictly(star, warehouse).published:
        raise ValueError("Nothing was published")


def _report(options: argparse.Namespace) -> None:
    """Save the standard reports and print the first rows of each."""
    star = _read_star(_get_spark_session(options), options.star)
    for name, report in reporting.run_reports(
        star, options.output, options.format
    ).items():
        print(name)
        report.show(truncate=False)


def _run_dashboard(options: argparse.Namespace) -> None:
    """Save the dashboard datasets."""
    spark = _get_spark_session(options)
    # Prefer gold: it includes rows the warehouse quarantines and lets date filters skip months.
    lake = _find_lake(spark, options.star)
    datasets = reporting.refresh_dashboard(
        lake.star() if lake else _read_star(spark, options.star),
        _read_rejected(spark, options.star),
        options.output,
        today=options.today,
        doctor=options.doctor,
        start=options.start,
        end=options.end,
        minutes=options.minutes,
        file_format=options.format,
    )
    log.info("Saved under %s: %s", options.output, ", ".join(datasets))


def _merge(options: argparse.Namespace) -> None:
    """Merge a batch of silver records into a stored star schema and its monthly report."""
    spark = _get_spark_session(options)
    silver = Table(spark, options.silver, SILVER).read(verify=True)
    store = StarStore(spark, options.store)
    if source := options.start_from:
        store.seed(*_read_star(spark, source), _read_rejected(spark, source))
    MonthlyReport(spark, f"{options.store}/monthly").update(
        silver, store.appointments.read()
    )
    store.load(silver)


def _run_stream(options: argparse.Namespace) -> None:
    """Stream files from a landing directory into a layer or report."""
    spark = _get_spark_session(options)
    if options.job in ("bronze", "silver"):
        job = STREAMS[options.job](spark, options.output, _build_feed_format(options))
    elif options.job != "follow-up":
        job = STREAMS[options.job](spark, options.output)
    elif options.doctors:
        doctors = Table(spark, options.doctors, DOCTORS.schema).read(verify=True)
        job = monitors.FollowUpStream(spark, options.output, doctors)
    else:
        raise ValueError("The follow-up stream needs --doctors")
    job.start(
        job.watch(options.landing, options.max_files), options.every
    ).awaitTermination()


def _run_export(options: argparse.Namespace) -> None:
    """Export pseudonymous visits for analysts."""
    secret = os.environ.get(EXPORT_SECRET_ENV_VAR)
    if not secret:
        raise ValueError(
            f"Set {EXPORT_SECRET_ENV_VAR} to the secret that keys the patient tokens"
        )
    star = _read_star(_get_spark_session(options), options.star)
    exports.export_pseudonymous_visits(star, secret, f"{options.output}/visits")


def _run_query(options: argparse.Namespace) -> None:
    """Run a named query and save its result or print the first rows."""
    result = catalog()[options.name](_get_spark_session(options), options.data_dir)
    if options.output:
        save(result, f"{options.output}/{options.name}", options.format)
    else:
        result.show(truncate=False)


def _list_queries(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in catalog().items():
        print(f"{name:<28}{query.__doc__.splitlines()[0]}")


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    spark = build_session(options.master)
    spark.sparkContext.setLogLevel(options.spark_log_level)
    return spark


def _read_star(spark: SparkSession, source: str) -> Star:
    if source.startswith("jdbc:"):
        return _build_database(spark, source).star()
    warehouse = _build_warehouse(spark, source)
    if warehouse.is_published():
        return warehouse.star_from_files()
    store = StarStore(spark, source)
    if store.doctors.latest():
        return store.star()
    stream = layers.StarStream(spark, source)
    if stream.doctors.changes.has(0):
        return stream.star()
    dataset = Dataset(spark, source)
    return dataset.star(verify=True)._replace(appointments=dataset.bookings())


def _read_rejected(spark: SparkSession, source: str) -> DataFrame:
    """Read records rejected for a missing patient name; empty for JDBC or star-only sources."""
    if lake := _find_lake(spark, source):
        return lake.table("rejected").read()
    if not source.startswith("jdbc:"):
        store = StarStore(spark, source)
        stream = layers.StarStream(spark, source)
        if store.doctors.latest():
            return store.read_rejected()
        if stream.doctors.changes.has(0):
            return stream.read_rejected()
        if (silver := Dataset(spark, source).table("silver_records")).exists():
            return rejected_records(silver.read())
    return create_empty_df(spark, SILVER)


def _find_lake(spark: SparkSession, source: str) -> Lake | None:
    return None if source.startswith("jdbc:") else Lake.find(spark, source)


def _build_feed_format(options: argparse.Namespace) -> FeedFormat:
    return FeedFormat(options.by_header, options.multiline, options.machine_times)


def _build_warehouse(
    spark: SparkSession, output: str, catalog_name: str = Warehouse.name
) -> Warehouse:
    return Warehouse(spark, f"{output}/warehouse", catalog_name)


def _build_database(spark: SparkSession, url: str) -> Database:
    credentials = {
        key: os.environ.get(env_var) for key, env_var in CREDENTIAL_ENV_VARS.items()
    }
    return Database(
        spark, url, {key: value for key, value in credentials.items() if value}
    )


def day_or_instant(text: str) -> date | datetime:
    """Parse an ISO date or datetime."""
    parsed = datetime.fromisoformat(text)
    return parsed if ":" in text else parsed.date()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("visitlake", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--catalog", default=Warehouse.name, help="catalog database to publish to"
    )
    parser.add_argument(
        "--spark-log-level", default="ERROR", choices=("ERROR", "WARN", "INFO")
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )

    def add_command(
        name: str,
        handler: Callable,
        *,
        format_flag: bool = False,
        feed_flags: bool = False,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if format_flag:
            subparser.add_argument(
                "--format", choices=FORMATS, default="parquet", help="of the output"
            )
        for flag, help_text in _FEED_FLAGS.items() if feed_flags else ():
            subparser.add_argument(flag, action="store_true", help=help_text)
        return subparser

    add = add_command("load", _run_load, format_flag=True, feed_flags=True).add_argument
    add("feed", help="CSV file, folder of CSV files, or *.parquet table of their lines")
    add("output", help="folder for the layers and the warehouse")
    add(
        "--resume",
        action="store_true",
        help="keep the layers that are already complete",
    )
    add("--jdbc-url", help="also refresh this database")

    add = add_command("update", _run_update, feed_flags=True).add_argument
    add("feed", help="folder in which CSV files land")
    add("store", help="folder of the stored star and of the runs' layers")
    add("--start-from", help=f"star to copy into an empty store: {_STAR_HELP}")

    add = add_command("lineage", _run_lineage, format_flag=True).add_argument
    add("feed", help="as for load")
    add("output", help="folder for the table")

    add = add_command("month-first", _run_month_first).add_argument
    add("output", help="output folder of a load")

    add = add_command("consolidate", _run_consolidate).add_argument
    add("star", help=_STAR_HELP)
    add("output", help="folder for the new star and the maps of ids")

    add = add_command("stage", _run_stage).add_argument
    add("layer", choices=UPSTREAM_LAYERS)
    add("output", help="output folder of a load")

    add = add_command("publish", _run_publish).add_argument
    add("star", help=_STAR_HELP)
    add("output", help="folder for the warehouse")
    add(
        "--strict",
        action="store_true",
        help="refuse the load instead of setting rows aside",
    )

    add = add_command("report", _report, format_flag=True).add_argument
    add("star", help=_STAR_HELP)
    add("output", help="folder for the reports")

    add = add_command("dashboard", _run_dashboard, format_flag=True).add_argument
    add("star", help=_STAR_HELP)
    add("output", help="folder for the datasets")
    add(
        "--doctor",
        default=reporting.ALL_DOCTORS,
        help="a doctor's name (default: %(default)s)",
    )
    add("--start", type=day_or_instant, help="first day or instant to include")
    add("--end", type=day_or_instant, help="last day or instant to include")
    add(
        "--minutes",
        type=int,
        help="length on the timeline of visits without a booked one",
    )
    add(
        "--today",
        type=date.fromisoformat,
        default=date.today(),
        help="the day that ages are for",
    )

    add = add_command("merge", _merge).add_argument
    add("silver", help="Parquet table of silver records")
    add("store", help="folder of the stored star")
    add("--start-from", help=f"star to copy into an empty store: {_STAR_HELP}")

    add = add_command("stream", _run_stream, feed_flags=True).add_argument
    add("job", choices=STREAMS)
    add("landing", help="folder to watch")
    add("output", help="folder for the job's tables and checkpoint")
    add("--every", help="keep running at this interval, such as '5 minutes'")
    add("--max-files", type=int, help="most files per batch")
    add("--doctors", help="Parquet table of doctors, for the follow-up stream")

    add = add_command("export", _run_export).add_argument
    add("star", help=_STAR_HELP)
    add("output", help="folder for the export")

    add = add_command("query", _run_query, format_flag=True).add_argument
    add("name", choices=catalog(), metavar="name", help="see the list command")
    add("data_dir", help="folder of Parquet tables")
    add("--output", help="folder for the result")

    add_command("list", _list_queries)
    return parser
