"""A directory containing the inputs for every stage, each stored as a Parquet table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from visitlake import schema
from visitlake.schema import Star
from visitlake.sources.tables import Table

SCHEMAS = {
    "feed_lines": schema.FEED_LINES,
    "bronze_records": schema.BRONZE,
    "silver_records": schema.SILVER,
    **{spec.name: spec.schema for spec in schema.STAR_TABLES},
}


@dataclass(frozen=True)
class Dataset:
    """The tables listed in SCHEMAS, stored at `<folder>/<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> Table:
        """Return a table handle, for jobs that validate their own input."""
        return Table(self.spark, self.path(name), SCHEMAS[name])

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or raise FileNotFoundError."""
        return self.table(name).read()

    def star(self, *, verify: bool = False) -> Star:
        """Read patients, doctors and appointments, validating their schemas if `verify` is set."""
        return Star(*(self.table(name).read(verify=verify) for name in Star._fields))

    def bookings(self) -> DataFrame:
        """Read the appointments, including `duration_minutes`."""
        return Table(
            self.spark, self.path("appointments"), schema.BOOKED_APPOINTMENTS
        ).read()
