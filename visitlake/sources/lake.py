"""Lake layers for a single load, stored under a root directory with durable completion markers."""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from visitlake import schema
from visitlake.schema import Star
from visitlake.sources import storage
from visitlake.sources.tables import RoutedTables, Table

log = logging.getLogger(__name__)

FORMATS = ("parquet", "csv")

LAYER_TABLES = {
    "bronze": {
        "records": schema.BRONZE_WITH_LINES,
        "malformed_lines": schema.MALFORMED_LINES,
        "changed_headers": schema.CHANGED_HEADERS,
    },
    "silver": {"records": schema.SILVER},
    "rejected": {"records": schema.SILVER},
    "gold": {
        "patients": schema.PATIENTS.schema,
        "doctors": schema.DOCTORS.schema,
        "appointments": schema.GOLD_APPOINTMENTS,
        "summary_stats": schema.SUMMARY_STATS,
    },
    # Warehouse tables are stored in the catalog; the lake only tracks load completion.
    "warehouse": {},
}
UPSTREAM_LAYERS = {
    "silver": "bronze",
    "rejected": "silver",
    "gold": "silver",
    "warehouse": "gold",
}


def _read_layer_marker(spark: SparkSession, marker_path: str) -> dict:
    """Read a layer's marker, which holds its `run` ID once started and its report once complete."""
    return json.loads(storage.read_marker(spark, marker_path) or "{}")


@dataclass(frozen=True)
class _LayerTable(Table):
    """A table that is treated as missing until its entire layer is complete."""

    marker: str = ""

    def exists(self) -> bool:
        return (
            "format" in _read_layer_marker(self.spark, self.marker) and super().exists()
        )


@dataclass(frozen=True)
class Lake:
    """Parquet or CSV tables stored at `<root>/<layer>/<table>`.

    Bronze tables are written in a single pass to `<root>/bronze/lines/outcome=<table>`.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.file_format not in FORMATS:
            raise ValueError(
                f"file_format must be one of {FORMATS}, not {self.file_format!r}"
            )

    @classmethod
    def find(cls, spark: SparkSession, root: str) -> "Lake | None":
        """Open a lake, detecting its file format, or return None if no layer is complete."""
        lakes = (cls(spark, root, file_format) for file_format in FORMATS)
        return next(
            (lake for lake in lakes if any(map(lake.report, LAYER_TABLES))), None
        )

    def table(self, layer: str, name: str = "records") -> Table:
        """Return a table handle. Reading it fails unless its layer is complete."""
        table_schema = LAYER_TABLES[layer][name]
        marker_path = self._marker(layer)
        path = (
            self.bronze.table(name).path
            if layer == "bronze"
            else f"{self.root}/{layer}/{name}"
        )
        partition = (
            schema.VISIT_MONTH if schema.VISIT_MONTH in table_schema.names else None
        )
        return _LayerTable(
            self.spark, path, table_schema, self.file_format, partition, marker_path
        )

    @property
    def bronze(self) -> RoutedTables:
        """The bronze tables, grouped for a single-pass write."""
        path = f"{self.root}/bronze/lines"
        return RoutedTables(self.spark, path, LAYER_TABLES["bronze"], self.file_format)

    def star(self) -> Star:
        """Read the gold star schema tables, or raise FileNotFoundError."""
        return Star(*(self.table("gold", name).read() for name in Star._fields))

    def report(self, layer: str) -> dict | None:
        """Return a layer's completion report, or None if the layer is missing or incomplete."""
        report = self._mark(layer)
        if report.get("format") != self.file_format:
            return None
        paths = (self.table(layer, name).path for name in LAYER_TABLES[layer])
        return (
            report if all(storage.exists(self.spark, path) for path in paths) else None
        )

    def current_report(self, layer: str) -> dict | None:
        """Return a layer's `report`, or None if an upstream rebuild has since started."""
        return self.report(layer) if self._is_current(layer) else None

    @contextmanager
    def rebuilding(self, layer: str) -> Iterator[dict]:
        """Mark a layer as incomplete while it is rebuilt.

        Downstream layers remain readable but become stale. Yields the layer's report for the caller
        to populate. If the block succeeds, the report is logged and saved as the completion marker.
        """
        run_metadata = {"run": uuid.uuid4().hex}
        upstream_run_id = (
            self._mark(UPSTREAM_LAYERS[layer]).get("run")
            if layer in UPSTREAM_LAYERS
            else None
        )
        storage.write_marker(self.spark, self._marker(layer), json.dumps(run_metadata))
        report = {
            **run_metadata,
            "built_from": upstream_run_id,
            "format": self.file_format,
        }
        yield report
        storage.write_marker(self.spark, self._marker(layer), json.dumps(report))
        log.info("Completed %s: %s", layer, report)

    def _is_current(self, layer: str) -> bool:
        upstream = UPSTREAM_LAYERS.get(layer)
        if upstream is None or not storage.exists(self.spark, self._marker(upstream)):
            return True
        same_run = self._mark(layer).get("built_from") == self._mark(upstream).get(
            "run", "torn"
        )
        return same_run and self._is_current(upstream)

    def _mark(self, layer: str) -> dict:
        return _read_layer_marker(self.spark, self._marker(layer))

    def _marker(self, layer: str) -> str:
        return f"{self.root}/{layer}/_COMPLETE"
