"""Exports for use outside the lake: silver as CSV, pseudonymous visits and the person map."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.operators.frames import normalize_column_names, project_and_rename
from visitlake.operators.identity import patient_identity_clusters, pseudonymize_visits
from visitlake.schema import FEED_HEADERS, SILVER, Star
from visitlake.sources.csv_files import read_csv, write_csv
from visitlake.sources.tables import save

_SILVER_HEADERS = {name: FEED_HEADERS.get(name, name) for name in SILVER.names}


def export_silver_csv(silver: DataFrame, path: str) -> None:
    """Overwrite a CSV directory with silver records, using the feed's headers for its ten fields."""
    write_csv(project_and_rename(silver, _SILVER_HEADERS), path)


def reload_silver_csv(
    spark: SparkSession, path: str, *, strict: bool = False
) -> DataFrame:
    """Read the output of `export_silver_csv`, restoring its types and normalising column names.

    These files may be edited by hand, so a value that fails to cast becomes null unless `strict`.
    """
    raw_df = read_csv(spark, path)
    column_types = {_SILVER_HEADERS[field.name]: field.dataType for field in SILVER}
    casts = {
        header: (
            raw_df[header].cast(data_type)
            if strict
            else raw_df[header].try_cast(data_type)
        )
        for header, data_type in column_types.items()
        if header in raw_df.columns
    }
    return normalize_column_names(raw_df.withColumns(casts))


def export_pseudonymous_visits(star: Star, secret: str, path: str) -> DataFrame:
    """Overwrite the pseudonymous visits export for analysts and return the saved table."""
    if not secret:
        raise ValueError("Tokens made without a secret could be recomputed by anyone")
    spark = star.appointments.sparkSession
    # Pass the secret as data, because a literal would appear in query plans and event logs.
    secret_col = (
        spark.createDataFrame(pa.table({"secret": [secret]}))
        .agg(F.max("secret"))
        .scalar()
    )
    return save(pseudonymize_visits(star, secret_col), path)


def export_person_map(patients: DataFrame, path: str) -> DataFrame:
    """Overwrite the mapping from patient keys to persons and return the saved table."""
    return save(patient_identity_clusters(patients), path)
