"""Line-level lineage for a full load, so that any visit can be traced to its source lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from visitlake.functions.text import null_if_token
from visitlake.operators import cleaning, ingest
from visitlake.operators.constraints import record_too_long
from visitlake.operators.ordering import number_rows
from visitlake.operators.skew import skew_aware_join
from visitlake.schema import RECORD_KEY
from visitlake.scratch import materialize


def line_lineage(lines: DataFrame) -> DataFrame:
    """Return each line's `outcome`: header, blank, malformed, duplicate, set_aside or loaded.

    `appointment_id` is the gold ID of the line's visit, and `rejected` indicates whether the line's
    own record is copied for review. A gold appointment is quarantined (set_aside) if and only if
    it, its patient or its doctor exceeds a length limit, so there is no need to build the star
    schema or shuffle the notes.
    """
    classified = ingest.add_row_order(ingest.classify_lines(lines), lines)
    line_key = ["source_file", "line_no"]
    status = col("status")
    normalized = materialize(
        cleaning.normalize_for_dedup(classified).select(
            *line_key,
            status,
            "row_order",
            *RECORD_KEY,
            record_too_long().alias("too_long")
        )
    )
    records = normalized.filter(status.isin(*ingest.ACCEPTED_STATUSES))
    visits = materialize(
        records.groupBy(*RECORD_KEY).agg(F.min("row_order").alias("survivor"))
    )
    numbered = number_rows(visits, "survivor", "appointment_id")

    is_first_occurrence = col("row_order") == col("survivor")
    outcome = (
        when(~is_first_occurrence, "duplicate")
        .when(col("too_long"), "set_aside")
        .otherwise("loaded")
    )
    is_rejected = is_first_occurrence & null_if_token(col("patient_name")).isNull()
    record_lineage = skew_aware_join(
        records, numbered, RECORD_KEY, spread_by="row_order", nulls_match=True
    ).select(
        *line_key,
        outcome.alias("outcome"),
        "appointment_id",
        is_rejected.alias("rejected")
    )
    skip_reason = when(status.isin(*ingest.MALFORMED_STATUSES), "malformed").otherwise(
        status
    )
    skipped_lines = normalized.filter(~status.isin(*ingest.ACCEPTED_STATUSES))
    return record_lineage.union(
        skipped_lines.select(*line_key, skip_reason, lit(None), lit(False))
    )
