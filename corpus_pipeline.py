"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage.
`sf_dir` is a directory of tables, as described in `visitlake.llm.queries`. Every stage preserves
extra input columns, reads texts without truncation, and returns empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from visitlake.llm import decontamination, mixing, near_duplicates, quality, secret_scan
from visitlake.llm.queries import read_table, load_trust_labels
from visitlake.scratch import materialize
from visitlake.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive, or unlike the trusted examples.

    The filter depends only on the text, so duplicate rows are kept or dropped together.
    """
    model = quality.fit_quality_model(docs, load_trust_labels(spark, sf_dir))
    return quality.drop_low_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID (nulls last) in each near-duplicate group.

    Duplicate rows are kept once. Null and blank texts never match, so they are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Null and blank texts are kept. Rows sharing an ID (including null) are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute `n_chars`. Keep all rows, even nulls."""
    model = secret_scan.train_randomness_model(
        secret_scan.build_self_labelled_samples(docs)
    )
    redacted = secret_scan.redact_secrets(docs, model)
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match round-robin source weights of 1, 2 and 3.

    Each row is emitted up to three times, numbered by `copy`. The null source sorts last.
    Documents with no words are dropped.
    """
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, mixing.assign_round_robin_weights(docs))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all STAGES on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the training mix to a new directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="folder to create for the mix")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
