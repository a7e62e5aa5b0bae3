"""Tests for operators on large and skewed tables, and for their query plans."""

import random
import re
from datetime import date
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id, when

from tests.support import collect_sorted_rows, settings, table
from visitlake.operators import graphs, ordering, skew
from visitlake.operators.panels import filter_by_date_range
from visitlake.plans.stages import write_gold
from visitlake.queries import catalog
from visitlake.schema import BIGINT, build_schema
from visitlake.scratch import new_scratch_path
from visitlake.session import run_concurrently
from visitlake.sources.dataset import Dataset

EDGES_SCHEMA = build_schema(a=BIGINT, b=BIGINT)

# HotSpot does not JIT-compile methods above this size in bytes, so they run at about half speed.
JVM_METHOD_LIMIT = 8_000


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, a third with key 7 and a sixth with a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 500)
    return spark.range(3_000).withColumn("key", key)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, as_if_large, skewed, how):
    lookup_df = spark.range(1, 400, 2).select(
        col("id").alias("key"), F.hex("id").alias("name")
    )
    expected = skewed.join(lookup_df, "key", how)
    salted = skew.skew_aware_join(skewed, lookup_df, "key", how, spread_by="id")
    assert collect_sorted_rows(salted, *expected.columns) == collect_sorted_rows(
        expected
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large, skewed):
    lookup_df = skewed.groupBy("key").count()
    joined = skew.skew_aware_join(
        skewed, lookup_df, "key", spread_by="id", nulls_match=True
    )
    partition_counts = (
        joined.filter("count > 0").groupBy(spark_partition_id()).agg(count("*"))
    )
    assert max(row_count for _, row_count in partition_counts.collect()) < 3_000 / 4


def test_uniform_keys_are_not_salted(spark, as_if_large):
    assert skew.hot_key_shards(spark.range(3_000), ["id"]) is None


def test_row_numbers_are_consecutive_for_sparse_sort_keys(spark, as_if_large):
    rng = random.Random(5)
    sort_keys = {-(2**63), 2**63 - 1, *range(65_530, 65_540), *range(-3, 3)}
    sort_keys |= {
        rng.randrange(-(2**bits), 2**bits) for bits in (20, 42, 62) for _ in range(50)
    }
    df = table(
        spark, build_schema(order=BIGINT), [(key,) for key in sort_keys]
    ).repartition(5)
    numbered = ordering.number_rows(df, "order", "number", after=100)
    assert collect_sorted_rows(numbered, "number", "order") == list(
        enumerate(sorted(sort_keys), start=101)
    )


def test_running_aggregates_carry_across_hot_key_blocks(spark, as_if_large, skewed):
    df = skewed.dropna()
    totals, successors, last_ids = {}, {}, {}
    for row_id, key in collect_sorted_rows(df):
        totals[row_id] = totals[last_ids[key]] + last_ids[key] if key in last_ids else 0
        successors[row_id] = None
        if key in last_ids:
            successors[last_ids[key]] = row_id
        last_ids[key] = row_id

    totals_df = ordering.with_preceding_sums(df, "key", ["id"], total=col("id"))
    successors_df = ordering.with_preceding_min(
        df, "key", [desc("id")], successor=col("id")
    )
    assert "_block" in get_executed_plan(totals_df)
    assert dict(collect_sorted_rows(totals_df, "id", "total")) == totals
    assert dict(collect_sorted_rows(successors_df, "id", "successor")) == successors


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(2_000, leaf) for leaf in range(1_000, 1_200)]
    components = graphs.connected_components(
        table(spark, EDGES_SCHEMA, [*chain, *star, (5_000, 5_000)])
    )
    assert collect_sorted_rows(components) == [
        *((node, 0, 301) for node in range(301)),
        *((node, 1_000, 201) for node in [*range(1_000, 1_200), 2_000]),
        (5_000, 5_000, 1),
    ]


@pytest.mark.parametrize("node_count", [3, 6], ids=["no dead ends", "dead ends"])
def test_page_rank_matches_power_iteration(spark, as_if_large, node_count):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 5), (2, 0, 1), (2, node_count - 2, 2)]
    weights = np.zeros((node_count, node_count))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    expected = np.full(node_count, 1 / node_count)
    for _ in range(8):
        expected = 0.15 / node_count + 0.85 * expected @ (
            weights / weights.sum(1, keepdims=True)
        )

    ranked = graphs.page_rank(
        spark.range(node_count).toDF("node"),
        table(spark, build_schema(source=BIGINT, target=BIGINT, weight=BIGINT), edges),
        iterations=8,
    )
    assert [
        score for _, score in collect_sorted_rows(ranked, "node", "score")
    ] == pytest.approx(expected)


def test_date_filter_pushdown_skips_most_gold_appointments(spark, data_root, lake):
    small_page_conf = {
        "parquet.page.row.count.limit": "100",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, small_page_conf):
        gold = write_gold(
            Dataset(spark, f"{data_root}/sf0.01").table("silver_records"), lake
        )
        may_df = filter_by_date_range(
            lake.star().appointments, date(2024, 5, 1), date(2024, 5, 31)
        )
        matched_count = len(may_df.collect())
    scan = may_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    scanned_count = scan.metrics().apply("numOutputRows").value()
    assert 0 < matched_count <= scanned_count < gold["rows"]["appointments"] / 3


def test_scratch_path_requires_shared_storage_on_cluster():
    def mock_cluster_session(checkpoint_dir):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
        )

    assert new_scratch_path(mock_cluster_session("hdfs:///shared/"), "x").startswith(
        "hdfs:///shared/visitlake/"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session(None), "x")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []
    actions = {
        "bad": lambda: 1 / 0,
        "good": lambda: finished.append(spark.range(5).count()),
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, actions)
    assert finished == [5]
