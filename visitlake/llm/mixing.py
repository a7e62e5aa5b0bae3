"""Mix sources to target weights by upsampling or downsampling whole documents.

A source sampled at a rate of 1.4 includes every document once, plus a second copy with probability
0.4. Independent draws would miss the target word count, so this module uses pivotal sampling
(Deville and Tille, 1998): it pairs two undecided documents and randomly transfers expected words
between them until one is selected or rejected. This preserves each document's inclusion probability
and the pair's total. Sampling runs as a tree reduction, in which each small group is reduced to one
undecided document that is passed to the next level.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from visitlake.llm.columns import row_key
from visitlake.operators.frames import union_all
from visitlake.operators.ordering import with_global_preceding_sums
from visitlake.operators.skew import join_on, skew_aware_join
from visitlake.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_round_robin_weights(
    documents: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in `cycle` to sources round-robin, in code point order with nulls last."""
    sources = materialize(documents.select("source").distinct())
    ranked = with_global_preceding_sums(
        sources, [asc_nulls_last("source")], rank=lit(1)
    )
    weights = lit([float(weight) for weight in cycle])
    return ranked.select("source", weights[col("rank") % len(cycle)].alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Expects doc_id, text and source in `documents`, and one (source, weight) row per source in
    `weights`. A budget of `share` times the total word count is allocated to sources by weight.
    Each source is capped at `max_copies` times its size, and the excess is redistributed to the
    others. Returns one row per input row with doc_id, `row_key`, source, size (in words),
    source_size, the source's target, copies and `taken` (words included). A source deviates from
    its target by at most half a document. The result depends on `seed` but not on partitioning.

    A null source is treated like any other. Sources without a positive weight and null or blank
    texts get no copies. Duplicate rows all count and are sampled together. Other columns are
    ignored, and empty input produces empty output.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    word_count = regexp_count(coalesce("text", lit("")), lit(_WORD_PATTERN)).cast(
        "long"
    )
    key = row_key("text", "source").alias("row_key")
    doc_sizes = materialize(documents.select(key, "source", word_count.alias("size")))
    targets = materialize(
        _compute_source_targets(doc_sizes, weights, share, max_copies)
    )

    rate = least(zeroifnull(try_divide("target", "source_size")), lit(max_copies))
    doc_rates = skew_aware_join(
        doc_sizes, targets, "source", "inner", spread_by="row_key", nulls_match=True
    )
    doc_rates = doc_rates.withColumn("rate", when(col("size") > 0, rate).otherwise(0))
    max_source_rows = targets.agg(F.max("source_rows")).first()[0] or 0
    sampled = _sample_fractional_copies(
        doc_rates, max_source_rows, seed, fan_in
    ).withColumn("extra", lit(1))

    copies = floor("rate") + zeroifnull("extra")
    return doc_rates.join(sampled, "row_key", "left").select(
        "row_key.doc_id",
        "row_key",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate documents according to a `plan_mix` result, numbering copies from 1 in `copy`."""
    copy_counts = (
        plan.filter("copies > 0")
        .groupBy("row_key")
        .agg(F.max("copies").alias("copies"))
    )
    keyed = documents.select(
        row_key("text", "source").alias("row_key"), struct("*").alias("row")
    )
    replicated = keyed.join(copy_counts, "row_key").select(
        "row", explode(sequence(lit(1), "copies"))
    )
    return replicated.select(
        col("row").withField("copy", col("col")).alias("row")
    ).select("row.*")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute source_rows, source_size and the target word count for each source.

    Uses water-filling: sources reach their cap in order of size / weight. Capping a prefix of that
    order determines the words per unit weight left for the rest; the correct prefix maximizes it.
    """
    totals = doc_sizes.groupBy("source").agg(
        count("*").alias("source_rows"), F.sum("size").alias("source_size")
    )
    sources = join_on(
        totals, weights.select("source", "weight"), ["source"], nulls_match=True
    )
    sources = materialize(sources.withColumn("weight", greatest("weight", lit(0.0))))
    weight = col("weight")
    size = col("source_size")
    total_words, total_weight = sources.agg(
        *(zeroifnull(F.sum(c)) for c in (size, weight))
    ).first()

    prefix_sums = with_global_preceding_sums(
        sources.filter(weight > 0),
        [size / weight, "source"],
        capped=size * max_copies,
        spent=weight,
    )
    words_per_weight = try_divide(
        share * total_words - col("capped"), total_weight - col("spent")
    )
    scale = prefix_sums.agg(zeroifnull(F.max(words_per_weight))).first()[0]
    return sources.withColumn("target", least(weight * scale, size * float(max_copies)))


def _sample_fractional_copies(
    doc_rates: DataFrame, max_source_rows: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the row_key of each document whose fractional rate is rounded up to an extra copy.

    Each candidate is a `player` struct: `room` is its word count and `mass` is the expected number
    of words that its extra copy contributes.
    """
    fraction = col("rate") - floor("rate")
    candidates = (
        doc_rates.filter(fraction > 0)
        .groupBy("source", "source_rows", "row_key")
        .agg(F.sum("size").alias("room"), F.max(fraction).alias("fraction"))
        .withColumn("mass", col("room") * col("fraction"))
        .select(
            "source", "source_rows", struct("room", "row_key", "mass").alias("player")
        )
    )
    selected = []
    for level in itertools.count(1):
        n_groups = ceil(col("source_rows") / float(fan_in**level))
        group_id = pmod(xxhash64("player.row_key", lit(seed), lit(-level)), n_groups)
        grouped = candidates.groupBy("source", "source_rows", group_id.alias("group"))
        # Process the largest documents first, so that the one left undecided tends to be small.
        sorted_candidates = sort_array(collect_list("player"), asc=False).alias(
            "lineup"
        )
        outcome = _run_pivotal_sampling(col("lineup"), seed, level).alias("outcome")
        results = materialize(
            grouped.agg(sorted_candidates).select("source", "source_rows", outcome)
        )
        selected.append(results.select(explode("outcome.won").alias("row_key")))
        candidates = results.select(
            "source", "source_rows", col("outcome.held").alias("player")
        )
        if fan_in**level >= max_source_rows:
            break
    rounded_up = candidates.filter(2 * col("player.mass") > col("player.room"))
    return union_all([*selected, rounded_up.select("player.row_key")])


def _run_pivotal_sampling(candidates: Column, seed: int, level: int) -> Column:
    """Reduce an array of candidates to one undecided pivot (`held`) and the selected keys (`won`)."""

    def build_state(pivot: Column, selected: Column) -> Column:
        return struct(pivot.alias("held"), selected.alias("won"))

    def merge_candidate(acc: Column, candidate: Column) -> Column:
        pivot, selected = acc["held"], acc["won"]
        mass = pivot["mass"] + candidate["mass"]

        def transfer_mass(target: Column, source: Column) -> Column:
            remainder = source.withField("mass", mass - target["room"])
            target_selected = build_state(
                remainder, array_append(selected, target["row_key"])
            )
            source_rejected = build_state(target.withField("mass", mass), selected)
            return when(mass >= target["room"], target_selected).otherwise(
                source_rejected
            )

        low = greatest(mass - candidate["room"], lit(0))
        high = least(mass, pivot["room"])
        draw = (
            xxhash64(candidate["row_key"], lit(seed), lit(level)) / math.pow(2, 64)
            + 0.5
        )
        to_pivot = draw * (high - low) < pivot["mass"] - low
        return when(to_pivot, transfer_mass(pivot, candidate)).otherwise(
            transfer_mass(candidate, pivot)
        )

    empty_keys = F.slice(candidates["row_key"], 1, 0)
    return aggregate(
        F.slice(candidates, 2, F.size(candidates)),
        build_state(candidates[0], empty_keys),
        merge_candidate,
    )
