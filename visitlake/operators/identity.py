"""Patient entity resolution: link keys of the same person and match records with missing names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    dayofmonth,
    explode,
    floor,
    get,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    make_date,
    md5,
    min_by,
    right,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from visitlake.functions import wall_clock
from visitlake.functions.keys import patient_key, patient_token
from visitlake.functions.text import normalize_name
from visitlake.operators import cleaning
from visitlake.operators.frames import union_all
from visitlake.operators.graphs import connected_components
from visitlake.operators.skew import skew_aware_join, measured
from visitlake.operators.star import join_doctors, join_patients, patient_profiles
from visitlake.schema import Star
from visitlake.scratch import materialize

# Patient match kinds, ordered from strongest to weakest.
MATCH_KINDS = ("same_name", "one_edit", "swapped_date")

# The only invalid dates that legacy loads corrected, mapped to their replacements.
LEGACY_DATE_CORRECTIONS = {
    "30 Feb 1980": "28 Feb 1980",
    "29 Feb 1993": "28 Feb 1993",
    "31/04/2000": "30/04/2000",
    "31-04-2021 10:00 AM": "30-04-2021 10:00 AM",
}


def patient_match_candidates(patients: DataFrame) -> DataFrame:
    """Return every pair of patient keys that likely refer to the same person, with the match kind.

    Names are compared ignoring case and spacing. They match if they are equal or one edit apart
    with the same birth date, or equal with the birth day and month swapped.
    """
    records = _build_match_records(patients)
    spellings = _aggregate_spellings(records)
    exact_matches = spellings.filter(col("keys") > 1).select(
        col("spelling").alias("a"),
        col("spelling").alias("b"),
        _match_kind_code("same_name"),
    )
    matches = materialize(
        _match_spellings(spellings).select("a", "b", "kind").unionByName(exact_matches)
    )
    patient_ids = records.select("spelling", "patient_id")
    pairs = skew_aware_join(
        patient_ids.toDF("a", "id_a"), matches, "a", "inner", spread_by="id_a"
    )
    pairs = skew_aware_join(
        pairs, patient_ids.toDF("b", "id_b"), "b", "inner", spread_by="id_a"
    )
    return (
        pairs.filter(col("id_a") != col("id_b"))
        .groupBy(
            least("id_a", "id_b").alias("patient_id_a"),
            greatest("id_a", "id_b").alias("patient_id_b"),
        )
        .agg(get(lit(list(MATCH_KINDS)), F.min("kind")).alias("match_kind"))
    )


def patient_identity_clusters(patients: DataFrame) -> DataFrame:
    """Map every patient key to a `person_id`: the lowest key in its cluster of transitive matches.

    Keys that share a spelling are linked to the lowest of them rather than pairwise, so the number
    of edges grows linearly with the number of keys.
    """
    records = _build_match_records(patients)
    spellings = _aggregate_spellings(records)
    shared_spellings = measured(
        spellings.filter(col("keys") > 1).select("spelling", "first_id")
    )
    exact_matches = skew_aware_join(
        records, shared_spellings, "spelling", "inner", spread_by="patient_id"
    )
    edges = exact_matches.select("patient_id", "first_id").union(
        _match_spellings(spellings).select("first_id_a", "first_id_b")
    )
    components = connected_components(edges.toDF("a", "b")).toDF(
        "patient_id", "person_id", "size"
    )
    return (
        patients.select("patient_id")
        .distinct()
        .join(components, "patient_id", "left")
        .select(
            "patient_id",
            coalesce("person_id", "patient_id").alias("person_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )


def _build_match_records(patients: DataFrame) -> DataFrame:
    """Return the patients that have a name and a birth date, with a `spelling` hash of the two."""
    records = (
        patients.select(
            "patient_id",
            normalize_name(col("patient_name")).alias("name"),
            col("date_of_birth").cast("date").alias("born"),
        )
        .filter(col("born").isNotNull() & (col("name") != ""))
        .distinct()
    )
    return materialize(records.withColumn("spelling", _digest(col("born"))))


def _aggregate_spellings(records: DataFrame) -> DataFrame:
    return materialize(
        records.groupBy("spelling", "name", "born").agg(
            count("*").alias("keys"), F.min("patient_id").alias("first_id")
        )
    )


def _match_spellings(spellings: DataFrame) -> DataFrame:
    """Return matching pairs of distinct spellings: columns a, b, kind, first_id_a and first_id_b."""
    year = F.year("born")
    month = F.month("born")
    day = dayofmonth("born")
    swapped_date = when(day < month, make_date(year, day, month))
    swapped_pairs = spellings.filter(day < month).select(
        col("spelling").alias("a"),
        _digest(swapped_date).alias("b"),
        _match_kind_code("swapped_date"),
    )
    pairs = union_all(
        [
            swapped_pairs,
            _find_one_edit_pairs(spellings).select(
                "a", "b", _match_kind_code("one_edit")
            ),
        ]
    )
    for side in "ab":
        side_columns = (
            col(name).alias(f"{name}_{side}") for name in ("name", "born", "first_id")
        )
        pairs = pairs.join(
            spellings.select(col("spelling").alias(side), *side_columns), side
        )
    is_one_edit = (col("born_a") == col("born_b")) & (
        levenshtein("name_a", "name_b", 1) == 1
    )
    return pairs.filter((col("kind") != _match_kind_code("one_edit")) | is_one_edit)


def _find_one_edit_pairs(spellings: DataFrame) -> DataFrame:
    """Find candidate pairs of spellings with the same birth date and an edit distance of one.

    Each name gets a blocking key for every way to split it around a gap of zero or one character.
    Two names with the same key are one edit apart, so no comparisons are wasted, even on a
    placeholder birth date shared by millions. Keys are hashed to reduce the shuffle size; the
    caller filters out the rare collisions.

    A gap leaves one half of a name unchanged. Keys are therefore only generated for a half if
    another name with that birth date shares the other half, which prunes most keys for most names.
    """
    name = col("name")
    position = col("at")
    gap_in_front = col("gap_in_front")
    remaining_length = length(name) - col("gap_width")
    midpoint = floor(remaining_length / 2).cast("int")
    prefix = left(name, midpoint + 1)
    suffix = right(name, remaining_length - midpoint)
    unchanged_half = when(gap_in_front, suffix).otherwise(prefix)
    halves = (
        spellings.withColumn("gap_width", explode(lit([0, 1])))
        .withColumn("gap_in_front", explode(lit([True, False])))
        .filter(gap_in_front | (remaining_length > midpoint))
        .withColumn(
            "half", xxhash64("born", remaining_length, gap_in_front, unchanged_half)
        )
    )
    shared_halves = materialize(
        halves.groupBy("half").count().filter(col("count") > 1).select("half")
    )
    prefix_positions = sequence(lit(0), midpoint)
    suffix_positions = sequence(midpoint + 1, remaining_length)
    gap_positions = when(gap_in_front, prefix_positions).otherwise(suffix_positions)
    blocking_key = xxhash64(
        "born", position, left(name, position), right(name, remaining_length - position)
    )
    blocks = (
        skew_aware_join(
            halves, shared_halves, "half", "left_semi", spread_by="spelling"
        )
        .withColumn("at", explode(gap_positions))
        .select(blocking_key.alias("cut"), "spelling")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it could choose a
    # broadcast that does not fit in memory.
    return (
        blocks.toDF("cut", "a")
        .join(blocks.toDF("cut", "b").hint("merge"), "cut")
        .filter("a < b")
    )


def _digest(birth_date: Column) -> Column:
    return unhex(md5(concat(birth_date.cast("string"), lit(" "), col("name"))))


def _match_kind_code(match_kind: str) -> Column:
    return lit(MATCH_KINDS.index(match_kind)).alias("kind")


def rejected_record_recovery(rejected: DataFrame, star: Star) -> DataFrame:
    """Suggest a patient for each record with a missing name.

    The suggestion is the patient with the same birth date and the most visits to the same doctor.
    Candidates are ranked once per birth date and doctor name, however many records share them.
    """
    join_keys = ["date_of_birth", "doctor_name"]
    named_patients = star.patients.filter(col("patient_name").isNotNull())
    birth_dates = measured(rejected.select("date_of_birth").distinct())
    candidates = skew_aware_join(
        named_patients,
        birth_dates,
        "date_of_birth",
        "left_semi",
        spread_by="patient_id",
    )
    candidates = materialize(
        candidates.select("patient_id", "date_of_birth").distinct()
    )

    visits = join_doctors(
        join_patients(star.appointments, candidates, "left_semi"), star.doctors
    )
    sort_key = struct(-col("count"), "patient_id")
    suggestions = (
        visits.groupBy("patient_id", "doctor_name")
        .count()
        .join(candidates, "patient_id")
        .groupBy(*join_keys)
        .agg(
            count("*").alias("candidate_count"),
            min_by("patient_id", sort_key).alias("suggested_patient_id"),
            F.max("count").alias("shared_visits"),
        )
    )
    return (
        skew_aware_join(
            rejected.select("row_order", *join_keys),
            suggestions,
            join_keys,
            spread_by="row_order",
        )
        .drop(*join_keys)
        .fillna({"candidate_count": 0})
    )


def legacy_key_crosswalk(bronze: DataFrame) -> DataFrame:
    """Map legacy patient keys to current keys where legacy loads misparsed the birth date.

    Those loads also applied day-first parsing to year-first dates, and nulled most invalid dates.
    """
    dob_col = "date_of_birth"
    legacy_dob_col = "legacy_date_of_birth"
    records = cleaning.standardize_fields(bronze).withColumn(
        legacy_dob_col, col(dob_col)
    )
    records = cleaning.parse_mixed_datetimes(records, [dob_col])
    records = cleaning.parse_mixed_datetimes(
        records,
        [legacy_dob_col],
        repair_days=False,
        corrections=LEGACY_DATE_CORRECTIONS,
        swap_year_first=True,
    )
    name = col("patient_name")
    return (
        records.filter(~col(dob_col).eqNullSafe(col(legacy_dob_col)))
        .groupBy(name, dob_col, legacy_dob_col)
        .agg(
            patient_key(name, col(dob_col)).alias("patient_id"),
            patient_key(name, col(legacy_dob_col)).alias("legacy_patient_id"),
            count("*").alias("record_count"),
        )
    )


def pseudonymize_visits(star: Star, secret: Column) -> DataFrame:
    """Return visits with patient tokens and without names, birth dates, timestamps or free text.

    A patient always maps to the same token, so the result is pseudonymous, not anonymous.
    """
    visits = join_doctors(star.appointments, star.doctors, "left")
    return join_patients(visits, patient_profiles(star.patients), "left").select(
        "appointment_id",
        patient_token(col("patient_id"), secret).alias("patient_token"),
        F.year("date_of_birth").alias("birth_year"),
        "gender",
        "specialty",
        wall_clock.month_label(col("appointment_datetime")).alias("visit_month"),
        "follow_up",
    )
