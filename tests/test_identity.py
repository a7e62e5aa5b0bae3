"""Tests for patient matching against a brute-force pairwise reference. All names are synthetic."""

import itertools
import random

import pytest

from tests.support import at, collect_sorted_rows, create_star
from visitlake.operators import identity

LETTERS = (
    "ab\N{LATIN SMALL LETTER E WITH ACUTE}\N{LATIN SMALL LETTER E WITH GRAVE}\U00020bb7"
)
BIRTH_DATES = [
    at(day)
    for day in ("1900-01-01", "1990-03-04", "1990-04-03", "1991-04-03", "1990-04-13")
]


@pytest.fixture(scope="module")
def people():
    rng = random.Random(2)
    return [
        (
            f"{i:03}",
            "".join(rng.choices(LETTERS, k=rng.randint(1, 6))),
            rng.choice(BIRTH_DATES),
        )
        for i in range(500)
    ]


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reference_matches(people):
    for (id_a, name_a, dob_a), (id_b, name_b, dob_b) in itertools.combinations(
        people, 2
    ):
        if dob_a == dob_b and name_a == name_b:
            yield id_a, id_b, "same_name"
        elif dob_a == dob_b and is_one_edit_apart(name_a, name_b):
            yield id_a, id_b, "one_edit"
        elif name_a == name_b and f"{dob_a:%Y%m%d}" == f"{dob_b:%Y%d%m}":
            yield id_a, id_b, "swapped_date"


def test_finds_all_matching_pairs(spark, people):
    candidates_df = identity.patient_match_candidates(
        create_star(spark, people).patients
    )
    assert collect_sorted_rows(candidates_df) == list(reference_matches(people))


def test_clusters_include_all_transitive_matches(spark, people):
    clusters = {key: {key} for key, *_ in people}
    for id_a, id_b, _ in reference_matches(people):
        merged = clusters[id_a] | clusters[id_b]
        clusters.update(dict.fromkeys(merged, merged))

    clusters_df = identity.patient_identity_clusters(
        create_star(spark, people).patients
    )
    assert collect_sorted_rows(clusters_df) == [
        (key, min(cluster), len(cluster)) for key, cluster in clusters.items()
    ]


def test_detects_edit_at_end_of_very_long_name(spark):
    name = "ab" * 1_500
    people = [
        ("1", name, BIRTH_DATES[0]),
        ("2", name + "c", BIRTH_DATES[0]),
        ("3", name + "dd", BIRTH_DATES[0]),
    ]
    candidates_df = identity.patient_match_candidates(
        create_star(spark, people).patients
    )
    assert collect_sorted_rows(candidates_df) == [("1", "2", "one_edit")]
