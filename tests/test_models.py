"""Tests that the models beat simple baselines on held-out data, without target leakage."""

import itertools
import string
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, lower, substring_index

from tests.support import at, collect_sorted_rows, create_star, table
from visitlake.models import demand, follow_up, routing, segments, topics
from visitlake.queries import predictions
from visitlake.schema import STRING, build_schema
from visitlake.sources.dataset import Dataset
from visitlake.sources.tables import Table

CUTOFF = date(2023, 1, 1)
PAST = at("2022-12-31 23:59")
FUTURE = at("2023-01-01")
DOCTORS = [(1, None, "Skin"), (2, None, "Heart"), (3, None, None)]


@pytest.fixture
def folder(data_root):
    return f"{data_root}/sf0.01"


def load_visits_with_specialty(folder):
    appointments, doctors = (
        pd.read_parquet(f"{folder}/{name}.parquet")
        for name in ("appointments", "doctors")
    )
    visits = appointments.merge(doctors, on="doctor_id", how="left", indicator=True)
    return visits.set_index("appointment_id")


def make_appointments(*groups):
    """Build appointment rows with sequential IDs from (row count, column values) pairs."""
    rows = [row for count, row in groups for _ in range(count)]
    return [{"appointment_id": i, **row} for i, row in enumerate(rows)]


def make_common_notes():
    """Generate ten synthetic notes containing 5,000 distinct words in total."""
    words = map(
        "q{}{}{}".format, *zip(*itertools.product(string.ascii_lowercase, repeat=3))
    )
    return [" ".join(itertools.islice(words, 500)) for _ in range(10)]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_follow_up_model_beats_specialty_rate_baseline(
    spark, data_root, size, tmp_path
):
    folder = f"{data_root}/{size}"
    star = Dataset(spark, folder).star()
    scores_df, report = follow_up.train_and_score(star, CUTOFF, str(tmp_path / "model"))
    probabilities = pd.Series(dict(scores_df.collect()))

    visits = load_visits_with_specialty(folder).fillna({"specialty": "?"})
    visits["outcome"] = visits.follow_up.astype(float)
    is_train = visits.appointment_datetime < FUTURE
    train = visits[is_train]
    holdout = visits[~is_train]
    specialty_rates = train.groupby("specialty").outcome.mean()
    baseline = holdout.specialty.map(specialty_rates).fillna(train.outcome.mean())

    assert scores_df.count() == len(holdout) and set(probabilities.index) == set(
        holdout.index
    )
    assert probabilities.between(0, 1).all()
    assert report["model_error"] == pytest.approx(
        ((probabilities - holdout.outcome) ** 2).mean()
    )
    assert report["baseline_error"] == pytest.approx(
        ((baseline - holdout.outcome) ** 2).mean()
    )
    assert report["model_error"] < 0.97 * report["baseline_error"]


def test_follow_up_scores_ignore_holdout_labels(spark, tmp_path):
    appointments = make_appointments(
        (1, {"doctor_id": 1, "appointment_datetime": FUTURE, "follow_up": True}),
        (50, {"doctor_id": 1, "appointment_datetime": FUTURE, "follow_up": False}),
        (1, {}),
        (20, {"doctor_id": 1, "appointment_datetime": PAST, "follow_up": True}),
    )
    star = create_star(spark, doctors=DOCTORS, appointments=appointments)
    scores_df, _ = follow_up.train_and_score(star, CUTOFF, str(tmp_path / "model"))
    probabilities = dict(scores_df.collect())
    assert len(probabilities) == 52
    assert probabilities[0] == probabilities[1] > 0.9
    assert 0 < probabilities[51] < 1


def test_finds_predictive_term_among_thousands_of_more_frequent_terms(spark, tmp_path):
    train_visit = {"doctor_id": 1, "appointment_datetime": PAST}
    appointments = make_appointments(
        (1, {"doctor_id": 1, "notes": "biopsy"}),
        (1, {"doctor_id": 1, "notes": "plaster"}),
        (40, train_visit | {"notes": "biopsy", "follow_up": True}),
        (40, train_visit | {"notes": "plaster", "follow_up": False}),
        *(
            (30, train_visit | {"notes": note, "follow_up": label})
            for note, label in itertools.product(make_common_notes(), (True, False))
        ),
    )
    star = create_star(spark, doctors=DOCTORS, appointments=appointments)
    probabilities = dict(
        follow_up.train_and_score(star, CUTOFF, str(tmp_path / "m"))[0].collect()
    )
    assert probabilities[0] > 0.7 and probabilities[1] < 0.3


def test_training_warns_when_not_converged(
    spark, folder, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(follow_up, "MAX_ITERATIONS", 2)
    follow_up.train(
        follow_up.build_visit_features(Dataset(spark, folder).star()),
        str(tmp_path / "m"),
    )
    assert "had not settled" in caplog.text


def test_routing_beats_exact_reason_lookup_baseline(spark, folder, tmp_path):
    _, doctors_df, appointments_df = Dataset(spark, folder).star()
    routes_df, report = routing.train_and_predict(
        appointments_df, doctors_df, CUTOFF, str(tmp_path / "m")
    )
    predicted = pd.Series(
        dict(collect_sorted_rows(routes_df, "appointment_id", "predicted_specialty"))
    )

    visits = load_visits_with_specialty(folder).dropna(subset="reason")
    is_train = (visits.appointment_datetime < FUTURE) & visits.specialty.notna()
    train = visits[is_train]
    holdout = visits[~is_train].dropna(subset="specialty")
    mode_by_reason = train.groupby("reason").specialty.agg(
        lambda labels: labels.mode()[0]
    )
    baseline = holdout.reason.map(mode_by_reason).fillna(train.specialty.mode()[0])

    assert set(predicted.index) == set(visits[~is_train].index)
    is_correct = predicted[holdout.index] == holdout.specialty
    assert report["model_accuracy"] == pytest.approx(is_correct.mean())
    assert report["baseline_accuracy"] == pytest.approx(
        (baseline == holdout.specialty).mean()
    )
    assert report["model_accuracy"] > report["baseline_accuracy"]


def test_saved_routing_model_handles_unseen_reasons(spark, tmp_path):
    appointments = make_appointments(
        (3, {"doctor_id": 1, "appointment_datetime": PAST, "reason": "Itchy rash"}),
        (2, {"doctor_id": 2, "appointment_datetime": PAST, "reason": "Racing pulse"}),
        (9, {"doctor_id": 1, "appointment_datetime": FUTURE, "reason": "Racing pulse"}),
    )
    star = create_star(spark, doctors=DOCTORS, appointments=appointments)
    model_path = str(tmp_path / "m")
    routing.train_and_predict(star.appointments, star.doctors, CUTOFF, model_path)

    expected = {
        "Racing pulse": "Heart",
        "PULSE is high": "Heart",
        "unheard of": "Skin",
        "": "Skin",
    }
    reasons_df = table(
        spark, build_schema(reason=STRING), [(reason,) for reason in expected]
    )
    model_df = Table(spark, model_path, routing.MODEL_SCHEMA).read()
    assert dict(routing.predict(model_df, reasons_df).collect()) == expected


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_trailing_mean_baseline(spark, data_root, size):
    folder = f"{data_root}/{size}"
    forecast_start = pd.Timestamp(predictions.FIRST_FORECAST_MONDAY)
    result = (
        predictions.weekly_demand_forecast(spark, folder)
        .toPandas()
        .fillna({"specialty": "?"})
    )

    visits = (
        load_visits_with_specialty(folder)
        .query("_merge == 'both'")
        .fillna({"specialty": "?"})
    )
    week_offset = (visits.appointment_datetime - forecast_start).dt.days // 7
    trailing_mean = (
        visits[week_offset.between(-12, -1)].groupby("specialty").size() / 12
    )
    baseline = result.specialty.map(trailing_mean).fillna(0)

    assert len(result) == 12 * visits[week_offset < 0].specialty.nunique()
    assert result.actual.sum() == week_offset.between(0, 11).sum()
    assert (result.forecast >= 0).all()
    assert (result.forecast - result.actual).abs().sum() < (
        baseline - result.actual
    ).abs().sum()


def test_constant_demand_gives_flat_forecast_regardless_of_future_actuals(spark):
    forecast_start = at("2024-01-01")
    weekly_counts = [(3, -lag) for lag in range(1, 130)] + [(40, 1)]
    appointments = make_appointments(
        *(
            (
                count,
                {
                    "doctor_id": 3,
                    "appointment_datetime": forecast_start + timedelta(weeks=offset),
                },
            )
            for count, offset in weekly_counts
        )
    )
    star = create_star(spark, doctors=DOCTORS, appointments=appointments)
    forecast_df = demand.weekly_demand_forecast(
        star.appointments, star.doctors, forecast_start.date(), 2
    )
    assert collect_sorted_rows(forecast_df) == [
        (None, date(2024, 1, 1), 3.0, 0),
        (None, date(2024, 1, 8), 3.0, 40),
    ]


@pytest.mark.parametrize(("before", "after"), [(20, 60), (10, 100)])
def test_recent_demand_increase_is_not_smoothed_out(spark, before, after):
    forecast_start = at("2024-01-01")
    week_offsets = [*range(-196, -5)] * before + [*range(-5, 12)] * after
    visits = [
        (0, None, 1, forecast_start + timedelta(weeks=offset))
        for offset in week_offsets
    ]
    star = create_star(spark, doctors=DOCTORS, appointments=visits)
    result = demand.weekly_demand_forecast(
        star.appointments, star.doctors, forecast_start.date()
    ).collect()
    baseline = (7 * before + 5 * after) / 12
    assert [row.actual for row in result] == [after] * 12
    assert sum(abs(row.forecast - after) for row in result) <= 1.15 * 12 * (
        after - baseline
    )


def test_prior_year_bulk_load_is_not_treated_as_seasonality(spark):
    forecast_start = at("2024-01-01")
    timestamps = [
        forecast_start - timedelta(weeks=lag) for lag in [*range(1, 130), *[52] * 5_000]
    ]
    star = create_star(
        spark, doctors=DOCTORS, appointments=[(0, None, 1, ts) for ts in timestamps]
    )
    forecast_df = demand.weekly_demand_forecast(
        star.appointments, star.doctors, forecast_start.date(), 1
    )
    assert forecast_df.first().forecast == pytest.approx(1, abs=0.05)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_segments_converge_with_low_within_cluster_variance(spark, data_root, size):
    result = predictions.patient_segments(spark, f"{data_root}/{size}").toPandas()
    points = np.column_stack(
        [result.age, np.log(result.visit_count), result.follow_up_share]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert result.patient_id.is_unique
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.99
    assert (
        squared_distances[np.arange(len(points)), result.segment].sum()
        <= 0.45 * (points**2).sum()
    )


@pytest.mark.parametrize("people", [0, 3])
def test_identical_patients_share_one_segment(spark, people):
    patients = [(str(n), None, at("2000-01-01")) for n in range(people)]
    star = create_star(
        spark, patients, appointments=[(n, str(n)) for n in range(people)]
    )
    segments_df = segments.patient_segments(
        star.patients, star.appointments, date(2023, 5, 5)
    )
    assert collect_sorted_rows(segments_df) == [
        (str(n), 23, 1, 0.0, 0) for n in range(people)
    ]


def test_finds_and_labels_synthetic_topics(spark):
    # Synthetic notes.
    notes_by_topic = {
        "dose": [
            f"Dose {verb} to {mg} mg" for verb in ("raised", "cut") for mg in range(5)
        ],
        "sample": [
            f"{kind} sample sent, tube {n}"
            for kind in ("Swab", "Serum")
            for n in range(5)
        ],
        "other": ["???", "the and of", "Unique"],
    }
    notes = [
        (topic, note)
        for topic, topic_notes in notes_by_topic.items()
        for note in topic_notes
    ]
    rows = [
        *({"reason": topic, "notes": note} for topic, note in notes),
        {"notes": " "},
        {},
    ]
    appointments_df = create_star(
        spark, appointments=make_appointments(*((1, row) for row in rows))
    ).appointments
    tagged_df = topics.note_topics(appointments_df, topics=2).join(
        appointments_df, "appointment_id"
    )
    assert collect_sorted_rows(
        tagged_df.groupBy("reason", "topic_id", "topic").count()
    ) == [
        ("dose", 1, "dose, mg, cut", 10),
        ("other", 0, "other", 3),
        ("sample", 2, "sample, sent, tube", 10),
    ]


def test_finds_topic_among_thousands_of_more_frequent_terms(spark):
    common_notes = [(50, {"notes": note}) for note in make_common_notes()]
    star = create_star(
        spark,
        appointments=make_appointments(
            (40, {"notes": "Insulin pump check"}), *common_notes
        ),
    )
    rare_topic_df = topics.note_topics(star.appointments).where("appointment_id < 40")
    assert (
        collect_sorted_rows(rare_topic_df, "topic") == [("check, insulin, pump",)] * 40
    )


def test_all_sample_notes_get_a_topic_and_most_contain_its_top_term(spark, folder):
    appointments_df = Dataset(spark, folder).read("appointments")
    tagged_df = predictions.visit_note_topics(spark, folder).join(
        appointments_df, "appointment_id"
    )
    contains_top_term = lower("notes").contains(substring_index("topic", ",", 1))
    assert tagged_df.count() == appointments_df.dropna(subset="notes").count()
    assert tagged_df.agg(avg(contains_top_term.cast("int"))).first()[0] > 0.8
