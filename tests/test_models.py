"""Tests for ML jobs: deterministic columns, accuracy on a temporal holdout, and data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from parcelloom.models.churn import churn_scores
from parcelloom.models.duplicates import duplicate_user_matching
from parcelloom.models.forecast import department_volume_forecast, forecast_totals
from parcelloom.models.lockers import locker_propensity
from parcelloom.models.personas import customer_personas
from parcelloom.models.recommendations import point_recommendations
from parcelloom.models.spending import sender_value_forecast
from parcelloom.models.transit import transit_time_model
from parcelloom.plans.events import AVAILABLE, DELIVERED, PICKED_UP
from tests.support import assert_same_rows, make_delivery, collect_sorted_rows, sql_rows

pytestmark = pytest.mark.filterwarnings("ignore:nothing to learn from")

# Reference SQL query for each job's output, excluding the last column (the prediction).
FACTS = {
    churn_scores: "churn_outcomes",
    locker_propensity: "locker_outcomes",
    transit_time_model: "transit_outcomes",
    customer_personas: "persona_traits",
    department_volume_forecast: "department_volumes",
    sender_value_forecast: "sender_spending",
}


def columns(df, *names):
    return np.array(df.select(*names).collect(), dtype=float).T


def area_under_curve(scores, labels):
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(score_diffs).mean() + 1) / 2


def point_uses(data_dir):
    train_points = defaultdict(set)
    holdout_points = defaultdict(set)
    for key, point, is_train in sql_rows(data_dir, "point_uses"):
        (train_points if is_train else holdout_points)[key].add(point)
    return train_points, holdout_points


@pytest.mark.parametrize("job", FACTS)
def test_edge_cases_match_reference_and_have_finite_predictions(
    spark, awkward_dir, job
):
    result_df = job(spark, awkward_dir)
    expected = sql_rows(awkward_dir, FACTS[job])
    assert_same_rows(result_df.select(result_df.columns[:-1]), expected)
    (predictions,) = columns(result_df, result_df.columns[-1])
    assert np.isfinite(predictions).all() and (predictions >= 0).all()


def test_warns_when_no_model_is_saved(spark, empty_dir):
    with pytest.warns(UserWarning, match="no model is saved"):
        transit_time_model(spark, empty_dir)


@pytest.mark.parametrize(
    "job", [*FACTS, point_recommendations, duplicate_user_matching]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "job", [churn_scores, locker_propensity, transit_time_model, sender_value_forecast]
)
def test_saved_model_reproduces_scores(spark, awkward_dir, tmp_path, job):
    scores_df = job(spark, awkward_dir, output=str(tmp_path))
    assert collect_sorted_rows(
        job(spark, awkward_dir, model=str(tmp_path))
    ) == collect_sorted_rows(scores_df)


@pytest.mark.parametrize("job", [churn_scores, locker_propensity, transit_time_model])
@pytest.mark.parametrize(
    "years", [[2024], [2022, 2024]], ids=["no history", "one example"]
)
def test_prediction_is_finite_with_minimal_training_data(spark, data, job, years):
    events = [
        make_delivery(
            numero_colis=year,
            shipping_id=year,
            event_type=event_type,
            event_date=datetime(year, 3, day),
            first_event_date=datetime(year, 3, 1),
        )
        for year in years
        for day, event_type in enumerate([PICKED_UP, AVAILABLE, DELIVERED], 1)
    ]
    [row] = job(spark, data(parcel_events=events)).collect()
    assert 0 <= row[-1] < np.inf


def test_churn_auc_beats_recency_baseline(spark, large_dir):
    scores_df = churn_scores(spark, large_dir)
    churned, recency, probability = columns(
        scores_df, "churned", "recency_days", "churn_probability"
    )
    assert area_under_curve(probability, churned) > area_under_curve(recency, churned)
    assert probability.mean() == pytest.approx(churned.mean(), abs=0.05)


def test_locker_propensity_beats_base_rate(spark, large_dir):
    [(base_rate,)] = sql_rows(large_dir, "past_locker_share")
    orders_df = locker_propensity(spark, large_dir)
    actual, predicted = columns(orders_df, "to_locker", "locker_probability")
    assert np.mean((predicted - actual) ** 2) < 0.8 * np.mean((base_rate - actual) ** 2)


def test_transit_time_model_beats_median_baseline(spark, large_dir):
    [(median,)] = sql_rows(large_dir, "past_median_transit")
    parcels_df = transit_time_model(spark, large_dir)
    actual, predicted = columns(parcels_df, "actual_hours", "predicted_hours")
    assert np.abs(predicted - actual).mean() < 0.6 * np.abs(median - actual).mean()


def test_volume_forecast_beats_prior_year_baseline(spark, large_dir):
    forecast_df = department_volume_forecast(spark, large_dir)
    actual, last_year, forecast = columns(
        forecast_df, "actual", "last_year", "forecast"
    )
    assert np.abs(forecast - actual).sum() < 0.9 * np.abs(last_year - actual).sum()
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.07)


def test_forecast_totals_follows_trend_and_seasonality():
    series = [(100 + 5 * month) * (2 if month % 12 == 1 else 1) for month in range(30)]
    assert forecast_totals(series[:24], 6) == pytest.approx(series[24:], rel=0.05)
    assert forecast_totals([0, 0, 30, 20, 10], 3) == pytest.approx([0, 0, 0], abs=1e-9)
    assert forecast_totals([0, 4], 2) == pytest.approx([4, 4], rel=1e-12)
    assert forecast_totals([], 2) == [0, 0]


@pytest.mark.parametrize("months", [14, 23, 60])
def test_forecast_totals_fits_seasonality_across_history_lengths(months):
    series = [
        (500 + 4 * month) * (2 if month % 12 == 1 else 1) for month in range(-months, 6)
    ]
    assert forecast_totals([0, *series[:months]], 6) == pytest.approx(
        series[months:], rel=0.02
    )


def test_volume_forecast_trains_on_full_history(spark, data):
    event_dates = {"75001": datetime(2020, 1, 5), "13001": datetime(2024, 4, 5)}
    events = [
        make_delivery(recipient_postal_code=code, event_date=ts)
        for code, ts in event_dates.items()
    ]
    forecast_df = department_volume_forecast(spark, data(parcel_events=events))
    totals = dict(forecast_df.groupBy("department").sum("forecast").collect())
    assert totals["75"] == pytest.approx(totals["13"]) and totals["13"] > 0


def test_spending_forecast_beats_prior_year_baseline(spark, large_dir):
    senders_df = sender_value_forecast(spark, large_dir)
    previous, actual, predicted = columns(senders_df, *senders_df.columns[1:])
    assert np.abs(predicted - actual).sum() < 0.9 * np.abs(previous - actual).sum()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.2)


def test_spending_forecast_ignores_shipments_and_invoices_after_cutoff(
    spark, awkward_tables, awkward_dir, data
):
    truncated_tables = {
        table: [row for row in awkward_tables[table] if str(row[column]) < "2023-11-01"]
        for table, column in (
            ("shipments", "date_creation"),
            ("billing", "date_facture"),
        )
    }
    data_dirs = awkward_dir, data(
        web_users=awkward_tables["web_users"], **truncated_tables
    )
    full_df, truncated_df = (
        sender_value_forecast(spark, data_dir).drop("actual_cents")
        for data_dir in data_dirs
    )
    assert collect_sorted_rows(truncated_df) == collect_sorted_rows(full_df) != []


@pytest.mark.parametrize(
    "job, column, cutoff, kept",
    [
        (
            churn_scores,
            "first_event_date",
            date(2024, 5, 1),
            ["email_key", "churn_probability"],
        ),
        (
            department_volume_forecast,
            "event_date",
            date(2024, 5, 1),
            ["department", "forecast"],
        ),
        (point_recommendations, "event_date", date(2024, 1, 1), ["*"]),
    ],
)
def test_rows_after_cutoff_do_not_affect_predictions(
    spark, awkward_tables, awkward_dir, data, job, column, cutoff, kept
):
    events = awkward_tables["parcel_events"]
    truncated_dir = data(
        parcel_events=[e for e in events if (e[column] or datetime.max).date() < cutoff]
    )
    assert_same_rows(
        job(spark, truncated_dir).select(kept),
        collect_sorted_rows(job(spark, awkward_dir).select(kept)),
    )


def test_locker_propensity_has_no_target_leakage(spark, awkward_tables, data):
    def predict_probabilities(mode):
        latest_order = make_delivery(
            shipping_id=999,
            recipient_email="zoe@mail.example",
            first_event_date=datetime(2025, 1, 1),
            delivery_mode=mode,
        )
        data_dir = data(parcel_events=[*awkward_tables["parcel_events"], latest_order])
        return collect_sorted_rows(locker_propensity(spark, data_dir).drop("to_locker"))

    assert predict_probabilities("APM") == predict_probabilities("PUDO")


def test_transit_time_model_has_no_target_leakage(spark, awkward_tables, data):
    def predict_transit_times(arrival_day):
        events = [
            make_delivery(
                numero_colis=999,
                event_type=event_type,
                event_date=datetime(2024, 6, day),
            )
            for event_type, day in [(PICKED_UP, 1), (AVAILABLE, arrival_day)]
        ]
        data_dir = data(parcel_events=awkward_tables["parcel_events"] + events)
        return collect_sorted_rows(
            transit_time_model(spark, data_dir).drop("actual_hours")
        )

    assert predict_transit_times(2) == predict_transit_times(30)


def test_personas_form_compact_clusters(spark, large_dir, tmp_path):
    customers_df = customer_personas(spark, large_dir, output=str(tmp_path))
    orders, *other_features, persona = columns(customers_df, *customers_df.columns[1:])
    features = np.column_stack([np.log(orders), *other_features])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[persona == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == persona) > 0.98
    assert distances.min(axis=1).sum() < 0.45 * (features**2).sum()
    summary_df = spark.read.parquet(str(tmp_path)).select("persona", "customers")
    assert dict(summary_df.collect()) == Counter(persona)


def test_recommends_up_to_three_unused_points(spark, awkward_dir):
    train_points, _ = point_uses(awkward_dir)
    known_points = set().union(*train_points.values())
    recommendations = defaultdict(list)
    for key, *recommendation in collect_sorted_rows(
        point_recommendations(spark, awkward_dir)
    ):
        recommendations[key].append(recommendation)
    assert recommendations.keys() <= train_points.keys()
    for key, used_points in train_points.items():
        expected_count = min(3, len(known_points - used_points))
        scores = [score for *_, score in recommendations[key]]
        assert [rank for rank, *_ in recommendations[key]] == list(
            range(1, expected_count + 1)
        )
        assert (
            len(
                {point for _, point, _ in recommendations[key]}
                & (known_points - used_points)
            )
            == expected_count
        )
        assert scores == sorted(scores, reverse=True)


def test_recommendation_hit_rate_on_holdout(spark, large_dir):
    train_points, holdout_points = point_uses(large_dir)
    new_points = {
        key: holdout_points[key] - used
        for key, used in train_points.items()
        if holdout_points[key] - used
    }
    rows = point_recommendations(spark, large_dir).collect()
    hits = {
        row.email_key
        for row in rows
        if row.point_code in new_points.get(row.email_key, ())
    }
    assert len(hits) > 0.35 * len(new_points)


def test_matches_duplicate_accounts_but_not_relatives_or_namesakes(spark, data):
    # All personal data in this test is synthetic.
    rng = random.Random(0)

    def generate_name():
        return "".join(
            rng.choice("bdfgkmnprstv") + rng.choice("aeiou") for _ in range(3)
        )

    last_names = [generate_name() for _ in range(150)]
    first_names = [generate_name() for _ in range(40)]
    people = [
        {
            "id": n,
            "last_name": rng.choice(last_names),
            "first_name": rng.choice(first_names),
            "email": rng.choice([f"p.{n}@mail.example"] * 9 + ["inconnu"]),
            "phone": rng.choice([f"063998{n:04d}"] * 8 + ["0000000000", "0701010101"]),
            "billing_address_id": n,
        }
        for n in range(600)
    ]
    duplicates = [
        person
        | {
            "id": 1000 + person["id"],
            "last_name": "de " + person["last_name"].replace("e", "É"),
        }
        | rng.choice(
            [
                {"email": f"other{person['id']}@mail.example"},
                {"phone": "+33 " + person["phone"][1:], "billing_address_id": None},
                {"phone": None, "email": person["email"].upper().replace("P.", "P")},
            ]
        )
        for person in people[:60]
    ]
    duplicates += [
        person
        | {"id": 1000 + person["id"], "first_name": "x" + person["first_name"][1:]}
        | {"email": person["email"].replace("@mail", "@meil")}
        for person in people[200:230]
    ]
    relatives = [
        person
        | {
            "id": 2000 + person["id"],
            "first_name": generate_name(),
            "email": None,
            "phone": None,
        }
        for person in people[100:110]
    ]
    addresses = [
        {"id": n, "postal_code": f"{rng.randrange(80):02d}100"} for n in range(600)
    ]
    data_dir = data(web_users=people + duplicates + relatives, addresses=addresses)

    rows = duplicate_user_matching(spark, data_dir).collect()
    matches = {row.id: row.person_id for row in rows if not row.is_primary}
    assert len(rows) == 700
    assert all(
        account_id == person_id + 1000 for account_id, person_id in matches.items()
    )
    assert len(matches.keys() & range(1000, 1060)) >= 58
    assert len(matches.keys() & range(1200, 1230)) >= 24
    assert sum(row.account_count for row in rows if row.is_primary) == len(rows)


def test_each_edge_case_account_maps_to_exactly_one_person(
    spark, awkward_dir, awkward_tables
):
    rows = duplicate_user_matching(spark, awkward_dir).collect()
    assert sorted(row.id for row in rows) == [
        user["id"] for user in awkward_tables["web_users"]
    ]
    for row in rows:
        account_ids = [other.id for other in rows if other.person_id == row.person_id]
        assert row[1:] == (
            min(account_ids),
            row.id == min(account_ids),
            len(account_ids),
        )
