"""Evaluate the models on held-out trips and check for data leakage."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from farehouse import jobs
from farehouse.plans.models.anomalies import score_anomalies
from farehouse.plans.models.clusters import cluster_zone_profiles, find_hotspots
from farehouse.plans.models.forecast import FORECAST_START_DATE, forecast_demand
from farehouse.plans.models.predictions import TRAIN_BEFORE, predict_tips
from farehouse.plans.models.tariff import fit_tariffs
from farehouse.sources.tables import read_trips, stream_table, table_path
from tests.made_up import format_time_of_day, make_dataframe, make_trip
from tests.support import assert_same_table, parsed_trips, collect_rows, run_sql

PLAUSIBLE_TRIP_FILTER = "pickup_at IS NOT NULL AND ride_seconds BETWEEN 1 AND 10800 AND trip_distance > 0 AND trip_distance <= 100"
TRAIN_FILTER = f"trip_date < DATE '{TRAIN_BEFORE}'"


@pytest.fixture(params=["tiny", "city"])
def realistic_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def test_tariff_fit_recovers_coefficients_and_is_null_when_underdetermined(spark):
    def make_priced_trip(color, miles, seconds):
        fare = 3 + 2 * miles + 0.25 * seconds / 60
        return make_trip(
            taxicolor=color,
            trip_distance=miles,
            durata_viaggio_secondi=seconds,
            fare_amount=fare,
        )

    rows = [make_priced_trip("exact", 1 + n % 7, 60 + n * 13) for n in range(100)]
    rows += [make_priced_trip("collinear", n / 10, n * 30) for n in range(1, 101)]
    rows += [make_priced_trip("constant", 0.7, 60 + n) for n in range(100)]
    rows += [make_priced_trip("rare", 1 + n % 7, 60 + n) for n in range(99)]
    fits = {
        color: estimates
        for color, _, *estimates in collect_rows(
            fit_tariffs(make_dataframe(spark, rows))
        )
    }
    assert fits == {
        "exact": pytest.approx([3, 2, 0.25, 0], abs=1e-6),
        "collinear": [None] * 4,
        "constant": [None] * 4,
    }


def test_duration_mae_is_at_most_half_of_median_baseline(spark, realistic_dir):
    scored = jobs.trip_duration_model(spark, realistic_dir).toPandas()
    median = np.median(
        parsed_trips(
            realistic_dir, "ride_seconds", f"{PLAUSIBLE_TRIP_FILTER} AND {TRAIN_FILTER}"
        )
    )
    mae = (scored.predicted_seconds - scored.ride_seconds).abs().mean()
    assert mae <= 0.5 * (median - scored.ride_seconds).abs().mean()


def test_duration_model_scores_every_plausible_holdout_trip(spark, any_dir):
    scored = collect_rows(jobs.trip_duration_model(spark, any_dir))
    columns = "pickup_at, pu_location_id, do_location_id, trip_distance, ride_seconds"
    expected = parsed_trips(
        any_dir, columns, f"{PLAUSIBLE_TRIP_FILTER} AND NOT {TRAIN_FILTER}"
    )
    assert Counter(row[:-1] for row in scored) == Counter(expected)
    assert all(0 < row[-1] < math.inf for row in scored)


@pytest.mark.parametrize(
    ("job", "answer", "changes"),
    [
        (
            jobs.trip_duration_model,
            "ride_seconds",
            {"durata_viaggio_secondi": (100, 900), "fare_amount": (1.0, 9.0)},
        ),
        (
            jobs.tip_likelihood_model,
            "tipped",
            {
                "tip_amount": (0.0, 5.0),
                "total_amount": (1.0, 9.0),
                "payment_type": ("2", "1"),
            },
        ),
    ],
)
def test_holdout_predictions_have_no_target_leakage(
    spark, tiny_dir, tmp_path, job, answer, changes
):
    def predict_variant(variant: int):
        is_holdout = col("trip_date") >= TRAIN_BEFORE
        overrides = {
            name: when(is_holdout, values[variant]).otherwise(col(name))
            for name, values in changes.items()
        }
        data_dir = f"{tmp_path}/{variant}"
        read_trips(spark, tiny_dir).withColumns(overrides).write.parquet(
            table_path(data_dir, "ready_trips")
        )
        return job(spark, data_dir).drop(answer)

    assert_same_table(predict_variant(0), predict_variant(1))


def test_saved_model_streaming_scores_match_batch_scores(spark, tiny_dir, tmp_path):
    batch_df = jobs.tip_likelihood_model(spark, tiny_dir, str(tmp_path))
    holdout_stream = stream_table(spark, tiny_dir, "ready_trips").where(
        f"NOT {TRAIN_FILTER}"
    )
    writer = predict_tips(holdout_stream, f"{tmp_path}/tip_model").writeStream.trigger(
        availableNow=True
    )
    writer.start(
        f"{tmp_path}/scored", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    assert_same_table(spark.read.parquet(f"{tmp_path}/scored"), batch_df)


def test_tip_model_meets_auc_threshold_and_is_calibrated(spark, realistic_dir):
    scored = jobs.tip_likelihood_model(spark, realistic_dir).toPandas()
    num_tipped = scored.tipped.sum()
    num_untipped = (~scored.tipped).sum()
    u_statistic = (
        scored.tip_probability.rank()[scored.tipped].sum()
        - num_tipped * (num_tipped + 1) / 2
    )
    assert u_statistic / (num_tipped * num_untipped) >= 0.62
    assert scored.tip_probability.mean() == pytest.approx(
        scored.tipped.mean(), abs=0.08
    )


def test_tip_model_scores_every_paid_holdout_trip(spark, any_dir):
    scored = collect_rows(jobs.tip_likelihood_model(spark, any_dir))
    paid_holdout_filter = f"NOT {TRAIN_FILTER} AND isfinite(fare_amount) AND fare_amount > 0 AND isfinite(tip_amount) AND tip_amount >= 0"
    columns = "trip_date, time_pu, pu_location_id, do_location_id, fare_amount, tip_amount > 0"
    assert Counter(row[:-1] for row in scored) == Counter(
        parsed_trips(any_dir, columns, paid_holdout_filter)
    )
    assert all(0 <= row[-1] <= 1 for row in scored)


def test_trip_type_imputation_meets_f1_threshold_for_booked_trips(spark, realistic_dir):
    scored = (
        jobs.trip_type_imputation(spark, realistic_dir)
        .where("trip_type IS NOT NULL")
        .toPandas()
    )
    booked = scored.trip_type == "2"
    predicted = scored.predicted_type == "2"
    assert 2 * (booked & predicted).sum() / (booked.sum() + predicted.sum()) >= 0.6


def test_trip_type_is_predicted_for_every_unlabelled_or_holdout_trip(spark, any_dir):
    scored = collect_rows(jobs.trip_type_imputation(spark, any_dir))
    scoring_filter = f"trip_type IS NULL OR (trip_type IN ('1', '2') AND ({TRAIN_FILTER}) IS NOT TRUE)"
    columns = "trip_date, time_pu, taxicolor, pu_location_id, do_location_id, trip_type"
    assert Counter(row[:-1] for row in scored) == Counter(
        parsed_trips(any_dir, columns, scoring_filter)
    )
    assert {row[-1] for row in scored} <= {"1", "2"}


def test_forecast_beats_seasonal_naive_baseline(spark, city_dir):
    counts = Counter(parsed_trips(city_dir, "pu_location_id, trip_date"))
    errors, naive_errors = [], []
    for location, day, actual, predicted in collect_rows(
        jobs.zone_demand_forecast(spark, city_dir)
    ):
        errors.append(predicted - actual)
        naive_errors.append(
            counts[
                location,
                FORECAST_START_DATE
                + timedelta((day - FORECAST_START_DATE).days % 7 - 7),
            ]
            - actual
        )
    assert np.linalg.norm(errors) <= 0.95 * np.linalg.norm(naive_errors)


def test_forecast_covers_every_known_location_and_day(spark, any_dir):
    counts = Counter(
        parsed_trips(
            any_dir,
            "pu_location_id, trip_date",
            "pu_location_id NOTNULL AND trip_date NOTNULL",
        )
    )
    known_locations = {
        location for location, day in counts if day < FORECAST_START_DATE
    }
    days = [FORECAST_START_DATE + timedelta(n) for n in range(28)]
    forecast = collect_rows(jobs.zone_demand_forecast(spark, any_dir))
    assert sorted(row[:3] for row in forecast) == sorted(
        (location, day, counts[location, day])
        for location in known_locations
        for day in days
    )
    assert all(0 <= row[3] < math.inf for row in forecast)


def test_forecast_ignores_future_data_and_is_robust_to_outliers(spark):
    baseline = [
        make_trip(trip_date=FORECAST_START_DATE - timedelta(days_ago))
        for days_ago in range(1, 85)
        for _ in range(4)
    ]
    spikes = [
        make_trip(trip_date=FORECAST_START_DATE + timedelta(offset))
        for offset in (-40, 0)
        for _ in range(500)
    ]
    predicted = (
        forecast_demand(make_dataframe(spark, baseline + spikes))
        .toPandas()
        .predicted_trips
    )
    assert predicted.between(3.5, 5).all()


def _check_hotspots(hotspots: pd.DataFrame, points: np.ndarray) -> None:
    hotspots = hotspots.sort_values("hotspot")
    centroids = hotspots[["longitude", "latitude"]].to_numpy()
    assert list(hotspots.hotspot) == list(
        range(1, min(20, len(np.unique(points, axis=0))) + 1)
    )
    assert centroids.tolist() == sorted(centroids.tolist())
    distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert list(hotspots.trips) == list(np.bincount(distances.argmin(axis=1)))
    assert np.allclose(
        hotspots.squared_distance,
        np.bincount(distances.argmin(axis=1), distances.min(axis=1)),
    )
    cluster_means = pd.DataFrame(points).groupby(distances.argmin(axis=1)).mean()
    assert np.allclose(centroids, cluster_means, rtol=0, atol=1e-9)
    assert (
        hotspots.squared_distance.sum()
        <= 0.05 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_hotspot_centroids_are_close_to_pickups(spark, realistic_dir):
    coordinates_query = "SELECT pickup_longitude x, pickup_latitude y FROM green_trips WHERE x <> 0 AND y <> 0"
    points = np.array(collect_rows(run_sql(coordinates_query, realistic_dir)))
    _check_hotspots(jobs.pickup_hotspots(spark, realistic_dir).toPandas(), points)


@pytest.mark.parametrize(
    "points",
    [
        pytest.param([(1.5, 2.5)] * 3, id="one place"),
        pytest.param(
            [(1.0 + n % 7, 2.0) for n in range(30)], id="fewer places than stands"
        ),
        pytest.param(
            [(1 + n * n * 1e-6, 2.0) for n in range(40)] + [(170.0, -80.0)],
            id="one far off",
        ),
    ],
)
def test_hotspots_handle_degenerate_points(spark, points):
    invalid_points = [
        (0.0, 1.0),
        (1.0, None),
        (math.nan, 1.0),
        (181.0, 1.0),
        (1.0, -math.inf),
    ]
    rows = [
        {"pickup_longitude": x, "pickup_latitude": y}
        for x, y in points + invalid_points
    ]
    _check_hotspots(
        find_hotspots(make_dataframe(spark, rows, "green_trips")).toPandas(),
        np.array(points),
    )


def test_zone_clusters_converge_and_are_compact(spark, realistic_dir):
    pickups = pd.DataFrame(
        parsed_trips(realistic_dir, "pu_location_id, ora_pu"),
        columns=["location", "hour"],
    ).dropna()
    hourly_counts = pd.crosstab(pickups.location.astype(int), pickups.hour)
    hourly_counts = hourly_counts[hourly_counts.sum(axis=1) >= 30]
    profiles = hourly_counts.div(hourly_counts.sum(axis=1), axis=0)
    clusters = (
        jobs.zone_profile_clusters(spark, realistic_dir)
        .toPandas()
        .set_index("pu_location_id")
        .sort_index()
    )
    assert clusters.trips.to_dict() == hourly_counts.sum(axis=1).to_dict()
    assert [
        min(members) for members in clusters.groupby("cluster_id").groups.values()
    ] == sorted(set(clusters.cluster_id))
    centroids = profiles.groupby(clusters.cluster_id).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()[None]) ** 2).sum(
        axis=2
    )
    assigned_distances = (
        (profiles.to_numpy() - centroids.loc[clusters.cluster_id].to_numpy()) ** 2
    ).sum(axis=1)
    assert len(centroids) == 4
    assert np.allclose(clusters.squared_distance, assigned_distances) and np.allclose(
        assigned_distances, distances.min(axis=1)
    )
    assert (
        assigned_distances.sum()
        <= 0.85 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_identical_profiles_share_a_cluster(spark):
    pickup_hours = {5: 8, 6: 8, 7: 20}
    rows = [
        make_trip(pu_location_id=location, time_pu=format_time_of_day(hour * 3600))
        for location, hour in pickup_hours.items()
        for _ in range(25 + location)
    ]
    rows += [
        make_trip(pu_location_id=9, time_pu=time)
        for time in ["8:00"] * 29 + ["25:00", None]
    ]
    assert sorted(collect_rows(cluster_zone_profiles(make_dataframe(spark, rows)))) == [
        (5, 30, 5, 0),
        (6, 31, 5, 0),
        (7, 32, 7, 0),
    ]


@pytest.mark.parametrize("job", [jobs.pickup_hotspots, jobs.zone_profile_clusters])
def test_empty_input_returns_no_clusters(spark, empty_dir, job):
    assert collect_rows(job(spark, empty_dir)) == []


def test_flags_injected_anomalies_and_few_other_trips(spark, city_dir):
    anomalies = {
        "distance for the route": {"trip_distance": 9_000.0},
        "duration for distance and hour": {"durata_viaggio_secondi": 70_000},
        "fare for the distance": {"fare_amount": 900.0, "total_amount": 903.3},
        "tip for the fare": {"tip_amount": 300.0, "total_amount": 311.3},
        "total for its components": {"total_amount": 133.0},
        "none": {},
    }
    injected_df = make_dataframe(
        spark,
        [make_trip(time_do=name, **overrides) for name, overrides in anomalies.items()],
    )
    scored = score_anomalies(
        read_trips(spark, city_dir).unionByName(injected_df)
    ).toPandas()
    flagged = scored[scored.time_do.isin(anomalies) & scored.suspicious]
    assert dict(zip(flagged.time_do, flagged.main_signal)) == {
        name: name for name in anomalies if name != "none"
    }
    assert scored.suspicious.mean() < 0.05


def test_every_trip_gets_a_finite_anomaly_score(spark, any_dir):
    scores = collect_rows(
        jobs.trip_anomaly_scores(spark, any_dir).select("anomaly_score")
    )
    assert len(scores) == len(parsed_trips(any_dir, "1"))
    assert all(0 <= score < math.inf for (score,) in scores)
