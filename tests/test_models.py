"""Validate fitted models against reference solutions or by their accuracy on held-out data."""

from datetime import timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, second, when

from roompulse.models import (
    anomalies,
    baselines,
    calibration,
    clusters,
    forecasts,
    imputation,
)
from roompulse.models.dynamics import HUMIDITY_WEIGHTS, TEMPERATURE_WEIGHTS
from roompulse.models.regression import fit_huber
from roompulse.plans import models
from roompulse.plans.common_sql import ENRICHED_READINGS
from roompulse.plans.inputs import read_climate_logs
from roompulse.schemas import ROOM, SENSOR
from roompulse.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    at,
    group_rows,
    compute_minute_means,
    points,
    records,
    table,
    values,
    write_tables,
)

SINGLE_AND_MULTI_TASK = pytest.mark.parametrize("rows_per_task", [10**6, 100])


@pytest.mark.parametrize("bins_per_doubling", [baselines.BINS_PER_DOUBLING, 4])
def test_sigma_clipped_baselines(spark, awkward, bins_per_doubling):
    # Synthetic rooms: heavy tails on both sides of zero, values differing only in low-order bits, and extreme floats.
    synthetic_series = {
        "tails": np.random.default_rng(3).standard_t(3, 400),
        "narrow": [20 + step * 2**-19 for step in [0, 1, 2] * 20 + [40]],
        "huge": [3e38] * 30 + [-3e38, 0.0],
    }
    readings, expected = list(awkward["readings"]), {}
    for room, series in synthetic_series.items():
        readings += [
            {**readings[0], "room": room, "temperature": value}
            for value in np.float32(series).tolist()
        ]
    for room, rows in group_rows(
        [row for row in readings if row["temperature"] is not None], ROOM
    ).items():
        inliers = np.array([row["temperature"] for row in rows])
        n_passes = 0
        while (
            is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-6
        ).any():
            inliers = inliers[~is_outlier]
            n_passes = n_passes + 1
        expected[room] = pytest.approx(
            (
                len(inliers),
                len(rows) - len(inliers),
                inliers.mean(),
                inliers.std(),
                n_passes,
            )
        )

    result = baselines.sigma_clipped_baselines(
        table(spark, "readings", readings), bins_per_doubling=bins_per_doubling
    )
    actual = values(result, *result.columns)
    assert len(actual) == len(expected)
    assert {row[:3]: row[3:] for row in actual} == expected


@SINGLE_AND_MULTI_TASK
def test_calibration_offsets(spark, awkward, awkward_dir, rows_per_task):
    minute_means = compute_minute_means(awkward["readings"], [*ROOM, "sensor"])
    by_sensor = group_rows(minute_means, SENSOR)
    sensors = list(by_sensor)
    room_minutes = list(group_rows(minute_means, [*ROOM, "ts"]))
    design = np.zeros((len(minute_means), len(sensors) + len(room_minutes)))
    for design_row, observation in zip(design, minute_means):
        design_row[sensors.index(tuple(observation[name] for name in SENSOR))] = 1
        design_row[
            len(sensors)
            + room_minutes.index(tuple(observation[name] for name in [*ROOM, "ts"]))
        ] = 1
    targets = [observation["temperature"] for observation in minute_means] + [0] * len(
        sensors
    )
    offsets = np.linalg.lstsq(
        np.vstack([design, np.eye(len(sensors), design.shape[1])]), targets
    )[0]

    result = calibration.estimate_sensor_offsets(
        read_table(spark, awkward_dir, "readings"), rows_per_task
    )
    assert {row[:3]: row[3:] for row in values(result, *result.columns)} == {
        sensor: pytest.approx((len(by_sensor[sensor]), offset), abs=1e-3)
        for sensor, offset in zip(sensors, offsets)
    }


def pair_consecutive_readings(data_dir: str, measure: str) -> list[dict]:
    series = points(
        run_sql(
            data_dir, f"WITH {ENRICHED_READINGS} SELECT * FROM in_context"
        ).to_pylist(),
        measure,
    )
    by_sensor_and_ts = group_rows(series, [*SENSOR, "ts"])
    return [
        {**row, "previous": previous}
        for (*sensor, ts), [row] in by_sensor_and_ts.items()
        for previous in by_sensor_and_ts.get((*sensor, ts - timedelta(seconds=5)), [])
    ]


def solve_ridge_exactly(
    features: list[list[float]], targets: list[float], prior: list[float]
) -> list[float]:
    """Return the ridge weights and RMSE, using Gauss-Jordan elimination in exact rational arithmetic."""
    to_fractions = np.vectorize(Fraction, otypes=[object])
    features = to_fractions(features)
    targets = to_fractions(targets)
    n_weights = len(prior)
    augmented = np.column_stack(
        [
            features.T @ features + to_fractions(np.eye(n_weights)),
            features.T @ targets + to_fractions(prior),
        ]
    )
    for i in range(n_weights):
        pivot_row = augmented[i] / augmented[i, i]
        augmented -= np.outer(augmented[:, i], pivot_row)
        augmented[i] = pivot_row
    residuals = features @ augmented[:, -1] - targets
    return [
        *map(float, augmented[:, -1]),
        float(residuals @ residuals / len(residuals)) ** 0.5,
    ]


@pytest.mark.parametrize("strong_level", [2, 2**31 - 1])
def test_room_thermal_models(spark, awkward, tmp_path, strong_level):
    commands = [
        {
            **row,
            **{name: strong_level for name in ("heating", "cooling") if row[name] == 2},
        }
        for row in awkward["hvac_log"]
    ]
    data_dir = write_tables(tmp_path, {**awkward, "hvac_log": commands})
    valid_steps = [
        step
        for step in pair_consecutive_readings(data_dir, "temperature")
        if step["room"] == step["previous"]["room"]
        and abs(step["temperature"] - step["previous"]["temperature"]) <= 10
    ]
    expected = {}
    for room, steps in group_rows(valid_steps, ROOM).items():
        if len(steps) >= 20:
            features = [
                [
                    1,
                    s["previous"]["temperature"],
                    s["tempc"],
                    s["heating"],
                    s["cooling"],
                ]
                for s in steps
            ]
            fit = solve_ridge_exactly(
                features,
                [step["temperature"] for step in steps],
                list(TEMPERATURE_WEIGHTS.values()),
            )
            expected[room] = pytest.approx((len(steps), *fit), abs=1e-8)

    result = models.fit_room_thermal_models(spark, data_dir)
    assert expected
    assert {row[:3]: row[3:] for row in values(result, *result.columns)} == expected


def huber_loss(features, targets, weights) -> float:
    abs_residuals = np.abs(targets - features @ weights)
    return np.where(
        abs_residuals <= 1, abs_residuals**2 / 2, abs_residuals - 0.5
    ).mean()


def minimize_huber_loss(features, targets) -> float:
    """Return the minimum Huber loss, found by many rounds of iteratively reweighted least squares (IRLS)."""
    scale = np.ones(len(targets))
    for _ in range(2_000):
        weights = np.linalg.lstsq(features * scale[:, None], targets * scale)[0]
        scale = np.maximum(np.abs(targets - features @ weights), 1) ** -0.5
    return huber_loss(features, targets, weights)


def test_humidity_model_minimizes_huber_loss(spark, awkward_dir):
    steps = pair_consecutive_readings(awkward_dir, "humidity")
    features = np.array(
        [
            [1, s["previous"]["humidity"], s["outdoor_humidity"], s["ventilation"]]
            for s in steps
        ]
    )
    targets = np.array([step["humidity"] for step in steps])

    [model] = records(models.robust_humidity_model(spark, awkward_dir))
    assert model["n_steps"] == len(steps)
    assert model["mean_loss"] == pytest.approx(
        huber_loss(features, targets, [model[name] for name in HUMIDITY_WEIGHTS])
    )
    assert model["mean_loss"] <= minimize_huber_loss(features, targets) * (1 + 1e-6)


@pytest.mark.parametrize(("noise", "huge"), [(0.3, 2.0**31), (500.0, 1.0), (0.0, 1.0)])
def test_regression_handles_collinear_extreme_and_noisy_inputs(spark, noise, huge):
    rng = np.random.default_rng(4)
    level = np.where(rng.random(400) < 0.02, huge, rng.integers(0, 5, 400))
    features = np.column_stack(
        [np.ones(400), rng.normal(50, 5, 400), np.full(400, 50.0), level]
    )
    targets = (
        3
        + 0.7 * features[:, 1]
        - np.minimum(level, 5)
        + noise * rng.standard_cauchy(400)
    )
    train_df = spark.createDataFrame(
        np.column_stack([targets, features[:, 1:]]).tolist(), ["y", "a", "b", "c"]
    )

    model = fit_huber(
        train_df,
        col("y"),
        {name: col(name) for name in "abc"},
        start={"c": -1.0},
        tolerance=1e-7,
    )
    assert (
        model.mean_loss <= minimize_huber_loss(features, targets) * (1 + 1e-4) + 1e-12
    )


def test_forecasts_outperform_persistence_baseline(spark, larger_sample_dir):
    rows = records(models.forecast_room_temperature(spark, larger_sample_dir))
    readings = run_sql(larger_sample_dir, "SELECT * FROM readings").to_pylist()
    test_dates = sorted({row["ts"].date() for row in readings})[-3:]
    means = {
        key: row["temperature"]
        for key, [row] in group_rows(
            compute_minute_means(readings, ROOM), [*ROOM, "ts"]
        ).items()
    }
    assert sorted(tuple(row.values())[:-1] for row in rows) == sorted(
        (*room, minute, means[*room, minute - timedelta(minutes=1)], mean)
        for (*room, minute), mean in means.items()
        if minute.date() in test_dates
        and (*room, minute - timedelta(minutes=1)) in means
    )
    mae = {
        name: np.mean([abs(row[name] - row["actual"]) for row in rows])
        for name in ("predicted", "previous")
    }
    assert mae["predicted"] < 0.9 * mae["previous"]


def test_breached_minutes_have_higher_predicted_risk(spark, larger_sample_dir):
    rows = records(models.predict_comfort_breach(spark, larger_sample_dir))
    positives, negatives = (
        np.array([row["risk"] for row in rows if row["breached"] == label])
        for label in (True, False)
    )
    assert all(0 <= row["risk"] <= 1 for row in rows)
    assert (positives[:, None] > negatives).mean() > 0.8


def test_forecasts_and_risks_do_not_leak_future_data(spark, awkward_dir):
    cutoff = at(3_540)
    logs = read_climate_logs(spark, awkward_dir)
    ranges = read_table(spark, awkward_dir, "comfort_ranges")
    perturbed = [
        log.withColumn(
            name, when(col("ts") >= cutoff, col(name) - 3).otherwise(col(name))
        )
        for log, name in zip(logs, ("temperature", "tempc", "heating"))
    ]

    def collect_through_cutoff(result, column):
        rows = (
            result.filter(col("minute_start") <= cutoff)
            .select(*ROOM, "minute_start", column)
            .toArrow()
        )
        assert cutoff in rows["minute_start"].to_pylist()
        return rows

    predictions = [
        collect_through_cutoff(forecasts.forecast_temperatures(*inputs), "predicted")
        for inputs in (logs, perturbed)
    ]
    assert_same_rows(*predictions)
    assert_same_rows(
        *[
            collect_through_cutoff(forecasts.predict_breach_risks(r, ranges, w), "risk")
            for r, w, _ in (logs, perturbed)
        ]
    )


def test_humidity_imputation_outperforms_room_mean(spark, larger_sample_dir):
    estimates = {
        row["seq"]: row
        for row in records(models.impute_missing_humidity(spark, larger_sample_dir))
    }
    expected = run_sql(
        larger_sample_dir,
        """SELECT seq, humidity, avg(humidity) FILTER (second(ts) >= 5) OVER (PARTITION BY area, building, room) AS mean
           FROM readings QUALIFY humidity IS NULL OR second(ts) < 5""",
    ).to_pylist()
    assert {seq: row["actual"] for seq, row in estimates.items()} == {
        row["seq"]: row["humidity"] for row in expected
    }
    assert np.isfinite([row["estimate"] for row in estimates.values()]).all()

    held_out = [
        row
        for row in expected
        if row["humidity"] is not None and row["mean"] is not None
    ]
    model_error = sum(
        abs(estimates[row["seq"]]["estimate"] - row["humidity"]) for row in held_out
    )
    assert model_error < 0.4 * sum(
        abs(row["mean"] - row["humidity"]) for row in held_out
    )


def test_held_out_humidity_does_not_leak_into_estimates(spark, awkward_dir):
    readings, reports, _ = read_climate_logs(spark, awkward_dir)
    perturbed = readings.withColumn(
        "humidity", col("humidity") + when(second("ts") < 5, 30).otherwise(0)
    )
    assert_same_rows(
        *[
            imputation.held_out_estimates(df, reports).drop("actual")
            for df in (readings, perturbed)
        ]
    )


def test_climate_clusters_are_near_optimal(spark, larger_sample_dir):
    rooms = records(models.cluster_room_climates(spark, larger_sample_dir))
    features = np.array([[room[name] for name in clusters.FEATURES] for room in rooms])
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(seed):
        labels = np.random.default_rng(seed).integers(0, 4, len(features))
        for _ in range(30):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    assignments = np.array([room["cluster"] for room in rooms])
    assert set(assignments) == {0, 1, 2, 3}
    assert (compute_squared_distances(assignments).argmin(axis=1) == assignments).all()
    assert compute_squared_distances(assignments).min(axis=1).sum() <= 1.2 * min(
        map(compute_kmeans_cost, range(100))
    )


@pytest.mark.parametrize(
    "temperatures", [[20.0], [20.0] * 3, [20.0] * 50 + [20.000002, 20.000004, 90.0]]
)
def test_cluster_count_matches_number_of_distinct_room_climates(spark, temperatures):
    rows = [
        {"room": str(i), "ts": at(0), "temperature": t, "humidity": 40.1}
        for i, t in enumerate(temperatures)
    ]
    assert len(
        set(
            values(
                clusters.cluster_rooms_by_climate(table(spark, "readings", rows)),
                "cluster",
            )
        )
    ) == len(set(temperatures))


def test_faulty_sensors_rank_highest_with_expected_symptom(spark):
    rng = np.random.default_rng(6)
    room_temperatures = 21 + 4 * np.sin(np.arange(100) / 15)
    faults = {
        "frozen": lambda step: {"temperature": 21.0},
        "glitchy": lambda step: {"temperature": 85.0} if step % 10 == 0 else {},
        "biased": lambda step: {
            "temperature": rng.normal(room_temperatures[step] + 3, 0.1)
        },
        "dry": lambda step: {"humidity": None},
    }
    rows = [
        {
            "sensor": sensor,
            "ts": at(5 * step),
            "temperature": rng.normal(room_temperatures[step], 0.1),
            "humidity": rng.normal(50, 0.3),
            **faults.get(sensor, lambda step: {})(step),
        }
        for sensor in [*faults, *map(str, range(20))]
        for step in range(100)
    ]
    scores = anomalies.anomaly_scores(
        table(spark, "readings", rows),
        table(spark, "weather_reports", []),
        table(spark, "hvac_log", []),
    )
    top_ranked = dict(values(scores.filter("place <= 4"), "sensor", "main_symptom"))
    assert top_ranked.keys() == faults.keys()
    assert (top_ranked["frozen"], top_ranked["biased"], top_ranked["dry"]) == (
        "frozen_share",
        "peer_gap",
        "missing_share",
    )


def test_risk_falls_back_to_base_rate_and_warns_without_training_breaches(
    spark, tmp_path
):
    readings = [
        {"ts": at(day * 86_400 + 60 * minute), "temperature": 21.0}
        for day in range(4)
        for minute in range(5)
    ]
    data_dir = write_tables(
        tmp_path, {"readings": readings, "comfort_ranges": [], "weather_reports": []}
    )
    with pytest.warns(UserWarning, match="base rate"):
        risks = values(models.predict_comfort_breach(spark, data_dir), "risk")
    # Four training minutes times two range bounds give eight examples, so the smoothed rate per bound is 1/10.
    assert risks == [(pytest.approx(1 - 0.9**2),)] * 12
