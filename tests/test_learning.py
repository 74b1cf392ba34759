"""Test the ML models for accuracy on held-out data and for target leakage."""

import numpy as np
import pytest

from roomnights.learning import queries
from roomnights.models.sql import PROPERTY_MONTHS, with_model_ctes
from tests.comparison import assert_same_rows, run_sql
from tests.datasets import EdgeCaseGenerator, make_property, make_room, make_stay

UNAMBIGUOUS_TENANCIES_SQL = "FROM (SELECT DISTINCT * FROM tenancies) QUALIFY count(*) OVER (PARTITION BY tenancy_id) = 1"
FORECAST_ROWS_SQL = with_model_ctes(
    """
    SELECT property_id, month, occupancy_rate AS actual_rate,
           coalesce((SELECT arg_max(occupancy_rate, month) FROM past WHERE past.property_id = months.property_id),
                    (SELECT sum(occupied_room_nights) / sum(available_room_nights) FROM past), 0) AS baseline_rate
    FROM months WHERE month BETWEEN '2025-07-01' AND '2025-12-01'""",
    months=PROPERTY_MONTHS,
    past="FROM months WHERE month < '2025-07-01'",
)
SCORED_BOOKINGS_SQL = with_model_ctes(
    f"""
    SELECT tenancy_id, status = 'cancelled' AS was_cancelled FROM ({UNAMBIGUOUS_TENANCIES_SQL})
    WHERE status IN ('active', 'cancelled') AND check_out_date > check_in_date AND check_in_date >= '2025-01-01'"""
)
PREDICTED_STAYS_SQL = with_model_ctes(
    f"""
    SELECT tenancy_id, check_out_date - check_in_date AS actual_nights FROM ({UNAMBIGUOUS_TENANCIES_SQL})
    WHERE status = 'active' AND check_in_date IS NOT NULL
      AND (check_out_date IS NULL OR actual_nights > 0 AND check_in_date >= '2025-01-01')"""
)
MEDIAN_NIGHTS_SQL = with_model_ctes(
    f"""
    SELECT median(check_out_date - check_in_date) FROM ({UNAMBIGUOUS_TENANCIES_SQL})
    WHERE status = 'active' AND check_out_date > check_in_date AND check_in_date < '2025-01-01'"""
)
OVERALL_RATE_SQL = with_model_ctes(
    "SELECT avg(is_occupied::INT) FROM property_nights WHERE night < '2025-07-01'"
)
SEASONAL_RATES_SQL = with_model_ctes("""
    SELECT property_id, list(rate ORDER BY month) AS rates
    FROM (SELECT property_id, month(night) AS month, count(*) FILTER (is_occupied) / count(*) AS rate
          FROM property_nights WHERE night < '2026-01-01' GROUP BY ALL)
    GROUP BY ALL HAVING count(*) = 12 ORDER BY property_id""")


def query_scalar(statement, data_dir):
    return run_sql(statement, data_dir)[0][0].as_py()


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "statement", "least", "greatest"),
    [
        pytest.param(
            queries.occupancy_forecast, FORECAST_ROWS_SQL, 0, 1, id="forecast"
        ),
        pytest.param(
            queries.cancellation_risk, SCORED_BOOKINGS_SQL, 0, 1, id="cancellation"
        ),
        pytest.param(
            queries.stay_length_prediction, PREDICTED_STAYS_SQL, 1, 1_000, id="length"
        ),
    ],
)
def test_eligible_rows_get_predictions_within_bounds(
    spark, request, folder, query, statement, least, greatest
):
    data_dir = request.getfixturevalue(folder)
    result = query(spark, data_dir).toArrow()
    assert_same_rows(
        result.remove_column(result.num_columns - 1), run_sql(statement, data_dir)
    )
    assert all(
        least <= prediction <= greatest for prediction in result.columns[-1].to_pylist()
    )


@pytest.mark.parametrize("opening", ["2023-07-01", "2024-07-01"])
def test_forecast_distinguishes_full_and_vacant_properties_with_short_history(
    spark, folder_of, opening
):
    data_dir = folder_of(
        raw_properties=[
            make_property(name, opening, "2026-12-31") for name in ("full", "empty")
        ],
        raw_rooms=[make_room(name, name) for name in ("full", "empty")],
        raw_tenancies=[make_stay("t", opening, "2027-01-01", "full")],
    )
    forecast = queries.occupancy_forecast(spark, data_dir).collect()
    assert len(forecast) == 12 and all(
        abs(row.predicted_rate - row.actual_rate) < 0.25 for row in forecast
    )


def test_bookings_are_scored_without_training_data(spark, folder_of):
    data_dir = folder_of(
        raw_tenancies=[make_stay("t", "2025-05-01", "2025-05-09", room=None)]
    )
    assert queries.cancellation_risk(spark, data_dir).first().cancel_probability == 0.5
    assert queries.stay_length_prediction(spark, data_dir).first().predicted_nights == 1


@pytest.mark.parametrize(
    ("query", "cutoff", "change", "key"),
    [
        (
            queries.occupancy_forecast,
            "2025-07-01",
            {"status": "cancelled"},
            ["property_id", "month"],
        ),
        (
            queries.cancellation_risk,
            "2025-01-01",
            {"status": "cancelled"},
            ["tenancy_id"],
        ),
        (
            queries.stay_length_prediction,
            "2025-01-01",
            {"checkOutDate": "2027-06-01"},
            ["tenancy_id"],
        ),
    ],
)
def test_no_target_leakage_on_or_after_cutoff(
    spark, folder_of, query, cutoff, change, key
):
    tables = EdgeCaseGenerator(seed=4).tables()
    stays = [
        row | {"_id": f"t{index}"}
        for index, row in enumerate(tables["raw_tenancies"])
        if len(row["checkInDate"] or "") == len(row["checkOutDate"] or "") == 10
        and row["checkInDate"] < row["checkOutDate"]
    ]
    changed = [
        (
            row | change
            if row["checkInDate"] >= cutoff and row["status"] == "active"
            else row
        )
        for row in stays
    ]
    data_dirs = [
        folder_of(**tables | {"raw_tenancies": rows}) for rows in (stays, changed[::-1])
    ]
    before, after = [query(spark, data_dir).toArrow() for data_dir in data_dirs]
    compared_columns = [*key, before.column_names[-1]]
    assert before.num_rows > 10
    assert_same_rows(after.select(compared_columns), before.select(compared_columns))


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_forecast_beats_last_rate_and_overall_rate_baselines(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    forecast = queries.occupancy_forecast(spark, data_dir).toArrow().to_pandas()

    def rmse(predicted):
        return np.sqrt(np.mean((predicted - forecast.actual_rate) ** 2))

    baseline_rmse = min(
        rmse(forecast.baseline_rate), rmse(query_scalar(OVERALL_RATE_SQL, data_dir))
    )
    assert rmse(forecast.predicted_rate) <= 0.97 * baseline_rmse


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_cancellation_scores_meet_auc_and_calibration_thresholds(
    spark, request, folder
):
    scores = (
        queries.cancellation_risk(spark, request.getfixturevalue(folder))
        .toArrow()
        .to_pandas()
    )
    positive_ranks = scores.cancel_probability.rank()[scores.was_cancelled]
    roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(scores) - len(positive_ranks)
    )
    assert roc_auc >= 0.68
    assert scores.cancel_probability.mean() == pytest.approx(
        scores.was_cancelled.mean(), abs=0.04
    )


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_stay_length_prediction_beats_median_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    stays = (
        queries.stay_length_prediction(spark, data_dir).toArrow().to_pandas().dropna()
    )

    def log_mae(predicted):
        return np.mean(np.abs(np.log(predicted / stays.actual_nights)))

    assert log_mae(stays.predicted_nights) <= 0.93 * log_mae(
        query_scalar(MEDIAN_NIGHTS_SQL, data_dir)
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir", "large_dir"])
def test_segments_have_low_inertia_and_match_nearest_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = (
        queries.property_season_segments(spark, data_dir)
        .orderBy("property_id")
        .toArrow()
        .to_pandas()
    )
    expected = run_sql(SEASONAL_RATES_SQL, data_dir)
    rates = np.array(expected["rates"].to_pylist())
    profiles = rates - rates.mean(axis=1, keepdims=True)
    centroids = np.array(
        [profiles[actual.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)

    assert list(actual.property_id) == expected["property_id"].to_pylist()
    assert list(actual.peak_month) == list(rates.argmax(axis=1) + 1)
    assert list(actual.segment.drop_duplicates()) == [0, 1, 2, 3]
    assert list(actual.distance) == pytest.approx(
        distances[actual.index, actual.segment]
    )
    assert np.mean(distances.argmin(axis=1) == actual.segment) >= 0.98
    assert np.sum(actual.distance**2) <= 0.8 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )


def test_segments_are_empty_without_full_year_of_data(spark, empty_dir):
    assert queries.property_season_segments(spark, empty_dir).isEmpty()
