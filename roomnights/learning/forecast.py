"""Forecast each property's monthly occupancy with one linear model for the whole portfolio.

History is split into horizon-length blocks, counted back from the cutoff. Each month's features
use only data available at the start of its block. Training examples therefore match the
forecasting task, and stays on or after the cutoff cannot leak into the features.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    month,
    struct,
)

from roomnights.functions.dates import month_number
from roomnights.learning.features import get_property_cities
from roomnights.models.occupancy import property_months
from roomnights.models.staging import Portfolio
from roomnights.operators.joins import skew_join
from roomnights.scratch import materialize

_FEATURES = [
    "city_season",
    "level",
    "own_season",
    "momentum",
    "opening",
    "settling",
    "closing",
]
# Smoothing weight: each average is shrunk towards its parent by adding this many room-nights at the parent's rate.
_PRIOR_NIGHTS = 1_000
_MONTHLY_MOMENTUM_DECAY = 0.5


def backtest(portfolio: Portfolio, cutoff: date, horizon: int = 6) -> DataFrame:
    """Return predicted, actual and baseline (last known) rates for ``horizon`` months from the month of ``cutoff``."""
    monthly_df = (
        property_months(portfolio)
        .join(get_property_cities(portfolio.properties), "property_id")
        .withColumn("offset", month_number("month") - month_number(lit(cutoff)))
        .withColumns(
            {"block": floor(col("offset") / horizon), "month_of_year": month("month")}
        )
    )
    monthly_df = materialize(monthly_df, "property_months")
    is_training = col("block") < 0
    overall_rate, training_count = (
        monthly_df.filter(is_training)
        .agg(
            coalesce(
                F.sum("occupied_room_nights") / F.sum("available_room_nights"), lit(0.0)
            ),
            count("*"),
        )
        .first()
    )
    features_df = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        _with_features(monthly_df, overall_rate)
    )
    forecast_df = features_df.filter(col("block") == 0)
    if training_count == 0:
        forecast_df = forecast_df.withColumn("prediction", lit(overall_rate))
    else:
        regression = LinearRegression(
            labelCol="occupancy_rate", solver="normal", regParam=1e-3
        )
        forecast_df = regression.fit(
            materialize(features_df.filter(is_training), "training")
        ).transform(forecast_df)
    return forecast_df.select(
        "property_id",
        "month",
        col("occupancy_rate").alias("actual_rate"),
        coalesce("last_known.occupancy_rate", lit(overall_rate)).alias("baseline_rate"),
        F.round(least(greatest("prediction", lit(0.0)), lit(1.0)), 6).alias(
            "predicted_rate"
        ),
    )


def _with_features(monthly_df: DataFrame, overall_rate: float) -> DataFrame:
    """Add the feature columns. Opening and closing features derive from availability, which is known in advance."""
    season_keys = ["city", "month_of_year"]
    city_seasonality_df = (
        monthly_df.groupBy(*season_keys, "block")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("available_room_nights", "occupied_room_nights")
            ]
        )
        .select(
            *season_keys,
            "block",
            _smoothed_excess_rate(
                lit(overall_rate), _preceding_blocks_window(*season_keys)
            ).alias("city_season"),
        )
    )
    property_window = Window.partitionBy("property_id")
    history_window = _preceding_blocks_window("property_id")
    expected_rate = overall_rate + col("city_season")
    months_since_opening = col("offset") - F.min("offset").over(property_window)
    months_until_closing = F.max("offset").over(property_window) - col("offset")
    seasonal_window = _preceding_blocks_window("property_id", "month_of_year")
    last_known = F.max(
        struct("offset", "occupancy_rate", expected_rate.alias("usual_rate"))
    ).over(history_window)
    last_residual = (
        col("last_known.occupancy_rate") - col("last_known.usual_rate") - col("level")
    )
    decay = F.pow(
        lit(_MONTHLY_MOMENTUM_DECAY), col("offset") - col("last_known.offset")
    )
    return (
        skew_join(
            monthly_df, city_seasonality_df, [*season_keys, "block"], null_safe=True
        )
        .withColumns(
            {
                "level": _smoothed_excess_rate(expected_rate, history_window),
                "last_known": last_known,
                "opening": exp(-months_since_opening),
                "settling": exp(-months_since_opening / 3),
                "closing": exp(-months_until_closing),
            }
        )
        .withColumns(
            {
                "own_season": _smoothed_excess_rate(
                    expected_rate + col("level"), seasonal_window
                ),
                "momentum": coalesce(last_residual * decay, lit(0.0)),
            }
        )
    )


def _preceding_blocks_window(*keys: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rangeBetween(Window.unboundedPreceding, -1)
    )


def _smoothed_excess_rate(expected_rate: Column, history_window: WindowSpec) -> Column:
    """Return the actual minus the expected rate over ``history_window``, shrunk towards zero when data is sparse."""
    excess_nights = col("occupied_room_nights") - expected_rate * col(
        "available_room_nights"
    )
    excess_rate = F.sum(excess_nights).over(history_window) / (
        F.sum("available_room_nights").over(history_window) + _PRIOR_NIGHTS
    )
    return coalesce(excess_rate, lit(0.0))
