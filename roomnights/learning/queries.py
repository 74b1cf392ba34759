"""Queries that train and apply each ML model on a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roomnights.learning.cancellation import predict_cancellation_scores
from roomnights.learning.forecast import backtest
from roomnights.learning.segments import segment_by_seasonality
from roomnights.learning.stay_length import predict_stay_lengths
from roomnights.models.occupancy import property_months
from roomnights.models.staging import read_portfolio
from roomnights.sources.dataset import EXPORT_DATE


def occupancy_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Return each property's forecast and actual occupancy for the six months starting at the cutoff."""
    return backtest(read_portfolio(spark, data_dir), cutoff)


def cancellation_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Train a cancellation model on bookings before the cutoff and score those on or after it."""
    return predict_cancellation_scores(read_portfolio(spark, data_dir), cutoff)


def stay_length_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict the length of stays without a check-out, using complete stays on or after the cutoff as a test set."""
    return predict_stay_lengths(read_portfolio(spark, data_dir), cutoff)


def property_season_segments(
    spark: SparkSession, data_dir: str, export_date: date = EXPORT_DATE
) -> DataFrame:
    """Cluster properties into four segments by the seasonality of their historical occupancy."""
    return segment_by_seasonality(
        property_months(read_portfolio(spark, data_dir)), export_date.replace(day=1)
    )
