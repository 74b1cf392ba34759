"""Predict stay length by modelling its logarithm with additive room type, tenant and property effects.

Effects are stored as DataFrames rather than a coefficient vector, so the model scales to any number of tenants
and properties.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, greatest, lit, log

from roomnights.learning.features import (
    get_unambiguous_bookings,
    with_room_and_property_features,
)
from roomnights.models.occupancy import ACTIVE, has_nights
from roomnights.models.staging import Portfolio
from roomnights.operators.joins import skew_join
from roomnights.scratch import materialize

_FACTORS = ("room_type", "tenant_id", "property_id")
# Smoothing weight: each effect is shrunk towards zero by adding this many stays with a zero residual.
_PRIOR_STAYS = 10


def predict_stay_lengths(portfolio: Portfolio, cutoff: date) -> DataFrame:
    """Train on complete stays before ``cutoff``, then score later stays and all stays without a check-out."""
    is_training = coalesce(has_nights() & (col("check_in_date") < cutoff), lit(False))
    stays_df = get_unambiguous_bookings(portfolio.tenancies).filter(
        (col("status") == ACTIVE)
        & col("check_in_date").isNotNull()
        & coalesce(has_nights(), lit(True))
    )
    stays_df = with_room_and_property_features(
        materialize(stays_df, "stays"), portfolio
    )
    log_nights = log("nights").cast("decimal(12, 8)")
    agg_exprs = count("*").alias("stays"), F.sum(log_nights).alias("residual")
    residuals_df = materialize(
        stays_df.filter(is_training).groupBy(*_FACTORS).agg(*agg_exprs), "training"
    )
    global_mean = residuals_df.agg(_mean_residual(prior_stays=0)).first()[0] or 0

    # Decimal sums keep the fit deterministic regardless of aggregation order.
    residuals_df = residuals_df.withColumn(
        "residual", col("residual") - col("stays") * lit(global_mean)
    )
    scored_df = stays_df.filter(~is_training).withColumn("estimate", lit(global_mean))
    for factor in _FACTORS:
        effects_df = materialize(
            residuals_df.groupBy(factor).agg(
                _mean_residual(_PRIOR_STAYS).alias("effect")
            ),
            "effects",
        )
        residuals_df = (
            skew_join(residuals_df, effects_df, [factor], null_safe=True)
            .withColumn("residual", col("residual") - col("stays") * col("effect"))
            .drop("effect")
        )
        scored_df = (
            skew_join(scored_df, effects_df, [factor], "left", null_safe=True)
            .withColumn("estimate", col("estimate") + coalesce("effect", lit(0)))
            .drop("effect")
        )
    return scored_df.select(
        "tenancy_id",
        col("nights").alias("actual_nights"),
        greatest(exp("estimate"), lit(1.0)).alias("predicted_nights"),
    )


def _mean_residual(prior_stays: int) -> Column:
    return (F.sum("residual") / (F.sum("stays") + prior_stays)).cast("decimal(12, 8)")
