"""Predict booking cancellations with logistic regression on stay length, room, location and tenant features.

Overlap with another booking is highly predictive but deliberately excluded to avoid target leakage:
the other booking was usually made because this one had already been cancelled.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log

from roomnights.learning.features import (
    get_unambiguous_bookings,
    with_room_and_property_features,
)
from roomnights.models.occupancy import ACTIVE, CANCELLED, has_nights
from roomnights.models.staging import Portfolio
from roomnights.scratch import materialize

_FEATURES = ["log_nights", "room_type", "city", "has_room"]
_HASHED_FEATURES, _HASHED_TENANTS = 2**12, 2**16
_TYPICAL_NIGHTS = 30
# A fixed L2 penalty shrinks estimates for cities and tenants with few bookings toward the mean.
_REGULARIZATION_STRENGTH = 20


def predict_cancellation_scores(portfolio: Portfolio, cutoff: date) -> DataFrame:
    """Train on the bookings that check in before ``cutoff`` and score the rest."""
    is_training = col("check_in_date") < cutoff
    bookings = get_unambiguous_bookings(portfolio.tenancies).filter(
        col("status").isin(ACTIVE, CANCELLED) & has_nights()
    )
    examples = with_room_and_property_features(
        materialize(bookings, "bookings"), portfolio
    ).withColumns(
        {
            "was_cancelled": col("status") == CANCELLED,
            "log_nights": F.round(log(col("nights") / _TYPICAL_NIGHTS), 1),
            "has_room": col("property_id").isNotNull(),
        }
    )
    # Aggregate identical examples into weighted rows so that each optimizer iteration scans less data.
    label = col("was_cancelled").cast("double").alias("label")
    weighted_examples = (
        examples.filter(is_training).groupBy(label, *_FEATURES, "tenant_id").count()
    )
    training_df = materialize(
        weighted_examples.sortWithinPartitions(*weighted_examples.columns), "training"
    )
    scoring_df = examples.filter(~is_training)

    cancelled_count, total_count = training_df.agg(
        F.sum(col("label") * col("count")), F.sum("count")
    ).first()
    if not cancelled_count or cancelled_count == total_count:
        probability = lit(((cancelled_count or 0) + 1) / ((total_count or 0) + 2))
    else:
        regression = LogisticRegression(
            weightCol="count",
            regParam=_REGULARIZATION_STRENGTH / total_count,
            standardization=False,
            maxIter=30,
        )
        scoring_df = regression.fit(_with_features(training_df)).transform(
            _with_features(scoring_df)
        )
        probability = vector_to_array(col("probability"))[1]
    # Round to remove floating-point noise that depends on task completion order.
    return scoring_df.select(
        "tenancy_id",
        "was_cancelled",
        F.round(probability, 6).alias("cancel_probability"),
    )


def _with_features(examples: DataFrame) -> DataFrame:
    """Add the feature vector.

    High-cardinality tenant ids are hashed separately to avoid collisions with cities and room types.
    """
    for output_column, input_columns, num_features in (
        ("booking", _FEATURES, _HASHED_FEATURES),
        ("tenant", ["tenant_id"], _HASHED_TENANTS),
    ):
        examples = FeatureHasher(
            inputCols=input_columns, outputCol=output_column, numFeatures=num_features
        ).transform(examples)
    return VectorAssembler(
        inputCols=["booking", "tenant"], outputCol="features"
    ).transform(examples)
