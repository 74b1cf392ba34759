"""Point-in-time occupancy metrics, based on historical state or the data available at an earlier date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from roomnights.functions.dates import ceil_to_utc_date, utc_midnight, utc_date
from roomnights.history.current import PRECEDENCE, union_versions
from roomnights.models.availability import (
    BY_LISTING,
    WHOLE_PORTFOLIO,
    compute_room_availability,
)
from roomnights.models.mart import MART_KEY
from roomnights.models.occupancy import (
    count_nights,
    split_spells_by_month,
    occupancy_rate,
    compute_spells_in_windows,
    get_valid_stays,
)
from roomnights.models.staging import Portfolio, stage
from roomnights.operators import intervals
from roomnights.operators.intervals import END, START
from roomnights.operators.joins import skew_join, union_all
from roomnights.operators.versions import latest
from roomnights.sources.schemas import RAW_ID, TENANCIES


def find_restatements(
    published: Portfolio, corrected_tenancies: DataFrame, cutoff: date
) -> DataFrame:
    """Return the mart rows before ``cutoff`` whose occupied nights change with the corrected tenancies."""
    windows = intervals.clip(
        compute_room_availability(published.properties, published.rooms, BY_LISTING),
        end=cutoff,
    )
    combined_spells = union_all(
        compute_spells_in_windows(windows, tenancies).withColumn(
            "is_corrected", lit(is_corrected)
        )
        for is_corrected, tenancies in (
            (False, published.tenancies),
            (True, corrected_tenancies),
        )
    )
    corrected = col("is_corrected")
    occupied = col("is_occupied")
    metric_conditions = {
        "available_room_nights": ~corrected,
        "published_occupied": ~corrected & occupied,
        "corrected_occupied": corrected & occupied,
    }
    return (
        split_spells_by_month(combined_spells)
        .groupBy(*MART_KEY)
        .agg(
            *[
                intervals.sum_nights(condition).alias(name)
                for name, condition in metric_conditions.items()
            ]
        )
        .withColumn(
            "night_change", col("corrected_occupied") - col("published_occupied")
        )
        .filter(col("night_change") != 0)
        .withColumn("rate_change", col("night_change") / col("available_room_nights"))
    )


def compute_occupancy_since_activation(
    portfolio: Portfolio, room_edits: DataFrame
) -> DataFrame:
    """Compute the mart counting each room from its first edit, alongside a baseline counted from the lease start."""
    activations = room_edits.groupBy("room_id").agg(
        utc_date(F.min("updated_at")).alias("activated_on")
    )
    windows = compute_room_availability(
        portfolio.properties, portfolio.rooms, BY_LISTING
    )
    room_spells = compute_spells_in_windows(
        skew_join(windows, activations, ["room_id"], "left"), portfolio.tenancies
    )
    active_nights = greatest(datediff(END, greatest(START, "activated_on")), lit(0))
    return (
        split_spells_by_month(room_spells)
        .groupBy(*MART_KEY)
        .agg(
            intervals.sum_nights().alias("assumed_room_nights"),
            (intervals.sum_nights(col("is_occupied")) / intervals.sum_nights()).alias(
                "assumed_rate"
            ),
            F.sum(active_nights).alias("available_room_nights"),
            F.sum(when(col("is_occupied"), active_nights).otherwise(0)).alias(
                "occupied_room_nights"
            ),
        )
        .withColumn("occupancy_rate", occupancy_rate())
    )


def compute_occupancy_by_historic_room_type(
    portfolio: Portfolio, room_edits: DataFrame
) -> DataFrame:
    """Compute monthly occupancy by the room type in effect at the start of each night (null if unknown)."""
    typed_windows = intervals.intersect(
        compute_room_availability(
            portfolio.properties, portfolio.rooms, WHOLE_PORTFOLIO
        ),
        _build_room_type_intervals(room_edits),
        ["room_id"],
        "left",
    )
    room_spells = compute_spells_in_windows(typed_windows, portfolio.tenancies)
    return count_nights(
        intervals.split_by_period(room_spells, "month"), ["month", "room_type"]
    )


def compute_booked_nights_as_of(
    properties: DataFrame,
    rooms: DataFrame,
    raw_tenancies: DataFrame,
    changes: DataFrame,
    as_of_dates: Sequence[date],
    year: int,
) -> DataFrame:
    """Compute monthly booked occupancy and pickup for ``year`` from the data ingested before each as-of date."""
    as_of_dates = sorted(set(as_of_dates))
    period = date(year, 1, 1), date(year + 1, 1, 1)
    windows = intervals.clip(
        compute_room_availability(properties, rooms, WHOLE_PORTFOLIO), *period
    )
    windows = windows.withColumn("as_of_date", explode(lit(as_of_dates)))
    stays = _get_stays_as_of(
        union_versions(raw_tenancies, changes), as_of_dates, period
    )
    room_spells = intervals.tile(
        windows, stays, ["as_of_date", "room_id"], "is_occupied"
    )
    booked = col("booked_room_nights")
    return (
        count_nights(
            intervals.split_by_period(room_spells, "month"), ["as_of_date", "month"]
        )
        .withColumnsRenamed(
            {
                "occupied_room_nights": "booked_room_nights",
                "occupancy_rate": "booked_rate",
            }
        )
        .withColumn(
            "pickup_nights",
            booked
            - lag(booked).over(Window.partitionBy("month").orderBy("as_of_date")),
        )
    )


def _build_room_type_intervals(room_edits: DataFrame) -> DataFrame:
    """Build room type validity intervals for each room with edits, contiguous and unbounded at both ends."""
    by_day = Window.partitionBy("room_id").orderBy(START)
    dated_edits = room_edits.select(
        "room_id", ceil_to_utc_date("updated_at").alias(START), *PRECEDENCE, "room_type"
    )
    type_changes = (
        latest(dated_edits, ["room_id", START], PRECEDENCE)
        .withColumn(
            "differs", ~col("room_type").eqNullSafe(lag("room_type").over(by_day))
        )
        .filter("differs")
        .withColumns(
            {
                "next_start": lead(START).over(by_day),
                "is_first": lag(START).over(by_day).isNull(),
            }
        )
    )
    min_date, max_date = intervals.unbounded_interval().values()
    typed = struct(START, coalesce("next_start", max_date).alias(END), "room_type")
    untyped = struct(
        min_date.alias(START),
        col(START).alias(END),
        lit(None).cast("string").alias("room_type"),
    )
    periods = inline(array(typed, when(col("is_first"), untyped)))
    return type_changes.select("room_id", periods).filter(col(START) < col(END))


def _get_stays_as_of(
    versions: DataFrame, as_of_dates: Sequence[date], period: tuple[date, date]
) -> DataFrame:
    """Return the stays that were current at each ``as_of_date``, clipped to ``period``.

    Versions are first deduplicated by id and the earliest as-of date they were known at, so heavily
    duplicated ids cannot skew a join or window. Ids that never had a night in the period are not ranked.
    """

    def get_stays_in_period(df: DataFrame, *extra_cols: str) -> DataFrame:
        return intervals.clip(
            get_valid_stays(stage(df, TENANCIES, extra_cols)), *period
        )

    relevant_ids = (
        get_stays_in_period(versions).select(col("tenancy_id").alias(RAW_ID)).distinct()
    )
    ingested = col("ingested_at")
    known_from = coalesce(
        *[
            when(ingested.isNull() | (ingested < utc_midnight(day)), day)
            for day in as_of_dates
        ]
    )
    by_date = Window.partitionBy(RAW_ID).orderBy("known_from")
    effective_versions = (
        versions.groupBy(RAW_ID, known_from.alias("known_from"))
        .agg(F.max(struct(*versions.columns)).alias("version"))
        .filter(col("known_from").isNotNull())
        .join(relevant_ids, RAW_ID)
        .withColumns(
            {
                "version": F.max("version").over(by_date),
                "known_until": lead("known_from").over(by_date),
            }
        )
        .select("version.*", "known_from", "known_until")
    )
    as_of = col("as_of_date")
    return (
        get_stays_in_period(effective_versions, "known_from", "known_until")
        .withColumn("as_of_date", explode(lit(list(as_of_dates))))
        .filter(
            (as_of >= col("known_from"))
            & (col("known_until").isNull() | (as_of < col("known_until")))
        )
    )
