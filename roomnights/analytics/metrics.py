"""Occupancy metrics at grains other than the mart's. Rates are always computed from summed night counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    grouping,
    lit,
    row_number,
    trunc,
    unix_date,
    when,
    year,
)

from roomnights.functions.dates import month_number
from roomnights.models.availability import BY_CITY
from roomnights.models.mart import NIGHT_COUNTS
from roomnights.models.occupancy import (
    count_nights,
    occupancy_rate,
    compute_room_counts,
    spells,
)
from roomnights.models.staging import Portfolio
from roomnights.operators import intervals
from roomnights.operators.joins import skew_join, union_all
from roomnights.scratch import materialize


def rollup(mart: DataFrame) -> DataFrame:
    """Aggregate the mart to property, city and portfolio level by month, quarter, year and all time."""
    periods = ("month", "quarter", "year")
    scopes = {"property": "property_id", "city": "city"}
    grouping_sets = [
        [name for name in (period, scope) if name]
        for period in (*periods, None)
        for scope in (*scopes.values(), None)
    ]

    def get_level_name(columns: dict[str, str], default: str) -> Column:
        names = [when(grouping(column) == 0, name) for name, column in columns.items()]
        return coalesce(*names, lit(default))

    return (
        mart.withColumns({period: trunc("month", period) for period in periods})
        .groupingSets(grouping_sets, *periods, *scopes.values())
        .agg(
            get_level_name({period: period for period in periods}, "all").alias(
                "period_level"
            ),
            get_level_name(scopes, "portfolio").alias("scope"),
            *[F.sum(name).alias(name) for name in NIGHT_COUNTS],
        )
        .select(
            "period_level",
            coalesce(*periods).alias("period_start"),
            "scope",
            coalesce(*scopes.values()).alias("scope_key"),
            *NIGHT_COUNTS,
            occupancy_rate().alias("occupancy_rate"),
        )
    )


def compute_occupancy_trends(property_months: DataFrame) -> DataFrame:
    """Add month-over-month change, year-over-year change and the trailing 12-month rate to each property-month."""
    month_window = Window.partitionBy("property_id").orderBy("month_number")
    trailing_window = month_window.rangeBetween(-11, 0)

    def compute_rate_change(months: int) -> Column:
        return col("occupancy_rate") - F.max("occupancy_rate").over(
            month_window.rangeBetween(-months, -months)
        )

    return property_months.withColumn("month_number", month_number("month")).select(
        *property_months.columns,
        compute_rate_change(1).alias("month_change"),
        compute_rate_change(12).alias("year_change"),
        (
            F.sum("occupied_room_nights").over(trailing_window)
            / F.sum("available_room_nights").over(trailing_window)
        ).alias("trailing_rate"),
        count("*").over(trailing_window).cast("int").alias("trailing_months"),
    )


def compute_daily_city_occupancy(portfolio: Portfolio) -> DataFrame:
    """Count available and occupied rooms per city and date, aggregating before exploding intervals into days."""
    week_window = (
        Window.partitionBy("city")
        .orderBy(unix_date("calendar_date"))
        .rangeBetween(-6, 0)
    )
    return intervals.explode_days(
        compute_room_counts(portfolio, BY_CITY), "calendar_date"
    ).select(
        "city",
        "calendar_date",
        "available_rooms",
        "occupied_rooms",
        (col("occupied_rooms") / col("available_rooms")).alias("occupancy_rate"),
        (
            F.sum("occupied_rooms").over(week_window)
            / F.sum("available_rooms").over(week_window)
        ).alias("rate_7d"),
    )


def rank_properties_by_city(portfolio: Portfolio, top_n: int = 3) -> DataFrame:
    """Return the top and bottom properties by occupancy for each city and year, with the city-wide rate.

    Each ranking is a window filtered on its row number, which lets Spark apply the ``top_n`` limit in each task
    before the shuffle. The city rate is joined afterwards to preserve that optimization.
    """
    group_cols = ["year", "city"]
    yearly_spells = intervals.split_by_period(
        spells(portfolio, ["property_id", "city"]), "year"
    ).withColumn("year", year("year"))
    property_years = materialize(
        count_nights(yearly_spells, [*group_cols, "property_id"]), "property_years"
    )
    city_rates = property_years.groupBy(*group_cols).agg(
        (F.sum("occupied_room_nights") / F.sum("available_room_nights")).alias(
            "city_rate"
        )
    )

    def select_top_n(label: str, rate_order: Column) -> DataFrame:
        rank_window = Window.partitionBy(*group_cols).orderBy(
            rate_order, desc("available_room_nights"), "property_id"
        )
        value_cols = [
            column for column in property_years.columns if column not in group_cols
        ]
        ranked = property_years.withColumn(
            "place", row_number().over(rank_window)
        ).filter(col("place") <= top_n)
        return ranked.select(
            *group_cols, lit(label).alias("side"), "place", *value_cols
        )

    rankings = union_all(
        [
            select_top_n("best", desc("occupancy_rate")),
            select_top_n("worst", asc("occupancy_rate")),
        ]
    )
    return skew_join(rankings, city_rates, group_cols, null_safe=True)
