"""Query entry points that run each business analysis on a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roomnights.analytics import leases, metrics, stays, tenants, transfers, vacancies
from roomnights.models.mart import compute_mart
from roomnights.models.occupancy import property_months
from roomnights.models.staging import read_portfolio, read_staged
from roomnights.sources.dataset import EXPORT_DATE
from roomnights.sources.schemas import PROPERTIES, ROOMS, TENANCIES


def occupancy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate occupancy to property, city and portfolio level by month, quarter, year and all time."""
    return metrics.rollup(compute_mart(read_portfolio(spark, data_dir)))


def occupancy_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month, year-over-year and trailing 12-month occupancy trends per property."""
    return metrics.compute_occupancy_trends(
        property_months(read_portfolio(spark, data_dir))
    )


def daily_city_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count available and occupied rooms per city and date, with a rolling 7-day occupancy rate."""
    return metrics.compute_daily_city_occupancy(read_portfolio(spark, data_dir))


def city_property_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three and bottom three properties by occupancy for each city and year."""
    return metrics.rank_properties_by_city(read_portfolio(spark, data_dir))


def lease_up_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each property took to reach 80% occupancy after opening."""
    return leases.compute_lease_up_time(read_portfolio(spark, data_dir))


def capacity_lost_to_deletion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leased room-nights lost to soft deletes per property and year."""
    return leases.compute_nights_lost_to_deletion(
        read_staged(spark, data_dir, PROPERTIES), read_staged(spark, data_dir, ROOMS)
    )


def lease_expiry_exposure(
    spark: SparkSession, data_dir: str, first_year: int = EXPORT_DATE.year
) -> DataFrame:
    """Find properties whose availability ends within two years, with recent occupancy and stays booked past expiry."""
    return leases.compute_expiry_exposure(read_portfolio(spark, data_dir), first_year)


def free_room_search(
    spark: SparkSession,
    data_dir: str,
    check_in: date = date(2026, 2, 1),
    check_out: date = date(2026, 3, 1),
) -> DataFrame:
    """Find rooms that are bookable for the entire requested period, with the length of each vacancy."""
    return vacancies.find_free_rooms(
        read_portfolio(spark, data_dir), check_in, check_out
    )


def vacancy_survival(
    spark: SparkSession, data_dir: str, export_date: date = EXPORT_DATE
) -> DataFrame:
    """Estimate the vacancy survival curve, censoring vacancies at the lease end or export date."""
    return vacancies.compute_survival_curve(
        read_portfolio(spark, data_dir), export_date
    )


def approx_vacancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the gaps between stays, per property and for the portfolio."""
    return vacancies.estimate_gap_quantiles(read_portfolio(spark, data_dir))


def cancelled_nights_resold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancelled room-nights that were resold and those that stayed vacant, per property and month."""
    return vacancies.count_resold_cancelled_nights(read_portfolio(spark, data_dir))


def monthly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count move-ins, move-outs and same-day changeovers per property and month."""
    return stays.compute_monthly_turnover(
        read_staged(spark, data_dir, ROOMS), read_staged(spark, data_dir, TENANCIES)
    )


def stay_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length-of-stay distribution by room type and year, with exact percentiles."""
    return stays.compute_length_distribution(
        read_staged(spark, data_dir, ROOMS), read_staged(spark, data_dir, TENANCIES)
    )


def tenant_peak_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tenants who held multiple rooms on the same night, such as corporate accounts or booking errors."""
    return tenants.peak_rooms(read_staged(spark, data_dir, TENANCIES))


def tenant_residencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each tenant's renewals and room moves into continuous residencies."""
    return tenants.build_residencies(read_staged(spark, data_dir, TENANCIES))


def tenant_cohort_retention(
    spark: SparkSession, data_dir: str, export_date: date = EXPORT_DATE
) -> DataFrame:
    """Compute the share of each monthly cohort of new tenants in residence in each later month."""
    return tenants.compute_cohort_retention(
        read_staged(spark, data_dir, TENANCIES), export_date
    )


def approx_distinct_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tenant counts per city and year, with subtotals and a grand total."""
    return tenants.estimate_distinct_tenants(read_portfolio(spark, data_dir))


def property_transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of properties that share demand through direct tenant transfers."""
    return transfers.find_transfer_groups(
        read_staged(spark, data_dir, ROOMS), read_staged(spark, data_dir, TENANCIES)
    )
