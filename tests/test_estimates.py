"""Tests that compare approximate aggregations and samples against exact results."""

import bisect
from collections import Counter, defaultdict

import pytest

from roomnights.analytics.queries import (
    approx_distinct_tenants,
    approx_vacancy_quantiles,
)
from roomnights.analytics.sql import EXACT_DISTINCT_TENANTS_SQL, GAP_LENGTHS_SQL
from roomnights.models.sql import with_model_ctes
from roomnights.quality.queries import (
    approx_dominant_references,
    room_night_audit_sample,
)
from tests.comparison import rows_of, run_sql
from tests.datasets import EdgeCaseGenerator


@pytest.fixture(params=["awkward_dir", "medium_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_tenants_is_within_five_percent(spark, data_dir):
    estimates = rows_of(approx_distinct_tenants(spark, data_dir))
    exact = rows_of(run_sql(EXACT_DISTINCT_TENANTS_SQL, data_dir))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert [row[3] for row in estimates] == pytest.approx(
        [row[3] for row in exact], rel=0.05
    )


def test_vacancy_quantile_rank_error_is_within_one_percent(spark, data_dir):
    estimates = rows_of(approx_vacancy_quantiles(spark, data_dir))
    exact = run_sql(GAP_LENGTHS_SQL, data_dir)
    lengths_by_property = {
        row["property_id"]: row["lengths"] for row in exact.to_pylist()
    }
    assert {row[0]: row[1] for row in estimates} == {
        key: len(lengths) for key, lengths in lengths_by_property.items()
    }
    for property_id, count, *quantiles in estimates:
        lengths, tolerance = lengths_by_property[property_id], 0.01 * count + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                lengths.index(value) + 1 - tolerance
                <= probability * count
                <= bisect.bisect_right(lengths, value) + tolerance
            )


def test_dominant_references_match_exact_heavy_hitters(spark, data_dir):
    raw_tenancies = run_sql("FROM raw_tenancies", data_dir)
    expected = [
        (column, value, count)
        for column in ("roomId", "tenant_id")
        for value, count in Counter(raw_tenancies[column].to_pylist()).items()
        if value is not None and count * 500 >= raw_tenancies.num_rows
    ]
    assert rows_of(approx_dominant_references(spark, data_dir)) == sorted(expected)


def test_audit_sample_is_representative_of_each_city(spark, data_dir):
    population = defaultdict(set)
    samples = defaultdict(list)
    city_nights_sql = with_model_ctes(
        "SELECT DISTINCT city, room_id, night, is_occupied FROM nights"
    )
    for city, *night in rows_of(run_sql(city_nights_sql, data_dir)):
        population[city].add(tuple(night))
    for city, *night, weight in rows_of(room_night_audit_sample(spark, data_dir)):
        samples[city].append(tuple(night))
        assert weight == max(len(population[city]) / 400, 1)

    assert samples.keys() == population.keys()
    for city, nights in population.items():
        sample, dates = samples[city], sorted(night[1] for night in nights)
        assert len(sample) == len(set(sample) & nights) == min(400, len(nights))
        occupancy_rate = sum(n[2] for n in nights) / len(nights)
        assert sum(n[2] for n in sample) / len(sample) == pytest.approx(
            occupancy_rate, abs=0.12
        )
        for day in dates[:: len(dates) // 20 + 1]:
            fraction_before = bisect.bisect_left(dates, day) / len(dates)
            assert sum(n[1] < day for n in sample) / len(sample) == pytest.approx(
                fraction_before, abs=0.12
            )


def test_audit_sample_depends_on_seed_but_not_row_order(spark, folder_of):
    tables = EdgeCaseGenerator(seed=3).tables()
    original_dir = folder_of(**tables)
    reversed_dir = folder_of(**{name: rows[::-1] for name, rows in tables.items()})
    sample = rows_of(room_night_audit_sample(spark, original_dir))
    assert rows_of(room_night_audit_sample(spark, reversed_dir)) == sample
    assert rows_of(room_night_audit_sample(spark, original_dir, seed=1)) != sample
