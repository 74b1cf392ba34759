"""Relocation can have multiple valid solutions, so these tests check its invariants by brute force."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from roomnights.conflicts.relocation import propose_relocations
from roomnights.models.sql import with_model_ctes
from roomnights.models.staging import Portfolio, read_portfolio
from tests.comparison import rows_of, run_sql
from tests.datasets import make_property, make_room, make_stay

STAYS_SQL = with_model_ctes(
    "SELECT DISTINCT tenancy_id, room_id, check_in_date, check_out_date FROM stays WHERE room_id NOTNULL"
)
PROPERTY_NIGHTS_SQL = with_model_ctes("FROM property_nights")


def get_stay_nights(stay):
    return {stay[2] + timedelta(offset) for offset in range((stay[3] - stay[2]).days)}


def assert_valid_proposals(proposals, data_dir):
    stays = rows_of(run_sql(STAYS_SQL, data_dir))
    vacant = defaultdict(set)
    for property_id, room_id, night, is_occupied in rows_of(
        run_sql(PROPERTY_NIGHTS_SQL, data_dir)
    ):
        vacant[property_id, room_id].update([] if is_occupied else [night])

    def displaces(other, stay):
        has_priority = (*other[2:], other[0]) < (*stay[2:], stay[0])
        return (
            other[1] == stay[1]
            and other[0] != stay[0]
            and has_priority
            and other[3] > stay[2]
        )

    assert [row[:4] for row in proposals] == [
        stay for stay in stays if any(displaces(other, stay) for other in stays)
    ]
    assigned_nights = defaultdict(set)
    for *stay, target in proposals:
        if target is not None:
            assert not assigned_nights[target] & get_stay_nights(stay)
            assigned_nights[target] |= get_stay_nights(stay)
    for *stay, target in proposals:
        nights = get_stay_nights(stay)
        candidates = {
            room
            for (prop_id, room), free in vacant.items()
            if (prop_id, stay[1]) in vacant and nights <= free
        }
        assert (
            target in candidates
            if target is not None
            else all(assigned_nights[room] & nights for room in candidates)
        )


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir", "empty_dir"])
def test_relocations_satisfy_invariants(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_valid_proposals(
        rows_of(propose_relocations(read_portfolio(spark, data_dir))), data_dir
    )


def test_matching_is_valid_and_deterministic_when_property_exceeds_cell_size(
    spark, folder_of
):
    rng = random.Random(6)

    def make_random_stay(room):
        check_in = date(2028, 1, 1) + timedelta(rng.randrange(90))
        return make_stay(
            f"t{rng.randrange(120)}",
            check_in,
            check_in + timedelta(rng.randint(1, 20)),
            room,
        )

    data_dir = folder_of(
        raw_properties=[
            make_property(name, "2028-01-01", "2028-04-30") for name in ("p", "annex")
        ],
        raw_rooms=[make_room(f"r{n}") for n in range(12)]
        + [make_room(f"r{n}", "annex") for n in range(9, 15)],
        raw_tenancies=[
            make_random_stay(rng.choice(["r0", "r14", f"r{rng.randrange(15)}"]))
            for _ in range(150)
        ],
    )
    portfolio = read_portfolio(spark, data_dir)
    proposals = rows_of(propose_relocations(portfolio, cell_size=30))
    assert_valid_proposals(proposals, data_dir)
    assert 20 < sum(row[4] is not None for row in proposals) < len(proposals)
    repartitioned = Portfolio(*[df.repartition(5) for df in portfolio])
    assert rows_of(propose_relocations(repartitioned, cell_size=30)) == proposals
