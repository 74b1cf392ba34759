from pathlib import Path

from roomnights.registry import QUERY_PACKAGES, get_all_queries, discover_queries

ROOT = Path(__file__).parents[1]

# The rest of the library works without these packages, so the registry does not import them.
OPTIONAL_PACKAGES = {"llm"}


def test_query_packages_are_registered_and_query_names_are_unique():
    packages = {path.parent.name for path in ROOT.glob("roomnights/*/queries.py")}
    assert packages - OPTIONAL_PACKAGES == set(QUERY_PACKAGES)
    assert len(get_all_queries()) == sum(
        len(discover_queries(package)) for package in QUERY_PACKAGES
    )


def test_every_query_is_documented():
    docs = (ROOT / "docs" / "queries.md").read_text()
    assert [
        name
        for name, query in get_all_queries().items()
        if not query.__doc__ or f"`{name}`" not in docs
    ] == []
