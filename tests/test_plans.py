"""Test that every plan with a reference SQL query returns exactly the same result."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tests.tables import write_tables
from tidegauge.plans import all_plans

PLANS = all_plans()
SQL = {
    name: getattr(sys.modules[plan.__module__], f"{name.upper()}_SQL")
    for name, plan in PLANS.items()
    if hasattr(sys.modules[plan.__module__], f"{name.upper()}_SQL")
}

# Plans that iterate, fit a model or write output, and so could fail on empty input.
STATEFUL_MODULES = (
    "loads",
    "ingest",
    "reports",
    "messaging",
    "models",
    "streams",
    "estimates",
)
STATEFUL = [
    name for name, plan in PLANS.items() if plan.__module__.endswith(STATEFUL_MODULES)
]

# Expected row counts for plans that return every slot in a period, even with no activity.
CALENDAR_ROWS = {"slot_views_forecast": 672, "incident_slot_classifier": 4 * 672}

CASES = [(name, tables) for tables in ("awkward", "sample") for name in SQL]
CASES += [(name, "empty") for name in STATEFUL]


def check(spark, name: str, tables: str, folder: str) -> None:
    result = PLANS[name](spark, folder)
    if tables == "empty":
        assert len(result.collect()) == CALENDAR_ROWS.get(name, 0)
    else:
        row_count = assert_matches_sql(result, folder, SQL[name])
        assert (
            row_count > 0 or tables == "sample"
        ), "the awkward tables must exercise every plan"


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward, sample, tmp_path_factory):
    """Run the selected cases concurrently, since one small plan leaves most cores idle."""
    empty_folder = write_tables(tmp_path_factory.mktemp("empty"))
    folders = {"awkward": awkward, "sample": sample(0.001), "empty": empty_folder}
    items = (item for item in request.session.items if item.module is request.module)
    selected = [
        (item.callspec.params["name"], item.callspec.params["tables"]) for item in items
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, tables): pool.submit(
            check, spark.newSession(), name, tables, folders[tables]
        )
        for name, tables in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, tables", CASES)
def test_plan(outcomes, name, tables):
    outcomes[name, tables].result()
