"""Check Spark query results against their equivalent SQL run in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache

import pyarrow as pa
import pytest

from daybook.plans import discover_queries, get_equivalent_sql
from tests.support import to_multiset, rows, run_sql

QUERIES = discover_queries()
STATEMENTS = get_equivalent_sql()

ORDERED_QUERIES = [
    "event_type_share",
    "top_users",
    "hour_of_day_profile",
    "daily_error_rate",
    "daily_revenue",
    "daily_new_visitors",
    "top_courses",
]

SLICED_QUERIES = [
    "user_timeline",
    "session_paths",
    "course_funnel",
    "unpaid_enrollments",
    "signup_conversion",
    "refund_match",
    "revenue_by_purchase_day",
    "error_breakdown",
    "audit_event_order",
    "linked_accounts",
    "range_top_users",
]


def columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz=")[0]) for field in table.schema
    ]


def check(name: str, data_dir: str, actual: pa.Table) -> None:
    expected = run_sql(data_dir, STATEMENTS[name])
    assert columns(actual) == columns(expected)
    assert to_multiset(actual) == to_multiset(expected)
    if name in ORDERED_QUERIES:
        assert rows(actual) == rows(expected)


@pytest.fixture(scope="module")
def results(spark, request):
    """Look up results by query and data directory. Selected queries run concurrently for speed."""
    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    query_names = {item.callspec.params["name"] for item in selected_tests}

    @cache
    def run_all_queries(data_dir: str) -> dict[str, Future]:
        def run_query(name: str) -> pa.Table:
            return QUERIES[name](spark, data_dir).toArrow()

        with ThreadPoolExecutor(max_workers=4) as pool:
            return {name: pool.submit(run_query, name) for name in query_names}

    return lambda name, data_dir: run_all_queries(data_dir)[name].result()


@pytest.mark.parametrize("name", SLICED_QUERIES)
def test_query_matches_sql_when_hot_keys_are_split(
    spark, awkward_dir, tiny_slices, name
):
    check(name, awkward_dir, QUERIES[name](spark, awkward_dir).toArrow())


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_full_audit_matches_union_of_row_and_order_audit_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    union_sql = "({audit_event_rows}) UNION ALL ({audit_event_order})".format(
        **STATEMENTS
    )
    assert to_multiset(QUERIES["audit_events"](spark, data_dir)) == to_multiset(
        run_sql(data_dir, union_sql)
    )
