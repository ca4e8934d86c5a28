"""Check that queries without reference SQL return rows for edge-case input and none for empty input."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.building import make_listing_xml, pages, write_tables
from velotally.plans.catalog import get_all_queries
from velotally.plans.expected import has_expected_sql
from velotally.sources.schemas import TABLE_SCHEMAS

pytestmark = pytest.mark.slow

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_expected_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory) -> dict[str, str]:
    empty_tables = dict.fromkeys(TABLE_SCHEMAS, ()) | {
        "bucket_listings": pages(make_listing_xml(["spring.csv", "Cycleways.csv"]))
    }
    datasets = {"awkward": generate_edge_case_tables(), "empty": empty_tables}
    data_dirs = {name: tmp_path_factory.mktemp(name) for name in datasets}
    for name, tables in datasets.items():
        write_tables(spark, data_dirs[name], **tables)
    return {
        name: str(data_dir)
        for name, data_dir in (data_dirs | {"sample": data_root / "sf0.01"}).items()
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases in a thread pool, since a single small query leaves most cores idle."""

    def run_query(name: str, tables: str):
        return QUERIES[name](spark, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        futures: dict[tuple, Future] = {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_is_empty_iff_input_is_empty(results, name, tables):
    assert (results[name, tables].result().num_rows == 0) == (tables == "empty")
