"""Check that the core queries' physical plans retain the properties needed to scale on a large cluster."""

import re

import pytest

from velotally.plans.catalog import get_all_queries

QUERIES = get_all_queries()

# Maximum shuffles per query, including those for the site dimension and road lengths.
EXPECTED_SHUFFLES = {
    "strategic_daily_flow": 3,
    "combined_flow": 4,
    "cycle_km_volume": 4,
    "site_year_flow": 3,
    "survey_peak_hour": 1,
    "fill_count_gaps": 1,
    "survey_completeness": 1,
    "dedupe_counts": 1,
    "parse_count_files": 1,
}


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query_name: str) -> str:
        QUERIES[query_name](spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_operator_names(plan: str) -> list[str]:
    """Return the physical operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plans_are_jvm_only_with_bounded_shuffles_and_only_equi_joins(plan_of, name):
    plan = plan_of(name)
    assert get_operator_names(plan).count("Exchange") <= EXPECTED_SHUFFLES[name]
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", " ".join(get_operator_names(plan))
    )
    assert "SinglePartition" not in plan


def test_daily_flow_uses_predicate_pushdown_and_column_pruning(plan_of):
    scan = next(
        node
        for node in plan_of("strategic_daily_flow").split("\n\n")
        if "strategic_counts.parquet" in node
    )
    for predicate in (
        "EqualTo(day_type,Weekday)",
        "LessThan(start_time,22:00:00)",
        "IsNotNull(count_value)",
    ):
        assert predicate in scan
    assert not re.search("weather|survey_date|source_file", scan)


@pytest.mark.parametrize(
    "name",
    ["strategic_daily_flow", "cycle_km_volume", "peak_periods", "survey_peak_hour"],
)
def test_partial_aggregation_precedes_shuffles_and_joins(plan_of, name):
    operators = [
        op
        for op in get_operator_names(plan_of(name))
        if op not in ("Filter", "Project")
    ]
    assert operators[:3] == ["Scan", "HashAggregate", "Exchange"]


def test_site_ids_are_partially_deduplicated_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 1, Partial", plan_of("strategic_daily_flow"))


def test_query_does_not_modify_session_config(spark, data_root):
    session = spark.newSession()
    original_conf = session.conf.getAll
    QUERIES["strategic_daily_flow"](session, str(data_root / "sf0.001"))
    assert session.conf.getAll == original_conf
