"""Validate models and approximations against brute-force references, ground truth and holdout years."""

import math
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import pmod, xxhash64

from tests.support.awkward import generate_edge_case_tables
from tests.support.building import (
    count,
    make_df,
    collect_sorted_rows,
    site,
    table,
    write_tables,
)
from tests.support.comparing import run_sql
from velotally.dataset import Dataset
from velotally.jobs import estimates
from velotally.models import additive, bootstrap, clusters, forecast, link_flows, panel
from velotally.plans.estimates import queries
from velotally.plans.patterns.queries import approx_count_quantiles
from velotally.plans.quality.queries import approx_survey_coverage
from velotally.programmes import STRATEGIC
from velotally.spatial.overlay import snap_sites
from velotally.storage.scratch import materialize


def make_site_years_df(spark, flows: dict[tuple[str, int], float]):
    site_ids, years = zip(*flows)
    values = map(float, flows.values())
    return make_df(
        spark,
        programme=["strategic"] * len(flows),
        site_id=site_ids,
        year=years,
        flow=values,
    )


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, spark, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.01")
    data_dir = tmp_path_factory.mktemp("awkward")
    write_tables(spark, data_dir, **generate_edge_case_tables(seed=3))
    return str(data_dir)


def test_approx_coverage_is_within_five_percent_at_every_rollup_level(spark, folder):
    exact_counts = run_sql(
        folder,
        """
        SELECT coalesce(programme, 'all'), year, count(*),
            count(DISTINCT site_id), count(DISTINCT (site_id, survey_date))
        FROM (
            SELECT 'strategic' AS programme, year(survey_date) AS year, * FROM strategic_counts
            UNION ALL SELECT 'cycleways', year(survey_date), * FROM cycleway_counts
        )
        WHERE site_id IS NOT NULL AND survey_date IS NOT NULL
        GROUP BY ROLLUP (programme, year)
        ORDER BY ALL
        """,
    )
    expected = list(zip(*exact_counts.to_pydict().values()))
    actual = collect_sorted_rows(approx_survey_coverage(spark, folder))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for approx_row, exact_row in zip(actual, expected):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_expected_flows_match_full_least_squares_fit(spark, folder):
    dataset = Dataset(spark, folder)
    result_pdf = additive.estimate_expected_flows(
        dataset.site_years(STRATEGIC), dataset.dimension()
    ).toPandas()
    design_matrix = pd.get_dummies(
        result_pdf[["functional_area", "road_type", "year"]].astype(str)
    ).to_numpy(float)
    coefficients, *_ = np.linalg.lstsq(
        design_matrix, np.log(result_pdf["flow"]), rcond=None
    )
    assert result_pdf["expected_flow"].to_numpy() == pytest.approx(
        np.exp(design_matrix @ coefficients), rel=1e-9
    )
    assert (
        result_pdf["usage_ratio"] * result_pdf["expected_flow"]
    ).to_numpy() == pytest.approx(result_pdf["flow"])


def test_imputed_panel_matches_iterative_proportional_fitting(spark, folder):
    panel_pdf = (
        queries.fill_site_years(spark, folder)
        .toPandas()
        .pivot(index="site_id", columns="year")
    )
    observed = panel_pdf["observed_flow"].fillna(0).to_numpy()
    year_factors = np.ones(observed.shape[1])
    for _ in range(5000):
        site_factors = observed.sum(axis=1) / ((observed > 0) @ year_factors)
        year_factors = observed.sum(axis=0) / (site_factors @ (observed > 0))
    assert panel_pdf["fitted_flow"].to_numpy() == pytest.approx(
        np.outer(site_factors, year_factors), rel=1e-9
    )


def test_panel_fit_is_exact_with_sparse_overlap_and_keeps_components_separate(spark):
    flows = {
        ("A", 2015): 1e6,
        ("A", 2016): 2e6,
        ("B", 2016): 0.5,
        ("B", 2017): 5,
        ("C", 2017): 3e6,
    }
    flows |= {("D", 2020): 7, ("D", 2015): 0, ("E", 2021): -1}
    fitted = collect_sorted_rows(
        panel.fill_site_years(make_site_years_df(spark, flows)),
        "site_id",
        "year",
        "fitted_flow",
    )
    site_factors = {"A": 1e6, "B": 0.25, "C": 1.5e5}
    year_factors = {2015: 1, 2016: 2, 2017: 20}
    expected = {
        (site_id, year): site_factors[site_id] * year_factors[year]
        for site_id, year in product("ABC", year_factors)
    }
    assert {row[:2]: row[2] for row in fitted} == pytest.approx(
        expected | {("D", 2020): 7}, rel=1e-8
    )


@pytest.mark.parametrize("block_sites", [2, 100, 2000])
def test_bootstrap_intervals_agree_with_reference_quantiles(
    spark, monkeypatch, block_sites
):
    monkeypatch.setattr(bootstrap, "BLOCK_SITES", block_sites)
    rng = np.random.default_rng(0)
    areas = np.array(["lone"] + ["few"] * 4 + ["many"] * 400)
    base = rng.lognormal(5, 0.6, len(areas))
    final = base * rng.lognormal(0.2, 0.3, len(areas))
    site_ids = [f"S{i}" for i in range(len(areas))]
    flows = {(site_id, 2019): flow for site_id, flow in zip(site_ids, base)} | {
        ("shut", 2019): 0,
        ("shut", 2024): 9,
    }
    flows |= {(site_id, 2024): flow for site_id, flow in zip(site_ids, final)} | {
        ("new", 2024): 9
    }
    site_dim_df = make_df(
        spark,
        site_id=[*site_ids, "shut", "new"],
        functional_area=[*areas.tolist(), "few", "few"],
    )

    actual = collect_sorted_rows(
        bootstrap.bootstrap_growth_interval(
            make_site_years_df(spark, flows), site_dim_df, 2019, 2024
        )
    )

    assert [row[:2] for row in actual] == sorted(Counter(areas).items())
    for area, n_sites, ratio, lower, upper in actual:
        indices = rng.choice(np.flatnonzero(areas == area), size=(30_000, n_sites))
        bounds = np.quantile(
            final[indices].sum(axis=1) / base[indices].sum(axis=1),
            [0.005, 0.055, 0.945, 0.995],
        )
        assert ratio == pytest.approx(
            final[areas == area].sum() / base[areas == area].sum()
        )
        assert (
            bounds[0] - 1e-12 <= lower <= bounds[1] + 1e-12
            and bounds[2] - 1e-12 <= upper <= bounds[3] + 1e-12
        )


def test_clustering_separates_site_types_with_similar_peak_shares(spark):
    rng = Random(1)
    peak_hours = {"commuter": (8, 17), "leisure": (12, 13), "evening": (20, 21)}
    site_types = ["commuter"] * 30 + ["leisure"] * 15 + ["evening"] * 15
    rows = [
        count(
            f"{site_type} {i}",
            2024,
            rng.randint(8, 12) * multiplier,
            start_time=f"{hour:02d}:30:00",
        )
        for i, site_type in enumerate(site_types)
        for hour in range(6, 22)
        for multiplier in [6 if hour in peak_hours[site_type] else 1]
    ]
    rows += [
        count("shut", 2024, 0, start_time=f"{hour:02d}:00:00") for hour in range(6, 22)
    ]
    rows += [count("brief", 2024, 5)]

    clusters_df = clusters.cluster_profiles(
        clusters.build_weekday_profiles(table(spark, "strategic_counts", rows))
    )

    sizes = Counter(
        (site_id.split()[0], label)
        for site_id, label in collect_sorted_rows(clusters_df, "site_id", "cluster_no")
    )
    assert sorted(sizes.values()) == [15, 15, 30] and {label for _, label in sizes} == {
        0,
        1,
        2,
    }


@pytest.mark.parametrize("peaks", [[2] * 9, [2] * 8 + [5], [2] * 7 + [5, 9]])
def test_up_to_three_distinct_profiles_get_separate_clusters(spark, peaks):
    rows = [
        count(f"S{i}", 2024, peak if hour == 8 else 1, start_time=f"{hour:02d}:00:00")
        for i, peak in enumerate(peaks)
        for hour in range(6, 22)
    ]
    clusters_pdf = clusters.cluster_profiles(
        clusters.build_weekday_profiles(table(spark, "strategic_counts", rows))
    ).toPandas()
    assert set(clusters_pdf["cluster_no"]) == set(range(len(set(peaks))))
    assert clusters_pdf["distance"].max() < 1e-12


def test_clustering_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clusters, "_MAX_PASSES", 1)
    shares = [0.1, 0.11, 0.12, 0.13, 0.14, 0.15, 0.16, 0.5, 0.9]
    profiles_df = make_df(
        spark,
        site_id=range(9),
        profile=[[share] * 16 for share in shares],
        peak_share=shares,
    )
    with pytest.raises(ArithmeticError, match="did not settle"):
        clusters.cluster_profiles(profiles_df)


def test_forecast_outperforms_naive_baseline_on_holdout_year(
    spark, data_root, warehouse
):
    forecast_pdf = (
        estimates.forecast_flows(
            Dataset(spark, str(data_root / "sf0.1")), warehouse, 2024
        )
        .toPandas()
        .dropna()
    )
    maes = [
        (forecast_pdf[col] - forecast_pdf["actual_flow"]).abs().mean()
        for col in ("forecast_flow", "last_flow")
    ]
    assert maes[0] < maes[1]
    assert tuple(warehouse.read("forecast_errors").first()) == pytest.approx(
        (len(forecast_pdf), *maes)
    )


def test_forecast_has_no_data_leakage_and_handles_edge_case_histories(
    spark, tmp_path, warehouse
):
    history_rows = [
        count("steady", year, round(1000 * 1.1 ** (year - 2018)))
        for year in range(2018, 2024)
    ]
    history_rows += [
        count("shut", 2023, 0),
        count("negative", 2022, -5),
        count("ancient", 2015, 3, wave="0001"),
    ]
    history_rows += [
        count("once", 2020, 50, survey_round=None),
        count(None, 2020, 1),
        count("undated", 2020, 1, wave=None),
    ]
    future_rows = [
        count("steady", 2024, 1),
        count("once", 2025, 9999),
        count("new", 2024, 7),
    ]

    def append_and_forecast(rows: list[dict]) -> dict:
        dataset = write_tables(
            spark, tmp_path, strategic_counts=rows, site_register=[site("steady")]
        )
        return dict(
            collect_sorted_rows(
                estimates.forecast_flows(dataset, warehouse, 2024),
                "site_id",
                "forecast_flow",
            )
        )

    history_only_forecasts = append_and_forecast(history_rows)

    assert append_and_forecast(future_rows) == history_only_forecasts
    assert (
        all(
            math.isfinite(flow) and flow >= 0
            for flow in history_only_forecasts.values()
        )
        and len(history_only_forecasts) == 5
    )
    assert history_only_forecasts["steady"] == pytest.approx(1000 * 1.1**6, rel=0.01)


def test_site_without_history_follows_stratum_growth(spark):
    flows = {
        (f"up {i}", year): 100 * 1.2 ** (year - 2018)
        for i in range(9)
        for year in range(2018, 2024)
    }
    flows |= {(f"flat {i}", year): 100 for i in range(9) for year in range(2018, 2024)}
    flows |= {("up new", 2023): 100, ("flat new", 2023): 100}
    site_ids = sorted({site_id for site_id, _ in flows})
    areas = [site_id.split()[0] for site_id in site_ids]
    site_dim_df = make_df(
        spark,
        site_id=site_ids,
        functional_area=areas,
        road_type=["A Road"] * len(site_ids),
    )

    projected = dict(
        collect_sorted_rows(
            forecast.project_flows(make_site_years_df(spark, flows), site_dim_df, 2024)
        )
    )

    assert 100 < projected["flat new"] < 107 and 112 < projected["up new"] < 120


def test_counted_links_preserve_observed_flow_and_ignore_future_waves(spark):
    flows = {
        ("A", 2023): 100,
        ("A", 2024): 150,
        ("B", 2023): 40,
        ("unregistered", 2042): 1,
        ("later", 2025): 9,
    }
    site_ids = ["A", "B", "later"]
    site_dim_df = make_df(
        spark,
        site_id=site_ids,
        functional_area=["Central"] * 3,
        road_type=["A Road"] * 3,
    )
    snapped_df = make_df(spark, site_id=site_ids, link_id=[1, 2, 3])

    counted_df = link_flows.compute_counted_link_flows(
        make_site_years_df(spark, flows), snapped_df, site_dim_df, 2024
    )

    assert collect_sorted_rows(counted_df) == [
        (1, 1, 150, 150, 2024),
        (2, 1, pytest.approx(60, rel=0.001), 40, 2023),
    ]


def test_interval_model_outperforms_travel_mode_means_on_holdout_year(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    train_pdf = run_sql(
        data_dir, "FROM strategic_counts WHERE try_cast(wave[:4] AS INT) < 2024"
    ).to_pandas()
    mode_means = (
        train_pdf.fillna({"travel_mode": ""})
        .groupby("travel_mode")["count_value"]
        .mean()
    )

    scored_pdf = (
        queries.predict_interval_counts(spark, data_dir)
        .fillna({"travel_mode": ""})
        .toPandas()
    )

    baseline_mae = (
        (scored_pdf["count_value"] - scored_pdf["travel_mode"].map(mode_means))
        .abs()
        .mean()
    )
    assert (
        scored_pdf["count_value"] - scored_pdf["predicted_count"]
    ).abs().mean() <= 0.6 * baseline_mae


def test_saved_interval_model_scores_every_row_of_later_wave(
    spark, tmp_path, warehouse
):
    null_features = dict.fromkeys(
        ["weather", "start_time", "day_type", "direction", "path_type", "travel_mode"]
    )
    rows = [
        count("busy", 2023, 100),
        count("quiet", 2023, 4),
        count("quiet", 2022, -3),
    ] * 40
    rows += [
        count("busy", 2024, 0),
        count("quiet", 2024, 9999),
        count("quiet", 2019, 9999, wave="19 spring"),
    ]
    dataset = write_tables(
        spark,
        tmp_path,
        strategic_counts=rows,
        site_register=[site("busy"), site("quiet")],
    )
    holdout_predictions = dict(
        collect_sorted_rows(
            estimates.train_interval_model(dataset, warehouse, 2024),
            "site_id",
            "predicted_count",
        )
    )
    new_rows = [
        count("busy", 2025, None),
        count("busy", 2025, None),
        count("new", 2025, 1),
        count(None, 2025, 1, **null_features),
    ]
    write_tables(spark, tmp_path, strategic_counts=new_rows)

    scored_rows = collect_sorted_rows(
        estimates.score_intervals(dataset, warehouse, 2025),
        "site_id",
        "predicted_count",
    )

    assert (
        holdout_predictions["busy"] == pytest.approx(100, rel=0.05)
        and holdout_predictions["quiet"] < 5
    )
    assert scored_rows[:2] == [("busy", holdout_predictions["busy"])] * 2
    assert len(scored_rows) == len(new_rows) and all(
        0 <= predicted < 200 for _, predicted in scored_rows
    )


def test_link_estimates_outperform_global_and_stratum_means_on_holdout_links(
    spark, data_root
):
    dataset = Dataset(spark, str(data_root / "sf0.1"))
    links_df = dataset.links()
    snapped_df = snap_sites(dataset.dimension(), links_df)
    counted_df = link_flows.compute_counted_link_flows(
        dataset.site_years(STRATEGIC), snapped_df, dataset.dimension(), 2024
    )
    counted_df = materialize(counted_df, "counted")
    is_holdout = pmod(xxhash64("link_id"), 4) == 0

    estimated_df = link_flows.estimate_link_flows(
        link_flows.build_link_features(links_df, dataset.zones(), dataset.routes()),
        counted_df.where(~is_holdout),
    )

    result_pdf = estimated_df.join(
        counted_df.select("link_id", "counted_flow"), "link_id", "left"
    ).toPandas()
    assert len(result_pdf) == links_df.count() and (result_pdf["flow"] >= 0).all()
    train_pdf = result_pdf[~result_pdf["is_estimated"]]
    test_pdf = result_pdf[result_pdf["is_estimated"]].dropna(subset="counted_flow")
    assert (train_pdf["flow"] == train_pdf["counted_flow"]).all()
    baseline_mae = (test_pdf["counted_flow"] - train_pdf["flow"].mean()).abs().mean()
    assert (
        test_pdf["counted_flow"] - test_pdf["flow"]
    ).abs().mean() < 0.85 * baseline_mae
    stratum = result_pdf["functional_area"].fillna("") + result_pdf["road_type"]
    stratum_means = stratum.map(train_pdf["flow"].groupby(stratum).mean()).fillna(
        train_pdf["flow"].mean()
    )
    stratum_mae = (test_pdf["counted_flow"] - stratum_means).abs().mean()
    assert (test_pdf["counted_flow"] - test_pdf["flow"]).abs().mean() < stratum_mae
