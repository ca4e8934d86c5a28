"""Build a complete site-year panel by modelling flow as a site factor times a year factor.

Over the observed cells, fitted and observed flows have the same total for every site and every year.
Site factors have a closed form given the year factors, so only the year factors need solving for.
Newton's method converges in a few iterations, even where iterative proportional fitting would need thousands.
Spark aggregates over sites, so the data collected to the driver grows only with the number of years.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    map_keys,
    sort_array,
    struct,
    transform,
    when,
)

from velotally.functions.arrays import array_sum
from velotally.storage.scratch import materialize

_MAX_PASSES = 100
# Newton's method converges quadratically, so the error after a step this small is negligible.
_CONVERGENCE_TOLERANCE = 1e-7


class _YearFactors(NamedTuple):
    """Sorted years with their factors and connected component labels. Shared sites connect years."""

    years: list[int]
    factors: np.ndarray
    groups: np.ndarray


def fill_site_years(site_years: DataFrame) -> DataFrame:
    """Return ``observed_flow`` and ``fitted_flow`` for every site and year connected through positive flows."""
    sites = materialize(
        site_years.where(col("flow") > 0)
        .groupBy("site_id")
        .agg(
            map_from_entries(collect_list(struct("year", "flow"))).alias("flows"),
            F.sum("flow").alias("total"),
        )
        .withColumn("years", sort_array(map_keys("flows"))),
        "site_histories",
    )
    fit = _fit_year_factors(sites)
    factor_by_year = _build_year_map(fit.years, fit.factors)
    component_by_year = _build_year_map(fit.years, fit.groups)
    year = col("year")
    return (
        sites.withColumn("site_factor", col("total") / _exposure(factor_by_year))
        .withColumn("year", explode(map_keys(component_by_year)))
        .where(component_by_year[year] == component_by_year[col("years")[0]])
        .select(
            "site_id",
            year,
            col("flows")[year].alias("observed_flow"),
            (col("site_factor") * factor_by_year[year]).alias("fitted_flow"),
        )
    )


def _fit_year_factors(sites: DataFrame) -> _YearFactors:
    cells = sites.select(explode("flows").alias("year", "flow"))
    per_year = sorted(
        cells.groupBy("year")
        .agg(F.sum("flow").alias("total"), avg("flow").alias("mean"))
        .collect()
    )
    years = [row.year for row in per_year]
    totals = np.array([row.total for row in per_year])
    factors = np.array([row.mean for row in per_year])
    if not years:
        return _YearFactors(years, factors, groups=factors)
    # Sites counted in the same set of years can be aggregated into one row.
    patterns = materialize(
        sites.groupBy("years").agg(F.sum("total").alias("total")), "year_patterns"
    )
    for _ in range(_MAX_PASSES):
        coupling = _build_coupling_matrix(patterns, years, factors)
        fitted = coupling.sum(axis=1)
        components = _label_connected_years(coupling > 0)
        # Hold the first year's factor fixed in each component, since only ratios within a component matter.
        is_free = components != np.arange(len(years))
        step = np.zeros(len(years))
        step[is_free] = np.linalg.solve(
            (np.diag(fitted) - coupling)[np.ix_(is_free, is_free)],
            (totals - fitted)[is_free],
        )
        step_range = np.ptp(step)
        # Damp large steps just enough to prevent overshooting.
        factors = factors * np.exp(
            step * (np.log1p(step_range) / step_range if step_range else 0.0)
        )
        if step_range < _CONVERGENCE_TOLERANCE:
            return _YearFactors(years, factors, components)
    raise ArithmeticError(f"The year factors did not settle in {_MAX_PASSES} passes.")


def _build_coupling_matrix(
    patterns: DataFrame, years: list[int], factors: np.ndarray
) -> np.ndarray:
    """Return the pairwise coupling of years through shared sites. Each row sums to that year's fitted total."""
    weight_sums = [
        F.sum(when(array_contains("years", other), col("weight")).otherwise(0.0))
        for other in years
    ]
    per_year = (
        patterns.withColumn(
            "weight",
            col("total") / F.pow(_exposure(_build_year_map(years, factors)), 2),
        )
        .withColumn("year", explode("years"))
        .groupBy("year")
        .agg(array(*weight_sums).alias("ties"))
    )
    return np.outer(factors, factors) * [row.ties for row in sorted(per_year.collect())]


def _label_connected_years(adjacency: np.ndarray) -> np.ndarray:
    """Label each year with the index of the first year in its connected component."""
    labels = np.arange(len(adjacency))
    while (
        (min_neighbour_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(labels, min_neighbour_labels)
    return labels


def _exposure(factor_by_year: Column) -> Column:
    """Sum the year factors over a row's ``years``."""
    return array_sum(transform("years", lambda year: factor_by_year[year]), "double")


def _build_year_map(years: list[int], values: np.ndarray) -> Column:
    return map_from_arrays(
        lit(years).cast("array<bigint>"), lit(values.tolist()).cast("array<double>")
    )
