"""Least-squares regression on low-cardinality categorical columns, such as area, road type and year."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, exp, lit, log, when

from velotally.operators.sites import STRATUM
from velotally.storage.scratch import materialize


def fit_effects(
    df: DataFrame, factors: Sequence[str], target: Column, ridge: float = 0.0
) -> Column:
    """Fit an additive model of ``target`` on the categorical columns ``factors``, and return the prediction expression.

    Only the count and mean of each combination of levels is collected. These are sufficient statistics for least
    squares, and their size does not grow with the row count. Null is its own level, and unseen levels have no effect.
    ``ridge`` is an L2 penalty that shrinks effects towards zero with the weight of that many rows.
    """
    groups = (
        df.groupBy(*factors)
        .agg(count("*").alias("size"), avg(target).alias("mean"))
        .collect()
    )
    if not groups:
        return lit(None).cast("double")
    levels = sorted(
        {(name, group[name]) for group in groups for name in factors}, key=repr
    )
    design = np.array(
        [[group[name] == value for name, value in levels] for group in groups],
        dtype=float,
    )
    sizes, means = (
        np.array([group[name] for group in groups], dtype=float)
        for name in ("size", "mean")
    )
    grand_mean = np.average(means, weights=sizes)
    weights = np.sqrt(sizes)
    effects, *_ = np.linalg.lstsq(
        np.vstack([design * weights[:, None], np.sqrt(ridge) * np.eye(len(levels))]),
        np.concatenate([(means - grand_mean) * weights, np.zeros(len(levels))]),
        rcond=1e-10,
    )
    prediction = lit(float(grand_mean))
    for factor in factors:
        cases = (
            when(col(name).eqNullSafe(value), float(effect))
            for (name, value), effect in zip(levels, effects)
            if name == factor
        )
        prediction += coalesce(*cases, lit(0.0))
    return prediction


def estimate_expected_flows(site_years: DataFrame, dimension: DataFrame) -> DataFrame:
    """Estimate the expected flow for each registered site and year from only its area, road type and year.

    The effects are multiplicative. A ``usage_ratio`` below 1 means the site is used less than comparable sites.
    """
    positive_flows = site_years.where(col("flow") > 0).join(dimension, "site_id")
    observed = materialize(
        positive_flows.select("site_id", "year", *STRATUM, "flow"), "observed_flows"
    )
    expected = exp(fit_effects(observed, [*STRATUM, "year"], log("flow")))
    return observed.withColumn("expected_flow", expected).withColumn(
        "usage_ratio", col("flow") / col("expected_flow")
    )
