"""Approximate distinct site and site-day counts, from HyperLogLog sketches mergeable across years and programmes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
    year,
)

# 2^14 registers give a standard error below 1% using at most 16 kB per sketch.
SKETCH_PRECISION = 14


def coverage_sketches(counts: DataFrame) -> DataFrame:
    """Return the row count and HLL sketches of sites and site-days per programme and calendar year."""
    return (
        counts.where(col("site_id").isNotNull() & col("survey_date").isNotNull())
        .groupBy("programme", year("survey_date").cast("bigint").alias("year"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64("site_id"), SKETCH_PRECISION).alias("sites"),
            hll_sketch_agg(xxhash64("site_id", "survey_date"), SKETCH_PRECISION).alias(
                "site_days"
            ),
        )
    )


def estimate_coverage_totals(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into distinct count estimates per programme and year, per programme, and for ``all``."""
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(f"n_{name}")
        for name in ("sites", "site_days")
    )
    totals = sketches.rollup("programme", "year").agg(
        F.sum("n_rows").alias("n_rows"), *estimates
    )
    return totals.fillna({"programme": "all"})
