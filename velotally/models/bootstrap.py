"""Bootstrap confidence intervals for each area's growth, computed by resampling its sites."""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from velotally.session import pickle_module_by_value
from velotally.storage.scratch import materialize

pickle_module_by_value(__name__)

BLOCK_SITES = 2_000

_DRAW_ALLOCATION_SCHEMA = "functional_area string, block bigint, n_draws array<bigint>"


def bootstrap_growth_interval(
    site_years: DataFrame,
    dimension: DataFrame,
    base_year: int,
    final_year: int,
    confidence: float = 0.95,
    n_resamples: int = 2_000,
) -> DataFrame:
    """Compute each area's ratio of total flow between two years, with a percentile bootstrap interval.

    Only sites counted in both years and with traffic in the base year are used. Areas with more than
    ``BLOCK_SITES`` sites are hash-partitioned into blocks, which are resampled in parallel and summed.
    Each resample's draws are allocated to blocks multinomially, which is exactly equivalent to sampling
    from the whole area. Draws are seeded by area and block, so the interval is reproducible.
    """
    years = {"base_flow": base_year, "final_flow": final_year}
    paired_flows = materialize(
        site_years.where(col("year").isin(base_year, final_year))
        .groupBy("site_id")
        .agg(
            *(
                F.max(when(col("year") == year, col("flow"))).alias(name)
                for name, year in years.items()
            )
        )
        .join(dimension.select("site_id", "functional_area"), "site_id")
        .dropna()
        .where(col("base_flow") > 0),
        "paired_flows",
    )
    ratio = F.sum("final_flow") / F.sum("base_flow")
    # Safe to broadcast: one row per area, and the dimension has only a few areas.
    areas = broadcast(
        paired_flows.groupBy("functional_area").agg(
            count("*").alias("n_sites"), ratio.alias("growth_ratio")
        )
    )
    tail_size = round(n_resamples * (1 - confidence) / 2)
    sorted_ratios = sort_array(collect_list("ratio"))
    block = pmod(xxhash64("site_id"), ceil(col("n_sites") / BLOCK_SITES))
    blocks = (
        paired_flows.join(areas, "functional_area")
        .withColumn("block", block)
        .groupBy("functional_area", "block")
    )
    allocations = blocks.count().groupBy("functional_area")
    allocations = allocations.applyInPandas(
        lambda sizes: _allocate_draws(sizes, n_resamples), _DRAW_ALLOCATION_SCHEMA
    )
    return (
        blocks.cogroup(
            materialize(allocations, "block_draws").groupBy("functional_area", "block")
        )
        .applyInPandas(
            _resample_block,
            "functional_area string, resample bigint, base_flow double, final_flow double",
        )
        .groupBy("functional_area", "resample")
        .agg(ratio.alias("ratio"))
        .groupBy("functional_area")
        .agg(
            sorted_ratios[tail_size].alias("ratio_low"),
            sorted_ratios[n_resamples - 1 - tail_size].alias("ratio_high"),
        )
        .join(areas, "functional_area")
        .select("functional_area", "n_sites", "growth_ratio", "ratio_low", "ratio_high")
    )


def _allocate_draws(block_sizes: pd.DataFrame, n_resamples: int) -> pd.DataFrame:
    """Return the number of sites that each resample draws from each block of an area."""
    block_sizes = block_sizes.sort_values("block")
    rng = np.random.default_rng(
        zlib.crc32(block_sizes["functional_area"].iat[0].encode())
    )
    n_sites = block_sizes["count"].sum()
    n_draws = rng.multinomial(n_sites, block_sizes["count"] / n_sites, size=n_resamples)
    return block_sizes.drop(columns="count").assign(n_draws=list(n_draws.T.copy()))


def _resample_block(block: pd.DataFrame, share: pd.DataFrame) -> pd.DataFrame:
    sites = block.sort_values("site_id")
    area, block_id, n_draws = share.iloc[0]
    rng = np.random.default_rng([zlib.crc32(area.encode()), block_id + 1])
    resamples = np.arange(len(n_draws))
    site_indices = rng.integers(len(sites), size=n_draws.sum())
    resample_ids = np.repeat(resamples, n_draws)
    sums = {
        name: np.bincount(
            resample_ids, sites[name].to_numpy()[site_indices], len(resamples)
        )
        for name in ("base_flow", "final_flow")
    }
    return pd.DataFrame({"functional_area": area, "resample": resamples, **sums})
