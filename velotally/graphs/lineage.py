"""Resolve site id lineage by following renumbered sites back to the ids they replaced."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit, when, zeroifnull

from velotally.operators.joins import join_lookup
from velotally.storage.scratch import materialize


def site_lineage(sites: DataFrame) -> DataFrame:
    """Follow each site's ``old_site_id`` chain and return its origin id and the number of steps to it.

    Chains that enter a cycle get null for both and are flagged ``in_loop``. Pointer jumping keeps the
    iteration count logarithmic in the length of the longest chain. Each iteration resolves at least one
    path while any is resolvable, so paths still open when progress stops must lead into a cycle.
    """
    has_predecessor = coalesce(col("old_site_id") != col("site_id"), lit(False))
    paths = materialize(
        sites.select(
            "site_id",
            coalesce("old_site_id", "site_id").alias("reached"),
            has_predecessor.cast("bigint").alias("n_steps"),
            has_predecessor.alias("is_open"),
        ),
        "walks",
    )
    prev_n_open = None
    while (n_open := paths.where("is_open").count()) not in (0, prev_n_open):
        prev_n_open = n_open
        paths = materialize(_jump_pointers(paths), "walks")
    is_resolved = ~col("is_open")
    return paths.select(
        "site_id",
        when(is_resolved, col("reached")).alias("origin_id"),
        when(is_resolved, col("n_steps")).alias("n_steps"),
        col("is_open").alias("in_loop"),
    )


def flows_by_origin(site_years: DataFrame, lineage: DataFrame) -> DataFrame:
    """Average yearly flows by ``origin_id`` to give a continuous time series across renumbered sites.

    A site that is unregistered or flagged ``in_loop`` is treated as its own origin.
    """
    return (
        site_years.join(lineage, "site_id", "left")
        .groupBy(
            "programme", coalesce("origin_id", "site_id").alias("origin_id"), "year"
        )
        .agg(count("*").alias("n_sites"), avg("flow").alias("flow"))
    )


def _jump_pointers(paths: DataFrame) -> DataFrame:
    """Advance each open path to the id its target points to. The ``reached`` join key may be heavily skewed."""
    next_hops = paths.toDF("reached", "next_reached", "next_steps", "next_is_open")
    advanced_paths = join_lookup(paths.where("is_open"), next_hops, ["reached"]).select(
        "site_id",
        coalesce("next_reached", "reached").alias("reached"),
        (col("n_steps") + zeroifnull("next_steps")).alias("n_steps"),
        col("next_is_open").eqNullSafe(True).alias("is_open"),
    )
    return advanced_paths.unionByName(paths.where(~col("is_open")))
