"""Deduplicate the raw site register and build the site dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, coalesce, col, concat, lit, sha2, struct, when

from velotally.functions.labels import area_label, code_prefix, road_label
from velotally.operators.ranking import first_per_key, compute_cumulative_counts
from velotally.sources.schemas import POSITION_COLUMNS, SITE_COLUMNS

STRATUM = ("functional_area", "road_type")
SITE_ATTRIBUTES = ("location_description", "borough", *STRATUM, *POSITION_COLUMNS)


def deduplicate_sites(register: DataFrame) -> DataFrame:
    """Keep the first row for each non-null site id. Nulls are not filled from later rows."""
    return first_per_key(
        register.where(col("site_id").isNotNull()), ["site_id"], ["row_no"]
    ).drop("row_no")


def stage_sites(sites: DataFrame) -> DataFrame:
    """Drop sites with a null id and extract the code prefixes from the area and road text."""
    return sites.where(col("site_id").isNotNull()).select(
        "site_id",
        "location_description",
        "borough",
        code_prefix(col("area_text")).alias("functional_area_prefix"),
        code_prefix(col("road_text")).alias("road_type_prefix"),
        *POSITION_COLUMNS,
    )


def area_lookup(staged: DataFrame) -> DataFrame:
    """Build a ``prefix`` to ``description`` lookup table for the area codes in the staged sites."""
    return _distinct_codes(staged, "functional_area_prefix").withColumn(
        "description", area_label(col("prefix"))
    )


def road_lookup(staged: DataFrame) -> DataFrame:
    """Build a ``prefix`` to ``description`` lookup table for the road codes in the staged sites."""
    return _distinct_codes(staged, "road_type_prefix").withColumn(
        "description", road_label(col("prefix"))
    )


def decode_sites(staged: DataFrame) -> DataFrame:
    """Replace staged site codes with labels. Uses the same mappings as the lookup tables, so no join is needed."""
    labels = {
        "functional_area": area_label(col("functional_area_prefix")),
        "road_type": road_label(col("road_type_prefix")),
    }
    return staged.withColumns(labels).select("site_id", *SITE_ATTRIBUTES)


def site_dimension(sites: DataFrame) -> DataFrame:
    """Build the site dimension (location, stratum and coordinates) from a list with one row per site id."""
    return decode_sites(stage_sites(sites))


def with_site_attributes(
    summary: DataFrame, dimension: DataFrame, *attributes: str
) -> DataFrame:
    """Left-join site attributes to rows already aggregated by site. Unregistered sites get nulls."""
    return summary.join(dimension.select("site_id", *attributes), "site_id", "left")


def merge_sites(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert a new version of the site list, retaining existing sites that are missing from it.

    Both inputs must have one row per site id. ``action`` is ``inserted``, ``updated``, ``unchanged``
    or ``retained``. Rows in ``updates`` overwrite all existing values, even with nulls.
    """
    values = struct(*(name for name in SITE_COLUMNS if name != "site_id"))
    before, after = col("before"), col("after")
    action = (
        when(before.isNull(), "inserted")
        .when(after.isNull(), "retained")
        .when(before.eqNullSafe(after), "unchanged")
        .otherwise("updated")
    )
    incoming = updates.where(col("site_id").isNotNull()).select(
        "site_id", values.alias("after")
    )
    return (
        existing.select("site_id", values.alias("before"))
        .join(incoming, "site_id", "full")
        .select(
            "site_id", coalesce(after, before).alias("merged"), action.alias("action")
        )
        .select("site_id", "merged.*", "action")
    )


def sample_strata(
    dimension: DataFrame, sampling_interval: int = 10, salt: str = "audit:"
) -> DataFrame:
    """Sample one in ``sampling_interval`` sites per stratum, rounded up, and add sampling weights.

    Sites are ordered by a salted hash of their id, so the sample is deterministic.
    """
    digest = sha2(concat(lit(salt), col("site_id")), 256)
    ranked = compute_cumulative_counts(
        dimension.withColumn("digest", digest), STRATUM, ["digest", "site_id"]
    )
    n_sites = col("n_in_group")
    sample_size = ceil(n_sites / sampling_interval)
    return ranked.where(col("n_at_most") <= sample_size).select(
        "site_id",
        *STRATUM,
        n_sites.alias("stratum_sites"),
        (n_sites / sample_size).alias("weight"),
    )


def _distinct_codes(staged: DataFrame, column: str) -> DataFrame:
    return staged.select(col(column).alias("prefix")).dropna().distinct()
