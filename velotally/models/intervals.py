"""Multiplicative model of expected 15-minute counts, with factors fitted from coarse to fine.

Each factor is the ratio of observed riders in its cell to those predicted by the preceding factors,
shrunk towards 1 for sparse cells. Unseen cells get a factor of 1, so an unknown site or a missing field
falls back on the other factors. The model is stored as one table per factor, with no size limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from velotally.functions.periods import hour_of_day, wave_year
from velotally.functions.weather import is_wet
from velotally.operators.joins import join_lookup, join_null_safe
from velotally.operators.sites import STRATUM, with_site_attributes
from velotally.storage.scratch import materialize
from velotally.storage.warehouse import Warehouse

_FEATURES = (
    "site_id",
    "travel_mode",
    "path_type",
    "day_type",
    "direction",
    "hour",
    "is_wet",
)
_FACTORS = {
    "mode": ("travel_mode", "path_type", "is_wet"),
    "setting": (*STRATUM, "day_type", "hour"),
    "site": ("site_id",),
    "site_rhythm": (
        "site_id",
        "travel_mode",
        "path_type",
        "day_type",
        "direction",
        "hour",
    ),
}
_PRIOR_RIDERS = 20.0
# Exponential decay of a count's weight per year of age.
_YEARLY_DECAY = 0.7


class IntervalModel:
    """Interval count model backed by the warehouse's ``interval_factor_*`` tables."""

    def __init__(self, warehouse: Warehouse, site_dim: DataFrame) -> None:
        self._warehouse = warehouse
        self._dimension = site_dim

    def train(self, counts: DataFrame, before_year: int) -> None:
        """Fit and store the factors using counts from waves before the given year."""
        wave, weight = col("wave"), col("weight")
        # String comparison allows predicate pushdown. A wave without a year may pass, but gets a null weight.
        weighted_totals = (
            _with_features(
                counts.where(
                    (wave < f"{before_year:04d}") & col("count_value").isNotNull()
                )
            )
            .withColumn(
                "weight", F.pow(lit(_YEARLY_DECAY), before_year - 1 - wave_year(wave))
            )
            .groupBy(*_FEATURES)
            .agg(
                F.sum(weight * greatest("count_value", lit(0))).alias("counted"),
                F.sum(weight).alias("expected"),
            )
        )
        cells = materialize(
            with_site_attributes(weighted_totals, self._dimension, *STRATUM),
            "training_cells",
        )
        factor = (F.sum("counted") + _PRIOR_RIDERS) / (
            F.sum("expected") + _PRIOR_RIDERS
        )
        for name, keys in _FACTORS.items():
            factors = cells.groupBy(*keys).agg(factor.alias("factor"))
            cells = _apply_factors(
                cells,
                self._warehouse.store(
                    f"interval_factor_{name}", factors, _folder(name)
                ),
            )

    def score(self, counts: DataFrame) -> DataFrame:
        """Add ``predicted_count`` to every row of ``counts``, computed once per distinct feature combination."""
        features = _with_features(counts)
        cells = with_site_attributes(
            features.select(*_FEATURES).distinct(), self._dimension, *STRATUM
        )
        cells = cells.withColumn("expected", lit(1.0))
        for name, keys in _FACTORS.items():
            schema = cells.select(*keys, col("expected").alias("factor")).schema
            location = self._warehouse.current_copy(_folder(name))
            cells = _apply_factors(
                cells, counts.sparkSession.read.schema(schema).parquet(location)
            )
        predictions = materialize(
            cells.select(*_FEATURES, col("expected").alias("predicted_count")),
            "predictions",
        )
        return join_lookup(features, predictions, _FEATURES).select(
            *counts.columns, "predicted_count"
        )


def _folder(factor_name: str) -> str:
    return f"models/interval_counts/{factor_name}"


def _with_features(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "hour": hour_of_day(col("start_time")),
            "is_wet": is_wet(col("weather")).eqNullSafe(True),
        }
    )


def _apply_factors(cells: DataFrame, factors: DataFrame) -> DataFrame:
    joined = join_null_safe(cells, factors, factors.drop("factor").columns, "left")
    return joined.withColumn(
        "expected", col("expected") * coalesce("factor", lit(1.0))
    ).drop("factor")
