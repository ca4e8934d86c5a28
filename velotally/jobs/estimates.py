"""Jobs that fit models to the strategic counts and store the models or their predictions."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from velotally.dataset import Dataset
from velotally.models import forecast
from velotally.models.intervals import IntervalModel
from velotally.operators.day_slots import estimate_full_day_flows
from velotally.programmes import STRATEGIC
from velotally.sources.schemas import COUNT_COLUMNS
from velotally.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def forecast_flows(data: Dataset, warehouse: Warehouse, year: int) -> DataFrame:
    """Forecast each site's flow in ``year`` from earlier years, then store and return ``site_forecasts``.

    If that year has actual counts, the ``forecast_errors`` report compares the forecast with
    a naive baseline that repeats each site's last flow.
    """
    full_day_flows = estimate_full_day_flows(data.staged(STRATEGIC))
    forecasts = forecast.forecast_flows(
        data.site_years(STRATEGIC), full_day_flows, data.dimension(), year
    )
    forecasts = warehouse.store("site_forecasts", forecasts)
    error_metrics = warehouse.report(
        "forecast_errors", forecast.forecast_errors(forecasts)
    ).first()
    logger.info(
        "Mean error over %d sites: %s for the forecast, %s for the last flow.",
        *error_metrics,
    )
    return forecasts


def train_interval_model(data: Dataset, warehouse: Warehouse, year: int) -> DataFrame:
    """Train a model of 15-minute counts on the waves before ``year``, then score that year.

    The model is saved in the warehouse so that ``score_intervals`` can use it to screen later waves.
    """
    IntervalModel(warehouse, data.dimension()).train(
        data.counts(STRATEGIC), before_year=year
    )
    return score_intervals(data, warehouse, year)


def score_intervals(data: Dataset, warehouse: Warehouse, year: int) -> DataFrame:
    """Score the strategic counts for ``year`` with the saved model, adding ``predicted_count``."""
    counts = (
        data.counts(STRATEGIC)
        .where(col("wave").startswith(f"{year:04d}"))
        .select(*COUNT_COLUMNS)
    )
    return IntervalModel(warehouse, data.dimension()).score(counts)
