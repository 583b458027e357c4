"""The holdout split shared by all models, and reporting of their evaluation metrics."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from reelmart.sinks.warehouse import AUDIT, Warehouse

log = logging.getLogger(__name__)

HOLD_OUT_ONE_IN = 5


def is_held_out() -> Column:
    """Return whether a film is in the holdout set. The split uses only the id, so all runs and models share it."""
    return col("id") % HOLD_OUT_ONE_IN == 0


def report_holdout_metrics(
    warehouse: Warehouse, model_name: str, metrics: DataFrame
) -> None:
    """Write a model's single row of holdout metrics to `audit.<model_name>_holdout` and log it."""
    saved_metrics = warehouse.materialize_table(metrics, f"{model_name}_holdout", AUDIT)
    if log.isEnabledFor(logging.INFO):
        log.info("%s on held-out films: %s", model_name, saved_metrics.first().asDict())
