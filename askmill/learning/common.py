"""Shared model utilities: the train/test split by year and held-out metrics reporting."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.sources.folders import Folder

log = logging.getLogger(__name__)

# Models are trained on rows created before this year.
FIRST_HELD_OUT_YEAR = 2022
# Default number of buckets for feature hashing. Increase it for larger vocabularies.
HASH_WIDTH = 2**16
REPORT_FILE = "report.json"


@dataclass(frozen=True)
class ModelResult:
    """A model's output rows and held-out metrics. Undefined metrics are None."""

    rows: DataFrame
    report: Mapping[str, float | None]


def save_report(
    predictions: DataFrame, metrics: Mapping[str, float | None], folder: str
) -> ModelResult:
    """Log the metrics, write them to the model's folder, and return them with the predictions."""
    log.info("%s: %s", folder, metrics)
    Folder(predictions.sparkSession, folder).add_text(
        REPORT_FILE, json.dumps(metrics, indent=1)
    )
    return ModelResult(predictions, metrics)


def exact_sum(weight_col: str) -> Column:
    """Sum a column in integer millionths, so that floating-point summation order cannot affect ties."""
    return F.sum((F.col(weight_col) * 1e6).cast("bigint"))
