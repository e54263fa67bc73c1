"""Batch scoring of prediction requests."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.ml.scoring import DelayModel
from quayside.plans.accounts import get_accepted_requests
from quayside.plans.predictions import with_log_columns
from quayside.sources.tables import Table

log = logging.getLogger(__name__)

_LOG_METADATA_SCHEMA = "prediction_id string, created_at timestamp"


def record_predictions(
    predictions: DataFrame, responses: Table, prediction_log: Table
) -> int:
    """Write predictions to `responses` and `prediction_log`, and return the number of new log rows.

    Each response stores the ID and timestamp of its log row, which makes the write idempotent:
    after any failure, a rerun with the same `responses` inserts only the rows each table is missing.
    """
    spark = predictions.sparkSession
    target = replace(
        responses,
        schema=f"{responses.schema or predictions.schema.toDDL()}, {_LOG_METADATA_SCHEMA}",
    )
    response_df = predictions.withColumns(
        {"prediction_id": F.uuid(), "created_at": F.current_timestamp()}
    )
    is_rerun = target.exists(spark)
    target.insert_missing(response_df, ["request_id"])
    log_df = with_log_columns(
        target.read(spark), F.col("prediction_id"), F.col("created_at")
    )
    if is_rerun:
        return prediction_log.insert_missing(log_df, ["prediction_id"])
    return prediction_log.append(log_df)


def serve_predictions(
    requests: DataFrame,
    users: DataFrame,
    model: DelayModel,
    responses: Table,
    prediction_log: Table,
) -> int:
    """Score, explain and record the accepted requests, and return the number of new log rows."""
    predictions = model.explain(get_accepted_requests(requests, users))
    logged_count = record_predictions(predictions, responses, prediction_log)
    log.info("logged %d predictions", logged_count)
    return logged_count
