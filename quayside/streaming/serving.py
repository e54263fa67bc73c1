"""Streaming inference for scoring requests."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.jobs.serving import record_predictions
from quayside.ml.scoring import DelayModel
from quayside.plans.accounts import get_accepted_requests
from quayside.sources.tables import Table
from quayside.streaming.runner import StreamRun


def start_predictions(
    requests: DataFrame,
    users: DataFrame,
    model: DelayModel,
    responses: Table,
    prediction_log: Table,
    run: StreamRun,
) -> StreamingQuery:
    """Score, explain and log each accepted request exactly once.

    `responses` is tied to the checkpoint and gets one subdirectory per batch. `prediction_log` is a
    plain table that batch jobs can also append to. Users and the model are fixed at startup;
    restart the stream to pick up changes.
    """

    def process_batch(predictions: DataFrame, batch_id: int) -> None:
        batch_responses = replace(
            responses, path=f"{responses.path}/batch_id={batch_id}"
        )
        record_predictions(predictions, batch_responses, prediction_log)

    writer = model.explain(
        get_accepted_requests(requests, users)
    ).writeStream.foreachBatch(process_batch)
    return run.start(requests.sparkSession, writer)
