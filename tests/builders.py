"""Builders for small, hand-written test inputs."""

import json
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside import schemas


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dictionaries. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame from rows accepted by `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def make_event(
    event_id, event_type, entity_id, time, tenant_id="t1", **payload
) -> dict:
    """Build a bronze event row."""
    return {
        "event_id": event_id,
        "tenant_id": tenant_id,
        "event_type": event_type,
        "entity_id": entity_id,
        "payload": payload,
        "event_time": at(time) if time else None,
    }


def order(event_id, order_id, time, tenant_id="t1", **payload) -> dict:
    """Build a bronze row for an order-created event."""
    return make_event(
        event_id, schemas.ORDER_CREATED, order_id, time, tenant_id, **payload
    )


def make_delay_event(event_id, order_id, time, tenant_id="t1", **payload) -> dict:
    """Build a bronze row for a shipment-delayed event on the given order."""
    payload = {"po_entity_id": order_id, **payload}
    return make_event(
        event_id, schemas.SHIPMENT_DELAYED, "shipment", time, tenant_id, **payload
    )


def make_low_stock_event(event_id, time, **payload) -> dict:
    """Build a bronze row for a low-stock event."""
    return make_event(event_id, schemas.LOW_STOCK, "item", time, **payload)


def message_body(bronze_row: dict) -> str:
    """Serialize a bronze row to its source JSON message."""
    return json.dumps(bronze_row, default=datetime.isoformat)
