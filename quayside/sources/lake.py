"""The standard layout of the data lake tables under one root folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quayside import schemas
from quayside.sources import files
from quayside.sources.keyed import KeyedTable
from quayside.sources.tables import Table

GOLD_SCHEMAS = {
    "daily_tenant_summary": schemas.DAILY_TENANT_SUMMARY,
    "supplier_spend_summary": schemas.SUPPLIER_SPEND_SUMMARY,
    "daily_supplier_activity": schemas.DAILY_SUPPLIER_ACTIVITY,
    "daily_supplier_delay": schemas.DAILY_SUPPLIER_DELAY,
    "order_level": schemas.ORDER_LEVEL,
}


@dataclass(frozen=True)
class Lake:
    """Catalog of the bronze, silver, gold and export tables under `root`.

    The silver layer is either fully rebuilt or live (updated incrementally by merges or a stream).
    Downstream jobs read either kind through `read_silver`.
    """

    root: str
    format: str = "parquet"

    @property
    def bronze(self) -> Table:
        """All raw events as ingested."""
        return Table(f"{self.root}/bronze/events", schemas.BRONZE, self.format)

    @property
    def silver(self) -> Table:
        """Deduplicated valid events, partitioned by event type for partition pruning."""
        return Table(
            f"{self.root}/silver/events", schemas.SILVER, self.format, ("event_type",)
        )

    @property
    def dead_letter(self) -> Table:
        """Rejected events with their validation errors."""
        return Table(
            f"{self.root}/silver/dead_letter", schemas.DEAD_LETTER, self.format
        )

    @property
    def live_silver(self) -> KeyedTable:
        """Valid events keyed by ID. The table is large, so a separate job takes its snapshots."""
        return KeyedTable(
            f"{self.root}/silver/live_events", schemas.SILVER, ("event_id",), None
        )

    @property
    def live_dead_letter(self) -> KeyedTable:
        """Events whose first occurrence failed validation, keyed by ID."""
        path = f"{self.root}/silver/live_dead_letter"
        return KeyedTable(path, schemas.DEAD_LETTER, ("event_id",), None)

    def has_silver(self, spark: SparkSession) -> bool:
        """Return whether a rebuilt or live silver layer exists."""
        return files.exists(spark, f"{self.root}/silver")

    def read_silver(self, spark: SparkSession) -> DataFrame:
        """Read the current rows from the rebuilt or live silver table, whichever exists."""
        if not self.live_silver.version(spark):
            return self.silver.read_committed(spark)
        if self.silver.exists(spark):
            raise RuntimeError(
                f"{self.root} has both a rebuilt and a live silver table; keep one"
            )
        return self.live_silver.read_resolved(spark)

    def gold(self, name: str) -> Table:
        """Return the named gold table from `GOLD_SCHEMAS`."""
        return Table(f"{self.root}/gold/{name}", GOLD_SCHEMAS[name], self.format)

    @property
    def supplier_rates(self) -> Table:
        """Supplier delay rates from the order-level table, refreshed whenever it is rebuilt."""
        return Table(
            f"{self.root}/gold/supplier_rates", schemas.SUPPLIER_RATES, self.format
        )

    def export(self, name: str) -> Table:
        """Return the plain Parquet export of a gold table."""
        return Table(f"{self.root}/exports/{name}")

    def rebuilds(self, spark: SparkSession, path: str) -> bool:
        """Return whether `path` is inside a layer that the rebuild jobs overwrite."""
        layers = ("silver", "gold", "exports")
        return any(
            files.is_inside(spark, path, f"{self.root}/{layer}") for layer in layers
        )
