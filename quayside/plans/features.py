"""Feature views: one definition that serves both point-in-time lookups and the online table."""

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import micros_between, to_micros, utc_midnight
from quayside.operators.asof import join_as_of
from quayside.operators.ranking import get_first_per_key
from quayside.schemas import LOW_STOCK, ORDER_CREATED, SHIPMENT_DELAYED

FEATURE_TTL = timedelta(days=365)

# Event type -> {output feature column: source column in the daily summary}.
_ORDER_FEATURES = {
    ORDER_CREATED: {
        "last_order_day": "event_date",
        "last_order_count": "event_count",
        "last_order_amount_usd": "total_amount_usd",
    },
    SHIPMENT_DELAYED: {
        "last_delay_day": "event_date",
        "last_delay_days": "total_delay_days",
    },
    LOW_STOCK: {
        "last_stock_day": "event_date",
        "last_avg_quantity": "avg_quantity_remaining",
    },
}


@dataclass(frozen=True)
class FeatureView:
    """Daily features of an entity, read from a source whose `time_column` is a timestamp.

    A row can be served while its age is between `available_after` and `lifetime`, inclusive.
    Daily aggregates are timestamped at the start of the day, so set `available_after` to one day
    to prevent same-day leakage. Rows with the same entity and timestamp are deduplicated, keeping
    the first when sorted by `features`.
    """

    entity: tuple[str, ...]
    time_column: str
    features: tuple[str, ...]
    lifetime: timedelta = FEATURE_TTL
    available_after: timedelta = timedelta(0)

    def as_of(
        self, requests: DataFrame, source: DataFrame, as_of_time: Column
    ) -> DataFrame:
        """Add `feature_time` and the point-in-time feature values to each request."""
        history = get_first_per_key(
            self._rows(source), [*self.entity, "feature_time"], self.features
        )
        return join_as_of(
            requests,
            history,
            self.entity,
            as_of_time,
            F.col("feature_time"),
            max_age=self.lifetime,
            min_age=self.available_after,
        )

    def latest(self, source: DataFrame, as_of_time: Column | None = None) -> DataFrame:
        """Return each entity's latest servable row at `as_of_time` (default: max source time)."""
        feature_rows = self._rows(source)
        if as_of_time is None:
            as_of_time = feature_rows.agg(F.max("feature_time")).scalar()
        is_servable = F.col("age").between(
            to_micros(self.available_after), to_micros(self.lifetime)
        )
        servable_rows = feature_rows.withColumn(
            "age", micros_between("feature_time", as_of_time)
        ).where(is_servable)
        return get_first_per_key(
            servable_rows, self.entity, ["age", *self.features]
        ).drop("age")

    def _rows(self, source: DataFrame) -> DataFrame:
        feature_time = F.col(self.time_column).alias("feature_time")
        return source.select(*self.entity, feature_time, *self.features)


# Both views read the export of the daily tenant summary.
TENANT_TYPE_FEATURES = FeatureView(
    entity=("tenant_id", "event_type"),
    time_column="event_date",
    features=(
        "event_count",
        "total_amount_usd",
        "total_delay_days",
        "avg_quantity_remaining",
    ),
)
TENANT_FEATURES = replace(
    TENANT_TYPE_FEATURES,
    entity=("tenant_id",),
    features=("event_type", *TENANT_TYPE_FEATURES.features),
)


def build_order_features(
    orders: DataFrame, summary: DataFrame, ttl: timedelta = FEATURE_TTL
) -> DataFrame:
    """Join labelled orders to their tenant's latest metrics per event type from earlier days.

    Each event type is forward-filled on the daily summary, so the orders are joined only once.
    """
    event_type_aggs = [
        F.max(
            F.when(F.col("event_type") == event_type, F.struct(*columns.values()))
        ).alias(event_type)
        for event_type, columns in _ORDER_FEATURES.items()
    ]
    # One row per tenant and day, so window partition size is bounded by the number of days.
    cumulative_window = Window.partitionBy("tenant_id").orderBy("event_date")
    forward_filled = {
        event_type: F.last(event_type, ignorenulls=True).over(cumulative_window)
        for event_type in _ORDER_FEATURES
    }
    history = (
        summary.groupBy("tenant_id", "event_date")
        .agg(*event_type_aggs)
        .withColumns(forward_filled)
    )
    order_columns = ["event_id", "tenant_id", "order_date", "was_delayed"]
    joined = join_as_of(
        orders.select(*order_columns),
        history,
        ["tenant_id"],
        utc_midnight("order_date"),
        utc_midnight("event_date"),
        max_age=ttl,
        min_age=timedelta(days=1),
    )
    features = []
    for event_type, columns in _ORDER_FEATURES.items():
        metrics = F.col(event_type)
        within_ttl = F.datediff("order_date", metrics["event_date"]) <= ttl.days
        features += [
            F.when(within_ttl, metrics[source]).alias(name)
            for name, source in columns.items()
        ]
    return joined.select(*order_columns, *features)
