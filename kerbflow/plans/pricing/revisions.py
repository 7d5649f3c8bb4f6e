"""Price restatements for late-arriving documents and seat capacity corrections."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.pricing import surcharge
from kerbflow.functions.times import HOUR, add_seconds
from kerbflow.plans.pricing.measures import aggregate_demand_by_hour
from kerbflow.plans.pricing.surcharge import (
    METRIC_COLUMNS,
    PRICE_COLUMNS,
    PRICE_SCHEMA,
    compute_hourly_prices,
    with_surcharge,
)
from kerbflow.plans.pricing.tallies import (
    COUNT_COLUMNS,
    COUNT_SCHEMA,
    has_all_feeds,
    month_partition,
    aggregate_hourly_counts,
)
from kerbflow.sinks.output import OutputFolder
from kerbflow.sinks.tables import LoadPartitionedTable, MergedTable
from kerbflow.sources.capacity import UNNAMED_TYPE, clean_capacity
from kerbflow.sources.flights import get_records_with_arrival_time
from kerbflow.sources.tables import Feeds, read_table


class IncrementalPriceTable:
    """A persisted price table that merges new documents without reprocessing earlier ones.

    Each load's hourly counts are stored alongside the prices, including hours that can't be priced
    yet. Each price records the change made by the latest load with data for that hour.
    """

    def __init__(self, output: OutputFolder):
        schema = (
            f"{PRICE_SCHEMA}, change string, previous_surcharge bigint, load string"
        )
        self._tallies = LoadPartitionedTable(
            output, "hourly_tallies", COUNT_SCHEMA, month_partition()
        )
        self._prices = MergedTable(output, "hourly_prices", schema, month_partition())

    def merge(self, load_id: str, feeds: Feeds) -> None:
        """Overwrite a load's counts with those from ``feeds`` and recompute the affected prices.

        The merge is idempotent. Reusing a load ID with different documents replaces the earlier
        ones. Load IDs must sort in the order in which the loads are first merged.
        """
        affected_months = self._tallies.record(load_id, aggregate_hourly_counts(feeds))
        repriced = _price_before_and_after_last_load(
            self._tallies.read(affected_months)
        )
        self._prices.revise(
            uuid.uuid4().hex, lambda month: month in affected_months, lambda _: repriced
        )

    def changes_by(self, load_id: str) -> DataFrame:
        """Return all prices with the latest load's ``change`` type and the previous surcharge."""
        is_affected = F.col("load") == load_id
        previous_surcharge = F.when(is_affected, F.col("previous_surcharge")).otherwise(
            F.col("surcharge")
        )
        return self._prices.read().select(
            *PRICE_COLUMNS,
            F.when(is_affected, F.col("change")).otherwise("unchanged").alias("change"),
            previous_surcharge.alias("previous_surcharge"),
        )


def _price_before_and_after_last_load(counts: DataFrame) -> DataFrame:
    """Compute each hour's price before and after the latest load with data for that hour."""
    load_window = Window.partitionBy("date_hour").orderBy("load")
    running_totals = counts.withColumns(
        {name: F.sum(name).over(load_window) for name in COUNT_COLUMNS}
    )
    metrics = F.when(has_all_feeds(), F.struct(*METRIC_COLUMNS))
    previous_metrics = F.col("before")
    price_history = with_surcharge(running_totals).withColumns(
        {
            "before": F.lag(metrics).over(load_window),
            "is_latest": F.lead("load").over(load_window).isNull(),
        }
    )
    change_type = (
        F.when(previous_metrics.isNull(), "inserted")
        .when(previous_metrics != metrics, "updated")
        .otherwise("unchanged")
    )
    return price_history.where(F.col("is_latest") & has_all_feeds()).select(
        *PRICE_COLUMNS,
        change_type.alias("change"),
        previous_metrics["surcharge"].alias("previous_surcharge"),
        "load",
    )


def merge_seat_lists(plane_types: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert plane types, keeping existing values where the update has none. No type is deleted."""
    merged = plane_types.alias("old").join(updates.alias("new"), "iata_code", "full")
    new_name = F.nullif(F.col("new.type_name"), F.lit(UNNAMED_TYPE))
    return merged.select(
        "iata_code",
        F.coalesce("new.seats", "old.seats").alias("seats"),
        F.coalesce(new_name, "old.type_name").alias("type_name"),
    )


def restate_prices(feeds: Feeds, revised_types: DataFrame) -> DataFrame:
    """Return old and new prices for hours whose passenger count changes with ``revised_types``."""
    records = get_records_with_arrival_time(feeds.flight_batches, "plane_type")
    revised_demand = aggregate_demand_by_hour(records, revised_types).select(
        "date_hour", F.col("nb_passenger").alias("new_passengers")
    )
    new_passengers = F.col("new_passengers")
    return (
        compute_hourly_prices(feeds)
        .join(revised_demand, "date_hour")
        .where(~F.col("nb_passenger").eqNullSafe(new_passengers))
        .select(
            "date_hour",
            F.col("nb_passenger").alias("old_passengers"),
            new_passengers,
            F.col("surcharge").alias("old_surcharge"),
            surcharge(F.col("nb_taxi"), new_passengers, F.col("rain_effect")).alias(
                "new_surcharge"
            ),
        )
    )


def surcharge_late_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    late_hours: int = 12,
) -> DataFrame:
    """Save prices from on-time documents, then merge late-arriving ones into the affected hours.

    A document is late if it landed more than ``late_hours`` after its slot. Writes
    ``hourly_prices`` and the underlying ``hourly_tallies``.
    """
    feeds = Feeds.read(spark, data_dir)
    is_late = F.col("landed_at") > add_seconds(
        F.col("slot_ts"), F.lit(late_hours * HOUR)
    )
    price_table = IncrementalPriceTable(OutputFolder.of(spark, output_dir))
    price_table.merge("1-punctual", feeds.where(~is_late))
    price_table.merge("2-late", feeds.where(is_late))
    return price_table.changes_by("2-late")


def capacity_upsert_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the revised capacity CSV into the seat capacity table and report the changed hours.

    The merged table is written to ``seat_list``.
    """
    feeds = Feeds.read(spark, data_dir)
    updates = clean_capacity(read_table(spark, data_dir, "capacity_lines"))
    merged = merge_seat_lists(feeds.plane_types, updates)
    return restate_prices(
        feeds, OutputFolder.of(spark, output_dir).stored("seat_list", merged)
    )
