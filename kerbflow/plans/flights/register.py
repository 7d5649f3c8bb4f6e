"""Maintain a table with the current state of every flight."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.flights import arrival_time
from kerbflow.functions.times import (
    date_partition_value,
    from_seconds,
    month_label,
    to_seconds,
    wall_clock,
)
from kerbflow.sinks.output import OutputFolder
from kerbflow.sinks.tables import MergedTable
from kerbflow.sources.flights import (
    ARRIVAL_FIELDS,
    FLIGHT_KEY,
    RECORD_ORDER,
    flight_records,
    has_identity,
    read_flight_batches,
)

_FIELDS = (*FLIGHT_KEY, *ARRIVAL_FIELDS, "status", "plane_type")
_SCHEMA = """
    carrier_code string, flight_number string, departure_airport string, published_arrival string,
    status string, arrival_time string, plane_type string,
    batch_id bigint, fetched_at timestamp_ntz, record_no int"""


def flight_day_partition() -> Column:
    """Return a flight's date partition value, derived from the flight key."""
    return date_partition_value(wall_clock(F.col("published_arrival")))


class LatestFlightStore:
    """Stores each flight's last-fetched record. Merges are idempotent and order-independent.

    Records with an incomplete flight key are written to ``quarantined_records``.
    """

    def __init__(self, output: OutputFolder):
        self._flights = MergedTable(output, "flights", _SCHEMA, flight_day_partition())
        fetch_month = month_label(F.col("fetched_at"))
        self._quarantine = MergedTable(
            output, "quarantined_records", _SCHEMA, fetch_month
        )

    def merge(self, batches: DataFrame) -> None:
        """Upsert the flight records in the given batches."""
        records = flight_records(batches, _FIELDS).withColumn(
            "arrival_time", arrival_time()
        )
        records = records.select(*self._flights.schema.names)
        self._quarantine.upsert(
            records.where(~has_identity()), ["batch_id", "record_no"]
        )
        self._flights.upsert(records.where(has_identity()), FLIGHT_KEY, RECORD_ORDER)

    def flights(self) -> DataFrame:
        """Return the latest record for each flight."""
        return self._flights.read().drop("record_no")

    def quarantined(self) -> DataFrame:
        """Return the records with an incomplete flight key."""
        return self._quarantine.read()


def split_into_loads(batches: DataFrame, num_loads: int) -> list[DataFrame]:
    """Split batches into loads of roughly equal size, ordered by ``landed_at``."""
    landed_at = F.col("landed_at")
    quantiles = [i / num_loads for i in range(num_loads)]
    (starts,) = batches.select(
        F.percentile_approx(to_seconds(landed_at), quantiles)
    ).first()
    start_filters = [
        landed_at >= from_seconds(F.lit(start)) for start in (starts or [])[1:]
    ]
    bounds = pairwise([F.lit(True), *start_filters, F.lit(False)])
    return [
        batches.where(reached_start & ~reached_end)
        for reached_start, reached_end in bounds
    ]


def flight_status_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Incrementally upsert status batches into a table with one current row per flight.

    Maintains ``flights`` and ``quarantined_records``.
    """
    store = LatestFlightStore(OutputFolder.of(spark, output_dir))
    for load in split_into_loads(read_flight_batches(spark, data_dir, *_FIELDS), loads):
        store.merge(load)
    return store.flights()
