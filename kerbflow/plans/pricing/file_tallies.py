"""Price raw files in a single pass that parses each file and aggregates it to hourly counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.flights import arrival_time, flight_code
from kerbflow.functions.geo import count_inside
from kerbflow.functions.pricing import rain_flag
from kerbflow.functions.times import hour_key
from kerbflow.operators.reuse import checkpointed
from kerbflow.places import AIRPORT, REGIONAL_STATIONS
from kerbflow.plans.collection.landing import QUARANTINE
from kerbflow.plans.pricing.surcharge import PRICE_COLUMNS, with_surcharge
from kerbflow.plans.pricing.tallies import (
    FEED_COUNT_COLUMNS,
    COUNT_COLUMNS,
    has_all_feeds,
)
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.capacity import with_seats
from kerbflow.sources.documents import OK, classify_documents, json_files
from kerbflow.sources.flights import FIELD_PATHS
from kerbflow.sources.taxis import taxi_documents


def aggregate_file_counts(
    files: DataFrame, output: OutputFolder, with_codes: bool = False
) -> DataFrame:
    """Quarantine invalid ``.json`` files and return aggregated counts for the valid ones.

    Sums ``nb_taxi``, ``records`` and ``rain_effect`` by ``date_hour``, ``plane_type`` and,
    optionally, flight ``code``. Only these aggregates and the rejected files are materialized.
    """
    parsed = classify_documents(json_files(files), "file_text")
    rejected_file = F.struct("file_path", "feed", "file_text", "verdict")
    rain_item = F.get("rain_items", 0)
    reading = F.col("reading")
    # Each file populates at most one feed's array, so the two explodes never form a cross product.
    exploded = (
        taxi_documents(parsed)
        .select(
            F.when(F.col("verdict") != OK, rejected_file).alias("refused"),
            F.coalesce("snapshot_time", rain_item["timestamp"]).alias("time"),
            count_inside(F.col("coordinates"), AIRPORT).alias("inside"),
            rain_item["readings"].alias("readings"),
            "flight_statuses",
        )
        .withColumn("record", F.explode_outer("flight_statuses"))
        .withColumn("reading", F.explode_outer("readings"))
        .withColumns(
            {name: F.col(f"record.{path}") for name, path in FIELD_PATHS.items()}
        )
    )
    is_eligible_reading = (
        reading["station_id"].isin(*REGIONAL_STATIONS) & reading["value"].isNotNull()
    )
    grouped = exploded.groupBy(
        "refused",
        hour_key(F.coalesce("time", arrival_time())).alias("date_hour"),
        "plane_type",
        F.when(F.lit(with_codes), flight_code()).alias("code"),
    )
    counts = checkpointed(
        grouped.agg(
            F.nullifzero(F.sum("inside")).alias("nb_taxi"),
            F.nullifzero(F.count("record")).alias("records"),
            F.sum(F.when(is_eligible_reading, rain_flag(reading["value"]))).alias(
                "rain_effect"
            ),
        )
    )
    output.set_aside(
        QUARANTINE, counts.where(F.isnotnull("refused")).select("refused.*")
    )
    hourly_counts = counts.where(F.isnotnull("date_hour"))
    return hourly_counts.select(
        "date_hour", "plane_type", "code", *FEED_COUNT_COLUMNS.values()
    )


def compute_prices_from_counts(counts: DataFrame, plane_types: DataFrame) -> DataFrame:
    """Return one row of ``PRICE_COLUMNS`` for each hour with data from all feeds."""
    passengers = F.col("seats") * F.col("records")
    with_passengers = with_seats(counts, plane_types).withColumn(
        "nb_passenger", passengers
    )
    hourly_counts = with_passengers.groupBy("date_hour").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )
    return with_surcharge(hourly_counts.where(has_all_feeds())).select(*PRICE_COLUMNS)
