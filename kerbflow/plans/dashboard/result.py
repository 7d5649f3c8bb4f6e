"""Publish the hourly result and derive the dashboard's metrics and replay frames."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.functions.display import (
    CODE_SEPARATOR,
    OBSERVATIONS_PER_TAXI,
    PREVIEW_CODES,
    available_taxis,
    flight_code_preview,
    row_to_text,
    weather_icon_counts,
)
from kerbflow.functions.flights import flight_code
from kerbflow.functions.text import null_if_empty
from kerbflow.functions.times import hour_start
from kerbflow.plans.pricing.surcharge import (
    PRICE_COLUMNS,
    get_first_hours,
    compute_hourly_prices,
)
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.flights import get_records_with_arrival_time
from kerbflow.sources.tables import Feeds

# The dashboard's replay loops over this many hours.
FRAMES = 20

_PUBLISHED = "published"
# The dashboard reads the last five fields by position.
_PUBLISHED_SCHEMA = """
    date_hour string, day string, hour_of_day int, nb_taxi bigint, nb_passenger bigint,
    flight_codes string, rain_effect bigint, surcharge bigint"""


def collect_codes_by_hour(batches: DataFrame) -> DataFrame:
    """Return each hour's sorted ``flight_codes`` as a delimited string, one code per record."""
    return concat_flight_codes(
        _extract_hourly_codes(batches).groupBy("date_hour", "code").count()
    )


def concat_flight_codes(counts: DataFrame) -> DataFrame:
    """Build each hour's ``flight_codes`` from rows of ``date_hour``, ``code`` and ``count``.

    Duplicate codes are shuffled as counts and expanded only in the final string.
    """
    entries = F.sort_array(
        F.collect_list(F.struct("code", F.col("count").cast("int").alias("n")))
    )
    codes = F.flatten(
        F.transform(entries, lambda entry: F.array_repeat(entry["code"], entry["n"]))
    )
    text = null_if_empty(F.array_join(codes, CODE_SEPARATOR))
    return counts.groupBy("date_hour").agg(text.alias("flight_codes"))


def build_hourly_previews(batches: DataFrame) -> DataFrame:
    """Compute each hour's ``flight_count`` and ``flight_preview`` without collecting all codes."""
    # The hourly total row has a null code, so it sorts first.
    grouping_sets = [["date_hour"], ["date_hour", "code"]]
    counts = (
        _extract_hourly_codes(batches)
        .groupingSets(grouping_sets, "date_hour", "code")
        .count()
    )
    # One code beyond the preview limit is enough to detect that the list must be truncated.
    max_codes = PREVIEW_CODES + 1
    rank = F.row_number().over(Window.partitionBy("date_hour").orderBy("code"))
    repeats = F.array_repeat("code", F.least("count", F.lit(max_codes)).cast("int"))
    first_codes = F.sort_array(
        F.flatten(F.collect_list(F.when(F.isnotnull("code"), repeats)))
    )
    top_rows = counts.withColumn("place", rank).where(F.col("place") <= 1 + max_codes)
    return top_rows.groupBy("date_hour").agg(
        F.max("count").alias("flight_count"),
        flight_code_preview(first_codes).alias("flight_preview"),
    )


def _extract_hourly_codes(batches: DataFrame) -> DataFrame:
    records = get_records_with_arrival_time(batches, "carrier_code", "flight_number")
    return records.select("date_hour", flight_code().alias("code")).dropna()


def publish(prices: DataFrame, codes: DataFrame, output: OutputFolder) -> None:
    """Overwrite the ``published`` CSV. Rows are sorted by hour across files in filename order."""
    start = hour_start(F.col("date_hour"))
    rows = prices.join(codes, "date_hour", "left").select(
        "date_hour",
        start.cast("date").cast("string").alias("day"),
        F.hour(start).alias("hour_of_day"),
        "nb_taxi",
        "nb_passenger",
        "flight_codes",
        "rain_effect",
        "surcharge",
    )
    output.write_csv(_PUBLISHED, rows.orderBy("date_hour"))


def read_published(output: OutputFolder) -> DataFrame:
    """Read the eight-column CSV written by ``publish``."""
    # The hour key is never null, so an empty CSV field was originally an empty string.
    return output.read_csv(_PUBLISHED, _PUBLISHED_SCHEMA).fillna({"date_hour": ""})


def compute_dashboard_metrics(
    prices: DataFrame,
    batches: DataFrame,
    observations_per_taxi: int = OBSERVATIONS_PER_TAXI,
) -> DataFrame:
    """Compute all dashboard metrics for each priced hour."""
    return prices.join(build_hourly_previews(batches), "date_hour", "left").select(
        "date_hour",
        available_taxis(F.col("nb_taxi"), observations_per_taxi).alias(
            "available_taxis"
        ),
        "nb_passenger",
        F.zeroifnull("flight_count").alias("flight_count"),
        F.coalesce("flight_preview", F.lit("")).alias("flight_preview"),
        *weather_icon_counts(F.col("rain_effect")),
        "surcharge",
    )


def get_row_as_text(prices: DataFrame, position: int) -> DataFrame:
    """Return the row at a 1-based position in hour order as text, or no rows if out of range."""
    row = (
        prices.orderBy("date_hour")
        .offset(max(position - 1, 0))
        .limit(1 if position > 0 else 0)
    )
    return row.select(
        F.lit(position).cast("long").alias("position"),
        "date_hour",
        row_to_text(*PRICE_COLUMNS).alias("row_text"),
    )


def number_frames(prices: DataFrame, frames: int) -> DataFrame:
    """Return the first hours with a 1-based ``frame`` number. The window covers only those rows."""
    frame = F.row_number().over(Window.orderBy("date_hour"))
    return get_first_hours(prices, frames).select(frame.alias("frame"), *PRICE_COLUMNS)


def publish_result_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the hourly result with its flight codes as the dashboard's CSV, and read it back.

    Writes ``published``.
    """
    feeds = Feeds.read(spark, data_dir)
    output = OutputFolder.of(spark, output_dir)
    publish(
        compute_hourly_prices(feeds),
        collect_codes_by_hour(feeds.flight_batches),
        output,
    )
    return read_published(output).drop("day", "hour_of_day")


def dashboard_feed(
    spark: SparkSession,
    data_dir: str,
    observations_per_taxi: int = OBSERVATIONS_PER_TAXI,
) -> DataFrame:
    """Compute the dashboard metrics for all priced hours from the source feeds."""
    feeds = Feeds.read(spark, data_dir)
    return compute_dashboard_metrics(
        compute_hourly_prices(feeds), feeds.flight_batches, observations_per_taxi
    )


def row_at_position(
    spark: SparkSession, data_dir: str, position: int = FRAMES
) -> DataFrame:
    """Return one row of the hourly result by position, as comma-separated text."""
    return get_row_as_text(compute_hourly_prices(Feeds.read(spark, data_dir)), position)


def replay_frames(
    spark: SparkSession, data_dir: str, frames: int = FRAMES
) -> DataFrame:
    """Number the first hours of the result as the frames of the dashboard's replay loop."""
    return number_frames(compute_hourly_prices(Feeds.read(spark, data_dir)), frames)
