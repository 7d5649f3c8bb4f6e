"""Tests that forecasts beat a constant baseline on held-out data and have no data leakage."""

import math
from statistics import fmean, median

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from kerbflow.definitions import load_sql
from kerbflow.models import flights, prices, supply
from kerbflow.models.medians import MedianModel
from kerbflow.plans.pricing.measures import aggregate_supply_by_hour
from kerbflow.plans.pricing.surcharge import compute_hourly_prices
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.flights import FLIGHT_KEY
from kerbflow.sources.tables import Feeds, read_table
from tests.builders import (
    AT_AIRPORT,
    make_flight_batch,
    make_flight,
    plane_types,
    rain,
    taxi,
    write_tables,
)
from tests.compare import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)

FORECASTS = [
    supply.forecast_airport_supply,
    prices.forecast_surcharge,
    flights.predict_arrival_delay,
    flights.estimate_unknown_seats,
]
FLIGHT_KEY_SQL = ", ".join(FLIGHT_KEY)


@pytest.fixture(scope="module")
def long_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def _split_train_test(rows, get_period):
    periods = sorted({get_period(row) for row in rows})
    cutoff = periods[-math.ceil(len(periods) / 5)]
    return [r for r in rows if get_period(r) < cutoff], [
        r for r in rows if get_period(r) >= cutoff
    ]


def _hour(row):
    return row["date_hour"]


def _get_arrival_date(row):
    return row["published_arrival"][:10]


def _compute_error_ratio(
    predicted_df, train_rows, label_col, prediction_col, transform=float
):
    baseline = median(row[label_col] for row in train_rows)
    labelled = [
        row for row in collect_dicts(predicted_df) if row[label_col] is not None
    ]
    mae = fmean(
        abs(transform(row[label_col]) - transform(row[prediction_col]))
        for row in labelled
    )
    return mae / fmean(
        abs(transform(row[label_col]) - transform(baseline)) for row in labelled
    )


def test_supply_forecast(spark, long_dir):
    hourly_sql = f"""
        SELECT date_hour, nb_taxi FROM ({load_sql("hourly_taxi_count")})
        JOIN ({load_sql("calendar_hours")}) USING (date_hour)"""
    train_rows, test_rows = _split_train_test(run_sql(long_dir, hourly_sql), _hour)
    baseline = {"baseline": float(median(row["nb_taxi"] for row in train_rows))}
    predicted_df = supply.forecast_airport_supply(spark, long_dir)
    assert_same_rows(
        predicted_df.drop("predicted_taxis"), [row | baseline for row in test_rows]
    )
    assert (
        _compute_error_ratio(predicted_df, train_rows, "nb_taxi", "predicted_taxis")
        < 0.85
    )


def test_price_forecast(spark, long_dir):
    hourly_sql = f"""
        SELECT date_hour, nb_passenger, surcharge FROM ({load_sql("dated_prices")})
        WHERE surcharge >= 0"""
    train_rows, test_rows = _split_train_test(run_sql(long_dir, hourly_sql), _hour)
    predicted_df = prices.forecast_surcharge(spark, long_dir)
    assert_same_rows(predicted_df.select(*test_rows[0]), test_rows)
    assert (
        _compute_error_ratio(
            predicted_df, train_rows, "nb_passenger", "predicted_passengers"
        )
        < 0.8
    )
    assert (
        _compute_error_ratio(
            predicted_df, train_rows, "surcharge", "predicted_surcharge", math.log1p
        )
        < 0.97
    )


def test_passenger_forecast_beats_baseline_with_one_week_of_data(spark, sample_dir):
    hourly_sql = f"FROM ({load_sql('dated_prices')}) WHERE surcharge >= 0"
    train_rows, _ = _split_train_test(run_sql(sample_dir, hourly_sql), _hour)
    predicted_df = prices.forecast_surcharge(spark, sample_dir)
    assert (
        _compute_error_ratio(
            predicted_df, train_rows, "nb_passenger", "predicted_passengers"
        )
        < 0.8
    )


def test_delay_forecast(spark, sample_dir):
    delays_sql = f"""
        SELECT {FLIGHT_KEY_SQL}, delay_minutes FROM ({load_sql("flight_delays")})
        WHERE delay_minutes IS NOT NULL"""
    train_rows, test_rows = _split_train_test(
        run_sql(sample_dir, delays_sql), _get_arrival_date
    )
    baseline = {"baseline": median(row["delay_minutes"] for row in train_rows)}
    predicted_df = flights.predict_arrival_delay(spark, sample_dir)
    assert_same_rows(
        predicted_df.drop("predicted_delay"), [row | baseline for row in test_rows]
    )
    assert (
        _compute_error_ratio(
            predicted_df, train_rows, "delay_minutes", "predicted_delay"
        )
        < 0.92
    )


def test_seat_estimates(spark, sample_dir):
    seats_sql = f"""
        SELECT {FLIGHT_KEY_SQL}, seats FROM ({load_sql("current_flights")})
        LEFT JOIN plane_types ON plane_type = iata_code"""
    earlier_rows, test_rows = _split_train_test(
        run_sql(sample_dir, seats_sql), _get_arrival_date
    )
    train_rows = [row for row in earlier_rows if row["seats"] is not None]
    unlabelled_rows = [row for row in earlier_rows if row["seats"] is None]
    estimated_df = flights.estimate_unknown_seats(spark, sample_dir)
    assert_same_rows(estimated_df.drop("estimated_seats"), test_rows + unlabelled_rows)
    assert (
        _compute_error_ratio(estimated_df, train_rows, "seats", "estimated_seats") < 0.7
    )
    min_seats, *_, max_seats = sorted(row["seats"] for row in train_rows)
    assert all(
        min_seats <= row["estimated_seats"] <= max_seats
        for row in collect_dicts(estimated_df)
    )


def test_supply_forecast_ignores_current_and_future_hours(spark, sample_dir):
    counts_df = aggregate_supply_by_hour(
        read_table(spark, sample_dir, "taxi_snapshots")
    )
    original = collect_sorted_tuples(
        supply.backtest_supply(counts_df, OutputFolder.of(spark, None))
    )
    perturbed_col = F.when(F.col("date_hour") >= original[5][0], 10**6).otherwise(
        F.col("nb_taxi")
    )
    perturbed_df = counts_df.withColumn("nb_taxi", perturbed_col)
    rerun = collect_sorted_tuples(
        supply.backtest_supply(perturbed_df, OutputFolder.of(spark, None))
    )
    assert [row[3] for row in rerun[:6]] == pytest.approx(
        [row[3] for row in original[:6]]
    )


def test_price_forecast_ignores_last_24_hours(spark, sample_dir):
    prices_df = prices.with_calendar_features(
        compute_hourly_prices(Feeds.read(spark, sample_dir))
    ).dropna()
    original = collect_sorted_tuples(
        prices.backtest_prices(prices_df, OutputFolder.of(spark, None))
    )
    is_recent = F.expr(
        f"hour_start > TIMESTAMP_NTZ '{original[0][0]}:00:00' - INTERVAL 24 HOURS"
    )
    perturbed_cols = {
        c: F.when(is_recent, 10**6).otherwise(F.col(c))
        for c in ("nb_passenger", "surcharge")
    }
    rerun_df = prices.backtest_prices(
        prices_df.withColumns(perturbed_cols), OutputFolder.of(spark, None)
    )
    assert collect_sorted_tuples(rerun_df)[0][3:] == original[0][3:]


def test_reloaded_supply_model_returns_same_predictions(spark, sample_dir, output_dir):
    train_df = supply.build_supply_dataset(
        aggregate_supply_by_hour(read_table(spark, sample_dir, "taxi_snapshots"))
    )
    model = supply.fit_supply_model(train_df)
    model.save(output_dir)
    reloaded_predictions = supply.predict_supply(
        PipelineModel.load(output_dir), train_df
    )
    assert collect_sorted_tuples(reloaded_predictions) == collect_sorted_tuples(
        supply.predict_supply(model, train_df)
    )


def test_median_model_falls_back_to_coarser_groups_before_and_after_reload(
    spark, output_dir
):
    train_rows = [
        ("a", "x", 10),
        ("a", "y", 20),
        ("a", "y", 20),
        ("b", "x", 2),
        ("c", None, 4),
    ]
    train_df = spark.createDataFrame(
        train_rows, "carrier string, origin string, delay int"
    )
    model = MedianModel.fit(
        train_df, "delay", [["carrier"], ["carrier", "origin"]], caution=1.0
    )
    test_df = spark.createDataFrame(
        [("a", "x"), ("a", "new"), ("new", "x"), (None, None)],
        "carrier string, origin string",
    )
    expected = [
        (None, None, 10.0),
        ("a", "new", 17.5),
        ("a", "x", 13.75),
        ("new", "x", 10.0),
    ]
    reloaded_model = model.saved(OutputFolder(spark, output_dir), "model")
    assert collect_sorted_tuples(model.predict(test_df, "delay")) == expected
    assert collect_sorted_tuples(reloaded_model.predict(test_df, "delay")) == expected


@pytest.mark.parametrize("forecast", FORECASTS)
def test_predictions_are_finite_for_edge_case_rows(spark, awkward_dir, forecast):
    predictions = [
        row[-1] for row in collect_sorted_tuples(forecast(spark, awkward_dir))
    ]
    assert predictions and all(map(math.isfinite, predictions))


@pytest.mark.parametrize("forecast", FORECASTS)
@pytest.mark.parametrize("days, predictions", [(0, 0), (1, 0), (2, 1)])
def test_prediction_requires_at_least_one_training_row(
    spark, tmp_path, forecast, days, predictions
):
    times = [f"2024-03-0{day + 1}T08:00:00" for day in range(days)]
    landings = [
        make_flight("AA1", t, status="L", gate_arrival=t, plane_type="X") for t in times
    ]
    data_dir = write_tables(
        tmp_path,
        taxi_snapshots=[taxi(n, time, [AT_AIRPORT]) for n, time in enumerate(times)],
        rain_snapshots=[rain(n, time, S33=0) for n, time in enumerate(times)],
        flight_batches=[make_flight_batch(1, *landings)],
        plane_types=plane_types(X=100),
    )
    assert len(collect_dicts(forecast(spark, data_dir))) == predictions
