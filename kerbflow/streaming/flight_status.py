"""Streaming tracking of flight status transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.times import to_epoch_hours, wall_clock
from kerbflow.operators.reuse import cached
from kerbflow.operators.runs import run_starts
from kerbflow.plans.flights.register import flight_day_partition
from kerbflow.sinks.journal import Journal
from kerbflow.sinks.output import OutputFolder
from kerbflow.sinks.tables import MergedTable
from kerbflow.sources.flights import FLIGHT_KEY, RECORD_ORDER, explode_flight_fields
from kerbflow.streaming.runtime import Pace, await_all, start_merging, stream_table

_FLIGHT_KEY_SCHEMA = ", ".join(f"{name} string" for name in FLIGHT_KEY)
_REPORT_SCHEMA = f"{_FLIGHT_KEY_SCHEMA}, fetched_at timestamp_ntz, batch_id bigint, record_no int, status string"
_STATUS_PATH_SCHEMA = f"{_FLIGHT_KEY_SCHEMA}, status_path array<string>, current_status string, status_since timestamp_ntz"


def status_table(output: OutputFolder) -> MergedTable:
    """Return the ``status_paths`` table, partitioned by flight day."""
    return MergedTable(
        output, "status_paths", _STATUS_PATH_SCHEMA, flight_day_partition()
    )


def status_reports(batches: DataFrame) -> DataFrame:
    """Extract each record's flight key, ordering columns and status, dropping rows with nulls."""
    records = explode_flight_fields(batches, *FLIGHT_KEY, "status")
    return records.select(*FLIGHT_KEY, *RECORD_ORDER, "status").dropna()


def status_paths(reports: DataFrame) -> DataFrame:
    """Return each flight's statuses in fetch order, with consecutive duplicates removed."""
    last_transition = F.element_at("starts", -1)
    return run_starts(reports, FLIGHT_KEY, RECORD_ORDER, "status").select(
        *FLIGHT_KEY,
        F.col("starts.status").alias("status_path"),
        last_transition["status"].alias("current_status"),
        last_transition["fetched_at"].alias("status_since"),
    )


def start_tracking_statuses(
    batches: DataFrame, output: OutputFolder, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a query that recomputes the status paths of the flights in each micro-batch.

    A late-arriving report can split an earlier run of one status, so the reports are stored too.
    """
    hour = to_epoch_hours(wall_clock(F.col("published_arrival")))
    journal = Journal(output, "status_reports", _REPORT_SCHEMA, hour)
    table = status_table(output)

    def merge_batch(batch: DataFrame, _: str) -> None:
        with cached(batch):
            history = journal.read(journal.append(batch))
            flight_keys = batch.select(*FLIGHT_KEY).distinct()
            affected_reports = history.join(
                flight_keys, flight_keys.columns, "left_semi"
            )
            table.upsert(status_paths(affected_reports), FLIGHT_KEY)

    return start_merging(status_reports(batches), table.name, output, pace, merge_batch)


def stream_flight_status_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track each flight's status from scheduled to landed as batches arrive out of order.

    Maintains the ``status_paths`` table and the underlying ``status_reports`` journal.
    """
    output = OutputFolder.of(spark, output_dir)
    batches = stream_table(data_dir, "flight_batches", output, pace)
    await_all(start_tracking_statuses(batches, output, pace))
    return status_table(output).read()
