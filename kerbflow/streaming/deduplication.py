"""Deduplicate streaming taxi documents by content, regardless of delivery count or snapshot ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kerbflow.functions.geo import count_inside
from kerbflow.functions.times import to_epoch_hours, wall_clock
from kerbflow.operators.reuse import cached
from kerbflow.places import AIRPORT
from kerbflow.sinks.journal import Journal
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.schemas import TABLE_SCHEMAS
from kerbflow.sources.taxis import document_digest, first_feature, taxi_documents
from kerbflow.streaming.runtime import (
    Pace,
    await_all,
    start_appending,
    start_merging,
    stream_parquet,
    stream_table,
)

_DOCUMENTS = "taxi_documents"
_QUARANTINE_PATH = "loads/quarantined_snapshots"


def start_deduplicating(
    snapshots: DataFrame, output: OutputFolder, pace: Pace = Pace()
) -> list[StreamingQuery]:
    """Append one row per new document to ``taxi_documents``.

    The deduplication key is the fleet ID, raw timestamp and full coordinate list. Rows without a
    timestamp or coordinates go to ``quarantined_snapshots``. Duplicates within a micro-batch are
    combined before the shuffle. A duplicate has the same timestamp as its original, so the batch is
    anti-joined only against the stored digests for the hours it covers.

    Each micro-batch is read once to write both tables.
    """
    timestamp = first_feature()["properties"]["timestamp"]
    coordinates = first_feature()["geometry"]["coordinates"]
    reason = F.when(timestamp.isNull(), "no_timestamp").when(
        coordinates.isNull(), "no_coordinates"
    )
    is_valid = F.isnull("reason")
    digest = document_digest(F.col("fleet_id"), timestamp, coordinates)
    # Invalid rows are all retained, including duplicates, so each gets a unique ID as its digest.
    row_id = F.monotonically_increasing_id().cast("string").cast("binary")
    digest_journal = Journal(
        output, "taxi_digests", "digest binary, load string", F.col("hour")
    )
    (output / f"{_DOCUMENTS}/_table").touch()

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        keyed_df = batch_df.withColumn(
            "digest", F.when(is_valid, digest).otherwise(row_id)
        )
        with cached(keyed_df.dropDuplicates(["digest"])) as deduped_df:
            valid_df = deduped_df.where(is_valid)
            hours = digest_journal.hours_of(valid_df)
            existing_digests = digest_journal.read(hours).where(
                F.col("load") != load_id
            )
            new_df = valid_df.join(existing_digests, "digest", "left_anti").select(
                *snapshots.columns
            )
            output.write_table(f"{_DOCUMENTS}/load={load_id}", new_df)
            # Append digests after the write so that the batch doesn't read back its own digests.
            digest_journal.append(valid_df.withColumn("load", F.lit(load_id)), hours)
            _quarantine(
                deduped_df.where(~is_valid).select(*snapshots.columns, "reason"),
                output,
                load_id,
            )

    annotated_df = snapshots.withColumns(
        {"reason": reason, "hour": to_epoch_hours(wall_clock(timestamp))}
    )
    return [start_merging(annotated_df, _DOCUMENTS, output, pace, merge_batch)]


def _quarantine(invalid_df: DataFrame, output: OutputFolder, load_id: str) -> None:
    """Append a load's rows to ``quarantined_snapshots``, once however often the load is run.

    Only a stream can add to that table's commit log. It catches up on the rows as saved here, and
    so never sees a load half written.
    """
    success_marker = output / f"{_QUARANTINE_PATH}/{load_id}/_saved"
    if not success_marker.exists():
        output.set_aside(f"{_QUARANTINE_PATH}/{load_id}", invalid_df)
        success_marker.touch()
    staged_stream = stream_parquet(
        output / f"{_QUARANTINE_PATH}/*", invalid_df.schema.toDDL()
    )
    await_all(start_appending(staged_stream, "quarantined_snapshots", output, Pace()))


def read_distinct_snapshots(output: OutputFolder) -> DataFrame:
    """Read the deduplicated snapshots with the ``taxi_snapshots`` schema."""
    return output.read_table(
        _DOCUMENTS, StructType.fromDDL(TABLE_SCHEMAS["taxi_snapshots"])
    )


def stream_dedup_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Ingest each taxi document once, dropping redeliveries and stale duplicates from the stream.

    Appends to ``taxi_documents``, ``taxi_digests`` and ``quarantined_snapshots``. Quarantined rows
    are staged under ``loads``.
    """
    output = OutputFolder.of(spark, output_dir)
    snapshots = stream_table(data_dir, "taxi_snapshots", output, pace)
    await_all(*start_deduplicating(snapshots, output, pace))
    return taxi_documents(read_distinct_snapshots(output)).select(
        "fleet_id",
        "snapshot_time",
        F.array_size("coordinates").cast("long").alias("points"),
        count_inside(F.col("coordinates"), AIRPORT).alias("nb_taxi"),
    )
