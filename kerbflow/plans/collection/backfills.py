"""Expected slots, gaps and progress of backfill runs.

A run's slots are numbered from 0. Progress and gaps are computed only from slots with a response,
so a long run that was abandoned early costs no more to process than a short one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import div, floor_div, sum_or_zero
from kerbflow.functions.slots import file_stem, request_time, slot_seconds
from kerbflow.functions.times import MICROS_PER_SECOND, micros_between, add_seconds
from kerbflow.operators.reuse import checkpointed
from kerbflow.operators.running import with_max_before
from kerbflow.plans.collection.archive import HTTP_OK
from kerbflow.sinks.output import OutputFolder
from kerbflow.sources.tables import read_table

SLOTS_PER_BLOCK = 10_000


class BackfillFailed(RuntimeError):
    """Raised when a run has stopped at a slot for which every request failed."""


def expected_slots(runs: DataFrame) -> DataFrame:
    """Return one row per run and slot. Long runs are repartitioned by block before exploding."""
    last_slot = F.col("expected_slots") - 1
    block_start = F.explode(F.sequence(F.lit(0), last_slot, F.lit(SLOTS_PER_BLOCK)))
    block_slots = F.sequence(
        "first", F.least(F.col("first") + SLOTS_PER_BLOCK - 1, last_slot)
    )
    feed, slot = F.col("feed"), F.col("slot_ts")
    return (
        _with_slot_count(runs)
        .where(last_slot >= 0)
        .withColumn("first", block_start)
        .repartition(
            runs.sparkSession.sparkContext.defaultParallelism, "run_id", "first"
        )
        .withColumn("slot_no", F.explode(block_slots))
        .select("run_id", _slot_time("slot_no").alias("slot_ts"), "feed")
        .withColumns(
            {
                "request_time": request_time(feed, slot),
                "file_stem": file_stem(feed, slot),
            }
        )
    )


def find_missing_slot_ranges(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each run's maximal ranges of consecutive slots without an HTTP 200 response."""
    planned = _with_slot_count(runs)
    return planned.join(_find_gaps(planned, responses), "run_id").select(
        "run_id",
        _slot_time("first_missing").alias("gap_start"),
        "feed",
        _slot_time("last_missing").alias("gap_end"),
        (F.col("last_missing") - F.col("first_missing") + 1).alias("missing_slots"),
        "failed_attempts",
    )


def compute_run_progress(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each run's ``state`` and ``resume_ts``, its first slot without an HTTP 200 response.

    A run is ``complete`` if no such slot exists, ``failed`` if it was attempted, else ``pending``.
    """
    planned = _with_slot_count(runs)
    first_gap = F.min(F.struct("first_missing", "first_answer")).alias("gap")
    first_gaps = (
        _find_gaps(planned, responses)
        .groupBy("run_id")
        .agg(first_gap)
        .select("run_id", "gap.*")
    )
    state = (
        F.when(F.col("first_missing").isNull(), "complete")
        .when(F.col("first_answer").isNull(), "pending")
        .otherwise("failed")
    )
    return planned.join(first_gaps, "run_id", "left").select(
        "run_id",
        "expected_slots",
        F.coalesce("first_missing", "expected_slots").alias("done_slots"),
        _slot_time("first_missing").alias("resume_ts"),
        state.alias("state"),
        F.col("first_answer.http_status").alias("last_status"),
    )


def build_resumed_runs(runs: DataFrame, progress: DataFrame) -> DataFrame:
    """Return the unfinished runs with ``start_ts`` set to the slot where each one stopped."""
    resume_points = progress.select(
        "run_id", F.col("resume_ts").alias("start_ts")
    ).dropna()
    return runs.drop("start_ts").join(resume_points, "run_id").select(*runs.columns)


def raise_on_failed_run(progress: DataFrame) -> None:
    """Raise ``BackfillFailed`` for the first failed run, if any."""
    failed = progress.where(F.col("state") == "failed").orderBy("run_id")
    run = failed.select(
        "run_id", F.col("resume_ts").cast("string"), "last_status"
    ).first()
    if run:
        cause = "a timeout" if run.last_status is None else f"status {run.last_status}"
        raise BackfillFailed(
            f"run {run.run_id} failed at slot {run.resume_ts} with {cause}"
        )


def _with_slot_count(runs: DataFrame) -> DataFrame:
    duration = micros_between(F.col("start_ts"), F.col("end_ts"))
    slot_count = F.when(
        duration >= 0, div(duration, F.col("step") * MICROS_PER_SECOND) + 1
    )
    with_step = runs.withColumn("step", slot_seconds(F.col("feed")))
    return with_step.withColumn("expected_slots", F.zeroifnull(slot_count))


def _slot_time(slot_no_col: str) -> Column:
    return add_seconds(F.col("start_ts"), F.col(slot_no_col) * F.col("step"))


def _get_attempted_slots(planned: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per run and scheduled slot with at least one response."""
    outcomes = responses.groupBy("run_id", "slot_ts").agg(
        F.bool_or(F.col("http_status").eqNullSafe(HTTP_OK)).alias("done"),
        F.count("*").alias("attempts"),
        F.max(F.struct("received_at", "response_id", "http_status")).alias("answer"),
    )
    offset = micros_between(F.col("start_ts"), F.col("slot_ts"))
    step = F.col("step") * MICROS_PER_SECOND
    return (
        outcomes.join(planned, "run_id")
        .where(
            F.col("slot_ts").between(F.col("start_ts"), F.col("end_ts"))
            & (offset % step == 0)
        )
        .select(
            "run_id", div(offset, step).alias("slot_no"), "done", "attempts", "answer"
        )
    )


def _find_gaps(planned: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the gaps between completed slots, each with the latest response for its first slot."""
    # A sentinel slot just past the end, marked as done, closes each run's last gap.
    sentinels = planned.select(
        "run_id", F.col("expected_slots").alias("slot_no"), F.lit(True).alias("done")
    )
    slot_no, is_done = F.col("slot_no"), F.col("done")
    slots = checkpointed(
        _get_attempted_slots(planned, responses)
        .unionByName(sentinels, allowMissingColumns=True)
        .withColumn("block", floor_div(slot_no, SLOTS_PER_BLOCK))
    )
    return (
        with_max_before(
            slots, "last_done", F.when(is_done, slot_no), ["run_id"], ["slot_no"]
        )
        .withColumn("first_missing", F.zeroifnull(F.col("last_done") + 1))
        .groupBy("run_id", "first_missing")
        .agg(
            (F.max(slot_no) - 1).alias("last_missing"),
            sum_or_zero(F.when(~is_done, F.col("attempts"))).alias("failed_attempts"),
            F.max(F.when(slot_no == F.col("first_missing"), F.col("answer"))).alias(
                "first_answer"
            ),
        )
        .where(F.col("first_missing") <= F.col("last_missing"))
    )


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every snapshot that the backfills should fetch, with its request time and file stem."""
    return expected_slots(read_table(spark, data_dir, "collection_runs"))


def missing_slot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing slot ranges that each backfill needs to refetch."""
    runs = read_table(spark, data_dir, "collection_runs")
    return find_missing_slot_ranges(runs, read_table(spark, data_dir, "feed_responses"))


def backfill_stop_and_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute each backfill's resume point and write it to ``progress``.

    With ``strict``, a failed run raises ``BackfillFailed`` after the table has been written.
    """
    runs = read_table(spark, data_dir, "collection_runs")
    progress = compute_run_progress(runs, read_table(spark, data_dir, "feed_responses"))
    saved_progress = OutputFolder.of(spark, output_dir).stored("progress", progress)
    if strict:
        raise_on_failed_run(saved_progress)
    return saved_progress


def resumed_backfill_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each backfill's progress and list the requests that resuming it would make.

    Writes ``progress``.
    """
    progress = backfill_stop_and_resume(spark, data_dir, output_dir)
    return expected_slots(
        build_resumed_runs(read_table(spark, data_dir, "collection_runs"), progress)
    )
