"""Parquet tables with idempotent incremental loads that can be interrupted and retried.

Each table is partitioned by day or month, and a load reads and writes only the affected
partitions. All are plain partitioned Parquet and support only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.operators.latest import latest_per_key
from kerbflow.operators.reuse import cached
from kerbflow.sinks.filesystem import Location
from kerbflow.sinks.output import OutputFolder


class PartitionedTable:
    """A table whose partitions can be read and overwritten individually.

    ``part`` is the partition expression. It must yield a calendar period to keep cardinality low.
    """

    partition_columns = ("part",)

    def __init__(self, output: OutputFolder, name: str, schema: str, part: Column):
        self.output = output
        self.name = name
        self.schema = StructType.fromDDL(schema)
        self.part = part

    def stored_parts(self) -> list[str]:
        """List the table's existing partition values."""
        dir_names = (self.output / self.name).names()
        return [
            name.removeprefix("part=") for name in dir_names if name.startswith("part=")
        ]

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df``."""
        return {partition for (partition,) in df.select(self.part).distinct().collect()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in the others."""
        selected = (
            value
            for value in self.stored_parts()
            if partitions is None or value in partitions
        )
        partition_dirs = [f"{self.name}/part={value}" for value in selected]
        return self.output.read_folders(self.name, partition_dirs, self.schema)

    def overwrite_parts(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``."""
        partitioned_df = df.select(*self.schema.names, self.part.alias("part")).hint(
            "rebalance", "part"
        )
        self.output.write_partitions(self.name, partitioned_df, self.partition_columns)


class LoadPartitionedTable(PartitionedTable):
    """A fact table subpartitioned by ``load``, so a rerun overwrites its own rows."""

    partition_columns = ("part", "load")

    def __init__(self, output: OutputFolder, name: str, schema: str, part: Column):
        super().__init__(output, name, f"{schema}, load string", part)

    def record(self, load: str, df: DataFrame) -> set[str]:
        """Replace the load's rows with ``df`` and return its current and previous partitions."""
        if not re.fullmatch(r"[\w-]+", load):
            raise ValueError(
                f"{load!r} can't name a folder; use letters, digits, - and _"
            )
        load_dirs = {
            value: f"{self.name}/part={value}/load={load}"
            for value in self.stored_parts()
        }
        previous_partitions = {
            value for value, path in load_dirs.items() if (self.output / path).exists()
        }
        with cached(df):
            current_partitions = self.parts_of(df)
            self.overwrite_parts(df.withColumn("load", F.lit(load)))
        for partition in previous_partitions - current_partitions:
            self.output.write_table(load_dirs[partition], df.limit(0))
        return previous_partitions | current_partitions


class MergedTable(PartitionedTable):
    """A table that is updated by merging changes into its existing rows.

    Overwriting multiple partitions isn't atomic, and a failure partway through would corrupt the
    input for a retry. The new data is therefore fully staged first, and interrupted loads are
    recovered from staging before the next load starts.
    """

    def upsert(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
    ) -> None:
        """Upsert by key, keeping the row with the highest ``order_by``. Ties go to the new row.

        A row's partition must be determined by its keys.
        """
        self._finish_interrupted_loads()
        with cached(df):
            affected_partitions = self.parts_of(df).intersection(self.stored_parts())
            existing_df = self.read(affected_partitions).withColumn("new", F.lit(False))
            combined_df = existing_df.unionByName(df.withColumn("new", F.lit(True)))
            merged_df = latest_per_key(combined_df, keys, [*order_by, "new"])
            if affected_partitions:
                self._replace(uuid.uuid4().hex, merged_df)
            else:
                # Skip staging: no existing data is at risk, and a retry merges any partial output.
                self.overwrite_parts(merged_df)

    def revise(
        self,
        load: str,
        is_affected: Callable[[str], bool],
        transform: Callable[[DataFrame], DataFrame],
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Transform the rows that ``row_filter`` selects in affected partitions, once per ``load``.

        Rows must be distinct. Only partitions with changed rows are rewritten.
        """
        self._finish_interrupted_loads()
        if self._done_marker(load).exists():
            return
        existing_df = row_filter(
            self.read(set(filter(is_affected, self.stored_parts())))
        )
        with cached(
            self._net(
                _with_multiplicity(transform(existing_df), 1),
                _with_multiplicity(existing_df, -1),
            )
        ) as changes_df:
            if changed_partitions := self.parts_of(changes_df):
                updated_df = self._net(
                    _with_multiplicity(self.read(changed_partitions), 1), changes_df
                )
                self._replace(load, updated_df, may_empty=changed_partitions)
            else:
                self._done_marker(load).touch()

    def _net(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Sum each row's multiplicity (``times``) across both inputs and drop zero totals."""
        grouped = left_df.unionByName(right_df).groupBy(*self.schema.names)
        return grouped.agg(F.sum("times").alias("times")).where("times != 0")

    def _replace(
        self, load: str, df: DataFrame, may_empty: Collection[str] = ()
    ) -> None:
        with self._staging().work_folder(f"{load}@") as staging_dir:
            df.select(*self.schema.names).write.parquet((staging_dir / "rows").path)
            if may_empty:
                for partition in set(may_empty) - self.parts_of(
                    self._staged_rows(staging_dir)
                ):
                    (staging_dir / "emptied" / partition).touch()
            (staging_dir / "ready").touch()
            self._publish(load, staging_dir)

    def _finish_interrupted_loads(self) -> None:
        for name in self._staging().names():
            load = name.rpartition("@")[0]
            staging_dir = self._staging() / name
            if (staging_dir / "ready").exists() and not self._done_marker(
                load
            ).exists():
                self._publish(load, staging_dir)

    def _publish(self, load: str, staging_dir: Location) -> None:
        staged_df = self._staged_rows(staging_dir)
        self.overwrite_parts(staged_df)
        for partition in (staging_dir / "emptied").names():
            self.output.write_table(f"{self.name}/part={partition}", staged_df.limit(0))
        self._done_marker(load).touch()

    def _staged_rows(self, staging_dir: Location) -> DataFrame:
        return self.output.spark.read.schema(self.schema).parquet(
            (staging_dir / "rows").path
        )

    def _staging(self) -> Location:
        return self.output / f"loads/{self.name}/staging"

    def _done_marker(self, load: str) -> Location:
        return self.output / f"loads/{self.name}/done/{load}"


def _with_multiplicity(df: DataFrame, multiplicity: int) -> DataFrame:
    return df.withColumn("times", F.lit(multiplicity))
