"""History store for a streaming result. Each batch reads and writes only the hours it affects."""

import re
from collections.abc import Collection
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.functions.arithmetic import floor_div
from kerbflow.sinks.output import OutputFolder

WRITES_PER_TIER = 8

_HOURS_PER_DAY = 24
# All part files from a single Spark write have the same UUID in their names.
_WRITE_ID = re.compile(r"part-\d+-([0-9a-f-]{36})")


class Journal:
    """An append-only record store, partitioned by day and sorted by hour.

    ``hour`` computes a record's hours since the Unix epoch; nulls map to hour 0. An interrupted
    append can leave duplicate records, so readers must tolerate them.

    Each day partition uses tiered compaction. Once a tier reaches ``WRITES_PER_TIER`` writes, its
    records are compacted into the next tier in a single write. File count and write amplification
    therefore grow only logarithmically with the number of batches per day.
    """

    def __init__(self, output: OutputFolder, name: str, schema: str, hour: Column):
        self._output = output
        self._name = name
        self._schema = StructType.fromDDL(f"{schema}, hour bigint")
        self._columns = self._schema.names[:-1]
        self._hour = F.zeroifnull(hour).cast("long")

    def hours_of(self, records: DataFrame) -> set[int]:
        """Return the distinct epoch hours of the records."""
        return {hour for (hour,) in records.select(self._hour).distinct().collect()}

    def append(self, records: DataFrame, hours: set[int] | None = None) -> set[int]:
        """Append records and return their hours. Reads them twice unless ``hours`` is given."""
        hours = self.hours_of(records) if hours is None else hours
        records_with_hour = records.select(*self._columns, self._hour.alias("hour"))
        self._write(records_with_hour, tier=0)
        days = {hour // _HOURS_PER_DAY for hour in hours}
        for tier in count():
            days = {day for day in days if self._is_full(day, tier)}
            if not days:
                return hours
            full_tier_dirs = [f"{self._name}/day={day}/tier={tier}" for day in days]
            self._write(
                self._output.read_folders(self._name, full_tier_dirs, self._schema),
                tier + 1,
            )
            for tier_dir in full_tier_dirs:
                self._output.write_table(tier_dir, records_with_hour.limit(0))

    def read(self, hours: Collection[int]) -> DataFrame:
        """Read the given hours without listing other day partitions or reading unrelated files."""
        day_dirs = {f"{self._name}/day={hour // _HOURS_PER_DAY}" for hour in hours}
        existing_dirs = [
            day_dir for day_dir in day_dirs if (self._output / day_dir).exists()
        ]
        records = self._output.read_folders(self._name, existing_dirs, self._schema)
        hour_literals = ", ".join(f"{hour}L" for hour in hours) or "NULL"
        return records.where(f"hour IN ({hour_literals})").drop("hour")

    def _write(self, records: DataFrame, tier: int) -> None:
        partition_cols = {
            "day": floor_div(F.col("hour"), _HOURS_PER_DAY),
            "tier": F.lit(tier),
        }
        by_day = records.distinct().withColumns(partition_cols).hint("rebalance", "day")
        writer = by_day.sortWithinPartitions(*partition_cols, "hour").write.partitionBy(
            *partition_cols
        )
        writer.parquet(self._output.path_of(self._name), mode="append")

    def _is_full(self, day: int, tier: int) -> bool:
        file_names = (self._output / f"{self._name}/day={day}/tier={tier}").names()
        return len(set(_WRITE_ID.findall(" ".join(file_names)))) >= WRITES_PER_TIER
