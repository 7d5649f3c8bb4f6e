"""Readers and writers for a job's output directory."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.session import get_shared_dir
from kerbflow.sinks.filesystem import Location

# RFC 4180 quoting, with every character of a field preserved.
_CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class OutputFolder(Location):
    """A job's output directory, with one named subdirectory per dataset.

    Writing a dataset overwrites only that dataset. The directory itself and its other contents are
    not modified.
    """

    @classmethod
    def of(cls, spark: SparkSession, output_dir: str | None) -> "OutputFolder":
        """Use ``output_dir``, defaulting to a unique path under the cluster's shared directory."""
        return cls(
            spark, output_dir or f"{get_shared_dir(spark)}/kerbflow-{uuid.uuid4().hex}"
        )

    def path_of(self, name: str) -> str:
        """Return the path of the named dataset."""
        return f"{self.path}/{name}"

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a DataFrame as Parquet."""
        _overwrite_writer(df, partition_by).parquet(self.path_of(name))

    def set_aside(self, name: str, df: DataFrame) -> None:
        """Write rejected rows as Parquet, rebalancing to avoid one small file per task."""
        self.write_table(name, df.hint("rebalance"))

    def write_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Write Parquet with dynamic partition overwrite, preserving partitions not in ``df``."""
        _overwrite_writer(df, partition_by, "dynamic").parquet(self.path_of(name))

    def read_table(self, name: str, schema: StructType) -> DataFrame:
        """Read a Parquet table with its columns in schema order."""
        quoted_columns = (f"`{column.replace('`', '``')}`" for column in schema.names)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path_of(name))
            .select(*quoted_columns)
        )

    def read_folders(
        self, name: str, partition_dirs: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read zero or more partition directories of a table without listing the others."""
        if not partition_dirs:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_columns)
        reader = self.spark.read.schema(schema).option("basePath", self.path_of(name))
        return reader.parquet(*map(self.path_of, partition_dirs)).select(*schema.names)

    def stored(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame by writing it as Parquet and reading it back."""
        self.write_table(name, df)
        return self.read_table(name, df.schema)

    def write_lines(
        self, name: str, lines: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write the single non-partition column as uncompressed lines of text."""
        _overwrite_writer(lines, partition_by).text(
            self.path_of(name), compression="none"
        )

    def read_lines(self, name: str) -> DataFrame:
        """Read a text dataset with one ``line`` per row."""
        lines = self.spark.read.text(self.path_of(name), lineSep="\n")
        return lines.withColumnRenamed("value", "line")

    def write_csv(self, name: str, df: DataFrame, header: bool = True) -> None:
        """Write a DataFrame as CSV. Nulls and empty strings both become empty fields."""
        _overwrite_writer(df).csv(
            self.path_of(name), header=header, emptyValue="", **_CSV_DIALECT
        )

    def read_csv(
        self, name: str, schema: StructType | str, header: bool = True
    ) -> DataFrame:
        """Read CSV columns by position. Empty fields are null; malformed records fail the read."""
        return self.spark.read.csv(
            self.path_of(name),
            schema,
            header=header,
            multiLine=True,
            mode="FAILFAST",
            **_CSV_DIALECT,
        )


def _overwrite_writer(
    df: DataFrame, partition_by: Sequence[str] = (), partition_mode: str = "static"
) -> DataFrameWriter:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", partition_mode)
    return writer.partitionBy(*partition_by)
