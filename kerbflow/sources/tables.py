"""Readers for input tables. Each is a Parquet file or directory named ``<table>.parquet``."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: str, only: str = ""
) -> DataFrame:
    """Read a table with its declared schema, or with the pruned schema given in ``only``.

    Spark prunes the schema automatically, unless a job checks whether an array element is null.
    """
    return spark.read.schema(only or TABLE_SCHEMAS[table]).parquet(
        table_path(data_dir, table)
    )


def table_version(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return a fingerprint of a table's file metadata, without reading the file contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    fingerprint = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return str(reader.load(table_path(data_dir, table)).agg(fingerprint).first()[0])


class Feeds(NamedTuple):
    """The input DataFrames for pricing."""

    taxi_snapshots: DataFrame
    flight_batches: DataFrame
    rain_snapshots: DataFrame
    plane_types: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Feeds":
        """Read the four input tables from the data directory."""
        return cls(*(read_table(spark, data_dir, table) for table in cls._fields))

    def where(self, condition: Column | str) -> "Feeds":
        """Filter each feed by ``condition``, leaving the ``plane_types`` lookup unchanged."""
        return self._replace(
            taxi_snapshots=self.taxi_snapshots.where(condition),
            flight_batches=self.flight_batches.where(condition),
            rain_snapshots=self.rain_snapshots.where(condition),
        )
