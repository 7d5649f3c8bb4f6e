"""Input tables and tokenizer location for the queries and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession

from kerbflow.sources.tables import table_path

TOKENIZER_NAME = "byte_bpe_50k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory, with all its columns."""
    return spark.read.parquet(table_path(data_dir, table))


def default_tokenizer() -> str:
    """Return the path to the byte-level BPE tokenizer under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
