"""Input tables, each stored as a ``NAME.parquet`` file or directory under a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fizzlake.schemas import INPUT_SCHEMAS
from fizzlake.sources.tables import Table


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def input_table(spark: SparkSession, data_dir: str, name: str) -> Table:
    return Table(spark, input_path(data_dir, name), INPUT_SCHEMAS[name])


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, failing if the table is missing."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))
