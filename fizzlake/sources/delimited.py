"""Lossless reading and writing of delimited text with a fixed schema."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fizzlake.operators.sizes import limit_task_size
from fizzlake.schemas import STRING
from fizzlake.sources import storage

# Multiline CSV files are not splittable, so cap their size.
ROWS_PER_FILE = 1_000_000

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(
    df: DataFrame, path: str, separator: str = ",", folders: Sequence[str] = ()
) -> None:
    """Overwrite ``path`` with delimited files with headers, partitioned by the ``folders`` columns.

    Nulls are written as empty fields and empty strings as a pair of quotes.
    """
    storage.require_replaceable(df.sparkSession, path)
    with limit_task_size(df):
        (
            df.write.options(**_DIALECT, sep=separator, maxRecordsPerFile=ROWS_PER_FILE)
            .partitionBy(*folders)
            .option("partitionOverwriteMode", "static")
            .csv(path, mode="overwrite")
        )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separator: str = ",",
    keep_empty_text: bool = True,
) -> DataFrame:
    """Read ``path`` recursively, failing on any header or value that doesn't match the schema."""
    # Spark reads values equal to nullValue as null, so a random marker preserves empty strings.
    null_marker = uuid.uuid4().hex if keep_empty_text else ""
    return spark.read.options(
        **_DIALECT,
        sep=separator,
        nullValue=null_marker,
        multiLine=any(field.dataType == STRING for field in schema),
        recursiveFileLookup=True,
        enforceSchema=False,
        mode="FAILFAST",
    ).csv(path, schema)
