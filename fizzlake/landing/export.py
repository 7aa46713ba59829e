"""Export of raw sales as tab-separated files, for replay into this or another system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fizzlake.functions.calendar import utc_day
from fizzlake.schemas import LONG, SALES_TEXT_SCHEMA, struct
from fizzlake.sources.delimited import read_delimited, write_delimited

EXPORTED_SALES = struct(struct(row_id=LONG), SALES_TEXT_SCHEMA)


def export_sales(bronze: DataFrame, path: str) -> None:
    """Write raw sales partitioned by UTC load year and month.

    Bronze is stored in arrival order, so each task covers few months and no shuffle is needed.
    """
    load_date = utc_day("loaded_at")
    partition_cols = {"load_year": F.year(load_date), "load_month": F.month(load_date)}
    df = bronze.withColumns(partition_cols).select(
        *EXPORTED_SALES.names, *partition_cols
    )
    write_delimited(df, path, separator="\t", folders=list(partition_cols))


def read_exported_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read a sales export. Empty fields become null, as they do in landed files."""
    return read_delimited(
        spark, path, EXPORTED_SALES, separator="\t", keep_empty_text=False
    )
