"""Builders for small test inputs. All brands, regions and messages are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fizzlake.schemas import (
    CHANNEL_GROUPS_SCHEMA,
    SALES_BRONZE_SCHEMA,
    SALES_COLUMNS,
    SALES_SILVER_SCHEMA,
)

SALES_HEADER = (
    "DATE\tYEAR\tMONTH\tPERIOD\tCE_BRAND_FLVR\tBRAND_NM\tPKG_CAT\tPkg_Cat_Desc\tTSR_PCKG_NM"
    "\tBtlr_Org_LVL_C_Desc\tCHNL_GROUP\tTRADE_CHNL_DESC\t$ Volume"
)
CHANNEL_GROUP_ROWS = [
    (1, "KIOSK", "ON THE GO", "SOFT ONLY"),
    (2, "TAVERN", None, "LICENSED"),
    (3, "TAVERN", "HOSPITALITY", "LICENSED"),
    (4, "TAVERN", "LEISURE", "LICENSED"),
    (5, "KIOSK", "ON THE GO", "SOFT ONLY"),
    (6, None, "RETAIL", "FULL RANGE"),
    (7, 'DELI, "FINE"', "RETAIL", "FULL RANGE"),
    (8, "CANTEEN", "WORKPLACE", "SOFT ONLY"),
    (9, "", "", ""),
]


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_raw_sale(**changes) -> dict:
    """Build a valid bronze sales row without a ``row_id``, applying any column overrides."""
    return {
        "load_id": 1,
        "loaded_at": parse_utc("2025-03-10T08:00"),
        "sale_date": "2025-03-08",
        "sale_year": "2025",
        "sale_month": "3",
        "sale_period": "2",
        "ce_brand_flvr": "100",
        "brand_nm": " QUINCE",
        "pkg_cat": "C33",
        "pkg_cat_desc": "330ML CAN",
        "tsr_pckg_nm": "TRAY X18",
        "btlr_org_lvl_c_desc": "NORTH",
        "chnl_group": "IMPULSE",
        "trade_chnl_desc": "KIOSK",
        "volume": "10.5",
    } | changes


def make_silver_sale(**changes) -> dict:
    sale_date = changes.get("sale_date") or date(2023, 3, 8)
    return {
        "sale_date": sale_date,
        "brand_nm": " QUINCE",
        "trade_group_desc": "ON THE GO",
        "btlr_org_lvl_c_desc": "NORTH",
        "volume": 10.5,
        "sale_year": sale_date.year,
        "sale_month": sale_date.month,
        "sale_day": sale_date.day,
        "processed_timestamp": parse_utc("2023-03-10T08:00"),
    } | changes


def make_sales_line(**changes) -> str:
    sale = make_raw_sale(**changes)
    return "\t".join(sale[column] or "" for column in SALES_COLUMNS)


def make_sales_file(
    *lines: str, header: str = SALES_HEADER, line_end: str = "\n"
) -> str:
    return "".join(line + line_end for line in (header, *lines))


def landed(file_id: int, body: str, table_name: str = "sales_data", **changes) -> dict:
    return {
        "file_id": file_id,
        "table_name": table_name,
        "object_key": f"{table_name}/export_{file_id}.csv",
        "landed_at": parse_utc("2025-08-01T00:00"),
        "body": body,
    } | changes


def create_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Create an Arrow table from rows, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: StructType | str
):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = (
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    )
    return spark.createDataFrame(create_arrow_table(records, schema), schema)


def create_bronze_df(spark: SparkSession, *sales: Mapping) -> DataFrame:
    """Create a bronze sales DataFrame with sequential ``row_id`` values starting at 1."""
    rows = ({"row_id": row_id, **sale} for row_id, sale in enumerate(sales, start=1))
    return create_df(spark, rows, SALES_BRONZE_SCHEMA)


def create_silver_df(spark: SparkSession, *sales: Mapping) -> DataFrame:
    return create_df(spark, sales, SALES_SILVER_SCHEMA)


def create_channel_groups_df(spark: SparkSession) -> DataFrame:
    return create_df(spark, CHANNEL_GROUP_ROWS, CHANNEL_GROUPS_SCHEMA)


def write_files(base_dir: Path, contents_by_path: Mapping[str, str | bytes]) -> str:
    """Write files at paths relative to ``base_dir`` and return that directory as a string."""
    for path, content in contents_by_path.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(base_dir)
