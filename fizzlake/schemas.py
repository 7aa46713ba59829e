"""Schemas and shared column groups for the lake's inputs and layers."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
STRINGS = ArrayType(STRING)
STRING_MAP = MapType(STRING, STRING)


def struct(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    return StructType([schema[name] for name in names])


LAYERS = ("bronze", "silver", "gold")
SALES_FEED = "sales_data"

REGION = "btlr_org_lvl_c_desc"
CHANNEL = "trade_chnl_desc"
TRADE_GROUP = "trade_group_desc"
TRADE_TYPE = "trade_type_desc"

CALENDAR_COLUMNS = ("sale_date", "sale_year", "sale_month", "sale_period")
PRODUCT_COLUMNS = (
    "ce_brand_flvr",
    "brand_nm",
    "pkg_cat",
    "pkg_cat_desc",
    "tsr_pckg_nm",
)
SALES_COLUMNS = (
    *CALENDAR_COLUMNS,
    *PRODUCT_COLUMNS,
    REGION,
    "chnl_group",
    CHANNEL,
    "volume",
)
CHANNEL_COLUMNS = (CHANNEL, TRADE_GROUP, TRADE_TYPE)
MONTH_PARTITIONS = ("sale_year", "sale_month")
# Business key: silver rows that match on all of these columns represent the same sale.
SALE_KEY_COLUMNS = (
    "sale_date",
    "brand_nm",
    TRADE_GROUP,
    REGION,
    "volume",
    *MONTH_PARTITIONS,
)

SALES_TEXT_SCHEMA = struct(**dict.fromkeys(SALES_COLUMNS, STRING))
SALES_BRONZE_SCHEMA = struct(
    struct(row_id=LONG, load_id=LONG, loaded_at=TIMESTAMP), SALES_TEXT_SCHEMA
)

SALE_SCHEMA = struct(
    sale_date=DATE,
    brand_nm=STRING,
    trade_group_desc=STRING,
    btlr_org_lvl_c_desc=STRING,
    volume=DOUBLE,
    sale_year=INT,
    sale_month=INT,
    sale_day=INT,
)
SALES_SILVER_SCHEMA = struct(SALE_SCHEMA, processed_timestamp=TIMESTAMP)
LINEAGE_SCHEMA = struct(
    processed_timestamp=TIMESTAMP,
    processing_layer=STRING,
    job_name=STRING,
    data_quality_passed=BOOLEAN,
)

CHANNEL_MAPPING_SCHEMA = struct(**dict.fromkeys(CHANNEL_COLUMNS, STRING))
CHANNEL_GROUPS_SCHEMA = struct(struct(line_no=LONG), CHANNEL_MAPPING_SCHEMA)

LANDING_FILES_SCHEMA = struct(
    file_id=LONG, table_name=STRING, object_key=STRING, landed_at=TIMESTAMP, body=STRING
)
LANDING_EVENTS_SCHEMA = struct(event_id=LONG, received_at=TIMESTAMP, payload=STRING)

CONTROL_ITEMS_SCHEMA = struct(
    table_name=STRING,
    source_path=STRING,
    bronze_path=STRING,
    silver_path=STRING,
    gold_path=STRING,
    file_format=STRING,
    schema_version=STRING,
    partition_columns=STRINGS,
    partition_keys=STRINGS,
    quality_rules=struct(remove_duplicates=BOOLEAN, critical_columns=STRINGS),
    schema_mapping=ArrayType(struct(column_name=STRING, target_type=STRING)),
    data_quality_rules=struct(**dict.fromkeys(LAYERS, STRINGS)),
    processing_status=STRING,
    last_processed=STRING,
    record_count=LONG,
    error_message=STRING,
)
STATUS_UPDATES_SCHEMA = struct(
    update_id=LONG,
    table_name=STRING,
    layer=STRING,
    processing_status=STRING,
    last_processed=TIMESTAMP,
    record_count=LONG,
    error_message=STRING,
)
LOAD_REQUESTS_SCHEMA = struct(
    request_id=LONG,
    requested_at=TIMESTAMP,
    table_name=STRING,
    payload_size_mb=DOUBLE,
    target_layer=STRING,
)

INPUT_SCHEMAS = {
    "sales_bronze": SALES_BRONZE_SCHEMA,
    "sales_silver": SALES_SILVER_SCHEMA,
    "channel_groups": CHANNEL_GROUPS_SCHEMA,
    "landing_files": LANDING_FILES_SCHEMA,
    "landing_events": LANDING_EVENTS_SCHEMA,
    "control_items": CONTROL_ITEMS_SCHEMA,
    "status_updates": STATUS_UPDATES_SCHEMA,
    "load_requests": LOAD_REQUESTS_SCHEMA,
}
