"""Gold jobs and key checks over a data directory. Jobs write to a scratch lake."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fizzlake.gold import job, keys
from fizzlake.gold.dimensions import TIME
from fizzlake.gold.incremental import IncrementalGold, member_history
from fizzlake.gold.product_star import DATES, LOCATIONS, PRODUCTS, ProductStar
from fizzlake.gold.snapshots import GoldSnapshots
from fizzlake.gold.star import Star
from fizzlake.gold.summary import refresh_summary
from fizzlake.lake import Lake
from fizzlake.silver.cleaning import is_valid_sale, cast_valid_sales
from fizzlake.sources.bookmark import Source
from fizzlake.sources.inputs import input_table, read_input

FIRST_RUN_AT = datetime(2024, 1, 1, tzinfo=UTC)


def build_registered_star(lake: Lake, data_dir: str, null_safe: bool = False) -> Star:
    """Register the silver table from ``data_dir`` in the catalog and run the gold job on it."""
    lake.catalog.register(
        "sales_silver", input_table(lake.spark, data_dir, "sales_silver")
    )
    locations = job.GoldLocations.under(lake.path("gold"))
    return job.run_silver_to_gold(lake, "sales_silver", locations, null_safe=null_safe)


def build_product_star(lake: Lake, data_dir: str) -> ProductStar:
    """Build the product star schema from the raw sales and channel file in ``data_dir``."""
    star = ProductStar(lake.spark, lake.path("gold/product_star"))
    star.build(
        read_input(lake.spark, data_dir, "sales_bronze"),
        read_input(lake.spark, data_dir, "channel_groups"),
    )
    return star


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold job and return its facts joined to the stored dimensions."""
    return build_registered_star(Lake.scratch(spark), data_dir).sales()


def gold_null_safe_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide view of a null-safe star schema, where inner joins drop no sales."""
    lake = Lake.scratch(spark)
    build_registered_star(lake, data_dir, null_safe=True)
    job.register_wide_view(lake.catalog)
    return lake.catalog.read(job.WIDE_VIEW)


def gold_incremental_load(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Load silver as of ``first_run_at``, then the rest, and return fact counts per member."""
    silver = Source(input_table(spark, data_dir, "sales_silver"))
    loader = IncrementalGold(Lake.scratch(spark))
    loader.run(silver, as_of=first_run_at)
    loader.run(silver)
    return member_history(loader.star.read())


def gold_view_switch(
    spark: SparkSession, data_dir: str, first_run_at: datetime = FIRST_RUN_AT
) -> DataFrame:
    """Publish a snapshot as of ``first_run_at``, then a full one, and return their history."""
    silver = read_input(spark, data_dir, "sales_silver")
    snapshots = GoldSnapshots(Lake.scratch(spark))
    snapshots.publish(silver.filter(silver.processed_timestamp < first_run_at))
    snapshots.publish(silver)
    return snapshots.history()


def gold_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly summary with subtotals by region, trade group and brand."""
    return refresh_summary(
        Lake.scratch(spark), read_input(spark, data_dir, "sales_silver")
    )


def raw_to_product_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product star schema as CSV and read back its fact table."""
    return build_product_star(Lake.scratch(spark), data_dir).facts()


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension with its calendar attributes."""
    return TIME.build(read_input(spark, data_dir, "sales_silver"))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension. IDs follow first-seen order, so no deduplication is needed."""
    return PRODUCTS.build(
        read_input(spark, data_dir, "sales_bronze").filter(is_valid_sale())
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product star schema's date dimension with the source year, month and week."""
    return DATES.build(cast_valid_sales(read_input(spark, data_dir, "sales_bronze")))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product star schema's location dimension."""
    return LOCATIONS.build(
        read_input(spark, data_dir, "sales_bronze").filter(is_valid_sale())
    )


def channel_dimension_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored channel dimension with sales per member, to identify unused mappings."""
    return build_product_star(Lake.scratch(spark), data_dir).channel_usage()


def reproducible_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sequential brand, trade group and region keys that depend only on the labels."""
    return keys.label_keys(read_input(spark, data_dir, "sales_silver"))


def reproducible_fact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sequential sales IDs that depend only on the sales data."""
    return keys.dense_sales_ids(read_input(spark, data_dir, "sales_silver"))


def gold_unresolved_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fact rows and dollar volume that business queries drop for unresolved keys."""
    return keys.unresolved_facts(read_input(spark, data_dir, "sales_silver"))


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates, products and channels whose partial key matches multiple dimension members."""
    return keys.ambiguous_keys(
        read_input(spark, data_dir, "sales_bronze"),
        read_input(spark, data_dir, "channel_groups"),
    )


def product_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much a join on the partial product key would overstate sales."""
    return keys.product_fanout(read_input(spark, data_dir, "sales_bronze"))
