"""Catalog views that answer the three business questions for SQL clients and dashboards.

Each view reads the gold star schema and pre-aggregates the fact table by its foreign keys, so only
the aggregates are joined to the dimensions.
"""

from pyspark.sql import DataFrame

from fizzlake.gold.job import GoldLocations
from fizzlake.gold.snapshots import versioned_name
from fizzlake.sources.catalog import Catalog

TOP_TRADE_GROUPS_SQL = """
SELECT region, trade_group, total_volume
FROM (
    SELECT btlr_org_lvl_c_desc AS region, trade_group_desc AS trade_group,
        round(volume, 2) AS total_volume,
        row_number() OVER (
            PARTITION BY region_key ORDER BY round(volume, 2) DESC, trade_group_desc
        ) AS place
    FROM sums JOIN {dim_region} USING (region_key) JOIN {dim_trade_group} USING (trade_group_key)
    WHERE btlr_org_lvl_c_desc IS NOT NULL AND trade_group_desc IS NOT NULL
)
WHERE place <= 3
"""
BRAND_MONTH_SQL = """
SELECT brand_nm, sale_year, sale_month, month_name, round(sum(volume), 2) AS total_volume
FROM sums JOIN {dim_brand} USING (brand_key) JOIN {dim_time} USING (date_key)
WHERE brand_nm IS NOT NULL AND sale_date IS NOT NULL
    AND sale_year IS NOT NULL AND sale_month IS NOT NULL
GROUP BY ALL
"""
LOWEST_BRAND_SQL = """
SELECT btlr_org_lvl_c_desc AS region,
    min_by(brand_nm, (round(volume, 2), brand_nm)) AS brand_nm,
    min(round(volume, 2)) AS total_volume
FROM sums JOIN {dim_region} USING (region_key) JOIN {dim_brand} USING (brand_key)
WHERE btlr_org_lvl_c_desc IS NOT NULL AND brand_nm IS NOT NULL
GROUP BY region
"""
# Sum whole dollars and fractional parts separately, as in fizzlake.functions.money.precise_sum.
_SUMS_CTE = """
WITH sums AS (
    SELECT {keys}, sum(rint(volume)) + sum(volume - rint(volume)) AS volume
    FROM {fact_sales}
    WHERE abs(volume) < double('Infinity')
    GROUP BY {keys}
)"""
_VIEWS = {
    "top_trade_groups": ("region_key, trade_group_key", TOP_TRADE_GROUPS_SQL),
    "brand_month": ("brand_key, date_key", BRAND_MONTH_SQL),
    "lowest_brand": ("region_key, brand_key", LOWEST_BRAND_SQL),
}


def register_answer_views(
    catalog: Catalog, version: int | None = None
) -> dict[str, DataFrame]:
    """Create or update the views on the star schema registered in the catalog, and return them.

    If ``version`` is given, the views are pinned to that snapshot's tables, so they never mix
    versions during a snapshot switch.
    """
    tables = {
        name: catalog.qualified(
            name if version is None else versioned_name(name, version)
        )
        for name in GoldLocations.table_names()
    }
    for name, (keys, query) in _VIEWS.items():
        catalog.register_view(name, (_SUMS_CTE + query).format(keys=keys, **tables))
    return {name: catalog.read(name) for name in _VIEWS}
