"""Query tests on small synthetic inputs with hand-calculated expected rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from fizzlake.registry import discover_queries
from fizzlake.schemas import (
    CHANNEL_GROUPS_SCHEMA,
    LANDING_EVENTS_SCHEMA,
    LOAD_REQUESTS_SCHEMA,
    STATUS_UPDATES_SCHEMA,
)
from tests.awkward_data import (
    make_event_payload,
    make_column_mapping,
    write_data_folder,
)
from tests.rows import (
    CHANNEL_GROUP_ROWS,
    SALES_HEADER,
    landed,
    make_raw_sale,
    make_silver_sale,
    parse_utc,
)
from tests.support import assert_rows_equal

JAN = date(2023, 1, 1)
FEB = date(2023, 2, 1)
APR = date(2023, 4, 1)
NEXT_JAN = date(2024, 1, 1)
MARCH_25 = date(2025, 3, 1)
SOLD = date(2025, 3, 8)
LANDED = datetime(2025, 8, 1)
SIX = datetime(2025, 3, 8, 6)
EIGHT = datetime(2025, 3, 8, 8)
CAN = ("100", " QUINCE", "C33", "330ML CAN", "TRAY X18")
KEG = ("100", " QUINCE", "K50", "330ML CAN", "TRAY X18")
RULES = [
    "ColumnCount > 2",
    'IsComplete "QTY"',
    'ColumnDataType "qty" = "integer"',
    "Fresh",
]


def make_sale(brand, region, trade_group, sale_date, volume) -> dict:
    labels = {
        "brand_nm": brand,
        "btlr_org_lvl_c_desc": region,
        "trade_group_desc": trade_group,
    }
    return make_silver_sale(**labels, sale_date=sale_date, volume=float(volume))


def rows_to_dicts(schema, *rows: tuple) -> list[dict]:
    return [dict(zip(schema.names, row, strict=True)) for row in rows]


TABLES = {
    "sales_silver": [
        make_sale("A", "N", "X", JAN, 10),
        make_sale("A", "N", "Y", FEB, 30),
        make_sale("A", "S", "X", NEXT_JAN, 20),
        make_sale("B", "N", "X", APR, -10),
        make_sale("B", "S", None, FEB, 70),
    ],
    "sales_bronze": [
        make_raw_sale(row_id=1),
        make_raw_sale(row_id=2, load_id=2),
        make_raw_sale(row_id=3, pkg_cat="K50", volume="-0.5", sale_period="3"),
        make_raw_sale(row_id=4, trade_chnl_desc=" kiosk", volume="30"),
        make_raw_sale(row_id=5, volume="n/a", sale_month="03", sale_year="FY25"),
        make_raw_sale(row_id=6, brand_nm=None, volume="x", load_id=2),
    ],
    "channel_groups": rows_to_dicts(CHANNEL_GROUPS_SCHEMA, *CHANNEL_GROUP_ROWS[:5]),
    "landing_files": [
        landed(1, "Qty,é\n1,\n,x\nx,y\n", "depot", object_key="depot/a"),
        landed(2, "Year,$ Volume,volume\n", "depot", object_key="depot/a"),
        landed(3, "Year,$ Volume,volume\n", "depot", object_key="depot/b"),
    ],
    "landing_events": rows_to_dicts(
        LANDING_EVENTS_SCHEMA,
        *[
            (
                1,
                parse_utc("2025-03-08"),
                make_event_payload("depot/b", "2025-03-08T06:00:00Z"),
            )
        ]
        * 2,
        (
            2,
            parse_utc("2025-03-08"),
            make_event_payload("depot/b", "2025-03-08T08:00:00Z"),
        ),
        (
            3,
            parse_utc("2025-03-08"),
            make_event_payload("new/c", "2025-03-08T06:00:00Z"),
        ),
        (4, parse_utc("2025-03-08"), make_event_payload("depot/a", name="GetObject")),
    ),
    "control_items": [
        {
            "table_name": "depot",
            "data_quality_rules": {"bronze": [*RULES, None, "Fresh"]},
        },
        {
            "table_name": "sales_eu",
            "quality_rules": {
                "remove_duplicates": False,
                "critical_columns": [None, *"Bab"],
            },
            "partition_keys": [],
            "partition_columns": ["ignored"],
            "schema_mapping": make_column_mapping(("a", "date")),
        },
    ],
    "status_updates": rows_to_dicts(
        STATUS_UPDATES_SCHEMA,
        *[(1, "depot", "silver", "completed", parse_utc("2025-03-08T06:00"), 7, None)]
        * 2,
        (2, "depot", "silver", "failed", parse_utc("2025-03-09"), 5, "timeout"),
        (3, "depot", "silver", "failed", parse_utc("2025-03-09"), 0, "disk full"),
        (4, "depot", None, "failed", parse_utc("2025-03-09"), 0, ""),
    ),
    "load_requests": rows_to_dicts(
        LOAD_REQUESTS_SCHEMA,
        *[(1, parse_utc("2025-03-31T23:00"), "depot", 399.0, "Gold")] * 2,
        (2, parse_utc("2025-03-01"), "depot", 400.0, None),
        (3, parse_utc("2025-03-01"), "depot", 9999.0, "Gold"),
        (4, parse_utc("2025-03-01"), None, None, "Gold"),
    ),
}
# Per-query overrides of the default input tables.
TABLE_OVERRIDES = {
    "landing_schema_conformance": {
        "landing_files": [
            landed(1, SALES_HEADER),
            landed(2, SALES_HEADER.replace("DATE\tYEAR", "Zone\tArea\t")),
        ]
    },
    "volume_outliers": {
        "sales_silver": [
            make_sale("A", "N", "X", JAN, volume)
            for volume in (-3, 1, 1, 1, 2, 2, 5, 6)
        ]
    },
}
EXPECTED = {
    "header_standardization": [
        (1, 1, "Qty", "qty", False),
        (1, 2, "é", "é", False),
        *((file_id, 1, "Year", "sale_year", False) for file_id in (2, 3)),
        *((file_id, 2, "$ Volume", "volume", True) for file_id in (2, 3)),
        *((file_id, 3, "volume", "volume", True) for file_id in (2, 3)),
    ],
    "landing_schema_conformance": [
        (1, 13, "", "", True),
        (2, 14, "sale_date,sale_year", "area,zone", False),
    ],
    "landing_manifest": [
        (1, "depot/a", LANDED, 17, 1, False, None),
        (2, "depot/a", LANDED, 21, 2, True, None),
        (3, "depot/b", LANDED, 21, 1, True, 2),
    ],
    "landing_trigger_audit": [
        ("depot/a", 2, 0, None, "missed"),
        ("depot/b", 1, 2, SIX, "extra"),
    ],
    "pending_landings": [
        ("depot", True, 2, SIX, 1, EIGHT),
        ("new", False, 1, None, 1, SIX),
    ],
    "gold_unresolved_keys": [
        *(
            (date(2023, 3, 1), dimension, 5, 0, 0.0)
            for dimension in ("time", "brand", "region")
        ),
        *(
            (date(2023, 3, 1), dimension, 5, 1, 70.0)
            for dimension in ("trade_group", "any")
        ),
    ],
    "dimension_key_conflicts": [
        ("date", "2025-03-08", None, 2),
        ("product", "100", " QUINCE", 2),
        ("channel", "TAVERN", None, 2),
    ],
    "product_join_fanout": [("100", " QUINCE", 2, 3, 40.0, 6, 80.0)],
    "gold_sales_rollup": [
        (month, level, *labels[:level], *[None] * (3 - level), 1, volume)
        for month, labels, volume, first_level in (
            (JAN, ("N", "X", "A"), 10.0, 0),
            (FEB, ("N", "Y", "A"), 30.0, 1),
            (FEB, ("S", None, "B"), 70.0, 1),
            (APR, ("N", "X", "B"), -10.0, 0),
            (NEXT_JAN, ("S", "X", "A"), 20.0, 0),
        )
        for level in range(first_level, 4)
    ]
    + [(FEB, 0, None, None, None, 2, 100.0)],
    "channel_dimension_usage": [
        (0, "KIOSK", "ON THE GO", "SOFT ONLY", 2, 10.0),
        (1, "TAVERN", "HOSPITALITY", "LICENSED", 0, 0.0),
        (2, "TAVERN", "LEISURE", "LICENSED", 0, 0.0),
    ],
    "region_totals_ranked": [("S", 90.0, 1, 0.75), ("N", 30.0, 2, 0.25)],
    "brand_totals_ranked": [
        ("A", 60.0, 1, JAN, NEXT_JAN, 3, 2),
        ("B", 60.0, 1, FEB, APR, 2, 2),
    ],
    "trade_group_rank_counts": [
        ("Y", 1, 1, False),
        ("X", 2, 1, False),
        ("X", 1, 1, False),
    ],
    "lowest_brand_region_counts": [("B", 1, 2, "N", -10.0), ("A", 1, 2, "S", 20.0)],
    "product_extremes_per_channel_month": [
        ("KIOSK", "2025-03", "best", 1, *CAN, 10.5),
        ("KIOSK", "2025-03", "best", 2, *KEG, -0.5),
        ("KIOSK", "2025-03", "worst", 1, *KEG, -0.5),
        ("KIOSK", "2025-03", "worst", 2, *CAN, 10.5),
        *((" kiosk", "2025-03", side, 1, *CAN, 30.0) for side in ("best", "worst")),
    ],
    "brand_month_growth": [
        ("A", JAN, 10.0, None, None, None, None),
        ("A", FEB, 30.0, 10.0, 20.0, 2.0, True),
        ("A", NEXT_JAN, 20.0, None, None, None, None),
        ("B", FEB, 70.0, None, None, None, None),
        ("B", APR, -10.0, None, None, None, None),
    ],
    "brand_seasonal_index": [
        ("A", 1, 2, 15.0, 0.75),
        ("A", 2, 1, 30.0, 1.5),
        ("B", 2, 1, 70.0, 7 / 3),
        ("B", 4, 1, -10.0, -1 / 3),
    ],
    "brand_trend_fit": [
        ("A", "N", 2, 20.0, 10.0),
        *((brand, region, 1, None, None) for brand, region in ("AS", "BN", "BS")),
    ],
    "channel_mix_by_region": [
        ("NORTH", "KIOSK", "ON THE GO", "SOFT ONLY", 2, 10.0, 0.25),
        ("NORTH", " kiosk", None, None, 1, 30.0, 0.75),
    ],
    "brand_region_strength": [
        ("A", "N", True, 40.0, 4 / 3, 0.5, 8 / 3),
        ("A", "S", True, 20.0, 2 / 9, 0.5, 4 / 9),
        ("B", "N", True, -10.0, -1 / 3, 0.5, -2 / 3),
        ("B", "S", True, 70.0, 7 / 9, 0.5, 14 / 9),
    ],
    "monthly_answer_range": [(40.0, 40.0, 3)],
    "negative_volume_report": [
        ("A", "N", 2, 0, 40.0, 0.0, 40.0, 0.0),
        ("A", "S", 1, 0, 20.0, 0.0, 20.0, 0.0),
        ("B", "N", 1, 1, 0.0, -10.0, -10.0, 1.0),
        ("B", "S", 1, 0, 70.0, 0.0, 70.0, 0.0),
    ],
    "volume_outliers": [("A", JAN, "N", volume, -2.0, 5.0) for volume in (-3.0, 6.0)],
    "quality_rules_expanded": [
        ("depot", "bronze", RULES[0], "ColumnCount", None, "2"),
        ("depot", "bronze", RULES[1], "IsComplete", "qty", None),
        ("depot", "bronze", RULES[2], "ColumnDataType", "qty", "integer"),
        ("depot", "bronze", "Fresh", "unknown", None, None),
    ],
    "configured_rules_check": [
        (1, RULES[0], 3, None, "failed"),
        (1, RULES[1], 3, 1, "failed"),
        (1, RULES[2], 3, 1, "failed"),
        (1, "Fresh", 3, None, "error"),
    ],
    "quarantine_summary": [
        (MARCH_25, "NORTH", "bad_volume", 2, 2, 6, 2 / 6),
        (MARCH_25, "NORTH", "null_brand_nm", 1, 1, 6, 1 / 6),
    ],
    "cleaning_counts": [
        (1, "duplicates", 6, 1, 5),
        (2, "null_sale_date", 5, 0, 5),
        (3, "null_brand_nm", 5, 1, 4),
        (4, "null_btlr_org_lvl_c_desc", 4, 0, 4),
        (5, "null_chnl_group", 4, 0, 4),
        (6, "null_volume", 4, 0, 4),
        (7, "bad_volume", 4, 1, 3),
        (8, "bad_date", 3, 0, 3),
    ],
    "layer_reconciliation": [
        ("NORTH", "duplicate", 1, 10.5),
        ("NORTH", "rejected", 2, 0.0),
        ("NORTH", "unmapped", 1, 30.0),
        ("NORTH", "reported", 2, 10.0),
    ],
    "unmatched_channels": [(" kiosk", 1, 30.0, SOLD, SOLD)],
    "calendar_mismatches": [(3, "sale_period", "3", 2), (5, "sale_year", "FY25", 2025)],
    "label_variants": [
        ("trade_chnl_desc", "KIOSK", "KIOSK", 5, "KIOSK"),
        ("trade_chnl_desc", " kiosk", "KIOSK", 1, "KIOSK"),
    ],
    "control_config_resolved": [
        ("depot", "comma", "depot_silver", True, "", "", 0),
        ("sales_eu", "tab", "sales_eu_silver", False, "b,a", "", 1),
    ],
    "load_size_profile": [
        ("depot", MARCH_25, "small", 1, 399.0, 399.0),
        ("depot", MARCH_25, "medium", 2, 10399.0, 9999.0),
        (None, MARCH_25, "large", 1, None, None),
    ],
    "run_status_summary": [
        ("depot", "silver", 3, 2, 2 / 3, 7, SIX, "disk full"),
        ("depot", None, 1, 1, 1.0, 0, None, None),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected query, run concurrently because each leaves most cores idle."""

    def run_query(name: str, tmp_dir):
        data_dir = write_data_folder(tmp_dir, TABLES | TABLE_OVERRIDES.get(name, {}))
        return discover_queries()[name](spark, data_dir).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_rows_equal(results[name].result(), EXPECTED[name])
