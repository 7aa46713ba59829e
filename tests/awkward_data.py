"""Edge-case input tables for tests. All data, including the corrupted text, is synthetic."""

import json
import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from fizzlake.schemas import CHANNEL_GROUPS_SCHEMA, INPUT_SCHEMAS
from fizzlake.sources.inputs import input_path
from tests.rows import (
    CHANNEL_GROUP_ROWS,
    SALES_HEADER,
    create_arrow_table,
    landed,
    make_raw_sale,
    make_sales_file,
    make_sales_line,
    make_silver_sale,
    parse_utc,
)

EDGE_CASE_LABELS = [
    None,
    "",
    " ",
    "a,b",
    'say "hi"',
    "tab\there",
    "two\r\nlines",
    "back\\",
    "～",
    "🍋",
]
BRONZE_EDGE_CASES = {
    "sale_date": [
        *(
            None,
            "",
            " ",
            "2025",
            "2025-3-8",
            "2025-02-30",
            "0000-01-01",
            "3/8/25",
            "13/1/2025",
        ),
        *("2025-03-08\n", "2025-03-08T10:00", "\t2025-03-08", "٢٠٢٥-03-08", "3/8/2025"),
        *(
            " 03/08/2025 ",
            "2024-02-29",
            "12/31/2024",
            "2024-11-15",
            "1582-10-10",
            "9999-12-31",
        ),
    ],
    "sale_year": [
        None,
        "",
        "2024",
        "2024",
        " +2024 ",
        "FY25",
        "2025.0",
        "2147483648",
        "-1",
    ],
    "sale_month": [None, "03", "10", "11", "11", "12", "13", "0", "?"],
    "sale_period": [None, "1", "5", "02", "P3"],
    "ce_brand_flvr": [None, "", "  ", "101", "102", "103", " FIG"],
    "brand_nm": [
        *EDGE_CASE_LABELS,
        "QUINCE",
        " Quince ",
        " FIG",
        " fig\u00a0 ",
        "straße",
        "STRASSE",
        "101",
    ],
    "pkg_cat": [None, "", "330ML CAN"],
    "pkg_cat_desc": [None, "", "C33"],
    "tsr_pckg_nm": [*EDGE_CASE_LABELS, "NaN", "null", "#1", "\r", "long " * 2_000],
    "btlr_org_lvl_c_desc": [*EDGE_CASE_LABELS, "SOUTH", "North", "ÎLES"],
    "chnl_group": [None, "", "AT WORK"],
    "trade_chnl_desc": [
        None,
        "",
        "TAVERN",
        "kiosk",
        'DELI, "FINE"',
        "CANTEEN",
        "FERRY",
        "YACHT",
    ],
    "volume": [
        *(
            None,
            "",
            " ",
            "n/a",
            "NaN",
            "Infinity",
            "12d",
            "$5",
            "1,227",
            "0x10",
            "1e999",
            "1e",
        ),
        *(
            ".",
            "5\n",
            "10.50",
            " 10.5 ",
            "-10.5",
            "-3",
            ".5",
            "5.",
            "125E-2",
            "+7",
            "0",
            "-0",
        ),
    ],
}
SILVER_EDGE_CASES = {
    "sale_date": [None],
    "brand_nm": [*EDGE_CASE_LABELS, " FIG"],
    "trade_group_desc": [None, "", "RETAIL", "WORKPLACE", "～", "🍋"],
    "btlr_org_lvl_c_desc": [None, "", "SOUTH", "ÎLES"],
    "volume": [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        -10.5,
        0.1,
        0.2,
        -0.3,
        9e9,
        21.0,
    ],
    "sale_year": [None, 1999],
    "sale_month": [None, 0, 13, 11],
}
FEEDS = [
    "sales_data",
    "Sales_DATA",
    "old sales/ü+%20",
    "depot",
    "channel_data",
    "unknown_sales",
]


def write_data_folder(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet, leaving those missing from ``tables`` empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            input_path(str(folder), name),
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "sales_bronze": _bronze(rng),
        "sales_silver": _silver(rng),
        "channel_groups": [
            dict(zip(CHANNEL_GROUPS_SCHEMA.names, row)) for row in CHANNEL_GROUP_ROWS
        ],
        "landing_files": _make_landing_files(),
        "landing_events": _generate_events(rng),
        "control_items": _make_control_items(),
        "status_updates": _generate_status_updates(rng),
        "load_requests": _generate_load_requests(rng),
    }


def _sample_edge_case_values(
    rng: random.Random, edge_cases: dict[str, list], probability: float
) -> dict:
    return {
        column: rng.choice(values)
        for column, values in edge_cases.items()
        if rng.random() < probability
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _bronze(rng: random.Random) -> list[dict]:
    sales = [
        {column: value}
        for column, values in BRONZE_EDGE_CASES.items()
        for value in values
    ]
    sales += [
        _sample_edge_case_values(rng, BRONZE_EDGE_CASES, 0.25) for _ in range(400)
    ] + [{}] * 200
    sales.append({"sale_date": "2024-11-15", "sale_year": "2024", "sale_month": "11"})
    timestamps = [
        "2025-03-31T23:59:59.999999",
        "2025-06-30T23:30",
        "2025-07-01",
        "2025-10-01",
    ]
    return [
        make_raw_sale(
            **overrides,
            row_id=3 * index - 50,
            load_id=rng.randrange(120),
            loaded_at=parse_utc(rng.choice(timestamps)),
        )
        for index, overrides in enumerate(_add_duplicates(rng, sales))
    ]


def _silver(rng: random.Random) -> list[dict]:
    timestamps = [
        "1969-12-31T23:59:59.5",
        "2023-12-31T23:59:59.999999",
        "2024-01-01",
        "2024-02-01",
    ]
    sales = [
        make_silver_sale(
            sale_date=date(2022, 1, 1) + timedelta(rng.randrange(1096)),
            processed_timestamp=parse_utc(rng.choice(timestamps)),
        )
        | _sample_edge_case_values(rng, SILVER_EDGE_CASES, 0.3)
        for _ in range(500)
    ]
    tied_sales = [
        make_silver_sale(
            btlr_org_lvl_c_desc=region, brand_nm=f"T{name}", trade_group_desc=name
        )
        for region in ("TIED 1", "TIED 2")
        for name in ("b", "B", "～", "🍋")
    ]
    net_zero_sales = [
        make_silver_sale(
            btlr_org_lvl_c_desc="ZERO", brand_nm="ZERO", volume=volume, sale_date=day
        )
        for volume in (0.1, 0.2, -0.3)
        for day in (date(2023, 12, 1), date(2024, 1, 31))
    ]
    growing_sales = [
        make_silver_sale(
            brand_nm="UP", sale_date=date(2023, month, 1), volume=float(month)
        )
        for month in (1, 2, 3)
    ]
    redelivered_sales = [
        make_silver_sale(sale_date=date(2025, 3, 8), trade_group_desc=group)
        for group in ("ON THE GO", None)
    ]
    return (
        _add_duplicates(rng, sales)
        + tied_sales
        + net_zero_sales
        + growing_sales
        + redelivered_sales
    )


def _reverse_fields(line: str) -> str:
    return "\t".join(reversed(line.split("\t")))


def _make_landing_files() -> list[dict]:
    valid_line = make_sales_line()
    other_line = make_sales_line(volume="-2", brand_nm=" FIG")
    quoted_line = "\t".join(f'"{value}"' for value in valid_line.split("\t"))
    channel_header = "TRADE_CHNL_DESC, Trade Group-Desc ,trade_type_desc."
    sales_bodies = [
        make_sales_file(valid_line, valid_line, other_line),
        make_sales_file(valid_line, valid_line, other_line),
        "\ufeff\r\n\n"
        + make_sales_file(valid_line, "", quoted_line, line_end="\r\n")
        + other_line,
        make_sales_file(
            _reverse_fields(valid_line), header=_reverse_fields(SALES_HEADER)
        ),
        make_sales_file(
            valid_line + "\tP1\t",
            valid_line + "\t\t1.5",
            header=SALES_HEADER + "\tPromo-Code\tPreço ($)",
        ),
        make_sales_file("2025-03-08\t FIG", header="Date\tBrand Nm"),
        make_sales_file(
            valid_line, valid_line + "\textra", "TOTAL\t3", " ", "\t" * 12, SALES_HEADER
        ),
        make_sales_file(
            *(
                make_sales_line(tsr_pckg_nm=text)
                for text in (
                    '"a\tb"',
                    '"9"" X"',
                    '9" X""',
                    '""',
                    '""""',
                    '"a"b"',
                    '"open',
                    '"x""',
                )
            ),
            make_sales_line(volume='"'),
            make_sales_line(tsr_pckg_nm='"' + 'long ""' * 5_000 + '"'),
            make_sales_line(tsr_pckg_nm='"$1 \\ \u2028\u0085\r"'),
        ),
        make_sales_file(valid_line) + make_sales_line() + "\r",
        make_sales_file(valid_line, make_sales_line(brand_nm=None)),
        make_sales_file(valid_line, make_sales_line(trade_chnl_desc="YACHT")),
        make_sales_file(
            valid_line, make_sales_line(sale_year="FY25", brand_nm="NEVER PUBLISHED")
        ),
        make_sales_file(make_sales_line(volume="n/a", trade_chnl_desc="YACHT")),
        make_sales_file(),
        "",
        "\ufeff",
        "\n\r\n",
        make_sales_file(valid_line, header='"DATE\tYEAR'),
        make_sales_file("1\t2", header="Promo Code\tpromo-code"),
        make_sales_file("1\t2", header="DATE\tsale_date"),
        make_sales_file("1\t2\t3", header="#\tvolume\t"),
    ]
    bodies = [("sales_data", body) for body in sales_bodies] + [
        (
            "old sales/ü+%20",
            make_sales_file(valid_line, valid_line, make_sales_line(volume="x")),
        ),
        ("unknown_sales", make_sales_file(valid_line)),
        ("unknown_sales", ""),
        (
            "Sales_DATA",
            "Count Day,Qty,Fill %,Note,Blank\n1/2/2025,+1,.5,7,\n2025-01-03, 2 ,3,x,\n",
        ),
        (
            "depot",
            "Job Name,Qty,2025\nx,1,2025-01-01\nx,1,2025-01-01\n,99999999999,5\n",
        ),
        ("rejected_only", "a,A\n1,2\n"),
        ("", "a\n1\n"),
        (
            "channel_data",
            f'{channel_header}\r\nKIOSK,TRAVEL,X\r\nFERRY,B,X\r\n"DELI, ""FINE""",,X\r\n',
        ),
        (
            "channel_data",
            f"{channel_header}\nFERRY,Z,X\nFERRY,C,Y\nFERRY,C,X\nKIOSK,TRAVEL,X\n",
        ),
        (
            "channel_data",
            f"{channel_header}\nCANTEEN,WORKPLACE,SOFT ONLY\nTAVERN,HOSPITALITY,NEW\n",
        ),
        ("channel_data", "TRADE_CHNL_DESC,TRADE_GROUP_DESC\nYACHT,LEISURE\n"),
    ]
    return [
        landed(
            index - 2,
            body,
            feed,
            object_key=f"{feed}/export_{index % 4}.csv",
            landed_at=parse_utc("2025-08-01") - timedelta(hours=index // 4),
        )
        for index, (feed, body) in enumerate(bodies)
    ]


def make_event_payload(
    key="sales_data/a.csv", time="2025-03-08T06:30:00Z", **overrides
) -> str:
    fields = {
        "source": "object.store",
        "name": "PutObject",
        "bucket": "lake-landing",
    } | overrides
    request_params = {"bucketName": fields["bucket"]} | (
        {} if key is None else {"key": key}
    )
    detail = {
        "requestParameters": request_params,
        "eventName": fields["name"],
        "extra": [1, {"a": None}],
    }
    return json.dumps({"detail": detail, "time": time, "source": fields["source"]})


def _generate_events(rng: random.Random) -> list[dict]:
    valid = make_event_payload()
    invalid_timestamps = [None, "unknown", "2025-02-30T00:00:00Z"]
    invalid_timestamps += ["2025-03-08T06:30:00", "2025-3-8T6:30:00Z"]
    payloads = [
        *(
            None,
            "",
            "null",
            "[]",
            "{}",
            valid[:-1],
            valid[:60],
            valid + "x",
            valid + "}",
            f"[{valid}]",
        ),
        *(
            valid + ',"x":1',
            valid + ',"is_whole":true} junk',
            f"{valid},{valid}",
            valid + "] junk",
        ),
        *(valid.replace('"', "'"), valid.replace("source", "Source"), f" \n{valid}\t"),
        valid.replace("PutObject", "Put\\u004fbject").replace("/", "\\/"),
        '{"source": "object.store", "detail": "PutObject"}',
        make_event_payload(source="backup.agent"),
        make_event_payload(bucket="Lake-Landing"),
        make_event_payload(name="GetObject"),
        make_event_payload(name="CompleteMultipartUpload"),
        *(
            make_event_payload(key=key)
            for key in (None, "", "no-folder.csv", "/rooted.csv")
        ),
        *(make_event_payload(time=time) for time in invalid_timestamps),
        *(
            make_event_payload(
                f"{rng.choice(FEEDS)}/export_{rng.randrange(5)}.csv",
                f"2025-03-08T{rng.randrange(24):02}:30:00Z",
            )
            for _ in range(60)
        ),
    ]
    events = [
        {
            "event_id": event_id,
            "received_at": parse_utc("2025-03-08T07:30"),
            "payload": payload,
        }
        for event_id, payload in enumerate(payloads)
    ]
    return _add_duplicates(rng, events)


def make_column_mapping(*pairs: tuple[str | None, str | None]) -> list[dict]:
    return [
        {"column_name": name, "target_type": target_type} for name, target_type in pairs
    ]


def _make_control_items() -> list[dict]:
    rules = [
        *(
            None,
            "",
            "ColumnCount > 2",
            "ColumnCount > 2",
            "ColumnCount > 99999999999999999999",
        ),
        *(
            "ColumnCount >= 3",
            "ColumnCount  > 3",
            ' IsComplete "BRAND_NM" ',
            'IsComplete ""',
        ),
        *('iscomplete "volume"', 'IsComplete "Promo Code"', 'IsComplete "volume"\n'),
        *(
            f'ColumnDataType "VOLUME" = "{dtype}"'
            for dtype in ("double", "integer", "Double")
        ),
        *(f'ColumnDataType "sale_date" = "{dtype}"' for dtype in ("date", "timestamp")),
        'ColumnDataType "qty" = "integer"',
    ]
    return [
        {
            "table_name": "sales_data",
            "bronze_path": "bronze/sales",
            "gold_path": "gold/sales",
            "partition_columns": ["SALE_YEAR", None, "sale_year", "nowhere"],
            "quality_rules": {
                "critical_columns": ["BRAND_NM", None, "brand_nm", "outlet_no"]
            },
            "schema_mapping": [
                None,
                *make_column_mapping(
                    ("volume", "varchar"), ("VOLUME", "double"), ("volume", "integer")
                ),
                *make_column_mapping(
                    (None, "date"), ("sale_year", None), ("sale_year", "integer")
                ),
                *make_column_mapping(("sale_date", "timestamp"), ("nowhere", "date")),
            ],
            "data_quality_rules": {"bronze": rules, "silver": [], "gold": rules[:3]},
            "processing_status": "failed",
            "error_message": "stored error",
        },
        {
            "table_name": "Sales_DATA",
            "partition_columns": ["qty"],
            "partition_keys": ["count_day"],
            "schema_mapping": make_column_mapping(("Count_Day", "date")),
            "data_quality_rules": {"bronze": rules},
        },
        {
            "table_name": "old sales/ü+%20",
            "partition_columns": ["sale_year"],
            "partition_keys": [],
            "quality_rules": {"remove_duplicates": False},
        },
        {"table_name": "depot", "data_quality_rules": {"bronze": rules}},
        {"table_name": "rejected_only", "quality_rules": {"critical_columns": ["a"]}},
        {
            "table_name": "channel_data",
            "quality_rules": {"critical_columns": ["trade_type_desc"]},
        },
        {
            "table_name": "idle",
            "last_processed": "2024-12-01T00:00:00",
            "record_count": 4,
        },
    ]


def _generate_status_updates(rng: random.Random) -> list[dict]:
    updates = [
        {
            "update_id": update_id,
            "table_name": rng.choice(["sales_data"] * 4 + FEEDS[2:]),
            "layer": rng.choice([None, "silver", "silver", "gold"]),
            "processing_status": rng.choice(
                ["completed", "failed", "failed", "FAILED"]
            ),
            "last_processed": parse_utc("2025-03-08T00:30")
            + timedelta(hours=rng.randrange(16)),
            "record_count": rng.randrange(100),
            "error_message": rng.choice([None, None, "", " ", "disk full", "～", "🍋"]),
        }
        for update_id in range(200)
    ]
    return _add_duplicates(rng, updates)


def _generate_load_requests(rng: random.Random) -> list[dict]:
    sizes = [None, math.nan, math.inf, -math.inf, -1.0, 399.5, 400.0, 9_999.5, 10_000.0]
    requests = [
        {
            "request_id": request_id,
            "requested_at": parse_utc(
                rng.choice(["2025-01-31T23:59:59", "2025-02-01"])
            ),
            "table_name": rng.choice([None, *FEEDS]),
            "payload_size_mb": rng.choice(sizes),
            "target_layer": rng.choice([None, "Bronze", "Silver", "Gold", "gold"]),
        }
        for request_id in range(150)
    ]
    return _add_duplicates(rng, requests)
