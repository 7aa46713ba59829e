"""Tests for landing-to-bronze ingestion. The malformed files are synthetic test data."""

import gzip
import os
from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fizzlake.landing import feeds, triggers
from fizzlake.landing.archive import restore_files
from fizzlake.landing.bronze import SalesBronze, run_landing_to_bronze
from fizzlake.landing.export import export_sales
from fizzlake.landing.parsing import LINES_PER_BLOCK, field, parse_files
from fizzlake.landing.raw_files import read_channel_groups, read_raw_sales
from fizzlake.landing.zone import LandingZone
from fizzlake.schemas import LANDING_EVENTS_SCHEMA, LANDING_FILES_SCHEMA
from fizzlake.sources.inputs import read_input
from fizzlake.sources.journal import Journal
from fizzlake.sources.task_files import BLOCK_BYTES
from tests.awkward_data import make_event_payload
from tests.rows import (
    SALES_HEADER,
    create_bronze_df,
    create_df,
    landed,
    make_raw_sale,
    make_sales_file,
    make_sales_line,
    parse_utc,
    write_files,
)
from tests.support import (
    assert_rows_equal,
    list_data_files,
    interrupted_at,
    get_logged_runs,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.mark.parametrize("split_bytes", [61, 400, 10**9])
def test_landing_and_archive_parsing_match_for_any_split_size(
    lake, awkward_dir, split_bytes
):
    archive_df = read_input(lake.spark, awkward_dir, "landing_files")
    restore_files(archive_df, lake.path("land ing%"))
    zone = LandingZone(lake.spark, lake.path("land ing%"), split_bytes)
    columns = ("file_id", "table_name", "columns", "line", "fields", "reason")
    actual_df = zone.lines(F.lit(True)).select(*columns)
    assert_rows_equal(
        actual_df, collect_sorted_rows(parse_files(archive_df).select(*columns))
    )


@pytest.mark.parametrize("split_bytes", [1, 10**9])
def test_every_landed_file_is_parsed_or_rejected(spark, tmp_path, split_bytes):
    compressed = gzip.compress(b"qty\n1\n")
    files = {
        "d/_late.csv": "qty\n1\n",
        "d/.a/_b/c/d/.hidden": "\ufeff\r\n\nqty\r\n1",
        "d/packed.gz": compressed,
        "d/packed.zst": pa.compress(b"qty\n1\n", "zstd", asbytes=True),
        "d/return.csv": "qty\n\ufeff1\r",
        "d/empty.csv": "",
        "d/cut.gz": compressed[:-6],
        "d/damaged.gz": compressed[:12] + bytes(9) + compressed[12:],
        "d/picture.png": b"\x89PNG\r\n\x1a\n",
    }
    lines_df = LandingZone(spark, write_files(tmp_path, files), split_bytes).lines(
        F.lit(True)
    )
    expected_values = dict.fromkeys(list(files)[:4], "1") | {
        "d/return.csv": "\ufeff1\r"
    }
    assert_rows_equal(
        lines_df.select("object_key", field("qty"), "reason"),
        [
            (key, text, None)
            for key, value in expected_values.items()
            for text in (None, value)
        ]
        + [("d/empty.csv", None, "no_header")]
        + [(key, None, "unreadable") for key in list(files)[-3:]],
    )


def test_archived_files_are_scanned_once(spark, awkward_dir):
    for by_feed in (False, True):
        lines_df = parse_files(read_input(spark, awkward_dir, "landing_files"), by_feed)
        assert get_physical_plan(lines_df).count("FileScan") == 1


def test_large_file_is_parsed_in_blocks_without_dropping_lines(spark):
    volumes = [str(number) for number in range(7 * LINES_PER_BLOCK)]
    lines = [
        *(make_sales_line(volume=volume) for volume in volumes),
        SALES_HEADER,
        "TOTAL",
    ]
    bodies = [
        make_sales_file(*lines),
        make_sales_file(*lines, header="A\ta"),
        "\n" * 2**20,
    ]
    files_df = create_df(spark, map(landed, range(3), bodies), LANDING_FILES_SCHEMA)
    assert_rows_equal(
        parse_files(files_df).select("file_id", field("volume"), "reason"),
        [(0, volume, None) for volume in (None, *volumes, "$ Volume")]
        + [
            (0, None, "too_few_fields"),
            (1, None, "bad_header"),
            (2, None, "no_header"),
        ],
    )


def test_bronze_preserves_extra_columns_and_quarantines_rejects(lake, tmp_path):
    files = {
        "sales_eu/2025/08/plain.tsv": make_sales_file(
            make_sales_line(), "TOTAL\t1", '"open'
        ),
        "sales_eu/promo.tsv": make_sales_file(
            make_sales_line(volume="2") + "\tP1", header=SALES_HEADER + "\tPromo"
        ),
        "sales_eu/clash.tsv": make_sales_file("1\t2", header="A B\ta-b"),
        "depot/stock.csv": "qty\n1\n",
    }
    landing_dir = write_files(tmp_path, files)
    assert run_landing_to_bronze(lake, landing_dir) == 2

    bronze = SalesBronze(lake)
    stored_df = lake.catalog.read("sales_bronze").select(
        "volume", F.col("extra_columns")["promo"]
    )
    assert_rows_equal(stored_df, [("10.5", None), ("2", "P1")])
    rejected_df = bronze.rejected_lines.read().select("reason", "line_text")
    assert_rows_equal(
        rejected_df, [("too_few_fields", "TOTAL\t1"), ("unclosed_quote", '"open')]
    )
    assert_rows_equal(
        bronze.files.read().select("reason"), [(None,), (None,), ("bad_header",)]
    )
    assert {name: (tmp_path / name).read_text() for name in files} == files


def test_each_file_version_is_ingested_once(lake, tmp_path):
    landing_dir = write_files(
        tmp_path, {"sales_eu/a.tsv": make_sales_file(make_sales_line(volume="1"))}
    )
    assert [run_landing_to_bronze(lake, landing_dir) for _ in range(2)] == [1, 0]

    updated_body = make_sales_file(make_sales_line(volume="2"))
    write_files(
        tmp_path, {"sales_eu/a.tsv": updated_body, "sales_eu/b.tsv": updated_body}
    )
    os.utime(tmp_path / "sales_eu/b.tsv", (86_400, 86_400))
    assert run_landing_to_bronze(lake, landing_dir) == 2
    bronze_df = lake.catalog.read("sales_bronze")
    assert_rows_equal(bronze_df.select("volume"), [("1",), ("2",), ("2",)])
    assert bronze_df.select("row_id").distinct().count() == 3


def test_ingested_files_and_other_feeds_are_not_opened(lake, tmp_path):
    old_body = make_sales_file(*[make_sales_line()] * 20)
    landing_dir = write_files(
        tmp_path, {"sales_eu/old.tsv": old_body, "depot/stock.csv": old_body}
    )
    os.utime(tmp_path / "sales_eu/old.tsv", (86_400, 86_400))
    run_landing_to_bronze(lake, landing_dir)
    write_files(
        tmp_path,
        {
            "sales_eu/new.tsv": make_sales_file(make_sales_line()),
            "depot/more.csv": old_body,
        },
    )
    zone = LandingZone(lake.spark, landing_dir)
    assert zone.files.count() == 4
    # Opening a file that has changed since the listing is an error.
    write_files(tmp_path, {"sales_eu/old.tsv": "", "depot/more.csv": ""})
    assert SalesBronze(lake).append(SalesBronze(lake).new_lines(zone)) == 1
    with pytest.raises(Exception, match="changed since it was listed"):
        zone.lines(F.lit(True)).count()


def test_ingest_retry_after_uncommitted_write_adds_no_duplicates(lake, tmp_path):
    landing_dir = write_files(
        tmp_path,
        {"sales_eu/a.tsv": make_sales_file(make_sales_line(), make_sales_line())},
    )
    with interrupted_at(Journal, "record"):
        run_landing_to_bronze(lake, landing_dir)
    run_landing_to_bronze(lake, landing_dir)
    assert lake.catalog.read("sales_bronze").count() == 2
    assert [run[1:3] for run in get_logged_runs(lake)] == [
        ("failed", 0),
        ("completed", 2),
    ]


def test_crawl_widens_types_and_adds_columns_to_feed_view(lake):
    def crawl(*bodies: str):
        files = (landed(file_id, body, "depot") for file_id, body in enumerate(bodies))
        feeds.crawl(
            lake, parse_files(create_df(lake.spark, files, LANDING_FILES_SCHEMA))
        )
        return lake.catalog.read("depot_bronze")

    initial_body = "Qty,Counted\n 1 ,3/8/2025\n"
    assert crawl(initial_body).dtypes == [("counted", "date"), ("qty", "int")]
    view_df = crawl(initial_body, "Note,QTY\nx,.5\n")
    assert view_df.dtypes == [
        ("counted", "date"),
        ("note", "string"),
        ("qty", "double"),
    ]
    assert_rows_equal(view_df, [(date(2025, 3, 8), None, 1.0), (None, "x", 0.5)])


def test_only_well_formed_events_for_new_landing_files_trigger_runs(spark):
    valid_payload = make_event_payload()
    unrelated_payloads = [
        make_event_payload(name="GetObject"),
        make_event_payload(bucket="other"),
    ]
    payloads = [
        valid_payload,
        valid_payload[:-1],
        valid_payload + ',"x":1',
        valid_payload + ',{"seal":"1"}]',
        None,
        *unrelated_payloads,
    ]
    events = [
        (event_id, parse_utc("2025-03-08"), payload)
        for event_id, payload in enumerate(payloads)
    ]
    assert_rows_equal(
        triggers.run_requests(create_df(spark, events * 2, LANDING_EVENTS_SCHEMA)),
        [
            (
                0,
                "lake-landing",
                "sales_data/a.csv",
                "sales_data",
                datetime(2025, 3, 8, 6, 30),
            )
        ],
    )


def test_exports_are_partitioned_by_utc_load_year_and_month(spark, tmp_path):
    bronze_df = create_bronze_df(
        spark, make_raw_sale(loaded_at=parse_utc("2024-12-31T23:30"))
    )
    export_sales(bronze_df, f"{tmp_path}/out")
    (file,) = list_data_files(tmp_path, "*.csv")
    assert file.parts[-3:-1] == ("load_year=2024", "load_month=12")
    assert file.read_text().startswith("row_id\tsale_date\t")


def test_raw_sales_row_ids_follow_line_order_across_blocks(spark, tmp_path):
    volumes = [str(number) for number in range(BLOCK_BYTES // 40)]
    body = make_sales_file(*(make_sales_line(volume=volume) for volume in volumes))
    write_files(tmp_path, {"sales.csv": "\ufeff" + body})
    sales = read_raw_sales(spark, f"{tmp_path}/sales.csv").orderBy("row_id").collect()
    assert [sale.volume for sale in sales] == volumes
    assert sales[0].brand_nm == " QUINCE"


def test_raw_files_are_validated_against_their_own_headers(spark, tmp_path, caplog):
    files = {
        "a b.tsv": make_sales_file(make_sales_line(volume="1\t227"), make_sales_line()),
        "b.tsv": "Volume\n2",
    }
    sales_df = read_raw_sales(spark, write_files(tmp_path, files) + "/*.tsv").orderBy(
        "row_id"
    )
    assert [sale.volume for sale in sales_df.collect()] == ["10.5", "2"]
    assert "1 unusable lines: too_many_fields" in caplog.text
    with pytest.raises(ValueError, match="bad_header"):
        read_raw_sales(spark, write_files(tmp_path, {"c.tsv": "A\ta\n"}) + "/c.tsv")


def test_read_channel_groups_handles_quotes_and_crlf(spark, tmp_path):
    body = 'TRADE_CHNL_DESC, TRADE_GROUP_DESC ,TRADE_TYPE_DESC\r\n"DELI, ""FINE""",RETAIL,\r\n'
    write_files(tmp_path, {"channels.csv": body})
    channels_df = read_channel_groups(spark, f"{tmp_path}/channels.csv")
    assert_rows_equal(channels_df, [(0, 'DELI, "FINE"', "RETAIL", None)])
