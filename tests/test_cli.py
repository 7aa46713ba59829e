"""End-to-end CLI tests, from argument parsing to persisted output."""

import pyarrow.parquet as pq
import pytest

from fizzlake.cli import main
from fizzlake.schemas import LANDING_FILES_SCHEMA, SALES_TEXT_SCHEMA
from fizzlake.sources.bookmark import Bookmark
from fizzlake.sources.journal import Journal
from tests.rows import (
    create_arrow_table,
    landed,
    make_raw_sale,
    make_sales_file,
    make_sales_line,
    write_files,
)
from tests.support import assert_rows_equal, interrupted_at

CHANNEL_FILE = (
    "TRADE_CHNL_DESC,TRADE_GROUP_DESC,TRADE_TYPE_DESC\r\nKIOSK,ON THE GO,SOFT ONLY\r\n"
)
SALES_FILE = make_sales_file(
    make_sales_line(), make_sales_line(), make_sales_line(brand_nm=" FIG", volume="-2")
)


@pytest.fixture
def command(lake, tmp_path):
    """Return a CLI runner that expands uppercase placeholders into options and their values."""
    files = {
        "landing/sales_data/march.tsv": SALES_FILE,
        "landing/channel_data/channels.csv": CHANNEL_FILE,
        "control.json": '[{"table_name": "sales_data"}, {"table_name": "channel_data"}]',
    }
    write_files(tmp_path, files)
    options = {
        "LAKE": ["--lake", lake.root, "--database", lake.database],
        "LANDING": ["--landing", f"{tmp_path}/landing"],
        "CONTROL": ["--control", f"{tmp_path}/control.json"],
        "CHANNELS": ["--channels", f"{tmp_path}/landing/channel_data/channels.csv"],
        "SALES": ["--sales", f"{tmp_path}/landing/sales_data/march.tsv"],
    }

    def run_command(command_line: str, exit_code: int = 0) -> None:
        args = [
            arg for token in command_line.split() for arg in options.get(token, [token])
        ]
        assert main(args) == exit_code

    return run_command


def test_run_builds_reports_from_landing_files(lake, command, capsys):
    command("run LAKE LANDING CONTROL CHANNELS")
    assert_rows_equal(
        lake.catalog.read("top_trade_groups"), [("NORTH", "ON THE GO", 8.5)]
    )
    command("status LAKE CONTROL")
    assert "sales_data|completed|" in capsys.readouterr().out.replace(" ", "")


def test_withdraw_removes_superseded_version_of_watched_file(lake, command, tmp_path):
    command("watch LAKE LANDING CONTROL CHANNELS")
    write_files(
        tmp_path,
        {"landing/sales_data/march.tsv": make_sales_file(make_sales_line(volume="7"))},
    )
    command("run LAKE LANDING CONTROL CHANNELS")
    command("withdraw LAKE")
    assert_rows_equal(
        lake.catalog.read("top_trade_groups"), [("NORTH", "ON THE GO", 7.0)]
    )


def test_ingests_requested_files_from_archive(lake, command, tmp_path):
    pq.write_table(
        create_arrow_table([landed(1, SALES_FILE)], LANDING_FILES_SCHEMA),
        tmp_path / "archive",
    )
    request_sql = "SELECT 1L event_id, 'sales_data' table_name, 'sales_data/export_1.csv' object_key"
    lake.spark.sql(f"{request_sql}, now() event_time").write.parquet(
        f"{tmp_path}/requests"
    )
    table_options = f"--requests {tmp_path}/requests --archive {tmp_path}/archive"
    command(f"ingest-requested LAKE CONTROL {table_options}")
    assert (
        lake.read(lake.path("bronze/feeds/sales_data")).filter("NOT is_header").count()
        == 3
    )


def test_builds_each_layer_with_quality_checks(lake, command):
    command("ingest LAKE LANDING")
    command("check LAKE --layer bronze")
    command("build-silver LAKE CHANNELS")
    command("check LAKE --layer silver")
    command("check LAKE --layer gold", exit_code=1)
    command("build-gold LAKE")
    command("check LAKE --layer gold")
    command("summarize LAKE")
    assert_rows_equal(lake.catalog.read("lowest_brand"), [("NORTH", " FIG", -2.0)])
    assert lake.catalog.read("sales_rollup").count() == 5


def test_incremental_commands_process_each_file_exactly_once(lake, command, tmp_path):
    for month in ("april", "may"):
        content = make_sales_file(make_sales_line(pkg_cat=month))
        write_files(tmp_path, {f"landing/sales_data/{month}.tsv": content})
        command("ingest LAKE LANDING")
        command("append-silver LAKE CHANNELS")
        command("append-gold LAKE")
    assert lake.catalog.read("fact_sales").count() == 4


def test_downstream_layer_ignores_uncommitted_output(lake, command):
    with interrupted_at(Journal, "record"):
        command("ingest LAKE LANDING")
    command("append-silver LAKE CHANNELS")
    command("ingest LAKE LANDING")
    with interrupted_at(Bookmark, "advance"):
        command("append-silver LAKE CHANNELS")
    for command_line in (
        "append-gold LAKE",
        "append-silver LAKE CHANNELS",
        "append-gold LAKE",
    ):
        command(command_line)
    assert lake.catalog.read("fact_sales").count() == 2


def test_prior_ingest_does_not_bypass_run_validation(lake, command, tmp_path):
    write_files(tmp_path, {"landing/sales_unconfigured/march.tsv": SALES_FILE})
    command("ingest LAKE LANDING")
    command("run LAKE LANDING CONTROL CHANNELS")
    assert lake.catalog.read("fact_sales").count() == 2


def test_silver_maintenance_recovers_from_failed_quality_check(
    lake, command, tmp_path, capsys
):
    late_sales = make_sales_file(
        make_sales_line(sale_month="2", trade_chnl_desc="YACHT")
    )
    updated_channels = CHANNEL_FILE + "YACHT,LEISURE,LICENSED\r\n"
    write_files(tmp_path, {"late.tsv": late_sales, "more.csv": updated_channels})
    command("ingest LAKE LANDING")
    command("reload-silver LAKE CHANNELS --months 2025-03,2025-04")
    command(f"merge-silver LAKE CHANNELS --bronze {tmp_path}/late.tsv")
    command("check LAKE --layer silver", exit_code=1)
    assert 'IsComplete "trade_group_desc"' in capsys.readouterr().err
    command(f"remap-silver LAKE --channels {tmp_path}/more.csv")
    command("check LAKE --layer silver")
    command("publish-gold LAKE")
    command("roll-back-gold LAKE --version 1")
    assert lake.catalog.read("fact_sales").count() == 3
    assert_rows_equal(lake.catalog.read("lowest_brand"), [("NORTH", " FIG", -2.0)])


def test_loads_feeds_with_different_schemas(lake, command):
    command("crawl LAKE LANDING")
    command("load-feed LAKE CONTROL --table-name sales_data --bronze sales_data_bronze")
    assert lake.catalog.read("sales_data_silver").count() == 2
    for command_line in (
        "load-all-feeds LAKE LANDING CONTROL",
        "load-channels LAKE LANDING",
    ):
        command(command_line)
        channels_df = lake.catalog.read("channel_data_silver")
        assert_rows_equal(channels_df.select("trade_chnl_desc"), [("KIOSK",)])


def test_request_reports_success_or_failure(command, capsys):
    base_command = "request LAKE LANDING CONTROL CHANNELS --layer Bronze"
    command(f"{base_command} --table-name sales_data --size-mb 1")
    assert "size_class='small'" in capsys.readouterr().out
    command(f"{base_command} --table-name other", exit_code=1)
    assert "No configuration found" in capsys.readouterr().err


def test_rebuilds_from_sales_file(lake, command, tmp_path):
    command(
        f"rebuild LAKE CHANNELS --run-id 1 --bronze {tmp_path}/landing/sales_data/march.tsv"
    )
    assert lake.catalog.read("fact_sales").count() == 2


def test_builds_reports_directly_from_sales_and_channel_files(spark, command, tmp_path):
    command(f"product-star SALES CHANNELS --output {tmp_path}/star")
    command(f"star-answers --star {tmp_path}/star --output {tmp_path}/clean")
    command(f"quick-answers SALES CHANNELS --output {tmp_path}/raw")
    for output_dir, expected_volume in [("clean", "8.5"), ("raw", "19.0")]:
        report_df = spark.read.csv(
            f"{tmp_path}/{output_dir}/top_trade_groups", header=True
        )
        assert_rows_equal(report_df, [("NORTH", "ON THE GO", expected_volume)])


def test_stream_processes_inbox_files(command, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        create_arrow_table([make_raw_sale()], SALES_TEXT_SCHEMA),
        tmp_path / "inbox/1.parquet",
    )
    command(f"stream LAKE --name stream_silver --inbox {tmp_path}/inbox", exit_code=1)
    command(f"stream LAKE CHANNELS --name stream_silver --inbox {tmp_path}/inbox")
    assert "ON THE GO" in capsys.readouterr().out


def test_query_writes_result(spark, command, sample_dir, tmp_path):
    command(
        f"query --name cleaning_counts --data-dir {sample_dir} --output {tmp_path}/counts"
    )
    assert spark.read.parquet(f"{tmp_path}/counts").count() == 8
    command(f"query --name nonsense --data-dir {sample_dir}", exit_code=1)
