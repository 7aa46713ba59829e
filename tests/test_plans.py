"""Tests for pipeline runs across layers and feeds. The malformed files are synthetic test data."""

from unittest.mock import patch

import pytest

from fizzlake.control.status import control_copy
from fizzlake.gold.incremental import IncrementalStar
from fizzlake.gold.job import StoredStar
from fizzlake.landing.feed_bronze import FeedBronze
from fizzlake.landing.parsing import parse_files
from fizzlake.plans.all_feeds import run_all_feeds
from fizzlake.plans.medallion import MedallionRun
from fizzlake.plans.rebuild import Rebuild
from fizzlake.plans.triggered import TriggeredIngest
from fizzlake.plans.withdrawal import FileWithdrawal
from fizzlake.quality.gates import QUALITY_FAILURE, rule_results
from fizzlake.schemas import CONTROL_ITEMS_SCHEMA, LANDING_FILES_SCHEMA
from fizzlake.sources.inputs import read_input
from fizzlake.sources.journal import Journal
from fizzlake.sources.run_log import RunLog
from fizzlake.sources.tables import Table
from fizzlake.specs import build_spec_sql
from tests.rows import (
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
    INTERRUPTION_MESSAGE,
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    interrupted_at,
    get_logged_runs,
    collect_sorted_rows,
)


@pytest.fixture
def control(spark):
    items = [
        {"table_name": "sales_eu"},
        {"table_name": "sales_strict"},
        {"table_name": "depot", "bronze_path": "raw/depot/"},
    ]
    return create_df(spark, items, CONTROL_ITEMS_SCHEMA)


def test_failed_file_stops_at_first_failing_stage_and_is_not_published(
    lake, tmp_path, control, channels
):
    def make_brand_file(brand: str, **overrides) -> str:
        return make_sales_file(
            make_sales_line(brand_nm=brand),
            make_sales_line(**{"brand_nm": brand} | overrides),
        )

    files = {
        "sales_eu/file_id=1.tsv": make_brand_file("GOOD", volume="n/a"),
        "sales_new/file_id=2.tsv": make_brand_file("UNCONFIGURED"),
        "sales_eu/file_id=3.tsv": "A\ta\n",
        "sales_eu/file_id=4.tsv": make_brand_file("BRONZE", sale_date=None),
        "sales_eu/file_id=5.tsv": make_brand_file("SILVER", trade_chnl_desc="YACHT"),
        "sales_eu/file_id=6.tsv": make_brand_file("GOLD", sale_month="?"),
    }
    outcomes_df = MedallionRun(lake).run(
        write_files(tmp_path, files), control, channels
    )

    assert_rows_equal(
        outcomes_df.select(
            "file_id", "stopped_at", "bronze_rows", "silver_rows", "published_rows"
        ),
        [
            (1, None, 2, 1, 1),
            (2, "config", 0, 0, 0),
            (3, "landing", 0, 0, 0),
            (4, "bronze", 2, 0, 0),
            (5, "silver", 2, 2, 0),
            (6, "gold", 2, 2, 0),
        ],
    )
    assert_rows_equal(lake.catalog.read("dim_brand").select("brand_nm"), [("GOOD",)])
    assert set(get_logged_runs(lake)) == {
        ("gold", "completed", 1, None),
        ("bronze", "failed", 0, "No configuration found"),
        ("bronze", "failed", 0, "File rejected: bad_header"),
        *(
            (layer, "failed", 0, QUALITY_FAILURE)
            for layer in ("bronze", "silver", "gold")
        ),
    }


@pytest.mark.parametrize("stop", [(IncrementalStar, "append"), (RunLog, "record_all")])
def test_interrupted_or_repeated_run_publishes_each_file_once(
    lake, tmp_path, control, channels, stop
):
    landing_dir = write_files(
        tmp_path, {"sales_eu/a.tsv": make_sales_file(make_sales_line(volume="1"))}
    )
    with interrupted_at(*stop):
        MedallionRun(lake).run(landing_dir, control, channels)
    write_files(
        tmp_path, {"sales_eu/b.tsv": make_sales_file(make_sales_line(volume="2"))}
    )
    for _ in range(2):
        outcomes_df = MedallionRun(lake).run(landing_dir, control, channels)
        assert_rows_equal(outcomes_df.select("published_volume"), [(1.0,), (2.0,)])
        assert_rows_equal(
            lake.catalog.read("fact_sales").select("volume"), [(1.0,), (2.0,)]
        )


def test_feed_failure_does_not_block_other_feeds(lake, control):
    files = [
        landed(1, "a\n1\n1\n", "depot"),
        landed(2, "a\n1\n", "sales_eu"),
        landed(3, "", "new"),
    ]
    lake.catalog.register_view("sales_eu_silver", "SELECT 'in the way' AS a")
    report_df = run_all_feeds(
        lake, parse_files(create_df(lake.spark, files, LANDING_FILES_SCHEMA)), control
    )

    expected = [
        ("depot", "completed", 1),
        ("sales_eu", "failed", 0),
        ("new", "failed", 0),
    ]
    assert_rows_equal(
        report_df.select("table_name", "status", "record_count"), expected
    )
    assert_rows_equal(lake.catalog.read("depot_silver").select("a"), [("1",)])
    status_df = (
        control_copy(lake)
        .read()
        .select("table_name", "processing_status", "record_count")
    )
    assert_rows_equal(status_df, [*expected, ("sales_strict", None, None)])


def test_uninterrupted_rebuild_matches_spec(lake, awkward_dir, channels):
    rebuild = Rebuild(lake, "nightly")
    rebuild.run(read_input(lake.spark, awkward_dir, "sales_bronze"), channels)
    assert_matches_sql(
        rebuild.table_totals(), awkward_dir, build_spec_sql("rebuild_table_totals")
    )


def test_rebuild_resumes_from_storage_without_recomputing_silver(lake, channels):
    failed_rebuild = Rebuild(lake, "nightly")
    with interrupted_at(StoredStar, "write_facts"):
        failed_rebuild.attempt(
            create_bronze_df(lake.spark, make_raw_sale(), make_raw_sale(volume="1")),
            channels,
        )
    failed_rebuild.draft.write_facts(failed_rebuild.silver.read().limit(1))
    silver_files = list_data_files(failed_rebuild.silver.path)

    assert Rebuild(lake, "nightly").run(create_bronze_df(lake.spark), channels) == 2
    assert list_data_files(failed_rebuild.silver.path) == silver_files
    assert_rows_equal(
        lake.catalog.read("fact_sales").select("volume"), [(10.5,), (1.0,)]
    )
    assert get_logged_runs(lake) == [
        ("gold", "failed", 0, INTERRUPTION_MESSAGE),
        ("gold", "completed", 2, None),
    ]


def test_rebuild_raises_after_exhausting_retries(lake, channels):
    with patch.object(
        Rebuild, "attempt", side_effect=OSError
    ) as mock_attempt, pytest.raises(OSError):
        Rebuild(lake, "nightly").run(create_bronze_df(lake.spark), channels, retries=2)
    assert mock_attempt.call_count == 3


def test_retried_run_logs_each_file_once_and_stores_rule_results(
    lake, tmp_path, control, channels
):
    def log_and_raise(*args):
        original_record_all(*args)
        raise InterruptedError(INTERRUPTION_MESSAGE)

    landing_dir = write_files(
        tmp_path, {"sales_eu/a.tsv": make_sales_file(make_sales_line(sale_month="?"))}
    )
    original_record_all = RunLog.record_all
    with patch.object(RunLog, "record_all", log_and_raise), pytest.raises(
        InterruptedError
    ):
        MedallionRun(lake).run(landing_dir, control, channels)
    MedallionRun(lake).run(landing_dir, control, channels)
    assert get_logged_runs(lake) == [("gold", "failed", 0, QUALITY_FAILURE)]
    gate_results_df = (
        rule_results(lake).read().select("layer", "gate_passed").distinct()
    )
    assert_rows_equal(
        gate_results_df, [("bronze", True), ("silver", True), ("gold", False)]
    )


@pytest.mark.parametrize("stop", [(Journal, "record"), (Table, "adopt")])
def test_withdrawal_removes_only_superseded_versions_after_interruption(
    lake, channels, stop
):
    body = make_sales_file(make_sales_line(), make_sales_line(volume="-1"))
    versions = [body, make_sales_file(make_sales_line()), "A\ta\n"]
    files = [
        landed(file_id, text, object_key="a.tsv")
        for file_id, text in enumerate(versions, 1)
    ]
    archive_df = create_df(lake.spark, [*files, landed(4, body)], LANDING_FILES_SCHEMA)
    MedallionRun(lake).load_unchecked(parse_files(archive_df), channels)
    expected = collect_sorted_rows(
        lake.catalog.read("fact_sales").filter("file_id <> 1")
    )
    with interrupted_at(*stop):
        FileWithdrawal(lake).run()
    assert lake.catalog.read("fact_sales").count() == 5

    FileWithdrawal(lake).run()
    assert FileWithdrawal(lake).run() == 0
    assert_rows_equal(lake.catalog.read("fact_sales"), expected)
    assert_rows_equal(
        lake.catalog.read("landed_sales_silver").select("file_id"), [(2,), (4,), (4,)]
    )


@pytest.mark.parametrize(
    "stop", [(FeedBronze, "commit"), (FeedBronze, "records_of_batches")]
)
def test_requested_versions_are_loaded_once_after_interruption(lake, control, stop):
    def make_file_version(day: int, body: str) -> dict:
        return landed(
            day, body, "depot", object_key="k", landed_at=parse_utc(f"2025-08-0{day}")
        )

    def create_requests_df(*rows: tuple):
        schema = (
            "event_id long, table_name string, object_key string, event_time timestamp"
        )
        return create_df(lake.spark, rows, schema)

    files = [
        make_file_version(2, "a\n1\n1\n1,2\n"),
        make_file_version(4, "a\nunrequested\n"),
        make_file_version(6, "a,A\n"),
    ]
    archive_df = create_df(lake.spark, files, LANDING_FILES_SCHEMA)
    initial_requests = [
        (day, "depot", "k", parse_utc(f"2025-08-0{day}")) for day in (1, 2)
    ]
    later_requests = [
        (3, "depot", "k", parse_utc("2025-08-03")),
        (4, "depot", "k", None),
        (5, None, "k", None),
    ]
    with interrupted_at(*stop):
        TriggeredIngest(lake).run(
            create_requests_df(*initial_requests), archive_df, control
        )
    for rows, expected_count in (
        (initial_requests, 2),
        (initial_requests + later_requests, 3),
        (initial_requests + later_requests, 0),
    ):
        assert (
            TriggeredIngest(lake).run(create_requests_df(*rows), archive_df, control)
            == expected_count
        )

    assert_rows_equal(
        TriggeredIngest(lake).outcomes(),
        [
            (1, "depot", None, "failed", "File not found", 0),
            (2, "depot", 2, "completed", None, 2),
            (3, "depot", 2, "completed", None, 2),
            (4, "depot", 6, "failed", QUALITY_FAILURE, 0),
            (5, None, None, "failed", "No configuration found", 0),
        ],
    )
    stored_df = (
        lake.read(lake.path("raw/depot")).filter("NOT is_header").select("record.a")
    )
    assert_rows_equal(stored_df, [("1",), ("1",)])
    assert_rows_equal(
        FeedBronze(lake, control).rejected_lines.read().select("line_text"), [("1,2",)]
    )
