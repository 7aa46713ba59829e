"""Tests for the control table, load requests and run history."""

from datetime import datetime

from fizzlake.control import requests, status
from fizzlake.control.config import read_control, resolve_items
from fizzlake.schemas import (
    CONTROL_ITEMS_SCHEMA,
    LOAD_REQUESTS_SCHEMA,
    STATUS_UPDATES_SCHEMA,
)
from fizzlake.sources.inputs import read_input
from tests.rows import create_df, parse_utc, write_files
from tests.support import assert_rows_equal, collect_sorted_rows


def update(
    update_id: int, run_status: str, error: str | None = None, feed: str = "sales_eu"
) -> tuple:
    return (
        update_id,
        feed,
        "silver",
        run_status,
        parse_utc(f"2025-01-{update_id:02}"),
        update_id * 10,
        error,
    )


def test_reads_control_items_from_json(spark, tmp_path):
    control_json = '[{"table_name": "depot",\n "silver_path": "s", "partition_columns": ["Day", "day"]}]'
    control_df = read_control(
        spark, write_files(tmp_path, {"items.json": control_json}) + "/items.json"
    )
    assert_rows_equal(
        resolve_items(control_df), [("depot", "s", True, [], ["day"], [])]
    )


def test_size_class_boundaries(spark):
    size_classes = {
        399.9: "small",
        400.0: "medium",
        9_999.9: "medium",
        10_000.0: "large",
        None: "large",
    }
    request_rows = [
        (request_id, None, "depot", size, "Gold")
        for request_id, size in enumerate(size_classes)
    ]
    control_df = create_df(spark, [{"table_name": "depot"}], CONTROL_ITEMS_SCHEMA)
    dispatched_df = requests.dispatch(
        create_df(spark, request_rows * 2, LOAD_REQUESTS_SCHEMA), control_df
    )
    assert_rows_equal(
        dispatched_df.select("request_id", "size_class"),
        list(enumerate(size_classes.values())),
    )


def test_applies_latest_status_and_preserves_last_error(spark):
    updates = [
        update(3, "completed", ""),
        update(1, "failed", "old"),
        update(2, "failed", "last"),
    ]
    control_df = create_df(spark, [], CONTROL_ITEMS_SCHEMA)
    updated_df = status.apply_updates(
        control_df, create_df(spark, updates, STATUS_UPDATES_SCHEMA)
    )
    assert_rows_equal(
        updated_df.select(*status.STATUS_COLUMNS, "is_new"),
        [("completed", "2025-01-03T00:00:00.000000", 30, "last", True)],
    )


def test_upsert_preserves_config_and_is_idempotent(lake, awkward_dir):
    control_df = read_input(lake.spark, awkward_dir, "control_items")
    updates_df = read_input(lake.spark, awkward_dir, "status_updates")
    first_upsert_df = status.upsert_status(lake, control_df, updates_df)
    assert_rows_equal(
        first_upsert_df.filter("NOT is_new").drop("is_new", *status.STATUS_COLUMNS),
        collect_sorted_rows(control_df.drop(*status.STATUS_COLUMNS)),
    )
    second_upsert_df = status.upsert_status(lake, first_upsert_df, updates_df)
    assert_rows_equal(
        second_upsert_df.drop("is_new"),
        collect_sorted_rows(first_upsert_df.drop("is_new")),
    )


def test_failure_streak_requires_two_consecutive_failures_of_same_job(spark):
    run_statuses = (
        ["failed", "completed"] + ["failed"] * 2 + ["completed"] + ["failed"] * 3
    )
    updates = [
        update(update_id, run_status)
        for update_id, run_status in enumerate(run_statuses, start=1)
    ]
    updates += [update(1, "failed"), update(9, "completed", feed="sales_us")]
    assert_rows_equal(
        status.failure_streaks(
            create_df(spark, updates[::-1], STATUS_UPDATES_SCHEMA)
        ).drop(*status.JOB),
        [
            (3, datetime(2025, 1, 3), 2, datetime(2025, 1, 5)),
            (6, datetime(2025, 1, 6), 3, None),
        ],
    )
