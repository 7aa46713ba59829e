"""Tests for streaming crash recovery and intermediate results between micro-batches."""

from datetime import date
from itertools import count
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fizzlake.gold.incremental import IncrementalStar
from fizzlake.schemas import CONTROL_ITEMS_SCHEMA
from fizzlake.session import scoped_settings
from fizzlake.sources import storage
from fizzlake.sources.inputs import input_path
from fizzlake.specs import build_spec_sql
from fizzlake.streaming.job import StreamingJob
from fizzlake.streaming.landing import LandingStream
from fizzlake.streaming.layers import BronzeStream, GoldStream, SilverStream
from fizzlake.streaming.monitoring import (
    DailyQuality,
    LatestRunStatus,
    RunRequestStream,
)
from fizzlake.streaming.totals import BrandMonthTotals, TopTradeGroups
from tests.rows import (
    create_arrow_table,
    create_df,
    make_raw_sale,
    make_sales_file,
    make_sales_line,
    make_silver_sale,
    write_files,
)
from tests.support import (
    INTERRUPTION_MESSAGE,
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    interrupted_at,
    get_logged_runs,
)

SOURCES = {
    BronzeStream: "landing_files",
    SilverStream: "sales_bronze",
    GoldStream: "sales_silver",
    BrandMonthTotals: "sales_bronze",
    TopTradeGroups: "sales_silver",
    RunRequestStream: "landing_events",
    LatestRunStatus: "status_updates",
    DailyQuality: "sales_bronze",
}


@pytest.fixture
def deliver(tmp_path):
    file_counter = count()

    def run_batch(job: StreamingJob, *rows: dict):
        pq.write_table(
            create_arrow_table(rows, job.arrival_schema),
            tmp_path / f"{next(file_counter)}.parquet",
        )
        job.catch_up(str(tmp_path))
        return job.result()

    return run_batch


@pytest.mark.parametrize("kind", SOURCES)
def test_batch_replay_is_idempotent(lake, channels, awkward_dir, tmp_path, kind):
    source_table = pq.read_table(input_path(awkward_dir, SOURCES[kind]))
    for part in range(3):
        pq.write_table(source_table[part::3], tmp_path / f"{part}.parquet")
    job_args = (lake, channels) if kind is SilverStream else (lake,)
    original_store, stored_batch_ids = kind.store, []

    def store_and_crash_once(job, batch_df, batch_id):
        original_store(job, batch_df, batch_id)
        stored_batch_ids.append(batch_id)
        if stored_batch_ids == [0, 1]:
            raise InterruptedError(INTERRUPTION_MESSAGE)

    with patch.object(kind, "store", store_and_crash_once):
        with pytest.raises(StreamingQueryException, match=INTERRUPTION_MESSAGE):
            kind(*job_args).catch_up(str(tmp_path), max_files=1)
        kind(*job_args).catch_up(str(tmp_path), max_files=1)
    assert stored_batch_ids == [0, 1, 1, 2]
    assert_matches_sql(
        kind(*job_args).result().drop("sales_id"),
        awkward_dir,
        build_spec_sql(kind.name),
    )


def test_silver_deduplicates_across_batches_and_logs_each_batch(
    lake, channels, deliver
):
    job = SilverStream(lake, channels)
    deliver(job, make_raw_sale(), make_raw_sale(), make_raw_sale(sale_year=None))
    result_df = deliver(
        job,
        make_raw_sale(sale_year=None),
        make_raw_sale(volume="10.50"),
        make_raw_sale(volume="x"),
    )
    assert_rows_equal(result_df.select("sale_year"), [(2025,), (2025,), (None,)])
    assert_rows_equal(
        job.quarantine.read().select("volume", "reasons"), [("x", "bad_volume")]
    )
    assert get_logged_runs(lake) == [
        ("silver", "completed", 2, None),
        ("silver", "completed", 1, None),
    ]


def test_negative_volume_drops_top_trade_group_from_ranking(lake, deliver):
    def make_sales(**volumes: float) -> list[dict]:
        return [
            make_silver_sale(trade_group_desc=name, volume=v)
            for name, v in volumes.items()
        ]

    def make_ranking(*top_groups: tuple) -> list[tuple]:
        return [
            ("NORTH", date(2023, 3, 1), rank, *row)
            for rank, row in enumerate(top_groups, 1)
        ]

    job = TopTradeGroups(lake)
    initial_df = deliver(job, *make_sales(A=4.0, B=3.0, C=2.0, D=1.0))
    assert_rows_equal(initial_df, make_ranking(("A", 4.0), ("B", 3.0), ("C", 2.0)))
    assert_rows_equal(
        deliver(job, *make_sales(A=-5.0)),
        make_ranking(("B", 3.0), ("C", 2.0), ("D", 1.0)),
    )


def test_stream_with_trigger_interval_keeps_running(lake, tmp_path):
    job = BrandMonthTotals(lake)
    query = job.start(str(tmp_path), interval="100 milliseconds")
    try:
        for file_number in (1, 2):
            pq.write_table(
                create_arrow_table([make_raw_sale()], job.arrival_schema),
                tmp_path / "_draft",
            )
            (tmp_path / "_draft").rename(tmp_path / f"{file_number}.parquet")
            query.processAllAvailable()
            assert_rows_equal(
                job.result(), [(" QUINCE", "2025-03", file_number, 10.5 * file_number)]
            )
    finally:
        query.stop()


def test_state_store_uses_configured_shuffle_partitions(lake, deliver):
    job = BrandMonthTotals(lake)
    with scoped_settings(lake.spark, {"spark.sql.shuffle.partitions": "11"}):
        deliver(job, make_raw_sale())
    assert storage.count_matches(lake.spark, f"{job.checkpoint}/state/0/[0-9]*") == 11


def test_landing_files_are_processed_exactly_once_across_restarts(
    lake, channels, tmp_path
):
    def write_files_and_watch(files: dict[str, str]) -> LandingStream:
        control_df = create_df(
            lake.spark, [{"table_name": "sales_eu"}], CONTROL_ITEMS_SCHEMA
        )
        job = LandingStream(lake, write_files(tmp_path, files), control_df, channels)
        job.watch()
        return job

    with interrupted_at(IncrementalStar, "append"):
        write_files_and_watch(
            {
                "sales_eu/a.tsv": make_sales_file(make_sales_line()),
                "sales_eu/empty.tsv": "",
            }
        )
    job = write_files_and_watch(
        {"sales_eu/_late.tsv": make_sales_file(make_sales_line(volume="2"))}
    )
    assert_rows_equal(job.result().select("volume"), [(10.5,), (2.0,)])
    assert sorted(run[1] for run in get_logged_runs(lake)) == [
        "completed",
        "completed",
        "failed",
    ]


def test_checkpoint_source_log_does_not_list_individual_landing_files(
    lake, channels, tmp_path
):
    control_df = create_df(
        lake.spark, [{"table_name": "sales_eu"}], CONTROL_ITEMS_SCHEMA
    )
    files = {
        f"sales_eu/delivery-{number}.tsv": make_sales_file(make_sales_line())
        for number in range(40)
    }
    job = LandingStream(lake, write_files(tmp_path, files), control_df, channels)
    job.watch()
    assert job.result().count() == len(files)
    (source_log,) = list_data_files(job.checkpoint, "sources/0/0")
    assert "delivery-" not in source_log.read_text()
    job.announce()
    assert_rows_equal(
        job.notices.read().select("object_key"), [(name,) for name in files]
    )


def test_running_watch_detects_new_file_with_underscore_prefix(
    lake, channels, tmp_path
):
    control_df = create_df(lake.spark, [], CONTROL_ITEMS_SCHEMA)
    job = LandingStream(
        lake, write_files(tmp_path, {"sales_eu/a.tsv": ""}), control_df, channels
    )
    batches = []

    def fake_store(batch_df, batch_id):
        batches.append([row.object_key for row in batch_df.collect()])
        if batch_id:
            raise InterruptedError(INTERRUPTION_MESSAGE)
        write_files(tmp_path, {"sales_eu/_b.tsv": ""})

    with patch.object(job, "store", fake_store):
        with pytest.raises(StreamingQueryException, match=INTERRUPTION_MESSAGE):
            job.watch("1 second")
    assert batches == [["sales_eu/a.tsv"], ["sales_eu/_b.tsv"]]
