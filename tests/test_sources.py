"""Tests for storage, tables, bookmarks, the catalog and the run log."""

import os
from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fizzlake.schemas import DATE, DOUBLE, INT, STRING, TIMESTAMP, struct
from fizzlake.session import run_concurrently, scoped_settings
from fizzlake.sources import storage
from fizzlake.sources.bookmark import Bookmark, Source
from fizzlake.sources.catalog import catalog_name
from fizzlake.sources.delimited import read_delimited, write_delimited
from fizzlake.sources.journal import Journal
from fizzlake.sources.tables import Table
from fizzlake.sources.task_files import resolve_arrow_path
from tests.awkward_data import EDGE_CASE_LABELS
from tests.rows import create_df, parse_utc, write_files
from tests.support import (
    assert_rows_equal,
    list_data_files,
    interrupted_at,
    get_logged_runs,
)

KEY_VALUE_SCHEMA = struct(key=INT, value=STRING)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, rows, KEY_VALUE_SCHEMA)


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    settings = {storage.CHECKPOINT_SETTING: str(tmp_path)}
    with patch.object(spark.conf, "get", side_effect=settings.get):
        assert storage.materialize(spark.range(3)).count() == 3
    assert list_data_files(tmp_path)


def test_cluster_requires_shared_checkpoint_dir(spark):
    with (
        patch.object(spark.conf, "get", return_value=None),
        patch.multiple(
            spark.sparkContext, master="yarn", getCheckpointDir=lambda: None
        ),
        pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING),
    ):
        storage.get_shared_dir(spark)


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    storage.write_text(spark, f"{tmp_path}/note", "première")
    with pytest.raises(FileExistsError):
        storage.write_text(spark, f"{tmp_path}/note", "second")
    assert storage.read_text(spark, f"{tmp_path}/note") == "première"


def test_scoped_settings_are_restored_after_error(spark):
    with pytest.raises(KeyError), scoped_settings(
        spark, {"spark.sql.shuffle.partitions": "3"}
    ):
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_write_uses_snappy_compression_and_returns_metrics(lake, pairs):
    table = lake.table("t", KEY_VALUE_SCHEMA)
    write_result = table.overwrite(pairs((1, "a"), (5, "b")), highest=F.max("key"))
    assert (write_result.row_count, write_result.metrics) == (2, {"highest": 5})
    column_metadata = (
        pq.read_metadata(min(list_data_files(table.path))).row_group(0).column(0)
    )
    assert column_metadata.compression == "SNAPPY"


def test_write_conforms_to_schema_and_rejects_missing_columns(spark, lake):
    table = lake.table("t", KEY_VALUE_SCHEMA)
    df = create_df(spark, [("a", True, 1)], "value string, other boolean, key long")
    table.overwrite(df)
    assert spark.read.parquet(table.path).schema == KEY_VALUE_SCHEMA
    with pytest.raises(ValueError, match="value"):
        table.overwrite(df.drop("value"))


def test_partition_overwrite_mode_is_independent_of_session_config(spark, lake, pairs):
    table = lake.table("t", KEY_VALUE_SCHEMA, ("key",))
    table.overwrite(pairs((1, "a"), (2, "b"), (None, "c")))
    table.replace_partitions(pairs((2, "B"), (None, "C")))
    assert_rows_equal(table.read(), [(1, "a"), (2, "B"), (None, "C")])
    assert_rows_equal(
        table.read_partitions_of(pairs((None, ""), (1, ""))), [(1, "a"), (None, "C")]
    )
    with scoped_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        table.overwrite(pairs((3, "d")))
    assert_rows_equal(table.read(), [(3, "d")])


@pytest.mark.parametrize("target", [".", "notes", "notes/todo.txt"])
def test_overwrite_rejects_non_table_paths(spark, tmp_path, pairs, target):
    write_files(tmp_path, {"notes/todo.txt": "keep"})
    with pytest.raises(FileExistsError):
        Table(spark, f"{tmp_path}/{target}", KEY_VALUE_SCHEMA).overwrite(pairs())
    with pytest.raises(FileExistsError):
        write_delimited(pairs(), f"{tmp_path}/{target}")
    assert (tmp_path / "notes/todo.txt").read_text() == "keep"


def test_rewriting_batch_overwrites_previous_attempt(lake, pairs):
    table = lake.batch_table("t", KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    for batch_id, value in [(0, "a"), (1, "unfinished"), (1, "b")]:
        table.batch(batch_id).overwrite(pairs((7, value)))
    assert_rows_equal(table.read(), [(7, "a", 0), (7, "b", 1)])
    assert_rows_equal(table.read_before(1), [(7, "a", 0)])


def test_upsert_keeps_latest_row_per_key_after_compaction(lake, pairs):
    table = lake.versioned_table("t", KEY_VALUE_SCHEMA, ("key",))
    expected = {}
    for step in range(table.max_folders + 2):
        key = step % 5 or None
        table.upsert(pairs((key, str(step))))
        expected[key] = str(step)
    assert_rows_equal(table.read(), list(expected.items()))
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2


def test_versioned_table_reads_use_snapshot_isolation(lake, pairs):
    table = lake.versioned_table("t", KEY_VALUE_SCHEMA)
    table.replace(pairs((1, "old")))
    with interrupted_at(Journal, "record"):
        table.replace(pairs((1, "unfinished")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.upper("value")))
    assert_rows_equal(snapshot_df, [(1, "old")])
    assert_rows_equal(table.read(), [(1, "OLD")])


def test_bookmark_replays_uncommitted_batch_and_reads_late_arriving_rows(spark, lake):
    table = lake.table("arrivals", struct(day=INT, at=TIMESTAMP))

    def append_days(*days: int) -> None:
        table.append(
            create_df(
                spark,
                ((day, parse_utc(f"2025-01-{day:02}")) for day in days),
                table.schema,
            )
        )

    def read_increment(as_of=None, advance=True) -> tuple[int, list[int]]:
        bookmark = Bookmark(spark, lake.path("bookmark"), "at")
        increment = bookmark.take(Source(table), as_of)
        if advance:
            bookmark.advance(increment)
        return increment.batch_id, sorted(row.day for row in increment.rows.collect())

    assert read_increment() == (0, [])
    append_days(3, 3, 9, 20)
    read_increment(parse_utc("2025-01-20"), advance=False)
    append_days(3, 5)
    assert read_increment() == (1, [3, 3, 9])
    assert read_increment() == (2, [3, 5, 20])
    # Deliberately corrupt the processed files: a run with no new data must not open them.
    for file in list_data_files(resolve_arrow_path(table.path)[1]):
        mtime_ns = file.stat().st_mtime_ns
        file.write_bytes(b"ruined")
        os.utime(file, ns=(mtime_ns, mtime_ns))
    assert read_increment() == (3, [])


def test_new_batch_registers_only_its_own_partitions(lake, pairs):
    table = lake.batch_table("batches", KEY_VALUE_SCHEMA, ("key",))
    for batch_id, row in enumerate([(1, "a"), (None, "b"), (3, "unfinished")]):
        table.batch(batch_id).overwrite(pairs(row))
    lake.catalog.register_batches("t", table, 1)
    with patch.object(lake.spark, "sql", wraps=lake.spark.sql) as sql_spy:
        lake.catalog.register_batches("t", table, 2)
    statements = " ".join(call.args[0] for call in sql_spy.call_args_list)
    assert statements.count("PARTITION (") == 1 and "DROP" not in statements
    assert_rows_equal(
        lake.catalog.read("t").select("key", "value"), [(1, "a"), (None, "b")]
    )


def test_temporary_stages_deletes_only_data_materialized_in_its_scope(spark):
    def is_materialized(df) -> bool:
        return storage.exists(spark, df.inputFiles()[0])

    outer_df = storage.materialize(spark.range(1))
    with storage.temporary_stages(spark):
        (inner_df,) = run_concurrently(spark, lambda: storage.materialize(outer_df))
        result_df = storage.materialize_result(
            spark, lambda: storage.materialize(inner_df)
        )
        assert is_materialized(inner_df) and result_df.count() == 1
    assert (
        is_materialized(outer_df)
        and not is_materialized(inner_df)
        and not is_materialized(result_df)
    )


def test_reregistering_table_updates_catalog_entry_and_preserves_data(lake, pairs):
    first_table = lake.table("it's a ${folder}", KEY_VALUE_SCHEMA, ("key",))
    first_table.overwrite(pairs((1, "a"), (None, "b")))
    lake.catalog.register("t", first_table)
    assert_rows_equal(
        lake.catalog.read("t").select("key", "value"), [(1, "a"), (None, "b")]
    )
    second_table = Table(
        lake.spark, lake.path("second"), struct(value=STRING), file_format="orc"
    )
    second_table.overwrite(pairs((2, "c")))
    lake.catalog.register("t", second_table)
    assert_rows_equal(lake.catalog.read("t"), [("c",)])
    lake.catalog.register("t", first_table)
    assert lake.catalog.read("t").count() == 2


def test_register_does_not_drop_managed_table(lake):
    lake.catalog.register_view("v", "SELECT 1 AS one")
    lake.spark.range(2).write.saveAsTable(lake.catalog.qualified("t"))
    with pytest.raises(ValueError, match="not an external table"):
        lake.catalog.register("t", lake.table("t", KEY_VALUE_SCHEMA))
    assert lake.catalog.read("t").count() == 2


def test_similar_feed_names_map_to_distinct_valid_identifiers():
    names = [
        catalog_name(feed)
        for feed in ("sales_eu", "Sales_EU", "sales-eu", "../..", "", "_")
    ]
    assert names[0] == "sales_eu" and len(set(names)) == len(names)
    assert all(
        name.isidentifier() and name.islower() and name[0] != "_" for name in names
    )


@pytest.mark.parametrize("separator", [",", "\t"])
def test_delimited_text_round_trips(spark, tmp_path, separator):
    schema = struct(label=STRING, day=DATE, amount=DOUBLE)
    labels = [
        *EDGE_CASE_LABELS,
        '""',
        '"',
        "null",
        "\\N",
        "#1",
        " padded ",
        "\r",
        "\ufeffmark",
    ]
    rows = [(label, date(2025, 3, 8), 0.1 + 0.2) for label in labels] + [
        ("x", None, None)
    ]
    write_delimited(create_df(spark, rows, schema), f"{tmp_path}/out", separator)
    assert_rows_equal(read_delimited(spark, f"{tmp_path}/out", schema, separator), rows)


def test_runs_are_logged_with_record_count_or_error(lake):
    with lake.run_log.tracking("feed", "silver") as run:
        run.record_count = 5
    with pytest.raises(OSError), lake.run_log.tracking("feed", "gold") as run:
        run.record_count = 9
        raise OSError("disk full")
    assert get_logged_runs(lake) == [
        ("silver", "completed", 5, None),
        ("gold", "failed", 0, "disk full"),
    ]


def test_run_log_supports_concurrent_writes(lake):
    run_concurrently(
        lake.spark, *[lambda: lake.run_log.record("feed", "gold", "completed", 1)] * 8
    )
    assert lake.run_log.read().select("update_id").distinct().count() == 8
