"""Process requests to load a feed into a layer, publishing only if its quality checks pass."""

from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fizzlake.control.config import (
    SilverSettings,
    find_item,
    layer_folder,
    resolve_items,
    silver_name,
)
from fizzlake.control.requests import ACCEPTED, dispatch
from fizzlake.gold.job import GoldLocations, StoredStar
from fizzlake.lake import Lake
from fizzlake.landing.feed_bronze import FeedBronze
from fizzlake.landing.feeds import records_to_columns, feed_columns
from fizzlake.landing.parsing import SALES_FEED_MARKER
from fizzlake.landing.zone import LandingZone, parse_stored_files
from fizzlake.quality import gates, rules
from fizzlake.schemas import (
    LINEAGE_SCHEMA,
    LOAD_REQUESTS_SCHEMA,
    LONG,
    SALES_COLUMNS,
    STRING,
    struct,
)
from fizzlake.silver.cleaning import to_silver
from fizzlake.silver.configured import KEY_SUFFIX, apply_settings, with_partition_keys
from fizzlake.silver.lineage import stamp_sales
from fizzlake.sources.catalog import catalog_name
from fizzlake.sources.journal import Journal
from fizzlake.sources.run_log import FAILED
from fizzlake.sources.storage import materialize, temporary_stages
from fizzlake.sources.tables import create_literal_df

JOB_NAME = "layer_request"
INPUT_NOT_PASSED = "The layer before has not passed its check"
OUTCOME_SCHEMA = struct(
    target_layer=STRING,
    status=STRING,
    message=STRING,
    size_class=STRING,
    check_name=STRING,
    record_count=LONG,
)

_INPUT_LAYERS = {"silver": "bronze", "gold": "silver"}


class Outcome(NamedTuple):
    target_layer: str
    status: str
    message: str | None
    size_class: str | None = None
    check_name: str | None = None
    record_count: int = 0


class _PendingWrite(NamedTuple):
    """The rows a layer would contain after a staged write, and the callback that publishes them."""

    rows: DataFrame
    publish: Callable[[], None]


class RequestProcessor:
    """Processes any configured feed one layer at a time, using the paths in its control item.

    A request is rejected without running if its feed has no control item, its layer is unknown,
    or the upstream layer's latest check did not pass. Otherwise it follows write-audit-publish:
    the layer is staged, validated against the item's rules and published if it passes.

    Bronze ingests the feed's new files, and silver applies the item's settings. Sales feeds are
    also cleaned and enriched with trade groups, and their gold layer is the star schema. For other
    feeds, gold contains the silver rows that were cast without data loss.
    """

    def __init__(
        self, lake: Lake, landing_path: str, control: DataFrame, channels: DataFrame
    ):
        self._lake = lake
        self._landing_path = landing_path
        self._control, self._channels = control, channels

    def process(
        self, table_name: str, size_mb: float | None, target_layer: str
    ) -> Outcome:
        """Process a request for the 'Bronze', 'Silver' or 'Gold' layer. Job errors propagate."""
        request = (0, None, table_name, size_mb, target_layer)
        requests_df = create_literal_df(
            self._lake.spark, [request], LOAD_REQUESTS_SCHEMA
        )
        dispatched = dispatch(requests_df, self._control).first()
        if dispatched.status != ACCEPTED:
            return Outcome(target_layer, FAILED, dispatched.message)
        layer = target_layer.lower()
        upstream_layer = _INPUT_LAYERS.get(layer)
        if upstream_layer and not self._checks(table_name, upstream_layer).latest().get(
            "passed"
        ):
            return Outcome(target_layer, FAILED, INPUT_NOT_PASSED)

        with self._lake.run_log.reporting_errors(table_name, layer):
            gate_result = self._build_and_check(
                find_item(self._control, table_name), layer
            )
        status = gates.SUCCESS if gate_result.passed else FAILED
        message = None if gate_result.passed else gates.QUALITY_FAILURE
        return Outcome(
            target_layer,
            status,
            message,
            dispatched.size_class,
            dispatched.check_name,
            gate_result.checked_rows,
        )

    def _build_and_check(self, item: Row, layer: str) -> gates.GateResult:
        build_layer = {
            "bronze": self._bronze,
            "silver": self._silver,
            "gold": self._gold,
        }[layer]
        with temporary_stages(self._lake.spark):
            pending_write = build_layer(item)
            rule_sets = rules.resolve_rule_sets(
                item, layer, is_sales=SALES_FEED_MARKER in item.table_name
            )
            results_df = rules.evaluate(pending_write.rows, *rule_sets)
            gate_result = gates.record_gate_result(
                self._lake, item.table_name, layer, results_df
            )
        if gate_result.passed:
            pending_write.publish()
        schema = pending_write.rows.schema.jsonValue()
        self._checks(item.table_name, layer).record(
            passed=gate_result.passed, schema=schema
        )
        return gate_result

    def _checks(self, table_name: str, layer: str) -> Journal:
        folder = f"progress/requests/{catalog_name(table_name)}/{layer}"
        return Journal(self._lake.spark, self._lake.path(folder))

    def _bronze(self, item: Row) -> _PendingWrite:
        bronze = FeedBronze(self._lake, self._control)
        files_df = LandingZone(self._lake.spark, self._landing_path).files
        feed_files_df = files_df.filter(F.col("table_name") == item.table_name)
        new_files_df = materialize(
            feed_files_df.join(bronze.files.read(), "file_id", "anti")
        )
        batch = bronze.stage(parse_stored_files(new_files_df))
        records_df = bronze.records(item.table_name).unionByName(
            bronze.staged_records(batch)
        )
        return _PendingWrite(
            records_to_columns(records_df, _get_feed_columns(records_df)),
            lambda: bronze.commit(batch),
        )

    def _silver(self, item: Row) -> _PendingWrite:
        records_df = FeedBronze(self._lake, self._control).records(item.table_name)
        declared_cols = SALES_COLUMNS if SALES_FEED_MARKER in item.table_name else ()
        raw_df = records_to_columns(
            records_df,
            list(dict.fromkeys([*declared_cols, *_get_feed_columns(records_df)])),
        )
        resolved_item = find_item(resolve_items(self._control), item.table_name)
        settings = SilverSettings.of(resolved_item, raw_df.columns)
        undeclared_types = tuple(
            pair for pair in settings.types if pair[0] not in declared_cols
        )
        df = apply_settings(raw_df, replace(settings, types=undeclared_types), JOB_NAME)
        if declared_cols:
            df = stamp_sales(to_silver(df, self._channels), JOB_NAME)
        df, partition_by = with_partition_keys(df, settings.partition_by)
        return self._table(
            item, "silver", silver_name(item.table_name), df, partition_by
        )

    def _gold(self, item: Row) -> _PendingWrite:
        schema = StructType.fromJson(
            self._checks(item.table_name, "silver").latest()["schema"]
        )
        silver_df = self._lake.table(layer_folder(item, "silver"), schema).read()
        if SALES_FEED_MARKER not in item.table_name:
            partition_keys = (
                name for name in silver_df.columns if name.endswith(KEY_SUFFIX)
            )
            valid_df = silver_df.filter("data_quality_passed").drop(
                *LINEAGE_SCHEMA.names, *partition_keys
            )
            return self._table(
                item, "gold", f"{catalog_name(item.table_name)}_gold", valid_df
            )
        locations = GoldLocations.under(self._lake.path(layer_folder(item, "gold")))
        star = StoredStar(self._lake.spark, locations)
        staged_star = star.draft()
        staged_star.write(silver_df)

        def publish() -> None:
            star.adopt(staged_star)
            star.register(self._lake.of_feed(item.table_name).catalog)

        return _PendingWrite(staged_star.read().wide(), publish)

    def _table(
        self,
        item: Row,
        layer: str,
        name: str,
        df: DataFrame,
        partition_by: tuple[str, ...] = (),
    ) -> _PendingWrite:
        table = self._lake.table(layer_folder(item, layer), df.schema, partition_by)
        staged_table = table.draft()
        staged_table.overwrite(df)

        def publish() -> None:
            table.adopt(staged_table)
            self._lake.catalog.register(name, table)

        return _PendingWrite(staged_table.read(), publish)


def _get_feed_columns(records_df: DataFrame) -> list[str]:
    feed = feed_columns(records_df.filter("is_header")).first()
    return feed.columns if feed else []
