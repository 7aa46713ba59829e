"""Tests that compare the skew-safe operators with plain Python reference results."""

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from fizzlake.operators import joins, numbering
from fizzlake.operators.columns import standardize_columns
from fizzlake.operators.components import find_connected_components
from fizzlake.operators.copies import collapse_copies, find_duplicate_candidates
from fizzlake.operators.quantiles import compute_exact_quantiles
from fizzlake.session import scoped_settings
from tests.rows import create_df
from tests.support import assert_rows_equal, get_physical_plan


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Disable AQE partition coalescing so that small test datasets span multiple tasks."""
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple]:
    """Return (key, value, id) rows with many tied values and one key in over half the rows."""
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["a", "b", "", None]
    return [
        (rng.choice(keys), rng.choice([5, rng.randrange(40)]), n) for n in range(600)
    ]


@pytest.fixture
def skewed(spark, skewed_rows):
    return create_df(spark, skewed_rows, "key string, value long, id long").repartition(
        8, "id"
    )


def nulls_first_key(key: str | None) -> tuple:
    return key is not None, key or ""


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_broadcast_and_salted_lookup_joins_return_same_rows(
    spark, skewed, skewed_rows, how, null_safe, threshold
):
    labels = {"hot": "H", "a": "A", None: "N", "unused": "U"}
    lookup_df = create_df(spark, labels.items(), "key string, label string")
    joinable_labels = {
        key: label for key, label in labels.items() if null_safe or key is not None
    }
    expected = {
        "left": [(*row, joinable_labels.get(row[0])) for row in skewed_rows],
        "inner": [
            (*row, joinable_labels[row[0]])
            for row in skewed_rows
            if row[0] in joinable_labels
        ],
        "semi": [row for row in skewed_rows if row[0] in joinable_labels],
        "anti": [row for row in skewed_rows if row[0] not in joinable_labels],
    }
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = joins.lookup_join(skewed, lookup_df, ["key"], how, null_safe)
        assert ("Broadcast" in get_physical_plan(joined_df)) == (threshold != "-1")
        assert_rows_equal(joined_df, expected[how])


@pytest.mark.parametrize("counted", [False, True])
def test_shuffle_lookup_join_distributes_hot_key_across_partitions(
    spark, no_broadcast, counted
):
    key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id")).alias("key")
    df = spark.range(64_000, numPartitions=32).select(key)
    lookup_df = spark.range(-1, 64_000).select(
        F.col("id").alias("key"), F.lit(1).alias("found")
    )
    is_hot = joins.is_top_key(df.groupBy("key").count(), ["key"]) if counted else None
    joined_df = joins.lookup_join(df, lookup_df, ["key"], is_hot=is_hot)
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).sum("found")
    sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == 64_000 and max(sizes) < 16_000


def test_salted_lookup_join_matches_int_and_long_keys(spark, no_broadcast):
    df = spark.range(80, numPartitions=8).select(F.lit(7).alias("key"))
    lookup_df = create_df(spark, [(7,), (2**40,)], "key long")
    assert joins.lookup_join(df, lookup_df, ["key"], "inner").count() == 80


def test_group_aggregates_treat_null_as_a_key(skewed, skewed_rows):
    expected = [
        (*row, sum(other[0] == row[0] for other in skewed_rows)) for row in skewed_rows
    ]
    assert_rows_equal(
        joins.with_group_aggregates(skewed, ["key"], size=F.count("*")), expected
    )


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_existing_keys_are_excluded(spark, threshold):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        new_keys_df = joins.exclude_existing_keys(
            spark.range(98, 102), spark.range(100), ["id"]
        )
        assert_rows_equal(new_keys_df, [(100,), (101,)])


def test_require_unique_rejects_duplicate_keys(skewed):
    joins.require_unique(skewed, ["id"])
    with pytest.raises(ValueError, match="not unique"):
        joins.require_unique(skewed, ["key"])


def test_deduplication_treats_nulls_as_equal(skewed, skewed_rows):
    counts = Counter(row[:2] for row in skewed_rows)
    assert_rows_equal(collapse_copies(skewed, ["key", "value"]), list(counts))
    counts_df = collapse_copies(skewed, ["key", "value"], copies=F.count("*"))
    assert_rows_equal(counts_df, [(*row, count) for row, count in counts.items()])


def test_hash_based_candidates_include_all_duplicates(
    skewed, skewed_rows, no_broadcast
):
    counts = Counter(row[:2] for row in skewed_rows)
    duplicates = [row for row in skewed_rows if counts[row[:2]] > 1]
    assert_rows_equal(find_duplicate_candidates(skewed, ["key", "value"]), duplicates)


def test_row_numbers_are_contiguous_across_partitions_and_ties(skewed, skewed_rows):
    values = sorted(value for _, value, _ in skewed_rows)
    numbered_df = numbering.add_row_number(skewed, ["value"], "number", start=10)
    assert len(numbered_df.inputFiles()) > 1
    assert_rows_equal(
        numbered_df.select("number", "value"), list(enumerate(values, start=10))
    )


def test_exclusive_prefix_sum_spans_partitions(skewed, skewed_rows):
    sorted_rows = sorted(skewed_rows, key=lambda row: (nulls_first_key(row[0]), row[2]))
    prefix_sums = accumulate((value for _, value, _ in sorted_rows), initial=0)
    totals_df = numbering.add_exclusive_prefix_sum(
        skewed, ["key", "id"], F.col("value"), "before"
    )
    assert_rows_equal(
        totals_df, [(*row, total) for row, total in zip(sorted_rows, prefix_sums)]
    )


def test_group_row_numbers_span_partitions(skewed, skewed_rows):
    expected = []
    for key in {row[0] for row in skewed_rows}:
        group = [row for row in skewed_rows if row[0] == key]
        expected += [
            (*row, row_number, len(group))
            for row_number, row in enumerate(group, start=1)
        ]
    assert_rows_equal(
        numbering.add_group_row_number(skewed, ["key"], ["id"], "number", "size"),
        expected,
    )


def test_ties_share_a_rank(skewed, skewed_rows):
    expected = [
        (*row, 1 + sum(other[1] > row[1] for other in skewed_rows))
        for row in skewed_rows
    ]
    assert_rows_equal(numbering.rank_descending(skewed, "value", "rank"), expected)


def test_top_per_group_limits_rows_before_shuffle(skewed):
    top_df = numbering.top_per_group(skewed, ["key"], ["id"], 3, "place")
    assert "WindowGroupLimit" in get_physical_plan(
        top_df
    ) and "Partial" in get_physical_plan(top_df)
    assert top_df.count() == 15


def test_exact_quantiles(skewed, skewed_rows):
    expected = []
    for key in {row[0] for row in skewed_rows}:
        values = sorted(value for row_key, value, _ in skewed_rows if row_key == key)
        expected.append(
            (key, *(values[math.ceil(q * len(values)) - 1] for q in (0.25, 0.75, 1)))
        )
    assert_rows_equal(
        compute_exact_quantiles(skewed, ["key"], "value", q1=0.25, q3=0.75, top=1),
        expected,
    )


def test_connected_components_handle_long_chain_hub_and_self_loop(spark):
    chain_nodes = random.Random(5).sample(range(40), 40)
    hub_edges = [(199, spoke) for spoke in range(100, 199)]
    edges = [*zip(chain_nodes, chain_nodes[1:]), *hub_edges, (300, 300)]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in range(101, 200)
    ]
    assert_rows_equal(
        find_connected_components(create_df(spark, edges, "a long, b long")), expected
    )


def test_standardize_columns_renames_columns_and_rejects_collisions(spark):
    df = spark.range(1).select("id", "id")
    assert standardize_columns(df.toDF("$ Volume", "DATE")).columns == [
        "volume",
        "sale_date",
    ]
    with pytest.raises(ValueError, match="'A B', 'a-b'"):
        standardize_columns(df.toDF("A B", "a-b"))
