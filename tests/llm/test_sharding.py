import math
import random
import zlib
from collections import Counter
from datetime import date

from fizzlake.llm.queries import metadata_shards
from fizzlake.llm.sharding import KdTree
from tests.llm.corpus import (
    get_validated_sequence_lengths,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def sum_bytes_by_shard(assignments: list[tuple[int, int, int]]) -> Counter:
    """Sum sizes per shard from (shard, slot, size) tuples, asserting that slots are contiguous."""
    get_validated_sequence_lengths(
        ((shard, slot, 1) for shard, slot, _ in assignments), len(assignments)
    )
    totals = Counter()
    for shard, _, size in assignments:
        totals[shard] += size
    return totals


def test_splits_grid_at_weighted_median_of_widest_dimension(spark):
    cells = [(4 * x + y, 3 if x == 0 else 1, x, y) for x in range(4) for y in range(4)]
    df = spark.createDataFrame(cells, "doc_id long, size long, x int, y int")
    tree = KdTree.fit(df, ["x", "y"], target_bytes=6)
    expected = [(x, y, 2 * (x > 0) + (y > 1)) for _, _, x, y in cells]
    assert_rows_equal(tree.assign(df).select("x", "y", "shard"), expected)


def test_balances_arbitrary_shard_count_with_skewed_keys(spark, tmp_path):
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["a", "b", None]
    rows = [
        (doc_id, rng.randint(1, 100), rng.choice(sources)) for doc_id in range(3000)
    ]
    df = spark.createDataFrame(rows, "doc_id long, size long, source string")
    KdTree.fit(df, ["source"], shards=5).write(df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(stored_df.select(df.columns), rows)
    totals = sum_bytes_by_shard(
        collect_sorted_rows(stored_df.select("shard", "slot", "size"))
    )
    assert all(abs(totals[shard] - totals.total() / 5) <= 100 for shard in range(5))


def test_assigns_every_edge_case_row_to_a_shard(spark):
    rows = [(1, 5, 1.0, date(2020, 1, 1))] * 3 + [
        (None, None, None, None),
        (2, -1, math.nan, None),
    ]
    rows += [
        (3, 10**12, math.inf, date(1999, 1, 1)),
        (4, 0, -1.7e308, None),
        (5, 1, 1.7e308, None),
    ]
    schema = "doc_id long, size long, weight double, day date"
    df = add_conflicting_columns(spark.createDataFrame(rows, schema))
    assignments = KdTree.fit(df, ["weight", "day"], shards=3).assign(df).collect()
    assert Counter(row.doc_id for row in assignments) == Counter(row[0] for row in rows)
    assert set(
        sum_bytes_by_shard([(row.shard, row.slot, 1) for row in assignments])
    ) <= {0, 1, 2}


def test_empty_input_returns_empty_result(spark):
    df = spark.createDataFrame([], "doc_id long, size long, source string")
    assert KdTree.fit(df, ["source"], shards=8).assign(df).isEmpty()


def test_partitions_documents_into_eight_balanced_shards(spark, large_dir):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_sample_rows(large_dir, "documents", "doc_id", "text")
    }
    actual = metadata_shards(spark, large_dir).toArrow()
    assert_rows_equal(
        actual.select(["doc_id", "size", "text_crc32", "law", "grown_shard"]),
        [
            (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
            for doc_id, text in texts.items()
        ],
    )
    totals = sum_bytes_by_shard(
        collect_sorted_rows(actual.select(["shard", "slot", "size"]))
    )
    assert all(
        math.isclose(totals[shard], totals.total() / 8, rel_tol=0.02)
        for shard in range(8)
    )
