import math
import random

import pytest

from fizzlake.llm.queries import packed_sequences, sequence_plan
from fizzlake.llm.residual_packing import ResidualPacker
from tests.llm.corpus import (
    PIECE_COLUMNS,
    checksum_pieces,
    create_documents_df,
    get_validated_sequence_lengths,
    make_edge_case_documents,
    compute_expected_pieces,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows

PLACEMENT_COLUMNS = ["sequence_id", "offset", "length"]


def create_items_df(spark, lengths):
    return add_conflicting_columns(
        spark.createDataFrame([(n,) for n in lengths], "length int")
    )


def test_merges_residuals_across_groups_into_one_sequence(spark):
    packed_df = ResidualPacker(100, group_size=8, fan_in=4).pack(
        create_items_df(spark, [1] * 100)
    )
    assert get_validated_sequence_lengths(
        collect_sorted_rows(packed_df.select(PLACEMENT_COLUMNS)), 100
    ) == [100]


def test_deep_merge_tree_packs_within_one_percent_of_optimal(spark, no_broadcast):
    rng = random.Random(1)
    lengths = [min(200, math.ceil(rng.expovariate(1 / 50))) for _ in range(3000)]
    packed_df = ResidualPacker(200, group_size=200, fan_in=4).pack(
        create_items_df(spark, lengths)
    )
    sequence_lengths = get_validated_sequence_lengths(
        collect_sorted_rows(packed_df.select(PLACEMENT_COLUMNS)), 200
    )
    assert (
        sum(sequence_lengths) == sum(lengths)
        and len(sequence_lengths) <= 1.01 * sum(lengths) / 200
    )


def test_null_and_zero_lengths_use_no_capacity_and_oversized_items_raise(spark):
    packed_df = ResidualPacker(5).pack(create_items_df(spark, [None, 0, 5]))
    assert_rows_equal(
        packed_df.select(PLACEMENT_COLUMNS), [(0, 0, 5), (0, 5, 0), (0, 5, None)]
    )
    with pytest.raises(Exception, match="capacity of 5"):
        ResidualPacker(5).pack(create_items_df(spark, [6]))


@pytest.mark.parametrize(
    "documents", [make_edge_case_documents(), []], ids=["odd", "empty"]
)
def test_assigns_every_piece_to_a_sequence(spark, library_ids, documents):
    plan = sequence_plan(create_documents_df(spark, documents)).toArrow()
    expected = checksum_pieces(compute_expected_pieces(documents, library_ids, 2048, 0))
    assert_rows_equal(plan.select([*PIECE_COLUMNS, "ids_crc32"]), expected)
    get_validated_sequence_lengths(
        collect_sorted_rows(plan.select(PLACEMENT_COLUMNS)), 2048
    )


def test_sample_documents_pack_within_two_percent_of_optimal(
    spark, sample_dir, library_ids
):
    documents = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    plan = packed_sequences(spark, sample_dir).toArrow()
    expected = checksum_pieces(compute_expected_pieces(documents, library_ids, 2048, 0))
    assert_rows_equal(plan.select([*PIECE_COLUMNS, "ids_crc32"]), expected)
    sequence_lengths = get_validated_sequence_lengths(
        collect_sorted_rows(plan.select(PLACEMENT_COLUMNS)), 2048
    )
    assert len(sequence_lengths) <= 1.02 * sum(sequence_lengths) / 2048
