import math

import numpy as np
import pytest

from fizzlake.llm.neighbours import VantageIndex
from fizzlake.llm.queries import nearest_embeddings
from fizzlake.llm.vantage_tree import TreeSearch, build_tree
from tests.llm.corpus import read_sample_rows, add_conflicting_columns
from tests.support import assert_rows_equal, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors: dict[int, list[float]], query_ids, k: int) -> list[tuple]:
    def cosine_similarity(left, right):
        return math.sumprod(left, right) / (math.hypot(*left) * math.hypot(*right))

    results = []
    for query_id in query_ids:
        scores = {
            vec_id: cosine_similarity(vectors[query_id], vectors[vec_id])
            for vec_id in vectors
        }
        neighbour_ids = sorted(
            set(vectors) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(neighbour_ids, 1)
        ]
    return results


def test_exact_search_matches_brute_force_across_shards_blocks_and_ties(spark):
    embeddings = np.random.default_rng(1).normal(size=(1500, 4))
    embeddings[::3] = embeddings[0]
    vectors = dict(enumerate(embeddings.tolist()))
    embeddings_df = add_conflicting_columns(
        spark.createDataFrame(vectors.items(), SCHEMA)
    )
    index = VantageIndex.build(embeddings_df, shard_size=600)
    result_df = index.search(embeddings_df.filter("vec_id % 50 = 0"), 5, block_size=12)
    assert index.points.count() == len(vectors)
    assert_rows_equal(result_df, brute_force_knn(vectors, range(0, 1500, 50), 5))


def test_relaxation_reduces_comparisons_within_approximation_bound():
    vectors = np.random.default_rng(2).normal(size=(20_000, 6))
    order, radii = build_tree(vectors)
    exact, relaxed = (
        TreeSearch(
            order, vectors[order], radii, np.arange(200), vectors[:200], 5, relaxation
        ).run()
        for relaxation in (1, 2)
    )
    assert relaxed.comparisons < 0.7 * exact.comparisons < 0.2 * 200 * len(vectors)
    assert np.all(np.sqrt(1 - relaxed.scores) <= 2 * np.sqrt(1 - exact.scores))
    hits = [
        len({*exact_ids} & {*relaxed_ids})
        for exact_ids, relaxed_ids in zip(exact.neighbours, relaxed.neighbours)
    ]
    assert np.mean(hits) / 5 >= 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [3e200, 4e200]), (3, [0.0, 1e-200])]
    rows += [
        (3, [5.0, 5.0]),
        (4, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings_df = spark.createDataFrame(rows, SCHEMA)
    assert_rows_equal(
        VantageIndex.build(embeddings_df).search(embeddings_df, 5),
        [(1, 1, 2, 0.6), (1, 2, 3, 0.0), (2, 1, 3, 0.8)]
        + [(2, 2, 1, 0.6), (3, 1, 2, 0.8), (3, 2, 1, 0.0)],
    )


def test_search_handles_empty_input_and_rejects_relaxation_below_one(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    index = VantageIndex.build(empty_df)
    assert index.search(empty_df, 5).isEmpty()
    with pytest.raises(ValueError):
        index.search(empty_df, 5, relaxation=0.5)


def test_nearest_embeddings_recall(spark, large_dir):
    vectors = dict(read_sample_rows(large_dir, "embeddings", "vec_id", "embedding"))
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    actual_pairs = {
        (row[0], row[2])
        for row in collect_sorted_rows(nearest_embeddings(spark, large_dir))
    }
    assert len(actual_pairs) == len(expected)
    assert np.mean([(row[0], row[2]) in actual_pairs for row in expected]) >= 0.99
