import random
from fractions import Fraction
from itertools import combinations, product
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fizzlake.llm import shingles
from fizzlake.llm.jaccard_join import JaccardJoin
from fizzlake.llm.queries import near_duplicate_components
from fizzlake.llm.set_relations import (
    Entry,
    Member,
    Threshold,
    derive_overlaps,
    probe_list,
)
from tests.llm.corpus import (
    Document,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal

TOKEN_SETS = st.sets(st.integers(0, 12))
ENTRIES = st.lists(
    st.builds(Entry, st.integers(8, 20), st.integers(0, 5), st.integers(0, 6))
)


def brute_force_jaccard_join(
    documents: list[Document],
    width: int = 5,
    similarity: float = 0.75,
    count_links: bool = False,
) -> list[tuple]:
    shingle_sets = []
    for _, text in documents:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    components = [{row} for row in range(len(shingle_sets))]
    link_counts = [0] * len(shingle_sets)
    threshold = Fraction(str(similarity))
    for left, right in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= threshold * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            for row in (merged := components[left] | components[right]):
                components[row] = merged
    doc_ids = [doc_id for doc_id, _ in documents]
    component_ids = (
        min({doc_ids[row] for row in component} - {None}, default=None)
        for component in components
    )
    optional_columns = [link_counts] if count_links else []
    return list(zip(doc_ids, map(len, shingle_sets), component_ids, *optional_columns))


def generate_near_duplicates(seed: int) -> list[Document]:
    """Generate documents by randomly editing earlier ones, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    passage = generate_text("passage", 40).split()
    texts = [
        generate_text(n, rng.randint(1, 70)).split() + passage * (n % 2)
        for n in range(25)
    ]
    for _ in range(375):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 3)] = [rng.choice("xyz")]
        texts.append(words)
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize("join", [JaccardJoin(), JaccardJoin(2, 0.9, tile_size=3)])
def test_components_match_brute_force(spark, join):
    documents = generate_near_duplicates(join.width) + make_edge_case_documents()
    result_df = join.components(create_documents_df(spark, documents))
    assert_rows_equal(
        result_df, brute_force_jaccard_join(documents, join.width, join.similarity)
    )


def test_link_counts_match_brute_force(spark):
    documents = generate_near_duplicates(3) + make_edge_case_documents()
    result_df = JaccardJoin(tile_size=4).components(
        create_documents_df(spark, documents), count_links=True
    )
    assert_rows_equal(result_df, brute_force_jaccard_join(documents, count_links=True))


def test_salted_shingles_and_small_tiles_preserve_components(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(shingles, "HOT_SETS", 8)
    documents = generate_near_duplicates(7)
    result_df = JaccardJoin(tile_size=4).components(
        create_documents_df(spark, documents)
    )
    assert_rows_equal(result_df, brute_force_jaccard_join(documents))


def test_large_cluster_with_dissimilar_initial_leader_avoids_pairwise_comparison(spark):
    page = generate_text("page", 200)
    documents = [(n, f"{page} {generate_text(n, 20)}") for n in range(300)] + [
        (300, page[: 7 * 160])
    ]
    verify_patch = patch.object(
        JaccardJoin, "_verify", autospec=True, side_effect=JaccardJoin._verify
    )
    with verify_patch as spy, patch("fizzlake.sources.storage.temporary_stages"):
        result_df = JaccardJoin().components(create_documents_df(spark, documents))
    assert_rows_equal(result_df, brute_force_jaccard_join(documents))
    _, candidates_df, _ = spy.call_args.args
    assert candidates_df.count() <= 1


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    texts = ["a b c d e f g h", "A B\tC d e f g", "k l m n o p q", "k l m n o p"]
    texts += ["two words", "TWO\nwords", "two words more", "É", "é", "", ""]
    result_df = JaccardJoin().components(create_documents_df(spark, enumerate(texts)))
    shingle_counts = [4, 3, 3, 2, 1, 1, 1, 1, 1, 0, 0]
    component_ids = [0, 0, 2, 3, 4, 4, 6, 7, 8, 9, 10]
    assert_rows_equal(result_df, list(zip(range(11), shingle_counts, component_ids)))


def test_drop_duplicates_keeps_one_row_per_component(spark):
    documents_df = create_documents_df(
        spark,
        make_edge_case_documents() + [(None, generate_text("twice", 60) + " more")],
    )
    deduplicated_df = JaccardJoin().drop_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [row for row in {*make_edge_case_documents()} if row[0] != 6],
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input_returns_empty_result(spark, count_links):
    assert (
        JaccardJoin()
        .components(create_documents_df(spark, []), count_links=count_links)
        .isEmpty()
    )


def test_sample_document_components_match_brute_force(spark, sample_dir):
    documents = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        near_duplicate_components(spark, sample_dir),
        brute_force_jaccard_join(documents),
    )


@given(ENTRIES, ENTRIES)
def test_probe_list_with_skipping_matches_full_scan(probes, indexed):
    threshold = Threshold.of(0.75)
    expected = set()
    for probe, entry in product(probes, indexed):
        max_overlap = min(probe.size - probe.position, entry.size - entry.position)
        if (
            entry.size <= probe.size
            and threshold.surplus(max_overlap, probe.size + entry.size) >= 0
        ):
            expected.add(tuple(sorted((probe.family, entry.family))))
    assert {*probe_list(probes, indexed, threshold)} == {
        (a, b) for a, b in expected if a != b
    }


@given(
    TOKEN_SETS,
    st.lists(TOKEN_SETS, min_size=1),
    TOKEN_SETS,
    st.lists(TOKEN_SETS, min_size=1),
)
def test_derived_overlaps_match_intersection_sizes(
    left_leader, left_sets, right_leader, right_sets
):
    def build_members(leader, token_sets):
        return [
            Member(len(tokens), list(tokens - leader), list(leader - tokens))
            for tokens in token_sets
        ]

    overlaps = derive_overlaps(
        left_leader,
        build_members(left_leader, left_sets),
        right_leader,
        build_members(right_leader, right_sets),
    )
    assert overlaps.tolist() == [
        [len(left & right) for right in right_sets] for left in left_sets
    ]
