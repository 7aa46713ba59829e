"""An exact Jaccard self-join on word shingles, using set-relation skipping.

1. Count shingles and prune sets that have too few shared shingles to match any other set.
2. Group sets that are similar to a common leader into a family, stored as deltas from the leader.
   A large group of near-duplicates collapses into a few families without enumerating its pairs.
3. Index the prefixes of all members by family. Probe the posting lists block by block, with
   positional filtering, to generate candidate pairs of families.
4. Compare only the leaders in full, and derive the members' overlaps from the leaders' overlap.

Every match is found, either within a family or between two; there is no capping or sampling.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fizzlake.llm.columns import (
    restore_columns,
    ceil_div,
    explode_buckets,
    select_id_and_text,
    let,
    stash_columns,
    hash_bucket,
)
from fizzlake.llm.set_relations import (
    Entry,
    Member,
    Threshold,
    derive_overlaps,
    probe_list,
)
from fizzlake.llm.shingles import (
    SET_KEY,
    frequency_class,
    shared_tokens,
    compute_shingle_stats,
)
from fizzlake.operators.components import find_connected_components
from fizzlake.operators.joins import lookup_join, with_group_aggregates
from fizzlake.operators.numbering import first_per_group
from fizzlake.session import scoped_settings
from fizzlake.sources.storage import materialize, materialize_result

# Unmatched sets per anchor above which a group is dense, and the reduction required per new leader.
DENSE_GROUP_SIZE = 50
MIN_DENSE_GROUP_REDUCTION = 0.05

# The shingle shuffle is by far the largest, and is not needed once its result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_PAIRS = "left long, right long"


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``width``-word shingle sets meet a Jaccard ``similarity`` threshold.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words
    has one shingle; a null text or one without words has none and matches nothing. Posting lists
    and families with more than ``tile_size`` entries are split into tiles for separate tasks. Each
    task counts about ``bucket_shingles`` shingles, using roughly 60 bytes of memory per shingle.
    """

    width: int = 5
    similarity: float = 0.75
    tile_size: int = 512
    bucket_shingles: int = 3_000_000

    def components(
        self,
        documents: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        count_links: bool = False,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

        ``component_id`` is the smallest id in the row's connected component. Matching uses only the
        text, so duplicate rows give duplicate results, and a row with a null id matches normally
        but supplies no component id. Other columns are ignored; empty input gives an empty result.

        ``count_links`` adds ``n_links``, the exact number of other rows that each row matches.
        Pairs are not materialized and exact duplicates add no cost, but the work, which is
        distributed across tiles, is quadratic in the number of distinct texts in a group.
        """
        texts = select_id_and_text(documents, id_column, text_column)
        stats = compute_shingle_stats(texts, self.width)
        describe_sets = partial(self._describe_sets, texts, stats, count_links)
        sets = materialize_result(texts.sparkSession, describe_sets)
        component = F.when(F.col("size") == 0, F.col("doc_id")).otherwise(
            F.col("component_id")
        )
        count_cols = ["n_links"] if count_links else []
        return lookup_join(stats, sets, SET_KEY).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            component.alias("component_id"),
            *count_cols,
        )

    def drop_duplicates(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Keep exactly one row per component, the one with the smallest id, with all its columns.

        A row with a null id is kept only if all ids in its component are null.
        """
        row_id = F.struct(
            F.col(id_column).isNull().alias("anonymous"),
            F.col(id_column).alias("id"),
            F.xxhash64(text_column).alias("text_hash"),
        )
        df = stash_columns(documents, doc_id=row_id, text=F.col(text_column))
        representatives = self.components(df).filter(
            F.col("doc_id") == F.col("component_id")
        )
        # Use a single flat key so that the window and the join share one shuffle of the texts.
        join_key = F.to_json("doc_id").alias("key")
        unique_df = first_per_group(
            df.select("*", join_key).drop("doc_id", "text"), ["key"], ["key"]
        )
        deduped_df = unique_df.join(
            representatives.select(join_key).distinct(), "key", "semi"
        )
        return restore_columns(deduped_df, documents)

    @property
    def _threshold(self) -> Threshold:
        return Threshold.of(self.similarity)

    def _describe_sets(
        self, texts: DataFrame, stats: DataFrame, count_links: bool
    ) -> DataFrame:
        """Compute ``component_id``, and optionally ``n_links``, for each distinct set."""
        token_sets = shared_tokens(texts, stats, self.width, self.bucket_shingles)
        with scoped_settings(texts.sparkSession, _SHUFFLE_CLEANUP_CONF):
            eligible_sets = self._linkable(token_sets)
        members = self._form_families(eligible_sets)
        candidates = self._candidates(members)
        labeled_sets = self._name_sets(
            self._verify(candidates, members), members, stats
        )
        if not count_links:
            return labeled_sets
        return labeled_sets.join(self._count_links(candidates, members, stats), SET_KEY)

    def _name_sets(
        self, edges: DataFrame, members: DataFrame, stats: DataFrame
    ) -> DataFrame:
        """Label each distinct set with the smallest id in its family's connected component."""
        roots = find_connected_components(edges).withColumnRenamed("node", "family")
        member_roots = lookup_join(
            members.select(*SET_KEY, "family"), roots, ["family"]
        )
        min_ids = stats.groupBy(*SET_KEY).agg(F.min("doc_id").alias("first_id"))
        sets = materialize(
            min_ids.join(member_roots, SET_KEY, "left").withColumn(
                "root", F.coalesce("root", "family")
            )
        )
        is_isolated = F.col("root").isNull()
        connected = with_group_aggregates(
            sets.filter(~is_isolated), ["root"], component_id=F.min("first_id")
        )
        isolated = sets.filter(is_isolated).select(*SET_KEY, "first_id")
        return connected.select(*SET_KEY, "component_id").union(isolated)

    def _linkable(self, sets: DataFrame) -> DataFrame:
        """Materialize the sets with enough shared tokens, adding ``prefix`` and ``anchor``.

        The anchor is the first token of the prefix's last frequency class. Near-duplicates usually
        share an anchor, because their edits are rarer and any boilerplate is more frequent.
        """
        threshold = self._threshold
        slack = F.size("tokens") - ceil_div(
            threshold.part * F.col("size"), threshold.whole
        )
        sorted_sets = sets.filter(slack >= 0).withColumn(
            "tokens", F.sort_array("tokens")
        )
        prefixed = sorted_sets.withColumn(
            "prefix", F.slice("tokens", 1, (slack + 1).cast("int"))
        )
        anchor = let(
            frequency_class(F.element_at("prefix", -1)),
            lambda last: F.filter(
                "prefix", lambda token: frequency_class(token) == last
            )[0],
        )
        return materialize(
            prefixed.withColumns(
                {
                    "node": F.monotonically_increasing_id(),
                    "unshared": F.col("size") - F.size("tokens"),
                    "anchor": anchor,
                }
            )
        )

    def _form_families(self, sets: DataFrame) -> DataFrame:
        """Group sets into families, using the least-edited set per anchor as the initial leader.

        The leader may not match a large group of sets, which would then be compared pairwise. Dense
        groups of unmatched sets therefore get a new leader for as long as that shrinks them enough.
        """
        rank = (
            F.col("unshared") + F.array_position("prefix", F.col("anchor"))
        ) / F.col("size")
        assigned, n_dense = [], math.inf
        while True:
            members = materialize(self._offer_leaders(sets, rank))
            unmatched = members.filter("is_stray")
            counts = (
                unmatched.groupBy("anchor")
                .count()
                .filter(F.col("count") > DENSE_GROUP_SIZE)
            )
            prev_n_dense = n_dense
            n_dense = counts.agg(F.sum("count")).first()[0]
            if not n_dense or n_dense > (1 - MIN_DENSE_GROUP_REDUCTION) * prev_n_dense:
                return reduce(DataFrame.union, assigned, members)
            assigned.append(members.filter(~F.col("is_stray")))
            sets, rank = unmatched, F.col("fingerprint")

    def _offer_leaders(self, sets: DataFrame, rank: Column) -> DataFrame:
        """Assign each set to its anchor's lowest-``rank`` set if they match, or else to itself."""
        leader = F.min_by(F.struct("node", "size", "tokens"), F.struct(rank, "node"))
        leaders = sets.groupBy("anchor").agg(leader.alias("leader"))
        joined = lookup_join(sets, leaders, ["anchor"], "inner")
        joined = joined.withColumn("added", F.array_except("tokens", "leader.tokens"))
        overlap = (F.size("tokens") - F.size("added")).cast("long")
        is_match = (
            self._threshold.surplus(overlap, F.col("size") + F.col("leader.size")) >= 0
        )
        is_non_leader = F.col("node") != F.col("leader.node")
        is_follower = is_non_leader & is_match
        empty_array = F.array().cast("array<long>")
        removed = F.array_except("leader.tokens", "tokens")
        return joined.select(
            *SET_KEY,
            "node",
            "anchor",
            "unshared",
            "prefix",
            (is_non_leader & ~is_match).alias("is_stray"),
            F.when(is_follower, F.col("leader.node"))
            .otherwise(F.col("node"))
            .alias("family"),
            F.when(~is_follower, F.col("tokens")).alias("tokens"),
            F.when(is_follower, F.col("added")).otherwise(empty_array).alias("added"),
            F.when(is_follower, removed).otherwise(empty_array).alias("removed"),
        )

    def _candidates(self, members: DataFrame) -> DataFrame:
        """Return the family pairs that pass the length, prefix and position filters."""
        threshold = self._threshold

        def probe_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _distinct_pairs(batch, threshold)

        tiles = self._tiles(self._index_entries(members))
        return tiles.mapInArrow(probe_tiles, _PAIRS).distinct()

    def _index_entries(self, members: DataFrame) -> DataFrame:
        """Build probe entries, ``indexed`` if enough tokens remain to match a set of equal size."""
        size = F.col("size")
        exploded = members.select("*", F.posexplode("prefix").alias("place", "token"))
        min_position = F.min(F.col("unshared") + F.col("place")).alias("position")
        entries = exploded.groupBy("token", "family", "size").agg(min_position)
        is_indexed = self._threshold.surplus(size - F.col("position"), 2 * size) >= 0
        return materialize(entries).withColumn("indexed", is_indexed)

    def _tiles(self, entries: DataFrame) -> DataFrame:
        """Tile the posting lists that span multiple families, covering each probe-entry pair once."""
        list_stats = entries.groupBy("token").agg(
            ceil_div(F.count("*"), self.tile_size).alias("rows"),
            ceil_div(F.count_if("indexed"), self.tile_size).alias("columns"),
            (F.min("family") < F.max("family")).alias("mixed"),
        )
        multi_family_lists = materialize(
            list_stats.filter(F.col("mixed") & (F.col("columns") > 0))
        )
        postings = lookup_join(entries, multi_family_lists, ["token"], "inner")
        entry = F.struct(*Entry._fields)
        n_rows = F.col("rows")
        n_cols = F.col("columns")

        def build_tile_cols(
            role: str, row: Column, column: Column
        ) -> list[Column | str]:
            return [
                "token",
                row.alias("row"),
                column.alias("column"),
                entry.alias(role),
            ]

        probes = postings.select(
            build_tile_cols(
                "probe", hash_bucket(n_rows, entry), explode_buckets(n_cols)
            )
        )
        indexed = postings.filter("indexed").select(
            build_tile_cols(
                "entry", explode_buckets(n_rows), hash_bucket(n_cols, entry)
            )
        )
        combined = probes.unionByName(indexed, allowMissingColumns=True)
        tiles = combined.groupBy("token", "row", "column").agg(
            F.collect_list("probe").alias("probes"),
            F.collect_list("entry").alias("entries"),
        )
        return tiles.select("probes", "entries")

    def _verify(self, candidates: DataFrame, members: DataFrame) -> DataFrame:
        """Return the candidate pairs in which the leaders, or any other two members, match."""
        leaders = F.when(~F.col("linked"), F.struct("one", "other")).alias("undecided")
        compared = self._compare_leaders(candidates, members)
        pairs = materialize(compared.select("left", "right", leaders))
        is_match = F.col("undecided").isNull()
        pending = pairs.filter(~is_match).select("left", "right", "undecided.*")
        return (
            pairs.filter(is_match)
            .select("left", "right")
            .union(self._derive(pending, members))
        )

    def _compare_leaders(self, candidates: DataFrame, members: DataFrame) -> DataFrame:
        """Prune candidates that cannot match, attach leaders, and set ``linked`` if those match."""
        threshold = self._threshold
        # A member's overlap can exceed its leader's by at most the number of tokens it adds.
        best_case = threshold.surplus(F.size("added").cast("long"), F.col("size"))
        family_stats = members.groupBy("family").agg(
            F.max(best_case).alias("best_case"),
            ceil_div(F.count("*"), self.tile_size).alias("blocks"),
        )
        leaders = members.filter(F.col("tokens").isNotNull()).join(
            family_stats, "family"
        )
        leaders = leaders.select(
            "family", F.struct("size", "tokens", "best_case", "blocks")
        )
        compared = (
            candidates.join(leaders.toDF("left", "one"), "left")
            .join(leaders.toDF("right", "other"), "right")
            .withColumn(
                "overlap", F.size(F.array_intersect("one.tokens", "other.tokens"))
            )
        )
        overlap = F.col("overlap").cast("long")
        is_match = (
            threshold.surplus(overlap, F.col("one.size") + F.col("other.size")) >= 0
        )
        upper_bound = (
            threshold.surplus(overlap, 0)
            + F.col("one.best_case")
            + F.col("other.best_case")
        )
        return compared.filter(upper_bound >= 0).withColumn("linked", is_match)

    def _derive(self, pairs: DataFrame, members: DataFrame) -> DataFrame:
        """Return the family pairs that have matching members although their leaders don't match."""
        threshold = self._threshold

        def match_members(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tiles = batch.drop_columns(["left", "right"]).to_struct_array()
                has_match = [_links(threshold, **tile.as_py()).any() for tile in tiles]
                yield batch.select(["left", "right"]).filter(has_match)

        return self._member_tiles(pairs, members).mapInArrow(match_members, _PAIRS)

    def _count_links(
        self, candidates: DataFrame, members: DataFrame, stats: DataFrame
    ) -> DataFrame:
        """Compute ``n_links`` per distinct set: its duplicates plus all rows with a similar set."""
        threshold = self._threshold

        def count_in_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                match_counts: Counter[tuple[int, int]] = Counter()
                for tile in batch.drop_columns(["left", "right"]).to_struct_array():
                    match_counts.update(
                        _count_linked_duplicates(threshold, **tile.as_py())
                    )
                if match_counts:
                    columns = map(list, (*zip(*match_counts), match_counts.values()))
                    yield pa.record_batch(list(columns), [*SET_KEY, "n_links"])

        row_counts = materialize(
            stats.groupBy(*SET_KEY).agg(F.count("*").alias("copies"))
        )
        non_singletons = (
            members.filter(F.col("node") != F.col("family")).select("family").distinct()
        )
        directed_pairs = candidates.union(candidates.select("right", "left"))
        directed_pairs = directed_pairs.union(non_singletons.select("family", "family"))
        pairs = materialize(self._compare_leaders(directed_pairs, members))
        tiles = self._member_tiles(
            pairs, members.join(row_counts, SET_KEY), "fingerprint", "copies"
        )
        similar = tiles.mapInArrow(
            count_in_tiles, "fingerprint long, size long, n_links long"
        )
        exact = row_counts.select(
            *SET_KEY, F.when(F.col("size") > 0, F.col("copies") - 1).otherwise(0)
        )
        return (
            similar.union(exact)
            .groupBy(*SET_KEY)
            .agg(F.sum("n_links").alias("n_links"))
        )

    def _member_tiles(
        self, pairs: DataFrame, members: DataFrame, *extra_fields: str
    ) -> DataFrame:
        """Build the cross product of member blocks for each family pair."""
        families = pairs.select("left", "one.blocks").union(
            pairs.select("right", "other.blocks")
        )
        joined = lookup_join(
            members, families.toDF("family", "blocks").distinct(), ["family"], "inner"
        )
        blocks = joined.groupBy(
            "family", hash_bucket(F.col("blocks"), *SET_KEY).alias("block")
        ).agg(F.collect_list(F.struct(*Member._fields, *extra_fields)))
        return (
            pairs.withColumn("row", explode_buckets(F.col("one.blocks")))
            .join(blocks.toDF("left", "row", "members"), ["left", "row"])
            .withColumn("column", explode_buckets(F.col("other.blocks")))
            .join(blocks.toDF("right", "column", "others"), ["right", "column"])
            .select("left", "right", "one.tokens", "members", "other.tokens", "others")
            .toDF("left", "right", "leader", "members", "other_leader", "others")
        )


def _distinct_pairs(
    tiles: pa.RecordBatch, threshold: Threshold, batch_size: int = 200_000
) -> Iterator[pa.RecordBatch]:
    """Probe tiles and deduplicate pairs per batch, removing most duplicates before the shuffle."""
    pairs: set[tuple[int, int]] = set()
    for tile_number, tile in enumerate(zip(*tiles.columns), start=1):
        probes, indexed = (
            [Entry(**entry) for entry in entries.as_py()] for entries in tile
        )
        pairs.update(probe_list(probes, indexed, threshold))
        if pairs and (len(pairs) >= batch_size or tile_number == len(tiles)):
            yield pa.record_batch(list(map(list, zip(*pairs))), ["left", "right"])
            pairs = set()


def _links(
    threshold: Threshold,
    members: list[dict],
    others: list[dict],
    leader: list[int],
    other_leader: list[int],
) -> np.ndarray:
    """Return a boolean match matrix of a tile's ``members`` against its ``others``."""
    left, right = (
        [Member._make(map(member.get, Member._fields)) for member in side]
        for side in (members, others)
    )
    overlaps = derive_overlaps(set(leader), left, set(other_leader), right)
    sizes = np.add.outer(
        [member.size for member in left], [member.size for member in right]
    )
    return threshold.surplus(overlaps, sizes) >= 0


def _count_linked_duplicates(
    threshold: Threshold, members: list[dict], others: list[dict], **leaders: list[int]
) -> dict[tuple[int, int], int]:
    """For each member set in a tile, sum the row counts of its matching sets, excluding itself."""
    get_key = itemgetter(*SET_KEY)
    row_by_key = {get_key(member): row for row, member in enumerate(members)}
    matches = _links(threshold, members, others, **leaders)
    for column, key in enumerate(map(get_key, others)):
        if key in row_by_key:
            matches[row_by_key[key], column] = False
    return dict(
        zip(row_by_key, (matches @ [other["copies"] for other in others]).tolist())
    )
