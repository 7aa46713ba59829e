"""Nearest-neighbour search by cosine similarity, using one vantage-point tree per shard.

Shards and query blocks are hash-partitioned by id, so similar vectors do not cause skew. Each task
searches one shard for one query block and emits only the top k matches per query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fizzlake.llm.arrays import flat_values
from fizzlake.llm.columns import explode_buckets, hash_bucket
from fizzlake.llm.vantage_tree import TreeSearch, build_tree
from fizzlake.operators.numbering import top_per_group
from fizzlake.sources.storage import materialize

_MATCHES = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VantageIndex:
    """Vector index that stores each valid vector with its shard and position in the shard's tree."""

    points: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        shard_size: int = 8192,
    ) -> "VantageIndex":
        """Build an index with approximately ``shard_size`` vectors per shard.

        A row is dropped if its id is null, or its vector is null, empty, all zeros or contains a
        null or non-finite component. Rows are deduplicated by id, keeping the vector that sorts
        first. Other columns are ignored. Empty input produces an index that returns no matches.
        """
        num_shards = max(1, math.ceil(vectors.count() / shard_size))
        points = _filter_valid_vectors(vectors, id_column, vector_column)
        points = points.withColumn("shard", hash_bucket(num_shards, "id"))
        schema = StructType(
            [*points.schema, *StructType.fromDDL("place long, radius double")]
        )
        trees_df = points.groupBy("dimensions", "shard").applyInArrow(
            _build_tree_table, schema
        )
        return cls(materialize(trees_df), num_shards)

    def search(
        self,
        queries: DataFrame,
        k: int,
        relaxation: float = 1.0,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        block_size: int = 8192,
    ) -> DataFrame:
        """Find the ``k`` nearest neighbours of each query.

        Returns the columns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        A branch is pruned when the triangle inequality shows that none of its points is closer than
        the current k-th neighbour by a factor of ``relaxation``. At 1 the search is exact; above 1,
        each neighbour is at most ``relaxation`` times as far as the true neighbour of that rank.

        Scores are double-precision cosine similarities, with ties broken by the smaller id. A query
        never matches its own id or a vector of a different dimension, and returns fewer than ``k``
        rows if there are too few candidates. Queries are filtered and deduplicated as in ``build``.
        """
        if k < 1 or relaxation < 1:
            raise ValueError("k and relaxation must be at least 1")

        def search_shard(points: pa.Table, block: pa.Table) -> pa.Table:
            if not points.num_rows or not block.num_rows:
                return _MATCHES.empty_table()
            tree = points.sort_by("place")
            query_ids = block["id"].to_numpy()
            ids = tree["id"].to_numpy()
            radii = tree["radius"].to_numpy()
            search = TreeSearch(
                ids,
                _to_matrix(tree),
                radii,
                query_ids,
                _to_matrix(block),
                k,
                relaxation,
            )
            mask = np.isfinite(search.run().scores)
            repeated_ids = np.repeat(query_ids, mask.sum(axis=1))
            return pa.table(
                [repeated_ids, search.neighbours[mask], search.scores[mask]], _MATCHES
            )

        num_blocks = max(1, math.ceil(queries.count() / block_size))
        query_df = _filter_valid_vectors(queries, id_column, vector_column)
        query_df = query_df.withColumn("block", hash_bucket(num_blocks, "id"))
        group_keys = ("dimensions", "shard", "block")
        matches_df = (
            self.points.withColumn("block", explode_buckets(num_blocks))
            .groupBy(*group_keys)
            .cogroup(
                query_df.withColumn("shard", explode_buckets(self.shards)).groupBy(
                    *group_keys
                )
            )
            .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        )
        top_k_df = top_per_group(
            matches_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return top_k_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors.select(F.col(id_column).cast("long"), vector_column).toDF(
        "id", "vector"
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("vector", lambda component: component != 0)
    valid_df = df.filter(F.col("id").isNotNull() & is_finite & is_nonzero)
    deduplicated_df = valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
    return deduplicated_df.withColumn("dimensions", F.size("vector"))


def _build_tree_table(points: pa.Table) -> pa.Table:
    sorted_points = points.sort_by("id")
    order, radii = build_tree(_to_matrix(sorted_points))
    tree = sorted_points.take(order).append_column(
        "place", pa.array(np.arange(len(order)))
    )
    return tree.append_column("radius", pa.array(radii))


def _to_matrix(points: pa.Table) -> np.ndarray:
    return flat_values(points["vector"]).reshape(points.num_rows, -1)
