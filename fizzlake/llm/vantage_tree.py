"""A vantage-point tree over one shard's vectors (Yianilos, SODA 1993).

Cosine distance is not a metric, so the tree uses the chord distance between unit vectors, which
ranks neighbours identically and satisfies the triangle inequality. The tree is stored implicitly:
a node is an index range holding its vantage point, then the nearer half of its other points, then
the farther half.
"""

import numpy as np

LEAF_SIZE = 128
# Matrix product rounding error is far below these tolerances, so it never prunes a true neighbour.
_COSINE_MARGIN = 1e-9
_CHORD_MARGIN = 1e-6
_COMPONENTS_PER_BATCH = 1 << 21


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices in tree order, and the split radius at each vantage point's index."""
    scaled, norms = _scale_vectors(vectors)
    unit_vectors = scaled / norms[:, None]
    order = np.arange(len(unit_vectors))
    radii = np.zeros(len(unit_vectors))
    stack = [(0, len(unit_vectors))]
    while stack:
        start, stop = stack.pop()
        if stop - start <= LEAF_SIZE:
            continue
        # Use the point farthest from the parent's vantage point, as boundary points split well.
        order[[start, stop - 1]] = order[[stop - 1, start]]
        descendants = order[start + 1 : stop]
        distances = _chord_distance(
            unit_vectors[descendants] @ unit_vectors[order[start]]
        )
        by_distance = np.argsort(distances, kind="stable")
        inner, outer = _child_ranges(start, stop)
        radii[start] = distances[by_distance[outer[0] - inner[0]]]
        order[start + 1 : stop] = descendants[by_distance]
        stack += [inner, outer]
    return order, radii


class TreeSearch:
    """Batched nearest-neighbour search over a tree, tracking the top ``k`` results per query."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        radii: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._ids = ids
        self._radii = radii
        self._query_ids = query_ids
        self._vectors, self._norms = _scale_vectors(vectors)
        self._queries, self._query_norms = _scale_vectors(queries)
        self._relaxation = relaxation
        self.scores = np.full((len(queries), k), -np.inf)
        self.neighbours = np.zeros((len(queries), k), np.int64)
        self.comparisons = 0

    def run(self) -> "TreeSearch":
        self._visit((0, len(self._ids)), np.arange(len(self._queries)))
        return self

    def _visit(self, node: tuple[int, int], active: np.ndarray) -> None:
        """Search each query's own subtree first, and the other only if it may improve the top k."""
        start, stop = node
        if not len(active):
            return
        if stop - start <= LEAF_SIZE:
            self._compare(active, start, stop)
            return
        signed_dist = (
            _chord_distance(self._compare(active, start, start + 1)[:, 0])
            - self._radii[start]
        )
        inner, outer = _child_ranges(start, stop)
        self._visit(inner, active[signed_dist <= 0])
        self._visit(outer, active[self._within_reach(active, -signed_dist)])
        self._visit(
            inner, active[(signed_dist > 0) & self._within_reach(active, signed_dist)]
        )

    def _within_reach(self, active: np.ndarray, min_distance: np.ndarray) -> np.ndarray:
        search_radius = _chord_distance(self.scores[active, -1])
        return (min_distance - _CHORD_MARGIN) * self._relaxation <= search_radius

    def _compare(self, active: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Update the active queries' top k from a range of points; return approximate cosines."""
        dot_products = self._queries[active] @ self._vectors[start:stop].T
        cosines = dot_products / np.outer(
            self._query_norms[active], self._norms[start:stop]
        )
        self.comparisons += cosines.size
        is_candidate = cosines >= self.scores[active, -1:] - _COSINE_MARGIN
        is_candidate &= self._query_ids[active, None] != self._ids[start:stop]
        has_candidates = is_candidate.any(axis=1)
        if has_candidates.any():
            self._keep_best(
                active[has_candidates], is_candidate[has_candidates], start, stop
            )
        return cosines

    def _keep_best(
        self, queries: np.ndarray, is_candidate: np.ndarray, start: int, stop: int
    ) -> None:
        rows, columns = np.nonzero(is_candidate)
        candidate_scores = np.full(is_candidate.shape, -np.inf)
        candidate_scores[rows, columns] = self._cosines(queries[rows], start + columns)
        candidate_ids = np.broadcast_to(self._ids[start:stop], candidate_scores.shape)
        scores = np.hstack([self.scores[queries], candidate_scores])
        ids = np.hstack([self.neighbours[queries], candidate_ids])
        top_k = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, top_k, axis=1)
        self.neighbours[queries] = np.take_along_axis(ids, top_k, axis=1)

    def _cosines(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Compute the cosine similarity of each query-point pair.

        Summing each pair separately makes identical vectors tie exactly, which a matrix product
        does not guarantee.
        """
        step = max(1, _COMPONENTS_PER_BATCH // self._vectors.shape[1])
        dot_products = [
            (
                self._queries[queries[i : i + step]]
                * self._vectors[points[i : i + step]]
            ).sum(1)
            for i in range(0, len(queries), step)
        ]
        return np.concatenate(dot_products) / (
            self._query_norms[queries] * self._norms[points]
        )


def _child_ranges(start: int, stop: int) -> tuple[tuple[int, int], tuple[int, int]]:
    middle = (start + 1 + stop) // 2
    return (start + 1, middle), (middle, stop)


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosines))


def _scale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled vectors and their norms.

    Scaling by powers of two adds no rounding error and prevents overflow when squaring.
    """
    doubles = vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(doubles).max(axis=1, keepdims=True))
    scaled = np.ldexp(doubles, -exponents)
    return scaled, np.sqrt((scaled * scaled).sum(axis=1))
