"""Cover trees over a block of integer vectors, and dual-tree top-k maximum inner product search.

The tree follows Beygelzimer, Kakade and Langford (2006), built top down with bucketed leaves. The upper bound on
inner products is from Curtin and Ram, "Dual-tree Fast Exact Max-Kernel Search" (2014).
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import concat_ranges

NO_SCORE = -(2**63)

# Ratio between the covering radii of consecutive levels. In high dimensions, a ratio of 2 leaves only singletons.
_BASE = 1.3
# Score a small batch of the best candidates first, since the resulting lower bounds may prune all the others.
_INITIAL_POINT_COUNT = 512
_POINT_BATCH_SIZE = 1024
_QUERY_BATCH_SIZE = 64
# Computing a node's bound costs about as much as scoring this many points.
_POINTS_PER_BOUND = 4
# Bounds are widened by far more than their rounding error, so that no tie is ever pruned.
_TOLERANCE = 1e-9


def norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def build_covering_net(
    points: np.ndarray, radius: float, max_centres: int
) -> tuple[list[int], np.ndarray]:
    """Select centres by farthest-first traversal from the first point, and assign each point to its nearest centre.

    Centres are more than ``radius`` apart and cover every point within ``radius``, unless capped by ``max_centres``.
    """
    # Shift the origin to the first point, so that squared distances computed from inner products stay precise.
    points = points - points[0]
    sq_norms = np.einsum("ij,ij->i", points, points)
    centres = [0]
    assignments = np.zeros(len(points), np.int64)
    min_sq_distances = sq_norms
    while (
        len(centres) < max_centres
        and min_sq_distances[farthest := int(min_sq_distances.argmax())] > radius**2
    ):
        sq_distances = sq_norms + sq_norms[farthest] - 2 * (points @ points[farthest])
        assignments[sq_distances < min_sq_distances] = len(centres)
        min_sq_distances = np.minimum(min_sq_distances, sq_distances)
        centres.append(farthest)
    return centres, assignments


def score_ceilings(
    query_centres: np.ndarray,
    query_radii: np.ndarray,
    centres: np.ndarray,
    radii: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the inner product for each pair of query ball and data ball."""
    query_norms = norms(query_centres)
    data_norms = norms(centres)
    norm_bounds = np.outer(query_norms + query_radii, data_norms + radii)
    # Scores saturate, so clamp the bounds to the minimum score.
    return np.maximum(
        query_centres @ centres.T
        + norm_bounds * (1 + _TOLERANCE)
        - np.outer(query_norms, data_norms),
        NO_SCORE,
    )


class CoverTree:
    """Array-backed cover tree with points stored in tree order. Node 0 is the root.

    A node holds ``size`` points from index ``start``. The first is its centre, and all lie within ``radius`` of it.
    Its ``children`` are numbered from ``first_child``. Their centres include the parent's centre, are more than
    ``radius / 1.3`` apart and cover the parent's points within that distance.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = 64):
        points = vectors.astype(np.float64)
        self.order = np.arange(len(ids))
        spans = [(0, len(ids))]
        radii = [norms(points - points[0]).max()]
        child_ranges = []
        for (start, size), radius in zip(spans, radii):
            first_child = len(spans)
            if size > leaf_size:
                members = self.order[start : start + size]
                sizes = _split_node(points, members, radius, leaf_size)
                starts = np.cumsum(sizes) - sizes
                distances = norms(
                    points[members] - points[members[starts].repeat(sizes)]
                )
                spans.extend(zip((start + starts).tolist(), sizes.tolist()))
                radii.extend(np.maximum.reduceat(distances, starts).tolist())
            child_ranges.append((first_child, len(spans) - first_child))
        self.ids, self.vectors, self.points = (
            ids[self.order],
            vectors[self.order],
            points[self.order],
        )
        self.start, self.size = np.array(spans).T
        self.first_child, self.children = np.array(child_ranges).T
        self.radius = np.array(radii)

    def balls(self, nodes: np.ndarray | list[int]) -> tuple[np.ndarray, np.ndarray]:
        return self.points[self.start[nodes]], self.radius[nodes]

    def below(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.children[nodes])


def _split_node(
    points: np.ndarray, members: np.ndarray, radius: float, leaf_size: int
) -> np.ndarray:
    """Sort a node's ``members`` in place by child, with each centre first, and return the child sizes."""
    if radius == 0:
        return np.bincount(np.arange(len(members)) // leaf_size)
    centres, assignments = build_covering_net(
        points[members], radius / _BASE, len(members)
    )
    members[:] = members[
        np.lexsort((~np.isin(np.arange(len(members)), centres), assignments))
    ]
    return np.bincount(assignments)


def _top_k_candidate_mask(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's scores above its kth best, plus up to ``k`` ties with the lowest ``ids``."""
    kth_score = np.partition(scores, -k)[:, [-k]]
    id_order = np.argsort(ids)
    is_tied = scores == kth_score
    is_tied[:, id_order] &= np.cumsum(is_tied[:, id_order], axis=1, dtype=np.int32) <= k
    return (scores > kth_score) | is_tied


class DualTreeSearch:
    """Search for each query's top ``k`` inner products. ``scores`` and ``ids`` hold the results in query tree order.

    ``lower_bounds`` are known lower bounds on each query's kth best score, in the original query order.
    Unfilled result slots hold ``NO_SCORE``. ``scored`` counts the pairs that were not pruned.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        lower_bounds: np.ndarray,
        skip_own_id: bool,
    ):
        self._queries = queries
        self._data = data
        self._skip_own_id = skip_own_id
        self._floors = lower_bounds[queries.order]
        # Use the cheapest dtype that represents every inner product and partial sum exactly.
        max_product = norms(queries.points).max() * norms(data.points).max()
        self._exact_type = (
            np.float32
            if max_product < 2**23
            else np.float64 if max_product < 2**52 else object
        )
        self._worth_opening = (data.children > 0) & (
            data.children * _POINTS_PER_BOUND <= data.size
        )
        self.scores = np.full((len(lower_bounds), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.scored = 0
        stack = [(0, np.array([0]))]
        while stack:
            stack.extend(self._visit(*stack.pop()))

    def _visit(
        self, query_node: int, nodes: np.ndarray
    ) -> list[tuple[int, np.ndarray]]:
        """Prune data ``nodes`` for ``query_node``, expand the side with the larger radius, and return pending visits."""
        queries, data = self._queries, self._data
        lower_bound = self._floors[
            queries.start[query_node] : queries.start[query_node]
            + queries.size[query_node]
        ].min()
        nodes = nodes[
            score_ceilings(*queries.balls([query_node]), *data.balls(nodes))[0]
            >= lower_bound
        ]
        if not len(nodes):
            return []
        should_expand = self._worth_opening[nodes] & (
            data.radius[nodes] >= queries.radius[query_node]
        )
        if should_expand.any():
            return [
                (
                    query_node,
                    np.concatenate(
                        [nodes[~should_expand], data.below(nodes[should_expand])]
                    ),
                )
            ]
        # In high dimensions most leaves hold a single query, so sibling leaves are batched together.
        children = (
            queries.below([query_node])
            if queries.children[query_node]
            else np.array([query_node])
        )
        is_leaf = queries.children[children] == 0
        members = concat_ranges(
            queries.start[children[is_leaf]], queries.size[children[is_leaf]]
        )
        for start in range(0, len(members), _QUERY_BATCH_SIZE):
            self._finish(members[start : start + _QUERY_BATCH_SIZE], nodes)
        return [(child, nodes) for child in children[~is_leaf]]

    def _finish(self, members: np.ndarray, nodes: np.ndarray) -> None:
        """Search data ``nodes`` best first, treating each query as a zero-radius ball with its own lower bound."""
        data = self._data
        points = self._queries.points[members]
        batch_size = _INITIAL_POINT_COUNT
        while len(nodes):
            upper_bounds = score_ceilings(
                points, np.zeros(len(points)), *data.balls(nodes)
            )
            is_viable = upper_bounds >= self._floors[members, None]
            viable_indices = np.flatnonzero(is_viable.any(axis=0))
            viable_indices = viable_indices[
                np.argsort(-upper_bounds[:, viable_indices].max(axis=0))
            ]
            nodes = nodes[viable_indices]
            should_expand = self._worth_opening[nodes]
            if should_expand.any():
                nodes = np.concatenate(
                    [nodes[~should_expand], data.below(nodes[should_expand])]
                )
                continue
            num_nodes = max(
                1,
                np.searchsorted(np.cumsum(data.size[nodes]), batch_size, side="right"),
            )
            query_indices = members[
                is_viable[:, viable_indices[:num_nodes]].any(axis=1)
            ]
            candidates = concat_ranges(
                data.start[nodes[:num_nodes]], data.size[nodes[:num_nodes]]
            )
            for start in range(0, len(candidates), _POINT_BATCH_SIZE):
                self._score(
                    query_indices, candidates[start : start + _POINT_BATCH_SIZE]
                )
            nodes = nodes[num_nodes:]
            batch_size = _POINT_BATCH_SIZE

    def _score(self, members: np.ndarray, candidates: np.ndarray) -> None:
        """Score every pair, and merge those that meet their query's lower bound into its running top k."""
        products = self._products(members, candidates)
        ids = self._data.ids[candidates]
        k = self.scores.shape[1]
        self.scored += products.size
        if self._skip_own_id:
            products[self._queries.ids[members, None] == ids] = NO_SCORE
        is_viable = products >= self._floors[members, None].astype(products.dtype)
        if np.count_nonzero(is_viable) > k * len(members):
            is_viable &= _top_k_candidate_mask(products, ids, k)
        rows, columns = np.divmod(np.flatnonzero(is_viable), len(ids))
        query_indices = members[rows]
        members = np.unique(members[rows])
        scores = np.append(
            self.scores[members], products[rows, columns].astype(np.int64)
        )
        query_indices = np.append(members.repeat(k), query_indices)
        ids = np.append(self.ids[members], ids[columns])
        order = np.lexsort((ids, ~scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], members)[:, None] + np.arange(k)
        ]
        self.scores[members], self.ids[members] = scores[top_k], ids[top_k]
        self._floors[members] = np.maximum(
            self._floors[members], self.scores[members, -1]
        )

    def _products(self, members: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        query_vectors = self._queries.vectors[members].astype(self._exact_type)
        products = (
            query_vectors @ self._data.vectors[candidates].astype(self._exact_type).T
        )
        if self._exact_type is object:
            return np.clip(products, NO_SCORE + 1, -(NO_SCORE + 1)).astype(np.int64)
        return products
