"""Exact, best-first maximum inner product search on M-trees (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so an extra coordinate pads all vectors in a shard to the same
norm `L`. The distance from a query to `x` is then `sqrt(|q|^2 + L^2 - 2 q.x)`, and the nearest
neighbor has the highest score.

A tree is a list of pages. Each entry stores an object, its distance to the page's routing object
and, in internal pages, its subtree's covering radius. By the triangle inequality, parent distances
prune entries before their distance is computed, and covering radii prune subtrees. Nearby queries
share a priority queue of pages, so each page needs one matrix product for the whole group.
"""

import heapq
from collections import deque

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.llm.vector_shards import (
    Arrays,
    ShardedIndex,
    top_k_matches,
    filter_valid_vectors,
)

# Upper limit on squared norms, so that inner products cannot overflow a long.
MAX_SQUARED_LENGTH = 9e18
# Pruning bounds are widened by this fraction of the vector norms, well above any rounding error.
_PRUNING_TOLERANCE = 1e-5
_SENTINEL_SCORE = -np.iinfo(np.int64).max
_ENTRY_FIELDS = ("objects", "parent_distances", "radii", "children")


def build_mtree(
    vectors: DataFrame,
    *,
    scale: float = 256.0,
    shard_rows: int = 16_384,
    leaf_entries: int = 128,
    fan_out: int = 16,
) -> ShardedIndex:
    """Index `vectors` (`vec_id`, `embedding`), quantizing each component to floor(scale * x).

    Rows are skipped if the id or vector is null, or if the vector is empty, has a null or
    non-finite component, differs from the most common dimension, or has a norm that could overflow
    a score. Ids are deduplicated, other columns are ignored, and empty input gives an empty index.
    """
    if leaf_entries < 1 or fan_out < 2:
        raise ValueError("leaves need an entry, and inner pages two")
    return ShardedIndex.build(
        _filter_scorable_vectors(vectors, scale),
        lambda ids, matrix: bulk_load_tree(
            ids, _quantize(matrix, scale), leaf_entries, fan_out
        ),
        shard_rows,
    )


def search_mtree(
    index: ShardedIndex,
    queries: DataFrame,
    k: int,
    *,
    scale: float = 256.0,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top `k` integer inner products: `query_id`, `rank`, `vec_id`, `score`.

    Queries use the same schema and filtering rules as indexed rows. Self-matches by id are
    excluded. Ties go to the smaller `vec_id`. If fewer than `k` matches exist, all are returned.
    """

    def search_shard(tree: Arrays, query_ids: np.ndarray, matrix: np.ndarray) -> tuple:
        return TreeSearch(tree, query_ids, _quantize(matrix, scale), k).run()

    matches = index.search(
        _filter_scorable_vectors(queries, scale), search_shard, "long", block_rows
    )
    return top_k_matches(matches, F.desc("score"), k)


def _filter_scorable_vectors(df: DataFrame, scale: float) -> DataFrame:
    sq_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return filter_valid_vectors(df).where(sq_norm * scale**2 <= MAX_SQUARED_LENGTH)


def _quantize(matrix: np.ndarray, scale: float) -> np.ndarray:
    return np.floor(scale * matrix.astype(np.float64)).astype(np.int64)


def bulk_load_tree(
    ids: np.ndarray, vectors: np.ndarray, leaf_entries: int, fan_out: int
) -> Arrays:
    """Bulk-load one tree. Page `p` holds the entries in `page_starts[p]:page_starts[p + 1]`."""
    sq_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
    rng = np.random.default_rng(0)

    def compute_distances(rows: np.ndarray, target: int) -> np.ndarray:
        return np.linalg.norm(points[rows] - points[target], axis=1)

    pages = []
    queue = deque([(0, np.arange(len(points)))])
    while queue:
        routing_object, members = queue.popleft()
        if len(members) <= leaf_entries:
            objects, radii, children = (
                members,
                np.zeros(len(members)),
                np.full(len(members), -1),
            )
        else:
            num_seeds = min(fan_out, -(-len(members) // leaf_entries))
            clusters = _partition_by_seed(
                points, members, rng.choice(members, num_seeds, replace=False)
            )
            objects = np.array(
                [_find_central_member(points, cluster) for cluster in clusters]
            )
            radii = np.array(
                [
                    compute_distances(cluster, obj).max()
                    for obj, cluster in zip(objects, clusters)
                ]
            )
            children = len(pages) + 1 + len(queue) + np.arange(len(clusters))
            queue.extend(zip(objects, clusters))
        pages.append(
            (objects, compute_distances(objects, routing_object), radii, children)
        )

    return dict(
        zip(_ENTRY_FIELDS, map(np.concatenate, zip(*pages))),
        page_starts=np.cumsum([0, *(len(page[0]) for page in pages)]),
        ids=ids,
        vectors=vectors.astype(np.min_scalar_type(-1 - np.abs(vectors).max())),
    )


def _partition_by_seed(
    points: np.ndarray, members: np.ndarray, seeds: np.ndarray
) -> list[np.ndarray]:
    """Group members by nearest seed, or split evenly if heavily skewed (e.g. by duplicates)."""
    nearest = (points[members] @ points[seeds].T).argmax(axis=1)
    if np.bincount(nearest).max() > 0.95 * len(members):
        return np.array_split(members, len(seeds))
    return [members[nearest == seed] for seed in np.unique(nearest)]


def _find_central_member(points: np.ndarray, members: np.ndarray) -> int:
    return members[(points[members] @ points[members].mean(axis=0)).argmax()]


class TreeSearch:
    """Batched top-k search over one tree. `computed` counts the distance computations performed."""

    def __init__(
        self, tree: Arrays, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> None:
        self.tree = tree
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.points = tree["vectors"].astype(np.float64)
        self.probes = queries.astype(np.float64)
        self.squares = (
            np.square(self.probes).sum(axis=1)
            + np.square(self.points).sum(axis=1).max()
        )
        self.scores = np.full((len(queries), k), _SENTINEL_SCORE)
        self.rows = np.zeros((len(queries), k), np.int64)
        # Per-query search radius: the maximum distance at which a row can still enter the top k.
        self.reach = np.full(len(queries), np.inf)
        self.computed = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, vector ids and scores of each query's top `k` matches."""
        objects, _, _, children = self._page(0)
        all_queries = np.arange(len(self.queries))
        branch_dists = self._distances(
            all_queries, np.append(0, objects[children >= 0])
        )
        nearest = branch_dists.argmin(axis=1)
        for branch in np.unique(nearest):
            self._best_first(
                all_queries[nearest == branch], branch_dists[nearest == branch, 0]
            )
        query_idx, rank = np.nonzero(self.scores > _SENTINEL_SCORE)
        return (
            self.query_ids[query_idx],
            self.tree["ids"][self.rows[query_idx, rank]],
            self.scores[query_idx, rank],
        )

    def _page(self, page: int) -> list[np.ndarray]:
        entries = slice(*self.tree["page_starts"][page : page + 2])
        return [self.tree[field][entries] for field in _ENTRY_FIELDS]

    def _best_first(self, query_group: np.ndarray, root_dists: np.ndarray) -> None:
        queue = [(-np.inf, 0, np.inf, query_group, root_dists)]
        while queue:
            _, page, radius, query_idx, routing_dists = heapq.heappop(queue)
            is_active = routing_dists - radius <= self.reach[query_idx]
            if not is_active.any():
                continue
            query_idx = query_idx[is_active]
            routing_dists = routing_dists[is_active]
            objects, parent_dists, radii, children = self._page(page)
            max_dists = self.reach[query_idx, None] + radii
            is_candidate = np.abs(routing_dists[:, None] - parent_dists) <= max_dists
            distances = self._distances_where(query_idx, objects, is_candidate)
            in_range = is_candidate & (distances <= max_dists)
            if children[0] < 0:
                matched_queries, entries = np.nonzero(in_range)
                self._offer(query_idx[matched_queries], objects[entries])
                continue
            for entry in np.flatnonzero(in_range.any(axis=0)):
                matched_queries = query_idx[in_range[:, entry]]
                child_dists = distances[in_range[:, entry], entry]
                lower_bound = child_dists.min() - radii[entry]
                heapq.heappush(
                    queue,
                    (
                        lower_bound,
                        children[entry],
                        radii[entry],
                        matched_queries,
                        child_dists,
                    ),
                )

    def _distances(self, query_idx: np.ndarray, rows: np.ndarray) -> np.ndarray:
        self.computed += len(query_idx) * len(rows)
        products = self.probes[query_idx] @ self.points[rows].T
        return np.sqrt(np.maximum(self.squares[query_idx, None] - 2 * products, 0))

    def _distances_where(
        self, query_idx: np.ndarray, rows: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Compute distances, skipping queries and entries pruned by parent distance."""
        if mask.all():
            return self._distances(query_idx, rows)
        query_mask = mask.any(axis=1)
        entry_mask = mask.any(axis=0)
        distances = np.full(mask.shape, np.inf)
        distances[np.ix_(query_mask, entry_mask)] = self._distances(
            query_idx[query_mask], rows[entry_mask]
        )
        return distances

    def _offer(self, query_idx: np.ndarray, rows: np.ndarray) -> None:
        """Compute exact integer scores and update each query's top k. Rows are in id order."""
        not_self_match = self.tree["ids"][rows] != self.query_ids[query_idx]
        if not not_self_match.any():
            return
        query_idx = query_idx[not_self_match]
        rows = rows[not_self_match]
        exact_scores = np.einsum(
            "ij,ij->i", self.queries[query_idx], self.tree["vectors"][rows]
        )
        updated_idx = np.unique(query_idx)
        query_idx = np.concatenate([query_idx, updated_idx.repeat(self.k)])
        rows = np.concatenate([rows, self.rows[updated_idx].ravel()])
        scores = np.concatenate([exact_scores, self.scores[updated_idx].ravel()])
        order = np.lexsort((rows, -scores, query_idx))
        top_k = order[
            query_idx[order].searchsorted(updated_idx)[:, None] + np.arange(self.k)
        ]
        self.scores[updated_idx], self.rows[updated_idx] = scores[top_k], rows[top_k]

        kth_scores = scores[top_k[:, -1]]
        sq_norms = self.squares[updated_idx]
        search_radii = np.sqrt(
            np.maximum(sq_norms - 2.0 * kth_scores, 0)
        ) + _PRUNING_TOLERANCE * np.sqrt(sq_norms)
        self.reach[updated_idx] = np.where(
            kth_scores > _SENTINEL_SCORE, search_radii, np.inf
        )
