"""Approximate nearest neighbour search with HNSW graphs (Malkov and Yashunin, 2018).

Each shard has its own graph. Nodes are numbered from the highest level down, so every layer is a
prefix of the nodes, and all layers are stored in one flat adjacency array padded with -1. Duplicate
vectors share a node, so they cannot displace edges to other neighbours.

Both inserts and queries are batched. All searches in a batch advance in lockstep, so each step
takes only a few vectorized operations.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.llm.vector_shards import (
    Arrays,
    ShardedIndex,
    top_k_matches,
    filter_valid_vectors,
)

_MAX_BATCH = 512
_MAX_VISITED_BYTES = 64 << 20
_UPPER_BEAM = 4
# A beam entry packs the distance bits, the node index and an "expanded" flag into one int64.
_EMPTY_ENTRY = np.iinfo(np.int64).max
_NODE_MASK = 0xFFFFFFFF


def build_hnsw(
    vectors: DataFrame,
    *,
    shard_rows: int = 10_000,
    degree: int = 16,
    beam: int = 48,
    seed: int = 42,
) -> ShardedIndex:
    """Build a sharded HNSW index over `vectors` (`vec_id`, `embedding`) for Euclidean search.

    Each new node is connected to up to `degree` of the `beam` nearest nodes found, and holds at
    most `2 * degree` edges. Larger shards take longer to build but make searches cheaper.

    Rows are skipped if the id or the vector is null, or if the vector is empty or zero, has a
    null or non-finite component, or differs from the most common dimension. Rows are deduplicated
    by id, other columns are ignored, and empty input produces an empty index.
    """
    if degree < 2 or beam < degree:
        raise ValueError(
            "the degree must be at least 2, and the beam at least the degree"
        )
    return ShardedIndex.build(
        _filter_nonzero_vectors(vectors),
        lambda ids, matrix: build_graph(ids, matrix, degree, beam, seed),
        shard_rows,
    )


def search_hnsw(
    index: ShardedIndex,
    queries: DataFrame,
    k: int,
    *,
    beam: int = 160,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's approximate `k` nearest rows: `query_id`, `rank`, `vec_id`, `score`.

    `score` is the double-precision Euclidean distance between the original vectors. A wider `beam`
    improves recall. Queries use the same schema and validation rules as the indexed rows. A query
    never matches its own id. Ties are broken by the smaller `vec_id`. If there are fewer than `k`
    matches, all of them are returned.
    """

    def search_shard(graph: Arrays, query_ids: np.ndarray, matrix: np.ndarray) -> tuple:
        return search_graph(graph, query_ids, matrix, k, max(beam, k + 1))

    matches = index.search(
        _filter_nonzero_vectors(queries), search_shard, "double", block_rows
    )
    return top_k_matches(matches, F.asc("score"), k)


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    return filter_valid_vectors(df).where(F.exists("embedding", lambda x: x != 0))


class _VectorSpace:
    """A shard's vectors, centred and scaled so that float32 is sufficient for graph traversal."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.centre = np.median(vectors.astype(np.float64), axis=0)
        self.spread = np.median(np.abs(vectors - self.centre).max(axis=1)) or 1.0
        self.points = self.place(vectors)
        self.squares = np.square(self.points).sum(axis=1)
        self.batch = int(np.clip(_MAX_VISITED_BYTES // len(vectors), 1, _MAX_BATCH))

    def place(self, vectors: np.ndarray) -> np.ndarray:
        return (
            ((vectors - self.centre) / self.spread).clip(-1e15, 1e15).astype(np.float32)
        )

    def gaps(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the squared distances from each query to its corresponding row of `nodes`."""
        dot_products = (self.points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.abs(
            self.squares[nodes]
            - 2 * dot_products
            + np.square(queries).sum(axis=1)[:, None]
        )


def build_graph(
    ids: np.ndarray, vectors: np.ndarray, degree: int, beam: int, seed: int
) -> Arrays:
    """Build one shard's graph. Node `n` represents `ids[id_starts[n] : id_starts[n + 1]]`."""
    rng = np.random.default_rng(seed)
    unique_vectors, row_to_vector = np.unique(vectors, axis=0, return_inverse=True)
    order = rng.permutation(len(unique_vectors))
    row_to_node = order.argsort()[row_to_vector.ravel()]
    levels = rng.geometric(1 - 1 / degree, len(unique_vectors))
    layer_sizes = [int((levels >= level).sum()) for level in range(levels.max(), 0, -1)]

    space = _VectorSpace(unique_vectors[order])
    layers = []
    for size in layer_sizes:
        layer = np.full((size, 2 * degree), -1, np.int32)
        num_inserted = 1
        while num_inserted < size:
            batch = np.arange(
                num_inserted, min(size, 2 * num_inserted, num_inserted + space.batch)
            )
            # Upper layers can supply entry points only once all their nodes are in this layer.
            upper_layers = layers if layers and len(layers[-1]) <= num_inserted else []
            nearest = _search_top_down(
                space, [*upper_layers, layer], space.points[batch], beam
            )
            candidates = np.hstack(
                [nearest, _find_batch_neighbors(space, batch, degree)]
            )
            layer[batch, :degree] = _select_diverse_neighbors(
                space, batch, candidates, beam
            )[:, :degree]
            _add_reverse_edges(space, layer, batch)
            num_inserted += len(batch)
        layers.append(layer)
    return {
        "vectors": unique_vectors[order],
        "neighbours": np.concatenate([layer.ravel() for layer in layers]),
        "layer_sizes": np.array(layer_sizes),
        "ids": ids[row_to_node.argsort(kind="stable")],
        "id_starts": np.cumsum([0, *np.bincount(row_to_node)]),
    }


def _find_batch_neighbors(
    space: _VectorSpace, batch: np.ndarray, count: int
) -> np.ndarray:
    """Find each new node's nearest predecessors in its batch, which are not yet searchable."""
    distances = space.squares[batch] - 2 * space.points[batch] @ space.points[batch].T
    distances[batch[:, None] <= batch] = np.inf
    neighbors = batch[
        distances.argpartition(min(count, len(batch) - 1), axis=1)[:, :count]
    ]
    return np.where(neighbors < batch[:, None], neighbors, -1)


def _select_diverse_neighbors(
    space: _VectorSpace, nodes: np.ndarray, candidates: np.ndarray, max_candidates: int
) -> np.ndarray:
    """Apply the HNSW neighbour selection heuristic to each node's nearest `max_candidates`.

    A candidate is pruned if it is closer to an already selected neighbour than to the node.
    """
    distances = np.where(
        candidates >= 0, space.gaps(space.points[nodes], candidates), np.inf
    )
    nearest = distances.argsort(axis=1)[:, :max_candidates]
    candidates, distances = (
        np.take_along_axis(a, nearest, axis=1) for a in (candidates, distances)
    )
    points = space.points.take(candidates, axis=0)
    squared_norms = space.squares[candidates]
    pairwise = squared_norms[:, :, None] - 2 * points @ points.transpose(0, 2, 1)
    is_diverse = pairwise >= (distances - squared_norms)[:, None, :]
    selected = candidates >= 0
    for i in range(candidates.shape[1] - 1):
        selected[:, i + 1 :] &= is_diverse[:, i, i + 1 :] | ~selected[:, i, None]
    selected_first = np.argsort(~selected, axis=1, kind="stable")
    return np.take_along_axis(
        np.where(selected, candidates, -1), selected_first, axis=1
    )


def _add_reverse_edges(
    space: _VectorSpace, layer: np.ndarray, batch: np.ndarray
) -> None:
    """Add the reverse of the batch's edges and prune adjacency lists that exceed the max degree."""
    max_degree = layer.shape[1]
    sources, slots = np.nonzero(layer[batch] >= 0)
    targets = layer[batch[sources], slots]
    order = targets.argsort(kind="stable")
    nodes, starts, counts = np.unique(
        targets[order], return_index=True, return_counts=True
    )
    rows = np.arange(len(nodes)).repeat(counts)
    degrees = (layer[nodes] >= 0).sum(axis=1)
    adjacency = np.full((len(nodes), max_degree + counts.max()), -1, np.int32)
    adjacency[:, :max_degree] = layer[nodes]
    adjacency[rows, degrees[rows] + np.arange(len(rows)) - starts[rows]] = batch[
        sources[order]
    ]
    overflow_rows = np.flatnonzero(degrees + counts > max_degree)
    for chunk in np.array_split(overflow_rows, len(overflow_rows) // space.batch + 1):
        adjacency[chunk, :max_degree] = _select_diverse_neighbors(
            space, nodes[chunk], adjacency[chunk], 3 * max_degree // 2
        )[:, :max_degree]
    layer[nodes] = adjacency[:, :max_degree]


def _search_top_down(
    space: _VectorSpace, layers: list[np.ndarray], queries: np.ndarray, beam: int
) -> np.ndarray:
    """Search the layers top-down from node 0 and return the last layer's `beam` nearest nodes."""
    entry_points = np.zeros((len(queries), 1), np.int64)
    for layer in layers[:-1]:
        entry_points = _search_layer(space, layer, queries, entry_points, _UPPER_BEAM)
    return _search_layer(space, layers[-1], queries, entry_points, beam)


def _search_layer(
    space: _VectorSpace,
    layer: np.ndarray,
    queries: np.ndarray,
    nodes: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run a best-first search from `nodes` until each query's `beam` nearest are all expanded."""
    visited = np.zeros((len(queries), len(layer) + 1), bool)
    visited[:, -1] = True
    results = np.empty((len(queries), beam), np.int64)
    active = np.arange(len(queries))
    beams = np.full((len(queries), beam), _EMPTY_ENTRY)
    while len(active):
        distance_bits = (
            space.gaps(queries[active], nodes).view(np.int32).astype(np.int64)
        )
        entries = (distance_bits << 32) | (nodes << 1)
        entries[visited[active[:, None], nodes]] = _EMPTY_ENTRY
        visited[active[:, None], nodes] = True
        beams = np.sort(np.hstack([beams, entries]), axis=1)[:, :beam]

        nearest_unexpanded = np.arange(len(active)), (beams & 1).argmin(axis=1)
        next_entries = beams[nearest_unexpanded]
        beams[nearest_unexpanded] |= 1
        still_active = (next_entries & 1) == 0
        results[active[~still_active]] = beams[~still_active]
        active = active[still_active]
        beams = beams[still_active]
        nodes = layer[(next_entries[still_active] & _NODE_MASK) >> 1]
    return np.where(results == _EMPTY_ENTRY, -1, (results & _NODE_MASK) >> 1)


def search_graph(
    graph: Arrays, query_ids: np.ndarray, queries: np.ndarray, k: int, beam: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, vector ids and distances for each query's top `k` matches in one shard."""
    space = _VectorSpace(graph["vectors"])
    layer_sizes = graph["layer_sizes"]
    layers = np.split(
        graph["neighbours"].reshape(layer_sizes.sum(), -1), layer_sizes.cumsum()[:-1]
    )
    queries, results = queries.astype(np.float64), []
    for start in range(0, len(queries), space.batch):
        batch = slice(start, start + space.batch)
        nodes = _search_top_down(space, layers, space.place(queries[batch]), beam)
        results.append(_rerank_exact(graph, query_ids[batch], queries[batch], nodes, k))
    return tuple(map(np.concatenate, zip(*results)))


def _rerank_exact(
    graph: Arrays, query_ids: np.ndarray, queries: np.ndarray, nodes: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rerank candidate nodes by exact distance and return the top `k` rows for each query."""
    node_distances = np.array(
        [np.linalg.norm(graph["vectors"][n] - queries, axis=1) for n in nodes.T]
    ).T
    query_idx, slots = np.nonzero(nodes >= 0)
    starts, stops = (
        graph["id_starts"][nodes[query_idx, slots] + offset] for offset in (0, 1)
    )
    # A node's ids are sorted, so only the first k + 1 are needed (one may be the query's own id).
    counts = np.minimum(stops - starts, k + 1)
    ids = graph["ids"][
        np.arange(counts.sum()) + (starts + counts - counts.cumsum()).repeat(counts)
    ]
    query_idx, distances = query_idx.repeat(counts), node_distances[
        query_idx, slots
    ].repeat(counts)

    order = np.lexsort((ids, distances, query_idx))
    order = order[ids[order] != query_ids[query_idx[order]]]
    top_k = order[
        np.arange(len(order)) - query_idx[order].searchsorted(query_idx[order]) < k
    ]
    return query_ids[query_idx[top_k]], ids[top_k], distances[top_k]
