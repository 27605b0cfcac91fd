import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coursecast.llm import hnsw, mtree
from coursecast.llm.vector_shards import ShardedIndex
from tests.llm.made_up import make_df_with_conflicting_columns
from tests.support import sort_records, rows

SCHEMA = "vec_id long, embedding array<float>"
NAN, INFINITY = float("nan"), float("inf")
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 1.0],
    [NAN, 1.0, 1.0],
    [1.0, -INFINITY, 1.0],
    [1.0, 1.0],
]


def brute_force_search(vectors, query_ids, k, score_fn, sign):
    """Yield the top-k (query_id, rank, vec_id, score) rows per query, by ascending `sign * score`."""
    for query_id in query_ids:
        scores = [
            (score_fn(vectors[query_id], v).item(), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        ]
        top_k = sorted(scores, key=lambda pair: (sign * pair[0], pair[1]))[:k]
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        )


def make_edge_case_vectors(spark, *extra_vectors):
    """Return valid vectors by ID (a third are identical) and a DataFrame of them plus invalid rows."""
    matrix = (
        np.random.default_rng(0).normal(size=(240, 3)).astype(np.float32).astype(float)
    )
    matrix[::3] = matrix[0]
    valid_vectors = dict(enumerate(matrix))
    records = [(vec_id, vector.tolist()) for vec_id, vector in valid_vectors.items()]
    records += [
        records[20],
        (None, [1.0] * 3),
        *enumerate([*INVALID_VECTORS, *extra_vectors], start=1000),
    ]
    return valid_vectors, make_df_with_conflicting_columns(spark, records, SCHEMA)


@given(
    st.integers(1, 120),
    st.integers(1, 6),
    st.sampled_from([1, 3, 10**9]),
    st.integers(0, 999),
)
@settings(deadline=None, max_examples=60)
def test_mtree_returns_exact_top_k_inner_products_with_ties(
    size, dimension, max_abs_value, seed
):
    matrix = np.random.default_rng(seed).integers(
        -max_abs_value, max_abs_value + 1, (size, dimension)
    )
    ids = 2 * np.arange(size)
    tree = mtree.bulk_load_tree(ids, matrix, leaf_entries=4, fan_out=3)
    actual = mtree.TreeSearch(tree, ids[::5], matrix[::5], 5).run()
    expected = brute_force_search(dict(zip(ids, matrix)), ids[::5], 5, np.dot, -1)
    assert list(zip(*actual)) == [
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    ]


def test_mtree_prunes_most_distance_computations_on_clustered_vectors():
    rng = np.random.default_rng(1)
    matrix = rng.integers(-99, 99, (40, 16)).repeat(200, 0) + rng.integers(
        -3, 4, (8000, 16)
    )
    ids = np.arange(len(matrix))
    search = mtree.TreeSearch(
        mtree.bulk_load_tree(ids, matrix, 64, 16), ids[::50], matrix[::50], 5
    )
    search.run()
    assert search.computed < 0.2 * len(matrix) * len(matrix[::50])


def test_sharded_mtree_matches_brute_force_on_edge_cases(spark, tmp_path):
    valid_vectors, df = make_edge_case_vectors(spark, [3e38] * 3, [0.0] * 3)
    quantized = {
        vec_id: np.floor(256 * v).astype(int)
        for vec_id, v in (valid_vectors | {1007: np.zeros(3)}).items()
    }
    mtree.build_mtree(df, shard_rows=70, leaf_entries=8).table.write.parquet(
        f"{tmp_path}/index"
    )
    index = ShardedIndex(spark.read.parquet(f"{tmp_path}/index"))
    result_df = mtree.search_mtree(index, df, k=5, block_rows=150)
    assert rows(result_df) == sort_records(
        brute_force_search(quantized, quantized, 5, np.dot, -1)
    )


@pytest.mark.parametrize("crowd", [0, 1000])
def test_hnsw_meets_recall_threshold(crowd):
    matrix = np.random.default_rng(2).normal(size=(3000, 48))
    matrix[:crowd] = matrix[0] + 0.01 * matrix[:crowd]
    ids = np.arange(len(matrix))
    graph = hnsw.build_graph(ids, matrix, degree=16, beam=48, seed=0)
    query_ids, neighbour_ids, _ = hnsw.search_graph(
        graph, ids[::30], matrix[::30], k=10, beam=100
    )
    ground_truth = {
        q: np.linalg.norm(matrix - matrix[q], axis=1).argsort()[1:11] for q in ids[::30]
    }
    assert sum(
        n in ground_truth[q] for q, n in zip(query_ids, neighbour_ids)
    ) >= 0.95 * 10 * len(ground_truth)

    layer_sizes = graph["layer_sizes"]
    assert len(layer_sizes) > 2 and layer_sizes[-1] == len(matrix) > 8 * layer_sizes[-2]
    assert graph["neighbours"].shape == (32 * layer_sizes.sum(),)


def test_sharded_hnsw_matches_brute_force_on_edge_cases(spark):
    valid_vectors, df = make_edge_case_vectors(spark, [0.0, -0.0, 0.0])
    actual = rows(
        hnsw.search_hnsw(hnsw.build_hnsw(df, shard_rows=70), df, 10, block_rows=150)
    )
    expected = sort_records(
        brute_force_search(
            valid_vectors, valid_vectors, 10, lambda a, b: np.linalg.norm(a - b), 1
        )
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-14
    )


@pytest.mark.parametrize(
    ("build", "search"),
    [(mtree.build_mtree, mtree.search_mtree), (hnsw.build_hnsw, hnsw.search_hnsw)],
)
@pytest.mark.parametrize("size", [0, 2])
def test_returns_all_neighbours_when_k_exceeds_index_size(spark, build, search, size):
    df = make_df_with_conflicting_columns(
        spark, [(vec_id, [1.0, 2.0]) for vec_id in range(size)], SCHEMA
    )
    actual = rows(search(build(df), df, 5), "query_id", "rank", "vec_id")
    assert actual == [(0, 1, 1), (1, 1, 0)][:size]
