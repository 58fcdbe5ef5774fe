import math
import random

import numpy as np
import pytest

from tests.building import collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns
from votemart.llm.ball_tree import MAX_SCORE, NO_SCORE, BallTree
from votemart.llm.top_k import quantise, top_k


def run_top_k(spark, rows, k, **options):
    vectors_df = quantise(
        with_conflicting_columns(
            spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
        )
    )
    return collect_sorted_rows(
        top_k(vectors_df.filter("vec_id % 10 = 0"), vectors_df, k, **options)
    )


def clamp(value, limit):
    return max(-limit, min(value, limit))


def reference_top_k(rows, k):
    vectors = {
        vec_id: [math.floor(clamp(1_024 * x, 2**63 - 1_024)) for x in vector]
        for vec_id, vector in rows
    }
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 10 == 0):
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        scores = {vec_id: clamp(score, MAX_SCORE) for vec_id, score in scores.items()}
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        )


@pytest.mark.parametrize("components_per_task", [2**20, 240])
def test_top_k_matches_brute_force(spark, components_per_task):
    rng = random.Random(15)
    rows = [
        (vec_id, [rng.gauss(0, 1) for _ in range(4)]) for vec_id in range(-300, 600)
    ]
    rows += [(vec_id, [2.0, 2.0, -1.0, 0.5]) for vec_id in range(600, 1_050)]
    rows += [
        (2_000, [0.0] * 4),
        (2_010, []),
        (2_020, [-9.0]),
        (2_030, [1e6 + 0.3, 1e6 + 0.7]),
        (2_031, [1e6 + 0.1, 9.1e5]),
    ]
    invalid_rows = [
        (3_000, None),
        (3_010, [1.0, None]),
        (3_020, [math.nan]),
        (3_030, [-math.inf]),
        (None, [99.0]),
    ]
    actual = run_top_k(
        spark,
        [*rows, rows[0], *invalid_rows],
        5,
        components_per_task=components_per_task,
    )
    assert actual == list(reference_top_k(rows, 5))


@pytest.mark.parametrize("components_per_task", [2**20, 2])
def test_large_magnitude_vectors_are_scored_and_saturate_only_on_int64_overflow(
    spark, components_per_task
):
    rows = [
        (10, [1.0, 0.5]),
        (20, [5e9, -3e9]),
        (30, [3e9, 5e9]),
        (40, [1e30, 0.0]),
        (50, [-1e308, 0.0]),
        (6, [0.0]),
    ]
    actual = run_top_k(spark, rows, 5, components_per_task=components_per_task)
    assert actual == list(reference_top_k(rows, 5))
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in actual}
    assert [scores[10, 20], scores[20, 30], scores[40, 50]] == [
        3_500_000_000 * 1_024**2,
        0,
        -MAX_SCORE,
    ]


@pytest.mark.parametrize(
    "rows", [[], [(10, [1.0])], [(1, [1.0]), (2, [1.0])], [(10, [1.0]), (2, [-0.0001])]]
)
def test_fewer_candidates_than_k(spark, rows):
    assert run_top_k(spark, rows, 10) == list(reference_top_k(rows, 10))


def test_ball_tree_prunes_clusters_and_shared_kth_score_improves_pruning():
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(64, 6))
    centroids *= 1_000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (
        np.repeat(centroids, 512, axis=0) + rng.normal(0, 10, (64 * 512, 6))
    ).astype(np.int64)
    ids = np.arange(len(vectors))
    tree = BallTree(ids, vectors)
    query_ids = ids[::500]

    baseline = tree.search(
        query_ids, vectors[query_ids], np.full(len(query_ids), NO_SCORE), k=3
    )
    baseline_pairs_scored, tree.scored = tree.scored, 0
    assert (
        tree.search(query_ids, vectors[query_ids], baseline[2::3, 2], k=3) == baseline
    ).all()
    assert tree.scored < baseline_pairs_scored < 0.6 * len(query_ids) * len(vectors)
