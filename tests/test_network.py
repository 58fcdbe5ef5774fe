"""Connected components and similarity joins match brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.building import create_df, collect_sorted_rows, votes
from votemart.operators import graph, similarity
from votemart.schemas import IMAGE_TAGS, VOTES


def test_connected_components_of_chain_star_and_clique(spark):
    chain = random.Random(7).sample(range(-500, 500), 300)
    star = range(2**62, 2**62 + 200)
    clique = range(1_000, 1_008)
    edges = [
        *pairwise(chain),
        *((star[-1], leaf) for leaf in star[:-1]),
        *combinations(clique, 2),
    ]
    components_df = graph.connected_components(
        create_df(spark, "high bigint, low bigint", [(max(e), min(e)) for e in edges])
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(component))
        for component in (chain, star, clique)
        for node in component
    )


@pytest.mark.parametrize(("min_jaccard", "min_shared"), [(0.5, 3), (0.2, 1), (1.0, 2)])
def test_similar_images_match_brute_force(large_spark, min_jaccard, min_shared):
    rng, upvoters = random.Random(8), {}
    for image in range(120):
        user_pool = range(*rng.choice([(1, 7), (1, 12), (20, 60)]))
        upvoters[image] = {
            0,
            *rng.sample(user_pool, rng.randint(1, len(user_pool))),
            *rng.choice([[], [1_000 + image]]),
        }
    vote_rows = [
        (image, user, 1) for image, users in upvoters.items() for user in users
    ] + [(image, 99, -1) for image in upvoters]
    pairs = (
        (a, b, len(upvoters[a] & upvoters[b]), len(upvoters[a] | upvoters[b]))
        for a, b in combinations(upvoters, 2)
    )
    expected = [
        (a, b, shared_count, shared_count / union_count)
        for a, b, shared_count, union_count in pairs
        if shared_count >= min_shared
    ]
    similar_df = similarity.find_similar_images(
        create_df(large_spark, VOTES.ddl, votes(*vote_rows)), min_jaccard, min_shared
    )
    assert (
        collect_sorted_rows(similar_df)
        == [pair for pair in expected if pair[3] >= min_jaccard]
        != []
    )


def test_related_tags_counts_all_pairs_for_images_with_many_tags(spark, monkeypatch):
    monkeypatch.setattr("votemart.operators.similarity.TILE_SIDE", 6)
    rng = random.Random(9)
    tags_by_image = {
        image: rng.sample(range(60), tag_count)
        for image, tag_count in enumerate([45, 30, 9, *[6, 5, 3, 1] * 25])
    }
    pair_counts = Counter(
        pair
        for tags in tags_by_image.values()
        for pair in combinations(sorted(tags), 2)
    )
    image_tags_df = create_df(
        spark,
        IMAGE_TAGS.ddl,
        [(image, tag) for image, tags in tags_by_image.items() for tag in tags],
    )
    actual = collect_sorted_rows(
        similarity.find_related_tags(image_tags_df), "tag_a", "tag_b", "shared_images"
    )
    assert actual == sorted(
        (*pair, image_count)
        for pair, image_count in pair_counts.items()
        if image_count >= 2
    )
