import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    corpus,
    generate_text,
    replace_random_words,
    split_words,
)
from votemart.llm.divide_skip import InvertedIndex
from votemart.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)


def shingles(text, width):
    words = split_words(ascii_lower(text or ""))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def reference_duplicate_groups(rows, width, similarity):
    doc_shingles = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left_set), (right_id, right_set) in combinations(
        [pair for pair in doc_shingles if pair[0] is not None and pair[1]], 2
    ):
        if (overlap := len(left_set & right_set)) >= Fraction(str(similarity)) * (
            len(left_set) + len(right_set) - overlap
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (doc_id, len(shingle_set), min(groups[doc_id]))
        for doc_id, shingle_set in doc_shingles
    )


def make_near_duplicate_corpus():
    """Build a corpus with near-threshold clusters, a transitive chain, templates, exact duplicates and edge cases."""
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "one two", "One\ttwo", "É", "é"]
    for cluster_size in (2, 3, 20, 90):
        base_text = generate_text(rng, 120)
        texts += [
            replace_random_words(rng, base_text, rng.randint(1, 4))
            for _ in range(cluster_size)
        ]
    chain_words = generate_text(rng, 220).split()
    template = generate_text(rng, 60)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 120, 6)]
    texts += [f"{template} {generate_text(rng, rng.randint(2, 12))}" for _ in range(40)]
    texts += [generate_text(rng, 40)] * 100 + [
        generate_text(rng, 30) for _ in range(30)
    ]
    texts += [" ".join(f"w{i}" for i in range(length)) for length in (20, 23, 24)]
    long_text = generate_text(rng, 20_000)
    texts += [
        long_text,
        replace_random_words(rng, long_text, 200),
        "echo " * 500,
        "echo " * 9,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [*rows, rows[40], (None, rows[50][1]), (2**62, rows[60][1])]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 25), min_size=1), min_size=2, max_size=12),
    st.data(),
)
def test_divide_skip_finds_first_record_with_required_overlap(records, data):
    index = InvertedIndex(
        np.array([token for record in records for token in record]),
        np.array(list(map(len, records))),
    )
    min_overlaps = np.array([data.draw(st.integers(1, 9)) for _ in records])
    candidates = sorted(data.draw(st.sets(st.integers(0, len(records) - 1))))
    expected = next(
        (
            candidate
            for candidate in candidates
            if len(records[candidate] & records[-1]) >= min_overlaps[candidate]
        ),
        None,
    )
    assert (
        index.first_match(
            len(records) - 1, np.array(candidates, np.int64), min_overlaps
        )
        == expected
    )


@pytest.mark.parametrize(
    ("width", "similarity", "sizes"),
    [(5, 0.8, {}), (4, 0.85, {"block_bytes": 30_000, "shingles_per_tile": 8_000})],
    ids=["one tile each", "many tiles"],
)
def test_duplicate_groups_match_brute_force(large_spark, width, similarity, sizes):
    rows = make_near_duplicate_corpus()
    groups_df = find_near_duplicate_groups(
        corpus(large_spark, rows), width, similarity, **sizes
    )
    assert collect_sorted_rows(groups_df) == reference_duplicate_groups(
        rows, width, similarity
    )


def test_similar_pairs_match_brute_force_over_distinct_shingle_sets(large_spark):
    rows = make_near_duplicate_corpus()
    doc_shingles = [(doc_id, shingles(text, 5)) for doc_id, text in rows]
    canonical_ids = {
        shingle_set: min(
            doc_id
            for doc_id, other_set in doc_shingles
            if other_set == shingle_set and doc_id is not None
        )
        for _, shingle_set in doc_shingles
        if shingle_set
    }
    expected_pairs = [
        (
            *sorted((canonical_ids[left], canonical_ids[right])),
            len(left & right),
            len(left | right),
        )
        for left, right in combinations(canonical_ids, 2)
        if 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    expected_members = [
        (
            doc_id,
            len(shingle_set),
            None if doc_id is None else canonical_ids.get(shingle_set, doc_id),
        )
        for doc_id, shingle_set in doc_shingles
    ]
    result = find_similar_pairs(
        corpus(large_spark, rows), block_bytes=30_000, shingles_per_tile=16_000
    )
    assert (
        collect_sorted_rows(result.pairs) == sort_rows(expected_pairs)
        and len(expected_pairs) > 100
    )
    assert collect_sorted_rows(result.members) == sort_rows(expected_members)


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    docs = corpus(
        spark,
        [
            (3, "same few words"),
            (2, "Same few words"),
            (4, None),
            (5, None),
            (None, "same few words"),
        ],
    )
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        docs.filter("NOT doc_id <=> 3")
    )


def test_empty_input_returns_no_groups_or_pairs(spark):
    assert find_near_duplicate_groups(corpus(spark, [])).isEmpty()
    assert find_similar_pairs(corpus(spark, [])).pairs.isEmpty()
