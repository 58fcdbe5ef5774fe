import random

import numpy as np
import pytest

from tests.building import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, labelled, generate_text
from votemart.llm import quality
from votemart.llm.training import sample_labelled_documents


def generate_low_quality_text(rng):
    """Generate text degraded by noisy separators, upper-casing or word repetition."""
    words = generate_text(rng, rng.randint(30, 200)).split()
    corrupted_variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        "### ".join(words),
        "".join(f"{word} " * 60 for word in words[:3]),
    ]
    return rng.choice(corrupted_variants)


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(8)
    labels = [int(rng.random() < 0.75) for _ in range(700)]
    return [
        (
            doc_id,
            (
                generate_text(rng, rng.randint(5, 300))
                if label
                else generate_low_quality_text(rng)
            ),
            label,
        )
        for doc_id, label in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def network(spark, examples):
    docs = corpus(spark, [*(row[:2] for row in examples), (-1, None)])
    labels_df = labelled(
        spark,
        [
            *((doc_id, label) for doc_id, _, label in examples[:500]),
            (-1, 1),
            (-2, 0),
            (600, None),
        ],
    )
    return quality.train_quality_network(docs, labels_df)


def test_classifies_held_out_documents(spark, examples, network):
    docs = corpus(spark, [row[:2] for row in examples[500:]])
    filtered_df = quality.filter_by_quality(docs, network, threshold=0.5)
    positive_ids = {(doc_id,) for doc_id, _, label in examples[500:] if label}
    assert len(positive_ids ^ set(collect_sorted_rows(filtered_df, "doc_id"))) <= 4
    assert filtered_df.columns == docs.columns and filtered_df.first().score == "score"


def test_scoring_uses_full_text_and_handles_edge_cases(spark, network):
    prefix = generate_text(random.Random(9), 2_000)
    texts = [prefix, prefix, prefix + " SALE!!" * 200_000, *EDGE_CASE_TEXTS]
    scores = [
        score
        for _, score in collect_sorted_rows(
            quality.with_quality(corpus(spark, enumerate(texts)), network),
            "doc_id",
            "score",
        )
    ]
    assert scores[0] == scores[1] > 0.5 > scores[2]
    assert scores[3] == scores[4] and all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize("length", [0, 256, 257, 496, 497, 5_000])
def test_chunks_cover_every_convolution_window(length):
    starts = quality.chunk_starts(length)
    assert starts[0] == 0 and starts[-1] + quality.CHUNK_BYTES == max(
        length, quality.CHUNK_BYTES
    )
    assert all(np.diff(starts) <= quality.CHUNK_BYTES - quality.FILTER_WIDTH)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_weights = vars(quality.QualityNetwork.initial(rng, prior=0.5)).values()
    network = quality.QualityNetwork(
        *(rng.normal(0, 0.2, weights.shape) for weights in initial_weights)
    )
    text = generate_text(random.Random(1), 100).encode("ascii", "ignore")[
        : quality.CHUNK_BYTES
    ]
    for name, gradient in network.gradients(
        np.frombuffer(text, np.uint8)[None, None], np.ones(1)
    )[0].items():
        step = rng.normal(0, 1e-7, gradient.shape)
        loss_before = -np.log(network.score(text.decode()))
        getattr(network, name).__iadd__(step)
        assert -np.log(network.score(text.decode())) - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        ), name


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs = corpus(spark, [(doc_id, f"text {min(doc_id, 50)}") for doc_id in range(100)])
    labels_df = labelled(
        spark, [(doc_id, int(doc_id != 70)) for doc_id in range(-900, 100)]
    )
    assert (
        0
        < sample_labelled_documents(docs, labels_df, max_documents=10, seed=0).count()
        <= 10
    )
    assert (
        collect_sorted_rows(
            sample_labelled_documents(docs, labels_df, max_documents=100, seed=0),
            "label",
        )
        == [(1,)] * 51
    )


def test_score_defaults_to_one_half_without_labels(spark):
    network = quality.train_quality_network(corpus(spark, []), labelled(spark, []))
    assert (
        network.score("anything") == 0.5
        and quality.with_quality(corpus(spark, []), network).isEmpty()
    )
