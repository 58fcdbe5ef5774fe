import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.building import create_df, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    with_conflicting_columns,
    split_words,
)
from votemart.llm import mixing
from votemart.llm.words import word_count

DOCS_SCHEMA = "doc_id bigint, source string, size bigint"


def reference_source_targets(sizes, weights, max_epochs, share):
    targets, remaining_budget = dict.fromkeys(sizes, 0), Fraction(share) * sum(
        sizes.values()
    )
    active_sources = {source for source in sizes if (weights[source] or 0) > 0}
    while active_sources:
        allocations = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in active_sources)
            for source in active_sources
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in active_sources
            if allocations[source] > max_epochs * sizes[source]
        }
        targets |= capped or allocations
        active_sources, remaining_budget = active_sources - set(
            capped or allocations
        ), remaining_budget - sum(capped.values())
    return {source: float(target) for source, target in targets.items()}


def apply_source_mix(docs, seed=0):
    targets_df = mixing.allocate_targets(
        mixing.with_cyclic_weights(mixing.compute_source_sizes(docs), (1, 2, 3)),
        max_epochs=3,
    )
    return mixing.with_repetitions(docs, mixing.compute_quotas(docs, targets_df, seed))


@pytest.mark.parametrize("share", [1, 10])
def test_water_filling_redistributes_until_no_source_exceeds_cap(spark, share):
    rng = random.Random(1)
    sizes = {f"s{i}": rng.choice([0, 2**i]) for i in range(20)}
    weights = {source: rng.choice([1, 2, 3, 3, 0, None]) for source in sizes}
    sources_df = create_df(
        spark,
        "source string, source_size bigint, weight int",
        [(s, sizes[s], weights[s]) for s in sizes],
    )
    targets = dict(
        collect_sorted_rows(
            mixing.allocate_targets(sources_df, max_epochs=3, share=share),
            "source",
            "target",
        )
    )
    assert targets == pytest.approx(reference_source_targets(sizes, weights, 3, share))


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    names = ["", "Z", "a", "￿", "😀", None]
    weighted_df = mixing.with_cyclic_weights(
        create_df(spark, "source string", zip(names)), (1, 2, 3)
    )
    assert dict(collect_sorted_rows(weighted_df)) == dict(
        zip(names, [1, 2, 3, 1, 2, 3])
    )


def test_sources_meet_targets_within_half_a_document_regardless_of_partitioning(
    spark, large_spark, capsys
):
    rng = random.Random(2)
    sources = ["hot"] * 1_500 + ["b"] * 400 + ["c"] * 900 + [None] * 5 + [""] * 3
    rows = [
        (doc_id, source, rng.choice([None, 0, *range(1, 30)]))
        for doc_id, source in enumerate(sources)
    ]
    rows += [(-1, "wordless", 0), (None, "", 9), *[(-2, None, 4)] * 2]
    result_df = apply_source_mix(
        with_conflicting_columns(create_df(spark, DOCS_SCHEMA, rows))
    )
    sampled_sizes, targets = Counter(), {}
    for row in result_df.collect():
        sampled_sizes[row.source] += (row.size or 0) * row.repetitions
        targets[row.source] = row.target
        assert (
            abs(row.repetitions - row.target / (row.source_size or 1)) < 1
            and row.key == "key"
        )
    assert all(
        abs(sampled_sizes[source] - target) <= 15 for source, target in targets.items()
    )
    assert sum(targets.values()) == pytest.approx(sum(size or 0 for *_, size in rows))

    repetitions = collect_sorted_rows(result_df, "doc_id", "repetitions")
    assert len(repetitions) == len(rows)
    assert (
        collect_sorted_rows(
            apply_source_mix(
                create_df(large_spark, DOCS_SCHEMA, rows[::-1]).repartition(5)
            ),
            "doc_id",
            "repetitions",
        )
        == repetitions
    )
    assert (
        collect_sorted_rows(
            apply_source_mix(create_df(spark, DOCS_SCHEMA, rows), seed=1),
            "doc_id",
            "repetitions",
        )
        != repetitions
    )
    doc_epoch_counts = Counter(
        collect_sorted_rows(mixing.repeat_documents(result_df), "doc_id", "epoch")
    )
    assert doc_epoch_counts == Counter(
        (doc_id, epoch + 1) for doc_id, count in repetitions for epoch in range(count)
    )
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input_returns_empty_mix(spark):
    assert mixing.repeat_documents(
        apply_source_mix(create_df(spark, DOCS_SCHEMA, []))
    ).isEmpty()


def test_word_count_splits_only_on_ascii_whitespace(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 300_000]
    counts = collect_sorted_rows(
        corpus(spark, enumerate(texts)).select(
            "doc_id", word_count("text").alias("size")
        )
    )
    assert counts == [
        (doc_id, len(split_words(text))) for doc_id, text in enumerate(texts)
    ]
