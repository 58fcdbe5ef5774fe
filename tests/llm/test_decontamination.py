import random

import numpy as np
import pytest

from tests.building import create_df, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_text
from votemart.llm import decontamination
from votemart.llm.decontamination import (
    MatchRule,
    PassageIndex,
    drop_contaminated,
    normalise,
    with_leaks,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def min_edit_distance(item, text, rule):
    """Brute-force the minimum edit distance of any item passage that matches ``text`` within budget, or return None."""
    item = normalise(item.strip())[0]
    text = normalise(text)[0]
    columns = np.arange(len(text) + 1)
    match_distances = []
    costs = np.zeros((len(item) + 1, len(columns)), int)
    for length in range(1, len(item) + 1):
        prev_costs = costs[:-1]
        costs = prev_costs + 1
        costs[:, 1:] = np.minimum(
            costs[:, 1:], prev_costs[:, :-1] + (item[length - 1 :, None] != text)
        )
        costs = np.minimum.accumulate(costs - columns, axis=1) + columns
        if length >= max(
            min(rule.passage_chars, len(item)), rule.min_chars
        ) and costs.min() <= rule.budget(length):
            match_distances.append(costs.min())
    return min(match_distances, default=None)


def add_typos(rng, text, num_edits):
    """Corrupt ``text`` with random substitutions, insertions and deletions."""
    for _ in range(num_edits):
        index = rng.randrange(len(text))
        text = (
            text[:index] + rng.choice(["", "q", "q" + text[index]]) + text[index + 1 :]
        )
    return text


@pytest.mark.parametrize(
    "rule", [MatchRule(60, 0.08, 30), MatchRule(24, 0.25, 8), MatchRule(40, 0, 10)]
)
def test_passage_index_matches_brute_force_alignment(monkeypatch, rule):
    monkeypatch.setattr(decontamination, "_CHARS_PER_SEARCH", 1_500)
    monkeypatch.setattr(decontamination, "_HITS_PER_SEARCH", 200)
    monkeypatch.setattr(decontamination, "_PASSAGES_PER_SECTION", 3)
    rng = random.Random(6)
    items = [
        generate_text(rng, 7),
        generate_text(rng, 12),
        generate_text(rng, 22),
        "la " * 14,
        "tiny",
    ]
    texts = [*EDGE_CASE_TEXTS, "la " * 150, items[1][:28], items[1][28:]]
    for _ in range(70):
        leak = add_typos(rng, rng.choice(items[:4]), rng.randint(0, 9))
        texts.append(
            f"{generate_text(rng, rng.choice([0, 8]))} {leak} {generate_text(rng, rng.choice([0, 8]))}".strip()
        )
    sections = [
        (item_id, section)
        for item_id, item in enumerate(items)
        for section in rule.sections(item)
    ]

    expected = [{} for _ in texts]
    for leaks, text in zip(expected, texts):
        for item_id, item in enumerate(items):
            if (distance := min_edit_distance(item, text, rule)) is not None:
                leaks[item_id] = distance
    actual = PassageIndex(*zip(*sections), rule).leaks(texts)
    assert [
        {leak["item_id"]: leak["edits"] for leak in leaks} for leaks in actual
    ] == expected
    assert 5 < sum(map(bool, expected)) < len(texts)


def test_detects_excerpts_at_every_item_offset(spark):
    rng = random.Random(9)
    item = generate_text(rng, 450)
    words = item.split()
    excerpts = [
        item[start : start + length]
        for length in (50, 120)
        for start in range(len(item) - length + 1)
    ]
    excerpts += [
        " ".join(words[start : start + 13]) for start in range(len(words) - 12)
    ]
    texts = [
        f"{generate_text(rng, 5)} {excerpt} {generate_text(rng, 5)}"
        for excerpt in excerpts
    ]
    docs = corpus(
        spark, [*enumerate(texts), (-1, item[200:245]), (-2, generate_text(rng, 450))]
    )
    assert collect_sorted_rows(
        drop_contaminated(docs, create_df(spark, BENCHMARK_SCHEMA, [(1, item)])),
        "doc_id",
    ) == [(-2,), (-1,)]


def test_edit_budget_grows_with_passage_length():
    item = generate_text(random.Random(10), 30).replace(" ", "")[:75]
    rule = MatchRule()
    # Corrupt the region shared by every 50-character window of the item.
    texts = [
        item[:34] + "q" * num_edits + item[34 + num_edits :] for num_edits in (6, 7)
    ]
    actual = PassageIndex([1], rule.sections(item), rule).leaks(texts)
    assert actual == [[{"item_id": 1, "edits": 6, "start": 0, "end": 75}], []]


@pytest.mark.parametrize("passages_per_index", [1_000, 3])
def test_detects_full_partial_and_reformatted_leaks_at_any_position(
    spark, passages_per_index
):
    rng = random.Random(7)
    short_item = generate_text(rng, 12)
    long_item = generate_text(rng, 90)
    filler = generate_text(rng, 70_000)
    reformatted = short_item.upper().replace(" ", ",\n ")
    texts = [
        f"«{reformatted}»",
        f"{filler} {long_item}",
        f"{long_item[150:320]} {short_item}",
        filler,
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [
            (1, short_item),
            (1, short_item),
            (None, long_item),
            (3, None),
            (4, ""),
            (5, "one"),
        ],
    )
    docs = corpus(spark, [*enumerate(texts), (None, short_item)])
    leaks_by_doc = dict(
        collect_sorted_rows(
            with_leaks(docs, benchmark_df, passages_per_index=passages_per_index),
            "doc_id",
            "leaks",
        )
    )
    assert leaks_by_doc.pop(0) == [(1, 0, 1, 1 + len(reformatted))]
    item_ids_by_doc = {
        doc_id: [leak.item_id for leak in leaks]
        for doc_id, leaks in leaks_by_doc.items()
        if leaks
    }
    assert item_ids_by_doc == {1: [None], 2: [None, 1], None: [1]}
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark_df)
    ) == collect_sorted_rows(docs.filter("doc_id > 2"))


def test_large_benchmark_is_searched_one_index_at_a_time(large_spark, capsys):
    rng = random.Random(8)
    items = [(item_id, generate_text(rng, 12)) for item_id in range(9)]
    duplicates = [
        (doc_id, f"{items[0][1]}. {items[4][1]}. {items[8][1]}")
        for doc_id in range(100, 200)
    ]
    docs = corpus(
        large_spark, [*items, *duplicates, (50, generate_text(rng, 40)), (51, None)]
    )
    leaks_df = with_leaks(
        docs, create_df(large_spark, BENCHMARK_SCHEMA, items), passages_per_index=3
    )
    leaks_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    actual = {
        doc_id: [leak.item_id for leak in leaks]
        for doc_id, leaks in collect_sorted_rows(leaks_df, "doc_id", "leaks")
    }
    self_matches = {item_id: [item_id] for item_id, _ in items}
    assert actual == self_matches | {doc_id: [0, 4, 8] for doc_id, _ in duplicates} | {
        50: [],
        51: [],
    }
    assert leaks_df.columns == docs.columns


def test_handles_empty_benchmark_and_empty_corpus(spark):
    docs = corpus(spark, [(1, "any text")] * 2)
    benchmark_rows = [(1, "an item of more than thirty characters")]
    assert collect_sorted_rows(
        drop_contaminated(docs, create_df(spark, BENCHMARK_SCHEMA, []))
    ) == collect_sorted_rows(docs)
    assert drop_contaminated(
        corpus(spark, []), create_df(spark, BENCHMARK_SCHEMA, benchmark_rows)
    ).isEmpty()
