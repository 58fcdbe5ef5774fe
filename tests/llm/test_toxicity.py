"""Tests for deobfuscation and toxicity scoring. All insults and obfuscated spellings are synthetic test data."""

import random
import string
from itertools import product

import numpy as np
import pytest

from tests.building import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, labelled, generate_text
from votemart.llm import deobfuscation, toxicity
from votemart.llm.deobfuscation import BOUNDARY, ORDER, SYMBOLS

INSULTS = ["nitwit", "dullard", "blockhead", "buffoon"]
OBFUSCATED_SPELLINGS = {
    "n1tw1t": "nitwit",
    "N!TW!T!!": "nitwit!!",
    "du11@rd": "dullard",
    "(bl0ckh34d),": "(blockhead),",
    "b u f f o o n": "buffoon",
    "n.i.t.w.i.t": "nitwit",
    "d-u-l-l-4-r-d": "dullard",
    "niiiiitwiiit": "nitwit",
    "buffoooooon": "buffoon",
    "b l 0 c k h 3 a d.": "blockhead.",
    "n  i  t  w  i  t": "nitwit",
    "d\nu\nl\nl\na\nr\nd": "dullard",
    "(n i t w i t)": "(nitwit)",
    "block\u200bhe\u00adad": "blockhead",
    "nittwit": "nitwit",
    "bblockheadd,": "blockhead,",
    "nit wit": "nitwit",
    "du l la rd": "dullard",
    "b u  f f   o\no n": "buffoon",
    "'n i t w i t'": "'nitwit'",
    "bl0ck h3ad!": "blockhead!",
    "dull-\nard": "dullard",
}


@pytest.fixture(scope="module")
def examples():
    rng, rows = random.Random(10), []
    for doc_id in range(900):
        words = generate_text(rng, rng.randint(10, 200)).split() + rng.sample(
            INSULTS, 2 * (doc_id % 6 == 0)
        )
        rng.shuffle(words)
        rows.append((doc_id, " ".join(words), int(doc_id % 6 == 0)))
    return rows


@pytest.fixture(scope="module")
def model(spark, examples):
    near_duplicates = [
        (-doc_id, f"{examples[0][1]} {doc_id}", 1) for doc_id in range(1, 150)
    ]
    labels = [
        (doc_id, label) for doc_id, _, label in examples[:600] + near_duplicates
    ] + [(700, None), (1_000, 0)]
    docs_df = corpus(
        spark, [*(row[:2] for row in examples + near_duplicates), (1_000, None)]
    )
    return toxicity.train_toxicity_model(docs_df, labelled(spark, labels))


@pytest.mark.parametrize("written", OBFUSCATED_SPELLINGS)
def test_restores_obfuscated_spellings(model, written):
    assert (
        model.decoder.restore(f"Bace {written}\nlomu")
        == f"bace {OBFUSCATED_SPELLINGS[written]} lomu"
    )


def test_preserves_numbers_punctuation_and_plain_words(model):
    text = "bace 1337 3.14 difo$$$ guha!! $5 | buffoon ..."
    assert model.decoder.restore(text) == text


def test_searchable_text_includes_parts_of_merged_tokens(model):
    assert (
        model.decoder.searchable("bace bl0ck head lomu")
        == "bace blockhead lomu block head"
    )


@pytest.mark.parametrize(
    "written", ["n1tw1t", "b.a.c.3", "l000mu", "d i f o", "1|!+", "ba\tn1t\twit"]
)
def test_viterbi_finds_minimum_cost_path(model, written):
    def compute_path_cost(path):
        total = sum(edge_cost for *_, edge_cost in path)
        context = 0
        for symbol in [symbol for decoded, symbol, _ in path if decoded] + [BOUNDARY]:
            ngram = context * SYMBOLS + symbol
            total += model.decoder.language_model[ngram] if ngram else 0
            context = ngram % SYMBOLS ** (ORDER - 1) if symbol else 0
        return total

    best_path = min(
        product(*deobfuscation.build_lattice(written)), key=compute_path_cost
    )
    assert model.decoder.decode(written) == "".join(
        decoded for decoded, *_ in best_path
    )


def test_ngram_counts_are_independent_of_chunk_size_and_probabilities_sum_to_one(
    monkeypatch,
):
    text = generate_text(random.Random(11), 300)
    ngram_counts = deobfuscation.count_grams([text, None, ""])
    monkeypatch.setattr(deobfuscation, "_CHARS_PER_COUNT", 7)
    assert (
        deobfuscation.count_grams([text]) == ngram_counts
    ).all() and ngram_counts.sum() == len(text) + 1
    assert np.allclose(
        np.exp(-deobfuscation.compute_surprisals(ngram_counts))
        .reshape(-1, SYMBOLS)
        .sum(axis=1),
        1,
        atol=1e-4,
    )


def test_classifies_held_out_documents_despite_toxic_near_duplicates_in_training(
    spark, examples, model
):
    scored_df = toxicity.with_toxicity(
        corpus(spark, [row[:2] for row in examples[600:]]), model
    )
    assert collect_sorted_rows(scored_df.filter("score >= 0.7"), "doc_id") == [
        (doc_id,) for doc_id, _, label in examples[600:] if label
    ]


def test_flags_obfuscated_insult_at_end_of_long_text_but_not_edge_case_texts(
    spark, model
):
    filler = generate_text(random.Random(12), 100_000)
    texts = [
        f"{filler} du11@rd",
        *OBFUSCATED_SPELLINGS,
        filler,
        "a1" * 30_000,
        "a" + "-" * 100_000,
        *EDGE_CASE_TEXTS,
    ]
    scored_rows = collect_sorted_rows(
        toxicity.with_toxicity(corpus(spark, enumerate(texts)), model),
        "doc_id",
        "score",
    )
    assert [doc_id for doc_id, score in scored_rows if score >= 0.7] == list(
        range(1 + len(OBFUSCATED_SPELLINGS))
    )
    assert len(scored_rows) == len(texts) and all(
        0 <= score <= 1 for _, score in scored_rows
    )


@pytest.mark.parametrize("stronger_words", [40, 3_500])
def test_learns_rare_insult_among_more_predictive_words(spark, stronger_words):
    rng = random.Random(13)
    base_texts = [
        " ".join(
            "".join(rng.sample(string.ascii_lowercase, 9))
            for _ in range(stronger_words)
        )
        for _ in range(2)
    ]
    toxic_texts = [
        f"{base_texts[doc_id % 2]}. {'nitwit.' * (doc_id < 6)} {doc_id}"
        for doc_id in range(20)
    ]
    texts = [*toxic_texts, *(generate_text(rng, 20) for _ in range(100))]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    model = toxicity.train_toxicity_model(
        corpus(spark, enumerate(texts)), labelled(spark, labels)
    )
    assert "nitwit" in model.lexicon.weights


def test_model_trained_without_labels_returns_neutral_score(spark):
    model = toxicity.train_toxicity_model(corpus(spark, []), labelled(spark, []))
    assert collect_sorted_rows(
        toxicity.with_toxicity(corpus(spark, [(1, "4ny t e x t")]), model), "score"
    ) == [(0.5,)]
    assert toxicity.with_toxicity(corpus(spark, []), model).isEmpty()
