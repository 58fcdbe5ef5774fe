import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.building import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_text
from votemart.llm.token_counts import (
    TokenCounter,
    load_counter,
    tokenizer_path,
    find_single_token_strings,
    with_token_counts,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    " ",
    "\x1c",
    "\x85",
    "'s",
    "'LL",
    "é",
    "́",
    "ΑΣ",
    "İ",
    "2024",
    "the",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    "</w>",
    "<s>",
    "<0x0A>",
    "▁",
    "😀",
    "語",
]


@pytest.fixture(
    scope="module",
    params=["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"],
)
def both(request):
    """Return the counter under test and a reference counting function backed by the tokenizer library."""
    path = tokenizer_path(request.param)
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return load_counter(path), lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return load_counter(path), lambda text: len(
        tokenizer.encode(text or "", add_special_tokens=False)
    )


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=5)).map("".join)
)
def test_token_count_matches_library_for_arbitrary_text(both, text):
    counter, reference_count = both
    assert counter.count(text) == reference_count(text)


def test_corpus_token_counts_match_library(spark, both):
    counter, reference_count = both
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(13), 50_000),
        "x" * 100_000,
    ]
    counts_df = with_token_counts(corpus(spark, enumerate(texts)), counter)
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(map(reference_count, texts))
    )
    assert with_token_counts(corpus(spark, []), counter).isEmpty()


def test_single_token_strings_exclude_entries_unreachable_by_merges():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    assert find_single_token_strings(tokenizer) == set(vocabulary) - {"abc"}


def test_rejects_tokenizer_that_merges_across_word_boundaries(tmp_path):
    tokenizer = Tokenizer(models.BPE({"A": 0, " ": 1, "A ": 2}, [("A", " ")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Digits()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    with pytest.raises(ValueError, match="across the ends of words"):
        TokenCounter.from_file(str(tmp_path / "tokenizer.json"))
