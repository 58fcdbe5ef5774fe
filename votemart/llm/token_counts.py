"""Count tokens while skipping the byte-pair encoding (BPE) merges for most words.

A vocabulary string doesn't always encode to one token, because the merge order may segment it differently. Each
vocabulary string is therefore encoded once up front. Pre-tokens that match a known single-token string count as 1,
and only the rest go through the merges.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import product
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

# Split text after each word so that token counts can be cached per piece.
_SPLIT_PATTERN = re.compile(r"(?<=\S)(?=[ \n])")
# The same split for text normalised by sentencepiece, where U+2581 represents a space.
_NORMALISED_SPLIT_PATTERN = re.compile("(?<=[^▁])(?=▁)")
_PIECE_CACHE_SIZE = 1 << 19

# A sentencepiece model is a protocol buffer, in which later fields override earlier ones. These bytes are a
# normalizer_spec with no precompiled_charsmap, and with add_dummy_prefix and remove_extra_whitespaces off.
_IDENTITY_NORMALISER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

# Sample strings placed on either side of a split point to check that splitting doesn't change the token count.
_PROBES = ("ab", "A", "12", "?!", "'s", "é", "́", "語", " ", "\n", "")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, by default the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly one token as a standalone pre-token."""
    model = tokenizer.model
    vocab = {
        token.removesuffix(model.end_of_word_suffix or "")
        for token in tokenizer.get_vocab(False)
    }
    return frozenset(string for string in vocab if len(model.tokenize(string)) == 1)


@dataclass(frozen=True)
class TokenCounter:
    """Token counter matching a BPE tokenizer from the ``tokenizers`` library, without adding special tokens."""

    definition: str
    whole: frozenset[str]

    @classmethod
    def from_file(cls, path: str) -> TokenCounter:
        """Load a tokenizer's JSON file. Raises ``ValueError`` if its tokens can't be counted word by word."""
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(definition)
        if (
            not isinstance(tokenizer.model, models.BPE)
            or tokenizer.model.dropout
            or not tokenizer.pre_tokenizer
        ):
            raise ValueError(
                f"{path} is no deterministic BPE tokenizer with a pre-tokenizer"
            )
        counter = cls(definition, find_single_token_strings(tokenizer))
        probes = (*_PROBES, *counter._added[:32])
        if any(
            counter.count(text) != counter._encoded(text)
            for text in map("".join, product(probes, " \n", probes))
        ):
            raise ValueError(f"the tokens of {path} reach across the ends of words")
        return counter

    def __reduce__(self) -> tuple:
        return TokenCounter, (self.definition, self.whole)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _added(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def _encoded(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    @cached_property
    def _count_piece(self) -> Callable[[str], int]:
        normalizer = self._tokenizer.normalizer
        single_tokens = self.whole
        tokenize = self._tokenizer.model.tokenize
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        find_added_token = re.compile(
            "|".join(map(re.escape, self._added)) or "(?!)"
        ).search

        @lru_cache(maxsize=_PIECE_CACHE_SIZE)
        def count_piece(piece: str) -> int:
            normalised = normalizer.normalize_str(piece) if normalizer else piece
            if find_added_token(piece) or find_added_token(normalised):
                return self._encoded(piece)
            return sum(
                [
                    1 if word in single_tokens else len(tokenize(word))
                    for word, _ in pre_tokenize(normalised)
                ]
            )

        return count_piece

    def count(self, text: str | None) -> int:
        """Return the number of tokens in ``text``. A special token's literal string counts as that token."""
        return sum(map(self._count_piece, _SPLIT_PATTERN.split(text or "")))


@dataclass(frozen=True)
class SentencePieceCounter:
    """Token counter matching a sentencepiece model, without adding BOS and EOS tokens."""

    definition: bytes
    whole: frozenset[str]

    @classmethod
    def from_file(cls, path: str) -> SentencePieceCounter:
        """Load a model file. Raises ``ValueError`` if its tokens can't be counted word by word."""
        definition = Path(path).read_bytes()
        encoder = SentencePieceProcessor(
            model_proto=definition + _IDENTITY_NORMALISER_SPEC
        )
        vocab = [
            encoder.id_to_piece(token_id) for token_id in range(encoder.vocab_size())
        ]
        if any(map(_NORMALISED_SPLIT_PATTERN.search, vocab)):
            raise ValueError(f"the tokens of {path} reach across the ends of words")
        return cls(
            definition,
            frozenset(string for string in vocab if len(encoder.encode(string)) == 1),
        )

    def __reduce__(self) -> tuple:
        return SentencePieceCounter, (self.definition, self.whole)

    @cached_property
    def _normalise(self) -> Callable[[str], str]:
        return SentencePieceProcessor(model_proto=self.definition).normalize

    @cached_property
    def _count_word(self) -> Callable[[str], int]:
        single_tokens = self.whole
        encode = SentencePieceProcessor(
            model_proto=self.definition + _IDENTITY_NORMALISER_SPEC
        ).encode
        return lru_cache(maxsize=_PIECE_CACHE_SIZE)(
            lambda word: 1 if word in single_tokens else len(encode(word))
        )

    def count(self, text: str | None) -> int:
        """Return the number of tokens in ``text``. A control token's literal string is treated as ordinary text."""
        return sum(
            map(
                self._count_word,
                _NORMALISED_SPLIT_PATTERN.split(self._normalise(text or "")),
            )
        )


def load_counter(path: str) -> TokenCounter | SentencePieceCounter:
    """Load a token counter from a sentencepiece ``.model`` file, or otherwise from a ``tokenizers`` JSON file."""
    return (
        SentencePieceCounter if path.endswith(".model") else TokenCounter
    ).from_file(path)


def with_token_counts(
    docs: DataFrame, counter: TokenCounter | SentencePieceCounter
) -> DataFrame:
    """Add an ``n_tokens`` column, replacing any existing column of that name. Null and empty texts have 0 tokens."""
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)

    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_counter.value.count(text.as_py()) for text in texts], pa.int64()
        )

    return docs.withColumn("n_tokens", count_tokens(col("text").cast("string")))
