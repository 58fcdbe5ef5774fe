"""Restore words obfuscated by leetspeak, spacing or repetition using a noisy channel model.

Each observed character has several candidate outputs: itself, a lookalike letter, or a deletion. The candidates form
a lattice whose arcs cost more the less likely they are. The Viterbi algorithm finds the path that minimises the sum of
these channel costs and the surprisal under a character-level language model.
"""

from __future__ import annotations

import re
import string
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cache, cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# Maps each leetspeak digit or symbol to the letters it can replace.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}
# The soft hyphen and zero-width characters, which split a word invisibly.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
SEPARATORS = " .-_*" + INVISIBLE
# Lattice marker for whitespace that is a likely word boundary. A plain space separates spaced-out letters.
GAP = "\t"

# Channel costs in nats. An unchanged character has zero cost. Double letters are common in normal spelling, so
# deleting the second character of a run costs more than deleting any later one.
LOOKALIKE_COST = 1.0
SEPARATOR_COST = 0.5
DOUBLING_COST = 3.5
REPEAT_COST = 0.3
# Surprisal threshold, in nats, above which a double letter indicates obfuscation.
ODD_DOUBLING = 2 * DOUBLING_COST
# Gaps are also common in normal text, so they use the same cost and threshold as double letters.
GAP_COST, ODD_GAP = DOUBLING_COST, ODD_DOUBLING

# The language model uses within-word n-grams of ORDER symbols: a boundary, a to z, any other letter, or any digit.
ORDER = 4
BOUNDARY = 0
OTHER_LETTER = 27
DIGIT = 28
SYMBOLS = 29
_CONTEXTS, _WORD_START = SYMBOLS ** (ORDER - 1), 0

_LETTER = r"[^\W\d_]"
_SIGNS = re.escape("".join(LOOKALIKES))
_PART = rf"[\w{_SIGNS}]"
# Three or more single characters separated by whitespace.
_SPACED = re.compile(
    rf"(?P<before>[\s(\"])(?P<run>{_PART}\s++{_PART}(?:\s++{_PART})+)(?!{_PART})"
)
_WHITE_SPACE = re.compile(r"\s+")
# Obfuscation patterns within a word. A word with no match and no unlikely double letter is left unchanged.
_DISGUISED = re.compile(
    rf"{_LETTER}(?:[{_SIGNS}]|[{re.escape(SEPARATORS)}]+{_PART})|[{_SIGNS}]{_LETTER}|({_LETTER})\1\1"
)
_DOUBLED = re.compile(rf"({_LETTER})\1")
_OPENING = "".join(char for char in string.punctuation if char not in LOOKALIKES)
_CLOSING = _OPENING + "!"

_CACHED_TOKENS = 1 << 18
_CACHED_STRETCHES = 1 << 14
_CHARS_PER_COUNT = 1 << 20


@cache
def _symbol_table() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    table = np.select(
        [np.strings.isalpha(characters), np.strings.isdigit(characters)],
        [OTHER_LETTER, DIGIT],
        BOUNDARY,
    )
    for letters in (string.ascii_lowercase, string.ascii_uppercase):
        table[[ord(letter) for letter in letters]] = np.arange(1, 27)
    return table.astype(np.int32)


def count_grams(texts: Iterable[str | None]) -> np.ndarray:
    """Count the occurrences of each n-gram of ``ORDER`` symbols in ``texts``."""
    counts = np.zeros(SYMBOLS**ORDER, np.int64)
    for text in filter(None, texts):
        padded = " " * (ORDER - 1) + text + " "
        for start in range(0, len(text) + 1, _CHARS_PER_COUNT):
            chunk = padded[start : start + _CHARS_PER_COUNT + ORDER - 1]
            symbols = _symbol_table().take(
                np.frombuffer(chunk.encode("utf-32-le"), "<u4")
            )
            grams = symbols[: 1 - ORDER]
            for offset in range(1, ORDER):
                grams = grams * SYMBOLS + symbols[offset : offset + len(grams)]
            np.add.at(counts, grams, 1)
    return counts


def compute_surprisals(counts: np.ndarray) -> np.ndarray:
    """Compute -log P(last symbol | within-word context), with Witten-Bell interpolation of lower-order contexts."""
    counts = counts.copy()
    for prefix_length in range(1, ORDER - 1):
        after_boundary = counts.reshape(SYMBOLS**prefix_length, SYMBOLS, -1)[
            :, BOUNDARY
        ]
        after_boundary[0], after_boundary[1:] = after_boundary.sum(axis=0), 0
    counts[_WORD_START * SYMBOLS + BOUNDARY] = 0
    probabilities = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        gram_counts = counts.reshape(-1, *[SYMBOLS] * order).sum(axis=0)
        backoff = (gram_counts > 0).sum(axis=-1, keepdims=True) + 1
        probabilities = (gram_counts + backoff * probabilities) / (
            gram_counts.sum(axis=-1, keepdims=True) + backoff
        )
    return -np.log(probabilities).astype(np.float32).ravel()


def train_language_model(docs: DataFrame) -> np.ndarray:
    """Compute n-gram surprisals over all texts in ``docs``, collecting at most ``SYMBOLS ** ORDER`` counts."""

    def count_partition_grams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = count_grams(
            text.as_py() for batch in batches for text in batch["text"]
        )
        grams = np.flatnonzero(counts)
        yield pa.record_batch({"gram": grams, "count": counts[grams]})

    partial_counts = docs.select(col("text").cast("string").alias("text")).mapInArrow(
        count_partition_grams, "gram long, count long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(SYMBOLS**ORDER, np.int64)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return compute_surprisals(counts)


Arc = tuple[str, int, float]


@lru_cache(maxsize=4_096)
def _build_arcs(character: str, repeats: int) -> tuple[Arc, ...]:
    arcs = [
        (character, 0.0),
        *((letter, LOOKALIKE_COST) for letter in LOOKALIKES.get(character, "")),
    ]
    if character in SEPARATORS:
        arcs.append(("", SEPARATOR_COST))
    elif character == GAP:
        arcs.append(("", GAP_COST))
    elif repeats:
        arcs.append(("", DOUBLING_COST if repeats == 1 else REPEAT_COST))
    return tuple(
        (output, int(_symbol_table()[ord(output)]) if output else BOUNDARY, cost)
        for output, cost in arcs
    )


def build_lattice(observed: str) -> Iterator[tuple[Arc, ...]]:
    """Yield the candidate arcs for each character as (output text, output symbol, channel cost) tuples."""
    previous, repeats = None, 0
    for character in observed:
        previous, repeats = character, (
            min(repeats + 1, 2) if character == previous else 0
        )
        yield _build_arcs(character, repeats)


class Decoder:
    """Deobfuscates text using a language model and a bounded LRU cache of decoded tokens."""

    def __init__(self, language_model: np.ndarray) -> None:
        self.language_model = language_model

    def __reduce__(self) -> tuple:
        return Decoder, (self.language_model,)

    def decode(self, observed: str) -> str:
        """Return the most likely decoding of a word or a run of spaced-out characters."""
        return "".join(self._best_reads(observed))

    def _best_reads(self, observed: str) -> list[str]:
        """Return the output for each character along the minimum-cost (Viterbi) path."""
        surprisal = memoryview(self.language_model)
        paths: dict[int, tuple[float, tuple | None]] = {_WORD_START: (0.0, None)}
        for arcs in build_lattice(observed):
            paths, previous_paths = {}, paths
            for context, (path_cost, backpointer) in previous_paths.items():
                for output, symbol, arc_cost in arcs:
                    total, state = path_cost + arc_cost, context
                    if output and (symbol != BOUNDARY or context != _WORD_START):
                        gram = context * SYMBOLS + symbol
                        total = total + surprisal[gram]
                        state = _WORD_START if symbol == BOUNDARY else gram % _CONTEXTS
                    if state not in paths or total < paths[state][0]:
                        paths[state] = (total, (output, backpointer))

        def get_final_cost(context: int) -> float:
            return paths[context][0] + (
                0 if context == _WORD_START else surprisal[context * SYMBOLS + BOUNDARY]
            )

        outputs = []
        backpointer = paths[min(paths, key=get_final_cost)][1]
        while backpointer:
            output, backpointer = backpointer
            outputs.append(output)
        return outputs[::-1]

    def _has_odd_doubling(self, word: str) -> bool:
        symbols = memoryview(_symbol_table())
        surprisal = memoryview(self.language_model)
        for match in _DOUBLED.finditer(word):
            gram = _WORD_START
            for character in word[max(match.end() - ORDER, 0) : match.end()]:
                symbol = symbols[ord(character)]
                gram = _WORD_START if symbol == BOUNDARY else gram * SYMBOLS + symbol
            if surprisal[gram] > ODD_DOUBLING:
                return True
        return False

    def _decode_token(self, token: str) -> str:
        """Decode the word in a token, preserving surrounding punctuation and trailing symbol runs such as "$$$"."""
        if token.rstrip(_CLOSING).isalpha() and not _DOUBLED.search(token):
            return token
        has_symbol_suffix = not token[-1].isalnum() and token.endswith(token[-1] * 3)
        word = (
            (token.rstrip(token[-1]) if has_symbol_suffix else token)
            .rstrip(_CLOSING)
            .lstrip(_OPENING)
        )
        is_obfuscated = _DISGUISED.search(word) or self._has_odd_doubling(word)
        return token.replace(word, self.decode(word), 1) if is_obfuscated else token

    def _decode_run(self, match: re.Match) -> str:
        """Decode a spaced-out run. If most gaps have the minimum width, treat wider ones as likely word boundaries."""
        widths = sorted(map(len, _WHITE_SPACE.findall(match["run"])))
        max_letter_spacing = (
            widths[0] if widths[len(widths) // 2] == widths[0] else widths[-1]
        )
        run = _WHITE_SPACE.sub(
            lambda gap: " " if len(gap[0]) <= max_letter_spacing else GAP, match["run"]
        )
        return match["before"] + self.decode(run)

    def _decode_stretch(self, observed: str) -> tuple[str, tuple[str, ...]]:
        """Jointly decode a span of tokens and their gaps. Also return any merged tokens, each decoded individually."""
        outputs = self._best_reads(observed)
        words = []
        merged_tokens = []
        for gap, end in pairwise(
            [
                -1,
                *(i for i, output in enumerate(outputs) if output == GAP),
                len(observed),
            ]
        ):
            decoded_tokens = list(
                map(self._restore_token, observed[gap + 1 : end].split(GAP))
            )
            words.append(
                "".join(outputs[gap + 1 : end])
                if len(decoded_tokens) > 1
                else decoded_tokens[0]
            )
            merged_tokens += decoded_tokens if len(decoded_tokens) > 1 else ()
        return " ".join(words), tuple(merged_tokens)

    def _surprises(self, contexts: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return each symbol's surprisal, treating each column of ``rows`` as a sequence that follows its context."""
        grams = np.empty_like(rows)
        for gram, symbols in zip(grams, rows):
            np.add(contexts * SYMBOLS, symbols, out=gram)
            contexts = gram % _CONTEXTS * (symbols != BOUNDARY)
        return self.language_model.take(grams) * (grams != _WORD_START)

    def _doubtful_stretches(self, text: str) -> list[list[int]]:
        """Return the first and last token index of each span of single-spaced text whose gaps may split a word.

        A gap is ambiguous if it separates two short tokens, if removing it lowers the cost, or if the surrounding
        characters have high surprisal. The model's context extends past a short token, so the last two conditions
        propagate to the gap on its other side.
        """
        padding = "." * (ORDER - 1)
        codes = np.frombuffer(f"{padding}{text}{padding}".encode("utf-32-le"), "<u4")
        gaps = np.flatnonzero(codes == ord(" "))
        windows = _symbol_table().take(
            codes.take(gaps + np.arange(1 - ORDER, ORDER)[:, None])
        )
        contexts = _WORD_START
        for symbols in windows[: ORDER - 1]:
            contexts = (contexts * SYMBOLS + symbols) * (symbols != BOUNDARY)
        with_gap = self._surprises(contexts, windows[ORDER - 1 :])
        no_gap = self._surprises(contexts, windows[ORDER:])
        is_unlikely = (with_gap.max(axis=0) > ODD_GAP) | (
            with_gap.sum(axis=0) > no_gap.sum(axis=0) + GAP_COST
        )
        is_short = (
            np.diff(
                np.concatenate([[len(padding) - 1], gaps, [len(padding) + len(text)]])
            )
            < ORDER
        )
        group_ids = np.cumsum(~is_short[:-1])
        is_ambiguous = (np.bincount(group_ids, is_unlikely)[group_ids] > 0) | (
            is_short[:-1] & is_short[1:]
        )
        return (
            np.flatnonzero(np.diff(np.concatenate([[False], is_ambiguous, [False]])))
            .reshape(-1, 2)
            .tolist()
        )

    @cached_property
    def _restore_token(self) -> Callable[[str], str]:
        return lru_cache(maxsize=_CACHED_TOKENS)(self._decode_token)

    @cached_property
    def _restore_stretch(self) -> Callable[[str], tuple[str, tuple[str, ...]]]:
        return lru_cache(maxsize=_CACHED_STRETCHES)(self._decode_stretch)

    def _restore_with_parts(self, text: str | None) -> list[str]:
        tokens = _SPACED.sub(self._decode_run, " " + (text or "").lower()).split()
        words = list(map(self._restore_token, tokens))
        segments = []
        merged_tokens = []
        cursor = 0
        for first, last in self._doubtful_stretches(" ".join(words)):
            decoded_span, merged_in_span = self._restore_stretch(
                GAP.join(tokens[first : last + 1])
            )
            segments += [*words[cursor:first], decoded_span]
            merged_tokens += merged_in_span
            cursor = last + 1
        return [" ".join(segments + words[cursor:]), *merged_tokens]

    def restore(self, text: str | None) -> str:
        """Return the deobfuscated text, lowercased and single-spaced. Null is treated as an empty string."""
        return self._restore_with_parts(text)[0]

    def searchable(self, text: str | None) -> str:
        """Return the restored text followed by the tokens merged in it, so an incorrect merge cannot hide a word."""
        return " ".join(self._restore_with_parts(text))
