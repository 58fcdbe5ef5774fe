"""Learn a lexicon of toxic words and use it to estimate the probability that a text is toxic.

A few words can make a document toxic regardless of its length, so only the highest-weighted words are scored. A word's
weight is the largest log odds ratio among its *markers*: the word itself, or a stem followed by one "?" wildcard per
optional suffix letter.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np

MIN_STEM, MAX_WORD, ENDINGS = 3, 40, (2, 4)
WORDS_SCORED = 3

# A marker is redundant if one higher-ranked word covers at least this fraction of its toxic documents, unless its
# remaining toxic documents number at least _MIN_OWN_DOCUMENTS and outnumber its clean documents.
_REDUNDANT_SHARE, _MIN_OWN_DOCUMENTS = 0.8, 5
_PSEUDO_DOCUMENTS = 0.25
_PRIOR_STRENGTH = 2.0
_NEWTON_STEPS = 200
_WORD_PATTERN = re.compile(r"[^\W\d_]+")

# Maps each marker to its (toxic, clean) document frequencies.
Counts = Mapping[str, tuple[int, int]]


def extract_distinct_words(text: str) -> set[str]:
    """Return the distinct words in a text, where a word is a sequence of letters."""
    return set(_WORD_PATTERN.findall(text))


@lru_cache(maxsize=1 << 16)
def markers_of(word: str) -> tuple[str, ...]:
    """Return a word and its stem patterns. Words longer than ``MAX_WORD`` letters have no markers."""
    if len(word) > MAX_WORD:
        return ()
    splits = (
        (end, max_suffix)
        for max_suffix in ENDINGS
        for end in range(max(len(word) - max_suffix, MIN_STEM), len(word) + 1)
    )
    return (word, *(word[:end] + "?" * max_suffix for end, max_suffix in splits))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _build_features(weights: Sequence[float]) -> list[float]:
    return [
        1.0,
        *sorted([*weights, *[0.0] * WORDS_SCORED], reverse=True)[:WORDS_SCORED],
    ]


@dataclass(frozen=True)
class Lexicon:
    """Marker weights, and logistic regression coefficients (intercept first) for a text's top word weights."""

    weights: Mapping[str, float]
    coefficients: Sequence[float] = ()

    @cached_property
    def _beginnings(self) -> frozenset[str]:
        return frozenset(marker[:MIN_STEM] for marker in self.weights)

    def find(self, text: str) -> list[tuple[str, float]]:
        """Return (word, weight) for the words that match a marker, in descending order of weight.

        Exact matches appear once per occurrence, up to ``WORDS_SCORED`` times. Stem-only matches appear once.
        """
        prefixes, matches = self._beginnings, []
        counts = Counter(_WORD_PATTERN.findall(text))
        for word in [word for word in counts if word[:MIN_STEM] in prefixes]:
            if weights := [
                self.weights[marker]
                for marker in markers_of(word)
                if marker in self.weights
            ]:
                matches += [(word, max(weights))] * (
                    min(counts[word], WORDS_SCORED) if word in self.weights else 1
                )
        return sorted(matches, key=lambda entry: (-entry[1], entry[0]))

    def score(self, matches: Sequence[tuple[str, float]]) -> float:
        """Return the probability that a text is toxic, given its matches from ``find``."""
        return float(
            _sigmoid(
                np.dot(
                    _build_features([weight for _, weight in matches]),
                    self.coefficients,
                )
            )
        )


def select_informative_markers(
    candidates: Iterable[tuple[str, Sequence[int], int]],
) -> Counts:
    """Drop markers made redundant by one higher-ranked word, such as rare words in a cluster of toxic near-duplicates.

    Each candidate is (marker, keys of all its toxic documents, clean document count). Candidates must be ordered with
    words before stems, then from best to worst. Only the selected markers are held in memory.
    """
    selected = {}
    selected_words_by_doc = defaultdict(list)
    for marker, doc_keys, n_clean in candidates:
        cooccurrences = Counter(
            word for key in doc_keys for word in selected_words_by_doc[key]
        )
        top_word, overlap = (
            cooccurrences.most_common(1)[0] if cooccurrences else ("", 0)
        )
        n_toxic = len(doc_keys)
        if overlap < _REDUNDANT_SHARE * n_toxic or n_toxic - overlap >= max(
            _MIN_OWN_DOCUMENTS, n_clean + 1
        ):
            selected[marker] = n_toxic, n_clean
            for key in () if "?" in marker else doc_keys:
                selected_words_by_doc[key].append(marker)
        elif marker.rstrip("?") == top_word and n_clean == selected[top_word][1]:
            selected[marker] = n_toxic, n_clean
    return selected


@dataclass(frozen=True)
class MarkerStats:
    """Document frequencies of the selected markers in a sample whose toxic fraction is ``base_rate``."""

    counts: Counts
    base_rate: float

    def _weight(self, n_toxic: int, n_clean: int) -> float:
        rate = self.base_rate
        return math.log(
            (n_toxic / rate + _PSEUDO_DOCUMENTS)
            / (n_clean / (1 - rate) + _PSEUDO_DOCUMENTS)
        )

    @cached_property
    def lexicon(self) -> Lexicon:
        """The lexicon with marker weights but no fitted regression coefficients."""
        return Lexicon(
            {
                marker: self._weight(*self.counts[marker])
                for marker in sorted(self.counts)
            }
        )

    def features(self, text: str, label: int) -> list[float]:
        """Build features from a sampled text's top word weights, using leave-one-out counts to avoid label leakage."""

        def leave_one_out_weight(word: str) -> float:
            marker_counts = (
                self.counts[marker]
                for marker in markers_of(word)
                if marker in self.counts
            )
            return max(
                self._weight(n_toxic - label, n_clean - (1 - label))
                for n_toxic, n_clean in marker_counts
            )

        return _build_features(
            [leave_one_out_weight(word) for word, _ in self.lexicon.find(text)]
        )


def fit_lexicon(
    stats: MarkerStats, feature_rows: Sequence[Sequence[float]], labels: Sequence[int]
) -> Lexicon:
    """Fit the logistic regression to the sampled documents' ``features`` and labels.

    Coefficients are initialized from naive Bayes and L2-regularized towards it. Word coefficients are constrained to
    be non-negative, so an additional word never lowers a score.
    """
    base_rate = stats.base_rate
    features = np.reshape(feature_rows, (len(feature_rows), WORDS_SCORED + 1))
    coefficients = prior = np.array(
        [math.log(base_rate / (1 - base_rate)), *[1.0] * WORDS_SCORED]
    )
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (probs - labels) + _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1, 10 * np.abs(step).max())
        coefficients[1:] = coefficients[1:].clip(min=0)
    return Lexicon(stats.lexicon.weights, coefficients.tolist())
