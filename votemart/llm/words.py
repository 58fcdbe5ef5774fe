"""Word tokenization and n-gram hashing. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to uint64 values. Different seeds give uncorrelated results."""
    mixed = values + np.uint64((seed + 1) * GOLDEN_GAMMA % 2**64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def fingerprints(strings: pa.Array) -> np.ndarray:
    """Return the 128-bit hash of each string as two 64-bit columns. Each distinct string is hashed once."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, distinct)), "<u8")
    return digests.reshape(-1, 2).take(encoded.indices.to_numpy(), axis=0)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as a flat array of words and a word count per text."""

    values: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize ``texts``. A null text has no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
        text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        return cls(
            tokens.flatten().filter(is_word),
            np.bincount(text_indices, minlength=len(texts)),
        )

    @property
    def starts(self) -> np.ndarray:
        """The offset of each text's first word in ``values``."""
        return np.cumsum(self.counts) - self.counts

    def window_hashes(
        self, width: int, window_counts: np.ndarray, lanes: int
    ) -> np.ndarray:
        """Hash the first ``window_counts[i]`` windows of ``width`` words in text i to ``lanes`` (1 or 2) x 64 bits.

        A window that extends past the end of its text is truncated.
        """
        padded_starts = self.starts + np.arange(len(self.counts)) * width
        length = len(self.values) + len(self.counts) * width
        padded = np.zeros((length + width, lanes), np.uint64)
        padded[concat_ranges(padded_starts, self.counts)] = fingerprints(self.values)[
            :, :lanes
        ]
        hashes = padded[:length].copy()
        for offset in range(1, width):
            hashes *= np.uint64(GOLDEN_GAMMA)
            hashes += padded[offset : length + offset]
        return mix64(hashes.take(concat_ranges(padded_starts, window_counts), axis=0))
