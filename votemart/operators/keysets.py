"""Semi and anti joins against a key set of known size."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from votemart.operators.skew import (
    broadcast_if_small,
    get_broadcast_threshold,
    fits_broadcast,
    join_dimension,
)
from votemart.session import materialize_with_count

# Each Bloom filter row holds an index and a 64-bit word. Exceeding the maximum keys per word gives too many false positives.
_BYTES_PER_WORD = 16
_FEWEST_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 32


@dataclass(frozen=True)
class KeySet:
    """A set of at most ``count`` distinct ``keys``, whose column names match the tables being filtered.

    Keys within the session's broadcast threshold are broadcast, so the table is scanned but not shuffled.
    """

    keys: DataFrame
    count: int
    sifts: bool = False

    @classmethod
    def of(cls, keys: DataFrame) -> KeySet:
        """Build a key set by deduplicating and materializing ``keys``."""
        return cls(*materialize_with_count(keys.distinct()))

    def named(self, *columns: str) -> KeySet:
        """Return a copy with the key columns renamed to match another table."""
        return replace(self, keys=self.keys.toDF(*columns))

    def sifting(self) -> KeySet:
        """Return a copy with Bloom filtering enabled, for tables in which most rows don't match.

        If the keys are too large to broadcast, a Bloom filter that fits the threshold is broadcast instead, and
        only the rows that pass it are shuffled for the exact join.
        """
        return replace(self, sifts=True)

    def keep(self, df: DataFrame, spread_by: str | None = None) -> DataFrame:
        """Return the rows that match a key (semi join). Pass a ``spread_by`` column if the keys may be skewed."""
        candidates, _ = self._sift(df)
        return self._join(candidates, "left_semi", spread_by)

    def drop(self, df: DataFrame, spread_by: str | None = None) -> DataFrame:
        """Return the rows that match no key (anti join). Pass a ``spread_by`` column if the keys may be skewed."""
        candidates, non_candidates = self._sift(df)
        unmatched = self._join(candidates, "left_anti", spread_by)
        return (
            unmatched
            if non_candidates is None
            else non_candidates.unionByName(unmatched)
        )

    def _sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split into possible matches and definite non-matches, or return ``(df, None)`` if a Bloom filter wouldn't help."""
        key_cols = self.keys.columns
        max_words = int(get_broadcast_threshold(df.sparkSession) // _BYTES_PER_WORD)
        num_words = min(max_words, self.count // _FEWEST_KEYS_PER_WORD)
        if (
            not self.sifts
            or self.count >= num_words * _MOST_KEYS_PER_WORD
            or fits_broadcast(self.keys, self.count)
        ):
            return df, None
        # Equal values of different types have different hashes.
        if df.select(*key_cols).dtypes != self.keys.dtypes:
            return df, None
        hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in key_cols)})"
        word_index = expr(f"shiftrightunsigned({hash_sql}, 18) % {num_words}")
        mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
                for shift in (0, 6, 12)
            )
        )
        bloom_filter = broadcast(
            self.keys.groupBy(word_index.alias("_word")).agg(
                bit_or(mask).alias("_bits")
            )
        )
        might_match = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        return df.join(bloom_filter, might_match, "left_semi"), df.join(
            bloom_filter, might_match, "left_anti"
        )

    def _join(self, df: DataFrame, how: str, spread_by: str | None) -> DataFrame:
        key_cols = self.keys.columns
        if spread_by:
            joined = join_dimension(
                df,
                self.keys,
                key_cols,
                spread_by=spread_by,
                how=how,
                dimension_rows=self.count,
            )
        else:
            joined = df.join(broadcast_if_small(self.keys, self.count), key_cols, how)
        return joined.select(*df.columns)


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large table to ``keys`` before joining a batch to it. A broadcastable table is returned unchanged."""
    return table if fits_broadcast(table) else KeySet.of(keys).keep(table)
