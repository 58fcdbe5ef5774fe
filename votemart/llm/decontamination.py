"""Detect benchmark contamination by approximate matching with a q-gram filter (Rasmussen, Stoye and Myers, 2006).

By the q-gram lemma, a passage of m characters that matches with at most k edits shares at least m + 1 - q (k + 1)
q-grams with the matched text, all on k + 1 adjacent diagonals. Shared q-grams are therefore counted in overlapping
diagonal bands, and only hits in bands that reach this threshold are extended to local alignments. A passage may start
at any character of a benchmark item, and the filter has no false negatives.

Texts are lowercased before comparison, and each run of non-alphanumeric characters is collapsed to a single space.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    lit,
    pmod,
    struct,
    xxhash64,
)

from votemart.llm.words import concat_ranges
from votemart.operators.frames import union_all
from votemart.operators.skew import join_dimension
from votemart.session import materialize_with_count, materialize_with_metric

# Benchmark text per broadcast index, in multiples of the minimum passage length. Each task holds at most one index.
PASSAGES_PER_INDEX = 30_000

# Items and documents use different delimiters so that a match cannot extend past the end of either.
_SPACE, _ITEM_END = ord(" "), "\1"
_PASSAGES_PER_SECTION = 40
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_SCREEN_BITS = 22
_CHARS_PER_SEARCH = 1 << 18
_HITS_PER_SEARCH = 1 << 21
_SEEDS_PER_ALIGNMENT = 2_048
_CHARS_PER_COMPARISON = 64
_LEAKS = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "edits": pa.int64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)
_LEAKS_DDL = "array<struct<item_id: long, edits: long, start: long, end: long>>"


@dataclass(frozen=True)
class MatchRule:
    """Thresholds that determine whether a document leaks a benchmark item.

    A passage is any substring of an item with at least ``passage_chars`` characters, or the whole item if it is
    shorter. An item is leaked if a passage matches with at most ``edit_rate`` edits per character. The default length
    corresponds to 13 short words. Items shorter than ``min_chars`` are ignored because they would match by chance.
    """

    passage_chars: int = 50
    edit_rate: float = 0.08
    min_chars: int = 30

    def __post_init__(self) -> None:
        if not (0 <= self.edit_rate < 1 and 1 <= self.min_chars <= self.passage_chars):
            raise ValueError(
                "need 0 <= edit_rate < 1 and 1 <= min_chars <= passage_chars"
            )

    def budget(self, length: int | np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for a passage of the given length."""
        return np.floor(length * self.edit_rate + 1e-9).astype(np.int64)

    def deciding_lengths(self, item_chars: int) -> np.ndarray:
        """Return the passage lengths sufficient to detect a leak: if a longer passage matches, so does half of it."""
        return np.arange(
            min(item_chars, self.passage_chars),
            min(item_chars + 1, 2 * self.passage_chars),
        )

    def sections(self, item: str | None) -> list[str]:
        """Normalise an item and split it, if very long, into sections whose overlap covers all ``deciding_lengths``."""
        text = normalise(item)[0].tobytes().decode("utf-32-le").strip()
        size = _PASSAGES_PER_SECTION * self.passage_chars
        overlap = 2 * self.passage_chars
        starts = (
            range(0, max(len(text) - overlap, 1), size - overlap)
            if len(text) >= self.min_chars
            else []
        )
        return [text[start : start + size] for start in starts]


@cache
def _case_folding_table() -> np.ndarray:
    """Build a lookup table that maps alphanumeric code points to lowercase and all others to a space."""
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = codes.view("<U1")
    folded = np.where(np.strings.isalnum(characters), codes, _SPACE).astype("<u4")
    upper = np.flatnonzero(np.strings.isupper(characters) & (folded != _SPACE))
    folded[upper] = [ord(chr(code).lower()[0]) for code in upper]
    return folded


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def normalise(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised code points of a text and a mask of the original characters that were retained."""
    codes = _case_folding_table().take(_code_points(text or ""))
    keep_mask = codes != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    return codes[keep_mask], keep_mask


def _gram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """Hash every q-gram along the last axis. Collisions only add candidate bands for the alignment to verify."""
    count = max(codes.shape[-1] - q + 1, 0)
    hashes = np.zeros((*codes.shape[:-1], count), np.uint32)
    for offset in range(q):
        hashes += codes[..., offset : offset + count]
        hashes *= _GRAM_MULTIPLIER
    return hashes


class PassageIndex:
    """A q-gram index over item ``sections``, with q chosen so that the lemma's bound is positive for every passage."""

    def __init__(
        self, item_ids: Sequence[int | None], sections: Sequence[str], rule: MatchRule
    ) -> None:
        self.item_ids, self.rule = list(item_ids), rule
        self.lengths = np.array([len(section) for section in sections])
        self.starts = np.cumsum(self.lengths + 1) - self.lengths
        self.codes = _code_points(_ITEM_END.join(["", *sections, ""]))

        sizes, size_indices = np.unique(
            self.lengths.clip(max=2 * rule.passage_chars), return_inverse=True
        )
        lemma_params = [
            (lengths, rule.budget(lengths) + 1)
            for lengths in map(rule.deciding_lengths, sizes)
        ]
        largest_qs = [int((lengths // runs).min()) for lengths, runs in lemma_params]
        # At the largest q, a single random q-gram hit can be enough to reach the threshold.
        self.q = max(min(*largest_qs, largest_qs[-1] - 1), 1)
        self.bounds = np.array(
            [(lengths + 1 - self.q * runs).min() for lengths, runs in lemma_params]
        )[size_indices]
        self.stride = int(lemma_params[-1][1].max())
        # Upper bound on the text spanned by a match, for any passage length in ``deciding_lengths``.
        self.reach = int(sizes[-1]) + self.stride

        offsets = concat_ranges(self.starts, self.lengths - self.q + 1)
        hashes = _gram_hashes(self.codes, self.q)[offsets]
        order = np.argsort(hashes)
        self.owners = np.repeat(
            np.arange(len(sections), dtype=np.int32), self.lengths - self.q + 1
        )[order]
        self.offsets = offsets[order].astype(np.int32)
        self.grams, first_indices = np.unique(hashes[order], return_index=True)
        self.firsts = np.append(first_indices, len(order)).astype(np.int32)
        self.screen = np.zeros(1 << _SCREEN_BITS, bool)
        self.screen[self.grams >> (32 - _SCREEN_BITS)] = True

    def _shared_grams(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and IDs of the indexed q-grams found in ``codes``."""
        hashes = _gram_hashes(codes, self.q)
        positions = np.flatnonzero(self.screen.take(hashes >> (32 - _SCREEN_BITS)))
        gram_ids = np.searchsorted(self.grams, hashes[positions]).clip(
            max=len(self.grams) - 1
        )
        is_match = self.grams[gram_ids] == hashes[positions]
        return positions[is_match], gram_ids[is_match]

    def _seeds(
        self, positions: np.ndarray, gram_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield arrays of (section, offset, position) alignment seeds.

        There is one seed per run of consecutive q-grams in each band, two strides wide, that reaches its threshold.
        """
        sizes = self.firsts[gram_ids + 1] - self.firsts[gram_ids]
        if (
            sizes.sum() > _HITS_PER_SEARCH
            and positions[-1] - positions[0] > 4 * self.reach
        ):
            midpoint = (positions[0] + positions[-1]) // 2
            for half_mask in (positions < midpoint + self.reach, positions >= midpoint):
                yield from self._seeds(positions[half_mask], gram_ids[half_mask])
            return
        hits = concat_ranges(self.firsts[gram_ids], sizes)
        diagonals = np.repeat(positions, sizes) - self.offsets[hits]
        hit_bins = (
            self.owners[hits].astype(np.int64) << 32
            | (diagonals + len(self.codes)) // self.stride
        )
        bins, counts = np.unique(hit_bins, return_counts=True)
        counts[:-1] += np.where(np.diff(bins) == 1, counts[1:], 0)
        candidate_bands = bins[counts >= self.bounds[bins >> 32]]
        if len(candidate_bands):
            band = candidate_bands.take(
                np.searchsorted(candidate_bands, hit_bins - 1), mode="clip"
            )
            selected = np.flatnonzero((band <= hit_bins) & (hit_bins <= band + 1))
            selected = selected[
                np.lexsort((self.offsets[hits[selected]], diagonals[selected]))
            ]
            sections = self.owners[hits[selected]]
            offsets = self.offsets[hits[selected]]
            diagonals = diagonals[selected]
            is_run_start = np.append(
                True, (np.diff(offsets) != 1) | (np.diff(diagonals) != 0)
            )
            yield np.column_stack([sections, offsets, offsets + diagonals])[
                is_run_start
            ]

    def _agreeing(
        self, codes: np.ndarray, offsets: np.ndarray, positions: np.ndarray, step: int
    ) -> np.ndarray:
        """Return the exact match length from each (index offset, text position) pair in direction ``step``."""
        lengths = np.zeros(len(offsets), np.int64)
        active = np.arange(len(offsets))
        width = 1
        while len(active):
            deltas = step * (lengths[active] + np.arange(width)[:, None])
            expected = self.codes.take(offsets[active] + deltas, mode="clip")
            is_match = np.logical_and.accumulate(
                expected == codes.take(positions[active] + deltas, mode="clip")
            )
            lengths[active] += is_match.sum(axis=0)
            active = active[is_match[-1]]
            width = min(8 * width, _CHARS_PER_COMPARISON)
        return lengths

    def _extend(
        self, codes: np.ndarray, seeds: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the section and text lengths of the longest extension in direction ``step``, per edit count and seed.

        Only the furthest-reaching point on each diagonal of the band is kept (Ukkonen, 1985).
        """
        sections, offsets, positions = seeds.T
        limit = (
            offsets - self.starts[sections]
            if step < 0
            else self.starts[sections] + self.lengths[sections] - offsets
        )
        furthest = np.zeros((1, len(seeds)), np.int64)
        section_lengths = []
        text_lengths = []
        for edits in range(self.stride):
            shifts = np.arange(-edits, edits + 1)[:, None]
            deltas = step * furthest - (step < 0)
            cursors = (offsets + deltas).ravel(), (
                positions + deltas + step * shifts
            ).ravel()
            furthest = furthest + self._agreeing(codes, *cursors, step).reshape(
                furthest.shape
            )
            section_lengths.append(furthest.max(axis=0))
            text_lengths.append(
                section_lengths[-1]
                + (furthest * self.stride - np.abs(shifts)).argmax(axis=0)
                - edits
            )
            padded = np.full((len(furthest) + 4, len(seeds)), -1)
            padded[2:-2] = furthest
            furthest = np.minimum(
                np.maximum(np.maximum(padded[1:-1], padded[2:]) + 1, padded[:-2]), limit
            )
        return np.array(section_lengths), np.array(text_lengths)

    def _align(self, codes: np.ndarray, seeds: np.ndarray) -> Iterator[list[int]]:
        """Yield [section, position, edits, start, end] per matching seed, preferring fewest edits, then widest span."""
        (left, text_left), (right, text_right) = (
            self._extend(codes, seeds, step) for step in (-1, 1)
        )
        sections, _, positions = seeds.T
        min_lengths = self.lengths[sections].clip(max=self.rule.passage_chars)
        is_pending = np.ones(len(seeds), bool)
        for edits in range(self.stride):
            split_lengths = left[: edits + 1] + right[edits::-1]
            lengths = split_lengths.max(axis=0)
            matched = np.flatnonzero(
                is_pending
                & (lengths >= min_lengths)
                & (edits <= self.rule.budget(lengths))
            )
            is_pending[matched] = False
            best_split = split_lengths[:, matched].argmax(axis=0)
            position = positions[matched]
            span = (
                position - text_left[best_split, matched],
                position + text_right[edits - best_split, matched],
            )
            yield from np.column_stack(
                [sections[matched], position, np.full(len(matched), edits), *span]
            ).tolist()

    def _matches(self, codes: np.ndarray) -> Iterator[list[int]]:
        for start in range(0, len(codes), _CHARS_PER_SEARCH):
            positions, gram_ids = self._shared_grams(
                codes[start : start + _CHARS_PER_SEARCH + self.reach]
            )
            for seeds in self._seeds(positions + start, gram_ids):
                for batch_start in range(0, len(seeds), _SEEDS_PER_ALIGNMENT):
                    yield from self._align(
                        codes, seeds[batch_start : batch_start + _SEEDS_PER_ALIGNMENT]
                    )

    def leaks(self, texts: Sequence[str | None]) -> list[list[dict]]:
        """Return the match with the fewest edits for each text and leaked item, preferring the longest on ties."""
        normalised = [normalise(text) for text in texts]
        padding = np.zeros(2 * self.stride, np.uint32)
        codes = np.concatenate(
            [padding, *(part for text, _ in normalised for part in (text, padding))]
        )
        starts = np.cumsum(
            [len(padding), *(len(text) + len(padding) for text, _ in normalised)]
        )
        best_matches: dict[tuple, tuple] = {}
        for section, position, edits, start, end in self._matches(codes):
            key = (
                np.searchsorted(starts, position, side="right") - 1,
                self.item_ids[section],
            )
            match = edits, start - end, start, end
            best_matches[key] = min(match, best_matches.get(key, match))
        leaks_by_text: list[list[dict]] = [[] for _ in texts]
        for (row, item_id), (edits, _, start, end) in best_matches.items():
            first, last = np.flatnonzero(normalised[row][1]).take(
                [start, end - 1] - starts[row], mode="clip"
            )
            leaks_by_text[row].append(
                {"item_id": item_id, "edits": edits, "start": first, "end": last + 1}
            )
        return leaks_by_text


def _split_into_sections(
    batches: Iterable[pa.RecordBatch], rule: MatchRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sections = pa.array(
            [rule.sections(text.as_py()) for text in batch["text"]],
            pa.list_(pa.string()),
        )
        yield pa.record_batch({"item_id": batch["item_id"], "sections": sections})


def _partition_sections(
    benchmark: DataFrame, rule: MatchRule, passages_per_index: int
) -> list[DataFrame]:
    """Deduplicate the benchmark's sections and hash-partition them into one or more evenly sized shards."""
    items = benchmark.select(
        col("item_id").cast("long").alias("item_id"),
        col("text").cast("string").alias("text"),
    )
    split_items = items.mapInArrow(
        partial(_split_into_sections, rule=rule), "item_id long, sections array<string>"
    )
    distinct_sections = split_items.select(
        "item_id", explode("sections").alias("section")
    ).distinct()
    sections, total_chars = materialize_with_metric(
        distinct_sections, F.sum(F.length("section"))
    )
    n_shards = math.ceil((total_chars or 1) / (passages_per_index * rule.passage_chars))
    return [
        sections.filter(pmod(xxhash64("item_id", "section"), lit(n_shards)) == i)
        for i in range(n_shards)
    ]


def _broadcast_index(
    shard: DataFrame, rule: MatchRule
) -> Broadcast[PassageIndex] | None:
    rows = sorted(shard.collect(), key=lambda row: row.section)
    return (
        shard.sparkSession.sparkContext.broadcast(PassageIndex(*zip(*rows), rule))
        if rows
        else None
    )


def _find_leaks(index: Broadcast[PassageIndex], batch_size: int = 250) -> Column:
    @arrow_udf(_LEAKS_DDL)
    def search_index(texts: pa.Array) -> pa.Array:
        batches = (
            texts.slice(start, batch_size).to_pylist()
            for start in range(0, len(texts), batch_size)
        )
        return pa.array(
            [leaks for batch in batches for leaks in index.value.leaks(batch)], _LEAKS
        )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for each filter and projection that uses it.
    return search_index.asNondeterministic()(col("text").cast("string"))


def _text_key() -> Column:
    text = col("text").cast("string")
    return struct(
        xxhash64(text).alias("high"), xxhash64(text.isNull(), text).alias("low")
    ).alias("key")


def _with_materialized_leaks(
    docs: DataFrame, shards: Sequence[DataFrame], rule: MatchRule
) -> DataFrame:
    """Scan ``docs`` once per shard and return each ``row`` with its ``text`` and ``leaks``.

    Each scan materializes its matches, deduplicated by text, so its index can be destroyed before the next is built.
    """
    rows = docs.select(struct("*").alias("row"), "text")
    shard_matches = []
    total_matches = 0
    for shard in shards:
        if index := _broadcast_index(shard, rule):
            scanned = docs.select(_text_key(), _find_leaks(index).alias("leaks"))
            matches, count = materialize_with_count(
                scanned.select("key", explode("leaks").alias("leak")).distinct()
            )
            index.destroy()
            shard_matches.append(matches)
            total_matches += count
    if not total_matches:
        return rows.withColumn("leaks", lit(None).cast(_LEAKS_DDL))
    leaks_by_text = (
        union_all(shard_matches).groupBy("key").agg(collect_list("leak").alias("leaks"))
    )
    keyed = rows.select("*", _text_key(), col("row").cast("string").alias("content"))
    return join_dimension(
        keyed,
        leaks_by_text,
        "key",
        spread_by="content",
        how="left",
        dimension_rows=total_matches,
    )


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    passages_per_index: int = PASSAGES_PER_INDEX,
) -> DataFrame:
    """Add a ``leaks`` column with the best match for each ``benchmark`` item (item_id, text) that a document leaks.

    Each match has the ``item_id``, the edit distance ``edits``, and ``start`` and ``end`` code point offsets into the
    text. The documents are scanned once per ``passages_per_index`` passage lengths of benchmark text. They are
    shuffled only if there are multiple scans and their matches exceed the session's broadcast threshold.

    An existing ``leaks`` column is replaced. Null and empty texts never match on either side. Duplicate documents are
    each checked, and items that share an ``item_id``, including null, are treated as one item.
    """
    *earlier_shards, last_shard = _partition_sections(
        benchmark, rule, passages_per_index
    )
    rows = _with_materialized_leaks(docs, earlier_shards, rule)
    leak_arrays = [coalesce("leaks", array().cast(_LEAKS_DDL))]
    if index := _broadcast_index(last_shard, rule):
        leak_arrays.append(_find_leaks(index))
    merged = rows.select("row", array_sort(concat(*leak_arrays)).alias("leaks"))

    def is_best_match(leak: Column, position: Column) -> Column:
        return (position == 0) | ~get("leaks", position - 1)["item_id"].eqNullSafe(
            leak["item_id"]
        )

    return merged.select(
        col("row").withField("leaks", F.filter("leaks", is_best_match)).alias("row")
    ).select("row.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the rows of ``docs`` that leak no benchmark item, with all columns unchanged."""
    rows = docs.select(struct("*").alias("row"), "text")
    return (
        with_leaks(rows, benchmark, rule).filter(F.size("leaks") == 0).select("row.*")
    )
