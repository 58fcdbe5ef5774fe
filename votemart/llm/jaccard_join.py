"""Group documents by the Jaccard similarity of their word shingle sets, with no false negatives.

A similarity of t requires a document to share at least T = t * n of its n shingles, which is a T-occurrence problem on
the shingles' posting lists. It is solved in three steps, without enumerating the pairs in a group.

1. Prefix filtering: a count-min sketch estimates each posting list's length. Similar documents must co-occur in one of
   their n - T + 1 shortest lists, so those alone in all of them (most documents) are pruned. Identical sets are
   deduplicated.
2. Bucketing: each remaining document is assigned to the *bucket* of the smallest ``doc_id`` in each of those lists.
   Near-duplicates agree on that id, so each document has few buckets, and every similar pair shares one.
3. Verification: DivideSkip searches each bucket, skipping documents that are already connected. A large bucket is
   split into small partitions that each include its most typical member, the *pivot*. Only documents left unconnected
   to the pivot are then compared with the whole bucket, one *tile* (a chunk of bounded size) at a time.

``find_similar_pairs`` returns the pairs themselves. It uses the same first two steps but skips nothing in the third.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from votemart.llm import count_min
from votemart.llm.blocks import BLOCK_BYTES, Block, Blocks, packed_sizes, unpack
from votemart.llm.divide_skip import InvertedIndex
from votemart.llm.tables import select_id_and_text
from votemart.llm.words import Words
from votemart.operators.graph import connected_components
from votemart.operators.keysets import KeySet
from votemart.operators.skew import broadcast_if_small, join_dimension
from votemart.session import materialize, materialize_with_count

SHINGLES_PER_TILE = 1 << 19

# Each document counts as at least this many shingles, which also bounds the number of documents per tile.
_MIN_WEIGHT = 1_024
_PARTS_PER_TILE = 8
_TEXTS_PER_BATCH = 400
_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "twin": pa.int64(),
        "digest": pa.binary(),
        "typicality": pa.float64(),
        "rarest": pa.list_(pa.int64()),
        "shared": pa.binary(),
    }
)
_PAIR_SCHEMA = pa.schema(
    {
        "left_id": pa.int64(),
        "right_id": pa.int64(),
        "n_shared": pa.int64(),
        "n_union": pa.int64(),
    }
)


def _shingle_block(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sorted, distinct shingle hashes in one flat array, and the count per document."""
    starts = range(0, len(block.texts), _TEXTS_PER_BATCH)
    hashes, sizes = zip(
        *(
            _shingle_texts(block.texts.slice(start, _TEXTS_PER_BATCH), width)
            for start in starts
        )
    )
    return np.concatenate(hashes), np.concatenate(sizes)


def _shingle_texts(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = words.window_hashes(width, counts, lanes=1).ravel()
    ends = np.cumsum(counts)
    for doc_hashes in np.split(hashes, ends[:-1]):
        doc_hashes.sort()
    doc_indices = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    return hashes[is_first], np.bincount(doc_indices[is_first], minlength=len(counts))


def _build_profiles(
    block: Block, sketch: pa.Table, width: int, similarity: Fraction, shards: int
) -> pa.Table:
    """Return one profile per document with its shingle count.

    A document that may have a match also gets its shared shingles or, if it duplicates an earlier document in the same
    block, that document's id as ``twin``.
    """
    hashes, sizes = _shingle_block(block, width)
    offsets = np.cumsum(sizes)[:-1]
    first_id_by_digest = {}
    profiles = []
    posting_lengths = np.split(count_min.estimates(hashes, sketch, shards), offsets)
    for doc_id, doc_hashes, lengths in zip(
        block.doc_ids.to_pylist(),
        np.split(hashes.view(np.int64), offsets),
        posting_lengths,
    ):
        profile = {"doc_id": doc_id, "n_shingles": len(doc_hashes)}
        shared = doc_hashes[lengths > 1]
        profiles.append(profile)
        min_overlap = -(
            -len(doc_hashes) * similarity.numerator // similarity.denominator
        )
        if doc_id is None or not len(doc_hashes) or len(shared) < min_overlap:
            continue
        profile["digest"] = digest = xxhash.xxh3_128_digest(doc_hashes.tobytes())
        if digest in first_id_by_digest:
            profile["twin"] = first_id_by_digest[digest]
            continue
        first_id_by_digest[digest] = doc_id
        rarest = shared[
            np.argsort(lengths[lengths > 1], kind="stable")[
                : len(shared) - min_overlap + 1
            ]
        ]
        profile.update(
            typicality=1 / np.mean(1 / lengths), rarest=rarest, shared=shared.tobytes()
        )
    return pa.Table.from_pylist(profiles, _PROFILE_SCHEMA)


def _required_overlaps(
    sizes: np.ndarray, query: int, similarity: Fraction
) -> np.ndarray:
    """Return the minimum number of shingles that each row before ``query`` must share with it to match."""
    return -(
        -(sizes[:query] + sizes[query])
        * similarity.numerator
        // sum(similarity.as_integer_ratio())
    )


def _merge_tile_components(tile: pa.Table, similarity: Fraction) -> pa.Table:
    """Merge ``component`` labels wherever a query row (``asks``) matches a candidate row (``answers``) in the tile.

    Returns one edge per merged label. Typical documents are sorted first, so most queries match on the first attempt.
    """
    tile = tile.sort_by(
        [
            ("answers", "descending"),
            ("typicality", "descending"),
            ("doc_id", "ascending"),
        ]
    )
    sizes, is_candidate, initial_labels = (
        tile[name].to_numpy() for name in ("n_shingles", "answers", "component")
    )
    shared_sizes = packed_sizes(tile["shared"], np.int64)
    labels = initial_labels.copy()
    index = InvertedIndex(unpack(tile["shared"], np.int64), shared_sizes)
    for query in np.flatnonzero(tile["asks"].to_numpy()):
        min_overlaps = _required_overlaps(sizes, query, similarity)
        candidates = np.flatnonzero(
            is_candidate[:query]
            & (np.minimum(shared_sizes[:query], shared_sizes[query]) >= min_overlaps)
        )
        while (
            match := index.first_match(
                query, candidates[labels[candidates] != labels[query]], min_overlaps
            )
        ) is not None:
            low, high = sorted((labels[match], labels[query]))
            labels[labels == high] = low
            candidates = candidates[candidates > match]
    merged_labels, first_indices = np.unique(
        initial_labels[labels != initial_labels], return_index=True
    )
    return pa.table(
        {"high": merged_labels, "low": labels[labels != initial_labels][first_indices]}
    )


def _find_tile_pairs(rows: pa.Table, similarity: Fraction) -> pa.Table:
    """Find similar pairs between rows with ``home == tile`` and rows with ``home == visit``. The tiles may be equal."""
    doc_ids, sizes, tile_ids = (
        rows[name].to_numpy() for name in ("doc_id", "n_shingles", "home")
    )
    shared_sizes = packed_sizes(rows["shared"], np.int64)
    is_self_join = rows["tile"][0] == rows["visit"][0]
    index = InvertedIndex(unpack(rows["shared"], np.int64), shared_sizes)
    pairs = []
    for query in range(len(rows)):
        min_overlaps = _required_overlaps(sizes, query, similarity)
        is_candidate = (doc_ids[:query] != doc_ids[query]) & (
            is_self_join | (tile_ids[:query] != tile_ids[query])
        )
        candidates = np.flatnonzero(
            is_candidate
            & (np.minimum(shared_sizes[:query], shared_sizes[query]) >= min_overlaps)
        )
        for match, overlap in index.matches(query, candidates, min_overlaps):
            pairs.append(
                (
                    *sorted(doc_ids[[match, query]]),
                    overlap,
                    sizes[match] + sizes[query] - overlap,
                )
            )
    return pa.table(
        list(np.array(pairs, np.int64).reshape(-1, len(_PAIR_SCHEMA)).T),
        schema=_PAIR_SCHEMA,
    )


def _assign_tile(tile_count: Column | str) -> Column:
    return pmod(xxhash64("doc_id", "bucket"), tile_count)


def _explode_tile_ids(tile_count_col: str) -> Column:
    return explode(sequence(lit(0), col(tile_count_col) - 1))


class _JaccardJoin:
    """Stages of the similarity join over materialized document profiles."""

    def __init__(
        self, profiles: DataFrame, similarity: Fraction, shingles_per_tile: int
    ) -> None:
        self.profiles = profiles
        self.similarity = similarity
        self.sets = profiles.where(col("shared").isNotNull())
        self._firsts = self.sets.groupBy("digest").agg(F.min("doc_id").alias("low"))
        self._tiles_filled = (
            F.sum(greatest("n_shingles", lit(_MIN_WEIGHT))) / shingles_per_tile
        )

    def representatives(self) -> DataFrame:
        """Map each document to the smallest ``doc_id`` with an identical shingle set."""
        documents = self.profiles.select("doc_id", "n_shingles", "digest")
        joined = join_dimension(
            documents, self._firsts, "digest", spread_by="doc_id", how="left"
        )
        return joined.select(
            "doc_id", "n_shingles", coalesce("low", "doc_id").alias("representative_id")
        )

    def copy_edges(self) -> DataFrame:
        """Return edges between documents with identical sets. Only one document per set and block is shuffled."""
        across_blocks = join_dimension(
            self.sets.select("digest", "doc_id"),
            self._firsts,
            "digest",
            spread_by="doc_id",
        )
        edges = across_blocks.select("doc_id", "low").union(
            self.profiles.select("doc_id", "twin")
        )
        return edges.toDF("high", "low").where("high > low")

    def members(self) -> DataFrame:
        """Return the bucket assignments for the representative of each distinct shingle set."""
        representative = min_by(
            struct("doc_id", "n_shingles", "typicality", "rarest"), "doc_id"
        )
        distinct_sets = (
            self.sets.groupBy("digest")
            .agg(representative.alias("first"))
            .select("first.*")
        )
        postings = distinct_sets.withColumn("shingle", explode("rarest")).drop("rarest")
        posting_stats = postings.groupBy("shingle").agg(
            F.min("doc_id").alias("bucket"), count("*").alias("length")
        )
        assignments = join_dimension(
            postings, posting_stats.where("length > 1"), "shingle", spread_by="doc_id"
        )
        return assignments.select(
            "bucket", "doc_id", "n_shingles", "typicality"
        ).distinct()

    def large_buckets(self, members: DataFrame) -> DataFrame:
        """Return multi-partition buckets with their ``parts`` and ``tiles`` counts and most typical member (``pivot``)."""
        buckets = members.groupBy("bucket").agg(
            ceil(self._tiles_filled * _PARTS_PER_TILE).alias("parts"),
            ceil(self._tiles_filled).alias("tiles"),
            F.max(struct("typicality", "doc_id"))["doc_id"].alias("pivot"),
        )
        return buckets.where("parts > 1")

    def _link(self, assignments: DataFrame, sets: DataFrame) -> DataFrame:
        similarity = self.similarity
        sets = sets.select("doc_id", "n_shingles", "typicality", "shared")
        tiles = assignments.join(sets, "doc_id").groupBy("bucket", "tile", "visit")
        return tiles.applyInArrow(
            lambda tile: _merge_tile_components(tile, similarity), "high long, low long"
        )

    def edges_within_parts(
        self, members: DataFrame, large_buckets: DataFrame, large_count: int
    ) -> DataFrame:
        """Find edges within each bucket partition, replicating the bucket's pivot to all of its partitions."""
        joined = join_dimension(
            members,
            large_buckets,
            "bucket",
            spread_by="doc_id",
            how="left",
            dimension_rows=large_count,
        )
        non_pivots = joined.where(~col("doc_id").eqNullSafe(col("pivot")))
        assignments = non_pivots.select(
            "bucket", "doc_id", _assign_tile(coalesce("parts", lit(1))).alias("tile")
        )
        pivots = large_buckets.select("bucket", "pivot", _explode_tile_ids("parts"))
        search_exprs = (
            "0 AS visit",
            "doc_id AS component",
            "true AS asks",
            "true AS answers",
        )
        return self._link(
            assignments.union(pivots).selectExpr("*", *search_exprs), self.sets
        )

    def edges_across_parts(
        self,
        members: DataFrame,
        large_buckets: DataFrame,
        large_count: int,
        components: DataFrame,
    ) -> DataFrame:
        """Find edges across all tiles of each large bucket for the members outside its pivot's component."""
        joined = join_dimension(
            members,
            large_buckets,
            "bucket",
            spread_by="doc_id",
            dimension_rows=large_count,
        )
        with_components = joined.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        labelled = materialize(
            with_components.withColumn("component", coalesce("component", "doc_id"))
        )
        pivot_labels = (
            labelled.where("doc_id = pivot")
            .selectExpr("bucket", "component AS main")
            .distinct()
        )
        with_pivot_labels = join_dimension(
            labelled,
            pivot_labels,
            "bucket",
            spread_by="doc_id",
            dimension_rows=large_count,
        )
        query_tile_counts = (
            with_pivot_labels.where("component != main")
            .groupBy("bucket")
            .agg(ceil(self._tiles_filled).alias("visits"))
        )
        candidates, candidate_count = materialize_with_count(
            join_dimension(
                with_pivot_labels,
                query_tile_counts,
                "bucket",
                spread_by="doc_id",
                dimension_rows=large_count,
            )
        )

        def assign_tile_pairs(
            df: DataFrame, tile: Column, query_tile: Column, is_query: bool
        ) -> DataFrame:
            assignments = df.select(
                "bucket",
                "doc_id",
                "component",
                tile.alias("tile"),
                query_tile.alias("visit"),
            )
            return assignments.withColumns(
                {"asks": lit(is_query), "answers": lit(not is_query)}
            )

        candidate_rows = assign_tile_pairs(
            candidates,
            _assign_tile("tiles"),
            _explode_tile_ids("visits"),
            is_query=False,
        )
        query_rows = assign_tile_pairs(
            candidates.where("component != main"),
            _explode_tile_ids("tiles"),
            _assign_tile("visits"),
            is_query=True,
        )
        return self._link(
            candidate_rows.union(query_rows),
            KeySet(candidates.select("doc_id"), candidate_count).keep(self.sets),
        )

    def pairs(self, members: DataFrame) -> DataFrame:
        """Return all similar pairs within each bucket. A task holds at most two tiles at a time."""
        buckets = members.groupBy("bucket").agg(ceil(self._tiles_filled).alias("tiles"))
        joined = join_dimension(members, buckets, "bucket", spread_by="doc_id")
        replicated = joined.select(
            "bucket",
            "doc_id",
            _assign_tile("tiles").alias("home"),
            _explode_tile_ids("tiles").alias("other"),
        )
        assignments = replicated.withColumns(
            {"tile": least("home", "other"), "visit": greatest("home", "other")}
        )
        similarity = self.similarity
        sets = self.sets.select("doc_id", "n_shingles", "shared")
        tiles = assignments.join(sets, "doc_id").groupBy("bucket", "tile", "visit")
        return tiles.applyInArrow(
            lambda rows: _find_tile_pairs(rows, similarity),
            from_arrow_schema(_PAIR_SCHEMA),
        ).distinct()


def _prepare_join(
    docs: DataFrame,
    width: int,
    similarity: float,
    block_bytes: int,
    shingles_per_tile: int,
) -> _JaccardJoin:
    threshold = Fraction(similarity).limit_denominator(10_000)
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("need shingle_words >= 1 and 0 < similarity <= 1")
    blocks = Blocks(select_id_and_text(docs), block_bytes)
    shards = blocks.count
    sketch = count_min.build_merged_sketch(
        blocks, lambda block: _shingle_block(block, width)[0]
    )

    def profile_block(block: Block, replies: pa.Table) -> pa.Table:
        return _build_profiles(block, replies, width, threshold, shards)

    profiles = materialize(
        blocks.map_with(sketch, profile_block, from_arrow_schema(_PROFILE_SCHEMA))
    )
    return _JaccardJoin(profiles, threshold, shingles_per_tile)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
    shingles_per_tile: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Return doc_id, n_shingles and ``component_id`` (the smallest id in its connected component) for each input row.

    A document's shingles are its distinct n-grams of ``shingle_words`` words after ASCII lowercasing; a shorter text
    is a single shingle. Two documents match if their Jaccard similarity is at least ``similarity``, compared using
    exact fractions. Shingles are identified by 64-bit hashes.

    Null or blank text has no shingles and matches nothing. Rows with the same ``doc_id`` are treated as one document
    with their matches combined. Rows with a null ``doc_id`` match nothing and get a null component. Other columns are
    ignored.
    """
    join = _prepare_join(
        docs, shingle_words, similarity, block_bytes, shingles_per_tile
    )
    profiles = join.profiles
    members = materialize(join.members())
    large_buckets, large_count = materialize_with_count(join.large_buckets(members))
    components = connected_components(
        join.edges_within_parts(members, large_buckets, large_count).union(
            join.copy_edges()
        )
    )
    if large_count:
        new_edges, new_edge_count = materialize_with_count(
            join.edges_across_parts(members, large_buckets, large_count, components)
        )
        if new_edge_count:
            components = connected_components(
                new_edges.union(components.where("node != component"))
            )
    labelled = profiles.select("doc_id", "n_shingles").join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    return labelled.select(
        "doc_id", "n_shingles", coalesce("component", "doc_id").alias("component_id")
    )


@dataclass(frozen=True)
class SimilarPairs:
    """Similarity join result, in which each distinct shingle set is represented by its smallest ``doc_id``.

    ``members`` has doc_id, n_shingles and representative_id for every input row. ``pairs`` has one row per similar
    pair of representatives: left_id < right_id, with the intersection and union sizes n_shared and n_union.
    """

    members: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
    shingles_per_tile: int = SHINGLES_PER_TILE,
) -> SimilarPairs:
    """Find all similar pairs, handling nulls, blank text and duplicate ids as ``find_near_duplicate_groups`` does.

    Exact duplicates add no pairs, but a cluster of near-duplicates can produce a quadratic number. If you only need
    the groups, use ``find_near_duplicate_groups``, which skips pairs that are already connected.
    """
    join = _prepare_join(
        docs, shingle_words, similarity, block_bytes, shingles_per_tile
    )
    return SimilarPairs(join.representatives(), join.pairs(materialize(join.members())))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the rows whose ``doc_id`` is null or the smallest in its near-duplicate group, preserving all columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, similarity)
    duplicate_ids, duplicate_count = materialize_with_count(
        groups.where("doc_id != component_id").select("doc_id")
    )
    rows = docs.select(struct("*").alias("row"), "doc_id")
    return rows.join(
        broadcast_if_small(duplicate_ids, duplicate_count), "doc_id", "left_anti"
    ).select("row.*")
