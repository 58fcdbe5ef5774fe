"""Remove boilerplate lines by probing a sharded minimal perfect hash, which avoids a join on lines.

The index maps each line to its document frequency and the largest ``doc_id`` containing it. It takes 20 bytes per
distinct repeated line: a fingerprint, a count and a ``doc_id``, stored in arrays indexed by a perfect hash. Lines that
occur in only one document need no slot, because a fingerprint mismatch already shows that a line is not repeated.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, pmod, struct
from pyspark.sql.types import StructType

from votemart.llm.blocks import (
    BLOCK_BYTES,
    Block,
    Blocks,
    message_schema,
    packed_sizes,
    build_replies,
    build_messages,
    unpack,
)
from votemart.llm.perfect_hash import PerfectHash
from votemart.llm.tables import select_id_and_text
from votemart.llm.words import fingerprints
from votemart.session import materialize_with_count

LINES_PER_SHARD = 1 << 20
MAX_BROADCAST_BYTES = 64 << 20

_BYTES_PER_SLOT = 21
_SHARD_SCHEMA = "shard long, bits binary, widths array<long>, fingerprints binary, counts binary, keepers binary"
_ROWS_PER_SLICE = 2_000


class _Lines:
    """A batch of texts split into lines, with 128-bit keys for the lines long enough to be compared."""

    def __init__(self, texts: pa.Array, min_chars: int) -> None:
        self.texts = texts
        split = pc.split_pattern(texts.fill_null(""), "\n")
        self.values = split.flatten()
        self.owners = pc.list_parent_indices(split).to_numpy()
        normalized = pc.ascii_lower(pc.ascii_trim_whitespace(self.values))
        self.compared = np.flatnonzero(
            pc.utf8_length(normalized).to_numpy() >= min_chars
        )
        self.keys = fingerprints(normalized.take(self.compared))

    def without(
        self, doc_ids: pa.Array, is_common: np.ndarray, canonical_ids: np.ndarray
    ) -> dict[str, Any]:
        """Drop each compared line flagged by ``is_common`` from every document except its canonical one."""
        is_canonical = pc.equal(
            doc_ids.take(self.owners[self.compared]), pa.array(canonical_ids)
        ).fill_null(False)
        keep_mask = np.ones(len(self.values), bool)
        keep_mask[
            self.compared[is_common & ~is_canonical.to_numpy(zero_copy_only=False)]
        ] = False
        n_lines, n_kept = (
            np.bincount(indices, minlength=len(doc_ids))
            for indices in (self.owners, self.owners[keep_mask])
        )
        offsets = np.append(0, np.cumsum(n_kept)).astype(np.int32)
        kept_lines = pa.ListArray.from_arrays(
            offsets, self.values.filter(keep_mask), mask=self.texts.is_null()
        )
        return {
            "text": pc.binary_join(kept_lines, "\n"),
            "n_lines": n_lines,
            "n_dropped": n_lines - n_kept,
        }


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _ROWS_PER_SLICE)
            for start in range(0, len(batch), _ROWS_PER_SLICE)
        )


def _extract_line_keys(
    batches: Iterable[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        lines = _Lines(batch["text"], min_chars)
        high, low = lines.keys.view(np.int64).T
        yield pa.record_batch(
            {
                "high": high,
                "low": low,
                "doc_id": batch["doc_id"].take(lines.owners[lines.compared]),
            }
        )


def _assign_shards(keys: np.ndarray, shard_count: int) -> np.ndarray:
    return keys[:, 0].astype(np.int64) % shard_count


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()]).view(
        np.uint64
    )
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    shard = {
        "shard": lines["shard"][0].as_py(),
        "bits": perfect_hash.bits.tobytes(),
        "widths": perfect_hash.widths,
        "fingerprints": keys[slot_order, 1].tobytes(),
        "counts": lines["documents"]
        .to_numpy()[slot_order]
        .clip(max=2**32 - 1)
        .astype(np.uint32)
        .tobytes(),
        "keepers": lines["keeper"].to_numpy()[slot_order].tobytes(),
    }
    return pa.Table.from_pylist([shard])


def _probe(
    shards: Iterable[Mapping[str, Any]], shard_count: int, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each key's document frequency and canonical (largest) ``doc_id``. Both are 0 for non-repeated lines."""
    counts = np.zeros(len(keys), np.uint32)
    canonical_ids = np.zeros(len(keys), np.int64)
    shard_ids = _assign_shards(keys, shard_count)
    for shard in shards:
        key_indices = np.flatnonzero(shard_ids == shard["shard"])
        slots = PerfectHash(np.frombuffer(shard["bits"], "<u8"), shard["widths"]).slots(
            keys[key_indices]
        )
        is_hit = (slots >= 0) & (
            np.frombuffer(shard["fingerprints"], np.uint64)[slots]
            == keys[key_indices, 1]
        )
        counts[key_indices[is_hit]] = np.frombuffer(shard["counts"], np.uint32)[
            slots[is_hit]
        ]
        canonical_ids[key_indices[is_hit]] = np.frombuffer(shard["keepers"], np.int64)[
            slots[is_hit]
        ]
    return counts, canonical_ids


@dataclass(frozen=True)
class LineIndex:
    """Index of repeated lines of at least ``min_chars``, stored as one row of arrays per shard. ``size`` is in bytes."""

    shards: DataFrame
    shard_count: int
    size: int
    min_chars: int


def build_line_index(
    docs: DataFrame, min_chars: int = 40, lines_per_shard: int = LINES_PER_SHARD
) -> LineIndex:
    """Index the lines that have at least ``min_chars`` code points after trimming and ASCII lowercasing.

    Only hashes are shuffled, and map-side aggregation keeps a line found in every document from becoming a hot key.
    """
    keys = select_id_and_text(docs).mapInArrow(
        partial(_extract_line_keys, min_chars=min_chars),
        "high long, low long, doc_id long",
    )
    lines = keys.groupBy("high", "low").agg(
        count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper")
    )
    observation = Observation()
    observed = lines.observe(observation, F.sum("documents").alias("probes"))
    repeated, slot_count = materialize_with_count(observed.filter(col("documents") > 1))
    shard_count = (
        math.ceil(observation.get["probes"] / lines_per_shard) if slot_count else 1
    )
    sharded = repeated.withColumn("shard", pmod("high", lit(shard_count))).groupBy(
        "shard"
    )
    return LineIndex(
        sharded.applyInArrow(_build_shard, _SHARD_SCHEMA),
        shard_count,
        slot_count * _BYTES_PER_SLOT,
        min_chars,
    )


def _probe_by_broadcast(
    texts: DataFrame, index: LineIndex, min_documents: int, schema: StructType
) -> DataFrame:
    """Remove common lines by broadcasting a small index, which avoids shuffling the documents."""
    shards = texts.sparkSession.sparkContext.broadcast(
        [row.asDict() for row in index.shards.collect()]
    )
    shard_count = index.shard_count
    min_chars = index.min_chars

    def clean_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            lines = _Lines(batch["text"], min_chars)
            counts, canonical_ids = _probe(shards.value, shard_count, lines.keys)
            cleaned = lines.without(
                batch["doc_id"], counts >= min_documents, canonical_ids
            )
            yield pa.record_batch({"row": batch["row"]} | cleaned)

    return texts.mapInArrow(clean_batches, schema)


def _probe_by_messages(
    blocks: Blocks, index: LineIndex, min_documents: int, schema: StructType
) -> DataFrame:
    """Remove common lines by sending each block's distinct keys to the shards, so a large index stays distributed."""
    shard_count = index.shard_count
    min_chars = index.min_chars

    def deduplicate_keys(lines: _Lines) -> tuple[np.ndarray, np.ndarray]:
        sharded_keys = np.column_stack(
            [_assign_shards(lines.keys, shard_count).astype(np.uint64), lines.keys]
        )
        return np.unique(sharded_keys, axis=0, return_inverse=True)

    def build_probes(block: Block) -> pa.Table:
        sharded_keys, _ = deduplicate_keys(_Lines(block.texts, min_chars))
        return build_messages(block, sharded_keys[:, 0], keys=sharded_keys[:, 1:])

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        counts, canonical_ids = _probe(
            shard.to_pylist(),
            shard_count,
            unpack(probes["keys"], np.uint64).reshape(-1, 2),
        )
        return build_replies(
            probes,
            packed_sizes(probes["keys"], np.uint64) // 2,
            counts=counts,
            keepers=canonical_ids,
        )

    def clean_block(block: Block, replies: pa.Table) -> pa.Table:
        lines = _Lines(block.texts, min_chars)
        _, inverse = deduplicate_keys(lines)
        counts = unpack(replies["counts"], np.uint32)[inverse]
        canonical_ids = unpack(replies["keepers"], np.int64)[inverse]
        return pa.table(
            {"row": block.rows["row"]}
            | lines.without(block.doc_ids, counts >= min_documents, canonical_ids)
        )

    cogrouped = (
        blocks.map(build_probes, message_schema("keys"))
        .groupBy("shard")
        .cogroup(index.shards.groupBy("shard"))
    )
    return blocks.map_with(
        cogrouped.applyInArrow(probe_shard, message_schema("counts", "keepers")),
        clean_block,
        schema,
    )


def remove_common_lines(
    docs: DataFrame,
    index: LineIndex,
    min_documents: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop lines indexed in at least ``min_documents`` documents, except from the one with the largest ``doc_id``.

    Returns all rows and columns of ``docs`` with the remaining lines as ``text``, plus ``n_lines`` (before dropping)
    and ``n_dropped``, which overwrite columns of those names. An index of up to ``max_broadcast_bytes`` is broadcast.

    Null or empty text counts as one empty line and is unchanged. Rows with the same ``doc_id`` count as one document.
    Rows with a null ``doc_id`` don't count towards document frequency, but their common lines are still removed.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    texts = select_id_and_text(
        docs, struct("*").withField("text", lit("")).alias("row")
    )
    schema = StructType(
        [
            texts.schema["row"],
            *StructType.fromDDL("text string, n_lines long, n_dropped long"),
        ]
    )
    if index.size <= max_broadcast_bytes:
        cleaned = _probe_by_broadcast(texts, index, min_documents, schema)
    else:
        cleaned = _probe_by_messages(
            Blocks(texts, block_bytes), index, min_documents, schema
        )
    row = col("row")
    for name in schema.names[1:]:
        row = row.withField(name, col(name))
    return cleaned.select(row.alias("row")).select("row.*")
