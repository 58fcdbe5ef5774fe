"""Partition a corpus into size-bounded blocks that exchange packed arrays with shards of a hash space.

A corpus has about as many word n-grams as words, far too many to shuffle as rows. Instead, each block reduces its
n-grams to distinct hashes and sends each shard one row of packed arrays; the shard replies with one row. Even a hot
n-gram that appears in a third of all documents therefore reaches its shard only once per block. The texts are
shuffled once: Spark reuses that exchange for every pass of a query.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64, zeroifnull
from pyspark.sql.types import StructType

# Target bytes of text per block. A task needs about 25 times this much memory.
BLOCK_BYTES = 6 << 20

_ROW_OVERHEAD = 64


@dataclass(frozen=True)
class Block:
    """The documents of one block, ordered deterministically across passes and task retries."""

    number: int
    doc_ids: pa.Array
    texts: pa.Array
    rows: pa.Table

    @classmethod
    def of(cls, rows: pa.Table) -> Block:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(
            rows["block"][0].as_py(),
            rows["doc_id"].combine_chunks(),
            rows["text"].combine_chunks(),
            rows,
        )

    @property
    def has_id(self) -> np.ndarray:
        """Boolean mask of the documents with a non-null ``doc_id``."""
        return self.doc_ids.is_valid().to_numpy(zero_copy_only=False)


class Blocks:
    """The output of ``select_id_and_text``, hash-partitioned into ``count`` blocks of about ``block_bytes`` each.

    Documents are never split. Rows are hashed on both id and text, so neither duplicate texts nor repeated ids
    cause skew.
    """

    def __init__(self, corpus_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        total_bytes = corpus_df.agg(
            F.sum(zeroifnull(octet_length("text")) + _ROW_OVERHEAD)
        ).first()[0]
        self.count = max(1, math.ceil((total_bytes or 0) / block_bytes))
        block_id = pmod(xxhash64("doc_id", "text"), lit(self.count))
        self._rows = corpus_df.withColumn("block", block_id)

    def map(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block."""
        return self._rows.groupBy("block").applyInArrow(
            lambda rows: func(Block.of(rows)), schema
        )

    def map_with(
        self,
        replies_df: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Apply ``func`` to each block and the replies to its messages, sorted by shard."""
        cogrouped = self._rows.groupBy("block").cogroup(replies_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, replies: func(Block.of(rows), replies.sort_by("shard")), schema
        )


def message_schema(*fields: str) -> str:
    """Return the DDL schema for messages or replies, with one binary column per named field."""
    return ", ".join(
        ["block long", "shard long", *(f"{field} binary" for field in fields)]
    )


def pack(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Serialize ``values`` into consecutive binary chunks whose element counts are given by ``sizes``."""
    element_bytes = values.itemsize * math.prod(values.shape[1:])
    offsets = np.append(0, np.cumsum(sizes, dtype=np.int64)) * element_bytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize and concatenate all packed arrays in ``column``."""
    return np.frombuffer(b"".join(column.to_numpy()), dtype)


def packed_sizes(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Return the element count of each packed array in ``column``."""
    return (
        pc.binary_length(column).to_numpy().astype(np.int64) // np.dtype(dtype).itemsize
    )


def build_messages(block: Block, shards: np.ndarray, **fields: np.ndarray) -> pa.Table:
    """Build one message per shard with that shard's slice of each field. ``shards`` must be sorted ascending."""
    start_offsets = np.flatnonzero(np.diff(shards.astype(np.int64), prepend=-1))
    sizes = np.diff(start_offsets, append=len(shards))
    routing_keys = {
        "block": np.full(len(start_offsets), block.number),
        "shard": shards[start_offsets].astype(np.int64),
    }
    return pa.table(
        routing_keys | {name: pack(values, sizes) for name, values in fields.items()}
    )


def build_replies(
    messages: pa.Table, sizes: np.ndarray, **fields: np.ndarray
) -> pa.Table:
    """Build one reply per message, splitting each field by the element counts in ``sizes``."""
    routing_keys = {"block": messages["block"], "shard": messages["shard"]}
    return pa.table(
        routing_keys | {name: pack(values, sizes) for name, values in fields.items()}
    )
