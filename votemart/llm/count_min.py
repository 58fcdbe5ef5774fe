"""A sharded count-min sketch that scales with the corpus (Cormode and Muthukrishnan, 2005).

A fixed-size sketch would saturate on a large corpus and report every item as a duplicate. This one has one shard per
block of documents, so its error rate is independent of corpus size, and it is never collected or broadcast. Each
block builds a local sketch, which is nearly empty and is therefore shuffled in sparse form, as 32-bit counter
addresses with their increments. Each shard sums the local sketches and returns the estimates for each block's
addresses to that block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from votemart.llm.blocks import (
    Block,
    Blocks,
    message_schema,
    packed_sizes,
    build_replies,
    build_messages,
    unpack,
)
from votemart.llm.words import mix64

# With these settings, about 1% of the items that occur once are overestimated.
DEPTH = 3
COUNTERS_PER_ITEM = 4

_KEY_BITS = np.uint64(32)


def _compute_addresses(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Pack each item's shard into the upper 32 bits and the key that selects its counters into the lower 32."""
    return (hashes >> _KEY_BITS) % np.uint64(shards) << _KEY_BITS | hashes.astype(
        np.uint32
    )


def _build_block_sketch(block: Block, hashes: np.ndarray, shards: int) -> pa.Table:
    addresses, counts = np.unique(
        _compute_addresses(hashes, shards), return_counts=True
    )
    return build_messages(
        block,
        addresses >> _KEY_BITS,
        keys=addresses.astype(np.uint32),
        counts=counts.astype(np.uint32),
    )


def _merge_shard(sketches: pa.Table, estimate_type: type) -> pa.Table:
    keys = unpack(sketches["keys"], np.uint32).astype(np.uint64)
    counts = unpack(sketches["counts"], np.uint32).astype(np.int64)
    width = COUNTERS_PER_ITEM * len(keys)
    min_counts = np.full(len(keys), np.iinfo(estimate_type).max, np.int64)
    for row in range(DEPTH):
        counter_idx = (mix64(keys, seed=row) % np.uint64(width)).view(np.int64)
        counters = np.zeros(width, np.int64)
        np.add.at(counters, counter_idx, counts)
        np.minimum(min_counts, counters[counter_idx], out=min_counts)
    return build_replies(
        sketches,
        packed_sizes(sketches["keys"], np.uint32),
        estimates=min_counts.astype(estimate_type),
    )


def build_merged_sketch(
    blocks: Blocks,
    extract_hashes: Callable[[Block], np.ndarray],
    estimate_type: type = np.uint32,
) -> DataFrame:
    """Count the 64-bit hashes produced by ``extract_hashes`` across all blocks. Returns replies for ``estimates``.

    Estimates saturate at the maximum value of the unsigned ``estimate_type``.
    """
    n_shards = blocks.count
    sketches_df = blocks.map(
        lambda block: _build_block_sketch(block, extract_hashes(block), n_shards),
        message_schema("keys", "counts"),
    )
    by_shard = sketches_df.groupBy("shard")
    return by_shard.applyInArrow(
        lambda sketches: _merge_shard(sketches, estimate_type),
        message_schema("estimates"),
    )


def estimates(
    hashes: np.ndarray, replies: pa.Table, shards: int, estimate_type: type = np.uint32
) -> np.ndarray:
    """Estimate the corpus-wide frequency of each item in a block. Never undercounts and rarely overcounts."""
    _, inverse_idx = np.unique(_compute_addresses(hashes, shards), return_inverse=True)
    return unpack(replies["estimates"], estimate_type)[inverse_idx]
