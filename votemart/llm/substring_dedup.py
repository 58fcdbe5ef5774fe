"""Deduplicate passages across documents, using a count-min sketch as a prefilter.

The first pass builds a sketch of all word windows (n-grams). The sketch never underestimates, so a window with a count
of 1 is unique. The second pass groups the remaining candidates by exact fingerprint to find the earliest document
containing each. The third removes them from all later documents.

A fingerprint has 128 bits: 32 select its shard, and only the other 96 need to be shuffled.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from votemart.llm import count_min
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
from votemart.llm.tables import select_id_and_text
from votemart.llm.words import Words, concat_ranges

_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
_NO_DOCUMENT = np.iinfo(np.int64).max


class _Windows:
    """All sliding windows of ``width`` words in a block, indexed in document order."""

    def __init__(self, block: Block, width: int, lanes: int = 2) -> None:
        self.words = Words.of(block.texts)
        self.counts = np.maximum(self.words.counts - width + 1, 0) * block.has_id
        self.hashes = self.words.window_hashes(width, self.counts, lanes)
        self.doc_ids = np.repeat(block.doc_ids.fill_null(0).to_numpy(), self.counts)


def _as_keys(hashes: np.ndarray) -> pa.Array:
    key_type = pa.binary(hashes.shape[1] * hashes.itemsize)
    return pa.Array.from_buffers(
        key_type, len(hashes), [None, pa.py_buffer(hashes.ravel())]
    )


def _factorize_hashes(hashes: np.ndarray) -> np.ndarray:
    """Dictionary-encode the rows of ``hashes``, assigning codes in order of first appearance."""
    return _as_keys(hashes).dictionary_encode().indices.to_numpy()


def _send_candidates(
    block: Block, sketch: pa.Table, width: int, shards: int
) -> pa.Table:
    """Build shard messages with the block's first occurrence of each window whose estimated count exceeds 1."""
    windows = _Windows(block, width)
    candidates = np.flatnonzero(
        count_min.estimates(windows.hashes[:, 0], sketch, shards, np.uint8) > 1
    )
    first_indices = candidates[
        np.unique(_factorize_hashes(windows.hashes[candidates]), return_index=True)[1]
    ]
    hash_parts = windows.hashes[first_indices].view(np.uint32)
    shard_ids = hash_parts[:, 3] % np.uint32(shards)
    order = np.argsort(shard_ids, kind="stable")
    indices = first_indices[order].astype(np.int32)
    return build_messages(
        block,
        shard_ids[order],
        hashes=hash_parts[order, :3],
        doc_ids=windows.doc_ids[indices],
        windows=indices,
    )


def _find_min_doc_ids(suspects: pa.Table) -> pa.Table:
    """Build replies with the smallest ``doc_id`` that contains each candidate window."""
    group_ids = _factorize_hashes(unpack(suspects["hashes"], np.uint32).reshape(-1, 3))
    min_doc_ids = np.full(group_ids.max() + 1, _NO_DOCUMENT)
    np.minimum.at(min_doc_ids, group_ids, unpack(suspects["doc_ids"], np.int64))
    sizes = packed_sizes(suspects["windows"], np.int32)
    return build_replies(
        suspects,
        sizes,
        doc_ids=min_doc_ids[group_ids],
        windows=unpack(suspects["windows"], np.int32),
    )


def _duplicate_word_mask(
    windows: _Windows, holders: pa.Table, width: int
) -> np.ndarray:
    """Return a boolean mask of the block's words that fall within a window found in an earlier document."""
    reply_keys = _as_keys(windows.hashes[unpack(holders["windows"], np.int32)])
    reply_indices = (
        pc.index_in(_as_keys(windows.hashes), reply_keys)
        .fill_null(len(reply_keys))
        .to_numpy()
    )
    is_duplicate = (
        np.append(unpack(holders["doc_ids"], np.int64), _NO_DOCUMENT)[reply_indices]
        < windows.doc_ids
    )
    starts = concat_ranges(windows.words.starts, windows.counts)[is_duplicate]
    coverage_deltas = np.zeros(len(windows.words.values) + 1, np.int32)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + width] -= 1
    return np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def _remove_duplicate_spans(block: Block, holders: pa.Table, width: int) -> pa.Table:
    windows = _Windows(block, width)
    words = windows.words
    is_duplicate = _duplicate_word_mask(windows, holders, width)
    removed = np.flatnonzero(is_duplicate)
    doc_indices = np.searchsorted(np.cumsum(words.counts), removed, side="right")
    n_removed = np.bincount(doc_indices, minlength=len(words.counts))
    retained_words = _lists(
        words.values.filter(~is_duplicate).cast(pa.string()), words.counts - n_removed
    )

    boundaries = np.flatnonzero(
        (np.diff(removed, prepend=-2) > 1) | (np.diff(doc_indices, prepend=-1) > 0)
    )
    starts = removed[boundaries] - words.starts[doc_indices[boundaries]]
    spans = pa.StructArray.from_arrays(
        [starts, starts + np.diff(boundaries, append=len(removed))], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "text": pc.binary_join(retained_words, " "),
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed": _lists(
                spans, np.bincount(doc_indices[boundaries], minlength=len(words.counts))
            ),
        }
    )


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs in a document with a smaller ``doc_id``.

    Returns one row per row of ``docs``: ``doc_id``, ``text`` (the remaining words, joined by single spaces),
    ``n_words``, ``n_removed`` and the ``removed`` spans as half-open ranges of word positions. Other columns are
    ignored.

    Windows are matched against the original input, and repeats within a single document are kept. Null text has no
    words. Rows with the same ``doc_id`` are not deduplicated against each other, and rows with a null ``doc_id``
    neither lose words nor cause removals from other rows.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    blocks = Blocks(select_id_and_text(docs), block_bytes)
    sketch = count_min.build_merged_sketch(
        blocks,
        lambda block: _Windows(block, window_words, lanes=1).hashes[:, 0],
        estimate_type=np.uint8,
    )
    send_candidates = partial(_send_candidates, width=window_words, shards=blocks.count)
    candidates = blocks.map_with(
        sketch, send_candidates, message_schema("hashes", "doc_ids", "windows")
    )
    min_doc_ids = candidates.groupBy("shard").applyInArrow(
        _find_min_doc_ids, message_schema("doc_ids", "windows")
    )
    return blocks.map_with(
        min_doc_ids,
        partial(_remove_duplicate_spans, width=window_words),
        _RESULT_SCHEMA,
    )
