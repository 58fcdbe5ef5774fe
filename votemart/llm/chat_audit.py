"""Parse and checksum formatted conversations to verify that formatting neither lost nor leaked any text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from votemart.llm.chat import CHATML, ChatTemplate

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "error": pa.string(),
    }
)
_ROWS_PER_BATCH = 10_000


def _compute_digest(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    digest = {
        "conv_id": conv_id,
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "error": None,
    }
    for part in parts:
        formatted_text = "".join(segment["text"] for segment in part["segments"])
        turns = template.parse(formatted_text)
        loss_text = "".join(
            template.unescape(segment["text"])
            for segment in part["segments"]
            if segment["loss"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        digest["n_turns"] += len(turns)
        digest["loss_chars"] += len(loss_text)
        digest["formatted_chars"] += len(formatted_text)
        digest["error"] = digest["error"] or part["error"]
    return digest | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Compute per-conversation counts and SHA-256 hashes of the parsed turns and of the text included in the loss.

    Hashing is sequential, so all parts of a long conversation are streamed through a single task in order.
    """

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        rows = (
            _compute_digest(conv_id, group, template)
            for conv_id, group in groupby(parts, lambda part: part["conv_id"])
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, _DIGEST_SCHEMA)

    single_part_df = formatted_df.where(col("n_parts") == 1)
    multi_part_df = (
        formatted_df.where(col("n_parts") > 1)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = from_arrow_schema(_DIGEST_SCHEMA)
    return single_part_df.mapInArrow(digest_partition, schema).union(
        multi_part_df.mapInArrow(digest_partition, schema)
    )
