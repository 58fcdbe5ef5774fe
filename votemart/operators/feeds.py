"""Batching and deduplication of feeds ordered by ``seq``, whose rows may arrive late or more than once."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, struct

from votemart.operators.frames import union_all
from votemart.session import materialize_with_count, materialize_with_metric


def split_feed(
    feed: DataFrame, max_batches: int, order: str = "seq"
) -> list[DataFrame]:
    """Split a feed into at most ``max_batches`` batches of roughly equal size by consecutive ranges of ``order``."""
    quantiles = [index / max_batches for index in range(1, max_batches)]
    boundaries = (
        feed.agg(percentile_approx(order, quantiles)).first()[0] if quantiles else None
    )
    batches = []
    for low, high in pairwise([None, *sorted(set(boundaries or ())), None]):
        batch = feed if low is None else feed.filter(col(order) > low)
        batches.append(batch if high is None else batch.filter(col(order) <= high))
    return batches


def unseen(batch: DataFrame, processed_logs: Sequence[DataFrame]) -> DataFrame | None:
    """Materialize and return the rows whose ``seq`` is not in ``processed_logs``, or None if there are none.

    ``batch`` must already be deduplicated. Only its ``seq`` range is searched, so data skipping on file statistics
    avoids reading most of a long history.
    """
    new_rows, (count, min_seq, max_seq) = materialize_with_metric(
        batch, struct(F.count("*"), F.min("seq"), F.max("seq"))
    )
    if count and processed_logs:
        overlap = union_all(log.select("seq") for log in processed_logs).filter(
            col("seq").between(min_seq, max_seq)
        )
        if not overlap.isEmpty():
            new_rows, count = materialize_with_count(
                new_rows.join(overlap, "seq", "left_anti")
            )
    return new_rows if count else None
