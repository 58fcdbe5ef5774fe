"""Fold assignment and training data sampling for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, coalesce, col, crc32, lit, xxhash64

from votemart.llm.tables import select_id_and_text


def assign_fold(n_folds: int) -> Column:
    """Return each row's zero-based fold: the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string")) % n_folds


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, seed: int
) -> DataFrame:
    """Return ``text`` and ``label`` for a uniform sample of at most ``max_documents`` labelled documents.

    ``labels`` has doc_id and label; rows whose label is not 0 or 1 are ignored. Identical texts are deduplicated and
    take the majority label, or 1 on a tie. Only the sampled ids are broadcast, and only their texts are shuffled.
    """
    texts = select_id_and_text(docs)
    valid_labels = labels.select(
        "doc_id", col("label").cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    matched_labels = valid_labels.distinct().join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(
        xxhash64(lit(seed), "doc_id"), "doc_id", "label"
    ).limit(max_documents)
    sample = texts.join(broadcast(sampled_labels), "doc_id")
    majority_label = (avg("label") >= 0.5).cast("int")
    return sample.groupBy(coalesce("text", lit("")).alias("text")).agg(
        majority_label.alias("label")
    )
