"""Queries that run each operator on a full table in an input directory, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from votemart.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    mixing,
    quality,
    substring_dedup,
    top_k,
    toxicity,
)
from votemart.llm.tables import read_corpus_table
from votemart.llm.token_counts import load_counter, tokenizer_path, with_token_counts
from votemart.llm.training import assign_fold
from votemart.llm.words import word_count
from votemart.session import materialize

SOURCE_WEIGHTS, MAX_EPOCHS = (1, 2, 3), 3
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.3, 0.7
TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2_048


def _read_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")


def _text_digest() -> Column:
    return sha2(coalesce("text", lit("")), 256).alias("kept_sha256")


def _read_training_labels(
    spark: SparkSession, input_dir: str, column: str, held_out: Column
) -> DataFrame:
    return (
        read_corpus_table(spark, input_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col(column).alias("label"))
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def compute_mix_targets(doc_sizes: DataFrame) -> DataFrame:
    """Compute per-source targets for a corpus-sized mix, with cyclic ``SOURCE_WEIGHTS`` and at most ``MAX_EPOCHS``."""
    return mixing.allocate_targets(
        mixing.with_cyclic_weights(
            mixing.compute_source_sizes(doc_sizes), SOURCE_WEIGHTS
        ),
        MAX_EPOCHS,
    )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's source and ``size`` in words, materialized to avoid recomputation."""
    return materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    doc_sizes = compute_document_sizes(read_corpus_table(spark, input_dir, "documents"))
    mixed = mixing.with_repetitions(
        doc_sizes, mixing.compute_quotas(doc_sizes, compute_mix_targets(doc_sizes))
    )
    sampled_words = (col("size") * col("repetitions")).alias("taken")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "repetitions",
    )


def common_lines_removed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate lines of 40+ characters found in 5+ documents. Return per-document line counts and a text digest."""
    texts = _read_texts(spark, input_dir)
    cleaned = line_dedup.remove_common_lines(
        texts, line_dedup.build_line_index(texts, min_chars=40), min_documents=5
    )
    return cleaned.select("doc_id", "n_lines", "n_dropped", _text_digest())


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and count the benchmark items each one matches."""
    annotated = decontamination.with_leaks(
        _read_texts(spark, input_dir), read_corpus_table(spark, input_dir, "benchmark")
    )
    return annotated.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        array_min("leaks.edits").alias("min_edits"),
    )


def repeated_passages_removed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove 13-word windows found in an earlier document. Return per-document word counts and a text digest."""
    cleaned = substring_dedup.remove_repeated_passages(
        _read_texts(spark, input_dir), window_words=13
    )
    return cleaned.select("doc_id", "n_words", "n_removed", _text_digest())


def train_quality_model(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> quality.QualityNetwork:
    """Train on ``docs`` with the quality labels in ``input_dir``, holding out one of five folds."""
    return quality.train_quality_network(
        docs, _read_training_labels(spark, input_dir, "quality", assign_fold(5) == 0)
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out of training."""
    texts = _read_texts(spark, input_dir)
    scored = quality.with_quality(texts, train_quality_model(spark, texts, input_dir))
    return _select_predictions(scored, assign_fold(5) == 0, QUALITY_THRESHOLD)


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by quantised inner product for each ``vec_id`` divisible by 100."""
    vectors = top_k.quantise(
        read_corpus_table(spark, input_dir, "embeddings"), scale=1_024
    )
    return top_k.top_k(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it is in the held-out fold (one of three)."""
    texts = _read_texts(spark, input_dir)
    held_out = assign_fold(3) == 1
    model = toxicity.train_toxicity_model(
        texts, _read_training_labels(spark, input_dir, "toxic", held_out)
    )
    return _select_predictions(
        toxicity.with_toxicity(texts, model), held_out, TOXICITY_THRESHOLD
    )


def document_token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the ``CONTEXT_TOKENS`` context length."""
    counter = load_counter(tokenizer_path(TOKENIZER, tokenizer_dir))
    token_counts = with_token_counts(_read_texts(spark, input_dir), counter)
    n_bytes = zeroifnull(octet_length("text")).cast("long").alias("n_bytes")
    return token_counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    return jaccard_join.find_near_duplicate_groups(
        _read_texts(spark, input_dir), shingle_words=4, similarity=0.85
    )
