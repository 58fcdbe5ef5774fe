"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source weighting.

Each stage takes the previous stage's output and the input directory containing the labels and benchmark tables. All
stages except the last preserve the input columns. Empty input produces empty output; null and duplicate handling is
documented by the operator that each stage calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from votemart.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    mixing,
    quality,
    queries,
)
from votemart.llm.tables import read_corpus_table
from votemart.session import new_temp_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string."""
    return quality.filter_by_quality(
        docs,
        queries.train_quality_model(spark, docs, sf_dir),
        queries.QUALITY_THRESHOLD,
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by many documents. Keep every document and recompute n_chars where the text changed."""
    packed_df = docs.select(
        struct("*").withField("text", lit("")).alias("document"), "doc_id", "text"
    )
    cleaned_df = line_dedup.remove_common_lines(
        packed_df, line_dedup.build_line_index(docs)
    )
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(
        col("document.n_chars")
    )
    document = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return cleaned_df.select(document.alias("document")).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest doc_id per group. Texts with no words are never grouped."""
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null or empty text are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words, returning one row per document and epoch.

    Adds or overwrites ``repetitions`` and ``epoch``. Input columns named source_size or target are dropped.
    """
    sizes_df = queries.compute_document_sizes(docs)
    mixed_df = mixing.with_repetitions(
        docs, mixing.compute_quotas(sizes_df, queries.compute_mix_targets(sizes_df))
    )
    return mixing.repeat_documents(mixed_df).drop("source_size", "target")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Each stage writes Parquet to a new subdirectory of ``output_dir``, which the next stage reads. By default, output
    goes under the session's shared directory.
    """
    base_dir = (output_dir or new_temp_path(spark, "corpus")).rstrip("/")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        path = f"{base_dir}/{stage_number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
