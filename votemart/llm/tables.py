"""Read the corpus tables from an input directory.

``documents`` has doc_id, text, lang, source and n_chars; ``labels`` has doc_id, quality and toxic; ``benchmark`` has
item_id and text; ``conversations`` has conv_id, turn, role and text; ``embeddings`` has vec_id and embedding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from votemart.session import add_package_to_worker_path
from votemart.sources.tables import table_path

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def prepare_session(spark: SparkSession) -> None:
    """Configure a session for the operators. This does not affect results.

    By default Spark sends Python workers Arrow batches of up to 64 MB and keeps several copies off-heap. The batch
    size limit is lowered unless the session already sets it.
    """
    add_package_to_worker_path(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Configure the session and read the named corpus table."""
    prepare_session(spark)
    return spark.read.parquet(table_path(input_dir, name))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as long, ``text`` as string and ``extra_cols``, dropping the rest to avoid name collisions."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
        *extra_cols,
    )
