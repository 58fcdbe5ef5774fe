"""Score documents for toxicity by deobfuscating the text and looking up its words in a learned lexicon."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    explode,
    sort_array,
    struct,
    xxhash64,
)

from votemart.llm.deobfuscation import Decoder, train_language_model
from votemart.llm.lexicon import (
    MarkerStats,
    Lexicon,
    fit_lexicon,
    select_informative_markers,
    markers_of,
    extract_distinct_words,
)
from votemart.llm.training import sample_labelled_documents
from votemart.session import materialize_with_metric

# Minimum log-likelihood ratio for a candidate being a toxicity marker rather than an ordinary word.
MIN_EVIDENCE = 6.0

# Assumed ratio of P(clean | marker) to P(clean).
_MARKER_LEAK = 0.2
_TEXTS_PER_COUNT = 500
_COUNTS_SCHEMA = pa.schema(
    {"marker": pa.string(), "holders": pa.int64(), "toxic": pa.int64()}
)


@dataclass(frozen=True)
class ToxicityModel:
    """A decoder of about 3 MB and a lexicon trained on a bounded sample, so the model stays small for any corpus."""

    decoder: Decoder
    lexicon: Lexicon


def _extract_markers(text: str) -> set[str]:
    return set(chain.from_iterable(map(markers_of, extract_distinct_words(text))))


def _count_markers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _TEXTS_PER_COUNT):
            doc_counts, toxic_counts = Counter(), Counter()
            for row in batch.slice(start, _TEXTS_PER_COUNT).to_pylist():
                markers = _extract_markers(row["text"])
                doc_counts.update(markers)
                toxic_counts.update(markers if row["label"] else ())
            columns = [
                list(doc_counts),
                list(doc_counts.values()),
                [toxic_counts.get(marker, 0) for marker in doc_counts],
            ]
            yield pa.record_batch(columns, _COUNTS_SCHEMA)


def _train_lexicon(deobfuscated: DataFrame) -> Lexicon:
    totals = struct(count("*"), count_if(col("label") == 1))
    sample, (document_count, toxic_count) = materialize_with_metric(
        deobfuscated, totals
    )
    base_rate = (toxic_count + 1) / (document_count + 2)
    counts = sample.mapInArrow(
        _count_markers, "marker string, holders long, toxic long"
    ).groupBy("marker")
    counts = counts.agg(
        F.sum("toxic").alias("toxic"),
        F.sum(col("holders") - col("toxic")).alias("clean"),
    )
    toxic_log_ratio = math.log((1 - _MARKER_LEAK * (1 - base_rate)) / base_rate)
    scored = counts.withColumn(
        "evidence",
        col("toxic") * toxic_log_ratio + col("clean") * math.log(_MARKER_LEAK),
    )
    candidates = scored.filter(col("evidence") >= MIN_EVIDENCE)

    @arrow_udf("array<string>")
    def extract_markers(texts: pa.Array) -> pa.Array:
        return pa.array(
            (list(_extract_markers(text.as_py())) for text in texts),
            pa.list_(pa.string()),
        )

    toxic_hits = sample.filter(col("label") == 1).select(
        "key", explode(extract_markers("text")).alias("marker")
    )
    doc_keys = sort_array(collect_list("key")).alias("keys")
    postings = (
        toxic_hits.join(candidates, "marker")
        .groupBy("marker", "toxic", "clean")
        .agg(doc_keys)
    )
    ranked = postings.orderBy(
        col("marker").contains("?"), col("clean") - col("toxic"), "marker"
    )
    stats = MarkerStats(
        select_informative_markers(
            ranked.select("marker", "keys", "clean").toLocalIterator()
        ),
        base_rate,
    )

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array, labels: pa.Array) -> pa.Array:
        return pa.array(
            map(stats.features, texts.to_pylist(), labels.to_pylist()),
            pa.list_(pa.float64()),
        )

    rows = sorted(sample.select(extract_features("text", "label"), "label").collect())
    return fit_lexicon(
        stats, [features for features, _ in rows], [label for _, label in rows]
    )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 12_000, seed: int = 0
) -> ToxicityModel:
    """Train the decoder on all of ``docs`` and the lexicon on at most ``max_documents`` labelled documents.

    ``labels`` has doc_id and label, where 1 marks a toxic document. If no markers are learned, every text scores close
    to the toxic base rate, which is 0.5 when there are no labels.
    """
    decoder = Decoder(train_language_model(docs))
    broadcast_decoder = docs.sparkSession.sparkContext.broadcast(decoder)

    @arrow_udf("string")
    def deobfuscate(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_decoder.value.searchable(text.as_py()) for text in texts],
            pa.string(),
        )

    sample = sample_labelled_documents(docs, labels, max_documents, seed).withColumn(
        "key", xxhash64("text")
    )
    return ToxicityModel(
        decoder, _train_lexicon(sample.withColumn("text", deobfuscate("text")))
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 and the matched ``toxic_words``, replacing any columns of those names.

    The score depends only on the full text, so duplicates get the same score. Null text is treated as empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("score double, words array<string>")
    def score_texts(texts: pa.Array) -> pa.Array:
        decoder = broadcast_model.value.decoder
        lexicon = broadcast_model.value.lexicon
        matches = [lexicon.find(decoder.searchable(text.as_py())) for text in texts]
        words = pa.array(
            [list(dict(entries)) for entries in matches], pa.list_(pa.string())
        )
        scores = pa.array(map(lexicon.score, matches), pa.float64())
        return pa.StructArray.from_arrays([scores, words], ["score", "words"])

    # Mark the UDF nondeterministic so that Spark doesn't re-evaluate it for a filter on the score.
    scored = docs.withColumn(
        "score", score_texts.asNondeterministic()(col("text").cast("string"))
    )
    return scored.withColumns(
        {"toxic_words": col("score.words"), "score": col("score.score")}
    )
