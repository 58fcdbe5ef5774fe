"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.building import create_arrow_table, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_text,
    replace_random_words,
)

DOCUMENTS_SCHEMA = ", ".join(
    [
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
        *(f"{name} string" for name in CONFLICTING_COLUMNS),
    ]
)
FOOTER = "bace difo guha jeki lomu nape riso tuva wexi yozu"


def write_corpus(directory, texts, labels=(), items=()):
    documents = [
        (
            doc_id,
            text,
            None,
            ["a", "b", None][(doc_id or 0) % 3],
            len(text) if text else None,
            *CONFLICTING_COLUMNS,
        )
        for doc_id, text in texts
    ]
    tables = {
        "documents": create_arrow_table(DOCUMENTS_SCHEMA, documents),
        "labels": create_arrow_table("doc_id bigint, quality int, toxic int", labels),
        "benchmark": create_arrow_table(
            "item_id bigint, text string", enumerate(items)
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path):
    rng = random.Random(16)
    texts = {doc_id: generate_text(rng, rng.randint(150, 300)) for doc_id in range(100)}
    low_quality_texts = {
        doc_id: generate_text(rng, 100).upper().replace(" ", "!! ")
        for doc_id in range(100, 130)
    }
    benchmark_item = generate_text(rng, 30)
    texts |= {doc_id: f"{texts[doc_id]}\n{FOOTER}" for doc_id in range(10)}
    texts |= {
        20: texts[19],
        21: replace_random_words(rng, texts[19], 1),
        30: f"{texts[30]} {benchmark_item}",
    }
    labels = [(doc_id, int(doc_id in texts), 0) for doc_id in range(0, 130, 2)]
    input_dir = write_corpus(
        tmp_path, (texts | low_quality_texts).items(), labels, [benchmark_item]
    )

    mixed_df = corpus_pipeline.run(spark, input_dir, str(tmp_path / "stages"))
    stage_dfs = [
        spark.read.parquet(str(path))
        for path in sorted((tmp_path / "stages").iterdir())
    ][:-1]
    assert all(
        df.dtypes == spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )
    quality_filtered, line_deduped, doc_deduped, decontaminated = (
        dict(collect_sorted_rows(df, "doc_id", "text")) for df in stage_dfs
    )
    assert quality_filtered == texts
    assert line_deduped == texts | {
        doc_id: texts[doc_id].removesuffix(f"\n{FOOTER}") for doc_id in range(9)
    }
    assert (
        line_deduped.keys() - doc_deduped.keys(),
        doc_deduped.keys() - decontaminated.keys(),
    ) == ({20, 21}, {30})
    assert (
        stage_dfs[-1]
        .filter("n_chars != length(text) OR row != 'row' OR score != 'score'")
        .isEmpty()
    )

    words_by_source = dict(
        collect_sorted_rows(
            mixed_df.selectExpr("source", "size(split(text, '[ \\n]')) AS words")
            .groupBy("source")
            .sum()
        )
    )
    total_words = sum(len(text.split()) for text in decontaminated.values())
    assert words_by_source == pytest.approx(
        {"a": total_words / 6, "b": total_words / 3, None: total_words / 2}, abs=160
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_null_duplicate_and_very_long_rows(
    spark, tmp_path, name, stage
):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(50, "stored twice")] * 2,
        (60, generate_text(random.Random(17), 200_000)),
    ]
    input_dir = write_corpus(
        tmp_path, texts, labels=[(None, 1, 1), (1, None, None)], items=[None, ""]
    )
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    result = collect_sorted_rows(stage(spark, docs, input_dir), *docs.columns)
    assert result and set(result) <= set(collect_sorted_rows(docs))
    if name != "source_mixing":
        assert result == collect_sorted_rows(docs)


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
