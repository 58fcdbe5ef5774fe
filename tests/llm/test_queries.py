"""Tests for the full-table LLM queries on the shared datasets."""

import pytest

from tests.building import collect_sorted_rows
from tests.comparing import assert_matches_sql, connect_duckdb, get_reference_sql
from votemart.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.common_lines_removed,
        queries.repeated_passages_removed,
        queries.nearest_embeddings,
        queries.near_duplicate_components,
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir("sf0.01")).toArrow(),
        get_reference_sql(query),
        data_dir("sf0.01"),
    )


def query_first_row(result_df, input_dir, sql):
    with connect_duckdb(input_dir) as connection:
        connection.register("result", result_df.toArrow())
        return connection.execute(sql).fetchall()[0]


# Low-quality documents inherit the toxic label of their source text, even when none of its toxic words remain.
@pytest.mark.parametrize(
    ("query", "label", "among"),
    [
        (queries.quality_scores, "quality", "true"),
        (queries.toxicity_scores, "toxic", "quality = 1 OR toxic = 0"),
    ],
)
def test_held_out_recall_is_high_for_both_classes(spark, data_dir, query, label, among):
    recall_exprs = ", ".join(
        f"avg((predicted = {label})::INT) FILTER ({label} = {value})"
        for value in (0, 1)
    )
    sql = f"SELECT {recall_exprs} FROM result JOIN labels USING (doc_id) WHERE held_out AND ({among})"
    assert (
        min(query_first_row(query(spark, data_dir("sf0.1")), data_dir("sf0.1"), sql))
        > 0.95
    )


def test_contamination_flags_exactly_the_documents_containing_benchmark_text(
    spark, data_dir
):
    contains_benchmark = "EXISTS (FROM benchmark b WHERE contains(d.text, b.text))"
    all_match = f"bool_and(contaminated = {contains_benchmark})"
    sql = f"SELECT {all_match}, bool_or(contaminated) FROM result JOIN documents d USING (doc_id)"
    assert query_first_row(
        queries.benchmark_leaks(spark, data_dir("sf0.01")), data_dir("sf0.01"), sql
    ) == (True, True)


def test_source_mix_preserves_corpus_size(spark, data_dir):
    ((corpus_size, sampled_size, max_repetitions),) = collect_sorted_rows(
        queries.source_mix(spark, data_dir("sf0.01")).selectExpr(
            "sum(size) a", "sum(taken) b", "max(repetitions) c"
        )
    )
    assert (
        sampled_size == pytest.approx(corpus_size, rel=0.02)
        and 1 < max_repetitions <= 3
    )


def test_flags_documents_over_token_limit(spark, data_dir):
    counts_df = queries.document_token_counts(spark, data_dir("sf0.001"))
    input_dir = data_dir("sf0.001")
    all_match = "bool_and(n_bytes = strlen(text) AND over_limit = (n_tokens > 2048))"
    sql = f"SELECT {all_match}, bool_or(over_limit) FROM result JOIN documents USING (doc_id)"
    assert query_first_row(counts_df, input_dir, sql) == (True, True)
