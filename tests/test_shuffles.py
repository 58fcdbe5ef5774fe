"""Tests for the shuffles that jobs perform when writing their output tables."""

import gzip
import json
import re
from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id

from tests.building import (
    LATER_TIME,
    BASE_TIME,
    make_edit,
    create_df,
    collect_sorted_rows,
    make_small_gallery,
)
from tests.checking import assert_layers_match_recomputation
from votemart import Mart
from votemart.defaults import RUN_TIME
from votemart.operators import ledger, skew
from votemart.operators.constraints import flag_parent_exists, add_rejection_reason
from votemart.operators.keysets import KeySet
from votemart.operators.tags import aggregate_tags_by_day
from votemart.plans import catch_up, changes, takeover, votes
from votemart.schemas import Table
from votemart.streaming import live

FEED = [(1, "INSERT", 20, 9, 1, BASE_TIME, LATER_TIME)]


def get_query_plan(df):
    return df.sparkSession.sql(
        "EXPLAIN FORMATTED SELECT * FROM {rows}", rows=df
    ).first()[0]


def get_shuffle_columns(df):
    """Return the set of input columns for each shuffle in the physical plan."""
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(df), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def count_shuffles_with_column(df, column):
    return sum(column in columns for columns in get_shuffle_columns(df))


def count_bucket_shuffles(dfs_by_table):
    """Return (all bucket shuffles, shuffles with dimension columns) counts for each write of the periodic table."""
    periodic_dfs = dfs_by_table["category_metrics_periodic"]
    return [
        (
            count_shuffles_with_column(df, "bucket_id"),
            count_shuffles_with_column(df, "day_period"),
        )
        for df in periodic_dfs
    ]


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written to Parquet, keyed by table name."""
    dfs_by_table = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path):
        dfs_by_table[path.split("/")[-2]].append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return dfs_by_table


@pytest.fixture
def tight_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    return session


def test_catch_up_does_not_shuffle_rebuilt_buckets_or_remaining_votes(
    spark, make_input, mart_dir, written
):
    edits = [make_edit(1, "delete_user", 9), make_edit(2, "move_category", 4, 1)]
    input_dir = make_input(
        **make_small_gallery(), vote_changes=FEED, catalog_edits=edits
    )
    catch_up.mart_catch_up(spark, input_dir, mart_dir, batches=1)
    assert count_bucket_shuffles(written) == [(0, 0), (0, 0)]
    assert [count_shuffles_with_column(df, "value") for df in written["votes"]] == [
        1,
        0,
    ]
    assert_layers_match_recomputation(spark, input_dir, mart_dir)


def test_foreign_key_check_against_large_parent_does_not_shuffle_child_rows(
    tight_spark,
):
    child_df = tight_spark.range(2_000).selectExpr(
        "id AS seq", "nullif(id, 5) AS user_id"
    )
    parent_df = tight_spark.range(1_998).unionByName(
        create_df(tight_spark, "id bigint", [(None,)])
    )
    flagged_df = flag_parent_exists(
        child_df, "user_id", parent_df, "known", spread_by="seq"
    )
    assert get_shuffle_columns(flagged_df) == []
    assert collect_sorted_rows(flagged_df, "seq", "known") == [
        (seq, seq not in (5, 1_998, 1_999)) for seq in range(2_000)
    ]


def test_vote_mart_stream_shuffles_packed_buckets_once_per_batch(
    spark, make_input, mart_dir, written
):
    input_dir = make_input(**make_small_gallery(), vote_commands=FEED)
    live.stream_vote_mart(spark, input_dir, mart_dir)
    assert count_bucket_shuffles(written) == [(0, 0), (1, 0)]
    assert_layers_match_recomputation(spark, input_dir, mart_dir)


@pytest.mark.parametrize(
    ("method", "how"), [("keep", "left_semi"), ("drop", "left_anti")]
)
def test_keyset_above_broadcast_threshold_prefilters_rows_before_shuffle(
    tight_spark, capsys, method, how
):
    df = tight_spark.range(40_000).selectExpr(
        "id", "id % 200 AS image_id", "nullif(id div 400, 7) AS user_id"
    )
    keyset = KeySet.of(df.filter("id % 41 = 0").select("image_id", "user_id"))
    result_df = getattr(keyset.sifting(), method)(df)
    assert sorted((row.id,) for row in result_df.collect()) == collect_sorted_rows(
        df.join(keyset.keys, keyset.keys.columns, how), "id"
    )
    result_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < max(map(float, shuffle_row_counts)) < 4_000


def test_keyset_with_narrower_key_type_matches_rows(tight_spark):
    df = tight_spark.range(3_000)
    keyset = KeySet.of(tight_spark.range(1_000).selectExpr("int(id) AS id")).sifting()
    assert (keyset.keep(df).count(), keyset.drop(df).count()) == (1_000, 2_000)


def test_daily_tag_aggregation_runs_once_with_partitions_sized_by_tagged_votes(
    large_spark, make_input, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1, raising=False)
    mart = Mart(large_spark, make_input(**make_small_gallery()))
    daily_df = aggregate_tags_by_day(*map(mart.read, ("tags", "image_tags", "votes")))
    plan = re.sub(r"#\d+L?", "", get_query_plan(daily_df))
    assert plan.count("hashpartitioning(tag_id, vote_date, 3)") == 1
    assert plan.count("hashpartitioning(image_id, 5)") == 2
    assert collect_sorted_rows(daily_df) == [(1, BASE_TIME.date(), 5, 2, 3, -20, 2, 3)]


def test_periodic_stream_shuffles_stored_buckets_once_and_writes_compact_files(
    spark, make_input, mart_dir, written
):
    input_dir = make_input(**make_small_gallery(), vote_changes=FEED)
    files = live.stream_periodic_metrics(spark, input_dir, mart_dir).inputFiles()
    assert count_bucket_shuffles(written) == [(0, 0), (1, 0)]
    assert len(files) == 19 and all(path.endswith(".zstd.parquet") for path in files)
    assert_layers_match_recomputation(spark, input_dir, mart_dir)


def test_loading_compressed_export_shuffles_packed_buckets_once(
    spark, make_input, mart_dir, tmp_path, written
):
    # Synthetic export records; the second does not match any of the 19 grains.
    base_record = {"category_id": 4, "year": 2025, "day_period": "night", "score": 7}
    lines = [
        json.dumps({**base_record, dimension: 3}) for dimension in ("month", "hour")
    ]
    (tmp_path / "rows.json.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    mart = Mart(spark, make_input(**make_small_gallery()), mart_dir)
    with mart.release() as release:
        takeover.load_layer(
            release,
            "category_metrics_periodic",
            str(tmp_path / "rows.json.gz"),
            "json",
            RUN_TIME,
        )
    assert count_bucket_shuffles(written) == [(1, 0)]
    loaded_rows = collect_sorted_rows(
        mart.read("category_metrics_periodic"),
        "grain",
        "month",
        "hour",
        "day_period",
        "score",
    )
    assert loaded_rows == [
        ("month+day_period", 3, None, "night", 7),
        ("other", None, 3, "night", 7),
    ]


def test_string_key_check_shuffles_only_potential_duplicates(tight_spark):
    table = Table(
        "pairs",
        "left string, right string, id bigint",
        key=("left", "right"),
        required=("id",),
    )
    df = tight_spark.range(2_000).selectExpr(
        "if(id % 2 = 0, string(id div 2), NULL) AS left", "id"
    )
    df = df.selectExpr(
        "left", "if(left IS NULL, string(id div 2), NULL) AS right", "id"
    )
    assert get_shuffle_columns(add_rejection_reason(df, table, None, {})) == []
    checked_df = add_rejection_reason(df.union(df.filter("id = 7")), table, None, {})
    expected = [
        (row_id, "duplicate" if row_id == 7 else None)
        for row_id in sorted([*range(2_000), 7])
    ]
    assert collect_sorted_rows(checked_df, "id", "reason") == expected


def test_ingest_shuffles_stored_buckets_once_without_broadcast_joins(
    large_spark, make_input, mart_dir, written
):
    input_dir = make_input(**make_small_gallery(), vote_commands=FEED)
    votes.vote_ingest(large_spark, input_dir, mart_dir)
    assert count_bucket_shuffles(written) == [(0, 0), (1, 0)]
    assert_layers_match_recomputation(large_spark, input_dir, mart_dir)


def test_incremental_update_shuffles_stored_buckets_once_per_batch(
    spark, make_input, mart_dir, written, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10, raising=False)
    input_dir = make_input(
        **make_small_gallery(),
        vote_changes=[*FEED, (2, "DELETE", 10, 9, -1, BASE_TIME, LATER_TIME)],
    )
    changes.periodic_incremental(spark, input_dir, mart_dir, batches=2)
    assert count_bucket_shuffles(written) == [(0, 0), (1, 0), (1, 0)]
    assert_layers_match_recomputation(spark, input_dir, mart_dir)


def test_initial_ingest_copies_votes_in_one_shuffle_without_broadcast_joins(
    large_spark, make_input, mart_dir, written
):
    deletes = [
        (2, "DELETE", 10, 9, None, None, LATER_TIME),
        (3, "DELETE", 20, 7, None, None, LATER_TIME),
    ]
    input_dir = make_input(
        **make_small_gallery(),
        vote_commands=[*FEED, *deletes, (4, "INSERT", 20, 7, 1, BASE_TIME, LATER_TIME)],
    )
    votes.vote_ingest(large_spark, input_dir, mart_dir)
    assert [count_shuffles_with_column(df, "value") for df in written["votes"]] == [1]
    copied_rows = collect_sorted_rows(
        Mart(large_spark, input_dir, mart_dir).read("votes"),
        "id",
        "image_id",
        "user_id",
        "value",
    )
    assert copied_rows == [
        (1, 10, 7, 1),
        (2, 10, 8, 1),
        (5, 20, 8, -1),
        (6, 20, 9, 1),
        (7, 20, 7, 1),
    ]


def test_compute_revisions_uses_one_shuffle(large_spark):
    ddl = "seq bigint, op string, image_id bigint, user_id bigint, value smallint, voted_at timestamp_ntz"
    baseline_df = create_df(large_spark, ddl, [(None, "INSERT", 20, 7, -1, BASE_TIME)])
    batch_df = create_df(
        large_spark, ddl, [(1, "INSERT", 20, 7, 1, LATER_TIME), (2, "DELETE", 20, 7)]
    )
    revisions_df = ledger.compute_revisions(baseline_df, batch_df.limit(0), batch_df)
    assert len(get_shuffle_columns(revisions_df)) == 1
    assert collect_sorted_rows(revisions_df) == [
        (2, "DELETE", 20, 7, -1, BASE_TIME, None)
    ]


def test_vote_merge_splits_skewed_image_and_handles_duplicate_keys_and_null_users(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    votes_df = spark.range(1_000).selectExpr(
        "id", "1L AS image_id", "nullif(id div 2, 0) AS user_id"
    )
    outcomes = [
        (None, 1, None, False),
        (None, 1, 1, False),
        (None, 1, 2, False),
        (1_000, 1, 2, True),
    ]
    outcomes = spark.createDataFrame(
        outcomes, "id bigint, image_id bigint, user_id bigint, is_live boolean"
    )
    merged_df = ledger.votes_after(votes_df, outcomes, col("image_id") % 3, 1_004)
    assert collect_sorted_rows(merged_df, "id") == list(zip([0, 1, *range(6, 1_001)]))
    assert (
        max(
            size
            for _, size in merged_df.groupBy(spark_partition_id()).count().collect()
        )
        < 200
    )


def test_rewritten_buckets_are_sorted_by_time_and_delta_encoded(
    spark, make_input, mart_dir
):
    change_log = [
        (
            seq,
            "INSERT",
            20,
            100 + seq,
            1,
            BASE_TIME + timedelta(hours=seq * 37 % 500),
            LATER_TIME,
        )
        for seq in range(500)
    ]
    tables = {
        **make_small_gallery(),
        "categories": [(3, "birds", None), (4, "fish", None)],
    }
    periodic_df = changes.periodic_incremental(
        spark, make_input(**tables, vote_changes=change_log), mart_dir, batches=2
    )
    (hourly_file,) = (
        pq.ParquetFile(path)
        for path in periodic_df.inputFiles()
        if "/grain=month+day+hour/" in path
    )
    rows = [
        (row["category_id"], row["updated_at"])
        for row in hourly_file.read().to_pylist()
    ]
    assert len(rows) == 501 and rows == sorted(rows)
    column_metadata = hourly_file.metadata.row_group(0).column(
        hourly_file.schema.names.index("updated_at")
    )
    assert "DELTA_BINARY_PACKED" in column_metadata.encodings
