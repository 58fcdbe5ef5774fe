"""Skew-aware joins, row numbering and timelines match plain Spark while distributing hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, lit, nullif, row_number, spark_partition_id

from tests.building import create_df, collect_sorted_rows
from votemart.operators.keysets import KeySet
from votemart.operators.numbering import (
    assign_ids,
    get_max_id,
    add_row_numbers,
    add_row_numbers_per_group,
)
from votemart.operators.similarity import tiled_join
from votemart.operators.skew import (
    get_broadcast_threshold,
    fits_broadcast,
    find_hot_slots,
    join_dimension,
)

ROWS = 9_000


@pytest.fixture
def events(spark):
    """Return a DataFrame with key 0 in half its rows, with auto-broadcast and partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(ROWS).selectExpr(
        "id AS seq", "if(id % 2 = 0, 0, id % 997) AS key", "hash(id) % 50 AS value"
    )


def max_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_detects_only_hot_keys(events):
    assert len(find_hot_slots(events, ["key"])) == 1
    assert find_hot_slots(events, ["seq"]) == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(events, how):
    dimension_df = events.sparkSession.range(1_000).selectExpr(
        "id % 500 AS key", "id AS label"
    )
    fact_df = events.withColumn("key", nullif("key", lit(3)))
    salted_df = join_dimension(fact_df, dimension_df, "key", spread_by="seq", how=how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        fact_df.join(dimension_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(events):
    fact_df = events.sparkSession.range(300_000).selectExpr(
        "id AS seq", "if(id % 2 = 0, 0, id % 997) AS key"
    )
    dimension_df = events.sparkSession.range(1_000).toDF("key")
    assert max_partition_share(fact_df.join(dimension_df, "key")) > 0.5
    assert (
        max_partition_share(
            join_dimension(fact_df, dimension_df, "key", spread_by="seq")
        )
        < 0.2
    )


def test_rows_are_numbered_across_partitions(events):
    order_by = [desc("value"), "seq"]
    numbered_df = add_row_numbers(events, order_by, "number", after=100)
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        events.withColumn("number", 100 + row_number().over(Window.orderBy(*order_by)))
    )
    assert max_partition_share(numbered_df) < 0.25


def test_row_numbers_for_skewed_groups_match_window_function(events):
    order_by = [desc("value"), "seq"]
    expected_df = events.withColumn(
        "number", row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert collect_sorted_rows(
        add_row_numbers_per_group(events, "key", order_by, "number")
    ) == collect_sorted_rows(expected_df)


def test_new_ids_are_positive_and_start_after_max_id(spark):
    df = create_df(spark, "line_no bigint, id bigint", [(3, None), (1, -9), (2, None)])
    assert get_max_id(df) == get_max_id(df.limit(0)) == 0
    assert collect_sorted_rows(assign_ids(df, ["line_no"], after=2**40)) == [
        (1, -9),
        (2, 2**40 + 1),
        (3, 2**40 + 2),
    ]
    assert collect_sorted_rows(assign_ids(df.limit(0), ["line_no"], after=0)) == []


@pytest.mark.parametrize(
    ("limit", "size"), [("1m", 2**20), ("4KB", 4_096), ("100b", 100), ("-1", -1)]
)
def test_key_set_filters_correctly_at_any_broadcast_threshold(
    events, capsys, limit, size
):
    events.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert get_broadcast_threshold(events.sparkSession) == size
    keys = KeySet.of(events.filter("value > 30").select("key", "value"))
    assert collect_sorted_rows(keys.keep(events)) == collect_sorted_rows(
        events.filter("value > 30")
    )
    assert collect_sorted_rows(keys.drop(events)) == collect_sorted_rows(
        events.filter("value <= 30")
    )
    keys.keep(events).explain()
    assert ("Broadcast" in capsys.readouterr().out) == (limit == "1m")


def test_row_count_bounds_broadcast_size_for_structs_but_not_strings(events):
    events.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    assert fits_broadcast(events.selectExpr("(seq, key)"), 6) and not fits_broadcast(
        events.selectExpr("(seq, key)"), 7
    )
    assert not fits_broadcast(events.selectExpr("string(seq)"), 1)
    assert fits_broadcast(events.sparkSession.range(2).selectExpr("string(id)"))


def test_tiled_join_distributes_hot_key_pairs_across_partitions(events):
    join_inputs = [
        events.sparkSession.range(1_000).selectExpr(
            "0 AS user_id", "1000 AS width", f"id AS {side}"
        )
        for side in "ab"
    ]
    pairs_df = tiled_join(*join_inputs, "user_id", ("a", "b"))
    assert pairs_df.count() == 1_000**2 and max_partition_share(pairs_df) < 0.3
